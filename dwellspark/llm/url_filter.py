"""URL filter with exact membership from a cascade of Bloom filters.

The first filter holds the listed keys. Over all keys of the corpus it also
passes some that aren't listed; the second filter holds those, the third the
listed keys that the second passes by mistake, and so on until a level errs on
no key. As the levels were built over every key that can be asked for, answers
are exact, and URLs are judged in their scan without a join. The first filter is
so fine that it errs on no more keys than are listed, so all filters together
take a few bytes per listed key: the list sets their size, and a corpus a
thousand times larger adds less than two. A list too long for them is joined
instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellspark.sources.storage import write_table

#: Least number of hash functions of a filter.
HASHES = 4
#: Longer lists are joined, as their filters would be too large to send to every task.
MAX_LISTED = 5_000_000
_PAGE_BITS = 32768


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty for a null URL or one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_keys(host: Column, path: Column, lengths: Iterable[int]) -> Column:
    """Every rule that could fit: the host and its parent domains, each with a start of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[path.substr(1, n) for n in sorted(set(lengths))])
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


def word_keys(host: Column) -> Column:
    """The words of a host name, cut at dots and hyphens and marked with a star."""
    return F.transform(F.split(host, r"[.-]"), lambda w: F.concat(F.lit("*"), w))


@dataclass(frozen=True)
class Bloom:
    """One filter: its place in the cascade, hash functions, number of bits, and their bytes."""

    level: int
    hashes: int
    bits: int
    data: bytes = b""

    def positions(self, key: Column) -> list[Column]:
        """Bit numbers of a key, from two hashes."""
        one, two = F.xxhash64(key, F.lit(self.level)), F.xxhash64(key, F.lit(-1 - self.level))
        # Shifted so that no sum overflows.
        return [F.pmod(F.shiftright(one, 8) + i * F.shiftright(two, 8), F.lit(self.bits)) for i in range(self.hashes)]


def _build(keys: DataFrame, level: int, n: int, others: int) -> Bloom:
    """Filter of ``n`` keys that passes about ``n`` of the ``others`` at most."""
    hashes = max(HASHES, math.ceil(math.log2(max(others / n, 1))))
    # A filter errs least when half of its bits are set.
    bits = -(-math.ceil(n * hashes / math.log(2)) // _PAGE_BITS) * _PAGE_BITS
    empty = Bloom(level, hashes, bits)
    position = keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("p"))
    # Bit and page numbers count from one.
    rows = (
        position.groupBy(F.floor(F.col("p") / _PAGE_BITS).cast("int").alias("page"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("p") + 1)).alias("bytes")).collect()
    )
    out = bytearray(bits // 8)
    for row in rows:
        out[row["page"] * _PAGE_BITS // 8 : (row["page"] + 1) * _PAGE_BITS // 8] = row["bytes"]
    return replace(empty, data=bytes(out))


def _passes(key: Column, bloom: Bloom) -> Column:
    """Whether all bits of a key are set."""
    stored = F.lit(bytearray(bloom.data))

    def is_set(p: Column) -> Column:
        byte = F.conv(F.hex(F.substring(stored, F.floor(p / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, F.pmod(p, F.lit(8)).cast("int")) == 1

    tests = [is_set(p) for p in bloom.positions(key)]
    answer = tests[0]
    for test in tests[1:]:
        answer = answer & test
    return answer


class Cascade:
    """Filters that tell listed keys from all others of a universe."""

    def __init__(self, universe: DataFrame, listed: DataFrame) -> None:
        """``universe`` holds every key that will be asked for, ``listed`` the keys to find; both have ``key``."""
        marked = universe.select("key", F.lit(False).alias("listed")).unionByName(
            listed.select("key", F.lit(True).alias("listed")))
        # Each key once; a key on the list counts as listed.
        keys = write_table(marked.where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")))
        self.levels: list[Bloom] = []
        wanted = True
        while (sizes := {row["listed"]: row["count"] for row in keys.groupBy("listed").count().collect()}).get(wanted):
            own = keys.where(F.col("listed") == wanted)
            self.levels.append(_build(own, len(self.levels), sizes[wanted], sizes.get(not wanted, 0)))
            # Those of the other kind that pass must be told apart by the next level.
            keys = keys.where((F.col("listed") == wanted) | _passes(F.col("key"), self.levels[-1]))
            wanted = not wanted

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(_passes(key, self.levels[level]), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def filter_urls(pages: DataFrame, rules: Mapping[str, str], blocked: DataFrame, url: str = "url") -> DataFrame:
    """Judge every URL: page_id, host, path, rule, verdict, one row per row of ``pages``.

    ``rules`` maps a rule (host and start of the path, as ``example.org/ads/``) to
    ``allow`` or ``block``; it covers subdomains, and the longest that fits wins.
    Where none fits, a host is blocked if ``blocked`` lists one of its keys: a
    domain (``example.org``) or a word of the host name (``*casino``). Null and
    malformed URLs have an empty host and are allowed. Repeated rows are kept.
    """
    host, path = host_and_path(F.col(url))
    named = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = [len(rule) - rule.index("/") for rule in rules]
    by_rule, by_list = rule_keys(F.col("host"), F.col("path"), lengths), F.concat(
        rule_keys(F.col("host"), F.lit(""), [0]), word_keys(F.col("host")))
    # Hosts repeat, so keys are made from distinct hosts and starts of paths.
    places = named.select("host", F.substring("path", 1, max(lengths, default=0)).alias("path")).distinct()
    spark = pages.sparkSession
    listed = spark.createDataFrame([(rule,) for rule in rules], "key string")
    rule_list = Cascade(places.select(F.explode(by_rule).alias("key")), listed)
    fitting = F.filter(by_rule, rule_list.contains)
    longest = F.try_element_at(F.array_sort(F.transform(fitting, lambda k: F.struct(-F.length(k), k.alias("k")))), F.lit(1))
    judged = named.withColumn("rule", longest["k"])
    verdict = F.lit(None).cast("string")
    for rule, action in rules.items():
        verdict = F.when(F.col("rule") == rule, action).otherwise(verdict)
    if blocked.count() <= MAX_LISTED:
        block_list = Cascade(places.select(F.explode(by_list).alias("key")), blocked)
        judged = judged.withColumn("unwanted", F.exists(by_list, block_list.contains))
    else:
        found = places.select("host", F.explode(by_list).alias("key")).join(blocked, "key", "left_semi")
        judged = judged.join(found.select("host", F.lit(True).alias("unwanted")).distinct(), "host", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        verdict, F.when(F.col("unwanted"), "block").otherwise("allow")).alias("verdict"))

"""Secrets in texts, judged by how widely each one is copied.

Candidates are found with column functions only. Each is hashed, and the hashes
are counted over the corpus by distinct repository and distinct owner: a value
that many owners hold, or that a few hold in very many repositories, is a
published example; any other looks live. What only one owner holds always looks
live, however often it was pasted.
Only hashes and counts are shuffled, first reduced per owner, so a value that
stands in a third of all documents is never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellspark.sources.storage import materialize, write_table

#: Kind, pattern, group that holds the value, least length of that value.
KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Runs of token characters that mix digits, capitals and small letters; they count only if they look live.
TOKEN = ("token", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9a-z_-]*[A-Z])(?=[0-9A-Z_-]*[a-z])[A-Za-z0-9_-]{20,}", 0, 20)
#: A value that so many owners hold is an example.
EXAMPLE_OWNERS = 4
#: So is one that several owners hold in so many repositories.
EXAMPLE_REPOSITORIES = 50
MASK = "[secret]"

_SPAN = "struct<start:int,kind_order:int,end:int,kind:string,value:bigint>"
_NO_SPANS = f"array<{_SPAN}>"


def _matches(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches from left to right, with code point positions and the hash of the value."""
    # Each match is taken with the text before it, so that lengths add up to positions.
    whole = rf"(?s)\G(.*?)({pattern})"
    gaps, found, values = (F.regexp_extract_all(text, F.lit(whole), F.lit(k)) for k in (1, 2, group + 2))
    pieces = F.arrays_zip(gaps.alias("gap"), found.alias("found"), (values if group else found).alias("value"))
    none = F.array().cast(_NO_SPANS)

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["found"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"),
                        F.lit(kind).alias("kind"), F.xxhash64(piece["value"]).alias("value")).cast(_SPAN)
        spans = F.when(F.length(piece["value"]) >= least, F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(spans, state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add, lambda state: state["spans"])).otherwise(none)


def candidate_spans(text: Column) -> Column:
    """Spans of all kinds in a text, ordered by start and kind; null texts have none."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_matches(text, i, *kind) for i, kind in enumerate((*KINDS, TOKEN))]))


def _judged(rows: DataFrame, example_owners: int, example_repositories: int) -> DataFrame:
    """Live spans of each row: row, live. ``rows`` is stored and has row, owner, repository and spans."""
    found = rows.select("row", "owner", "repository", F.explode("spans").alias("span"))
    per_owner = (
        found.select("span.value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    )
    spread = per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    widely = (F.col("owners") > 1) & (F.col("repositories") >= example_repositories)
    published = (F.col("owners") >= example_owners) | widely
    examples = materialize(spread.where(published).select(F.col("value").alias("example")))
    live = found.join(examples, F.col("span.value") == F.col("example"), "left_anti")
    return live.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("live"))


def _kind(name: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == name)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: str, repository: str, text: str = "text",
                 example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """Spans of secrets in every text, one row per row of ``docs``.

    Returns doc_id, base (spans of assignments, access keys and hexadecimal
    runs), spans (those and other tokens that look live) and n_live, the number
    of spans whose value a single owner holds, or fewer than ``example_owners``
    in fewer than ``example_repositories`` repositories. Both lists read ``kind:start:end`` in
    code points, joined by commas. A null text counts
    as empty; rows without owner or repository count as one more of them. Other
    columns are ignored.
    """
    rows = write_table(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.col(owner).alias("owner"),
        F.col(repository).alias("repository"), candidate_spans(F.col(text)).alias("spans"),
    ))
    live = F.coalesce("live", F.array().cast(_NO_SPANS))
    base = F.filter("spans", lambda s: s["kind"] != TOKEN[0])
    added = F.filter(live, lambda s: s["kind"] == TOKEN[0])
    return rows.join(_judged(rows, example_owners, example_repositories), "row", "left").select(
        "doc_id", *[F.size(_kind(k[0])).cast("long").alias(f"n_{k[0]}") for k in KINDS], _listed(base).alias("base"),
        _listed(F.array_sort(F.concat(base, added))).alias("spans"), F.size(live).cast("long").alias("n_live"),
    )


def _masked(text: Column, spans: Column) -> Column:
    """The text with every run of touching or overlapping spans replaced by the mask."""
    pair = "struct<start:int,end:int>"

    def join(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end")).cast(pair)
        alone = F.struct(s["start"].alias("start"), s["end"].alias("end")).cast(pair)
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(alone)))

    runs = F.aggregate(spans, F.array().cast(f"array<{pair}>"), join)
    return F.aggregate(F.reverse(runs), text,
                       lambda t, s: F.overlay(t, F.lit(MASK), s["start"] + 1, s["end"] - s["start"]))


def mask_secrets(docs: DataFrame, owner: str, repository: str, text: str = "text",
                 example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """Replace secrets that look live in the texts; published examples stay.

    Returns the columns and rows of ``docs``. Only texts that hold a candidate
    are stored and joined with the verdicts; all others pass through the scan.
    """
    found = docs.select(F.struct("*").alias("doc"), candidate_spans(F.col(text)).alias("spans"))
    some = write_table(found.where(F.size("spans") > 0).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc")[owner].alias("owner"),
        F.col("doc")[repository].alias("repository"), "spans", "doc",
    ))
    text_of = F.col("doc")[text]
    changed = some.join(_judged(some, example_owners, example_repositories), "row", "left").select(
        F.col("doc").withField(text, F.when(F.col("live").isNull(), text_of).otherwise(_masked(text_of, F.col("live")))).alias("doc")
    )
    return found.where(F.size("spans") == 0).select("doc").unionByName(changed).select("doc.*")

"""Mixing the sources of a corpus by temperature.

A source's share of the tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are) and normalised. The exponent is found by bisection:
the largest one whose weights reach the target entropy, or the least one that
repeats no source more often than allowed, whichever is larger. Each source then
gets its part of the token budget: whole epochs, and of one more epoch the first
blocks of a random permutation, the last of them cut to fit. No source is ever
sorted as a whole; blocks hold about ``BLOCK_ROWS`` documents at any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dwellspark.sources.storage import materialize, write_table

BLOCK_ROWS = 4096
#: Up to so many sources are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 50_000
_STEPS = 32


def word_count(text: Column) -> Column:
    """Words of a text; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _measures(shares: DataFrame, exponents: list[float]) -> list[Row]:
    """Entropy and greatest weight-to-share ratio of the mixture for each exponent."""
    e, p = F.col("exponent"), F.col("share")
    power = F.pow(p, e)
    return (
        shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
        .groupBy("exponent")
        .agg(F.sum(power).alias("total"), F.sum(power * F.log(p)).alias("logs"), F.max(power / p).alias("ratio"))
        .select("exponent", (F.log("total") - e * F.col("logs") / F.col("total")).alias("entropy"),
                (F.col("ratio") / F.col("total")).alias("repeats"))
        .orderBy("exponent").collect()
    )


def _bisect(shares: DataFrame, below: Callable[[Row], bool]) -> float:
    """The exponent up to which ``below`` holds, to six digits; each job halves the range five times."""
    low, high = 0.0, 1.0
    while high - low > 1e-7:
        grid = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        held = [row["exponent"] for row in _measures(shares, grid) if below(row)]
        if not held:
            return 0.0
        if held[-1] >= 1.0:
            return 1.0
        low, high = held[-1], min(held[-1] + (high - low) / _STEPS, 1.0)
    return round(low, 6)


def find_exponent(shares: DataFrame, entropy: float, max_repeats: float, budget_share: float = 1.0) -> float:
    """Exponent for positive token shares (column ``share``, in sum 1).

    ``entropy`` is a part of the greatest possible one, the logarithm of the
    number of sources. ``max_repeats`` bounds how often a source is repeated
    when the budget is ``budget_share`` of all tokens; it comes before entropy.
    """
    n = shares.count()
    if n < 2:
        return 1.0
    even = _bisect(shares, lambda row: row["entropy"] >= entropy * math.log(n) - 1e-9)
    repeated = _bisect(shares, lambda row: row["repeats"] * budget_share > max_repeats + 1e-9)
    return max(even, repeated)


def _place(epoch: Column) -> Column:
    """Place of a document in the permutation of an epoch, from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64("_key", epoch), 11) / F.lit(float(1 << 53))


def _with_copies(rows: DataFrame, entropy: float, max_repeats: float, budget: int | None) -> DataFrame:
    """Add to rows with _source, _key and _tokens the number of copies to take and the blocks of the source."""
    sizes = write_table(rows.select("_source", "_key", "_tokens"))
    totals = materialize(sizes.groupBy("_source").agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("n")))
    everything = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = totals.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(max(everything, 1)))
    budget = everything if budget is None else budget
    exponent = find_exponent(shares, entropy, max_repeats, budget / max(everything, 1))
    power = F.pow("share", F.lit(exponent))
    norm = shares.agg(F.sum(power)).first()[0] or 1.0
    quota = F.floor(power / F.lit(norm) * F.lit(budget))
    # Names apart from those of the documents; a null source is one more source.
    plan = materialize(shares.select(
        F.struct("_source").alias("_of"), F.floor(quota / F.col("tokens")).alias("_epochs"),
        F.pmod(quota, F.col("tokens")).alias("_rest"), F.ceil(F.col("n") / BLOCK_ROWS).alias("_blocks"),
    ))
    small = plan.count() <= BROADCAST_SOURCES

    def planned(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(F.broadcast(right) if small else right, F.struct("_source") == F.col("_of"), "left")

    placed = planned(sizes, plan).where("_of is not null").withColumn("place", _place(F.col("_epochs")))
    placed = placed.withColumn("block", F.floor(F.col("place") * F.col("_blocks")))
    blocks = placed.groupBy("_of", "block", "_rest").agg(F.sum("_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("_of").orderBy("block")) - F.col("tokens")
    last = blocks.withColumn("before", before).where("before <= _rest and before + tokens > _rest")
    last = materialize(last.select(F.col("_of").alias("last_of"), F.col("block").alias("last_block"), "before"))
    edge = placed.join(F.broadcast(last) if small else last,
                       (F.col("_of") == F.col("last_of")) & (F.col("block") == F.col("last_block")))
    running = F.col("before") + F.sum("_tokens").over(Window.partitionBy("_of").orderBy("place"))
    cut = edge.withColumn("fits", running <= F.col("_rest")).groupBy("_of").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))), F.min("last_block") / F.min("_blocks") - 1e-15).alias("_cut"))
    plan = materialize(plan.join(cut.withColumnRenamed("_of", "of_cut"), F.col("_of") == F.col("of_cut"), "left").drop("of_cut"))
    more = F.when(_place(F.col("_epochs")) <= F.coalesce("_cut", F.lit(-1.0)), 1).otherwise(0)
    return planned(rows, plan).withColumn("_copies", F.coalesce(F.col("_epochs") + more, F.lit(1)).cast("int"))


def _keyed(docs: DataFrame, source: str, text: str) -> DataFrame:
    return docs.select(F.struct("*").alias("_doc"), F.col(source).alias("_source"),
                       F.xxhash64("doc_id", text).alias("_key"), word_count(F.col(text)).alias("_tokens"))


def _drawn(copies: DataFrame) -> DataFrame:
    return copies.where("_copies > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))


def mix_sources(docs: DataFrame, entropy: float = 0.97, max_repeats: float = 4.0, budget: int | None = None,
                source: str = "source", text: str = "text") -> DataFrame:
    """The mixture, one row per document and epoch it is drawn in.

    Returns doc_id, source, n_tokens (words), epoch, block and place (from 0 up
    to 1); sorting by epoch and place gives the training order. ``budget`` is in
    words and defaults to the words of the corpus. A null source is a source of
    its own. Documents of sources without a single word cost nothing and are
    drawn once. Exact repeats of a row are drawn together.
    """
    drawn = _drawn(_with_copies(_keyed(docs, source, text), entropy, max_repeats, budget))
    place = _place(F.col("epoch").cast("long"))
    return drawn.select(
        F.col("_doc.doc_id").alias("doc_id"), F.col("_source").alias("source"), F.col("_tokens").alias("n_tokens"), "epoch",
        F.floor(place * F.coalesce("_blocks", F.lit(1))).alias("block"), place.alias("place"),
    )


def resample(docs: DataFrame, entropy: float = 0.97, max_repeats: float = 4.0, budget: int | None = None,
             source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mixture with all their columns; one row per time a document is drawn."""
    return _drawn(_with_copies(_keyed(docs, source, text), entropy, max_repeats, budget)).select("_doc.*")

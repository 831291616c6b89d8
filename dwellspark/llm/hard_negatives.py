"""Hard negatives: rows of another label that score almost as high as the positives of an anchor.

Both searches, for the positives and for the windows of scores below them, are
threshold joins over an inverted index. The index lists, for each block of
dimensions, the rows whose remaining norm there could still matter at the
current threshold; what a row's norm covers is left out. Scores grow block by
block, rows that can't reach the threshold any more are dropped, and only the
others are scored in full. Thresholds start high and are lowered until every
window is full or ends.

Rows are dealt into shards of bounded size, one index each. Anchors pass by in
blocks, so neither side has to fit a task. A first look at one shard gives each
window a score that its last row reaches; the other shards stop there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dwellspark.sources.storage import write_table

SHARD_ROWS = 16384
#: Windows searched at once in a task.
_ASKED_ROWS = 256
#: Dimensions whose part of a score is added at once.
_BLOCK = 16

POSITIVES = 5
NEGATIVES = 10
#: Scores of negatives lie between these shares (per cent) of the positive's score.
WINDOW = (30, 90)


class NormIndex:
    """Rows of a shard, listed by block of dimensions in the order of their remaining norms."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        # The heaviest dimensions come first, so that little norm remains after them.
        self.dimensions = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        self.vectors = np.ascontiguousarray(vectors[order][:, self.dimensions])
        self.starts = range(0, vectors.shape[1], _BLOCK)
        left = np.cumsum((self.vectors**2)[:, ::-1], axis=1)[:, ::-1]
        # A little more than the true norms, so that rounding never hides a row.
        self.norms = np.sqrt(np.column_stack([*[left[:, s] for s in self.starts], np.zeros(len(ids))])) * (1 + 1e-9)
        self.lists = [np.argsort(-self.norms[:, b], kind="stable") for b in range(len(self.starts))]

    def reaching(self, asked: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may reach the threshold of any vector asked for, and all exact scores of these rows."""
        asked = asked[:, self.dimensions]
        left = np.sqrt(np.column_stack([(asked[:, s:] ** 2).sum(axis=1) for s in [*self.starts, asked.shape[1]]])) * (1 + 1e-9)
        needed = (thresholds / np.maximum(left[:, 0], 1e-300)).min(initial=np.inf)
        if needed <= 0:
            rows = np.arange(len(self.ids))
            return rows, asked @ self.vectors.T
        scores = np.zeros((len(asked), len(self.ids)))
        alive, covered = np.ones(len(self.ids), bool), np.zeros(len(self.ids), bool)
        for b, start in enumerate(self.starts):
            rows = self.lists[b]
            rows = rows[: np.searchsorted(-self.norms[rows, b], -needed, side="right")]
            rows = rows[alive[rows]]
            # A row that the index leaves out from here on keeps the score it has, unless it never had one.
            alive[rows] = False
            covered |= alive & (b > 0)
            part = slice(start, start + _BLOCK)
            scores[:, rows] += asked[:, part] @ self.vectors[rows, part].T
            most = scores[:, rows] + left[:, [b + 1]] * self.norms[rows, b + 1]
            alive[:] = False
            alive[rows[(most >= thresholds[:, None] - 1e-6).any(axis=0)]] = True
        rows = np.flatnonzero(alive | covered)
        return rows, asked @ self.vectors[rows].T

    def best(self, ids: np.ndarray, labels: np.ndarray, asked: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best rows of each window of scores: number of the window, row, score. Ties go to smaller ids."""
        top = np.sqrt((asked**2).sum(axis=1)) * self.norms[:, 0].max(initial=0)
        cut, step = np.minimum(high, top), top / 8 + 1
        open_, found = np.arange(len(ids)), []
        while len(open_):
            cut[open_] = np.maximum(cut[open_] - step[open_], low[open_])
            cut[open_[cut[open_] < -top[open_]]] = -np.inf
            step[open_] *= 2
            rows, scores = self.reaching(asked[open_], cut[open_])
            fits = (scores >= cut[open_, None]) & (scores <= high[open_, None]) & (self.ids[rows] != ids[open_, None])
            fits &= (self.labels[rows] == labels[open_, None]) == same_label
            scores = np.where(fits, scores, -np.inf)
            ended = (fits.sum(axis=1) >= k) | (cut[open_] <= low[open_])
            found.append(self._first(open_[ended], rows, scores[ended], k))
            open_ = open_[~ended]
        return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))

    @staticmethod
    def _first(windows: np.ndarray, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        last = np.full(len(windows), -np.inf)
        if len(rows) > k:
            last = np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k]
        window, row = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
        values = scores[window, row]
        order = np.lexsort((row, -values, window))
        window, row, values = window[order], row[order], values[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        kept = place < k
        return windows[window[kept]], rows[row[kept]], values[kept]


def _dense(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(dealt: DataFrame, asked: DataFrame, n_shards: int, width: int, k: int, same_label: bool) -> DataFrame:
    """Best rows of each shard for the windows sent there: window, vec_id, score.

    ``dealt`` has shard, vec_id, label and vector; ``asked`` also window, low and high.
    """
    schema = "window long, vec_id long, score long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, index = [], None
        for batch in batches:
            n_own = batch.column("window").null_count
            if n_own:
                own.append(batch.slice(0, n_own))
            for start in range(n_own, len(batch), _ASKED_ROWS):
                index = index or _index(own, width)
                part = batch.slice(start, _ASKED_ROWS)
                ids, labels, low, high = (part.column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label", "low", "high"))
                window, row, score = index.best(ids, labels, _dense(part.column("vector"), width), low, high, k, same_label)
                yield pa.RecordBatch.from_arrays(
                    [part.column("window").take(pa.array(window)), pa.array(index.ids[row]), pa.array(score.astype(np.int64))],
                    names=["window", "vec_id", "score"])

    rows = dealt.select("shard", F.lit(None).cast("long").alias("window"), "vec_id", "label", "vector",
                        F.lit(0.0).alias("low"), F.lit(0.0).alias("high"))
    both = rows.unionByName(asked.select(rows.columns)).repartitionById(n_shards, F.col("shard").cast("int"))
    return both.sortWithinPartitions(F.asc_nulls_first("window")).mapInArrow(scan, schema)


def _index(batches: list[pa.RecordBatch], width: int) -> NormIndex:
    if not batches:
        return NormIndex(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, width)))
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    return NormIndex(*[rows.column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label")],
                     _dense(rows.column("vector"), width))


def window_search(rows: DataFrame, windows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows whose score lies in a window: window, rank (from 1), vec_id, score.

    ``rows`` has vec_id, label and vector. ``windows`` adds window (a unique
    number), low and high; vec_id, label and vector are then those of the
    vector asked for. It finds no row with its own vec_id, and only rows with
    its label, or only others.
    """
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, windows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    n_shards = -(-size["n"] // SHARD_ROWS) or 1
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))
    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "window", "rank", "vec_id", "score")

    # Every window looks at one shard first, each at another, so that no task gets all of them.
    first = F.pmod(F.xxhash64("window"), F.lit(n_shards))
    start = write_table(ranked(_search(dealt, windows.withColumn("shard", first), n_shards, width, k, same_label)))
    if n_shards == 1:
        return start
    floors = start.where(F.col("rank") == k).select("window", F.col("score").cast("double").alias("floor"))
    shards = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long")))
    asked = windows.join(floors, "window", "left").withColumn("low", F.greatest("low", "floor")).withColumn("shard", shards)
    found = _search(dealt, asked.where(F.col("shard") != first), n_shards, width, k, same_label)
    return ranked(start.drop("rank").unionByName(found))


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """Hard negatives of every anchor and positive, by inner product.

    ``vectors`` has vec_id, label and vector (array<double> of whole numbers);
    ``anchor`` tells which rows are anchors. The positives of an anchor are the
    best other rows of its label. The negatives of a positive are the best rows
    of other labels whose score lies within ``window``, per cent of the
    positive's score, so a positive with a score below zero has none. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Rows with a null in any of the three columns, or a component that is null
    or not finite, take no part. Of rows that share a vec_id, the one with the least label and vector counts. Shorter
    vectors count as filled up with zeros, ties go to the smaller vec_id, other
    columns are ignored, and an empty table gives no rows. Scores are exact
    while they stay below 2**53.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector",
                            anchor.alias("is_anchor")).dropna(subset=["vec_id", "label", "vector"])
    usable = usable.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = write_table(usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
                       .select("vec_id", "row.*"))
    anchors = rows.where("is_anchor")
    pool = rows.drop("is_anchor")
    everything = [F.lit(sign * float("inf")).alias(name) for sign, name in ((-1, "low"), (1, "high"))]
    found = window_search(pool, anchors.select(F.col("vec_id").alias("window"), "vec_id", "label", "vector", *everything),
                          positives, same_label=True)
    found = write_table(found.select(F.col("window").alias("anchor_id"), F.col("vec_id").alias("positive_id"),
                                     F.col("score").alias("positive_score")))
    # Positives with equal scores share a window.
    low, high = window
    windows = found.where("positive_score >= 0").select("anchor_id", "positive_score").distinct().select(
        F.monotonically_increasing_id().alias("window"), "anchor_id", "positive_score",
        F.ceil(F.col("positive_score") * low / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * high / 100).cast("double").alias("high"))
    windows = write_table(windows)
    asked = windows.join(anchors, F.col("anchor_id") == F.col("vec_id")).select(
        "window", "vec_id", "label", "vector", "low", "high")
    hard = window_search(pool, asked, negatives, same_label=False)
    return (
        found.join(windows.select("window", "anchor_id", "positive_score"), ["anchor_id", "positive_score"])
        .join(hard.select("window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")), "window")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )

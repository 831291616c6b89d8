"""Removal of long passages that an earlier document already holds.

Documents are parsed relative to one another, as in relative Lempel-Ziv coding:
a text becomes a sequence of blocks that are either copied from an earlier
document or literal. Block borders depend on the words alone (on the least
16-word hash among the neighbours), so copies of a passage fall into the same
blocks wherever they stand, and one hash per block finds them in one shuffle.
Neighbouring copied blocks form a factor. At the ends of a factor a block is
copied in part; only blocks that meet another with the same border hash can be
such, and their windows are compared one by one.

Every step is an aggregate or an equality join over hashes, so a passage that a
third of all documents share is never gathered, and nothing is capped. The few
hashes that hold a notable share of all rows are joined apart, where the rows
lie. Blocks are compared only under the same border, so two of them pass for one
only if both hashes agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.batches import hash_strings, split_words, text_chunks, word_codes
from dwellspark.sources.storage import materialize, write_table

WINDOW = 50
_GRAM = 16
#: A hash that holds more than one in so many rows is joined apart; there are fewer of them than this.
_FREQUENT_SHARE = 2000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Hasher:
    """Hashes of any run of words, from prefix sums of a polynomial."""

    def __init__(self, words: pa.Array) -> None:
        codes, distinct = word_codes(words)
        n = len(codes)
        self.up = np.cumprod(np.full(n + 1, _BASE), dtype=np.uint64)
        self.down = np.cumprod(np.full(n + 1, _INVERSE), dtype=np.uint64)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(hash_strings(distinct)[codes] * self.up[:n], out=self.prefix[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = (self.prefix[end] - self.prefix[start]) * self.down[start]
        return _mixed(total + (end - start).astype(np.uint64))


def _block_hashes(hasher: _Hasher, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Blocks of windows that share their least gram: text number, start, windows, border hash, content hash."""
    gram = min(_GRAM, window)
    starts_per_text = np.maximum(np.diff(offsets) - window + 1, 0)
    owner = np.repeat(np.arange(len(starts_per_text)), starts_per_text)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(starts_per_text) - starts_per_text, starts_per_text)
    place = start + offsets[owner]
    at = np.arange(max(offsets[-1] - gram + 1, 0))
    least, width, need = hasher(at, at + gram), 1, window - gram + 1
    while width < need:
        step = min(width, need - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    border = least[place]
    first = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (np.diff(border.view(np.int64)) != 0)][: len(place)])
    n = np.diff(np.r_[first, len(place)])
    return owner[first], start[first], n, border[first], hasher(place[first], place[first] + n + window - 1)


def _blocks(docs: DataFrame, window: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            offsets, words = split_words(part.column("text"))
            owner, start, n, border, content = _block_hashes(_Hasher(words), offsets, window)
            rows = part.select(["doc_id", "text_hash"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(start, pa.int32()), pa.array(n, pa.int32()),
                 pa.array(border.view(np.int64)), pa.array(content.view(np.int64))],
                names=["doc_id", "text_hash", "start", "n", "border", "content"],
            )

    schema = "doc_id long, text_hash long, start int, n int, border long, content long"
    return docs.where("doc_id is not null").mapInArrow(scan, schema)


def _join_counted(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, whose ``count`` says how many rows each of its keys has.

    A frequent key would bring all its rows into one task. Fewer than
    ``_FREQUENT_SHARE`` keys can be frequent, so these are sent to the rows.
    """
    table = materialize(table)
    limit = table.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") * _FREQUENT_SHARE > limit
    frequent, rare = table.where(often).drop("count"), table.where(~often).drop("count")
    others = rows.join(F.broadcast(frequent.select(*keys)), keys, "left_anti")
    here = rows.join(F.broadcast(frequent), keys, "inner" if how == "left" else how)
    return here.unionByName(others.join(rare, keys, how))


def _windows(blocks_of_docs: DataFrame, window: int) -> DataFrame:
    """Hash every window of the listed blocks: doc_id, text_hash, start, content."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            offsets, words = split_words(part.column("text"))
            owner, start, n = _listed(part.column("blocks"))
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            owner, start = np.repeat(owner, n), np.repeat(start, n) + within
            place = offsets[owner] + start
            content = _Hasher(words)(place, place + window)
            rows = part.select(["doc_id", "text_hash"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(start, pa.int32()), pa.array(content.view(np.int64))],
                names=["doc_id", "text_hash", "start", "content"],
            )

    return blocks_of_docs.mapInArrow(scan, "doc_id long, text_hash long, start int, content long")


def _listed(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Row number and fields of each entry of a column of lists of integer structs."""
    rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten()
    return rows, *(field.to_numpy(zero_copy_only=False).astype(np.int64) for field in flat.flatten())


def _per_document(blocks: DataFrame) -> DataFrame:
    """The blocks of a document in one list, which is no longer than its text."""
    return blocks.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n")).alias("blocks"))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word spans (doc_id, text_hash, start, n) covered by windows of an earlier document.

    ``docs`` has doc_id, text_hash and text. Spans may overlap.
    """
    parsed = write_table(_blocks(docs, window))
    # Most borders occur once; their blocks are literal and go no further.
    shared = parsed.groupBy("border").count().where("count > 1")
    blocks = write_table(_join_counted(parsed, shared, ["border"], "left_semi"))
    passage = ["border", "content"]
    holders = [F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("count")]
    contents = write_table(blocks.groupBy(*passage).agg(*holders))
    partly = contents.groupBy("border").agg(F.count("*").alias("count"), F.lit(True).alias("partly")).where("count > 1")
    known = (
        _join_counted(contents.withColumnRenamed("count", "blocks"), partly, ["border"], "left")
        .where("partly or last_id > first_id").withColumnRenamed("blocks", "count")
        .select(*passage, "first_id", F.coalesce("partly", F.lit(False)).alias("partly"), "count")
    )
    met = materialize(_join_counted(blocks, known, passage).where("partly or doc_id > first_id")
                      .select("doc_id", "text_hash", "start", "n", (F.col("doc_id") > F.col("first_id")).alias("copied")))
    open_blocks = _per_document(met.where("not copied"))
    windows = materialize(_windows(docs.join(open_blocks, ["doc_id", "text_hash"]), window))
    earliest = windows.groupBy("content").agg(*holders).where("last_id > first_id").drop("last_id")
    copied = _join_counted(windows, earliest, ["content"]).where("doc_id > first_id")
    return met.where("copied").select("doc_id", "text_hash", "start", (F.col("n") + window - 1).alias("n")).unionByName(
        copied.select("doc_id", "text_hash", "start", F.lit(window).alias("n"))
    )


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Texts without the passages that a document with a smaller doc_id holds.

    A word goes if any ``window`` consecutive words around it also stand in a
    document with a smaller doc_id. Returns doc_id, n_words, n_removed and
    kept_text (the remaining words joined by single spaces), one row per row of
    ``docs``. Null and blank texts have no words. Rows without a doc_id come
    before nobody and keep all words; rows that repeat a doc_id don't count as
    earlier than one another. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"),
                       F.col(text).alias("text"))
    spans = _per_document(repeated_spans(rows, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            offsets, words = split_words(part.column("text"))
            owner, start, n = _listed(part.column("blocks"))
            begin = offsets[owner] + start
            change = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + n, minlength=len(words) + 1)
            kept = np.cumsum(change[:-1]) == 0
            left = np.r_[0, np.cumsum(kept)][offsets]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
            total = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(total), pa.array(total - np.diff(left)), texts],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    joined = rows.join(spans, ["doc_id", "text_hash"], "left").select("doc_id", "text", "blocks")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")

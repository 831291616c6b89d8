"""Runs of periodic words: a phrase that a text repeats over and over.

A run with period q is a longest stretch in which words q apart are equal. All
runs of a text follow from its suffix array: neighbouring suffixes are joined
into classes in the order of decreasing common prefix. When two positions
become neighbours within a class, and their distance q fits into their common
prefix, they start a run of period q. No smaller period can be missed, as it
would have put another position between them before.

Every text is handled whole and by itself, in one task. Only texts that repeat
a phrase of the least common prefix need a suffix array; that test is exact.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.batches import split_words, text_chunks, word_codes

#: A run has at least so many words, and repeats its period at least so often.
LEAST_WORDS = 24
LEAST_REPEATS = 3
_RUN = "struct<start:long,length:long,period:long>"


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number pairs of ranks in their order; equal pairs get equal numbers from 0."""
    return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1].astype(np.int64)


def _repeats(codes: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Texts in which some phrase of ``width`` words, a power of two, occurs twice."""
    at, rank = np.arange(len(codes)), codes
    length = 1
    while True:
        keys = np.unique(owner[at] * (rank.max(initial=0) + 1) + rank, return_inverse=True, return_counts=True)
        often = keys[2][keys[1]] > 1
        at, rank = at[often], keys[1][often]
        if length == width or not len(at):
            return np.unique(owner[at])
        # A longer phrase repeats only if both its halves do.
        second = np.searchsorted(at, at + length)
        second[second == len(at)] = 0
        whole = at[second] == at + length
        whole &= owner[at[second]] == owner[at]
        at, rank = at[whole], _pairs(rank[whole], rank[second[whole]])
        length *= 2


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and the common prefix of each with the one before it."""
    n = len(codes)
    rank, length, levels = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1, []
    while True:
        levels.append(rank.astype(np.int32) if n < 1 << 31 else rank)
        if rank.max(initial=0) == n - 1 or length >= n:
            break
        after = np.zeros(n, np.int64)
        after[: n - length] = rank[length:] + 1
        rank, length = _pairs(rank, after), 2 * length
    order = np.argsort(rank, kind="stable")
    one, two = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for k in reversed(range(len(levels))):
        # Phrases that end with the text have a rank of their own, so equal ranks mean equal words.
        inside = np.maximum(one, two) + (1 << k) <= n
        same = np.zeros(len(one), bool)
        same[inside] = levels[k][one[inside]] == levels[k][two[inside]]
        for moved in (common, one, two):
            moved[same] += 1 << k
    return order, np.concatenate([[0], common])[:n]


def word_runs(codes: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's word codes, by start and period."""
    order, common = suffix_array(codes)
    least = least_common(least_words, least_repeats)
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    places, words, runs = order.tolist(), codes.tolist(), set()
    # A class is a range of the suffix array, known by both ends, with its positions in order.
    classes: dict[int, tuple[int, int, list[int]]] = {}

    def start_run(i: int, j: int, shared: int) -> None:
        period, length = j - i, j - i + shared
        if length >= max(least_words, least_repeats * period) and (i == 0 or words[i - 1] != words[j - 1]):
            runs.add((i, length, period))

    for edge, shared in zip(edges.tolist(), common[edges].tolist(), strict=True):
        low, _, few = classes.get(edge - 1) or (edge - 1, edge - 1, [places[edge - 1]])
        _, high, many = classes.get(edge) or (edge, edge, [places[edge]])
        if len(few) > len(many):
            few, many = many, few
        for position in few:
            insort(many, position)
        last = -1
        for k, position in enumerate(few):
            at = bisect_left(many, position)
            if at and many[at - 1] != last:
                start_run(many[at - 1], position, shared)
            if at + 1 < len(many) and (k + 1 == len(few) or many[at + 1] != few[k + 1]):
                start_run(position, many[at + 1], shared)
            last = position
        classes[low] = classes[high] = low, high, many
    return sorted(runs, key=lambda run: (run[0], run[2]))


def least_common(least_words: int, least_repeats: int) -> int:
    """Words that the suffixes at the start of a run, one period apart, have in common at least."""
    return min(max(least_words, least_repeats * q) - q for q in range(1, least_words + 1))


def find_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Runs of every whole text, and the text with each run cut down to its first period.

    Returns doc_id, runs (array of start, length and period in words, by start
    and period) and collapsed_text (the other words, joined by single spaces),
    one row per row of ``docs``. A word goes if any run holds it after that
    run's first period. Null and blank texts have no runs and an empty
    collapsed text. Repeated rows are kept, other columns ignored.
    """
    if least_words < 2 or least_repeats < 3:
        raise ValueError("runs have two words and three periods at least")
    phrase = 1 << (least_common(least_words, least_repeats).bit_length() - 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            offsets, words = split_words(part.column("text"))
            codes, _ = word_codes(words)
            owner = np.repeat(np.arange(len(part)), np.diff(offsets))
            change = np.zeros(len(codes) + 1, np.int64)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(part))]
            for k in _repeats(codes, owner, phrase).tolist():
                runs[k] = word_runs(codes[offsets[k] : offsets[k + 1]], least_words, least_repeats)
                for start, length, period in runs[k]:
                    change[offsets[k] + start + period] += 1
                    change[offsets[k] + start + length] -= 1
            kept = np.cumsum(change[:-1]) == 0
            left = np.r_[0, np.cumsum(kept)][offsets]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
            flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
            fields = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], names=["start", "length", "period"])
            ends = np.cumsum([0, *map(len, runs)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields), texts],
                names=["doc_id", "runs", "collapsed_text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, runs array<{_RUN}>, collapsed_text string")

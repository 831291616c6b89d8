"""Fingerprints that stay alike when parts of a text change, by context-triggered piecewise hashing.

A hash rolls over the bytes of a text. Where its low bits are all ones, a chunk
ends, so borders depend on the bytes around them alone and come back in step
after a change. Each chunk adds a few digits to the signature. A fingerprint
holds two signatures, for chunks of about 2**k bytes and for chunks twice as
long, and reads ``k:signature:signature``. Two fingerprints are compared by the
edit distance of the signatures that belong to the same chunk size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.batches import text_bytes, text_chunks

#: Bytes that decide whether a chunk ends.
CONTEXT = 7
#: A text gets the longest chunks that cut it so often, if any do.
LEAST_CUTS = 16
#: Chunks of a signature; the last one takes the rest of the text.
MOST_CHUNKS = 64
_LEVELS = 40
_READ_BYTES = 1 << 20


def _end_levels(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each byte the number of low ones of the rolling hash that ends there; texts don't see each other."""
    rolled = np.zeros(len(data), np.uint64)
    for back in range(CONTEXT):
        rolled[back:] += (data[: len(data) - back].astype(np.uint64) + np.uint64(1)) * np.uint64(pow(0x9E3779B97F4A7C15, back + 1, 1 << 64))
    rolled ^= rolled >> np.uint64(29)
    rolled *= np.uint64(0xBF58476D1CE4E5B9)
    rolled ^= rolled >> np.uint64(32)
    lowest_zero = ~rolled & (rolled + np.uint64(1))
    levels = np.minimum(np.log2(np.maximum(lowest_zero, np.uint64(1)).astype(float)), _LEVELS).astype(np.int8)
    for back in range(CONTEXT - 1):
        at = starts + back
        levels[at[at < len(data)]] = 0
    return levels


def _signature(data: bytes, ends: np.ndarray) -> str:
    """Four hexadecimal digits per chunk, of 15 bits so that each is a character of its own in UTF-16."""
    cuts = [0, *(ends[: MOST_CHUNKS - 1] + 1).tolist()]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    return "".join(f"{xxhash.xxh64_intdigest(data[a:b]) & 0x7FFF:04x}" for a, b in zip(cuts, cuts[1:], strict=False))


def text_fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of each text; null texts count as empty."""
    offsets, data = text_bytes(texts)
    levels = _end_levels(data, offsets[:-1])
    out = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        own, piece = levels[start:end], data[start:end].tobytes()
        cuts = np.cumsum(np.bincount(own, minlength=_LEVELS + 1)[::-1])[::-1]
        k = max(int(np.flatnonzero(cuts >= LEAST_CUTS)[-1]), 1) if cuts[0] >= LEAST_CUTS else 1
        ends = np.flatnonzero(own >= k)
        out.append(f"{k}:{_signature(piece, ends)}:{_signature(piece, ends[own[ends] > k])}")
    return out


def fingerprint_texts(docs: DataFrame, text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """doc_id and fingerprint of every whole text, one row per row of ``docs``.

    Equal texts have equal fingerprints. Null texts count as empty and repeated
    rows are kept. The columns named in ``carry`` are passed on, others ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, size=_READ_BYTES):
            prints = pa.array(text_fingerprints(part.column("text")), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), prints, *[part.column(f"carried_{c}") for c in carry]],
                                             names=["doc_id", "fingerprint", *carry])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                       *[F.col(c).alias(f"carried_{c}") for c in carry])
    kinds = dict(docs.dtypes)
    return rows.mapInArrow(scan, ", ".join(["doc_id long", "fingerprint string", *[f"`{c}` {kinds[c]}" for c in carry]]))


def likeness(one: Column, two: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if either is null.

    It is the share of chunks that need no edit to turn one signature into the
    other. Texts whose chunk sizes differ by more than a factor of two aren't
    comparable and give 0.
    """
    a, b = F.split(one, ":"), F.split(two, ":")
    finer = a[0].cast("int") - b[0].cast("int")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y), F.lit(4)) / 4
        x, y = (F.decode(F.unhex(s), "UTF-16BE") for s in (x, y))
        return 1 - F.levenshtein(x, y) / longest

    return (
        F.when(one == two, 1.0)
        .when(finer == 0, F.greatest(alike(a[1], b[1]), alike(a[2], b[2])))
        .when(finer == 1, alike(a[1], b[2])).when(finer == -1, alike(a[2], b[1]))
        .when(finer.isNotNull(), 0.0)
    )

"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints at most three bits apart meet at a value that differs from one
of them in at most one bit and from the other in at most two. So every
fingerprint emits the values around it, equal values are brought together by one
shuffle, and all that meet there are linked. A value has few neighbours by
geometry, so no group is large, however many near copies a document has.

Emitting costs hundreds of values per fingerprint. An exact test comes first:
three differing bits leave at least five of the eight bytes as they are, so a
fingerprint that shares no five bytes with another has no partner and emits
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dwellspark.llm.batches import joined_words, split_words, text_chunks
from dwellspark.operators.components import connected_components
from dwellspark.sources.storage import materialize

BITS = 64
RADIUS = 3
HASH_SEED = 42
_SLICE = 1 << 17
#: Fingerprints of a task that emits the values around them.
_EMITTED_ROWS = 8192


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def text_fingerprints(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """SimHash of each text as unsigned 64-bit integers; texts without words give zero."""
    offsets, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    joined = joined_words(words)
    ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    digest = xxhash.xxh64_intdigest
    out = np.zeros(len(texts), np.uint64)
    counts = np.zeros((len(texts), BITS), np.int64)
    n_words = np.diff(offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), n_shingles)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    first = offsets[owner] + within
    last = np.minimum(first + shingle, offsets[owner + 1]) - 1
    for low in range(0, len(owner), _SLICE):
        part = slice(low, low + _SLICE)
        begin, end = starts[first[part]].tolist(), ends[last[part]].tolist()
        hashes = np.fromiter(
            (digest(joined[a:b], HASH_SEED) for a, b in zip(begin, end, strict=True)), np.uint64, len(begin)
        )
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        edges = np.flatnonzero(np.diff(owner[part], prepend=-1))
        for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(bits)], strict=True):
            counts[owner[low + a]] += np.add.reduce(bits[a:b], axis=0, dtype=np.uint32)
    weights = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    out |= ((counts * 2 > n_shingles[:, None]) * weights).sum(axis=1, dtype=np.uint64)
    return out


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (as a signed long) and the hash of the text, one row per document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "text"):
            prints = text_fingerprints(part.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(prints), part.column("text_hash")],
                names=["doc_id", "fp", "text_hash"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(F.col(text)).alias("text_hash"))
    return rows.mapInArrow(scan, "doc_id long, fp long, text_hash long")


def _spread(prints: DataFrame) -> DataFrame:
    """Deal stored fingerprints evenly, as each becomes hundreds of rows."""
    return prints.repartition(-(-prints.count() // _EMITTED_ROWS) or 1)


def _masks(flips: list[tuple[int, ...]]) -> Column:
    return F.array(*[F.lit(_signed(sum(1 << p for p in positions))) for positions in flips])


def _with_possible_partner(prints: DataFrame) -> DataFrame:
    """Fingerprints that share five of their eight bytes with another, as all do that have one within three bits."""
    same = F.array(*[F.lit(_signed(sum(0xFF << 8 * byte for byte in kept))) for kept in combinations(range(BITS // 8), BITS // 8 - RADIUS)])
    keys = _spread(prints).select("fp", F.posexplode(same).alias("place", "mask"))
    keys = keys.select("fp", F.xxhash64("place", F.col("fp").bitwiseAND(F.col("mask"))).alias("key"))
    # The least and the greatest owner of a key differ exactly when it has more than one.
    owners = Window.partitionBy("key")
    shared = keys.select("fp", F.min("fp").over(owners).alias("a"), F.max("fp").over(owners).alias("b"))
    return shared.where("a < b").select("fp").distinct()


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most three bits apart.

    Everyone emits itself and its 64 one-bit variants. A pair that is three bits
    apart differs in parity, and two of its three bits lie in the same half, so
    only even fingerprints emit two-bit variants, and only within a half. All
    owners of a value are linked to its least owner within one bit.
    """
    near = _masks([(), *[(p,) for p in range(BITS)]])
    half = BITS // 2
    far = _masks([p for side in (0, half) for p in combinations(range(side, side + half), 2)])
    even = F.bit_count("fp") % 2 == 0
    chosen = _spread(materialize(_with_possible_partner(prints)))
    close = chosen.select("fp", F.explode(near).alias("mask"), F.lit(True).alias("close"))
    wide = chosen.where(even).select("fp", F.explode(far).alias("mask"), F.lit(False).alias("close"))
    met = close.unionByName(wide).select(F.col("fp").bitwiseXOR(F.col("mask")).alias("value"), "fp", "close")
    centre = F.min(F.when(F.col("close"), F.col("fp")))
    owners = met.groupBy("value").agg(centre.alias("b"), F.collect_list("fp").alias("owners"))
    return (
        owners.where(F.col("b").isNotNull() & (F.size("owners") > 1))
        .select(F.explode("owners").alias("a"), "b").where("a != b").distinct()
    )


def near_duplicates(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id, the
    smallest doc_id that can be reached over links of at most three differing
    bits. Null and blank texts have fingerprint zero and link like any other.
    Rows without a doc_id get their group's id, or null if nobody there has one.
    Repeated rows are kept, other columns ignored; an empty table gives no rows.
    """
    rows = _grouped(docs, text, shingle)
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, text: str, shingle: int) -> DataFrame:
    rows = materialize(fingerprints(docs, text, shingle))
    prints = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    links = fingerprint_links(prints.select("fp"))
    roots = connected_components(links)
    named = (
        prints.join(roots.select(F.col("node").alias("fp"), "root"), "fp", "left")
        .withColumn("root", F.coalesce("root", "fp"))
    )
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = materialize(named.join(smallest, "root").select("fp", "root", "component_id"))
    return rows.join(groups, "fp")


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Keep one document of each group: the one with the smallest doc_id.

    Rows without a doc_id stay only where no row of the group has one. Among
    rows with the same doc_id, the least hash of the text decides; exact repeats
    count as one. All columns of ``docs`` are returned.
    """
    rows = _grouped(docs, text, shingle)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    keep = rows.groupBy("root").agg(F.min(order).alias("k")).select("k.*")
    copies = rows.groupBy("doc_id", "text_hash").count()
    keep = materialize(
        keep.join(copies, keep.doc_id.eqNullSafe(copies.doc_id) & (keep.text_hash == copies.text_hash))
        .select(keep.doc_id.alias("_keep_id"), keep.text_hash.alias("_keep_hash"), (F.col("count") > 1).alias("_twice"))
    )
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("_keep_id")) & (F.xxhash64(docs[text]) == F.col("_keep_hash"))
    once = docs.join(keep.where("not _twice"), same, "left_semi")
    twice = docs.join(keep.where("_twice"), same, "left_semi")
    if keep.where("_twice").isEmpty():
        return once
    return once.unionByName(twice.dropDuplicates(["doc_id", text]))

"""Quality classifier: a factorisation machine over words, structure and metadata.

Hashed words, binned statistics of a text's structure and binned numeric
metadata are the features. Every feature has a weight and a short vector; the
dot products of all pairs of vectors are summed in linear time as half of the
square of the sum minus the sum of the squares. The model is fitted on a bounded
sample of labelled rows and scores every whole text where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.batches import hash_strings, split_words, text_bytes, text_chunks, word_codes

#: Labelled rows that a fit takes at most; they are chosen by a hash of their id.
MAX_EXAMPLES = 8000
WORD_BUCKETS = 1 << 14
_BINS = 32
_FACTORS = 8

#: Characters by class; letters and all bytes above U+007F are in class 0.
_CLASSES = {
    1: "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    2: "0123456789",
    3: "#*$%&|<>~^=+@_/\\{}[]",
    4: " \t\x0b\x0c\r",
    5: "\n",
    6: ".,;:?'\"()-",
    7: "!",
}
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _characters in _CLASSES.items():
    _CLASS_OF[list(_characters.encode())] = _number

Features = tuple[np.ndarray, np.ndarray, np.ndarray]


def _structure(texts: pa.Array, offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Statistics between 0 and 1 of every text: shares of character classes, lengths and repetition."""
    at, data = text_bytes(texts)
    classes = _CLASS_OF[data]
    counts = np.array([np.bincount(classes[a:b], minlength=8) for a, b in zip(at[:-1], at[1:], strict=True)])
    size = np.maximum(counts.sum(axis=1), 1)
    n_words = np.diff(offsets)
    distinct = np.array([len(np.unique(codes[a:b])) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
    some = np.maximum(n_words, 1)
    return np.column_stack([
        *(counts[:, 1:] / size[:, None]).T ** 0.5,
        np.log1p(n_words) / 16,
        size / some / 24,
        distinct / some,
        n_words / (counts[:, 5] + 1) / 128,
    ])


def features(batch: pa.RecordBatch, metadata: Sequence[str]) -> Features:
    """Feature numbers, their values, and the offsets at which each row's features start."""
    texts = batch.column("text")
    offsets, words = split_words(texts)
    codes, distinct = word_codes(words)
    buckets = (hash_strings(distinct) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keys, times = np.unique(owner * WORD_BUCKETS + buckets[codes], return_counts=True)
    owner, bucket = np.divmod(keys, WORD_BUCKETS)
    strength = np.log1p(times)
    norm = np.sqrt(np.bincount(owner, strength**2, len(texts)))
    extra = _structure(texts, offsets, codes)
    for name in metadata:
        value = pc.cast(batch.column(name), pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False)
        extra = np.column_stack([extra, np.where(value >= 0, (1 + np.log1p(np.maximum(value, 0))) / 32, 0)])
    bins = np.clip(extra * _BINS, 0, _BINS - 1).astype(np.int64) + np.arange(extra.shape[1]) * _BINS + WORD_BUCKETS
    owner = np.concatenate([owner, np.repeat(np.arange(len(texts)), bins.shape[1])])
    order = np.argsort(owner, kind="stable")
    index = np.concatenate([bucket, bins.ravel()])[order]
    value = np.concatenate([strength / norm[owner[: len(bucket)]], np.full(bins.size, bins.shape[1] ** -0.5)])[order]
    return index, value, np.r_[0, np.cumsum(np.bincount(owner, minlength=len(texts)))]


@dataclass
class FactorisationMachine:
    """Bias, one weight and one vector per feature, and the metadata columns it reads."""

    metadata: tuple[str, ...]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def _parts(self, rows: Features) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores, and per factor the sum of each row's vectors."""
        index, value, offsets = rows
        starts = offsets[:-1]
        raw = self.bias + np.add.reduceat(self.weights[index] * value, starts)
        total = np.empty((len(self.vectors), len(starts)))
        for k, vector in enumerate(self.vectors):
            scaled = vector[index] * value
            total[k] = np.add.reduceat(scaled, starts)
            raw += (total[k] ** 2 - np.add.reduceat(scaled**2, starts)) / 2
        return raw, total

    def scores(self, rows: Features) -> np.ndarray:
        """Probability of label 1 of each row."""
        return 1 / (1 + np.exp(-np.clip(self._parts(rows)[0], -40, 40)))

    def fit(self, rows: Features, labels: np.ndarray, rounds: int = 12, batch: int = 64, rate: float = 0.02) -> None:
        """Minimise the log loss by Adam over shuffled batches."""
        random = np.random.default_rng(7)
        index, value, offsets = rows
        parameters = np.vstack([self.weights, self.vectors])
        first, second, step = np.zeros_like(parameters), np.zeros_like(parameters), 0
        for _ in range(rounds):
            order = random.permutation(len(labels))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                sizes = np.diff(offsets)[chosen]
                ends = np.r_[0, np.cumsum(sizes)]
                at = np.repeat(offsets[chosen] - ends[:-1], sizes) + np.arange(ends[-1])
                i, x = index[at], value[at]
                self.weights, self.vectors = parameters[0], parameters[1:]
                raw, total = self._parts((i, x, ends))
                error = (1 / (1 + np.exp(-np.clip(raw, -40, 40))) - labels[chosen]) / len(chosen)
                g = np.repeat(error, sizes) * x
                slope = np.vstack([
                    np.bincount(i, g, parameters.shape[1]),
                    *[np.bincount(i, g * (np.repeat(t, sizes) - v[i] * x), parameters.shape[1])
                      for t, v in zip(total, self.vectors, strict=True)],
                ]) + 1e-5 * parameters
                step += 1
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                parameters -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
                self.bias -= rate * float(error.sum())
        self.weights, self.vectors = parameters[0], parameters[1:]


def _rows(docs: DataFrame, text: str, metadata: Sequence[str], *more: str) -> DataFrame:
    named = [F.col(name).cast("double").alias(f"m{i}") for i, name in enumerate(metadata)]
    return docs.select(*more, F.col(text).alias("text"), *named)


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", metadata: Sequence[str] = ("n_chars",),
                max_examples: int = MAX_EXAMPLES) -> FactorisationMachine:
    """Fit on at most ``max_examples`` rows of ``labels`` (doc_id, label 0 or 1) and their texts.

    Rows without an id or a label are passed over. Without any example the model
    gives every text the score 0.5; with one kind of label, scores near it.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("labelled"), F.col("label").cast("int").alias("label"))
        .where("labelled is not null and label in (0, 1)")
        .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(max_examples)
    )
    names = [f"m{i}" for i in range(len(metadata))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            index, value, offsets = features(part, names)
            starts = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("labelled"), part.column("label"), pa.ListArray.from_arrays(starts, pa.array(index, pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(value, pa.float32()))],
                names=["labelled", "label", "index", "value"],
            )

    # The sample's size is bounded by the parameter, so it may be broadcast.
    joined = _rows(docs, text, metadata, "doc_id").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    table = joined.drop("doc_id").mapInArrow(
        scan, "labelled long, label int, index array<int>, value array<float>"
    ).toArrow().sort_by([("labelled", "ascending"), ("label", "ascending")]).combine_chunks()
    n_features = WORD_BUCKETS + _BINS * (11 + len(metadata))
    start = np.random.default_rng(11).normal(0, 0.05, (_FACTORS, n_features))
    model = FactorisationMachine(tuple(metadata), 0.0, np.zeros(n_features), start)
    if table.num_rows:
        index, value = (pa.concat_arrays(table[c].chunks) for c in ("index", "value"))
        offsets = np.r_[0, np.cumsum(pc.list_value_length(index).to_numpy())].astype(np.int64)
        rows = index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy().astype(float), offsets
        model.fit(rows, table["label"].to_numpy())
    else:
        model.vectors = np.zeros_like(start)
    return model


def quality_scores(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> DataFrame:
    """Score of every whole text: doc_id, score (0 to 1, higher is better), one row per row of ``docs``.

    Null texts count as empty ones and get a score too; null metadata is a
    feature of its own. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f"m{i}" for i in range(len(shared.value.metadata))]
        for part in text_chunks(batches):
            scores = shared.value.scores(features(part, names))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    rows = _rows(docs, text, model.metadata, F.col("doc_id").cast("long").alias("doc_id"))
    return rows.mapInArrow(scan, "doc_id long, score double")


def keep_good(docs: DataFrame, model: FactorisationMachine, threshold: float, text: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``threshold``, with all their columns, in one scan."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, text):
            metadata = shared.value.metadata
            read = pa.RecordBatch.from_arrays(
                [part.column(text), *[part.column(name) for name in metadata]],
                names=["text", *[f"m{i}" for i in range(len(metadata))]],
            )
            scores = shared.value.scores(features(read, read.schema.names[1:]))
            yield part.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(scan, docs.schema)

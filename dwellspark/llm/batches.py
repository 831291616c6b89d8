"""Helpers for operators that read whole texts in Arrow batches.

Words are maximal runs of characters other than space and U+0009 to U+000D.
Texts are handled whole; a batch is cut between rows, never inside a text, so
memory is bounded by the chunk size or one text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20


def text_chunks(
    batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that the texts of each piece hold about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        cuts = np.flatnonzero(np.diff(block)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words of all texts in one array, and the offsets at which each text's words start.

    The offsets have one entry more than there are texts. A null text has no words.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = split.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    offsets = split.offsets.to_numpy()
    return before[offsets - offsets[0]], flat.filter(filled)


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number equal words alike: the code of each word, and the distinct words by code."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def joined_words(words: pa.Array) -> bytes:
    """UTF-8 bytes of all words, one space between neighbours."""
    whole = pa.ListArray.from_arrays([0, len(words)], words)
    return pc.binary_join(whole, " ")[0].as_py().encode()


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """XXH64 of each string's UTF-8 bytes."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(s, seed) for s in strings.to_numpy(zero_copy_only=False)), np.uint64, len(strings))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each slice ``values[offsets[i]:offsets[i + 1]]``; empty slices give zero."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, axis=0, dtype=values.dtype)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offsets at which each text starts."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1] or bytes(8), kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]

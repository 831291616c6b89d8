"""Byte-pair encoding and decoding of whole texts in batched numpy merge rounds.

The distinct words of a batch are encoded once. Their symbols lie in one flat
array; every round finds the rank of each neighbouring pair by binary search in
the sorted pair keys, merges the lowest-ranked pair of every word, and sets
finished words aside. The vocabulary file is read on the driver and sent to the
tasks; its size is that of the tokenizer, whatever the corpus.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from dwellspark.llm.batches import split_words, text_chunks, word_codes

_NO_RANK = np.int64(1 << 62)
#: From here on, what counts as a letter depends on a library's Unicode version.
_NEW_LETTERS = "\u0558"
#: Characters that stand for themselves when bytes are written as characters; the others follow from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _byte_characters() -> list[str]:
    others = iter(range(0x100, 0x200))
    return [chr(b if b in _PRINTABLE else next(others)) for b in range(256)]


@dataclass(frozen=True)
class WordBpe:
    """A tokenizer file with word ends, lower case and byte symbols, as sorted arrays."""

    tokens: list[str]
    special: dict[str, int]
    pattern: str
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    repeatable: np.ndarray
    inner: np.ndarray
    final: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> WordBpe:
        """Read a tokenizers JSON file; files of another kind are refused."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["end_of_word_suffix"] != "</w>" or kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("not a word-level BPE file with lower-casing and word ends")
        vocab, special = model["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in [*vocab.items(), *special.items()]:
            tokens[i] = token
        left, right, merged = (
            np.array(ids, np.int64)
            for ids in zip(*[(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], strict=True)
        )
        rank = np.arange(len(merged))
        # A merge may be applied to all its places at once if its token opens no merge of lower rank.
        opens = np.full(len(tokens), _NO_RANK)
        np.minimum.at(opens, left, rank)
        np.minimum.at(opens, right, rank)
        keys = left << 32 | right
        order = np.argsort(keys)
        characters = _byte_characters()
        return cls(
            tokens, special, split["pattern"]["Regex"], keys[order], rank[order], merged, opens[merged] > rank,
            np.array([vocab[c] for c in characters]), np.array([vocab[c + "</w>"] for c in characters]),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NO_RANK)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, given each symbol's word number in ascending order."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), _NO_RANK)
        stale = np.arange(max(len(symbols) - 1, 0))
        while len(symbols):
            stale = stale[word[stale] == word[stale + 1]]
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(first, append=len(word))
            lowest = np.minimum.reduceat(ranks, first)
            open_ = np.repeat(lowest < _NO_RANK, sizes)
            if not open_.all():
                done.append((symbols[~open_], word[~open_]))
                symbols, word, ranks = symbols[open_], word[open_], ranks[open_]
                keep = lowest < _NO_RANK
                lowest, sizes = lowest[keep], sizes[keep]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            at = self._apart(at, word, ranks)
            symbols[at] = self.merged[ranks[at]]
            ranks[at] = _NO_RANK
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            at = place[at]
            ranks[at] = _NO_RANK
            ranks[at[at > 0] - 1] = _NO_RANK
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[at - 1] = True
            stale = np.flatnonzero(changed[:-1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _apart(self, at: np.ndarray, word: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Of the places of each word's lowest pair, those that can be merged together."""
        starts = np.diff(at, prepend=-2) != 1
        run = np.flatnonzero(starts)
        nth = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
        leftmost = np.diff(word[at], prepend=-1) != 0
        return at[leftmost | (self.repeatable[ranks[at]] & (nth % 2 == 0))]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the offsets at which each word's ids start."""
        find = regex.compile(self.pattern).findall
        normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        split = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True).pre_tokenize_str
        special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pieces: list[bytes] = []
        owner: list[int] = []
        fixed: list[tuple[int, int]] = []
        for i, text in enumerate(words):
            parts = special.split(text) if special and "<" in text else (text,)
            for part in parts:
                if part in self.special:
                    fixed.append((len(pieces), self.special[part]))
                    pieces.append(b"\0")
                    owner.append(i)
                    continue
                if part.isascii():
                    found = find(part.lower())
                elif max(part) < _NEW_LETTERS:
                    found = find("".join([c.lower() for c in unicodedata.normalize("NFC", part)]))
                else:
                    found = [piece for piece, _ in split(normal(part))]
                pieces += [p.encode() for p in found]
                owner += [i] * len(found)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        for piece, token in fixed:
            symbols[ends[piece] - 1] = token
        symbols, piece = self.merge(symbols, np.repeat(np.arange(len(pieces)), sizes))
        per_word = np.bincount(np.array(owner, np.int64)[piece], minlength=len(words))
        return symbols, np.r_[0, np.cumsum(per_word)]


def encode_texts(bpe: WordBpe, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and the offsets at which each text's ids start."""
    offsets, words = split_words(texts)
    codes, distinct = word_codes(words)
    ids, at = bpe.encode_words(distinct.to_numpy(zero_copy_only=False).tolist())
    sizes = np.diff(at)[codes]
    ends = np.r_[0, np.cumsum(sizes)]
    source = np.repeat(at[codes] - ends[:-1], sizes) + np.arange(ends[-1])
    return ids[source].astype("<u4"), ends[offsets]


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Ids of every whole text: doc_id, n_tokens, ids, one row per row of ``docs``.

    ``ids`` packs the ids as little-endian unsigned 32-bit integers. Null, empty
    and blank texts have none. Special tokens written in a text get their ids;
    none are added. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordBpe.from_file(tokenizer_file))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            ids, ends = encode_texts(shared.value, part.column("text"))
            packed = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(ends)), pa.array(packed, pa.binary())],
                names=["doc_id", "n_tokens", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the text of the packed ids of every row: doc_id, n_tokens, ids, text.

    The tokenizer files that ``encode`` reads name no decoder, so tokens are
    joined by single spaces and word ends stay visible. Null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(WordBpe.from_file(tokenizer_file).tokens)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value)
        for part in text_chunks(batches, "ids"):
            packed = [x or b"" for x in part.column("ids").to_pylist()]
            ends = np.r_[0, np.cumsum([len(x) // 4 for x in packed])]
            flat = tokens.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), " ")
            yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["doc_id", "n_tokens", "ids", "text"])

    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(scan, "doc_id long, n_tokens long, ids binary, text string")

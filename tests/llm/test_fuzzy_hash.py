"""Piecewise hashing on small texts."""

import random

import pytest
from pyspark.sql import functions as F

from dwellspark.llm import fuzzy_hash


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected_likeness(one, two):
    if one == two:
        return 1.0
    (k, *a), (m, *b) = (s.split(":") for s in (one, two))
    by_size = {int(k) + i: [s[j : j + 4] for j in range(0, len(s), 4)] for i, s in enumerate(a)}
    others = {int(m) + i: [s[j : j + 4] for j in range(0, len(s), 4)] for i, s in enumerate(b)}
    return max([1 - edits(by_size[n], others[n]) / max(len(by_size[n]), len(others[n]), 1) for n in by_size.keys() & others], default=0.0)


def test_likeness_follows_the_share_that_stays(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyzé", k=pick.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(pick.choices(words, k=n)) for n in (0, 1, 5, 40, 300, 300, 3000, 60_000)]
    texts += [None, "", "a" * 100_000, "ab" * 50, "日本語" * 30, texts[5][: len(texts[5]) // 2] + texts[4], "\n" + texts[6], texts[6]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {r["doc_id"]: r["fingerprint"] for r in fuzzy_hash.fingerprint_texts(docs).collect()}
    assert len(prints) == len(texts) and max(map(len, prints.values())) < 520
    assert prints[0] == prints[8] == prints[9] == "1::" and prints[6] == prints[15]
    pairs = spark.createDataFrame([(i, j, prints[i], prints[j]) for i in prints for j in prints], "i int, j int, a string, b string")
    found = {(r["i"], r["j"]): r["near"] for r in pairs.withColumn("near", fuzzy_hash.likeness(F.col("a"), F.col("b"))).collect()}
    for (i, j), near in found.items():
        assert near == pytest.approx(expected_likeness(prints[i], prints[j])) and 0 <= near <= 1
    assert 0.3 < found[5, 13] < 0.8 and found[6, 14] > 0.9 and found[4, 5] < 0.2 and found[3, 7] == 0
    assert fuzzy_hash.fingerprint_texts(docs.limit(0)).count() == 0
    carried = fuzzy_hash.fingerprint_texts(docs.withColumn("n", F.lit(7)), carry=["n"])
    assert carried.columns == ["doc_id", "fingerprint", "n"] and carried.where("n = 7").count() == len(texts)


def test_texts_of_a_batch_do_not_see_each_other(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "same short text here").otherwise(
        F.repeat(F.col("id").cast("string"), 40)).alias("text"))
    prints = fuzzy_hash.fingerprint_texts(docs.coalesce(1)).where("doc_id % 2 = 0").select("fingerprint").distinct()
    assert prints.count() == 1

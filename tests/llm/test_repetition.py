"""Periodic runs against brute force on small texts."""

import random
import re

import numpy as np
import pytest

from dwellspark.llm import repetition


def brute_force(words, least_words, least_repeats):
    runs, seen = [], set()
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            # Periods come in ascending order, so the first to fill a stretch is its smallest.
            if j + q - i >= max(least_words, least_repeats * q) and (i, j) not in seen and not any(
                    s <= i and j + q <= s + n and q % p == 0 for s, n, p in runs):
                runs.append((i, j + q - i, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts(pick):
    out = [None, "", " \t\n", "a", "a " * 24, "a " * 23, "a b " * 12, ("a a b " * 20) + "a", "x y " * 30, "é " * 5000]
    for _ in range(150):
        words = pick.choices("abc", k=pick.randint(1, 60))
        for _ in range(pick.randint(0, 3)):
            at, phrase = pick.randint(0, len(words)), pick.choices("abcd", k=pick.randint(1, 9))
            words[at:at] = (phrase * pick.randint(2, 12))[: pick.randint(2, 60)]
        out.append("\n".join(words))
    return out


@pytest.mark.parametrize("least", [(24, 3), (2, 3), (7, 4)])
def test_runs_equal_brute_force(spark, least):
    rows = list(enumerate(texts(random.Random(least[0]))))
    rows += [rows[6], (None, rows[6][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")
    found = repetition.find_runs(docs, least_words=least[0], least_repeats=least[1]).collect()
    wanted = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(words), 1)] if len(words) == 5000 else brute_force(words, *least)
        wanted.append((i, runs, collapsed(words, runs)))
    assert sorted(((r[0], [tuple(x) for x in r[1]], r[2]) for r in found), key=str) == sorted(wanted, key=str)
    assert repetition.find_runs(docs.limit(0)).count() == 0


def test_suffix_array_and_common_prefixes():
    words = np.array([2, 1, 2, 1, 2, 1, 1])
    order, common = repetition.suffix_array(words)
    assert order.tolist() == sorted(range(7), key=lambda i: words[i:].tolist())
    assert common.tolist() == [0, 1, 1, 3, 0, 2, 4]

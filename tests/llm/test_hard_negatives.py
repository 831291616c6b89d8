"""Hard-negative mining against brute force on small rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellspark.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, window string"


def expected(rows):
    own = {}
    for vec_id, label, vector, _ in rows:
        if None in (vec_id, label, vector) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        own[vec_id] = min(own.get(vec_id, (label, vector)), (label, vector))

    def score(a, b):
        return int(sum(x * y for x, y in zip(own[a][1], own[b][1], strict=False)))

    out = set()
    for a in (i for i in own if i % 10 == 0):
        ranked = sorted((-score(a, i), i) for i in own if i != a)
        for p, positive in [x for x in ranked if own[x[1]][0] == own[a][0]][:5]:
            hard = [x for x in ranked if own[x[1]][0] != own[a][0] and 30 * -p <= 100 * -x[0] <= 90 * -p]
            out |= {(a, positive, k, n, -p, -s) for k, (s, n) in enumerate(hard[:10], 1)}
    return out


@pytest.mark.parametrize("shard_rows", [40, 10_000])
@pytest.mark.parametrize("width", [3, 40])
def test_negatives_equal_brute_force(spark, monkeypatch, shard_rows, width):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    pick = np.random.default_rng(width)
    # A third of the rows are copies of one vector, so many scores tie.
    rows = [(i, int(pick.integers(3)), [2.0] * width if i % 3 == 0 else pick.integers(-4, 9, width).astype(float).tolist(), "x")
            for i in range(300)]
    rows += [(400, 1, [1.0, 2.0], None), (410, 2, [], "x"), (411, None, [1.0], "x"), (None, 1, [1.0], "x"), (420, 1, None, "x"),
             (430, 0, [1.0, None], "x"), (440, 0, [float("nan")], "x"), (7, 0, [-9.0, 9.0], "x"), rows[20], rows[20]]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_no_rows_no_negatives(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0).count() == 0

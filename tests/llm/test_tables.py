"""Operators on URLs, vectors and sources against brute force on small rows."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellspark.llm import mixing, nearest, url_filter
from dwellspark.operators.components import connected_components

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BLOCKED = ["*spam", "*pills", "bad.org", "x.y.net"]


def judge(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if f".{host}".endswith("." + r[: r.index("/")]) and path.startswith(r[r.index("/") :])]
    rule = max(fits, key=len, default=None)
    listed = any(f".{host}".endswith("." + b) for b in BLOCKED) or any("*" + w in BLOCKED for w in re.split("[.-]", host))
    return host, path, rule, RULES[rule] if rule else "block" if listed else "allow"


@pytest.mark.parametrize("longest_list", [url_filter.MAX_LISTED, 0])
def test_urls_equal_brute_force(spark, monkeypatch, longest_list):
    monkeypatch.setattr(url_filter, "MAX_LISTED", longest_list)
    pick = random.Random(4)
    labels = ["net", "example", "com", "org", "EXAMPLE", "a", "x", "y", "bad", "spam", "pills-a", "É", "", "fr"]
    ends = ["", "/", "/en/", "/de/x", "/fr/?a", "/fr", "?x/", "#", "/e", "/en//"]
    urls = [None, "", "abc", "://", "http://", "http:///de/", "http://a://b/c", "HTTP://Example.NET/en/x?q#f"]
    urls += ["http://" + ".".join(pick.choices(labels, k=pick.randint(1, 4))) + pick.choice(ends) for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate([*urls, urls[-1]])], "page_id long, url string, key string")
    blocked = spark.createDataFrame([(b,) for b in BLOCKED], "key string")
    found = url_filter.filter_urls(pages, RULES, blocked).collect()
    assert len(found) == len(urls) + 1
    assert all(tuple(r)[1:] == judge(([*urls, urls[-1]])[r["page_id"]]) for r in found)
    assert url_filter.filter_urls(pages.limit(0), RULES, blocked).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_filter.Cascade(universe, universe.where("key like '%7'"))
    assert len(cascade.levels) > 1
    assert universe.where(cascade.contains(F.col("key")) != F.col("key").like("%7")).count() == 0


def test_filters_follow_the_list_and_not_the_corpus(spark):
    listed = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    sizes = []
    for n in (100_000, 2_000_000):
        universe = spark.range(n).select(F.concat(F.lit("k"), "id").alias("key"))
        cascade = url_filter.Cascade(universe, listed)
        assert universe.where(cascade.contains(F.col("key"))).count() == 20_000
        sizes.append(sum(len(bloom.data) for bloom in cascade.levels))
    assert sizes[0] < sizes[1] < 2.5 * sizes[0] and sizes[1] < 6 * 20_000


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 60)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 7)
    monkeypatch.setattr(nearest, "_LEAF", 8)
    values = np.random.default_rng(1)
    # A third of the rows are copies of one vector, so most scores tie.
    rows = [(i, (values.integers(-2, 3, 3) / 8).tolist() if i % 3 else [0.25, 0.25, 0.5]) for i in range(300)]
    rows += [(601, None), (602, [None, 1.0, 2.0]), (603, [float("nan")]), (604, []), (605, [1.0]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = table.select("vec_id", nearest.whole_vectors(F.col("embedding"), 1024).alias("vector"))
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    wanted = []
    for query, q in usable:
        if query % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(q, v, strict=False)), i) for i, v in usable if i != query)[:10]
            wanted += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    asked = vectors.where("vec_id % 20 = 0")
    found = nearest.top_k(vectors, asked.unionByName(asked.where("vec_id < 100")))
    assert sorted(tuple(r) for r in found.collect()) == sorted(wanted)
    assert nearest.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_mixture_keeps_to_budget_and_exponent(spark):
    pick = random.Random(8)
    sizes = {"big": 700, "mid": 150, "small": 40, None: 110}
    rows = [(i, " w" * pick.randint(1, 30), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([*rows, (2000, None, "blank")], "doc_id long, text string, source string")
    have = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in sizes}
    total = sum(have.values())
    shares = spark.createDataFrame([(n / total,) for n in have.values()], "share double")
    exponent = mixing.find_exponent(shares, 0.9, 10.0)
    power = {s: (n / total) ** exponent for s, n in have.items()}
    weights = {s: p / sum(power.values()) for s, p in power.items()}
    entropy = -sum(w * math.log(w) for w in weights.values())
    assert entropy == pytest.approx(0.9 * math.log(4), abs=1e-4)
    drawn = mixing.mix_sources(docs, entropy=0.9, max_repeats=10.0)
    got = {r["source"]: r["n"] for r in drawn.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    for source, weight in weights.items():
        assert weight * total - 31 <= got[source] <= weight * total
    # Whole epochs hold every document once.
    assert drawn.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert drawn.where("epoch = 0 and source = 'small'").count() == 40
    assert drawn.where("source = 'blank'").count() == 1
    again = mixing.resample(docs, entropy=0.9, max_repeats=10.0)
    assert again.columns == docs.columns and again.count() == drawn.count()
    assert mixing.mix_sources(docs.limit(0)).count() == mixing.resample(docs.limit(0)).count() == 0


def test_repeat_limit_comes_before_entropy(spark):
    shares = spark.createDataFrame([(0.9,), (0.09,), (0.01,)], "share double")
    exponent = mixing.find_exponent(shares, 1.0, 3.0)
    power = [s**exponent for s in (0.9, 0.09, 0.01)]
    assert max(p / sum(power) / s for p, s in zip(power, (0.9, 0.09, 0.01), strict=True)) == pytest.approx(3, abs=1e-3)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(301)} | {900: 900, 901: 900}

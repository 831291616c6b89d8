"""Market reports against DuckDB statements and hand-worked tables."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from dwellspark.operators import market

LISTING = "listing_id long, postcode string, type string, price double, area double"


def near(rows):
    return sorted(([f"{x:.9g}" if isinstance(x, float) else x for x in r] for r in rows), key=str)


@pytest.mark.parametrize("points", [30, 10_000])
def test_values_equal_all_pairs(spark, monkeypatch, points):
    monkeypatch.setattr(market, "POINTS", points)
    pick = random.Random(points)
    rows = [(i, pick.choice(["1000", "1000", "1000", "20", None]), pick.choice(["HOUSE", "APARTMENT"]),
             pick.choice([200_000.0, 1e5 * pick.random(), 3e5]), float(pick.choice([100, 100, 80, 120, 125, pick.randint(20, 300)])))
            for i in range(700)]
    rows += [(1000, "1000", None, 1.0, 100.0), (1001, "1000", "HOUSE", None, 100.0), (1002, "1000", "HOUSE", 5.0, 0.0),
             (1003, "alone", "HOUSE", 5.0, 9.0), (1004, "two", "HOUSE", 500.0, 10.0), (1005, "two", "HOUSE", 900.0, 12.0),
             (1006, "two", "HOUSE", 900.0, 12.4)]
    listings = spark.createDataFrame(rows, LISTING)
    con = duckdb.connect()
    con.register("listings", listings.toPandas())
    found = market.value_by_comparables(listings)
    assert near(map(tuple, found.collect())) == near(con.sql(market.VALUE_BY_COMPARABLES_SQL).fetchall())
    # 12.4 is too large for a home of 10 square metres, but 10 isn't too small for one of 12.4.
    assert {r["listing_id"]: r["comparables"] for r in found.where("postcode = 'two'").collect()} == {1004: 1, 1005: 2, 1006: 2}
    assert market.value_by_comparables(listings.limit(0)).count() == 0


def test_large_postcode_is_split_and_prices_scale(spark):
    rows = spark.range(100_000).select(
        F.col("id").alias("listing_id"), F.lit("1000").alias("postcode"), F.lit("HOUSE").alias("type"),
        (100_000 + F.pmod(F.xxhash64("id"), F.lit(400_000))).cast("double").alias("price"),
        (50 + F.col("id") % 200).cast("double").alias("area"))
    found = market.value_by_comparables(rows).select("listing_id", "value", "gap_pct", "comparables")
    twice = market.value_by_comparables(rows.withColumn("price", F.col("price") * 2)).select(
        "listing_id", F.col("value").alias("value2"), F.col("gap_pct").alias("gap2"))
    both = found.join(twice, "listing_id")
    assert both.count() == 100_000
    assert both.where("abs(value2 - 2 * value) > 1e-6 or abs(gap2 - gap_pct) > 1e-9").isEmpty()
    own = rows.where("area between 80 and 120 and listing_id <> 50").agg(F.expr("percentile(price / area, 0.5)"), F.count("*")).first()
    row = found.where("listing_id = 50").first()
    assert row["value"] == pytest.approx(own[0] * 100) and row["comparables"] == own[1]


def fetches(spark, rows):
    start = dt.datetime(2026, 9, 1, 12)
    schema = "listing_id long, type string, fetched_at timestamp, page_id long, reason string"
    return spark.createDataFrame([(i, t, start + dt.timedelta(days=d), k, r) for k, (i, t, d, r) in enumerate(rows)], schema)


def test_time_on_market_by_hand(spark):
    rows = [(1, "H", 0, None), (1, "H", 2, None), (2, "H", 1, None), (2, "H", 3, None), (3, "H", 0, None), (3, "H", 5, None),
            (4, "H", 0, None), (4, "H", 20, None), (5, None, 1, None), (6, "A", 0, None), (6, "H", 2, None),
            (9, "H", 9, "bad_json"), (None, "H", 0, None), (7, "H", 14, None), (None, None, 20, "http_status")]
    found = market.time_on_market(fetches(spark, rows)).collect()
    # Of six houses, 7 was seen on the first of the last seven days, so only 4 and 7 haven't ended.
    assert sorted(map(tuple, found), key=str) == sorted(
        [("H", 2, 5, 3, 0.4), ("H", 5, 2, 1, 0.2), (None, 0, 1, 1, 0.0)], key=str)


def test_time_on_market_equals_sql(spark):
    pick = random.Random(3)
    rows = [(pick.randint(1, 150), pick.choice(["H", "A", None]), pick.randint(0, 40), pick.choice([None, None, None, "bad_json"]))
            for _ in range(600)]
    table = fetches(spark, rows)
    con = duckdb.connect()
    con.register("fetches", table.toPandas())
    found = market.time_on_market(table)
    assert near(map(tuple, found.collect())) == near(con.sql(market.TIME_ON_MARKET_SQL).fetchall())
    assert market.time_on_market(table.limit(0)).count() == 0


def test_price_index_equals_sql(spark):
    pick = random.Random(5)
    start = dt.datetime(2026, 8, 31)  # a Monday
    rows = [(pick.choice([1, 2, 3, 4, 5, 6, None]), pick.choice(["H", "A", None]), start + dt.timedelta(hours=pick.randint(0, 2000)), k,
             pick.choice([None, 0.0, 100.0, 120.0, 90.5])) for k, _ in enumerate(range(60))]
    rows += [(99, "lone", start + dt.timedelta(days=1), 900, 5.0), (98, "gap", start, 901, 100.0), (98, "gap", start + dt.timedelta(days=28), 902, 150.0)]
    table = spark.createDataFrame(rows, "listing_id long, type string, fetched_at timestamp, page_id long, price double")
    con = duckdb.connect()
    con.register("fetches", table.toPandas())
    found = market.asking_price_index(table)
    assert near(map(tuple, found.collect())) == near(con.sql(market.ASKING_PRICE_INDEX_SQL).fetchall())
    # A price holds until the next fetch; a listing of one week affects nothing.
    assert [(r["listings"], r["change"], r["index"]) for r in found.where("type = 'gap'").orderBy("week").collect()] == [
        (1, 1.0, 100.0)] * 3 + [(1, pytest.approx(1.5), pytest.approx(150))]
    assert found.where("type = 'lone'").isEmpty() and market.asking_price_index(table.limit(0)).count() == 0


def test_drift_by_hand(spark):
    schema = "kind string, size double, gone int"
    new = spark.createDataFrame([("a", 1.0, None), ("a", 2.0, None), (None, 3.0, None), ("b", None, None)], schema)
    old = spark.createDataFrame([("a", 2.0, 1), ("A", 2.5, 2)], schema)
    for one, other in ((new, old), (old, new)):
        found = {r["column_name"]: r["drift"] for r in market.feature_drift(one, other, ("kind",), ("size", "gone")).collect()}
        # Half of 0 + 0.25 + 0.25 + 0.5; up to 1 lie a third of the new sizes and no old ones.
        assert found == {"kind": 0.5, "size": pytest.approx(1 / 3), "gone": None}
    assert {r["drift"] for r in market.feature_drift(old, old, ("kind",), ("size",)).collect()} == {0.0}
    assert {r["drift"] for r in market.feature_drift(old, old.limit(0), ("kind",), ("size",)).collect()} == {None}


def test_listings_are_read_once_for_their_comparables(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(price):
        read.add(1)
        return price

    rows = spark.createDataFrame([(i, "1000", "HOUSE", 100.0 + i, 50.0) for i in range(30)],
                                 "listing_id long, postcode string, type string, price double, area double")
    rows = rows.withColumn("price", F.udf(counted, "double").asNondeterministic()("price"))
    assert len(market.value_by_comparables(rows).collect()) == 30
    assert read.value == 30

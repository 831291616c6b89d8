"""History operators, CSV round trips and streaming restarts against direct computations."""

import datetime as dt
import glob
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from dwellspark.operators import extract as E
from dwellspark.operators import history as HI
from dwellspark.operators import reports as R
from dwellspark.plans import listings
from dwellspark.schema import DETAIL_PAGES_SCHEMA, LISTING_COLUMNS, LISTING_ROWS_SCHEMA, TYPED_ROWS_SCHEMA
from dwellspark.sources.tables import read_stored_pages
from dwellspark.streaming import jobs as S
from dwellspark.streaming.keyed_table import KeyedTable


def _records(spark, rows):
    schema = "listing_id bigint, page_id bigint, fetched_at timestamp, price double"
    return spark.createDataFrame(rows, schema)


def test_price_history_and_drops(spark):
    t = [dt.datetime(2026, 9, d) for d in range(1, 6)]
    recs = _records(spark, [(1, 10, t[0], 100.0), (1, 11, t[1], 100.0), (1, 12, t[2], 90.0),
                            (1, 13, t[3], None), (1, 9, t[4], 95.0), (2, 20, t[0], 50.0)])
    hist = {(r.listing_id, r.version): r for r in HI.listing_price_history(recs).collect()}
    assert [hist[(1, v)].price for v in (1, 2, 3, 4)] == [100.0, 90.0, None, 95.0]
    assert hist[(1, 1)].fetches == 2 and hist[(1, 1)].valid_to == t[2] and hist[(1, 4)].valid_to is None
    drops = {r.listing_id: r for r in HI.price_drops(recs).collect()}
    assert set(drops) == {1} and drops[1].first_price == 100.0 and drops[1].last_price == 95.0
    alerts = HI.price_drop_alerts(recs).collect()
    assert [(r.page_id, r.old_price, r.new_price) for r in alerts] == [(12, 100.0, 90.0)]


def test_relisted_groups_match_brute_force(spark):
    rows = [(1, "1000", "HOUSE", 2, 100.0), (2, "1000", "HOUSE", 2, 100.9), (3, "1000", "HOUSE", 2, 101.8),
            (4, "1000", "HOUSE", 2, 103.0), (5, "1000", "HOUSE", 3, 100.0), (5, "2000", "FLAT", 1, 40.0),
            (6, "2000", "FLAT", 1, 41.0), (7, "2000", "FLAT", 1, 42.5), (8, "3000", None, 1, 10.0),
            (9, "3000", None, 1, 10.0)]
    df = spark.createDataFrame(rows, "listing_id bigint, postcode string, type string, bedrooms int, area double")
    got = {r.listing_id: (r.group_id, r.group_size) for r in HI.relisted_property_groups(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if a[0] != b[0] and a[2] is not None and a[1:4] == b[1:4] and abs(a[4] - b[4]) <= 1.0:
                parent[find(a[0])] = find(b[0])
    groups = {}
    for a in rows:
        groups.setdefault(find(a[0]), set()).add(a[0])
    expected = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    assert got == expected


def test_top_k_and_sample_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).select(F.lit("p").alias("postcode"), F.col("id").alias("listing_id"),
                                     (F.col("id") % 97).cast("double").alias("price"))
    top = R.top_priced_per_postcode(df.repartition(7)).orderBy("rank").collect()
    brute = sorted(df.collect(), key=lambda r: (-r.price, r.listing_id))[:3]
    assert [r.listing_id for r in top] == [r.listing_id for r in brute]
    a = {tuple(r) for r in R.sample_listings(df.repartition(3), 0.1, 42).collect()}
    b = {tuple(r) for r in R.sample_listings(df.repartition(11), 0.1, 42).collect()}
    assert a == b and 120 < len(a) < 280


def test_exact_quantiles_match_interpolation(spark):
    pick = random.Random(2)
    groups = {"a": [1.0, 2.0, 2.0, 5.0, 9.0, 10.0], None: [7.0], "b": [-3.0, -2.5, -0.001, 0.0, 0.0, 1e-9, 4.0, float("inf")],
              "c": [round(pick.lognormvariate(12, 1), 2) for _ in range(3000)] + [250_000.0] * 2000}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "type string, price double")
    got = {(r.type, r.p): (r.price, r.n) for r in R.exact_quantiles(df, ["type"], "price", [0.25, 0.5, 0.75]).collect()}
    assert len(got) == 12
    for (g, p), (q, n) in got.items():
        values = sorted(groups[g])
        pos = p * (len(values) - 1)
        lo, hi = values[int(pos)], values[min(int(pos) + 1, len(values) - 1)]
        assert n == len(values) and q == pytest.approx(lo + (pos - int(pos)) * (hi - lo) if pos % 1 else lo)


def test_ranges_ascend_with_their_values(spark):
    values = sorted({s * m * 2.0**e for s in (-1, 1) for e in (-1000, -3, 0, 17, 1000) for m in (1 - 2**-53, 1, 1.0004, 1.5)} | {0.0})
    found = spark.createDataFrame([(v,) for v in values], "v double").select("v", R.value_range(F.col("v")).alias("r")).collect()
    assert [r.r for r in sorted(found)] == sorted(r.r for r in found)


def test_outliers_lie_outside_the_fences(spark):
    rows = [("H", i, float(p)) for i, p in enumerate([10, 11, 12, 13, 14, 17.5, 17.6, 7])] + [(None, 9, 5.0), (None, 9, 5.0), (None, 8, 6.0)]
    found = R.price_outliers(spark.createDataFrame(rows, "type string, listing_id long, price double"))
    # Quartiles of the houses are 10.75 and 14.875, so the fences are 4.5625 and 21.0625; the others' are all 5 to 5.5.
    assert found.count() == 0
    far = spark.createDataFrame([*rows, ("H", 20, 40.0), ("H", 20, 40.0)], "type string, listing_id long, price double")
    found = [tuple(r) for r in R.price_outliers(far).collect()]
    assert found == [("H", 20, 40.0, 11.25, pytest.approx(17.575))] * 2


def test_merge_prefers_batch_then_newest_then_price(spark):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TYPED_ROWS_SCHEMA.fields[1:])
    base = {c: None for c in LISTING_COLUMNS}

    def row(**kw):
        d = dict(base, **kw)
        return tuple(d[c] for c in LISTING_COLUMNS)

    t1, t2 = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 4)
    store = spark.createDataFrame([row(listing_id=1, price=10.0) + (t1,), row(listing_id=1, price=5.0) + (t2,),
                                   row(listing_id=2, price=7.0) + (t1,), row(listing_id=None, price=1.0) + (t1,)],
                                  schema + ", loaded_at timestamp")
    batch = spark.createDataFrame([row(listing_id=2, price=None), row(listing_id=2, price=3.0)], schema)
    got = {r.listing_id: (r.price, r.source) for r in HI.merge_listings(store, batch).collect()}
    assert got == {1: (5.0, "store"), 2: (3.0, "batch")}


def test_stream_extraction_restart_equals_batch(spark, data_dir, scratch):
    pages = read_stored_pages(spark, f"{data_dir}/sf0.001")
    source = scratch + "/pages"
    for i in range(4):
        pages.where(F.col("page_id") % 4 == i).write.parquet(f"{source}/part{i}")
    flat = scratch + "/flat"
    for i in range(4):
        spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(f"{source}/part{i}").coalesce(1).write.mode(
            "append").parquet(flat)
    out = scratch + "/out"
    first = S.stream_extract_listings(spark, flat, out, max_files_per_trigger=2)
    again = S.stream_extract_listings(spark, flat, out, max_files_per_trigger=2)
    expected = E.accepted_records(pages).select(*S.ACCEPTED_COLUMNS)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert first.count() == again.count()
    latest = S.stream_latest_listing_state(spark, flat, scratch + "/state", max_files_per_trigger=1)
    batch_latest = HI.latest_listing_state(E.accepted_records(pages))
    assert sorted(map(tuple, latest.collect()), key=repr) == sorted(map(tuple, batch_latest.collect()), key=repr)


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    rows = spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    table = KeyedTable(spark, scratch + "/t", "k", rows.schema, buckets=8)
    assert table.read().count() == 0
    assert table.upsert(rows, 0) == list(range(8))
    one = spark.createDataFrame([(7, "new"), (2000, "new")], rows.schema)
    (bucket,) = table.upsert(one.where("k = 7"), 1)
    assert len(glob.glob(f"{scratch}/t/v=1/bucket=*")) == 1
    # The version that was replaced is gone, the others stand.
    assert sorted(glob.glob(f"{scratch}/t/v=0/bucket=*")) == [f"{scratch}/t/v=0/bucket={b}" for b in range(8) if b != bucket]
    for _ in range(2):
        KeyedTable(spark, scratch + "/t", "k", rows.schema, buckets=8).upsert(one.where("k = 2000"), 2)
    assert table.read().count() == 1001
    assert {r.k for r in table.read().where("v = 'new'").collect()} == {7, 2000}


def _page_stream(spark, path, batches):
    """Write made-up detail pages, one file per batch in the given order: (listing_id, day, price) or None for a failed fetch."""
    number = 0
    for at, batch in enumerate(batches):
        rows = []
        for fetch in batch:
            number += 1
            if fetch is None:
                rows.append((number, "u", 500, None, dt.datetime(2026, 9, 1)))
                continue
            listing, day, price = fetch
            payload = json.dumps({"id": listing, "price": {"mainValue": price}, "property": {"location": {"postalCode": str(number)}}})
            html = "<script></script>" * 11 + f"<script>window.classified = {payload};</script>"
            rows.append((number, "u", 200, html, dt.datetime(2026, 9, day)))
        spark.createDataFrame(rows, DETAIL_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        for file in glob.glob(f"{path}/*.parquet"):
            if os.stat(file).st_mtime > 10_000:
                os.utime(file, (at, at))


def test_late_rows_change_alerts_and_first_sightings(spark, scratch):
    path = scratch + "/pages"
    batches = [[(1, 1, 100), (1, 5, 80), (2, 3, 50), None], [(1, 3, 70), (2, 9, 40)], [(2, 1, 45), (3, 2, 0), (1, 5, 60)]]
    _page_stream(spark, path, batches)
    found = S.stream_price_drop_alerts(spark, path, scratch + "/alerts", max_files_per_trigger=1).collect()
    # The drop of listing 1 from 100 to 80 is withdrawn for one to 70; two fetches at once follow by page.
    assert sorted((r.listing_id, r.old_price, r.new_price) for r in found) == [(1, 80.0, 60.0), (1, 100.0, 70.0), (2, 50.0, 40.0)]
    batch = HI.price_drop_alerts(E.accepted_records(spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(path)))
    assert sorted(map(tuple, found)) == sorted(map(tuple, batch.collect()))
    first = S.stream_first_seen_listings(spark, path, scratch + "/first", max_files_per_trigger=1).collect()
    assert {r.listing_id: (r.first_fetched_at.day, r.page_id, r.price) for r in first} == {1: (1, 1, 100.0), 2: (1, 7, 45.0), 3: (2, 8, None)}
    # A restart finds nothing new and changes nothing.
    again = S.stream_first_seen_listings(spark, path, scratch + "/first", max_files_per_trigger=1).collect()
    assert sorted(again) == sorted(first)


def test_hours_are_counted_once_the_watermark_has_passed(spark, scratch):
    def fetch(page, hour, minute, status):
        time = dt.datetime(2026, 9, 1, hour, minute)
        return tuple({"page_id": page, "url": "u", "status": status, "fetched_at": time}.get(f.name) for f in DETAIL_PAGES_SCHEMA.fields)

    batches = [[fetch(1, 1, 0, 200), fetch(2, 1, 59, 404), fetch(3, 2, 0, 404), fetch(4, 10, 0, 404)],
               [fetch(5, 1, 30, 404), fetch(6, 5, 0, 404), fetch(7, 20, 0, 200)]]
    for rows in batches:
        spark.createDataFrame(rows, DETAIL_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/pages")
        counts = S.stream_hourly_outcomes(spark, scratch + "/pages", scratch + "/out", watermark="6 hours")
    # Page 5 came too late to count, and the hour of page 7 is still open.
    assert sorted((r.hour.hour, r.outcome, r.pages) for r in counts.collect()) == [
        (1, "http_status", 1), (1, "no_script", 1), (2, "http_status", 1), (5, "http_status", 1), (10, "http_status", 1)]


def test_streamed_and_exported_listings_equal_the_cleaned_table(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    expected = sorted(map(tuple, listings.cleaned_table(spark, tables).collect()), key=repr)
    exported = listings.export_cleaned_by_type(spark, tables)
    assert expected and sorted(map(tuple, exported.collect()), key=repr) == expected
    lines = spark.read.schema(LISTING_ROWS_SCHEMA).parquet(f"{tables}/listing_rows.parquet")
    lines.repartition(3).write.parquet(scratch + "/lines")
    streamed = S.stream_clean_listings(spark, scratch + "/lines", scratch + "/out", max_files_per_trigger=1)
    assert sorted(map(tuple, streamed.collect()), key=repr) == expected

"""Jobs on small made-up inputs with the rows they must give."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellspark.operators import clean as K
from dwellspark.operators import crawl as C
from dwellspark.operators import history as HI
from dwellspark.operators import reports as R
from dwellspark.plans import crawl, daily
from dwellspark.plans import history as H
from dwellspark.schema import LISTING_COLUMNS, TYPED_ROWS_SCHEMA
from dwellspark.sources.files import make_folder


def typed_rows(spark, rows):
    """Typed listing rows from (run_day, listing_id, price, area); other columns are null."""
    full = [tuple({"run_day": d, "listing_id": i, "price": p, "area": a, "postcode": "1000", "type": "HOUSE", "bedrooms": 2}
                  .get(f.name) for f in TYPED_ROWS_SCHEMA.fields) for d, i, p, a in rows]
    return spark.createDataFrame(full, TYPED_ROWS_SCHEMA)


def test_search_urls_cover_the_page_range(spark):
    rows = [("house", "http://h.example/s?p={page}", "house/", 2, 4), ("flat", "u{page}", "flat/", 3, 2)]
    categories = spark.createDataFrame(rows, "category string, url_template string, link_needle string, first_page int, last_page int")
    assert [(r.page, r.url) for r in C.search_urls(categories).orderBy("page").collect()] == [
        (p, f"http://h.example/s?p={p}") for p in (2, 3, 4)]


def test_payload_paths_are_listed_to_any_depth(spark):
    deep = {"end": 0}
    for _ in range(40):
        deep = {"k": deep}
    texts = [json.dumps({"a": {"b": None, "c": "", "d": [], "e": {}, "f": "false"}, "x": False}), json.dumps(deep)]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(F.parse_json("t").alias("parsed"))
    found = {r.path: (r.pages, r.nulls, r.falsy) for r in C.payload_key_inventory(parsed).collect()}
    assert found["k." * 40 + "end"] == (1, 0, 1) and len(found) == 7 + 41
    assert [found[p] for p in ("a", "a.b", "a.c", "a.d", "a.e", "a.f", "x")] == [
        (1, 0, 0), (1, 1, 0), (1, 0, 1), (1, 0, 1), (1, 0, 1), (1, 0, 0), (1, 0, 1)]


def test_long_chains_form_one_group(spark):
    day = dt.date(2026, 9, 1)
    rows = [(day, 1000 - i, 5.0, 10.0 + i) for i in range(150)] + [(day, 5000, 5.0, 900.0)]
    # Neighbours in the chain share an id, so that links run through ids as well as areas.
    found = HI.relisted_property_groups(typed_rows(spark, rows)).collect()
    assert len(found) == 150 and {(r.group_id, r.group_size) for r in found} == {(851, 150)}


def test_distinct_listings_are_exact_for_small_days(spark):
    days = [dt.date(2026, 9, 1), dt.date(2026, 9, 2)]
    rows = [(days[0], i % 100, 1.0, 1.0) for i in range(250)] + [(days[1], None, 1.0, 1.0), (days[1], 7, 1.0, 1.0)]
    found = {r.run_day: (r.listings, r.rows) for r in R.approx_distinct_listings_by_day(typed_rows(spark, rows)).collect()}
    assert found == {days[0]: (100, 250), days[1]: (1, 1)}


def test_only_missing_markers_are_left_out_of_postcodes(spark):
    rows = [(v,) for v in ["1000.0", "1000", "NA", "", "nan", "None", None]]
    found = R.approx_top_postcodes(spark.createDataFrame(rows, "postcode string"))
    assert {r.postcode: r.rows for r in found.collect()} == {"1000": 2, "NA": 1}


def test_delisted_listings_scan_the_pages_once(spark):
    def at(day):
        return dt.datetime(2026, 9, day, 12)

    store = spark.createDataFrame([(i, at(1)) for i in (1, 2, 3, 3)] + [(None, at(1))], "listing_id bigint, loaded_at timestamp")
    fetches = [(1, None, at(19)), (2, None, at(3)), (2, "bad_json", at(20)), (9, None, at(20)), (None, "no_script", at(20))]
    analyzed = spark.createDataFrame(fetches, "listing_id bigint, reason string, fetched_at timestamp")
    found = {r.listing_id: r.last_fetched_at for r in HI.delisted_listings(store, analyzed).collect()}
    assert found == {2: at(3), 3: None}


def test_refresh_writes_unseen_rows_once(spark, scratch):
    day = dt.date(2026, 9, 1)
    old = typed_rows(spark, [(day, 1, 1.0, 1.0), (day, None, None, 2.0)]).select(*LISTING_COLUMNS)
    old.write.parquet(f"{scratch}/h/batch=stored")
    batch = typed_rows(spark, [(day, 1, 1.0, 1.0), (day, 2, 1.0, 1.0), (day, 2, 1.0, 1.0), (day, None, None, 2.0)])
    for _ in range(2):
        assert H.refresh_history(spark, batch, "b1", f"{scratch}/h").count() == 3
        assert spark.read.parquet(f"{scratch}/h/batch=b1").count() == 1


def test_history_resumes_after_a_stop_at_any_point(spark, scratch):
    days = [dt.date(2026, 9, d) for d in (1, 2, 3)]
    rows = [(days[0], 1, 1.0, 1.0), (days[1], 1, 1.0, 1.0), (days[1], 2, 1.0, 1.0), (days[2], None, 3.0, 1.0), (days[2], 2, 1.0, 1.0)]
    typed = typed_rows(spark, rows)
    whole = sorted((tuple(r) for r in H.rebuild_history(spark, typed, f"{scratch}/a").collect()), key=str)
    assert sorted(str(r[-1]) for r in whole) == [str(d) for d in days]
    # A first attempt that stopped while it was writing left a folder without data files.
    make_folder(spark, f"{scratch}/b/history/first_run_day=2026-09-01")
    assert H.rebuild_history(spark, typed.where("run_day < '2026-09-02'"), f"{scratch}/b").count() == 1
    again = H.rebuild_history(spark, typed, f"{scratch}/b").collect()
    assert sorted((tuple(r) for r in again), key=str) == whole


def test_daily_run_reports_one_row_and_can_be_repeated(spark, data_dir, scratch):
    settings = {"maxIter": 2, "maxDepth": 2}
    first = daily.run_day(spark, f"{data_dir}/sf0.001", scratch, settings).collect()
    again = daily.run_day(spark, f"{data_dir}/sf0.001", scratch, settings).collect()
    assert len(first) == 1 and first == again and first[0].raw_rows > 0 and first[0].mae > 0
    cleaned = spark.read.parquet(f"{scratch}/{first[0].run_day}/cleaned")
    assert first[0].cleaned_rows == cleaned.count() and K.table_shape(cleaned).count() == 1


def test_each_field_keeps_its_newest_value(spark):
    def rows(*given):
        full = [tuple(dict(zip(("listing_id", "at", "price", "postcode", "garden"), g, strict=True)).get(c) for c in [*LISTING_COLUMNS, "at"]) for g in given]
        return spark.createDataFrame(full, T.StructType([*TYPED_ROWS_SCHEMA.fields[1:], T.StructField("at", T.TimestampType())]))

    day = [dt.datetime(2026, 9, d) for d in range(1, 5)]
    pages = rows((1, day[1], 100.0, "", None), (1, day[0], 90.0, "10", True), (None, day[3], 1.0, "x", None))
    csv = rows((1, day[1], 500.0, "20", False), (2, day[1], float("nan"), None, None))
    store = rows((1, day[2], None, None, None), (2, day[0], 7.0, " a ", True), (2, day[0], 8.0, " B ", False))
    found = {r.listing_id: r for r in HI.consolidate({"p": pages, "c": csv, "a": store.unionByName(store)}).collect()}
    assert {i: (r.price, r.postcode, r.garden, r.sources) for i, r in found.items()} == {
        1: (100.0, "20", False, ["a", "c", "p"]), 2: (8.0, " a ", True, ["a", "c"])}


def test_combining_analyses_the_pages_once(spark, data_dir, monkeypatch):
    calls, analyze = [], crawl.E.analyze_pages
    monkeypatch.setattr(crawl.E, "analyze_pages", lambda pages, **options: calls.append(1) or analyze(pages, **options))
    assert crawl.combine_listings(spark, f"{data_dir}/sf0.001").count() > 0
    assert len(calls) == 1

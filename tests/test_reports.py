"""Reports on small made-up inputs with the rows they must give."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dwellspark.operators import crawl as C
from dwellspark.operators import history as HI
from dwellspark.operators import reports as R
from dwellspark.plans import crawl
from dwellspark.schema import CLEAN_SCHEMA, LISTING_COLUMNS, LISTING_ROWS_SCHEMA, TYPED_ROWS_SCHEMA

DAY = [dt.date(2026, 9, d) for d in range(1, 5)]
TIME = [dt.datetime(2026, 9, d, 23) for d in range(1, 5)]


def rows(spark, schema, *given):
    """Rows from dictionaries; columns that aren't named are null."""
    return spark.createDataFrame([tuple(g.get(f.name) for f in schema.fields) for g in given], schema)


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def links(spark):
    """Kept links of two pages."""
    kept = [(1, "house", "a"), (1, "house", "a"), (1, "house", "b"), (2, "house", "a"), (2, "house", "c")]
    return spark.createDataFrame(kept, "search_page_id long, category string, href string")


@pytest.fixture(scope="module")
def fetches(spark):
    """Analysed fetches of the linked URLs but ``b``, and of one that nobody links to."""
    stored = [("a", 10, None), ("a", 11, "http_status"), ("c", 12, "bad_json"), ("z", 13, None), (None, 14, None)]
    return spark.createDataFrame(stored, "url string, page_id long, reason string")


def test_crawl_funnel_counts_links_and_pairs(spark, links, fetches):
    categories = spark.createDataFrame([("house",), ("flat",)], "category string")
    names = ("category", "links", "distinct_links", "accepted", "not_fetched", "http_status", "no_script", "bad_json", "missing_key")
    assert found(C.funnel_counts(links, fetches, categories), *names) == [("flat", *[0] * 8), ("house", 5, 3, 3, 1, 3, 0, 1, 0)]


def test_page_coverage_counts_each_link_once(spark, links, fetches):
    pages = spark.createDataFrame([(1, "house", 1), (2, "house", 2), (3, "house", 1)], "search_page_id long, category string, page int")
    categories = spark.createDataFrame([("house", "")], "category string, link_needle string")
    # Links of a category without a needle are anchors only.
    every = links.unionByName(links.where("search_page_id = 2").withColumn("category", F.lit("other")))
    names = ("search_page_id", "anchors", "listing_links", "distinct_listing_links", "fetched", "accepted")
    assert found(C.search_page_coverage(pages, every, categories, fetches), *names) == [(1, 3, 3, 2, 1, 1), (2, 4, 2, 2, 2, 1), (3, 0, 0, 0, 0, 0)]


def test_link_reports_read_the_pages_once(spark, data_dir):
    def scans(report):
        return report(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString().count("Relation [")

    # Search pages, detail pages and the categories, which are read twice.
    assert scans(crawl.crawl_funnel) == 4
    # Detail pages, categories, names of the search pages, and their stored links for both counts.
    assert scans(crawl.search_page_coverage) == 5


def test_top_links_rank_by_pages_then_occurrences(links):
    assert found(C.top_linked_listings(links, 2)) == [(1, "a", 2, 3), (2, "b", 1, 1)]


def test_outcomes_by_day(spark):
    fetches = spark.createDataFrame([(TIME[0], None), (TIME[0], None), (TIME[0], "bad_json"), (TIME[1], "no_script")], "fetched_at timestamp, reason string")
    assert found(C.reject_reasons_by_day(fetches)) == [
        (DAY[0], "accepted", 2, 2 / 3), (DAY[0], "bad_json", 1, 1 / 3), (DAY[1], "no_script", 1, 1.0)]


def test_fill_rates_by_category(spark):
    table = rows(spark, TYPED_ROWS_SCHEMA, {"type": "HOUSE", "price": 1.0}, {"type": "House"}, {"type": None, "price": 2.0})
    rates = C.field_fill_rates(table)
    assert found(rates.where("field = 'price'")) == [("house", "price", 2, 1, 0.5), ("unknown", "price", 1, 1, 1.0)]
    assert rates.count() == 2 * len(LISTING_COLUMNS)


def test_conflicting_ids_name_the_columns_that_differ(spark):
    same = {"listing_id": 1, "price": 5.0, "type": "HOUSE", "garden": 1}
    table = rows(spark, CLEAN_SCHEMA, same, {**same, "price": 7.0, "type": None}, {**same, "listing_id": 2}, {"price": 1.0}, {"price": 2.0})
    assert found(R.conflicting_listing_ids(table)) == [(1, 2, 2, 5.0, 7.0, ["type", "price"])]


def test_first_seen_and_new_listings(spark):
    one, two = {"listing_id": 1, "type": "HOUSE"}, {"listing_id": 2, "type": "HOUSE"}
    table = rows(spark, TYPED_ROWS_SCHEMA, *[{**r, "run_day": d} for r, d in
                                             ((one, DAY[1]), (one, DAY[0]), (one, DAY[0]), (two, DAY[1]), ({"listing_id": 1, "type": "FLAT"}, DAY[2]), ({}, DAY[0]))])
    assert found(R.first_seen_rows(table), "listing_id", "type", "first_run_day", "run_count") == sorted(
        [(1, "HOUSE", DAY[0], 2), (2, "HOUSE", DAY[1], 1), (1, "FLAT", DAY[2], 1), (None, None, DAY[0], 1)], key=str)
    assert found(R.new_listings_by_day(table)) == [(DAY[0], "HOUSE", 1), (DAY[1], "HOUSE", 1)]


def test_quantile_sketch_returns_prices_of_each_type(spark):
    table = rows(spark, CLEAN_SCHEMA, *[{"type": "HOUSE", "price": float(p)} for p in range(1, 101)], {"type": None, "price": 3.0})
    quantiles = {(r.type, r.p): (r.price, r.rows) for r in R.approx_price_quantiles_by_type(table).collect()}
    assert len(quantiles) == 10 and quantiles[None, 0.9] == (3.0, 1)
    assert all(abs(quantiles["HOUSE", p][0] - 100 * p) <= 1 for p in (0.1, 0.25, 0.5, 0.75, 0.9))


@pytest.fixture(scope="module")
def text_rows(spark):
    good = {"run_day": DAY[0], "postcode": "1000.0", "price": "5", "area": "2.0", "bedrooms": "2", "listing_id": "7"}
    return rows(spark, LISTING_ROWS_SCHEMA, good, {**good, "price": "five", "garden": "maybe"}, {**good, "postcode": "10 AB", "price": "nan"}, {})


def test_bad_values_are_set_aside_and_counted(text_rows):
    bad = R.quarantine_bad_values(text_rows)
    assert found(bad, "price", "bad_columns") == [("five", ["price", "garden"])]
    profile = {r.column_name: tuple(r)[1:] for r in R.column_profile(text_rows).collect()}
    assert len(profile) == 20 and profile["price"] == (4, 2, 2, 1, 4) and profile["kitchen"] == (4, 4, 0, 0, None)


def test_postcode_shapes(text_rows):
    assert found(R.postcode_format_report(text_rows)) == [("9999.9", 2, True), ("99_AA", 1, False), ("missing", 1, False)]


def test_broken_rules_are_listed(spark):
    good = {"run_day": DAY[0], "postcode": "1000", "price": 5.0, "area": 2.0, "bedrooms": 2, "listing_id": 7}
    table = rows(spark, TYPED_ROWS_SCHEMA, good, {**good, "postcode": "10 b", "area": None}, {"run_day": DAY[1]})
    assert found(R.validate_listing_rows(table)) == [
        (DAY[0], 7, ["no_area", "postcode_letters"]), (DAY[1], None, ["no_price", "no_area", "no_bedrooms", "no_postcode", "no_id"])]


def test_failed_latest_fetch_needs_an_earlier_success(spark):
    fetches = [("a", 1, 200, None, TIME[0]), ("a", 2, 500, "http_status", TIME[1]), ("b", 3, 404, "http_status", TIME[1]),
               ("c", 4, 500, "http_status", TIME[0]), ("c", 5, 200, None, TIME[1]), ("d", 7, 200, "bad_json", TIME[0]), ("d", 6, 200, None, TIME[0])]
    table = spark.createDataFrame(fetches, "url string, page_id long, status int, reason string, fetched_at timestamp")
    assert found(HI.failed_latest_fetch(table)) == [("a", 2, 500, "http_status", TIME[0]), ("d", 7, 200, "bad_json", TIME[0])]


def test_store_and_crawl_prices_that_differ(spark):
    store = spark.createDataFrame([(1, 5.0, TIME[0]), (1, 6.0, TIME[1]), (2, 5.0, TIME[0]), (3, None, TIME[0]), (4, 1.0, TIME[0])],
                                  "listing_id long, price double, loaded_at timestamp")
    crawl = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 9.0)], "listing_id long, price double")
    assert found(HI.store_vs_crawl_mismatch(store, crawl)) == [(1, 6.0, 5.0, -1.0), (3, None, 9.0, None)]

"""Recovery of rejected pages and the plan of the next crawl, on made-up pages."""

import datetime as dt
import json
import os

from dwellspark.operators import extract as E
from dwellspark.plans import crawl

PAGES = "page_id long, url string, status int, html string, fetched_at timestamp"
PAYLOAD = json.dumps({"id": 7, "price": {"mainValue": 5}, "property": {"type": "HOUSE", "location": {"postalCode": "10 A"}}})


def page(*scripts, before=11):
    return "<html>" + "<script>x</script>" * before + "".join(f"<script>{s}</script>" for s in scripts) + "</html>"


def test_each_kind_of_misplaced_payload(spark):
    good = f"window.classified = {PAYLOAD};"
    cases = [
        (200, page(good), None),  # accepted, so nothing to recover
        (200, page(good[:-1]), "bad_json"),  # no final semicolon
        (200, page("other();", good), "bad_json"),  # one script too many
        (200, page(good, before=3), "no_script"),  # too few scripts
        (200, page("window.classified = {};", "window . classified\n=" + PAYLOAD), "missing_key"),  # the second one counts
        (200, page(good[:-1], good.replace("HOUSE", "FLAT"), before=0), "no_script"),  # the first one counts
        (200, page("more(); " + good, before=0), None),  # doesn't start with the payload
        (200, page(good + ";", before=0), None),  # only one semicolon may end it
        (200, page(good.replace("window", "Window"), before=0), None),
        (200, page(good.replace(".", "_", 1), before=0), None),  # the dot is no wildcard here
        (200, page(good[:-4] + ";", before=0), None),  # cut off
        (200, page("window.classified = null;"), None),
        (200, f"<!-- {page(good, before=0)} -->", None),
        (404, page(good, before=0), None),
        (200, None, None),
    ]
    pages = spark.createDataFrame([(i, "u", status, html, None) for i, (status, html, _) in enumerate(cases)], PAGES)
    rows = {r["page_id"]: r for r in E.recover_rejected_pages(pages).collect()}
    assert {i: r["reason"] for i, r in rows.items()} == {i: reason for i, (_, _, reason) in enumerate(cases) if reason}
    assert all((r["listing_id"], r["price"], r["type"], r["postcode"]) == (7, 5.0, "HOUSE", "10A") for r in rows.values())
    assert E.recover_rejected_pages(pages.limit(0)).count() == 0


def test_recovered_pages_are_rejected_pages(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    recovered = crawl.recover_rejected_pages(spark, tables).select("page_id", "reason")
    assert recovered.count() > 0
    assert recovered.exceptAll(crawl.page_rejects(spark, tables).select("page_id", "reason")).isEmpty()


def test_gap_crawl_reasons(spark):
    links = ["/classified/house/new", "/classified/house/new", "//b.example/classified/house/x", "http://c.example/classified/house/ok",
             "http://c.example/classified/house/gone", "http://c.example/classified/house/busy", "/classified/house/broken",
             "/classified/house/back", "/classified/house/Back", "/other"]
    search = spark.createDataFrame(
        [(1, "house", "http://a.example/search?p=1", "".join(f"<a href='{h}'>x</a>" for h in links)), (2, "house", "http://a.example", None)],
        "search_page_id long, category string, url string, html string")
    categories = spark.createDataFrame([("house", "classified/house/")], "category string, link_needle string")
    day = [dt.datetime(2026, 9, d) for d in range(1, 5)]
    good = page(f"window.classified = {PAYLOAD};")
    fetches = [("http://c.example/classified/house/ok", 500, None, day[0]), ("http://c.example/classified/house/ok", 200, good, day[1]),
               ("http://c.example/classified/house/gone", 200, good, day[0]), ("http://c.example/classified/house/gone", 410, None, day[1]),
               ("http://c.example/classified/house/busy", 200, good, day[0]), ("http://c.example/classified/house/busy", 429, None, day[2]),
               ("http://a.example/classified/house/broken", 200, page("cut"), day[3]),
               # Of two fetches at once, the one with the greater page_id is the latest.
               ("http://a.example/classified/house/back", 503, None, day[1]), ("http://a.example/classified/house/back", 200, good, day[1]),
               ("http://a.example/unlinked", 500, None, day[1])]
    pages = spark.createDataFrame([(i, *f) for i, f in enumerate(fetches)], PAGES)
    found = {r["url"]: tuple(r)[1:] for r in E.plan_gap_crawl(search, categories, pages).collect()}
    assert found == {
        "http://a.example/classified/house/new": ("new", None, 2),
        "//b.example/classified/house/x": ("new", None, 1),
        "http://a.example/classified/house/Back": ("new", None, 1),
        "http://c.example/classified/house/busy": ("retry", day[2], 1),
        "http://a.example/classified/house/broken": ("retry", day[3], 1),
    }


def test_gap_crawl_scans_each_page_table_once(spark, data_dir):
    plan = crawl.plan_gap_crawl(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("html#") > 0 and plan.count("Relation [") == 3



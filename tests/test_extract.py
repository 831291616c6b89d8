"""Extraction from stored pages: links, payload script, JSON payload and fields."""

import json

from pyspark.sql import functions as F

from dwellspark.functions.html import scripts
from dwellspark.operators import extract as E
from dwellspark.sources.tables import read_stored_pages

SEARCH_HTML = (
    "<html><body><a href=\"/en/classified/house/1\">x</a>"
    "<A HREF='https://h.example/classified/house/2?x=1&amp;y=2'>y</A>"
    "<a name=top>no href</a>"
    "<!-- <a href=\"/classified/house/hidden\">c</a> -->"
    "<script>var s = '<a href=\"/classified/house/script\">';</script>"
    "<a class=c href=/classified/house/3>z</a>"
    "<a href=\"/en/classified/house/1\">again</a>"
    "<a href=\"/Classified/House/9\">upper</a>"
    "<a href=\"/classified/apartment/5\">other</a>"
    "</body></html>"
)


def test_extract_links_positions_quotes_entities(spark):
    pages = spark.createDataFrame([(1, "house", SEARCH_HTML), (2, "house", None)],
                                  "search_page_id bigint, category string, html string")
    rows = E.extract_links(pages).orderBy("position").collect()
    assert [r.href for r in rows] == [
        "/en/classified/house/1",
        "https://h.example/classified/house/2?x=1&y=2",
        "/classified/house/3",
        "/en/classified/house/1",
        "/Classified/House/9",
        "/classified/apartment/5",
    ]
    assert [r.position for r in rows] == list(range(6))


def test_filter_listing_links_case_sensitive_and_own_category(spark):
    pages = spark.createDataFrame([(1, "house", SEARCH_HTML), (2, "villa", SEARCH_HTML)],
                                  "search_page_id bigint, category string, html string")
    cats = spark.createDataFrame([("house", "classified/house/")], "category string, link_needle string")
    kept = E.kept_links(pages, cats).collect()
    assert sorted(r.href for r in kept) == sorted([
        "/en/classified/house/1", "https://h.example/classified/house/2?x=1&y=2",
        "/classified/house/3", "/en/classified/house/1",
    ])
    assert {r.search_page_id for r in kept} == {1}


def _page(payload_script: str, fillers: int = 11, comment: bool = True) -> str:
    parts = ["<html><head>"]
    if comment:
        parts.append("<!-- <script>commented()</script> -->")
    parts.append('<script src="/a.js"></script>')
    parts += [f"<script>var f{i} = {i};</script>" for i in range(fillers - 1)]
    parts.append(f'<script type="text/javascript">{payload_script}</script>')
    return "".join(parts) + "</head></html>"


def _payload(obj, ensure_ascii: bool = True) -> str:
    return "window.classified = " + json.dumps(obj, indent=2, ensure_ascii=ensure_ascii) + ";"


GOOD = {
    "id": 10000001, "price": {"mainValue": 250000},
    "property": {"type": "APARTMENT", "subtype": "DUPLEX", "bedroomCount": 0, "netHabitableSurface": 90,
                 "location": {"postalCode": "1011 AB"}, "kitchen": {"type": ""},
                 "building": {"facadeCount": 2, "condition": "0"}, "land": "not an object",
                 "fireplaceExists": False, "hasGarden": True, "gardenSurface": [], "hasTerrace": None,
                 "terraceSurface": {}, "hasSwimmingPool": "false"},
    "transaction": {"subtype": "BUY_REGULAR", "sale": {"isFurnished": True, "cadastralIncome": 0.0}},
}


def _analyzed(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, status int, html string, fetched_at timestamp")
    return {r.page_id: r for r in E.analyze_pages(pages).collect()}


def test_reasons_and_falsy_rules(spark):
    no_semicolon = _page(_payload(GOOD)[:-1])
    trailing = _page("window.classified = {\"property\": {}}; more();")
    rows = [
        (1, "u1", 200, _page(_payload(GOOD)), None),
        (2, "u2", 204, None, None),
        (3, "u3", 200, _page(_payload(GOOD), fillers=10), None),
        (4, "u4", 200, no_semicolon, None),
        (5, "u5", 200, _page(_payload({})), None),
        (6, "u6", 200, _page(_payload({"property": None})), None),
        (7, "u7", 200, _page("window.classified = {\"property\": NaN};"), None),
        (8, "u8", 200, trailing, None),
        (9, "u9", 200, _page(_payload([1, 2])), None),
        (10, "u10", 200, None, None),
    ]
    got = _analyzed(spark, rows)
    assert got[1].reason is None
    assert [got[i].reason for i in range(2, 11)] == [
        "http_status", "no_script", "bad_json", "missing_key", None, "bad_json", "bad_json",
        "missing_key", "no_script",
    ]
    r = got[1]
    assert r.postcode == "1011AB"  # white space is deleted inside strings too
    assert r.bedrooms is None and r.kitchen is None and r.fireplace is None
    assert r.state_of_building == "0"  # the string "0" is kept
    assert r.plot_surface is None  # a non-object on the path
    assert r.garden is True and r.garden_surface is None and r.terrace_surface is None
    assert r.terrace is None and r.furnished is True and r.cadastral_income is None
    assert r.swimmingpool is False  # the string "false" is kept and converted
    assert r.listing_id == 10000001 and r.price == 250000.0 and r.area == 90.0


def test_numeric_postcode_and_unicode_spaces(spark):
    payload = dict(GOOD, property=dict(GOOD["property"], location={"postalCode": 1000},
                                       subtype="A B C　D"))
    got = _analyzed(spark, [(1, "u", 200, _page(_payload(payload, ensure_ascii=False)), None),
                            (2, "u", 200, _page(_payload(payload)), None)])
    assert got[1].postcode == "1000"
    assert got[1].subtype == "ABCD"  # raw no-break, em and ideographic spaces are deleted
    assert got[2].subtype == "A\u00a0B\u2003C\u3000D"  # escaped ones survive the unwrap


def test_extract_payload_script_counts_external_and_skips_comments(spark):
    pages = spark.createDataFrame([(1, "u", 200, _page("PAYLOAD"), None)],
                                  "page_id bigint, url string, status int, html string, fetched_at timestamp")
    assert E.extract_payload_script(pages).first().script == "PAYLOAD"


def test_long_tags_and_unclosed_quotes_are_read(spark):
    long = "x" * 100_000
    anchor = f"<a {long} href='/p'>t</a><a data-x='{long}' href=/q>u</a><a title='open href=/r>v</a>"
    pages = spark.createDataFrame([(1, "house", anchor)], "search_page_id bigint, category string, html string")
    assert [r.href for r in E.extract_links(pages).orderBy("position").collect()][:2] == ["/p", "/q"]
    script = _page(_payload(GOOD)).replace("text/javascript", "text/javascript" + long)
    assert _analyzed(spark, [(1, "u", 200, script, None)])[1].listing_id == 10000001


def test_text_after_the_payload_makes_it_invalid(spark):
    tails = ["]", "],[1", "}", '},"b":{', ',"b":1', " 2", "x"]
    rows = [(i, "u", 200, _page('window.classified = {"property":{}}' + t + ";"), None) for i, t in enumerate(tails)]
    assert {r.reason for r in _analyzed(spark, rows).values()} == {"bad_json"}


def test_accepted_plus_rejected_is_every_page(spark, data_dir):
    pages = read_stored_pages(spark, f"{data_dir}/sf0.001")
    total = pages.count()
    assert E.extract_listings(pages).count() + E.page_rejects(pages).count() == total


def test_html_scanned_once_and_no_python_in_plan(spark, data_dir):
    pages = read_stored_pages(spark, f"{data_dir}/sf0.001")
    plan = E.extract_listings(pages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_payload_is_unwrapped_once(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, status int, html string, fetched_at timestamp")
    analyzed = E.analyze_pages(pages.union(pages.sparkSession.sql("SELECT id, 'u', 200, '<script>x</script>', now() FROM range(2)")))
    assert analyzed._jdf.queryExecution().optimizedPlan().toString().count("translate(") == 1


def test_tag_names_end_where_the_name_ends(spark):
    html = '<a-card href="/card"></a-card><A\nhref="/a">x</A><script-x>y</script-x><script>first</script><script/>'
    pages = spark.createDataFrame([(1, "house", html)], "search_page_id bigint, category string, html string")
    assert [r.href for r in E.extract_links(pages).collect()] == ["/a"]
    assert pages.select(scripts(F.col("html")).alias("s")).first().s[0] == "first"

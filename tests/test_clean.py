"""Typing and cleaning of the appended listing CSV, against rules and a DuckDB statement."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from dwellspark.functions import text as X
from dwellspark.operators import clean as K
from dwellspark.operators import reports as R
from dwellspark.schema import LISTING_COLUMNS, LISTING_ROWS_SCHEMA
from dwellspark.sources.tables import read_listing_rows


def _row(**values):
    base = {c: None for c in LISTING_ROWS_SCHEMA.names}
    base.update(values)
    return tuple(base[c] for c in LISTING_ROWS_SCHEMA.names)


def test_typing_rules(spark):
    rows = spark.createDataFrame([
        _row(postcode="Postcode", price="Price"),
        _row(postcode=None, price="2.0", bedrooms="2.0", listing_id="10000001.0", fireplace="True"),
        _row(postcode="1000.0", price="nan", bedrooms="2.5", listing_id="x", fireplace="False"),
        _row(postcode="1011 AB", price="", bedrooms="NA", garden="true", area="1e3"),
    ], LISTING_ROWS_SCHEMA)
    typed = K.read_listing_csv(rows).collect()
    assert len(typed) == 3  # the header line is dropped, the null postcode kept
    a, b, c = typed
    assert a.postcode is None and a.price == 2.0 and a.bedrooms == 2 and a.listing_id == 10000001
    assert a.fireplace is True
    assert b.postcode == "1000" and b.price is None and b.bedrooms is None and b.listing_id is None
    assert b.fireplace is False
    assert c.postcode == "1011 AB" and c.price is None and c.bedrooms is None and c.garden is None
    assert c.area == 1000.0


def test_dedupe_filters_and_fill(spark):
    schema = K.read_listing_csv(spark.createDataFrame([], LISTING_ROWS_SCHEMA)).drop("run_day").schema
    base = dict(postcode="1000", type="HOUSE", subtype="VILLA", price=1.0, bedrooms=2, area=50.0,
                listing_id=1)

    def row(**kw):
        d = {c: None for c in LISTING_COLUMNS}
        d.update(base)
        d.update(kw)
        return tuple(d[c] for c in LISTING_COLUMNS)

    df = spark.createDataFrame([
        row(), row(), row(price=2.0),  # a copy collapses, a second price stays
        row(fireplace=False),  # differs only as false against null: both stay
        row(bedrooms=None), row(postcode="1011AB"), row(postcode="1000-205"), row(postcode=None),
        row(bedrooms=0),  # zero counts as present
    ], schema)
    cleaned = K.clean(df).collect()
    assert len(cleaned) == 5
    assert sorted(r.postcode for r in cleaned) == ["1000", "1000", "1000", "1000", "1000-205"]
    assert all(r.kitchen == "NO_INFO" and r.fireplace == 0 and r.frontages == 0.0 for r in cleaned)
    assert len(K.clean(df, keep_null=True).collect()) == 6


def _duckdb_rows(tables, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listing_rows AS SELECT * FROM '{tables}/listing_rows.parquet'")
    return con.execute(sql).fetchall()


def _canon(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_clean_matches_duckdb(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = K.clean_listing_rows(read_listing_rows(spark, tables)).collect()
    expected = _duckdb_rows(tables, K.CLEAN_LISTINGS_SQL)
    assert _canon([tuple(r) for r in got]) == _canon(expected)


def test_reports_match_duckdb(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    cleaned = K.clean_listing_rows(read_listing_rows(spark, tables)).persist()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listing_rows AS SELECT * FROM '{tables}/listing_rows.parquet'")
    con.execute(f"CREATE TABLE cleaned AS {K.CLEAN_LISTINGS_SQL}")
    checks = [
        (R.price_stats_by_postcode(cleaned), R.PRICE_STATS_BY_POSTCODE_SQL),
        (R.price_per_sqm_by_subtype(cleaned), R.PRICE_PER_SQM_BY_SUBTYPE_SQL),
        (R.median_price_by_postcode(cleaned), R.MEDIAN_PRICE_BY_POSTCODE_SQL),
        (R.top_priced_per_postcode(cleaned), R.TOP_PRICED_PER_POSTCODE_SQL),
        (R.price_outliers(cleaned), R.PRICE_OUTLIERS_SQL),
    ]
    for df, sql in checks:
        assert _canon([tuple(r) for r in df.collect()]) == _canon(con.execute(sql).fetchall()), sql


def test_null_counts_and_shape(spark, data_dir):
    cleaned = K.clean_listing_rows(read_listing_rows(spark, f"{data_dir}/sf0.001"))
    counts = {r.column_name: r.missing for r in K.null_counts(cleaned).collect()}
    assert list(counts) == LISTING_COLUMNS
    assert {c for c, n in counts.items() if n} <= {"type", "subtype", "type_of_sale", "listing_id"}
    shape = K.table_shape(cleaned).first()
    assert shape.row_count == cleaned.count() and shape.column_count == 20


def test_typing_reads_each_value_few_times():
    # Long generated code is never compiled, which makes typing several times slower.
    for typed in (X.to_double, X.to_bigint, X.to_int, X.to_postcode):
        assert typed(F.col("some_value"))._jc.toString().count("some_value") <= 20

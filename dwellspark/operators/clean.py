"""Cleaning of the appended listing CSV into the modelling table.

The chain is: drop repeated header lines, type the text once, keep distinct
rows, require price, area and bedrooms, drop postcodes with letters, fill
defaults and cast. Row filters only read a row's own columns, so Catalyst
pushes them below the distinct; the distinct is the single shuffle and its
partial aggregation collapses repeated rows before they are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.functions import text as X
from dwellspark.schema import (
    CATEGORICAL_COLUMNS,
    FIELD_BY_NAME,
    FIELDS,
    LISTING_COLUMNS,
    MISSING_TOKENS,
)

HEADER_COLUMN = "postcode"
HEADER_VALUE = "Postcode"


def drop_header_rows(rows: DataFrame, column: str = HEADER_COLUMN, header: str = HEADER_VALUE) -> DataFrame:
    """Remove lines whose ``column`` holds exactly the header title; null stays."""
    return rows.where(~F.col(column).eqNullSafe(F.lit(header)))


def type_listing_rows(rows: DataFrame) -> DataFrame:
    """Type the twenty text columns; other columns (such as run_day) pass through."""
    others = [c for c in rows.columns if c not in FIELD_BY_NAME]
    return rows.select(*others, *X.typed_columns(FIELDS))


def read_listing_csv(rows: DataFrame) -> DataFrame:
    """Header lines dropped, then every column typed; duplicates kept."""
    return type_listing_rows(drop_header_rows(rows))


def dedupe_listings(typed: DataFrame, columns: list[str] = LISTING_COLUMNS) -> DataFrame:
    """Distinct rows over the listing columns; null equals null."""
    return typed.select(*columns).dropDuplicates(columns)


def require_fields(listings: DataFrame, required: tuple[str, ...] = ("price", "area", "bedrooms")) -> DataFrame:
    condition = F.lit(True)
    for name in required:
        condition = condition & F.col(name).isNotNull()
    return listings.where(condition)


def has_ascii_letter(value) -> F.Column:
    return value.rlike("[A-Za-z]")


def filter_postcodes(listings: DataFrame, keep_null: bool = False) -> DataFrame:
    """Drop postcodes holding an ASCII letter, and null postcodes unless ``keep_null``."""
    pc = F.col("postcode").cast("string")
    no_letter = ~has_ascii_letter(pc)
    condition = (pc.isNull() | no_letter) if keep_null else (pc.isNotNull() & no_letter)
    return listings.where(condition)


def fill_and_cast(listings: DataFrame) -> DataFrame:
    """Fill the twelve optional columns with their defaults and final types.

    Flags become 1 for true (or the text ``True``) and 0 otherwise; surfaces
    and counts become 0.0 when null; kitchen and state_of_building become
    ``NO_INFO``. Columns absent from the input are skipped.
    """
    present = set(listings.columns)
    replaced = {}
    for f in FIELDS:
        if f.default is None or f.name not in present:
            continue
        c = F.col(f.name)
        if f.kind == "flag":
            as_text = c.cast("string")
            replaced[f.name] = (
                F.when(as_text.isin("true", "True"), F.lit(1))
                .when(as_text.isin("false", "False"), F.lit(0))
                .otherwise(F.coalesce(c.cast("string").try_cast("double").cast("int"), F.lit(0)))
            )
        elif f.kind == "double":
            replaced[f.name] = F.coalesce(c.cast("double"), F.lit(float(f.default)))
        else:
            replaced[f.name] = F.coalesce(c.cast("string"), F.lit(f.default))
    return listings.withColumns(replaced)


def clean(typed: DataFrame, keep_null: bool = False) -> DataFrame:
    """Typed rows to the cleaned table: distinct, required fields, postcodes, defaults."""
    return fill_and_cast(filter_postcodes(require_fields(dedupe_listings(typed)), keep_null))


def clean_listing_rows(rows: DataFrame, keep_null: bool = False) -> DataFrame:
    """The whole cleaning chain from the appended CSV text rows."""
    return clean(read_listing_csv(rows), keep_null)


def null_counts(table: DataFrame) -> DataFrame:
    """One row per column with the number of nulls, in table column order."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
    return counts.unpivot([], table.columns, "column_name", "missing").select(
        "column_name", F.col("missing").cast("bigint")
    )


def table_shape(table: DataFrame) -> DataFrame:
    return table.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.lit(len(table.columns)).cast("int").alias("column_count"),
    )


def fill_categoricals(table: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS,
                      missing: str = "Unknown") -> DataFrame:
    """Categorical columns as text, with null given its own category."""
    return table.withColumns(
        {c: F.coalesce(F.col(c).cast("string"), F.lit(missing)) for c in columns if c in table.columns}
    )


def _typed_sql(field) -> str:
    """DuckDB expression typing one text column as the cleaning chain does."""
    c = field.name
    missing = " OR ".join([f"{c} IS NULL"] + [f"{c} = '{t}'" for t in MISSING_TOKENS_SQL])
    if c == "postcode":
        return (f"CASE WHEN {missing} THEN NULL WHEN {c} LIKE '%.0' THEN left({c}, length({c}) - 2) "
                f"ELSE {c} END")
    if field.kind == "text":
        return f"CASE WHEN {missing} THEN NULL ELSE {c} END"
    if field.kind == "flag":
        return f"CASE WHEN {c} = 'True' THEN true WHEN {c} = 'False' THEN false END"
    as_double = (f"CASE WHEN {missing} THEN NULL WHEN regexp_full_match({c}, '{DECIMAL_TEXT_SQL}') "
                 f"THEN TRY_CAST({c} AS DOUBLE) END")
    if field.kind == "double":
        return as_double
    whole = (f"CASE WHEN {missing} THEN NULL WHEN regexp_full_match({c}, '{WHOLE_TEXT_SQL}') "
             f"THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) "
             f"WHEN ({as_double}) = floor({as_double}) AND abs({as_double}) < 9007199254740992 "
             f"THEN CAST({as_double} AS BIGINT) END")
    if field.kind == "int":
        return f"TRY_CAST({whole} AS INTEGER)"
    return whole


MISSING_TOKENS_SQL = [t.replace("'", "''") for t in MISSING_TOKENS]
DECIMAL_TEXT_SQL = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
WHOLE_TEXT_SQL = r"\s*[+-]?[0-9]+(\.0*)?\s*"


def _fill_sql(field) -> str:
    c = field.name
    if field.default is None:
        return c
    if field.kind == "flag":
        return f"CASE WHEN {c} THEN 1 ELSE 0 END AS {c}"
    if field.kind == "double":
        return f"coalesce({c}, {float(field.default)}) AS {c}"
    return f"coalesce({c}, '{field.default}') AS {c}"


# DuckDB statement of the whole cleaning chain over the ``listing_rows`` view:
# header lines dropped, text typed, distinct rows, required fields, postcode
# filter, defaults filled. Tests compare the Spark job with it.
CLEAN_LISTINGS_SQL = (
    "WITH typed AS (SELECT "
    + ", ".join(f"{_typed_sql(f)} AS {f.name}" for f in FIELDS)
    + " FROM listing_rows WHERE postcode IS DISTINCT FROM 'Postcode'), "
    + "kept AS (SELECT DISTINCT * FROM typed WHERE price IS NOT NULL AND area IS NOT NULL "
    + "AND bedrooms IS NOT NULL AND postcode IS NOT NULL AND NOT regexp_matches(postcode, '[A-Za-z]')) "
    + "SELECT " + ", ".join(_fill_sql(f) for f in FIELDS) + " FROM kept"
)

# Row and column counts of the cleaned table.
TABLE_SHAPE_SQL = f"SELECT count(*)::BIGINT AS row_count, 20 AS column_count FROM ({CLEAN_LISTINGS_SQL})"

# Header lines removed, every other CSV line kept as text.
DROP_HEADER_ROWS_SQL = "SELECT * FROM listing_rows WHERE postcode IS DISTINCT FROM 'Postcode'"

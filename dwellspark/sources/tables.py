"""Scans of the stored crawl tables with declared schemas.

The crawl is not repeated: stored pages replace the HTTP fetches, so a scan of
``detail_pages`` stands in for fetching every listing URL. Schemas are declared,
never inferred; columns are selected by name so that Parquet prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellspark.schema import (
    DETAIL_PAGES_SCHEMA,
    LISTING_ROWS_SCHEMA,
    LISTING_STORE_SCHEMA,
    SEARCH_CATEGORIES_SCHEMA,
    SEARCH_PAGES_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Select the declared columns in order, casting each to its declared type."""
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
               defaults: dict | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return _conform(df, schema, defaults)


def read_stored_pages(spark: SparkSession, tables_dir: str, name: str = "detail_pages") -> DataFrame:
    """Stored detail page fetches: page_id, url, status, html, fetched_at.

    A source without a status column stands for successful fetches only, so
    every row gets status 200. Nothing is filtered or deduplicated here.
    """
    return read_table(spark, tables_dir, name, DETAIL_PAGES_SCHEMA, {"status": 200})


def read_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_pages", SEARCH_PAGES_SCHEMA)


def read_search_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_categories", SEARCH_CATEGORIES_SCHEMA)


def read_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended listing CSV as text rows, one per CSV line, with its run day."""
    return read_table(spark, tables_dir, "listing_rows", LISTING_ROWS_SCHEMA)


def read_listing_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing database table as stored in the shared tables folder."""
    return read_table(spark, tables_dir, "listing_store", LISTING_STORE_SCHEMA)

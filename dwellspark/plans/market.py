"""Jobs that read the market from the stored pages and listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.operators import clean as K
from dwellspark.operators import extract as E
from dwellspark.operators import market
from dwellspark.plans.history import latest_listing_state
from dwellspark.plans.listings import typed_rows
from dwellspark.schema import FIELDS, LISTING_COLUMNS
from dwellspark.sources.tables import read_stored_pages


def value_by_comparables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking price of every listing against the median of similar homes nearby."""
    return market.value_by_comparables(latest_listing_state(spark, tables_dir))


def time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the listings of each type that are still online after some days."""
    return market.time_on_market(E.analyze_pages(read_stored_pages(spark, tables_dir)))


def asking_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly index of asking prices per type, free of changes in the mix of homes."""
    return market.asking_price_index(E.accepted_records(read_stored_pages(spark, tables_dir)))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the newest run's cleaned listings differ from all earlier ones, per column."""
    rows = typed_rows(spark, tables_dir)
    newest = F.col("run_day") == F.lit(rows.agg(F.max("run_day")).first()[0])
    text = tuple(f.name for f in FIELDS if f.kind == "text")
    return market.feature_drift(K.clean(rows.where(newest)), K.clean(rows.where(~newest)), text,
                                tuple(c for c in LISTING_COLUMNS if c not in text))

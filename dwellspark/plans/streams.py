"""Streaming jobs run over the stored tables as their sources.

Each job streams the stored table as it stands, processes all that
is available and returns the table it maintains. Progress and outputs live
in a fresh run folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellspark.session import new_run_dir
from dwellspark.sources.tables import table_path
from dwellspark.streaming import jobs as S


def stream_source(tables_dir: str, name: str) -> str:
    """A file-stream path for a stored table, whether it is one file or a folder.

    File streams list a folder; the trailing glob lets a single stored file
    be streamed as well.
    """
    return table_path(tables_dir, name) + "*"


def stream_extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted listing records extracted from the detail page stream."""
    return S.stream_extract_listings(spark, stream_source(tables_dir, "detail_pages"),
                                     new_run_dir(spark, "stream_extract_listings"))


def stream_latest_listing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuously upserted newest record of every listing."""
    return S.stream_latest_listing_state(spark, stream_source(tables_dir, "detail_pages"),
                                         new_run_dir(spark, "stream_latest_listing_state"))


def stream_first_seen_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing once, at its first accepted fetch."""
    return S.stream_first_seen_listings(spark, stream_source(tables_dir, "detail_pages"),
                                        new_run_dir(spark, "stream_first_seen_listings"))


def stream_hourly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes per hour of fetch time, behind a watermark."""
    return S.stream_hourly_outcomes(spark, stream_source(tables_dir, "detail_pages"),
                                    new_run_dir(spark, "stream_hourly_outcomes"))


def stream_price_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for fetches at a lower price than the previous fetch."""
    return S.stream_price_drop_alerts(spark, stream_source(tables_dir, "detail_pages"),
                                      new_run_dir(spark, "stream_price_drop_alerts"))


def stream_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned listing table maintained from the listing CSV stream."""
    return S.stream_clean_listings(spark, stream_source(tables_dir, "listing_rows"),
                                   new_run_dir(spark, "stream_clean_listings"))

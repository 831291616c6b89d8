"""The listing database table, over JDBC or as a Parquet copy.

Over JDBC, full reads are split into parallel ranges of listing_id
(``partitionColumn``), with bounds taken from one ``MIN``/``MAX`` query that
the database answers; Spark adds rows with a null listing_id to the first
range, so every row is read exactly once. Previews push their row limit into
the database query. Appends create the table when it is absent.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.schema import LISTING_COLUMNS, LISTING_STORE_SCHEMA
from dwellspark.sources.tables import _conform


@dataclass(frozen=True)
class StoreSource:
    """Where the listing table lives: a JDBC ``url`` and ``table``, or a Parquet ``path``."""

    path: str | None = None
    url: str | None = None
    table: str = "listing_store"
    properties: dict = field(default_factory=dict)
    num_partitions: int = 8


def _jdbc_bounds(spark: SparkSession, src: StoreSource) -> tuple[int | None, int | None]:
    q = f"SELECT MIN(listing_id) AS lo, MAX(listing_id) AS hi FROM {src.table}"
    row = spark.read.jdbc(src.url, f"({q}) bounds", properties=src.properties).first()
    return row[0], row[1]


def read_table(spark: SparkSession, src: StoreSource) -> DataFrame:
    """Every row of the table once, with the declared columns."""
    if src.url is None:
        return _conform(spark.read.parquet(src.path), LISTING_STORE_SCHEMA)
    lo, hi = _jdbc_bounds(spark, src)
    if lo is None:
        df = spark.read.jdbc(src.url, src.table, properties=src.properties)
    else:
        df = spark.read.jdbc(
            src.url, src.table, column="listing_id", lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=max(1, src.num_partitions), properties=src.properties,
        )
    return _conform(df, LISTING_STORE_SCHEMA)


def preview(spark: SparkSession, src: StoreSource, n: int = 5) -> DataFrame:
    """At most ``n`` rows of the table, all columns; which rows is not specified."""
    if src.url is None:
        return read_table(spark, src).limit(n)
    query = f"SELECT * FROM {src.table} FETCH FIRST {int(n)} ROWS ONLY"
    return _conform(spark.read.jdbc(src.url, f"({query}) preview", properties=src.properties),
                    LISTING_STORE_SCHEMA)


def export_table(spark: SparkSession, src: StoreSource, out_path: str) -> DataFrame:
    """Copy the whole table to Parquet at ``out_path`` (replacing it) and read the copy."""
    read_table(spark, src).write.mode("overwrite").parquet(out_path)
    return _conform(spark.read.parquet(out_path), LISTING_STORE_SCHEMA)


def next_load_time(spark: SparkSession, src: StoreSource) -> dt.datetime:
    """Now, or one microsecond after the latest stored load when that is later."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    latest = read_table(spark, src).agg(F.max("loaded_at")).first()[0]
    if latest is not None and latest >= now:
        return latest + dt.timedelta(microseconds=1)
    return now


def append_batch(spark: SparkSession, src: StoreSource, batch: DataFrame) -> dt.datetime:
    """Append the batch with one load time for all its rows; no deduplication."""
    loaded_at = next_load_time(spark, src)
    rows = batch.select(*LISTING_COLUMNS, F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
    if src.url is None:
        rows.write.mode("append").parquet(src.path)
    else:
        rows.write.jdbc(src.url, src.table, mode="append", properties=src.properties)
    return loaded_at

"""Structured Streaming jobs over arriving detail page fetches and CSV blocks.

Every job reads its source as a file stream with a declared schema and
writes through ``foreachBatch``. Each micro-batch writes only to folders
named by its batch id, in overwrite mode, and the query checkpoint records
which batches completed; a batch replayed after a stop therefore rewrites
exactly its own output, so a restart neither loses nor repeats rows.
Tables that are upserted (latest state, first sightings, alerts) are kept in
buckets by listing, of which a batch rewrites only those it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellspark.operators import clean as K
from dwellspark.operators import extract as E
from dwellspark.operators import history as HI
from dwellspark.schema import DETAIL_PAGES_SCHEMA, LISTING_COLUMNS, LISTING_ROWS_SCHEMA
from dwellspark.sources.files import exists
from dwellspark.streaming.keyed_table import KeyedTable

ACCEPTED_COLUMNS = ["page_id", "fetched_at", *LISTING_COLUMNS]


def _batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch={batch_id}"


def read_page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DETAIL_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_rows_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LISTING_ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_parts(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    if not exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir).drop("batch")


# ---------------------------------------------------------------- extraction


def stream_extract_listings(spark: SparkSession, source: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract records from arriving pages; rejects go to a quarantine table.

    Outputs ``out_dir/accepted`` and ``out_dir/rejects``; returns the accepted table.
    """
    accepted_dir, rejects_dir = f"{out_dir}/accepted", f"{out_dir}/rejects"

    def handle(batch: DataFrame, batch_id: int) -> None:
        analyzed = E.analyze_pages(batch).persist()
        analyzed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS).write.mode("overwrite").parquet(
            _batch_path(accepted_dir, batch_id))
        analyzed.where(F.col("reason").isNotNull()).select("page_id", "url", "status", "reason").write.mode(
            "overwrite").parquet(_batch_path(rejects_dir, batch_id))
        analyzed.unpersist()

    _run(read_page_stream(spark, source, max_files_per_trigger), handle, f"{out_dir}/_checkpoint")
    schema = E.extract_listings(spark.createDataFrame([], DETAIL_PAGES_SCHEMA)).schema
    fetched = schema.add("fetched_at", "timestamp")
    parts = _batch_parts(spark, accepted_dir, fetched)
    return parts.select(*ACCEPTED_COLUMNS)


# ---------------------------------------------------------------- upserted state


def _maintain(spark: SparkSession, changes: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the rows that a streaming aggregation per listing emits; returns the table.

    The aggregate's state is all that is kept per listing, so no batch reads
    what earlier ones have read.
    """
    table = KeyedTable(spark, f"{out_dir}/state", "listing_id", changes.schema)
    _run(changes, table.upsert, f"{out_dir}/_checkpoint", output_mode="update")
    return table.read()


def stream_latest_listing_state(spark: SparkSession, source: str, out_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the newest accepted record per listing into a state table.

    A streaming aggregation keeps, per listing id, the record with the
    greatest (fetched_at, page_id) in the state store; each micro-batch emits
    the changed listings, which replace their rows in the table. A late row
    with an older fetched_at never wins the aggregate.
    """
    records = E.accepted_records(read_page_stream(spark, source, max_files_per_trigger))
    return _maintain(spark, HI.latest_listing_state(records), out_dir)


def stream_first_seen_listings(spark: SparkSession, source: str, out_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per listing with its earliest accepted fetch, corrected by late rows."""
    records = E.accepted_records(read_page_stream(spark, source, max_files_per_trigger))
    return _maintain(spark, HI.first_seen_listings(records), out_dir)


def stream_price_drop_alerts(spark: SparkSession, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for consecutive fetches of a listing where the price went down.

    The state of a listing is its priced fetches. A batch emits those of the
    listings it touches, whose alerts are then derived anew, so a late row is
    placed by fetched_at and may add or withdraw an alert.
    """
    records = E.accepted_records(read_page_stream(spark, source, max_files_per_trigger))
    alerts = _maintain(spark, HI.priced_fetches(records), out_dir)
    return alerts.select("listing_id", F.inline(HI.drops_between(F.col("fetches"))))


# ---------------------------------------------------------------- windowed counts


def stream_hourly_outcomes(spark: SparkSession, source: str, out_dir: str, watermark: str = "6 hours",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch outcomes per hour of fetched_at; rows behind the watermark are dropped.

    Hourly windows are emitted once the watermark passes their end, so the
    output is final and appended; the last hours stay open until later data
    moves the watermark.
    """
    counts_dir = f"{out_dir}/counts"
    analyzed = E.analyze_pages(read_page_stream(spark, source, max_files_per_trigger))
    counts = (
        analyzed.withWatermark("fetched_at", watermark)
        .groupBy(F.window("fetched_at", "1 hour"), F.coalesce("reason", F.lit("accepted")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("pages"))
        .select(F.col("window.start").alias("hour"), "outcome", F.col("pages").cast("bigint"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(counts_dir, batch_id))

    _run(counts, handle, f"{out_dir}/_checkpoint", output_mode="append")
    return _batch_parts(spark, counts_dir, counts.schema)


# ---------------------------------------------------------------- cleaning


def stream_clean_listings(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the cleaned table as CSV blocks arrive.

    Each batch drops header lines, types its rows and keeps the distinct rows
    that pass the required-field and postcode filters and are not yet stored
    (null-safe comparison against earlier batches). Stored rows are kept
    before filling, because cleaning deduplicates before it fills defaults;
    the cleaned table is the filled view of all stored rows.
    """
    rows_dir = f"{out_dir}/rows"
    typed_schema = K.read_listing_csv(spark.createDataFrame([], LISTING_ROWS_SCHEMA)).drop("run_day").schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = K.read_listing_csv(batch)
        candidates = K.filter_postcodes(K.require_fields(K.dedupe_listings(typed)))
        if exists(spark, rows_dir):
            with_batch = T.StructType(typed_schema.fields + [T.StructField("batch", T.IntegerType())])
            stored = spark.read.schema(with_batch).parquet(rows_dir).where(F.col("batch") < batch_id)
            candidates = HI.rows_not_in(candidates, stored)
        candidates.write.mode("overwrite").parquet(_batch_path(rows_dir, batch_id))

    _run(read_rows_stream(spark, source, max_files_per_trigger), handle, f"{out_dir}/_checkpoint")
    stored = _batch_parts(spark, rows_dir, typed_schema)
    return K.fill_and_cast(stored.select(*LISTING_COLUMNS))

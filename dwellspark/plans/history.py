"""Jobs that follow listings over time and keep the listing table up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellspark.operators import extract as E
from dwellspark.operators import history as HI
from dwellspark.operators.reports import first_seen_rows
from dwellspark.plans.listings import cleaned_table, typed_rows
from dwellspark.schema import LISTING_COLUMNS
from dwellspark.session import new_run_dir
from dwellspark.sources import store
from dwellspark.sources.files import mark, names
from dwellspark.sources.storage import materialize
from dwellspark.sources.tables import read_listing_store, read_stored_pages, table_path


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.accepted_records(read_stored_pages(spark, tables_dir))


def latest_listing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest accepted record of every listing in the detail pages."""
    return HI.latest_listing_state(_records(spark, tables_dir))


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price versions of each listing with validity intervals."""
    return HI.listing_price_history(_records(spark, tables_dir))


def price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose latest fetched price is below their first."""
    return HI.price_drops(_records(spark, tables_dir))


def delisted_listings(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Stored listings that the last ``days`` crawl days no longer return."""
    analyzed = E.analyze_pages(read_stored_pages(spark, tables_dir))
    return HI.delisted_listings(read_listing_store(spark, tables_dir), analyzed, days)


def failed_latest_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs whose latest fetch failed after an earlier success."""
    return HI.failed_latest_fetch(E.analyze_pages(read_stored_pages(spark, tables_dir)))


def store_vs_crawl_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose latest stored price differs from the latest crawled price."""
    return HI.store_vs_crawl_mismatch(
        read_listing_store(spark, tables_dir), HI.latest_listing_state(_records(spark, tables_dir))
    )


def newest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the greatest run day: the newest daily batch."""
    rows = typed_rows(spark, tables_dir)
    last_day = rows.agg(F.max("run_day")).first()[0]
    return rows.where(F.col("run_day") == F.lit(last_day))


def refresh_history(spark: SparkSession, batch: DataFrame, batch_name: str, out_dir: str) -> DataFrame:
    """Add to the stored history the rows of a batch that it lacks, and return the history.

    Each batch has a folder of its own, which a replay overwrites with the same
    rows; files of other batches are only read.
    """
    schema = T.StructType([*batch.select(*LISTING_COLUMNS).schema, T.StructField("batch", T.StringType())])
    history = spark.read.schema(schema).parquet(out_dir)
    others = history.where(F.col("batch") != batch_name)
    HI.rows_not_in(batch, others).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_name}")
    return spark.read.schema(schema).parquet(out_dir).select(*LISTING_COLUMNS)


def refresh_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct rows of the listing table, with the newest batch's unseen rows appended."""
    out_dir = f"{new_run_dir(spark, 'refresh_listings')}/history"
    stored = read_listing_store(spark, tables_dir).select(*LISTING_COLUMNS).dropDuplicates(LISTING_COLUMNS)
    stored.write.parquet(f"{out_dir}/batch=stored")
    return refresh_history(spark, newest_batch(spark, tables_dir), "newest", out_dir)


def merge_into_listing_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert of the newest batch into the listing table, one row per listing id.

    The merged table is written to this run's folder, replacing any earlier
    merge result there, and read back.
    """
    merged = HI.merge_listings(read_listing_store(spark, tables_dir), newest_batch(spark, tables_dir))
    path = f"{new_run_dir(spark, 'merge_into_listing_store')}/listing_table"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def consolidate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master table of what the crawled pages, the appended CSV and the listing table know of each listing.

    A CSV row holds from the end of the first run that produced it, as later runs
    append old rows again. The table is written to this run's folder and read back.
    """
    seen = first_seen_rows(typed_rows(spark, tables_dir))
    master = HI.consolidate({
        "detail_pages": _records(spark, tables_dir).withColumn("at", F.col("fetched_at")),
        "listing_rows": seen.withColumn("at", F.date_add("first_run_day", 1)),
        "listing_store": read_listing_store(spark, tables_dir).withColumn("at", F.col("loaded_at")),
    })
    path = f"{new_run_dir(spark, 'consolidate_listings')}/master"
    master.write.mode("overwrite").parquet(path)
    return spark.read.schema(master.schema).parquet(path)


def rebuild_history(spark: SparkSession, typed: DataFrame, out_dir: str) -> DataFrame:
    """Distinct listing history with the run day that first produced each row, resumable after a stop.

    The first day of a row over all runs that aren't recorded yet comes from one
    aggregate; rows that recorded runs hold are left out by one join. Files go to
    a ``first_run_day=`` folder per run, and the runs are recorded only when all
    are written. A restart after a stop, at any point, overwrites the folders of
    unrecorded runs with the same rows.
    """
    history_path, progress_path = f"{out_dir}/history", f"{out_dir}/progress"
    days = {r[0] for r in typed.select("run_day").distinct().collect()}
    done = {dt.date.fromisoformat(name) for name in names(spark, progress_path)}
    pending = sorted(days - done)
    schema = T.StructType([*typed.select(*LISTING_COLUMNS).schema, T.StructField("first_run_day", T.DateType())])
    if pending:
        rows = typed.where(F.col("run_day").isin(pending))
        new = rows.groupBy(*LISTING_COLUMNS).agg(F.min("run_day").alias("first_run_day"))
        if done:
            known = spark.read.schema(schema).parquet(history_path).where(F.col("first_run_day").isin(sorted(done)))
            # Stored first: the folders that are read here may be written below.
            new = materialize(new.join(known, HI.null_safe_match(new, known, LISTING_COLUMNS), "left_anti"))
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("first_run_day").parquet(history_path)
        for day in pending:
            mark(spark, f"{progress_path}/{day.isoformat()}")
    return spark.read.schema(schema).parquet(history_path)


def rebuild_listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listing history rebuilt by replaying every run day in order."""
    return rebuild_history(spark, typed_rows(spark, tables_dir), new_run_dir(spark, "rebuild_listing_history"))


def relisted_property_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of listing ids linked through near-identical attributes."""
    return HI.relisted_property_groups(cleaned_table(spark, tables_dir))


# ------------------------------------------------------------ the listing table


def listing_table_source(tables_dir: str) -> store.StoreSource:
    """The listing table as stored in the tables folder (a Parquet copy)."""
    return store.StoreSource(path=table_path(tables_dir, "listing_store"))


def export_listing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole listing table read in listing-id ranges and saved as a columnar copy."""
    out = f"{new_run_dir(spark, 'export_listing_table')}/copy"
    return store.export_table(spark, listing_table_source(tables_dir), out)


def preview_listing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A handful of rows of the listing table."""
    return store.preview(spark, listing_table_source(tables_dir))


def load_listing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing table after appending the newest batch with one load time."""
    out = f"{new_run_dir(spark, 'load_listing_table')}/listing_table"
    current = store.read_table(spark, listing_table_source(tables_dir))
    current.write.mode("errorifexists").parquet(out)
    target = store.StoreSource(path=out)
    store.append_batch(spark, target, newest_batch(spark, tables_dir))
    return store.read_table(spark, target)

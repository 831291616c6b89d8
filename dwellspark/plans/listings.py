"""Jobs over the appended listing CSV and the cleaned listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.operators import clean as K
from dwellspark.operators import reports as R
from dwellspark.schema import CLEAN_SCHEMA, LISTING_COLUMNS, TYPED_ROWS_SCHEMA
from dwellspark.session import new_run_dir
from dwellspark.sources import listing_csv
from dwellspark.sources.tables import read_listing_rows


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listing_rows(spark, tables_dir)


def typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.read_listing_csv(_rows(spark, tables_dir))


def cleaned_table(spark: SparkSession, tables_dir: str, keep_null: bool = False) -> DataFrame:
    """The cleaned listing table, computed from the appended CSV rows."""
    return K.clean(typed_rows(spark, tables_dir), keep_null)


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing CSV lines without the header lines repeated by appends."""
    return K.drop_header_rows(_rows(spark, tables_dir))


def read_listing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing CSV lines typed: numbers, flags and postcodes parsed once."""
    return typed_rows(spark, tables_dir)


def dedupe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed listing rows over the twenty columns."""
    return K.dedupe_listings(typed_rows(spark, tables_dir))


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows having a price, an area and a bedroom count."""
    return K.require_fields(K.dedupe_listings(typed_rows(spark, tables_dir)))


def filter_postcodes(spark: SparkSession, tables_dir: str, keep_null: bool = False) -> DataFrame:
    """Rows kept by the postcode letter filter."""
    return K.filter_postcodes(K.require_fields(K.dedupe_listings(typed_rows(spark, tables_dir))), keep_null)


def fill_and_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered rows with defaults filled and final types."""
    return cleaned_table(spark, tables_dir)


def write_cleaned(cleaned: DataFrame, path: str) -> str:
    """Write the cleaned table as Parquet, replacing an earlier one at ``path``."""
    cleaned.write.mode("overwrite").parquet(path)
    return path


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole cleaning job: CSV rows to the cleaned table, written and reported.

    The cleaned table is written (replacing the previous one in this run's
    folder) and read back, so the reports and the returned rows share one
    materialisation. Null counts and the table shape are written beside it.
    """
    out = new_run_dir(spark, "clean_listings")
    path = write_cleaned(cleaned_table(spark, tables_dir), f"{out}/cleaned")
    table = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    K.null_counts(table).write.mode("overwrite").parquet(f"{out}/null_counts")
    K.table_shape(table).write.mode("overwrite").parquet(f"{out}/shape")
    return table


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the cleaned table."""
    return K.null_counts(cleaned_table(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the cleaned table."""
    return K.table_shape(cleaned_table(spark, tables_dir))


def fill_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned table with missing categories given their own value."""
    return K.fill_categoricals(cleaned_table(spark, tables_dir))


def price_stats_by_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking price summary per postcode."""
    return R.price_stats_by_postcode(cleaned_table(spark, tables_dir))


def price_per_sqm_by_subtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price per square metre per type and subtype."""
    return R.price_per_sqm_by_subtype(cleaned_table(spark, tables_dir))


def median_price_by_postcode(spark: SparkSession, tables_dir: str, min_listings: int = 5) -> DataFrame:
    """Exact median price of each postcode with at least ``min_listings`` rows."""
    return R.median_price_by_postcode(cleaned_table(spark, tables_dir), min_listings)


def top_priced_per_postcode(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most expensive listings of every postcode."""
    return R.top_priced_per_postcode(cleaned_table(spark, tables_dir), k)


def conflicting_listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids with several cleaned rows and the columns that differ."""
    return R.conflicting_listing_ids(cleaned_table(spark, tables_dir))


def approx_price_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched price deciles and quartiles per type."""
    return R.approx_price_quantiles_by_type(cleaned_table(spark, tables_dir))


def sample_listings_for_review(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """A seeded, partition-independent sample of the cleaned listings."""
    return R.sample_listings(cleaned_table(spark, tables_dir), fraction, seed)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings priced outside their type's interquartile fences."""
    return R.price_outliers(cleaned_table(spark, tables_dir))


def new_listings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings seen for the first time, per run day and type."""
    return R.new_listings_by_day(typed_rows(spark, tables_dir))


def approx_distinct_listings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct listing count and exact row count per run day."""
    return R.approx_distinct_listings_by_day(typed_rows(spark, tables_dir))


def approx_top_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postcodes holding at least one percent of the listing CSV rows."""
    return R.approx_top_postcodes(K.drop_header_rows(_rows(spark, tables_dir)))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing markers, distinct values and untypable values per CSV column."""
    return R.column_profile(K.drop_header_rows(_rows(spark, tables_dir)))


def quarantine_bad_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV rows holding an untypable value, written to their own table."""
    bad = R.quarantine_bad_values(K.drop_header_rows(_rows(spark, tables_dir)))
    path = f"{new_run_dir(spark, 'quarantine_bad_values')}/quarantine"
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def validate_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows breaking cleaning rules, written to a quarantine table."""
    failing = R.validate_listing_rows(typed_rows(spark, tables_dir))
    path = f"{new_run_dir(spark, 'validate_listing_rows')}/quarantine"
    failing.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def postcode_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes of the postcode text and whether the letter filter keeps them."""
    return R.postcode_format_report(K.drop_header_rows(_rows(spark, tables_dir)))


def first_seen_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run day and number of runs of each distinct listing row."""
    return R.first_seen_rows(typed_rows(spark, tables_dir))


def write_listing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows written twice as a headed CSV dataset, then read back.

    The second write replaces the first, so one copy remains.
    """
    path = f"{new_run_dir(spark, 'write_listing_csv')}/listings"
    rows = typed_rows(spark, tables_dir)
    listing_csv.write_csv(rows, path)
    listing_csv.write_csv(rows, path)
    return listing_csv.read_csv(spark, path, TYPED_ROWS_SCHEMA)


def append_listing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing CSV as daily appends leave it: one batch per run day, read back as a whole.

    All days but the newest are backfilled at once; then the newest is appended.
    """
    path = f"{new_run_dir(spark, 'append_listing_csv')}/listings"
    rows = typed_rows(spark, tables_dir)
    newest = rows.agg(F.max("run_day")).first()[0]
    for batch in (rows.where(F.col("run_day") < F.lit(newest)), rows.where(F.col("run_day") == F.lit(newest))):
        listing_csv.append_batches(batch, path, by="run_day")
    return listing_csv.read_batches(spark, path, TYPED_ROWS_SCHEMA)


def export_cleaned_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned table written as Parquet partitioned by type, then read back."""
    path = f"{new_run_dir(spark, 'export_cleaned_by_type')}/by_type"
    cleaned_table(spark, tables_dir).write.mode("overwrite").partitionBy("type").parquet(path)
    back = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    return back.select(*LISTING_COLUMNS)

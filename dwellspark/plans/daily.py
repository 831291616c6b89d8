"""The scheduled daily run, from stored pages to an evaluated price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.operators import clean as K
from dwellspark.operators import features as FE
from dwellspark.operators import model as M
from dwellspark.plans.crawl import combine_run
from dwellspark.plans.listings import typed_rows
from dwellspark.schema import LISTING_COLUMNS
from dwellspark.session import ensure_checkpoint_dir, new_run_dir


def run_day(spark: SparkSession, tables_dir: str, out_dir: str, gbt_settings: dict | None = None) -> DataFrame:
    """Ingest, combine, clean, train, evaluate and save for the newest run day.

    The listing CSVs in ``out_dir`` get a batch per run day. All other outputs lie
    in one folder per run day. Every step replaces its own, so a run repeated after a stop leaves what one complete run leaves. Returns
    one row: run_day, raw_rows, cleaned_rows, test_rows, mae.
    """
    ensure_checkpoint_dir(spark)
    typed = typed_rows(spark, tables_dir)
    day = typed.agg(F.max("run_day")).first()[0]
    out = f"{out_dir}/{day}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    block = stored(combine_run(spark, tables_dir, out, out_dir, str(day)), "combined").withColumn("run_day", F.lit(day).cast("date"))
    cleaned = stored(K.clean(typed.select(*LISTING_COLUMNS, "run_day").unionByName(
        block.select(*LISTING_COLUMNS, "run_day"))), "cleaned")
    stored(K.null_counts(cleaned), "null_counts")
    stored(K.table_shape(cleaned), "shape")
    data = stored(FE.assign_split(K.fill_categoricals(cleaned)), "split")
    model = M.fit_price_model(data.where("split = 'train'"), gbt_settings)
    predictions = stored(M.predict(model, data.where("split = 'test'")), "test_predictions")
    M.save_model(model, f"{out}/model")
    return stored(predictions.agg(
        F.lit(day).cast("date").alias("run_day"), F.lit(block.count()).cast("bigint").alias("raw_rows"),
        F.lit(cleaned.count()).cast("bigint").alias("cleaned_rows"), F.count("listing_id").alias("test_rows"),
        F.avg(F.abs(F.col("price") - F.col("prediction"))).alias("mae"),
    ), "report")


def daily_listing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run for the newest day of the stored tables."""
    return run_day(spark, tables_dir, new_run_dir(spark, "daily_listing_run"))

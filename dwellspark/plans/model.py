"""Price-model jobs: split, encodings, training, evaluation, saving and scoring.

Training 300 rounds of depth-8 trees is by far the costliest job, so a fitted
model is kept under the session's work folder, keyed by a fingerprint of the
input table (path, size and modification time) and the boosting settings. A
job that needs the model for the same input and settings loads it instead of
boosting again; any change of input or settings trains and saves anew,
replacing the model stored under that key.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.operators import clean as K
from dwellspark.operators import features as FE
from dwellspark.operators import model as M
from dwellspark.operators.reports import first_seen_rows
from dwellspark.plans.listings import cleaned_table, typed_rows
from dwellspark.schema import LISTING_COLUMNS
from dwellspark.session import ensure_checkpoint_dir, new_run_dir, work_dir
from dwellspark.sources.files import exists
from dwellspark.sources.storage import write_table
from dwellspark.sources.tables import read_listing_rows, table_path


def _fs_info(spark: SparkSession, path: str) -> tuple[int, int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    return int(summary.getLength()), int(status.getModificationTime())


def model_key(spark: SparkSession, tables_dir: str, settings: dict) -> str:
    source = table_path(tables_dir, "listing_rows")
    size, mtime = _fs_info(spark, source)
    text = json.dumps({"source": source, "size": size, "mtime": mtime, "settings": settings}, sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with categories filled and the seeded train/test split."""
    return FE.assign_split(K.fill_categoricals(cleaned_table(spark, tables_dir)))


def trained_model(spark: SparkSession, tables_dir: str, gbt_settings: dict | None = None,
                  refit: bool = False) -> tuple[PipelineModel, DataFrame, str]:
    """The fitted price model, the split table it was trained on and the model path.

    The split table is written once under the model's folder, so training and
    every later scoring read the same materialised rows. The fitted model scores
    the test rows before it is saved; ``fitted_predictions`` keeps the result.
    """
    settings = dict(M.GBT_SETTINGS, **(gbt_settings or {}))
    base = f"{work_dir(spark)}/price_model/{model_key(spark, tables_dir, settings)}"
    data_path, model_path = f"{base}/split_table", f"{base}/model"
    if not exists(spark, f"{data_path}/_SUCCESS"):
        split_table(spark, tables_dir).write.mode("overwrite").parquet(data_path)
    data = spark.read.parquet(data_path)
    if refit or not exists(spark, f"{model_path}/metadata"):
        ensure_checkpoint_dir(spark)
        model = M.fit_price_model(data.where(F.col("split") == "train"), settings)
        test = data.where(F.col("split") == "test")
        M.predict(model, test, (*LISTING_COLUMNS,)).write.mode("overwrite").parquet(f"{base}/fitted_predictions")
        M.save_model(model, model_path)
    return M.load_model(model_path), data, model_path


def train_test_split(spark: SparkSession, tables_dir: str, exact: bool = False) -> DataFrame:
    """Train/test assignment of every cleaned row by the seeded hash rule."""
    return FE.train_test_split(K.fill_categoricals(cleaned_table(spark, tables_dir)), exact=exact)


def _filled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with categories filled, stored because the means and the rows each read them."""
    return write_table(K.fill_categoricals(cleaned_table(spark, tables_dir)))


def impute_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns as doubles with nulls replaced by whole-table means."""
    return FE.impute_means(_filled_table(spark, tables_dir))


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price label and the nineteen features of the imputed table."""
    return FE.select_features(FE.impute_means(_filled_table(spark, tables_dir)))


def encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target encodings of the five categorical columns from training rows."""
    enc = FE.encode_categoricals(write_table(split_table(spark, tables_dir)))
    return enc.select("listing_id", "split", *[f"{c}_enc" for c in FE.CATEGORICAL_COLUMNS])


def baseline_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error of always predicting the training mean price."""
    data = write_table(split_table(spark, tables_dir).select("price", "split"))
    train_mean = data.where(F.col("split") == "train").agg(F.avg("price")).first()[0]
    test = data.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.lit(train_mean).cast("double").alias("train_mean"),
        F.avg(F.abs(F.col("price") - F.lit(train_mean))).alias("mae"),
    )


def _test_predictions(spark: SparkSession, tables_dir: str, keep=("listing_id", "price")) -> DataFrame:
    model, data, _ = trained_model(spark, tables_dir)
    return M.predict(model, data.where(F.col("split") == "test"), keep)


def fit_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the boosted-tree model for every test row."""
    return _test_predictions(spark, tables_dir)


def price_model_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out mean absolute error of the fitted model."""
    return M.mean_absolute_error(_test_predictions(spark, tables_dir))


def save_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the model to a new path, reload it and score again the rows that it scored when it was fitted."""
    model, _, model_path = trained_model(spark, tables_dir)
    path = f"{new_run_dir(spark, 'save_price_model')}/model"
    M.save_model(model, path)
    fitted = spark.read.parquet(f"{model_path.removesuffix('/model')}/fitted_predictions")
    scored = fitted.withColumnRenamed("prediction", "before")
    return M.predict(M.load_model(path), scored, ("listing_id", "before")).select(
        "listing_id", F.col("before").alias("prediction"), F.col("prediction").alias("reloaded_prediction"))


def train_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training job: cleaned table to predictions, hold-out error and saved model.

    The hold-out error and the test predictions are written beside the model.
    """
    model, data, _ = trained_model(spark, tables_dir, refit=True)
    out = new_run_dir(spark, "train_price_model")
    preds_path = f"{out}/test_predictions"
    M.predict(model, data.where(F.col("split") == "test")).write.mode("overwrite").parquet(preds_path)
    preds = spark.read.parquet(preds_path)
    M.mean_absolute_error(preds).write.mode("overwrite").parquet(f"{out}/test_mae")
    M.save_model(model, f"{out}/model")
    return preds


# Settings that tuning compares.
TUNING_GRID = [{"maxDepth": depth, "maxIter": rounds} for depth in (4, 8) for rounds in (100, 300)]


def tune_model(spark: SparkSession, data: DataFrame, grid: list[dict], out_dir: str) -> DataFrame:
    """Compare settings by cross-validation on the training rows, then fit and save the best.

    ``data`` has the column ``split``; its test rows only measure the model that
    was chosen. Writes the ranking, the model and its hold-out error to ``out_dir``.
    """
    train = data.where(F.col("split") == "train").drop("split")
    errors = M.cross_validate(train, grid)
    order = sorted(range(len(grid)), key=lambda i: (errors[i], grid[i]["maxDepth"], grid[i]["maxIter"]))
    rows = [(grid[i]["maxDepth"], grid[i]["maxIter"], float(errors[i]), rank) for rank, i in enumerate(order, 1)]
    ranking = spark.createDataFrame(rows, "depth int, rounds int, cv_mae double, rank int")
    ranking.write.parquet(f"{out_dir}/ranking")
    model = M.fit_price_model(train, grid[order[0]])
    M.save_model(model, f"{out_dir}/model")
    M.mean_absolute_error(M.predict(model, data.where(F.col("split") == "test"))).write.parquet(f"{out_dir}/test_mae")
    return ranking


def tune_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole tuning job: rank the settings by cross-validation, fit and save the best one."""
    data = write_table(split_table(spark, tables_dir))
    return tune_model(spark, data, TUNING_GRID, new_run_dir(spark, "tune_price_model"))


def backtest_price_model(spark: SparkSession, tables_dir: str, days_back: tuple[int, ...] = (28, 21, 14, 7)) -> DataFrame:
    """Error of the price model as daily use would have met it, for dates before the newest run."""
    typed = typed_rows(spark, tables_dir)
    newest = typed.agg(F.max("run_day")).first()[0]
    seen = K.fill_and_cast(K.filter_postcodes(K.require_fields(first_seen_rows(typed))))
    rows = write_table(K.fill_categoricals(seen.drop("run_count")))
    ensure_checkpoint_dir(spark)
    return M.backtest(rows, [newest - dt.timedelta(days=d) for d in days_back] if newest else [])


def price_residuals_by_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean residual and absolute error of the model per postcode on test rows."""
    preds = _test_predictions(spark, tables_dir, ("listing_id", "price", "postcode"))
    return preds.groupBy("postcode").agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.avg(F.col("prediction") - F.col("price")).alias("mean_residual"),
        F.avg(F.abs(F.col("prediction") - F.col("price"))).alias("mae"),
    )


def price_model_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's input columns ranked by their importance in the boosted trees."""
    model, _, _ = trained_model(spark, tables_dir)
    ranked = M.feature_importance(model)
    names = {n for n, _ in ranked}
    rows = ranked + [(c, 0.0) for c in M.FEATURE_COLUMNS if c not in names]
    return spark.createDataFrame(
        [(i + 1, n, float(w)) for i, (n, w) in enumerate(rows)], "rank int, feature string, importance double"
    )


def score_new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the newest run's cleaned rows with the saved model."""
    model, _, _ = trained_model(spark, tables_dir)
    rows = K.read_listing_csv(read_listing_rows(spark, tables_dir))
    last_day = rows.agg(F.max("run_day")).first()[0]
    newest = K.fill_categoricals(K.clean(rows.where(F.col("run_day") == F.lit(last_day))))
    return M.predict(model, newest)

"""The pipeline on the smallest stored tables, and its stages on awkward rows."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


def test_each_stage_hands_documents_to_the_next(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert encoded.count() == sizes[-1] and encoded.where("n_tokens * 4 != length(ids)").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_nulls_repeats_and_no_rows(spark, data_dir, name, stage):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    nothing = docs.limit(1).select(*[F.lit(None).cast(kind).alias(c) for c, kind in docs.dtypes])
    blank = docs.limit(3).withColumn("text", F.lit("")).withColumn("source", F.lit(None).cast("string"))
    awkward = docs.limit(40).unionByName(docs.limit(40)).unionByName(nothing).unionByName(nothing).unionByName(blank)
    found = stage(spark, awkward, tables)
    found.collect()
    if name in ("secret masking", "byte-pair encoding"):
        assert found.count() == awkward.count()
    if name != "byte-pair encoding":
        assert found.columns == docs.columns
    assert stage(spark, docs.limit(0), tables).count() == 0

"""Mechanics of the price-model pipeline: split rule, encodings, save and reload."""

import hashlib

import numpy as np
from pyspark.sql import functions as F
from dwellspark.operators import clean as K
from dwellspark.plans import model as P


def test_missing_categories_become_unknown(spark):
    filled = K.fill_categoricals(spark.createDataFrame([(None, None), ("A", 1)], "type string, price int"))
    assert [tuple(r) for r in filled.collect()] == [("Unknown", None), ("A", 1)]


def test_cleaned_rows_are_computed_once(spark, data_dir, monkeypatch):
    table, read = P.cleaned_table(spark, f"{data_dir}/sf0.001").limit(40).checkpoint(), spark.sparkContext.accumulator(0)

    def counted(price):
        read.add(1)
        return price

    once = table.withColumn("price", F.udf(counted, "double").asNondeterministic()("price"))
    monkeypatch.setattr(P, "cleaned_table", lambda *_: once)
    for job in (P.impute_means, P.encode_categoricals):
        before = read.value
        assert len(job(spark, "").collect()) == 40
        assert read.value - before == 40

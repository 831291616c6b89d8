"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dwellspark.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame) -> DataFrame:
    """As ``materialize``, but as Parquet: smaller, and columns can be read alone."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Small helpers on the file system that holds the tables, whatever it is."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _at(spark, path)
    return bool(fs.exists(p))


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, in order; none if there is no such folder."""
    fs, p = _at(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _at(spark, path)
    fs.create(p, True).close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _at(spark, path)
    fs.mkdirs(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in the same run."""
    fs, p = _at(spark, path)
    fs.delete(p, True)

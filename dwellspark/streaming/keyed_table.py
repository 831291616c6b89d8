"""A table that micro-batches upsert by key, rewriting only the buckets they touch.

Rows are dealt into buckets by a hash of the key. A batch writes a new version
of each bucket that holds one of its keys, and no other: ``v=<batch>/bucket=<n>``.
The newest complete version of every bucket makes up the table. A batch that is
repeated after a stop builds on the versions before it and replaces its own, so
nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellspark.sources.files import names, remove_own

BUCKETS = 64


class KeyedTable:
    """Rows of ``schema`` with one row per ``key``, under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType, buckets: int = BUCKETS) -> None:
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path, key, schema, buckets
        self._made: set[str] = set()

    def _newest(self, before: int | None = None) -> dict[int, str]:
        """Folder of the newest complete version of each bucket."""
        out = {}
        versions = [int(name[2:]) for name in names(self.spark, self.path) if name.startswith("v=")]
        for version in sorted(v for v in versions if before is None or v < before):
            entries = names(self.spark, f"{self.path}/v={version}")
            if "_SUCCESS" in entries:
                out |= {int(name[7:]): f"{self.path}/v={version}/{name}" for name in entries if name.startswith("bucket=")}
        return out

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The table as the last complete batch left it."""
        return self._read(list(self._newest().values()))

    def upsert(self, updates: DataFrame, batch_id: int) -> list[int]:
        """Put the updates in place of the rows with their keys; returns the buckets that were rewritten.

        Versions that this run made and that no bucket needs any more are removed.
        """
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")
        updates = updates.select(*self.schema.names).persist()
        touched = sorted(row[0] for row in updates.select(bucket).distinct().collect())
        before = self._newest(before=batch_id)
        old = self._read([before[b] for b in touched if b in before]).join(updates.select(self.key), self.key, "left_anti")
        merged = old.select(*self.schema.names).unionByName(updates)
        # One file per bucket.
        merged.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/v={batch_id}")
        updates.unpersist()
        for b in touched:
            if before.get(b) in self._made:
                remove_own(self.spark, before[b])
                self._made.discard(before[b])
        self._made |= {f"{self.path}/v={batch_id}/bucket={b}" for b in touched}
        return touched

"""Tables kept in buckets of their keys, so that an upsert rewrites only the buckets it changes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardflow.session import scratch_path
from rewardflow.sources.commits import CommittedTables


class BucketedTable:
    """A table whose rows lie in ``buckets`` folders by a hash of ``keys``.

    Every upsert is a version that names new folders for the buckets with a changed row. All other buckets
    keep the files of earlier versions, and earlier versions stay readable. Choose as many buckets as give
    files of some hundred megabytes; the number is fixed for the life of the table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], buckets: int = 64):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self.buckets = buckets
        self._commits = CommittedTables(spark, root, {})

    def bucket(self) -> Column:
        """The bucket of a row, from its key columns."""
        return F.pmod(F.xxhash64(*[F.col(k).cast(self.schema[k].dataType) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def folders(self, version: int | None = None) -> dict[int, str]:
        """Each bucket's folder at a version (the latest)."""
        return {int(b): path for v in self._commits.versions()[:version] for b, path in v["folders"].items()}

    def read(self, version: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows at a version (the latest), of all buckets or of those given."""
        folders = self.folders(version)
        chosen = [folders[b] for b in sorted(folders if buckets is None else set(buckets) & set(folders))]
        return self.spark.read.schema(self.schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], self.schema)

    def _write(self, batch: str, rows: DataFrame, buckets: list[int]) -> bool:
        folder = f"{self._commits.root}/rows/{uuid.uuid4().hex}"
        if buckets:
            placed = rows.select(*self.schema.names, self.bucket().alias("_bucket")).where(F.col("_bucket").isin(buckets))
            placed.repartition(len(buckets), "_bucket").write.partitionBy("_bucket").parquet(folder)
        return self._commits.record(batch, {str(b): f"{folder}/_bucket={b}" for b in buckets})

    def create(self, rows: DataFrame) -> bool:
        """Stores the first version; False if there is one."""
        return not self._commits.versions() and self._write("first", rows, self._buckets_of(rows))

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())  # at most one row per bucket

    def upsert(self, batch: str, source: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Merges ``source`` into the table, once per ``batch``; False for a repeated batch.

        ``merge`` takes the rows of all buckets that ``source`` has keys in, and ``source``. It returns these
        rows as they shall be, with an ``action`` that says ``unchanged`` where nothing happened to a row.
        """
        if self._commits.has(batch):
            return False
        path = scratch_path(self.spark, "upsert")
        source.write.parquet(path)
        source = self.spark.read.schema(source.schema).parquet(path)
        merged = merge(self.read(buckets=self._buckets_of(source)), source)
        return self._write(batch, merged, self._buckets_of(merged.where("action <> 'unchanged'")))

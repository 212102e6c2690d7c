"""Input tables: one Parquet dataset per table under a folder, read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardflow.schemas import TABLES
from rewardflow.sources.storage import is_folder

# A micro-batch takes new files up to this size. Its fixed costs and its look at the stored state then come once per so
# many bytes, however small the files are.
STREAM_BATCH_BYTES = 256 * 1024 * 1024


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, so types never drift)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).cashback_ledger`` reads that table on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
    """A table as a file stream with its declared schema, in micro-batches of about ``batch_bytes`` (at least one file).

    The source takes the oldest files first and accepts both a single Parquet file and a folder of files (new files
    arriving later become new micro-batches). Both are given as patterns: those that match are listed by name, so
    files of the same age are taken in that order.
    """
    path = table_path(tables_dir, name)
    pattern = f"{path}/[^_.]*" if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

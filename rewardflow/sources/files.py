"""File sources and sinks: declared-schema CSV, partitioned Parquet, versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """CSV files with a header row, read with a declared schema.

    Empty fields are NULL, quoted text keeps its spaces, and a doubled quote inside quoted text is a
    literal quote. Every file's header row is skipped.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row per file; NULL as an empty field; text keeps its edge spaces."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .csv(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], within: list[str] | None = None) -> None:
    """Replace the Parquet dataset at ``path``, partitioned by ``partition_cols``.

    Rows are range-partitioned by the partition columns and then ``within``, so each task writes
    few directories, and a directory holding a large share of the rows is split over several
    tasks (range boundaries fall inside it) instead of landing in one.
    """
    order = list(partition_cols) + list(within or [])
    df.repartitionByRange(*order).write.mode("overwrite").partitionBy(*partition_cols).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet dataset with a declared schema (partition values stay text)."""
    return spark.read.schema(schema).parquet(path)

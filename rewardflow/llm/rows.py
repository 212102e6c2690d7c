"""Shared helpers for jobs over the ``documents`` table."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardflow.session import scratch_path
from rewardflow.sources.storage import remove_folder

ROWS_PER_SLICE = 50_000
ENCODED_TOGETHER = 10_000  # words given to a tokenizer at once; its answers are many times their size
SMALL_SLICE = 1 << 20  # bytes of text taken at once where every word of them needs many times its size
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SIGN_BIT = -(1 << 63)
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)  # folders of steps to delete


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written to the shared folder and read back; its shuffle files are deleted at once.

    This cuts the lineage, so that a lost executor costs no earlier step, and keeps a long job's disk use
    at what its largest step needs.
    """
    conf, path = df.sparkSession.conf, scratch_path(df.sparkSession, name)
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Deletes at the end of the block what ``stored`` wrote within it; results must be written elsewhere by then."""
    folders: list[str] = []
    token = _passing.set(folders)
    try:
        yield
    finally:
        _passing.reset(token)
        for folder in folders:
            remove_folder(spark, folder)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def with_columns_replaced(row: Column | str, df: DataFrame, names: list[str], columns: list[Column]) -> list[Column]:
    """Select list: the fields packed in ``row`` that are not in ``names``, then the new ``columns``."""
    kept = [F.col(row)[f].alias(f) for f in df.schema[row].dataType.names if f.lower() not in {n.lower() for n in names}]
    return kept + [c.alias(n) for n, c in zip(names, columns)]


def running_total(rows: DataFrame, slim: DataFrame, group: list[str], order: str, value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same ``group`` that come before this row.

    ``order`` is a hash, so its top bits cut every group into slices of about ``ROWS_PER_SLICE``
    rows. Slice totals give each slice its start, and a window inside the slice does the rest, so no
    task ever sorts a whole group, however large. ``slim`` has the same rows as ``rows`` (only the
    group, order and value columns are read) and must be cheap to read. Group columns are not NULL.
    """
    bits = max(0, math.ceil(math.log2(max(1, slim.count() / ROWS_PER_SLICE))))
    cut = F.shiftrightunsigned(F.col(order).bitwiseXOR(F.lit(_SIGN_BIT)), 64 - bits) if bits else F.lit(0).cast("long")
    earlier = (Window.unboundedPreceding, -1)
    totals = slim.groupBy(*group, cut.alias("_slice")).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(*earlier)
    starts = totals.select(*group, "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_slice").orderBy(order).rowsBetween(*earlier)
    placed = rows.withColumn("_slice", cut).join(starts, [*group, "_slice"])
    return placed.withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_slice", "_start")


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text (at least one row), to bound memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = (np.cumsum(sizes) - sizes) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


Batches = Iterator[pa.RecordBatch]


def frees_memory(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``work`` for ``mapInArrow``; after each task its Python worker gives the memory that it freed back to the system.

    Workers stay alive between tasks and would keep it, also while later steps run in the JVM only.
    """

    @wraps(work)
    def run(batches: Batches) -> Batches:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return run

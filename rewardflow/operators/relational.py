"""Relational building blocks: checked broadcasts, newest row per key, first row per key, distinct unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule dictionaries and other side tables are broadcast only when they are proven this small.
BROADCAST_ROW_LIMIT = 200_000
# Keys of a request batch (an id and one or two short strings per row) are broadcast up to this many rows.
BATCH_KEYS_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Larger inputs are returned unhinted, so the planner (with AQE) picks a shuffle join instead.
    The check reads at most ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def newest_rows(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the greatest non-NULL value of their key; ties all survive.

    Rows with a NULL key or NULL order value never survive. The newest value per key is a partial
    aggregate joined back, so a key holding a large share of the rows is never sorted in one task
    (a skewed join side is split by AQE).
    """
    keys = [key] if isinstance(key, str) else key
    valid = df.where(F.col(order_col).isNotNull() & reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    newest = valid.groupBy(*[F.col(k).alias(f"_nk_{k}") for k in keys]).agg(F.max(order_col).alias("_newest"))
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_nk_{k}") for k in keys]) & (F.col(order_col) == F.col("_newest"))
    return valid.join(newest, cond).select(*df.columns)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending sort keys, NULLs last); ties pick any.

    ``DISTINCT ON`` with an ordering, written as ``min_by`` over a sort struct, so rows combine
    map-side and a key holding a large share of the rows is never gathered or sorted in one task.
    """
    sort = F.struct(*[x for i, c in enumerate(order) for x in (c.isNull().alias(f"_n{i}"), c.alias(f"_v{i}"))])
    best = df.groupBy(*[F.col(k).alias(f"_fk_{k}") for k in keys]).agg(F.min_by(F.struct(*[F.col(c) for c in df.columns]), sort).alias("_best"))
    return best.select("_best.*")


def repeat_rows(df: DataFrame, times: Column, index: str) -> DataFrame:
    """Every row ``times`` times, numbered from 0 in ``index``.

    Numbers are made in two steps, so that a row repeated very often needs no list of that length.
    """
    step = 10_000
    outer = df.withColumn("_times", times).where("_times > 0").withColumn("_from", F.explode(F.expr(f"sequence(0L, _times - 1, {step}L)")))
    inner = F.explode(F.expr(f"sequence(_from, least(_from + {step}, _times) - 1)"))
    return outer.withColumn(index, inner).drop("_times", "_from")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Concatenate after casting to the first frame's schema, then drop duplicate rows (NULL equals NULL)."""
    schema = dfs[0].schema
    aligned = [d.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]) for d in dfs]
    return union_all(*aligned).distinct()


def explode_matching(df: DataFrame, array_col: str, keep, alias: str) -> DataFrame:
    """One row per element of ``array_col`` for which ``keep(element)`` is true, or one row with a NULL
    ``alias`` when none is (including an empty or NULL array)."""
    return df.withColumn(alias, F.explode_outer(F.filter(F.col(array_col), keep)))

"""Exact top-k search by inner product, with a uniform threshold in three phases.

A vector's score is the sum of its partial scores over groups of dimensions, each group being one score
list. The best entries of all lists give a safe cutoff per query; an entry that can reach it must reach an
equal part of it in some list, so only those are collected and scored in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardflow.llm.rows import read_corpus, stored

LISTS = 4
QUERY_BLOCK, ROW_BLOCK = 4096, 8192
AT_ONCE = 256  # queries scored together in a task


def matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of a table as rows, shorter ones filled up with zeros."""
    vectors = table.column("vector").combine_chunks()
    n = np.asarray(vectors.value_lengths())
    out = np.zeros((len(n), width), dtype=np.int64)
    out[np.arange(width) < n[:, None]] = vectors.flatten().to_numpy()
    return out


def partial_scores(queries: np.ndarray, rows: np.ndarray):
    """For each run of queries: its start and the scores by list, exact for as long as 64 bits hold them."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    groups = np.array_split(np.arange(queries.shape[1]), min(LISTS, queries.shape[1]))
    parts = [(queries[:, g].astype(kind), np.ascontiguousarray(rows[:, g].T.astype(kind))) for g in groups]
    for at in range(0, len(queries), AT_ONCE):
        yield at, [q[at : at + AT_ONCE] @ r for q, r in parts]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` rows of highest inner product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector`` (integers, none NULL). A query never finds rows of its own id.
    Ties go to the smaller id; with fewer than ``k`` other rows all are returned. Shorter vectors count as
    filled up with zeros. Rows that repeat an id are found separately. Queries meet rows in blocks of bounded size.
    """
    rows_n, queries_n = vectors.count(), queries.count()
    row_blocks, query_blocks = max(1, math.ceil(rows_n / ROW_BLOCK)), max(1, math.ceil(queries_n / QUERY_BLOCK))
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)

    def blocks(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64(df.columns[0]), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    row_side = blocks(vectors.select("vec_id", "vector"), "row_block", row_blocks, "query_block", query_blocks).groupBy("row_block", "query_block")

    def leading(q: pa.Table, r: pa.Table) -> pa.Table:
        """Full scores of the best entries of each list."""
        ids, found_q, found_s = r.column("vec_id").to_numpy(), [], []
        query_ids = q.column("query_id").to_numpy()
        if len(ids):
            for at, lists in partial_scores(matrix(q, width), matrix(r, width)):
                best = np.zeros(lists[0].shape, dtype=bool)
                for scores in lists:
                    top = np.argpartition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)) :]
                    np.put_along_axis(best, top, True, axis=1)
                of, row = np.nonzero(best)
                other = query_ids[at + of] != ids[row]
                of, row = of[other], row[other]
                found_q.append(query_ids[at + of])
                found_s.append(sum(s[of, row] for s in lists).astype(np.int64))
        return pa.table({"query_id": np.concatenate(found_q or [query_ids[:0]]), "score": np.concatenate(found_s or [query_ids[:0]])})

    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"))
    first = blocks(queries, "query_block", query_blocks, "row_block", row_blocks)
    local = first.groupBy("row_block", "query_block").cogroup(row_side).applyInArrow(leading, "query_id long, score long")
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    cutoffs = stored(local.withColumn("nth", nth).where(F.col("nth") <= k).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff")))

    def reaching(q: pa.Table, r: pa.Table) -> pa.Table:
        """All entries that reach the cutoff, with their full scores."""
        ids, query_ids, out = r.column("vec_id").to_numpy(), q.column("query_id").to_numpy(), []
        cutoff = q.column("cutoff").to_pylist()
        if len(ids):
            for at, lists in partial_scores(matrix(q, width), matrix(r, width)):
                least = np.array([[-np.inf if c is None else c] for c in cutoff[at : at + AT_ONCE]])
                collected = np.zeros(lists[0].shape, dtype=bool)
                for scores in lists:
                    collected |= scores >= (least / len(lists)).astype(scores.dtype if scores.dtype.kind == "f" else float)
                of, row = np.nonzero(collected)
                score = sum(s[of, row] for s in lists).astype(np.int64)
                keep = (score >= least[of, 0]) & (query_ids[at + of] != ids[row])
                out.append((query_ids[at + of[keep]], ids[row[keep]], score[keep]))
        cols = [np.concatenate(c) for c in zip(*out)] or [query_ids[:0]] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], cols)))

    second = blocks(queries.join(cutoffs, "query_id", "left"), "query_block", query_blocks, "row_block", row_blocks)
    entries = second.groupBy("row_block", "query_block").cogroup(row_side).applyInArrow(reaching, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return entries.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(embeddings: DataFrame, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Rows without an id or vector, and vectors that hold a NULL, NaN or infinite component, are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(F.col(id_col).alias("vec_id"), vector.alias("vector"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 rows nearest to every twentieth embedding, over all embeddings."""
    vectors = stored(integer_vectors(read_corpus(spark, tables_dir, "embeddings")))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)

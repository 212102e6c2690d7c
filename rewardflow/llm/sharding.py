"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a hash key. Candidate boundaries are probed against exact byte counts,
the interval around each wanted boundary is refined until it meets the tolerance, and only then are
the documents exchanged, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm.rows import read_corpus, running_total, stored, with_columns_replaced

PROBES_PER_BOUNDARY = 256
# The key's low bits come from the id: copies of a text are neighbours, yet a boundary can fall between them.
ID_BITS = 23
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def bytes_below(sized: DataFrame, probes: list[int]) -> list[int]:
    """Exact sum of ``size`` over the rows with ``key`` below each probe (probes ascending)."""
    edges = np.array(probes, dtype=np.int64)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(edges) + 1, dtype=np.int64)
        for b in batches:
            at = np.searchsorted(edges, b.column("key").to_numpy(), side="right")
            np.add.at(sums, at, b.column("size").to_numpy())
        full = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(sums[full])], names=["bin", "bytes"])

    bins = sized.select("key", "size").mapInArrow(histogram, "bin long, bytes long").groupBy("bin").agg(F.sum("bytes").alias("bytes"))
    counts = np.zeros(len(edges) + 1, dtype=np.int64)
    for r in bins.collect():  # at most one row per probe
        counts[r["bin"]] = r["bytes"]
    return np.cumsum(counts)[:-1].tolist()


def splitters(sized: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut the rows into ``shards`` ranges, each boundary within ``tolerance`` of a shard's bytes.

    A boundary that a single key keeps out of tolerance is put at the nearer side of that key.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    wanted = [total * j / shards for j in range(1, shards)]
    low, high = [(_LOWEST, 0)] * len(wanted), [(_HIGHEST, total)] * len(wanted)
    done: dict[int, int] = {}
    while len(done) < len(wanted):
        probes = set()
        for j in range(len(wanted)):
            if j not in done:
                a, b = low[j][0], high[j][0]
                probes.update(a + (b - a) * i // PROBES_PER_BOUNDARY for i in range(1, PROBES_PER_BOUNDARY))
        ordered = sorted(probes)
        for key, below in zip(ordered, bytes_below(sized, ordered)):
            for j, want in enumerate(wanted):
                if below <= want and key > low[j][0]:
                    low[j] = (key, below)
                if below > want and key < high[j][0]:
                    high[j] = (key, below)
        for j, want in enumerate(wanted):
            near = min(low[j], high[j], key=lambda side: abs(side[1] - want))
            if abs(near[1] - want) <= tolerance * total / shards or high[j][0] - low[j][0] <= 1:
                done.setdefault(j, near[0])
    return [done[j] for j in range(len(wanted))]


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot``.

    * ``size`` is the text's UTF-8 bytes plus 1, so a NULL or empty text has size 1.
    * Shards have near-equal sums of ``size``: each boundary is within ``tolerance`` of a shard's share, or
      next to the document that is too large for that.
    * ``slot`` numbers a shard's documents from 0 without gaps, in hash order of the id.
    * Copies of a text are neighbours in key order, so they mostly share a shard; a text with more copies
      than fit is continued in the next. Rows that repeat an id, or have none, are placed like others.
    * An input column named like an added one is replaced. An empty table gives an empty result.
    """
    text_hash, id_hash = F.xxhash64(text_col), F.xxhash64(F.lit(1), F.col(id_col))
    low_bits = (1 << ID_BITS) - 1
    keyed = docs.select(
        F.struct("*").alias("row"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        text_hash.bitwiseAND(F.lit(~low_bits)).bitwiseOR(id_hash.bitwiseAND(F.lit(low_bits))).alias("key"),
        F.xxhash64(F.lit(2), F.col(id_col)).alias("place"),
        F.lit(1).cast("long").alias("one"),
    )
    sized = stored(keyed.drop("row"))
    cuts = splitters(sized, shards, tolerance)
    shard = reduce(add, [(F.col("key") >= F.lit(c)).cast("int") for c in cuts], F.lit(0)).alias("shard")
    placed = running_total(keyed.select("*", shard), sized.select("*", shard), ["shard"], "place", "one", "slot")
    return placed.select(*with_columns_replaced("row", placed, ["size", "shard", "slot"], [F.col("size"), F.col("shard"), F.col("slot")]))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, with a checksum of each text."""
    placed = shard_by_bytes(read_corpus(spark, tables_dir).select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to its distinct digests,
those already indexed are removed by a sort-merge anti-join, and the rest are appended.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm.rows import read_corpus, stored
from rewardflow.session import scratch_path


class DigestIndex:
    """Digests seen so far, each with the id of the document that stays for it.

    ``path`` is a shared folder that outlives the session; opening it again finds the same index.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64):
        self.spark = spark
        self.table = "digest_index_" + re.sub(r"\W", "_", path)[-80:]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )
        self.buckets = buckets

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, entries: DataFrame) -> None:
        """Store new digests; one writing task per bucket keeps the number of files low."""
        entries.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents of a batch stay, given everything indexed before; the batch is then indexed.

    Returns one row per input row: ``doc_id``, ``digest`` (SHA-256 of the text), ``keep_id`` (the
    document that stays for this text), ``group_size`` (rows of this batch with the text) and ``kept``.

    * Texts are compared as they are. A NULL text counts as empty.
    * Of equal texts in one batch the largest id stays; a text indexed earlier keeps its earlier id.
    * Running a batch again changes nothing: its digests are known and keep their ids.
    * Rows without an id can only stay for a text that no row with an id has; rows that repeat
      both the id and the text that stay are all marked kept. Other columns are ignored.
    """
    hashed = stored(docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest")))
    groups = hashed.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append(groups.join(index.entries().hint("merge"), "digest", "left_anti"))
    # Written out, so that the last join shuffles both sides and Spark can split a text with very many copies.
    resolved = stored(groups.drop("keep_id").join(index.entries().hint("merge"), "digest"))
    return hashed.join(resolved, "digest").select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text, using a new index."""
    docs = read_corpus(spark, tables_dir)
    index = DigestIndex(spark, scratch_path(spark, "digest-index"), docs.schema["doc_id"].dataType.simpleString())
    return deduplicate(docs, index).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))

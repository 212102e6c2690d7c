"""Mixes sources to target weights with a low-discrepancy schedule.

Every source's documents are put in hash order and cut into blocks of equal words. Golden-ratio points mapped
through the sources' cumulative weights say which source each slot of the mix takes its next block from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardflow.llm.rows import read_corpus, running_total, stored

WORD = r"[^\x20\x09-\x0D]+"
WORDS_PER_BLOCK = 4096
LEAST_BLOCKS = 64
MOST_PASSES = 3
GOLDEN = (math.sqrt(5) - 1) / 2


def fill_targets(sizes: list[int], weights: list[float], most_passes: int = MOST_PASSES) -> list[float]:
    """Shares of the total by weight; what a source cannot give in ``most_passes`` goes to the others by weight."""
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        per_weight = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * per_weight >= most_passes * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_passes * sizes[i]) if full else weights[i] * per_weight
        rest -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def source_plan(sizes: DataFrame, weights: tuple[float, ...]) -> list[dict]:
    """Per source: words, target, block and slot counts. Sources are a configuration-sized list, one row each."""
    rows = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = fill_targets([r["size"] for r in rows], [weights[i % len(weights)] for i in range(len(rows))])
    plan = []
    for i, (r, target) in enumerate(zip(rows, targets)):
        block_words = max(1, min(WORDS_PER_BLOCK, r["size"] // LEAST_BLOCKS))
        blocks = -(-r["size"] // block_words)
        slots = round(target * blocks / r["size"]) if blocks else 0
        plan.append({"nr": i, "source": r["source"], "source_size": r["size"], "target": target, "block_words": block_words, "blocks": blocks, "slots": slots})
    return plan


def schedule(spark: SparkSession, plan: list[dict]) -> DataFrame:
    """The mix's slots: ``slot``, the source number ``nr`` and ``turn``, the slot's rank among its source's slots.

    Slots are points of the golden-ratio sequence, so every stretch of the mix holds the sources in about
    their target shares. A source stops at its number of slots; a few more points than slots are drawn, as
    many as the sequence's discrepancy can leave a source short.
    """
    slots = np.array([p["slots"] for p in plan], dtype=np.int64)
    total = int(slots.sum())
    if not total:
        return spark.range(0).select(F.col("id").alias("slot"), F.lit(0).alias("nr"), F.col("id").alias("turn"))
    edges = np.cumsum(slots) / total
    short = 2 * math.log(total + 2)
    points = total + math.ceil(short * total / int(slots[slots > 0].min()))
    per_run = 100_000

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.column("slot").to_numpy()
            nr = np.minimum(np.searchsorted(edges, (at * GOLDEN) % 1.0, side="right"), len(edges) - 1)
            yield pa.RecordBatch.from_arrays([b.column("slot"), pa.array(nr.astype(np.int32))], names=["slot", "nr"])

    drawn = spark.range(points).select(F.col("id").alias("slot")).mapInArrow(draw, "slot long, nr int").withColumn("run", F.expr(f"slot div {per_run}"))
    earlier = Window.partitionBy("nr").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy("nr", "run").count().select("nr", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    turn = F.col("start") + F.row_number().over(Window.partitionBy("nr", "run").orderBy("slot")) - 1
    most = F.element_at(F.array(*[F.lit(int(s)) for s in slots]), F.col("nr") + 1)
    return drawn.join(starts, ["nr", "run"]).select("slot", "nr", turn.alias("turn")).where(F.col("turn") < most)


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame, list[dict]]:
    """Mixes the sources to their targets; returns the sized documents, the mix and the plan per source.

    * The mix has a row per document part: ``slot``, ``doc_id``, ``nr`` (the source's number) and the words
      ``first`` up to ``until`` of the text. Ordered by slot it is the training order.
    * Sources in code point order, NULL last, have the given weights in turn. Their targets share the words
      of all documents; a target never exceeds three times its source, the rest is reshared by weight.
    * A source's blocks are taken in turn, so a document's words are used at most three times.
    * Documents without words have size 0 and never appear in the mix. Rows that repeat an id are separate
      documents of that id; rows without one are mixed like others. Reruns give the same mix.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.col(id_col)).alias("place"),
        )
    )
    plan = source_plan(sized, weights)
    numbers = spark.createDataFrame([(p["nr"], p["source"], p["block_words"], p["blocks"]) for p in plan], "nr int, source string, block_words long, blocks long")
    known = sized.withColumnRenamed("source", "name").join(F.broadcast(numbers), F.col("name").eqNullSafe(F.col("source"))).where("size > 0").drop("name", "source")
    placed = running_total(known, known, ["nr"], "place", "size", "begin")
    parts = placed.withColumn("block", F.explode(F.expr("sequence(begin div block_words, (begin + size - 1) div block_words)")))
    first = F.greatest(F.expr("block * block_words - begin"), F.lit(0))
    until = F.least(F.expr("(block + 1) * block_words - begin"), F.col("size"))
    parts = parts.select("nr", "block", "doc_id", first.alias("first"), until.alias("until"))
    turns = schedule(spark, plan).join(F.broadcast(numbers.select("nr", "blocks")), "nr").withColumn("block", F.expr("turn % blocks"))
    return sized, turns.join(parts, ["nr", "block"]).select("slot", "nr", "doc_id", "first", "until"), plan


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    sized, mixed, plan = mix(read_corpus(spark, tables_dir))
    taken = mixed.groupBy("doc_id").agg(F.sum(F.col("until") - F.col("first")).alias("taken"))
    targets = spark.createDataFrame([(p["source"], p["source_size"], p["target"]) for p in plan], "name string, source_size long, target double")
    return (
        sized.join(taken, "doc_id", "left")
        .join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )

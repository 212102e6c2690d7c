"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for every node of ``links``.

    ``links`` has columns ``a`` and ``b``, neither NULL; direction, repeats and loops do not matter. Each
    round points all larger, then all smaller neighbours of a node at the smallest one, until nothing
    changes. That takes a logarithmic number of rounds, and joins only ever multiply a row by one.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    pairs = stored(pairs)
    before = None
    while True:
        both = pairs.union(pairs.select("u", "v"))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        joined = large.join(least, "v")
        small = joined.where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u")).union(least.select("v", F.col("m").alias("u"))).distinct()
        pairs = stored(small)
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("u").alias("node")).distinct()
    return pairs.select(F.col("v").alias("node"), F.col("u").alias("component")).union(roots.select("node", F.col("node").alias("component")))

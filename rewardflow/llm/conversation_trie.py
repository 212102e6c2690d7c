"""A trie of conversation beginnings: which turns conversations share from their start, and what that saves.

It is built as a burst trie. A container holds the rest of all conversations below one head node. One that is
too large for a task bursts by its next turn: turns that alone fill a container become heads of their own,
the others are dealt to several containers. What is left fits a task each, where it is sorted and swept into
nodes. Only heads and small sums per container are combined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.llm.rows import stored

WIDTH = 16  # bytes of a prefix id
CONTAINER_TURNS = 5_000
MAX_HEADS = 100_000  # of one burst; their table is broadcast
CHUNK = 1 << 16  # conversation ids in one piece of a digest's input
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
HEAD = "head binary, top int, conv long, parent_conv long, n long, before array<long>, end_chars long, above array<binary>"
SIZE = f"octet_length(path) div {WIDTH}"
SWEPT = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")] + [("ends_sha256", pa.string()), ("head", pa.binary())]
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` and ``chars`` of every conversation.

    ``path`` is one binary with an id of 16 bytes for each beginning of the conversation, so that two
    conversations share a beginning exactly when they share its id. ``chars`` has the code points up to there.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat_ws(":", F.length(role), role, text)
    turn = F.struct("turn", F.unhex(F.md5(content)).alias("id"), F.length(text).cast("long").alias("chars"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            paths, chars = [], []
            for turns in b.column("ids").to_pylist():
                state, ids = hashlib.blake2b(digest_size=WIDTH), []
                for t in turns:
                    state.update(t)
                    ids.append(state.digest())
                paths.append(b"".join(ids))
            for sizes in b.column("sizes").to_pylist():
                total = 0
                chars.append([total := total + s for s in sizes])
            yield pa.RecordBatch.from_arrays([b.column("conv_id").cast(pa.int64()), pa.array(paths, pa.binary()), pa.array(chars, pa.list_(pa.int64()))], names=["conv_id", "path", "chars"])

    slim = gathered.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.chars").alias("sizes"))
    return slim.mapInArrow(chain, "conv_id long, path binary, chars array<long>")


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each distinct path once: ``conv_id`` (its smallest), ``n``, and a digest of the ids of its conversations.

    The digest needs all ids in order. Ordered ranges first turn them into a few long strings each, so the
    task that reads a very common path gets few rows.
    """
    keyed = paths.select(F.expr(f"right(hex(path), {2 * WIDTH})").alias("end"), "conv_id", "path", "chars")
    names = ["end", "conv_id", "n", "listed", "path", "chars"]
    schema = "end string, conv_id long, n long, listed string, path binary, chars array<long>"

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids = None, []

        def row() -> pa.RecordBatch:
            end, path, chars = group
            columns = [pa.array([end]), pa.array([ids[0]]), pa.array([len(ids)]), pa.array([",".join(map(str, ids))]), pa.array([path], pa.binary()), pa.array([chars], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for b in batches:
            for r in b.to_pylist():
                if group and (r["end"] != group[0] or len(ids) == CHUNK):
                    yield row()
                    group = None
                if not group:
                    group, ids = (r["end"], r["path"], r["chars"]), []
                ids.append(r["conv_id"])
        if group:
            yield row()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest = None, None

        def row() -> pa.RecordBatch:
            columns = [pa.array([group["conv_id"]]), pa.array([group["n"]]), pa.array([digest.hexdigest()]), pa.array([group["path"]], pa.binary()), pa.array([group["chars"]], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "n", "ends", "path", "chars"])

        for b in batches:
            for r in b.to_pylist():
                if group and r["end"] == group["end"]:
                    digest.update(b"," + r["listed"].encode())
                    group["n"] += r["n"]
                    continue
                if group:
                    yield row()
                group, digest = r, hashlib.sha256(r["listed"].encode())
        if group:
            yield row()

    ordered = keyed.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInArrow(listed, schema)
    return ordered.repartition("end").sortWithinPartitions("end", "conv_id").mapInArrow(digested, "conv_id long, n long, ends string, path binary, chars array<long>")


def sweep(container: pa.Table) -> pa.Table:
    """The nodes below a container's head, from its members in the order of their paths."""
    rows = sorted(container.to_pylist(), key=lambda r: r["path"])
    nodes: list[dict] = []
    open_nodes: list[int] = []  # the nodes on the path of the member before, below the head
    top, before = rows[0]["depth"], b""
    for r in rows:
        path, chars = r["path"], r["chars"]
        shared = 0
        while shared < len(open_nodes) and path[WIDTH * (top + shared) : WIDTH * (top + shared + 1)] == before[WIDTH * (top + shared) : WIDTH * (top + shared + 1)]:
            shared += 1
        del open_nodes[shared:]
        for depth in range(top + shared + 1, len(chars) + 1):
            parent = open_nodes[-1] if open_nodes else None
            length = chars[depth - 1] - (chars[depth - 2] if depth > 1 else 0)
            open_nodes.append(len(nodes))
            nodes.append({"depth": depth, "up": parent, "chars": length, "conv_id": r["conv_id"], "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NO_ENDS})
        end = nodes[open_nodes[-1]]
        end["n_convs"] += r["n"]
        end["conv_id"] = min(end["conv_id"], r["conv_id"])
        end["ends_sha256"] = r["ends"]
        before = path
    for node in reversed(nodes):  # children come after their parent
        node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("chars")
        node["n_leaves"] = node["n_leaves"] or 1
        if node["up"] is not None:
            parent = nodes[node["up"]]
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
            parent["n_children"] += 1
            for sum_ in ("n_convs", "n_leaves", "saved_tokens"):
                parent[sum_] += node[sum_]
    for node in nodes:
        up = node.pop("up")
        node["parent_conv_id"] = rows[0]["head_conv"] if up is None else nodes[up]["conv_id"]
        node["head"] = rows[0]["head"] if up is None else None
    return pa.Table.from_pylist(nodes, schema=SWEPT)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per distinct conversation beginning: a node, named by its smallest conversation and its depth.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name more ``conv_id``, which have no
    turns. Turns are ordered by ``turn``, NULL first, and by a digest of their content where that ties; repeated
    rows are turns too. A NULL role or text is empty, and turns without a ``conv_id`` are left out. Other columns
    are not read. The root has depth 0; a table without conversations has no nodes.

    Columns: ``n_convs`` conversations begin this way; ``n_children`` and ``n_leaves`` count the nodes right below
    and the childless ones of the subtree; ``saved_tokens`` sums, over the subtree, the code points of a node's last
    text for every conversation but one; ``ends_sha256`` is a digest of the ids that end here, ascending.
    """
    spark = turns.sparkSession
    members = stored(distinct_paths(stored(conversation_paths(turns, conversations), "paths")), "members")
    total = members.agg(F.min("conv_id").alias("conv"), F.sum("n").alias("n"), F.sum(F.expr(SIZE)).alias("turns")).first()
    if total["n"] is None:
        return spark.createDataFrame([], NODE)
    limit = max(container_turns, total["turns"] // MAX_HEADS)
    heads = spark.createDataFrame([(b"", -1, total["conv"], None, total["n"], [0], 0, [b""])], HEAD)
    head = [F.lit(0).alias("depth"), F.lit(b"").alias("head"), F.lit(total["conv"]).alias("head_conv"), F.lit(total["turns"]).alias("head_turns"), F.array(F.lit(b"")).alias("above")]
    inside = members.select("*", *head)
    contained, ended = [], []
    while True:
        ended.append(inside.where(f"{SIZE} = depth").select("head", "ends"))
        below = inside.where(f"{SIZE} > depth").withColumn("next", F.expr(f"substring(path, {WIDTH} * depth + 1, {WIDTH})"))
        sizes = below.groupBy("next").agg(F.sum(F.expr(f"{SIZE} - depth")).alias("turns"), F.count("*").alias("paths"))
        # At most MAX_HEADS rows, since each stands for more than `limit` of all turns.
        crowded = stored(sizes.where((F.col("turns") > limit) & (F.col("paths") > 1)).select("next", "turns"), "crowded")
        bucket = F.pmod(F.xxhash64("next"), F.expr(f"head_turns div {limit} + 1"))
        contained.append(below.join(F.broadcast(crowded), "next", "left_anti").select("head", "head_conv", "depth", bucket.alias("bucket"), "conv_id", "n", "ends", "path", "chars"))
        if crowded.isEmpty():
            break
        moving = below.drop("head_turns").join(F.broadcast(crowded.withColumnRenamed("turns", "head_turns")), "next")
        found = stored(new_heads(moving), "heads")
        heads = heads.union(found.drop("next", "bottom"))
        places = found.select("next", F.col("bottom").alias("depth"), "head", F.col("conv").alias("head_conv"), "above")
        moved = moving.drop("depth", "head", "head_conv", "above").join(F.broadcast(places), "next")
        inside = stored(moved.select(*inside.columns), "burst")

    swept = reduce(DataFrame.union, contained).groupBy("head", "bucket").applyInArrow(sweep, f"{NODE}, head binary")
    swept = stored(swept, "nodes")
    return swept.drop("head").union(head_nodes(heads, swept, reduce(DataFrame.union, ended)))


def new_heads(moving: DataFrame) -> DataFrame:
    """One head per crowded next turn, at the last turn that all its members share."""
    low_high = moving.groupBy("next").agg(
        F.min("path").alias("low"), F.max("path").alias("high"), F.min("conv_id").alias("conv"), F.sum("n").alias("n"),
        F.first("depth").alias("top"), F.first("head_conv").alias("parent_conv"), F.first("chars").alias("chars"), F.first("above").alias("above"),
    )
    turns = f"cast(least(octet_length(low), octet_length(high)) div {WIDTH} as int)"
    at = f"{WIDTH} * i - {WIDTH - 1}, {WIDTH}"
    differs = f"cast(array_position(transform(sequence(1, {turns}), i -> substring(low, {at}) = substring(high, {at})), false) as int)"
    placed = low_high.withColumn("bottom", F.expr(f"coalesce(nullif({differs}, 0) - 1, {turns})"))
    placed = placed.withColumn("head", F.expr(f"substring(low, {WIDTH} * bottom - {WIDTH - 1}, {WIDTH})"))
    before = F.expr("slice(concat(array(0L), chars), top + 1, bottom - top)").alias("before")
    return placed.select("next", "bottom", "head", "top", "conv", "parent_conv", "n", before, F.expr("element_at(chars, bottom)").alias("end_chars"), F.concat("above", F.array("head")).alias("above"))


def head_nodes(heads: DataFrame, swept: DataFrame, ended: DataFrame) -> DataFrame:
    """The heads and the nodes on the way to each from the head above, with the sums of what lies below."""
    tops = swept.where("head is not null").groupBy("head").agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    own = heads.join(tops, "head", "left").select("head", "above", F.expr("(n - 1) * (end_chars - before[0])").alias("way"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved")))
    upward = own.select("head", "leaves", "saved", "children", "way", F.posexplode(F.reverse("above")).alias("up", "above"))
    children = F.when(F.col("up") == 0, F.col("children")).when(F.col("up") == 1, 1).otherwise(0)
    saved = F.col("saved") + F.when(F.col("up") > 0, F.col("way")).otherwise(0)
    sums = upward.groupBy(F.col("above").alias("head")).agg(F.sum(children).alias("children"), F.sum("leaves").alias("leaves"), F.sum(saved).alias("saved"))
    rows = heads.join(sums, "head").join(ended, "head", "left").select("*", F.size("before").alias("steps"), F.posexplode("before").alias("step", "start_chars"))
    last = F.expr("step = steps - 1")
    columns = [
        F.col("conv"), F.expr("top + 1 + step").cast("long"), F.when(F.col("step") == 0, F.col("parent_conv")).otherwise(F.col("conv")), F.col("n"),
        F.when(last, F.col("children")).otherwise(1), F.greatest("leaves", F.lit(1)), F.expr("saved + (n - 1) * (end_chars - start_chars)"),
        F.when(last, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(NO_ENDS),
    ]
    return rows.select(*columns)

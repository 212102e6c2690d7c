"""Similarity join of documents on their sets of word n-grams, exact for a Jaccard threshold.

N-grams are ordered from rare to frequent. Two similar documents must share something at the start of
that order: one rare n-gram, or two frequent ones that follow each other. Documents are indexed by those
only. Candidates are checked on their full sets. Within a group of near-copies every document is first checked
against the most typical one; what that leaves apart is compared by how it differs from that one, or, where it
has little in common with it, by the order of all its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm.components import components
from rewardflow.llm.rows import SMALL_SLICE, frees_memory, read_corpus, stored, text_slices

RARE = 32  # n-grams in more documents than this are indexed in pairs
# Documents that share less than FAR percent with the typical document are compared with each other directly,
# those that share at least CLOSE percent by their changes. Two similar documents differ in this share by at
# most a fifth, so each pair falls into one class or the other.
CLOSE, FAR = 40, 61
MOST_BITS = 1 << 27  # of the bit map that all tasks get
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many words (runs without white space, A to Z in lower case) each text has, and all their hashes."""
    import xxhash

    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat = split.flatten()
    real = np.asarray(pc.binary_length(flat)) > 0
    before = np.concatenate([[0], np.cumsum(real)])
    counts = np.diff(before[np.asarray(split.offsets) - split.offsets[0].as_py()])
    words = flat.filter(pa.array(real)).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), dtype=np.uint64, count=len(words.dictionary))
    return counts, known[np.asarray(words.indices)] if len(known) else known


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted 64-bit hashes; a text of fewer words is one n-gram."""
    counts, words = word_hashes(texts)
    ends = np.cumsum(counts)
    grams = np.zeros(len(words), dtype=np.uint64)
    for i in range(n):
        some = max(0, len(words) - i)
        grams[:some] = (grams[:some] ^ words[i:]) * _MIX
        grams ^= grams >> np.uint64(32)
    sets = []
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        if end - start >= n or end == start:
            sets.append(np.unique(grams[start : max(start, end - n + 1)]))
        else:
            whole = words[start : start + 1] + np.uint64(end - start)
            for w in words[start + 1 : end]:
                whole = (whole ^ w) * _MIX
                whole ^= whole >> np.uint64(32)
            sets.append(whole)
    return sets


class Bounds:
    """What a threshold in percent implies for a set of ``n`` n-grams."""

    def __init__(self, percent: int):
        if not 80 <= percent <= 100:
            raise ValueError("the similarity threshold must be 80 to 100 percent")
        self.percent = percent
        # The part of all n-grams that is ordered by frequency; a little more than any document's index needs.
        self.ordered = np.uint64(min(0.99, 2.25 * (100 - percent) / percent + 0.01) * 2**64)

    def missing(self, n: int) -> int:
        """The most n-grams of the set that a similar set can lack."""
        return n * (100 - self.percent) // 100

    def apart(self, n: int) -> int:
        """The most n-grams that only one of two similar sets has."""
        return n * (100 - self.percent) // self.percent


def repeated_bits(repeated: DataFrame) -> np.ndarray:
    """A bit map with the places of all n-grams in ``repeated``, to leave out most others before they are shuffled.

    It has about 16 bits for every n-gram but never more than ``MOST_BITS`` (16 MB). Beyond that more n-grams than
    needed pass, which the join with ``repeated`` drops.
    """
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(6, (16 * repeated.count()).bit_length()))
    place = F.col("gram").bitwiseAND(F.lit(bits - 1))
    words = repeated.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(gram & 63 AS INT))")).alias("bits")).toArrow()
    out = np.zeros(bits // 64, dtype=np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def in_bits(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether each n-gram's place is set in a bit map."""
    place = grams & np.uint64(64 * len(bits) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def index_keys(bounds: Bounds, n: int, ordered: int, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of a set's index entries, from its n-grams that other documents have too.

    ``ordered`` says how many of its n-grams are ordered by frequency, the unshared ones included. A similar
    set lacks few of these, so once enough are covered the two must share a key: ``missing(n) + 1`` rare
    ones, or else rare ones and pairs of neighbouring frequent ones, as each difference parts one pair.
    """
    inside = grams < bounds.ordered
    rest = grams[~inside]
    grams, counts = grams[inside], counts[inside]
    order = np.lexsort((grams, counts))
    grams, counts = grams[order], counts[order]
    covered = ordered - len(grams)  # unshared n-grams come first and need no entry
    rare = grams[counts <= RARE][: max(0, bounds.missing(n) + 1 - covered)]
    covered += len(rare)
    if covered > bounds.missing(n):
        return rare
    frequent = grams[counts > RARE]
    need = 2 * max(0, bounds.apart(n) + 1 - covered)
    enough = len(frequent) >= need
    frequent = frequent[:need]
    pairs = (frequent[:-1] * _MIX) ^ frequent[1:]
    return np.concatenate([rare, pairs, rest[:0] if enough else rest])


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` with the sizes and full sets of both, what they share, and whether that is enough."""
    left, right = (sets.select(F.col("node").alias(c), F.col("grams").alias(f"{c}_grams"), F.size("grams").alias(f"{c}_n")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("a_grams", "b_grams")))
    union = F.col("a_n") + F.col("b_n") - F.col("shared")
    return both.withColumn("union", union).withColumn("similar", F.col("shared") * 100 >= percent * F.col("union"))


def pairs_by_changes(versions: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that can be similar, by how each differs from the same typical document.

    ``versions`` has a document ``a`` and the size of its set, the typical one ``b``, ``component``, ``similar`` and
    ``changes``: the n-grams that only one of the two has. For all versions of ``b`` it has the size of the
    ``largest`` set and the fewest changes of a ``strange`` version, one that is not similar to ``b``.

    Two sets differ by the changes that they do not share. So similar versions of which one is strange share a
    change, and with changes in order from rare to frequent, the first that they share has few before it: at
    most (own changes - the other's + how many n-grams may differ) / 2. Only those places are looked up.
    """

    def apart(sizes: Column) -> Column:
        """The most n-grams that only one of two similar sets has, from the sum of their sizes."""
        return F.floor(sizes * (100 - percent) / (100 + percent))

    most = apart(F.col("a_n") + F.least("largest", F.floor(F.col("a_n") * 100 / percent)))
    size = F.size("changes")
    sized = versions.select("a", "b", "a_n", "component", "similar", size.alias("size"), most.alias("most"), F.floor((size - F.col("strange") + most) / 2).alias("early"))
    changes = versions.select("a", "b", F.explode("changes").alias("change"))
    counts = stored(changes.groupBy("b", "change").agg(F.count("*").alias("n")).where("n > 1"))
    # Changes that no other version has come first in the order; they use up places but need no look-up.
    known = changes.join(counts, ["b", "change"]).groupBy("a", "b").agg(F.array_sort(F.collect_list(F.struct("n", "change"))).alias("common"))
    placed = sized.join(known, ["a", "b"]).select("*", F.posexplode(F.col("common")["change"]).alias("nr", "change")).withColumn("place", F.col("size") - F.size("common") + F.col("nr"))
    keys = stored(placed.where("place <= IF(similar, early, most)").select("a", "b", "a_n", "component", "similar", "size", "change", "place", (F.col("place") <= F.col("early")).alias("early")))

    def met(one: DataFrame, two: DataFrame) -> DataFrame:
        one, two = (df.select("b", "change", *[F.col(c).alias(f"{c}_{side}") for c in ("a", "a_n", "component", "size", "place")]) for df, side in ((one, "1"), (two, "2")))
        more, differ = F.col("size_1") - F.col("size_2"), apart(F.col("a_n_1") + F.col("a_n_2"))
        soon = (F.col("place_1") * 2 <= differ + more) & (F.col("place_2") * 2 <= differ - more)
        return one.join(two, ["b", "change"]).where((F.col("component_1") != F.col("component_2")) & soon).select(F.least("a_1", "a_2").alias("a"), F.greatest("a_1", "a_2").alias("b"))

    strange = keys.where("NOT similar")
    return met(strange, keys.where("similar")).union(met(strange.where("early"), strange.where("early"))).distinct()


def pairs_in_order(docs: DataFrame, full: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links between ``docs`` and pairs of them that may be similar too.

    ``docs`` has a document ``a``, the size ``n`` of its set and its ``component``; ``full`` has all sets. All their
    n-grams are put in order from rare to frequent. What two documents have before the first n-gram that they share
    is in one of them only, so in similar ones little comes before it. Of the documents that share such an n-gram,
    the one that has it earliest has the least of its own. All others are compared with that one. Only those that
    remain in different groups are paired.
    """
    grams = full.withColumnRenamed("node", "a").join(docs, "a", "left_semi").select("a", F.explode("grams").alias("gram"))
    counts = stored(grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"))
    known = grams.join(counts, "gram").groupBy("a").agg(F.array_sort(F.collect_set(F.struct("n", "gram"))).alias("common"))
    own = F.col("n") - F.size("common")  # n-grams that no other has come first
    early = F.floor(F.col("n") * (100 - percent) / 100) + 1 - own
    placed = docs.join(known, "a").where(early > 0).select("a", "n", "component", own.alias("own"), F.posexplode(F.slice(F.col("common")["gram"], F.lit(1), early.cast("int"))).alias("nr", "gram"))
    placed = stored(placed.select("a", "n", "component", "gram", (F.col("own") + F.col("nr")).alias("place")))

    def may_match(place: Column, n: Column) -> Column:
        return (F.col("place") + place) * (100 + percent) <= (F.col("n") + n) * (100 - percent)

    first = placed.groupBy("gram").agg(F.min(F.struct("place", "a", "n")).alias("first"), F.count("*").alias("sharing")).where("sharing > 1")
    met = placed.join(first, "gram").where((F.col("a") != F.col("first.a")) & may_match(F.col("first.place"), F.col("first.n")))
    links = stored(compared(met.select("a", F.col("first.a").alias("b")).distinct(), full, percent).where("similar").select("a", "b"))
    # A document's group is now the one of its component, joined with those that the new links lead to.
    group = docs.select("a", F.col("component").alias("b")).where("a <> b")
    found = stored(components(links.union(group))).select(F.col("node").alias("a"), F.col("component").alias("joined"))
    left = placed.join(found, "a", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")
    other = left.select("gram", *[F.col(c).alias(f"{c}_2") for c in ("a", "n", "component", "place")])
    rest = left.join(other, "gram").where((F.col("component") < F.col("component_2")) & may_match(F.col("place_2"), F.col("n_2")))
    return links, rest.select("a", F.col("a_2").alias("b")).distinct()


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by similar sets of word n-grams.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id`` (the
    smallest id reachable by links, its own included).

    * Words are runs without white space; A to Z count in either case. A text of fewer than ``n`` words is one
      n-gram. A text without words, or NULL, has an empty set and is linked with nothing.
    * Two documents are linked when their sets share at least ``percent`` of their union (80 to 100).
    * Documents with equal sets are linked; only one of them is compared with others.
    * Rows that repeat an id are one document with several texts. Rows without an id are linked like others but
      never give a group its id. Other columns are ignored.
    """
    bounds = Bounds(percent)
    id_type = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    @frees_memory
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for b in text_slices(batches, "text", SMALL_SLICE):
            sets = ngram_sets(b.column("text"), n)
            ordered = [int(np.searchsorted(s, bounds.ordered)) for s in sets]
            grams = [s[: max(o, 2 * bounds.apart(len(s)) + 3)].view(np.int64) for s, o in zip(sets, ordered)]
            keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), sizes, pa.array(keys, pa.binary()), pa.array(ordered, pa.int64()), pa.array(grams, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "ordered", "grams"],
            )

    @frees_memory
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, "text", SMALL_SLICE):
            sets = [s.view(np.int64) for s in ngram_sets(b.column("text"), n)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "grams"])

    @frees_memory
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            shared = b.column("shared")
            values, edges = shared.flatten(), np.asarray(shared.offsets) - shared.offsets[0].as_py()
            grams, counts = values.field("gram").to_numpy().view(np.uint64), values.field("n").to_numpy()
            sizes, ordered = b.column("n_shingles").to_pylist(), b.column("ordered").to_pylist()
            for i, (s, e) in enumerate(zip(edges, edges[1:])):
                out.append(index_keys(bounds, sizes[i], ordered[i], grams[s:e], counts[s:e]))
            row = np.repeat(np.arange(b.num_rows), [len(k) for k in out])
            own = 1 - (np.diff(edges) / np.maximum(1, b.column("emitted").to_numpy()))
            keys = np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), b.column("node").take(pa.array(row)), b.column("n_shingles").take(pa.array(row)), pa.array(own[row])], names=["key", "node", "n", "own"]
            )

    sets = stored(slim.mapInArrow(summary, f"doc_id {id_type}, n_shingles long, set_key binary, ordered long, grams array<long>"))
    # One document for each distinct set.
    one = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first(F.struct("n_shingles", "ordered", "grams")).alias("s"))
    nodes = stored(one.select("set_key", "node", "s.*", F.size("s.grams").alias("emitted")))

    grams = nodes.select("node", F.explode("grams").alias("gram"))
    # Stored, so that the join shuffles both sides and Spark can split an n-gram of very many documents.
    shared = stored(grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"))
    bits = repeated_bits(shared)

    @frees_memory
    def maybe_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = b.column("grams")
            values = sets.flatten().to_numpy()
            kept = np.flatnonzero(in_bits(bits, values.view(np.uint64)))
            row = np.searchsorted(np.asarray(sets.offsets) - sets.offsets[0].as_py(), kept, side="right") - 1
            yield pa.RecordBatch.from_arrays([b.column("node").take(pa.array(row)), pa.array(values[kept])], names=["node", "gram"])

    some = nodes.select("node", "grams").mapInArrow(maybe_repeated, f"node {id_type}, gram long")
    by_node = some.join(shared, "gram").groupBy("node").agg(F.collect_list(F.struct("gram", "n")).alias("shared"))
    by_node = by_node.join(nodes.drop("set_key", "grams"), "node")
    index = stored(by_node.mapInArrow(entries, f"key long, node {id_type}, n long, own double"))

    # The document with the fewest n-grams of its own is the most typical one of an index key.
    typical = index.groupBy("key").agg(F.count("*").alias("entries"), F.min(F.struct("own", "node", "n")).alias("hub")).where("entries > 1")
    index = stored(index.join(typical, "key").select("key", "node", "n", "hub"))
    texts = slim.join(index.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    full = stored(texts.mapInArrow(full_sets, f"node {id_type}, grams array<long>"))

    hub = F.col("hub.node").alias("b")
    stars = compared(index.where(F.col("node") != F.col("hub.node")).select(F.col("node").alias("a"), hub).distinct(), full, percent)
    changes = F.array_union(F.array_except("a_grams", "b_grams"), F.array_except("b_grams", "a_grams"))
    close = F.col("shared") * 100 >= CLOSE * F.col("union")
    stars = stored(stars.select("a", "b", "a_n", "b_n", "similar", (F.col("shared") * 100 < FAR * F.col("union")).alias("far"), F.when(close, changes).alias("changes")))
    links = stars.where("similar").select("a", "b")
    found = stored(components(links)).withColumnRenamed("node", "of")

    def labelled(df: DataFrame, node: str) -> DataFrame:
        return df.join(found, F.col(node) == F.col("of"), "left").withColumn("component", F.coalesce("component", node)).drop("of")

    # Versions of one document that are still in different groups.
    versions = labelled(stars.where("changes IS NOT NULL"), "a")
    strange = F.min(F.when(~F.col("similar"), F.size("changes"))).alias("strange")
    split = versions.groupBy("b").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("a_n").alias("largest"), strange).where("low < high").drop("low", "high")
    rest = pairs_by_changes(stored(versions.join(split, "b")), percent)
    # Documents that only happen to share a key with the typical one.
    strays = index.select("n", F.col("node").alias("a"), hub).join(stars.where("far").select("a", "b"), ["a", "b"])
    strays = stored(labelled(strays.select("a", "n").distinct(), "a"))
    more, others = pairs_in_order(strays, full, percent)
    final = components(links.union(more).union(compared(rest.union(others).distinct(), full, percent).where("similar").select("a", "b")))

    groups = nodes.select("set_key", "node").join(final, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_key").join(stored(groups), "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copies among all documents: nine tenths of their three-word sequences in common."""
    return similar_documents(read_corpus(spark, tables_dir), n=3, percent=90)

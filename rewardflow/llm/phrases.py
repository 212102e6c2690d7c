"""Finds each language's collocations: words that stand together far more often than apart.

Counting every word sequence by its text would shuffle the corpus several times over, so sequences are
counted by fingerprint first. The text of a sequence is only written out once its fingerprint is known to be
frequent, and the final counts are those of texts, so fingerprints that collide change nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardflow.llm.rows import read_corpus, stored, text_slices

MAX_WORDS = 4
MIN_COUNT = 30
COVERED_PERCENT = 80
PER_LANGUAGE = 2000
BREAK, NEXT_TEXT = b".", b"!"  # both separate pieces, so neither is ever part of a word
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
TO_SPACES = bytes.maketrans(SEPARATORS + b"\t", BREAK * len(SEPARATORS) + b" ")
BASE = 0x9E3779B97F4A7C15  # any odd number
INVERSE = pow(BASE, -1, 1 << 64)
FILTER_BITS = 27  # a filter takes 16 MB, whatever the corpus
FINGERPRINT_BITS = 40  # enough to fill the filter well; each byte more is shuffled for nearly every sequence


class Block:
    """Texts of one language as numbered words, with a polynomial hash of every prefix."""

    def __init__(self, texts: list[bytes], language: str, fingerprint_bits: int):
        cleaned = (t.lower().translate(TO_SPACES).replace(BREAK, b" . ") for t in texts)  # bytes.lower changes A-Z only
        split = b" ! ".join(cleaned).split()
        number = defaultdict(count().__next__)
        self.stops = number[BREAK], number[NEXT_TEXT]
        self.ids = np.fromiter(map(number.__getitem__, split), np.int64, len(split))
        self.words = list(number)
        self.text_of = np.cumsum(self.ids == self.stops[1])
        stop = self.ids <= 1
        self.total = int(len(split) - stop.sum())
        place = np.arange(len(split))
        self.room = np.minimum.accumulate(np.where(stop, place, len(split))[::-1])[::-1] - place
        values = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, self.words)), ">u8").astype(np.uint64)[self.ids]
        self.power = np.cumprod(np.full(len(split), BASE, np.uint64))
        shrinking = np.cumprod(np.full(len(split), INVERSE, np.uint64))
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * shrinking)])
        self.seed = np.uint64(xxhash.xxh3_64_intdigest(language.encode()))
        self.shift = np.uint64(64 - fingerprint_bits)

    def fingerprints(self, starts: np.ndarray, n: int) -> np.ndarray:
        """A number for the ``n`` words from each start, the same wherever they stand in this language."""
        mixed = ((self.prefix[starts + n] - self.prefix[starts]) * self.power[starts] + self.seed) * np.uint64(BASE)
        return (mixed ^ (mixed >> np.uint64(32))) >> self.shift

    def candidates(self, n: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Starts and fingerprints of the ``n``-word sequences whose word pairs may all be frequent."""
        starts = np.flatnonzero(self.room >= n)
        if frequent is not None and n > 2:
            pair = np.zeros(len(self.ids) + 1, dtype=bool)
            at = np.flatnonzero(self.room >= 2)
            pair[at] = contains(frequent, self.fingerprints(at, 2))
            for i in range(n - 1):
                starts = starts[pair[starts + i]]
        return starts, self.fingerprints(starts, n)

    def groups(self, starts: np.ndarray, fingerprints: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
        """First start and number of each distinct sequence, told apart by its words and not its fingerprint."""
        while len(starts):
            _, first, group = np.unique(fingerprints, return_index=True, return_inverse=True)
            lead = starts[first][group]
            same = np.logical_and.reduce([self.ids[starts + i] == self.ids[lead + i] for i in range(n)])
            yield from zip(starts[first].tolist(), np.bincount(group[same], minlength=len(first)).tolist())
            starts, fingerprints = starts[~same], fingerprints[~same]


def contains(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slot = (fingerprints & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bitmap[slot >> 6] >> (slot & 63)) & 1 == 1


def blocks(batches: Iterator[pa.RecordBatch], fingerprint_bits: int) -> Iterator[tuple[str, list, Block]]:
    """Language, document ids in ascending order and words of the rows, some megabytes at a time."""
    for b in text_slices(batches, "text"):
        b = b.sort_by("doc_id")
        for language in b.column("lang").unique().to_pylist():
            part = b.filter(pc.equal(b.column("lang"), language))
            yield language, part.column("doc_id").to_pylist(), Block(part.column("text").cast(pa.binary()).to_pylist(), language, fingerprint_bits)


def frequent_fingerprints(texts: DataFrame, sizes: tuple[int, ...], bitmap: np.ndarray | None, min_count: int, bits: int) -> np.ndarray:
    """A filter of the fingerprints of ``sizes`` words that occur ``min_count`` times, joined to those in ``bitmap``.

    The filter has a fixed size. What it lets through wrongly costs time, and no frequent sequence is lost.
    """
    known = texts.sparkSession.sparkContext.broadcast(bitmap)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, block in blocks(batches, bits):
            for n in sizes:
                found, times = np.unique(block.candidates(n, known.value)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["fingerprint", "times"])

    counted = texts.mapInArrow(tally, "fingerprint long, times long").groupBy("fingerprint").agg(F.sum("times").alias("times"))
    slot = F.col("fingerprint").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    slots = counted.where(F.col("times") >= min_count).select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    set_bits = slots.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()  # at most 2^21 rows
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64) if bitmap is None else bitmap.copy()
    out[set_bits.column("word").to_numpy()] |= set_bits.column("bits").to_numpy()
    return out


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, fingerprint_bits: int = FINGERPRINT_BITS) -> DataFrame:
    """``lang``, ``phrase``, ``words`` (1 to 4), ``times`` and ``seen_in`` of all phrases that occur ``min_count`` times.

    Occurrences may overlap but do not cross punctuation or line ends. ``seen_in`` is the smallest id of a
    document with the phrase. The empty phrase of no words stands for all words of the language. NULL texts
    are empty, documents without a language form the language ``und``, and repeated rows count each time.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    pairs = frequent_fingerprints(texts, (1, 2), None, min_count, fingerprint_bits)
    known = docs.sparkSession.sparkContext.broadcast(frequent_fingerprints(texts, (3, 4), pairs, min_count, fingerprint_bits))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, ids, block in blocks(batches, fingerprint_bits):
            rows = [("", block.total, None)]
            for n in range(1, MAX_WORDS + 1):
                starts, found = block.candidates(n, known.value)
                keep = contains(known.value, found)
                for at, times in block.groups(starts[keep], found[keep], n):
                    phrase = b" ".join(block.words[i] for i in block.ids[at : at + n].tolist()).decode()
                    rows.append((phrase, times, ids[block.text_of[at]]))
            phrases, times, seen = zip(*rows)
            columns = [pa.array([language] * len(rows)), pa.array(phrases), pa.array(times, pa.int64()), pa.array(seen)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "times", "seen_in"])

    found = texts.mapInArrow(write, f"lang string, phrase string, times long, seen_in {id_type}")
    summed = found.groupBy("lang", "phrase").agg(F.sum("times").alias("times"), F.min("seen_in").alias("seen_in"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return summed.where(F.col("times") >= min_count).select("lang", "phrase", words.alias("words"), "times", "seen_in")


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def collocations(phrases: DataFrame, covered_percent: int = COVERED_PERCENT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The best phrases of 2 words and more per language, by how often their parts occur within them.

    Each way to cut a phrase in two gives the score ``2,000,000 * times / (left part + right part)``, and
    the lowest counts. A phrase that stands inside one longer phrase ``covered_percent`` of the time is left
    out. ``phrases`` comes from ``frequent_phrases`` and is read several times, so it should be stored.
    """
    split = phrases.where("words >= 2").withColumn("w", F.split("phrase", " "))
    cuts = split.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("left", F.expr("array_join(slice(w, 1, k), ' ')")).withColumn("right", F.expr("array_join(slice(w, k + 1, words), ' ')"))
    lefts = phrases.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    rights = phrases.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r"))
    whole = (_exact("times") * 2_000_000).alias("whole")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).select("*", whole, (_exact("l") + _exact("r")).alias("parts"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("whole div parts").alias("score"), "k", "l", "r")).alias("cut"), F.first("times").alias("a"), F.first("seen_in").alias("seen_in"))

    inner = split.where("words >= 3").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
    inner = inner.withColumn("at", F.explode(F.expr("sequence(1, words - size + 1)")))
    covers = inner.groupBy("lang", F.expr("array_join(slice(w, at, size), ' ')").alias("phrase")).agg(F.max("times").alias("longer"))
    covered = _exact("longer") * 100 >= _exact("a") * covered_percent
    kept = lowest.join(covers, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
    totals = phrases.where("words = 0").select("lang", F.col("times").alias("n"))
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "seen_in")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(stored(frequent_phrases(read_corpus(spark, tables_dir)), "phrases"))

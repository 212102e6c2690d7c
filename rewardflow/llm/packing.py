"""Packs tokenized documents into fixed-length training sequences.

Lengths are bounded by the capacity, so the packing is planned on the number of pieces per length and
each piece then looks up its place by its rank among pieces of its length.
"""

from __future__ import annotations

import bisect
import os
import re
import sys
import unicodedata
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm.rows import ENCODED_TOGETHER, SMALL_SLICE, frees_memory, read_corpus, running_total, stored, text_slices, with_columns_replaced

CAPACITY = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_CACHE = 200_000  # kept by each Python worker, also while it waits for the next job
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def character_set(chosen: Callable[[str], bool]) -> str:
    """The chosen characters below U+10000 as ranges for a pattern, which then looks each one up in a table."""
    codes = [i for i in range(0x10000) if chosen(chr(i))]
    starts = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -2]) if c != after - 1]
    return "".join(rf"\u{a:04x}-\u{b:04x}" for a, b in zip(starts, ends))


def word_splitter() -> Callable[[str], list[str]]:
    """How byte-level BPE vocabularies of this family cut a text into words before merging; merges never cross these.

    The words are English contractions, letters, numerals, other signs, and white space; the first four take
    along one space before them. Letters are what ``\\w`` has besides numerals and the underscore. Listed in full
    they are found fastest, but only up to U+FFFF; the few texts with characters beyond are cut by character classes.
    """
    is_numeral = lambda c: unicodedata.category(c) in ("Nd", "Nl", "No")
    rare = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No"))
    s = WHITE_SPACE

    def pattern(letter: str, numeral: str, sign: str) -> Callable[[str], list[str]]:
        return re.compile(rf" ?{letter}+|'(?:[stmd]|re|ve|ll)| ?{numeral}+| ?{sign}+|[{s}]+(?![^{s}])|[{s}]+").findall

    letters, numerals = character_set(lambda c: c.isalnum() and not is_numeral(c)), character_set(is_numeral)
    listed = pattern(f"[{letters}]", f"[{numerals}]", f"[^{letters}{numerals}{s}]")
    classes = pattern(rf"[^\W\d_{rare}]", rf"[\d{rare}]", rf"(?:[^\w{s}]|_)")
    beyond = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: listed(text) if text.isascii() or not beyond(text) else classes(text)


class WordNumbers(dict[str, int]):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordTokenizer:
    """Token ids of whole texts from a ``tokenizers`` file, encoding each distinct word once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = word_splitter()
        self.forget()

    def forget(self) -> None:
        self.numbers = WordNumbers()
        self.ids = array("I")  # of all known words, by number
        self.ends = array("q", [0])  # where each word's ids end, after a 0

    def keep_first(self, most: int) -> None:
        """Keeps the words met first: frequent ones come early, and later ones are mostly rare."""
        if len(self.numbers) > most:
            for _ in range(len(self.numbers) - most):
                self.numbers.popitem()
            del self.ends[most + 1 :]
            del self.ids[self.ends[-1] :]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        known = len(self.numbers)
        split = [self.words(t) for t in texts]
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), dtype=np.int64)
        new = list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1]
        for at in range(0, len(new), ENCODED_TOGETHER):
            for e in self.tokenizer.encode_batch_fast(new[at : at + ENCODED_TOGETHER], add_special_tokens=False):
                self.ids.extend(e.ids)
                self.ends.append(len(self.ids))
        ends = np.array(self.ends)
        sizes = np.diff(ends)[words]
        until = np.cumsum(sizes)
        ids = np.array(self.ids, dtype="<u4")[np.repeat(ends[1:][words] - until, sizes) + np.arange(sizes.sum())]
        if known == WORD_CACHE and 5 * len(new) > len(words):
            self.forget()  # these texts are unlike those that the known words are from
        self.keep_first(WORD_CACHE)
        edges = np.concatenate([[0], until])[np.cumsum([0, *map(len, split)])].tolist()
        out = [ids[s:e].tobytes() for s, e in zip(edges, edges[1:])]
        for i, t in enumerate(texts):
            if any(s in t for s in self.special):  # a special token's text is one token, across words
                out[i] = np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return out


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, so that tasks share the words already encoded."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (unsigned 32-bit, little-endian).

    A document is its text's ids and then ``end_id``; a NULL or empty text is only ``end_id``. A document
    longer than ``capacity`` is cut: its first piece takes the remainder, the others are full. ``start``
    counts the document's ids before the piece. ``tokenizer_path`` is read by every task.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    @frees_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, "text", SMALL_SLICE):
            tokenizer = word_tokenizer(tokenizer_path)
            rows: list[tuple] = []
            for doc_id, ids in zip(b.column("doc_id").to_pylist(), tokenizer.encode(b.column("text").fill_null("").to_pylist())):
                ids += end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, i, s, e - s, ids[4 * s : 4 * e]) for i, (s, e) in enumerate(zip(edges, edges[1:]))]
            cols = list(zip(*rows))
            types = [b.column("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], names=["doc_id", "piece", "start", "length", "ids"])

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(encode, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as runs of equal sequences.

    A run ``(length, first, until, per_sequence, sequence, offset)`` puts the pieces ranked ``first`` to
    ``until`` of that length into consecutive sequences from ``sequence``, ``per_sequence`` in each, from
    ``offset`` on. Pieces above a third of the capacity are matched first, each with the largest partner
    that fits, at most two to a sequence. Smaller ones then go, longest first, where they fit best.
    """
    left = Counter({n: c for n, c in counts.items() if c})
    placed: Counter[int] = Counter()
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room -> runs (first sequence, how many)
    order: list[int] = []  # the keys of gaps, ascending
    opened = 0

    def put(length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        runs.append((length, placed[length], placed[length] + sequences * each, each, sequence, offset))
        placed[length] += sequences * each
        left[length] -= sequences * each

    def free(room: int, sequence: int, sequences: int) -> None:
        if room and sequences:
            if room not in gaps:
                bisect.insort(order, room)
            gaps[room].append((sequence, sequences))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        if not left[a]:
            large.pop()
            continue
        fits = bisect.bisect_right(large, capacity - a) - 1
        while fits >= 0 and left[large[fits]] < 1 + (large[fits] == a):
            fits -= 1
        b = large[fits] if fits >= 0 else 0
        n = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        put(a, opened, n, 1, 0)
        if b:
            put(b, opened, n, 1, a)
        free(capacity - a - b, opened, n)
        opened += n
    for s in sorted((n for n in left if left[n]), reverse=True):
        while left[s]:
            at = bisect.bisect_left(order, s)
            if at == len(order):
                n = -(-left[s] // (capacity // s))
                free(capacity, opened, n)
                opened += n
                continue
            room = order[at]
            sequence, sequences = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], order[at]
            each = min(room // s, left[s])
            n = min(sequences, left[s] // each)
            put(s, sequence, n, each, capacity - room)
            free(room - each * s, sequence, n)
            free(room, sequence + n, sequences - n)
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length", keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """The pieces, all columns kept, with ``sequence_id`` and ``offset`` (the place in the sequence).

    Lengths are 1 to ``capacity``. Every sequence is filled from 0 without gaps. ``keys`` only spread the
    pieces of one length; repeated or NULL keys are packed like others. ``pieces`` is read several times,
    so it should be a stored table. An empty table gives an empty result.
    """
    keyed = pieces.select(F.struct("*").alias("row"), F.col(length_col).cast("long").alias("n"), F.xxhash64(*keys).alias("place"), F.lit(1).cast("long").alias("one"))
    slim = keyed.drop("row")
    counts = {r["n"]: r["count"] for r in slim.groupBy("n").count().collect()}  # at most one row per length
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"piece lengths must be 1 to {capacity}")
    runs = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity), "run_n long, first long, until long, each long, sequence long, offset long"
    )
    ranked = running_total(keyed, slim, ["n"], "place", "one", "rank")
    # A few runs per length, whatever the number of pieces.
    at = (F.col("n") == F.col("run_n")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until"))
    found = ranked.join(F.broadcast(runs), at)
    nth = F.col("rank") - F.col("first")
    sequence = F.col("sequence") + F.expr("(rank - first) div each")
    offset = F.col("offset") + (nth % F.col("each")) * F.col("n")
    return found.select(*with_columns_replaced("row", found, ["sequence_id", "offset"], [sequence, offset]))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2,048, with a checksum of the ids."""
    pieces = token_pieces(read_corpus(spark, tables_dir), default_tokenizer())
    summed = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(summed)

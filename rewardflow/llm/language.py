"""Language identification for texts that may mix languages.

Every word is scored per language from its letter groups, after its script has narrowed the candidates.
Viterbi decoding with a penalty for each switch then labels the spans of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm.rows import SMALL_SLICE, frees_memory, read_corpus, text_slices

# First code points of script ranges, in order; a word belongs to the range that holds its first letter.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han",
    0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other",
}
SCRIPT_STARTS = np.array(list(SCRIPTS), dtype=np.int64)
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS.values()])

GROUP = 3  # bytes in a letter group
BUCKETS = 1 << 15
SWITCH_PENALTY = 16.0
MOST_PER_WORD = 4.0  # how much one word can speak for a language against the best one
OTHER_SCRIPT = 2 * SWITCH_PENALTY + MOST_PER_WORD + 1  # against a language that does not use the word's script; outweighs a switch there and back
SCRIPT_SHARE = 0.01  # a language is a candidate for a script that at least this share of its words uses
UNDETERMINED = "und"
NOT_LETTERS = r"[^\p{L}]+"


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words (runs of letters, lower case) of all texts in a row, and how many each text has."""
    split = pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("")), NOT_LETTERS)
    flat = split.flatten()
    real = np.asarray(pc.binary_length(flat)) > 0
    before = np.concatenate([[0], np.cumsum(real)])
    edges = np.asarray(split.offsets) - split.offsets[0].as_py()
    return np.diff(before[edges]), flat.filter(pa.array(real)).dictionary_encode()


def letter_groups(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every letter group of the words, edge spaces included, and how many each word has."""
    spaced = pc.binary_join_element_wise(" ", words, " ", "")
    n = np.asarray(pc.binary_length(spaced), dtype=np.int64)
    data = np.frombuffer(b"".join(spaced.cast(pa.binary()).to_pylist()), dtype=np.uint8).astype(np.uint32)
    code = np.zeros(max(0, len(data) - GROUP + 1), dtype=np.uint32)
    for i in range(GROUP):
        code |= data[i : i + len(code)] << np.uint32(8 * i)
    starts = np.cumsum(n) - n
    inside = np.arange(len(code)) - np.repeat(starts, n)[: len(code)] <= np.repeat(n, n)[: len(code)] - GROUP
    return ((code * np.uint32(2654435761)) >> np.uint32(17))[inside].astype(np.int64), n - GROUP + 1


def scripts_of(words: pa.Array) -> np.ndarray:
    first = np.array([ord(w[0]) for w in words.to_pylist()], dtype=np.int64)
    return SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, first, side="right") - 1]


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log-probability of each letter group, by language
    candidates: np.ndarray  # whether a language uses a script, by script and language

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Per word and language, how far it is behind the best candidate: up to MOST_PER_WORD, or OTHER_SCRIPT if it is none."""
        groups, n = letter_groups(words)
        sums = np.add.reduceat(self.scores[groups], np.cumsum(n) - n, axis=0)
        known = self.candidates[scripts_of(words)]
        sums = np.where(known, sums, -np.inf)
        best = sums.max(axis=1, keepdims=True)
        behind = np.where(known, np.maximum(sums - np.where(np.isfinite(best), best, 0), -MOST_PER_WORD), -OTHER_SCRIPT)
        return np.where(known.any(axis=1, keepdims=True), behind, 0)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model from all rows that have a text and a language."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in text_slices(batches, "text", SMALL_SLICE):
            for lang in pc.unique(b.column("lang")).to_pylist():
                _, words = words_of(b.filter(pc.equal(b.column("lang"), lang)).column("text"))
                if not len(words):
                    continue
                times = np.bincount(words.indices, minlength=len(words.dictionary))
                groups, n = letter_groups(words.dictionary)
                total = sums.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES)))
                total[:BUCKETS] += np.bincount(groups, np.repeat(times, n), BUCKETS)
                total[BUCKETS:] += np.bincount(scripts_of(words.dictionary), times, len(SCRIPT_NAMES))
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], names=["lang", "bin", "n"])

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    # At most one row per language and bucket.
    rows = labelled.mapInArrow(count, "lang string, bin long, n double").groupBy("lang", "bin").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in rows})
    counts = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    for r in rows:
        counts[r["bin"], languages.index(r["lang"])] = r["n"]
    groups, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    return LanguageModel(languages, np.log(groups / groups.sum(axis=0)), scripts >= np.maximum(1, SCRIPT_SHARE * scripts.sum(axis=0)))


def viterbi(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> list[int]:
    """The best label per word when every change of label costs ``penalty``."""
    steps = []
    first, *rest = scores.tolist()
    best = first
    for word in rest:
        top = max(best)
        leader, least = best.index(top), top - penalty
        steps.append([i if b >= least else leader for i, b in enumerate(best)])
        best = [(b if b >= least else least) + s for b, s in zip(best, word)]
    path = [best.index(max(best))]
    for step in reversed(steps):
        path.append(step[path[-1]])
    return path[::-1]


def may_switch(scores: np.ndarray, doc: np.ndarray, starts: np.ndarray, best: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Which texts could have a better path than their best single language.

    They are those where some stretch of words gains over half a penalty in another language: a path of k
    such stretches pays for k - 1 switches at least, and for one if it keeps the best language anywhere.
    """
    out = np.zeros(len(starts), dtype=bool)
    own = scores[np.arange(len(doc)), best[doc]]
    for other in range(scores.shape[1]):
        gain = scores[:, other] - own
        total = np.cumsum(gain)
        total -= np.concatenate([[0.0], total])[starts][doc]
        # Each text is put below all earlier ones, so that the running minimum starts anew with it.
        level = (2 * np.abs(total).max() + 2 * MOST_PER_WORD) * doc
        lowest = np.minimum.accumulate(total - gain - level) + level
        out[doc[total - lowest > penalty / 2]] = True
    return out


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of every whole text, one row per input row.

    Returns ``doc_id``, ``lang`` (the language of most letters), ``score`` (its share of the letters) and
    ``spans`` (language, first word, word after the last; words are runs of letters, from 0). A text that
    is NULL or has no letter is ``und`` with score 0 and no spans, as is every text if nothing was learned.
    Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("lang", pa.string()), ("first", pa.int64()), ("until", pa.int64())])

    @frees_memory
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, "text", SMALL_SLICE):
            counts, words = words_of(b.column("text"))
            langs, shares, spans = [UNDETERMINED] * b.num_rows, [0.0] * b.num_rows, [[] for _ in range(b.num_rows)]
            if len(words) and model.languages:
                scores = model.word_scores(words.dictionary)[words.indices]
                letters = np.asarray(pc.utf8_length(words.dictionary))[words.indices]
                rows = np.flatnonzero(counts)
                n = counts[rows]
                starts = np.cumsum(n) - n
                best = np.add.reduceat(scores, starts, axis=0).argmax(axis=1)
                mixed = may_switch(scores, np.repeat(np.arange(len(rows)), n), starts, best)
                for row, start, size, single, mix in zip(rows.tolist(), starts.tolist(), n.tolist(), best.tolist(), mixed.tolist()):
                    path = np.array(viterbi(scores[start : start + size])) if mix else np.full(size, single)
                    edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), size]
                    by_lang = np.bincount(path, letters[start : start + size], len(model.languages))
                    langs[row], shares[row] = model.languages[by_lang.argmax()], float(by_lang.max() / by_lang.sum())
                    spans[row] = [{"lang": model.languages[path[s]], "first": s, "until": e} for s, e in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(langs), pa.array(shares), pa.array(spans, pa.list_(span))], names=["doc_id", "lang", "score", "spans"])

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(label, f"doc_id {id_type}, lang string, score double, spans array<struct<lang: string, first: long, until: long>>")


def is_held_out(id_col: str = "doc_id"):
    """A fixed quarter of the documents that models are never fitted on."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language and confidence of every document, by a model learned from the labelled documents not held out."""
    docs = read_corpus(spark, tables_dir)
    model = learn_languages(docs.where(~is_held_out()))
    return identify(docs, model).select("doc_id", is_held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")

"""Token ids of whole texts from a byte-pair vocabulary that marks word ends, and texts from such ids.

Merges never cross white space, so a text is encoded stretch by stretch, each distinct one once. A stretch
without white space may still be longer than one task should hold. Those are cut into pieces that separate
tasks encode, and the pieces are joined pairwise, in a tree: the tokens around each seam are encoded again in
a growing window until its outer tokens are the ones that were there before.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm.rows import ENCODED_TOGETHER, read_corpus, stored, text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE = 1 << 16  # characters
STRETCH_CACHE = 200_000  # kept by each Python worker, some 40 MB
STRETCHES = re.compile(r"[^ \t\n\r]+")
FIRST_WINDOW = 8  # tokens on each side of a seam


def _ids(tokens: list) -> bytes:
    return np.array([t.id for t in tokens], dtype="<u4").tobytes()


class WordEndTokenizer:
    """A ``tokenizers`` file whose byte-pair model marks the last token of every word with a suffix."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.suffix = self.tokenizer.model.end_of_word_suffix
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.known: dict[str, bytes] = {}
        self.path = path

    @cached_property
    def strings(self) -> dict[int, str]:
        return {i: s for s, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}

    @cached_property
    def unended(self):
        """The model for pieces that end inside a word. Few texts need it, so it is not loaded before."""
        from tokenizers import models

        with open(self.path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        return models.BPE(vocab=model["vocab"], merges=[tuple(m) for m in model["merges"]])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > STRETCH_CACHE:
            self.known.clear()
        split = [STRETCHES.findall(t) for t in texts]
        new = list(set().union(*split) - self.known.keys())
        for at in range(0, len(new), ENCODED_TOGETHER):
            some = new[at : at + ENCODED_TOGETHER]
            for stretch, e in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[stretch] = np.array(e.ids, dtype="<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, stretches)) for stretches in split]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(i, "<u4").tolist() for i in ids], skip_special_tokens=False)

    def parts(self, text: str, piece: int) -> Iterator[tuple[bytes | None, str | None, bool]]:
        """The text in order, as ids where stretches are short and as uncoded pieces of its long words.

        The flag says that the part ends inside a word.
        """
        done: list[bytes] = []
        for stretch in STRETCHES.findall(text):
            if len(stretch) <= piece:
                done += self.encode([stretch])
                continue
            for i, run in enumerate(self.special.split(stretch) if self.special else [stretch]):
                if i % 2:
                    done.append(np.array([self.tokenizer.token_to_id(run)], dtype="<u4").tobytes())
                    continue
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(run)):
                    if len(word) <= piece:
                        done.append(_ids(self.tokenizer.model.tokenize(word)))
                        continue
                    yield b"".join(done), None, False
                    done = []
                    for at in range(0, len(word), piece):
                        yield None, word[at : at + piece], at + piece < len(word)
        yield b"".join(done), None, False

    def encode_piece(self, piece: str, inside: bool) -> bytes:
        return _ids((self.unended if inside else self.tokenizer.model).tokenize(piece))

    def join(self, left: bytes, right: bytes) -> bytes:
        """The ids of two neighbouring parts of one word, as if the whole word had been encoded at once.

        A sequence of tokens is a word's encoding when every two neighbours are the encoding of their own text.
        So if the outer tokens of a window stay as they were, nothing outside it changes.
        """
        size = FIRST_WINDOW
        while True:
            before = np.frombuffer(left[-4 * size :], "<u4").tolist()
            after = np.frombuffer(right[: 4 * size], "<u4").tolist()
            # Only this word's tokens take part: those after the last word end before the seam, up to the first behind it.
            opens = next((i + 1 for i in range(len(before) - 1, -1, -1) if self.ends_word(before[i])), 0)
            closes = next((i + 1 for i, t in enumerate(after) if self.ends_word(t)), 0)
            before, after = before[opens:], after[: closes or None]
            text = "".join(self.strings[t] for t in before + after)
            new = self.encode_piece(text.removesuffix(self.suffix) if closes else text, not closes)
            tokens = np.frombuffer(new, "<u4")
            from_start = opens or 4 * len(before) == len(left)
            to_end = closes or 4 * len(after) == len(right)
            if (from_start or tokens[0] == before[0]) and (to_end or tokens[-1] == after[-1]):
                return left[: len(left) - 4 * len(before)] + new + right[4 * len(after) :]
            size *= 2

    def ends_word(self, token: int) -> bool:
        return token not in self.strings or self.strings[token].endswith(self.suffix)


@lru_cache(maxsize=1)
def word_end_tokenizer(path: str) -> WordEndTokenizer:
    """One per Python worker, so that tasks share the stretches already encoded."""
    return WordEndTokenizer(path)


def _long_texts(texts: DataFrame, tokenizer_path: str, piece: int) -> DataFrame:
    """``text_key`` and ``token_ids`` of distinct texts that have stretches longer than ``piece``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, "text"):
            for key, text in zip(b.column("text_key").to_pylist(), b.column("text").to_pylist()):
                for place, (ids, chars, inside) in enumerate(word_end_tokenizer(tokenizer_path).parts(text, piece)):
                    yield pa.RecordBatch.from_pydict({"text_key": [key], "place": [place], "ids": pa.array([ids], pa.binary()), "chars": pa.array([chars], pa.string()), "inside": [inside]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = zip(b.column("ids").to_pylist(), b.column("chars").to_pylist(), b.column("inside").to_pylist())
            ids = [i if c is None else word_end_tokenizer(tokenizer_path).encode_piece(c, inside) for i, c, inside in rows]
            yield pa.RecordBatch.from_arrays([b.column("text_key"), b.column("place"), pa.array(ids, pa.binary()), b.column("inside")], names=["text_key", "place", "ids", "inside"])

    def join(pair: pa.Table) -> pa.Table:
        first, *others = sorted(pair.to_pylist(), key=lambda r: r["place"])
        for second in others:
            joined = word_end_tokenizer(tokenizer_path).join(first["ids"], second["ids"]) if first["inside"] else first["ids"] + second["ids"]
            first = first | {"ids": joined, "inside": second["inside"]}
        return pa.Table.from_pylist([first | {"place": first["place"] // 2}], schema=pair.schema)

    schema = "text_key binary, place long, ids binary, inside boolean"
    cuts = stored(texts.mapInArrow(cut, "text_key binary, place long, ids binary, chars string, inside boolean"), "cuts")
    parts = stored(cuts.repartition("text_key", "place").mapInArrow(encode, schema), "parts")
    places = parts.agg(F.max("place")).first()[0] or 0
    for _ in range(math.ceil(math.log2(places + 1))):
        parts = stored(parts.groupBy("text_key", F.expr("place div 2")).applyInArrow(join, schema), "parts")
    return parts.select("text_key", F.col("ids").alias("token_ids"))


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", piece: int = PIECE) -> DataFrame:
    """``doc_id`` and ``token_ids`` (unsigned 32-bit, little-endian) of every row, as the tokenizer gives for the whole text.

    A NULL text is an empty one and has no ids. Repeated and NULL document ids are kept, one row for each row
    of ``docs``. Other columns are not read. Every task reads ``tokenizer_path``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    slim = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    stretch = F.array_max(F.transform(F.split("text", "[ \t\n\r]+"), F.length))
    is_long = F.when(F.length("text") > piece, stretch > piece).otherwise(False)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, "text"):
            ids = word_end_tokenizer(tokenizer_path).encode(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "token_ids"])

    short = slim.where(~is_long).mapInArrow(encode, f"doc_id {id_type}, token_ids binary")
    keyed = slim.where(is_long).withColumn("text_key", F.unhex(F.sha2("text", 256)))
    long = _long_texts(keyed.select("text_key", "text").dropDuplicates(["text_key"]), tokenizer_path, piece)
    return short.union(keyed.select("doc_id", "text_key").join(long, "text_key").select("doc_id", "token_ids"))


def decode_tokens(tokens: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``: the text that their ids stand for, special tokens included."""
    id_type = tokens.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, "token_ids"):
            texts = word_end_tokenizer(tokenizer_path).decode(b.column("token_ids").to_pylist())
            yield pa.RecordBatch.from_arrays([b.column(id_col), b.column("token_ids"), pa.array(texts, pa.string())], names=[id_col, "token_ids", "decoded"])

    return tokens.select(id_col, "token_ids").mapInArrow(decode, f"{id_col} {id_type}, token_ids binary, decoded string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    decoded = decode_tokens(encode_texts(read_corpus(spark, tables_dir), path), path)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

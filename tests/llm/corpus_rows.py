"""Small made-up document tables for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "a river runs past the old mill and over stones to meet the grey sea while gulls call from high cliffs in wind".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed"]) for _ in range(n))


def corpus(seed: int = 7, n: int = 60) -> list[tuple]:
    """Prose with copies, NULL and empty texts, NULL languages and sources, a repeated row and a very long text."""
    rng = random.Random(seed)
    rows = [(i, prose(rng, rng.randint(1, 120)), "en", f"site{i % 3}", None) for i in range(n)]
    rows += [(n + i, rows[i % 4][1], "en", "site0", 1) for i in range(12)]
    rows += [(n + 20, None, None, None, None), (n + 21, "", "en", None, 0), (n + 22, " \n\t", None, "site1", 3), (n + 23, None, "en", "site1", None)]
    rows += [(n + 30, prose(rng, 9000), "en", "site2", 1)]
    return rows + [rows[5]]


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA)


def save_tables(spark, folder, rows: list[tuple]) -> str:
    """Stores the rows as the ``documents`` table of a new folder."""
    documents(spark, rows).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


class CountingTokenizer:
    """Passes everything on to ``tokenizer`` and notes how many words it is given at once."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.sizes: list[int] = []

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, words, **options):
        self.sizes.append(len(words))
        return self.tokenizer.encode_batch_fast(words, **options)

import random

import pytest
from corpus_rows import corpus, documents, prose
from rewardflow.llm import ngram_join
from rewardflow.llm.components import components


def ngrams(text: str | None, n: int) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def brute_force(rows: list[tuple], n: int, percent: int) -> set[tuple]:
    sets = [(r[0], ngrams(r[1], n)) for r in rows]
    root = {i: i for i, _ in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {(i, len(s), top(i)) for i, s in sets}


@pytest.mark.parametrize("n, percent, rare", [(3, 90, 32), (5, 80, 32), (3, 90, 2), (2, 80, 1)])
def test_groups_equal_brute_force(spark, monkeypatch, n, percent, rare):
    monkeypatch.setattr(ngram_join, "RARE", rare)
    rng = random.Random(n * percent + rare)
    rows = corpus(seed=rare)
    base = [prose(rng, size).split() for size in (12, 40, 90, 200)]
    for i in range(160):
        words = list(base[i % 4])
        for _ in range(rng.randint(0, 1 + len(words) // 30)):
            words[rng.randrange(len(words))] = rng.choice(["new", "odd", f"w{i}"])
        rows.append((1000 + i, " ".join(words), None, None, None))
    rows += [(2000, "Two words", None, None, None), (2001, "two\nWORDS", None, None, None), (2002, "words two", None, None, None)]
    got = {tuple(r) for r in ngram_join.similar_documents(documents(spark, rows), n=n, percent=percent).collect()}
    assert got == brute_force(rows, n, percent)


def test_empty_table_and_missing_ids(spark):
    assert ngram_join.similar_documents(documents(spark, [])).collect() == []
    rows = [(None, "one two three four five six", None, None, None), (4, "one two three four five six", None, None, None), (None, None, None, None, None)]
    got = ngram_join.similar_documents(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in got) == [(0, 0, 0), (0, 2, 4), (4, 2, 4)]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)] + [(300 + rng.randrange(60), 300 + rng.randrange(60)) for _ in range(45)]
    root = {x: x for pair in links for x in pair}

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(x, x) == top(x) for x in root)

import itertools
import random

import numpy as np
from corpus_rows import documents
from rewardflow.llm.language import identify, learn_languages, may_switch, viterbi

# Made-up word parts, so that each invented language has its own letter groups.
PARTS = {"aa": ["bra", "kol", "tem", "ix"], "bb": ["uno", "esse", "ril", "que"], "cc": ["дом", "рек", "ста", "нов"]}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_texts_not_learned_from(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, lang, rng.randint(5, 80)), lang, None, None) for i, lang in enumerate(sorted(PARTS) * 40)]
    model = learn_languages(documents(spark, rows[:60] + [(900, None, "aa", None, None), (901, "bra", None, None, None)]))
    got = {r["doc_id"]: r["lang"] for r in identify(documents(spark, rows[60:]), model).collect()}
    assert sum(got[r[0]] == r[2] for r in rows[60:]) >= 0.98 * len(got)
    mixed = sentence(rng, "aa", 30) + ". " + sentence(rng, "bb", 50) + " - " + sentence(rng, "cc", 20)
    odd = documents(spark, [(1, mixed, None, None, None), (2, None, "aa", None, None), (3, "12 ?!", None, None, None), (4, "", None, None, None)])
    out = {r["doc_id"]: r for r in identify(odd, model).collect()}
    assert [s["lang"] for s in out[1]["spans"]] == ["aa", "bb", "cc"] and abs(out[1]["spans"][0]["until"] - 30) <= 2
    assert out[1]["lang"] == "bb" and 0.3 < out[1]["score"] < 0.8
    assert all((out[i]["lang"], out[i]["score"], out[i]["spans"]) == ("und", 0.0, []) for i in (2, 3, 4))


def test_single_word_in_another_script_has_its_own_span(spark):
    rng = random.Random(6)
    model = learn_languages(documents(spark, [(i, sentence(rng, lang, 60), lang, None, None) for i, lang in enumerate(sorted(PARTS) * 10)]))
    text = f"{sentence(rng, 'aa', 30)} домрек {sentence(rng, 'aa', 30)}"
    spans = identify(documents(spark, [(1, text, None, None, None)]), model).first()["spans"]
    assert [tuple(s) for s in spans] == [("aa", 0, 30), ("cc", 30, 31), ("aa", 31, 61)]


def test_nothing_learned(spark):
    model = learn_languages(documents(spark, []))
    assert identify(documents(spark, [(1, "words", "en", None, None)]), model).first()["lang"] == "und"


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(2)
    for _ in range(60):
        scores = -rng.random((rng.integers(1, 7), 3)) * 4

        def value(path):
            return sum(scores[i, p] for i, p in enumerate(path)) - 3 * sum(a != b for a, b in zip(path, path[1:]))

        best = max(map(value, itertools.product(range(3), repeat=len(scores))))
        assert np.isclose(value(viterbi(scores, 3)), best)
        single = scores.sum(axis=0).argmax(keepdims=True)
        if not may_switch(scores, np.zeros(len(scores), int), np.array([0]), single, 3)[0]:
            assert np.isclose(value([int(single[0])] * len(scores)), best)

import random
from collections import Counter

import corpus_pipeline
from corpus_rows import corpus, documents, prose, save_tables
from rewardflow.session import checkpoint_root
from rewardflow.sources.storage import file_names


def test_stages_pass_on_documents(spark, tmp_path):
    rows = corpus()
    rows += [(500, rows[40][1] + " indeed", "en", "site1", None), (501, "12345 6789", None, None, None)]
    docs = documents(spark, rows)
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if i < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append([r["doc_id"] for r in docs.collect()])
    assert not {80, 81, 82, 83, 501} & set(kept[0]) and len(kept[0]) == len(rows) - 5
    texts = {r[0]: r[1] for r in rows}
    assert Counter(kept[1]) == Counter({max(i for i in kept[0] if texts[i] == t) for t in {texts[i] for i in kept[0]}})
    assert set(kept[2]) <= set(kept[1]) and (len(rows[40][1].split()) < 20 or 500 not in kept[2])
    assert max(Counter(kept[3]).values()) <= 3 and set(kept[4]) == set(kept[3])


def test_text_in_three_languages_stays(spark):
    """The languages are made up for the test, each with its own letter groups."""
    rng = random.Random(2)
    parts = {"aa": ["bra", "kol", "tem", "ix"], "bb": ["uno", "esse", "ril", "que"], "cc": ["дом", "рек", "ста", "нов"]}
    text = {lang: [" ".join("".join(rng.choices(p, k=2)) for _ in range(40)) for _ in range(20)] for lang, p in parts.items()}
    rows = [(100 * i + j, t, lang, None, None) for i, lang in enumerate(text) for j, t in enumerate(text[lang])]
    rows += [(900, ". ".join(text[lang][0] for lang in text), None, None, None), (901, "12 345", None, None, None)]
    kept = corpus_pipeline.keep_known_languages(spark, documents(spark, rows), "")
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows} - {901}


def test_documents_stay_if_none_says_its_language(spark):
    rows = [(1, "plain words", None, None, None), (2, "12 345", None, None, None), (3, None, None, None, None), (None, "ещё слова", None, None, None)]
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, documents(spark, rows), "").collect()} == {1, None}


def test_mix_takes_documents_without_an_id(spark):
    rng = random.Random(3)
    rows = [(None if i % 2 else i, prose(rng, 50), "en", "site0", None) for i in range(20)]
    assert {r["text"] for r in corpus_pipeline.mix_sources(spark, documents(spark, rows), "").collect()} == {r[1] for r in rows}


def test_texts_that_share_an_id_are_dropped_one_by_one(spark):
    rng = random.Random(4)
    a, b, c, d, e = (prose(rng, 60) for _ in range(5))
    rows = [(1, a), (5, b), (5, "12 345"), (5, c), (7, c), (8, d), (8, a + " indeed"), (None, e), (None, c)]
    docs = documents(spark, [(i, text, "en", None, None) for i, text in rows])
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        kept.append({(r["doc_id"], r["text"]) for r in docs.collect()})
    assert kept[0] == set(rows) - {(5, "12 345")}
    assert kept[1] == kept[0] - {(5, c), (None, c)}
    assert kept[2] == kept[1] - {(8, a + " indeed")}


def test_columns_with_the_names_of_inner_ones_stay(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 40), "en", "site0", None) for i in range(8)]
    names = ["row", "doc", "pass", "times", "count", "a.b"]
    docs = documents(spark, rows + rows[:1]).selectExpr("*", *[f"concat('{n}', doc_id) AS `{n}`" for n in names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert {tuple(r) for r in out.collect()} == {tuple(r) for r in docs.collect()}


def test_run_and_empty_table(spark, tmp_path):
    out = corpus_pipeline.run(spark, save_tables(spark, tmp_path / "t", corpus()))
    assert out.count() > 0 and {"sequence_id", "offset", "ids"} <= set(out.columns)
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_near_copies_leave_no_steps_behind(spark):
    def steps() -> set[str]:
        return {name for name in file_names(spark, checkpoint_root(spark)) if name.startswith("step-")}

    text = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [(1, text, None, None, None), (2, text + " more", None, None, None), (3, "something else", None, None, None)])
    before = steps()
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert len(steps() - before) == 1  # the keys of the dropped documents, which the result reads
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}

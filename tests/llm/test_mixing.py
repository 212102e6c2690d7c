from collections import defaultdict

from corpus_rows import corpus, documents, save_tables
from rewardflow.llm.mixing import fill_targets, mix, source_mix


def test_targets_share_all_words_and_stop_at_three_passes():
    assert fill_targets([100, 100, 100], [1, 2, 3]) == [50.0, 100.0, 150.0]
    assert fill_targets([1000, 10, 10], [1, 2, 3]) == [960.0, 30.0, 30.0]
    assert fill_targets([0, 0], [1, 2]) == [0.0, 0.0] and fill_targets([], []) == []


def test_taken_words_come_near_the_targets(spark, tmp_path):
    rows = corpus(n=400)[:-1]
    folder = save_tables(spark, tmp_path / "t", rows)
    out = source_mix(spark, folder).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, source_mix(spark, folder).collect()))
    texts, source_of = {r[0]: r[1] or "" for r in rows}, {r[0]: r[3] for r in rows}
    words, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in out:
        s = source_of[r["doc_id"]]
        assert r["size"] == len(texts[r["doc_id"]].split()) and 0 <= r["taken"] <= 3 * r["size"]
        words[s] += r["size"]
        taken[s] += r["taken"]
        targets[s] = (r["source_size"], r["target"])
    assert len(out) == len(rows)
    order = sorted(words, key=lambda s: (s is None, s or ""))
    assert [targets[s] for s in order] == list(zip((words[s] for s in order), fill_targets([words[s] for s in order], [1 + i % 3 for i in range(len(order))])))
    assert all(abs(taken[s] - targets[s][1]) <= 0.02 * words[s] + 1 for s in order)


def test_mix_alternates_sources(spark):
    docs = documents(spark, [(i, "w " * 50, None, "ab"[i % 2], None) for i in range(400)])
    _, mixed, plan = mix(docs, weights=(1, 3))
    order = [r["nr"] for r in mixed.select("slot", "nr").distinct().orderBy("slot").collect()]
    assert len(order) == sum(p["slots"] for p in plan)
    assert all(60 <= 100 * sum(order[i : i + 20]) / 20 <= 90 for i in range(0, len(order) - 20, 20))


def test_empty_and_wordless_tables(spark):
    for rows in ([], [(1, None, None, None, None), (2, " ", None, "a", None)]):
        sized, mixed, _ = mix(documents(spark, rows))
        assert sized.count() == len(rows) and mixed.count() == 0

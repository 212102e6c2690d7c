import hashlib
from collections import Counter

from corpus_rows import corpus, documents, save_tables
from rewardflow.llm.exact_dedup import DigestIndex, deduplicate, document_copies


def test_every_document_names_the_copy_that_stays(spark, tmp_path):
    rows = corpus()
    groups: dict[str, list[int]] = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    expected = Counter((r[0], max(groups[r[1] or ""]), len(groups[r[1] or ""]), r[0] == max(groups[r[1] or ""]), hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows)
    assert Counter(map(tuple, document_copies(spark, save_tables(spark, tmp_path / "t", rows)).collect())) == expected


def test_a_later_batch_is_checked_against_the_index(spark, tmp_path):
    path = f"file://{tmp_path}/index"
    first = documents(spark, [(1, "x", None, None, None), (2, "x", None, None, None), (3, None, None, None, None)])
    later = documents(spark, [(9, "x", None, None, None), (8, "new", None, None, None), (7, "", None, None, None)])
    deduplicate(first, DigestIndex(spark, path)).collect()
    for _ in range(2):  # running a batch again changes nothing
        again = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in deduplicate(later, DigestIndex(spark, path)).collect()}
        assert again == {9: (2, False), 8: (8, True), 7: (3, False)}
    assert DigestIndex(spark, path).entries().count() == 3


def test_empty_table_and_clashing_columns(spark, tmp_path):
    docs = documents(spark, []).withColumnRenamed("lang", "digest").withColumnRenamed("source", "keep_id")
    assert deduplicate(docs, DigestIndex(spark, f"file://{tmp_path}/index")).collect() == []

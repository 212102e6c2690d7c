import zlib
from collections import defaultdict

from corpus_rows import corpus, documents, save_tables
from rewardflow.llm.sharding import document_shards, shard_by_bytes


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, tmp_path):
    rows = [r for r in corpus(n=900) if not r[1] or len(r[1]) < 5000]
    out = document_shards(spark, save_tables(spark, tmp_path / "t", rows)).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert sorted(r["doc_id"] for r in out) == sorted(r[0] for r in rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in out:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]].encode()) + 1, zlib.crc32(texts[r["doc_id"]].encode()))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in out)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_text_with_most_rows_is_split(spark):
    docs = documents(spark, [(i, "the same text", None, None, None) for i in range(400)])
    counts = shard_by_bytes(docs, shards=4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in counts) == [100, 100, 100, 100]


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, [(1, None, "x", "y", 5)]).withColumnRenamed("lang", "shard").withColumnRenamed("source", "key")
    row = shard_by_bytes(docs, shards=2).first()
    assert row.asDict().keys() == {"doc_id", "text", "key", "n_chars", "size", "shard", "slot"} and (row["key"], row["size"], row["slot"]) == ("y", 1, 0)
    assert shard_by_bytes(documents(spark, []), shards=3).collect() == []

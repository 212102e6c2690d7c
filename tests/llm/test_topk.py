import math
import random

from rewardflow.llm import topk


def test_results_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topk, "ROW_BLOCK", 70)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25, 1.5]) * rng.randint(0, 2) for _ in range(8)], 0) for i in range(300)]
    odd = [(301, None, 0), (302, [float("nan")] * 8, 0), (303, [None] * 8, 0), (304, [float("-inf")] * 8, 0), (320, [0.5], 0), (340, [], 0)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    vectors = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows + odd[4:]}
    expected = set()
    for q in (i for i in vectors if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    # 0.1 as a float is a little more than 0.1, which does not change its product's floor
    assert {tuple(r) for r in topk.nearest_embeddings(spark, str(tmp_path)).collect()} == expected


def test_fewer_rows_than_k_and_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (3, [-1, 0])], "vec_id long, vector array<long>")
    assert {tuple(r) for r in topk.top_k(vectors, vectors.where("vec_id = 1"), 5).collect()} == {(1, 1, 2, 11), (1, 2, 3, -1)}
    assert topk.top_k(vectors.where("false"), vectors, 5).collect() == [] == topk.top_k(vectors, vectors.where("false"), 5).collect()

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import top_k as module
from holdfast.llm.top_k import scaled, top_k


def expected(rows, queries, k):
    out = []
    for q in queries:
        scores = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], start=1)]
    return sorted(out)


@pytest.mark.parametrize("top", [100, 2**30])
def test_equals_all_products(spark, monkeypatch, top):
    monkeypatch.setattr(module, "CANDIDATE_BLOCK", 300)
    monkeypatch.setattr(module, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(3)
    values = rng.integers(-top, top, (900, 16)) // rng.integers(1, 5, (900, 1))
    values[100:300] = values[7]  # one very common vector
    rows = {int(i): v for i, v in zip(rng.permutation(5000), values, strict=False)}
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in rows.items()], "vec_id long, vector array<long>, score int")
    got = top_k(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == expected(rows, [i for i in rows if i % 20 == 0], 5)


def test_bounds_leave_few_candidates():
    rng = np.random.default_rng(5)
    values = rng.integers(-60, 60, (2000, 64))
    values[1] = values[0] + 1
    lists = module.SortedLists(values)
    left = lists.survivors(values[0], int(values[1] @ values[0]) // 2, 5, np.arange(2000) > 0)
    assert 1 in left and len(left) < 100


def test_odd_vectors(spark):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (50, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>").withColumn("vector", scaled(F.col("vector")))
    got = sorted(map(tuple, top_k(table, F.col("vec_id") % 50 == 0).collect()))
    assert got == [(0, 1, 50, 128 * 256), (0, 2, 1, 128 * 256 - 512), (50, 1, 1, 65536), (50, 2, 0, 32768)]
    assert top_k(table.limit(0), F.lit(True)).count() == 0


def test_repeated_ids(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [9, 0]), (1, [9, 0]), (2, [8, 5]), (3, [7, 7]), (3, [6, 0]), (4, [5, 0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = lambda i: sorted(map(tuple, top_k(table, F.col("vec_id") == i, k=4).collect()))
    assert asked(0) == [(0, 1, 1, 9), (0, 2, 2, 8), (0, 3, 3, 7), (0, 4, 3, 6)]
    assert sorted(r[3] for r in asked(3)) == [6, 7, 30, 35, 48, 54, 63, 91]  # two rows ask

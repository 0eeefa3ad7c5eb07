import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.centroid_clusters import LIMIT, Centroids, Memory, cluster_embeddings, cluster_vectors


def expected(vectors, clusters, rounds):
    """Every distance is worked out in every round."""
    places = [list(map(int, v)) for v in vectors[:clusters]]
    nearest = lambda v: min((sum((int(a) - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(places))
    for _ in range(rounds):
        found = [nearest(v)[1] for v in vectors]
        for k in range(len(places)):
            own = [v for v, c in zip(vectors, found, strict=True) if c == k]
            if own:
                places[k] = [int(sum(map(int, column))) // len(own) for column in zip(*own, strict=True)]
    return [nearest(v)[::-1] for v in vectors], places


@pytest.mark.parametrize(("top", "clusters", "rounds"), [(4, 12, 6), (1000, 8, 10), (LIMIT - 1, 3, 4), (5, 1, 2)])
def test_equals_all_distances(spark, top, clusters, rounds):
    """Small components make many ties and centroids in one place."""
    rng = np.random.default_rng(top)
    vectors = rng.integers(-top, top + 1, (600, 5))
    vectors[200:400] = vectors[3]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found, places = cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id"), clusters, rounds)
    want, centroids = expected(vectors, clusters, rounds)
    got = sorted(map(tuple, found.collect()))
    assert got == [(i, *w) for i, w in enumerate(want)] and places.tolist() == centroids


def test_bounds_spare_most_searches(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (5000, 8)) + 1000 * rng.integers(0, 2, (5000, 1))
    places = np.array([[0] * 8, [1000] * 8, [5000] * 8])
    known = Centroids(places).remember(vectors, Memory.blank(5000))
    searched = []
    monkeypatch.setattr(Centroids, "_search", lambda self, rows, a, b: searched.append(len(rows)))
    again = Centroids(places + 3, places).remember(vectors, known)
    assert not searched and (again.nearest == (vectors.mean(axis=1) > 500)).all()


def test_odd_vectors(spark):
    rows = [(1, [1, 2], 5), (1, [1, 2], 5), (None, [3, 4], 5), (2, None, 5), (3, [None, 1], 5), (4, [LIMIT, 1], 5)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, cluster int")
    found, places = cluster_vectors(table, F.lit(0), 8, 3)
    assert sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)] and len(places) == 3
    found, places = cluster_vectors(table.limit(0), F.lit(0))
    assert found.count() == 0 and len(places) == 0


def test_embeddings_of_a_folder(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(50)] + [(50, [1.0]), (51, None), (52, [float("nan")] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = cluster_embeddings(spark, str(tmp_path)).toPandas()
    assert sorted(found.vec_id) == list(range(50)) and found.centroid_sha256.nunique() == found.cluster.nunique()
    assert set(found.inertia) == {found.distance.sum()}
    assert (found.groupby("cluster").distance.transform("sum") == found.cluster_inertia).all()

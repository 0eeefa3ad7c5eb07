"""Clusters of integer vectors around centroids, with exact arithmetic.

Every round assigns each vector to its nearest centroid and moves the centroids to
the floor of their vectors' mean.  Most vectors need no search for that.  Each one
remembers its nearest and second-nearest centroid, an upper bound of the distance to
the nearest and a lower bound of the distance to all others; the bounds are widened
by how far the centroids moved.  Only where they meet is the vector looked at again:

* of the two remembered centroids, the search starts from the one that is closer now;
* the other centroids are tried by their distance from that one, as long as they lie
  in a ball around it that could hold one of the two nearest, and the ball shrinks
  with every closer centroid found;
* distances are compared as integers, so ties and rounding cannot change a result.

The vectors and what they remember are written once a round, and the copy of the
round before is deleted.  The driver holds the centroids only.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.top_k import scaled
from holdfast.session import materialize_for_now
from holdfast.sources.tables import read_table

CLUSTERS, ROUNDS, SEED = 8, 10, 3
#: Components have to be smaller than this, so that squared distances fit 64 bits.
LIMIT = 1 << 26
#: Bounds are widened by this share of themselves, far more than rounding can amount to.
SLACK = 1e-9


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of two integer matrices."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def _far(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64)) * (1 + SLACK)


def _near(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64)) * (1 - SLACK)


@dataclass(frozen=True)
class Memory:
    """What each vector remembers: two centroids, and bounds of its distances."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def blank(cls, rows: int) -> "Memory":
        return cls(np.zeros(rows, np.int32), np.ones(rows, np.int32), np.full(rows, np.inf), np.zeros(rows))


class Centroids:
    """Centroids of one round, with their neighbours by distance and their moves since the last."""

    def __init__(self, places: np.ndarray, before: np.ndarray | None = None):
        self.places = places
        apart = _squares(places[:, None], places[None])
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.gaps = _near(np.take_along_axis(apart, self.neighbours, axis=1))
        self.moves = _far(_squares(places, places if before is None else before))
        others = np.where(np.eye(len(places), dtype=bool), 0, self.moves)
        self.others_move = others.max(axis=1)

    def remember(self, vectors: np.ndarray, memory: Memory) -> Memory:
        """The two nearest centroids of each vector, of equally near ones the first, with new bounds."""
        nearest, second = memory.nearest.copy(), memory.second.copy()
        if len(self.places) == 1:
            return Memory(nearest, second, _far(_squares(vectors, self.places[0])), np.full(len(vectors), np.inf))
        upper = memory.upper + self.moves[nearest]
        lower = memory.lower - self.others_move[nearest]
        # Half way to the next centroid, too, no other centroid can be nearer.
        safe = np.maximum(lower, self._next_gap()[nearest] / 2)
        open_ = np.flatnonzero(upper >= safe)
        if len(open_):
            upper[open_] = _far(_squares(vectors[open_], self.places[nearest[open_]]))
            open_ = open_[upper[open_] >= safe[open_]]
        if len(open_):
            found = self._search(vectors[open_], nearest[open_], second[open_])
            nearest[open_], second[open_], best, runner_up = found
            upper[open_], lower[open_] = _far(best), _near(runner_up)
        return Memory(nearest, second, upper, lower)

    def _next_gap(self) -> np.ndarray:
        """Distance of each centroid to the nearest other one; two in one place are 0 apart."""
        return self.gaps[:, 1]

    def _search(self, vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """The two nearest centroids and their squared distances, starting from two remembered ones."""
        to_a, to_b = _squares(vectors, self.places[a]), _squares(vectors, self.places[b])
        swap = (to_b < to_a) | (to_b == to_a) & (b < a)
        first, second = np.where(swap, b, a), np.where(swap, a, b)
        best, runner_up = np.where(swap, to_b, to_a), np.where(swap, to_a, to_b)
        start, known, reach = first.copy(), second.copy(), _far(best)
        going = np.arange(len(vectors))
        for k in range(len(self.places)):
            # Beyond this ball around the start, a centroid is farther than the two nearest so far.
            going = going[self.gaps[start[going], k] <= reach[going] + _far(runner_up[going])]
            if not len(going):
                break
            other = self.neighbours[start[going], k]
            new = (other != start[going]) & (other != known[going])
            rows, other = going[new], other[new].astype(first.dtype)
            square = _squares(vectors[rows], self.places[other])
            wins = (square < best[rows]) | (square == best[rows]) & (other < first[rows])
            places = ~wins & ((square < runner_up[rows]) | (square == runner_up[rows]) & (other < second[rows]))
            won, placed = rows[wins], rows[places]
            second[won], runner_up[won] = first[won], best[won]
            first[won], best[won] = other[wins], square[wins]
            second[placed], runner_up[placed] = other[places], square[places]
        return first, second, best, runner_up


MEMORY = "nearest int, second int, upper double, lower double"


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _assign(rows: DataFrame, centroids: Centroids, size: int) -> DataFrame:
    """Each row with its memory brought up to the centroids."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = Memory.blank(len(batch))
            if "nearest" in batch.schema.names:
                known = Memory(*(batch[c].to_numpy() for c in ("nearest", "second", "upper", "lower")))
            now = centroids.remember(_matrix(batch["vector"], size), known)
            parts = [batch["id"], batch["vector"], *map(pa.array, (now.nearest, now.second, now.upper, now.lower))]
            yield pa.record_batch(parts, ["id", "vector", "nearest", "second", "upper", "lower"])

    return rows.mapInArrow(assign, f"id {dict(rows.dtypes)['id']}, vector array<int>, {MEMORY}")


def _means(rows: DataFrame, places: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean vector; an empty cluster's centroid stays."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(places.shape[1])]
    places = places.copy()
    for row in rows.groupBy("nearest").agg(F.count("*").alias("n"), *sums).collect():  # one row a cluster
        places[row["nearest"]] = [total // row["n"] for total in row[2:]]
    return places


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int = CLUSTERS, rounds: int = ROUNDS, id_column: str = "vec_id", vector_column: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """The cluster of each vector after ``rounds`` rounds, and the centroids.

    ``vector_column`` holds arrays of integers of one length.  The vectors that come
    first by the column ``first``, then by id, are the centroids to begin with; with
    fewer vectors than ``clusters``, each is one.  Of equally near centroids, that with
    the smaller number wins.

    Returns the id column, ``cluster`` and ``distance`` (squared, to the final centroid).
    Null vectors, and those with a component of LIMIT or more in size, take no part.
    Repeated rows and null ids each get their result.  An empty table gives an empty
    result and no centroids.
    """
    small = F.forall(vector_column, lambda x: F.abs(x) < LIMIT)
    rows = vectors.where(small).select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<int>").alias("vector"), first.alias("first"))
    chosen = rows.orderBy("first", "id", "vector").limit(clusters).collect()
    rows = rows.drop("first")
    if not chosen:
        empty = rows.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return empty, np.zeros((0, 0), np.int64)
    places = np.array([r["vector"] for r in chosen], np.int64)
    size, centroids, forget = places.shape[1], Centroids(places), lambda: None
    for _ in range(rounds):
        rows, done = materialize_for_now(_assign(rows, centroids, size), "clusters")
        forget()
        forget, before = done, centroids.places
        centroids = Centroids(_means(rows, before), before)
        if (centroids.places == before).all():
            break
    final = _assign(rows, centroids, size)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squares = _squares(_matrix(batch["vector"], size), centroids.places[batch["nearest"].to_numpy()])
            yield pa.record_batch([batch["id"], batch["nearest"], pa.array(squares)], [id_column, "cluster", "distance"])

    return final.mapInArrow(measure, f"`{id_column}` {dict(rows.dtypes)['id']}, cluster int, distance long"), centroids.places


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of ``embeddings`` with 64 components, each times 1,024 and rounded down."""
    rows = read_table(spark, folder, "embeddings").where("size(embedding) = 64")
    rows = rows.select("vec_id", scaled(F.col("embedding"), 1024).alias("vector"))
    lot = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found, centroids = cluster_vectors(rows, lot)
    found, _ = materialize_for_now(found, "clustered")
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, place)).encode()).hexdigest() for place in centroids.tolist()]
    about = [(c, sums.get(c, 0), sum(sums.values()), digest) for c, digest in enumerate(digests)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # a row a cluster

"""Exact top-k search by inner product, reading sorted lists without random access.

Each component of the candidates is a list sorted by value, and a query reads
every list from the end that scores higher.  What has been read gives each
candidate a partial score; the last value read in each list, and the list's far
end, bound the rest from above and below.  Reading goes on until few candidates
can still be among the best k, then the final scores of those are worked out.

Queries and candidates meet in blocks, so no task holds more than one block of
each, and each block pair returns k candidates a query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.sources.tables import read_table

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
LIST_LENGTH = 2048
#: Shares of the lists that are read before the bounds are looked at.
DEPTHS = (0.65, 0.85)
FOUND = "query_id long, own long, vec_id long, score long"


def scaled(vector: Column, factor: int = 256) -> Column:
    """Each component times ``factor``, rounded down; null for a vector with null or non-finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(F.coalesce(fine, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, among all rows but itself.

    ``vector_column`` holds arrays of integers; ``is_query`` marks the queries.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  Ties go to
    the smaller id.  A query with fewer than ``k`` other rows gets all of them.
    Rows with a null id or vector take no part; a shorter vector counts as filled
    up with zeros.  Rows with one id are one another's own rows; equal ones count once,
    and different ones are candidates and queries of their own.  Every candidate meets
    every block of queries, so work grows with both.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("query"))
    rows = rows.where("id is not null and vector is not null").groupBy("id", "vector").agg(F.bool_or("query").alias("query"))
    rows = rows.withColumn("own", F.xxhash64("vector"))
    size = rows.agg(F.count("*").alias("all"), F.count_if("query").alias("queries")).first()
    queries, blocks = -(-size["queries"] // QUERY_BLOCK) or 1, -(-size["all"] // CANDIDATE_BLOCK) or 1
    place = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = rows.where("query").select("id", "own", "vector", F.lit(True).alias("query"), place(queries, 1).alias("q"), every(blocks).alias("c"))
    asked = rows.select("id", "own", "vector", F.lit(False).alias("query"), place(blocks, 2).alias("c"), every(queries).alias("q"))

    def search(group: pa.Table) -> pa.Table:
        asks = group["query"].to_numpy()
        ids, own, values = group["id"].to_numpy(), group["own"].to_numpy(), _matrix(group["vector"])
        return _search(ids[asks], own[asks], values[asks], ids[~asks], values[~asks], k)

    found = asking.unionByName(asked).groupBy("q", "c").applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id", "own").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), max(1, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _search(query_ids: np.ndarray, own_queries: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int) -> pa.Table:
    """The best k candidates of one block for each query."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)
    for at in range(0, len(ids), LIST_LENGTH):
        lists = SortedLists(values[at : at + LIST_LENGTH])
        own = ids[at : at + LIST_LENGTH]
        for i, query in enumerate(queries):
            known, scores = best[i]
            left = lists.survivors(query, scores[-1] if len(scores) == k else None, k, own != query_ids[i])
            known, scores = np.concatenate([known, own[left]]), np.concatenate([scores, lists.values[left] @ query])
            top = np.lexsort((known, -scores))[:k]
            best[i] = known[top], scores[top]
    times = [len(known) for known, _ in best]
    asked, row = np.repeat(query_ids, times), np.repeat(own_queries, times)
    join = lambda part: np.concatenate([np.zeros(0, np.int64), *(b[part] for b in best)])
    return pa.table({"query_id": pa.array(asked, pa.int64()), "own": pa.array(row, pa.int64()), "vec_id": join(0), "score": join(1)})


class SortedLists:
    """One sorted list of candidates for each component."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.exact = np.abs(values).max(initial=0) < 2**20  # beyond, rounding could spoil the bounds
        self.floats = values.astype(np.float32)
        self.sorted = np.sort(self.floats, axis=0)
        self.longest = float(np.linalg.norm(self.floats, axis=1).max())

    def survivors(self, query: np.ndarray, least: int | None, k: int, allowed: np.ndarray) -> np.ndarray:
        """Candidates that may be among the best k, given the k-th best score known so far."""
        left, n = np.flatnonzero(allowed), len(self.values)
        if not self.exact or np.abs(query).max(initial=0) >= 2**20:
            return left
        high, q = query > 0, query.astype(np.float32)
        slack = 1 + 1e-4 * self.longest * float(np.linalg.norm(q))
        values = self.floats
        for share in DEPTHS:
            if len(left) <= 8 * k:
                break
            # Lists are read from the top for positive weights and from the bottom for negative ones.
            # A value not read yet scores at most as much as the last one read, and at least as much
            # as the list's far end.
            depth = max(1, int(n * share))
            edge = np.where(high, self.sorted[n - depth], self.sorted[depth - 1])
            upper = np.clip(values, np.where(high, edge, -np.inf), np.where(high, np.inf, edge)) @ q + slack
            if least is None:
                read = np.where(high, values >= edge, values <= edge)
                lower = np.where(read, values, np.where(high, self.sorted[0], self.sorted[-1])) @ q - slack
                lower = lower if len(lower) == len(left) else lower[left]
                bar = np.partition(lower, -k)[-k]
            else:
                bar = least
            if len(upper) > len(left):
                upper = upper[left]
            left = left[upper >= bar]
            values = self.floats[left]
        return left


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth vector of ``embeddings``."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(rows, F.col("vec_id") % 50 == 0)

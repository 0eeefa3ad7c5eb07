"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.session import materialize

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``; null ends, self-links, repeated
    and reversed links are allowed.  Returns ``node`` and ``component``, one row
    for each node of a link between two different nodes; an empty table gives
    an empty result.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node next to it.  That keeps the components and ends with one
    star around each component's smallest node, after a number of rounds that
    grows with the logarithm of the longest path.  A round's links are stored,
    so a lost executor costs one round at most.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = materialize(now.distinct(), "links")
    state = None
    for _ in range(MAX_ROUNDS):
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.join(least, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        )
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(
                F.when(F.col("b") == F.col("m"), F.array(F.struct("a", F.col("m").alias("b")))).otherwise(
                    F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
                )
            ).alias("link")
        )
        now = materialize(small.select("link.a", "link.b").distinct(), "links")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")

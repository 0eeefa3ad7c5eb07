"""Mixing of text sources to target weights, to the word where the documents allow it.

Each source may give a share of all words that follows its weight, but no more than a
few times its own size; what it leaves over goes to the others by weight.

A source's words are then fitted to its share.  Whole passes over the source come
first.  For the rest, documents are counted by their exact length.  All lengths give
the same part of their words, so a mix has short and long texts alike, until a small
budget remains.  Which counts of which lengths come nearest to that is a subset-sum
problem with bounded counts, solved by dynamic programming over sums.  Of each length, the documents to take are drawn by a seeded
checksum of their id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.numbering import number_by
from holdfast.session import materialize
from holdfast.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
SEED = 13
#: Words left for the dynamic program; at most the length of one document is added.
REST = 1 << 14


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sources: DataFrame, most: int = MOST_PASSES) -> DataFrame:
    """Add each source's ``target``: a share of all words by ``weight``, at most ``most`` times its ``size``.

    What a source cannot use is shared among the others by weight, until no share is
    above its bound.  Every such step is one aggregate over the sources, a row each.
    """
    bound, rate = F.col("size") * most, 0.0
    total = sources.agg(F.sum("size")).first()[0] or 0
    while True:
        free = bound >= rate * F.col("weight")
        left, weight = sources.agg(total - F.coalesce(F.sum(F.when(~free, bound)), F.lit(0)), F.sum(F.when(free, F.col("weight")))).first()
        new = left / weight if weight else rate
        if new <= rate:
            break
        rate = new
    return sources.withColumn("target", F.least(bound.cast("double"), rate * F.col("weight")))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    ``lengths`` are different and above 0; the budget is at most the sum of all.  Of two
    equally near sums, the smaller is taken.
    """
    total, passed, taken = int(lengths @ counts), 0, np.zeros(len(lengths), np.int64)
    steady = rest = max(0, budget - REST)
    for i in np.argsort(lengths):
        # What shorter documents could not give is made up for by longer ones.
        length, count = int(lengths[i]), int(counts[i])
        passed += length * count
        taken[i] = min(count, (passed * steady // total - (steady - rest)) // length)
        rest -= int(taken[i]) * length
    rest += budget - steady
    spare = counts - taken
    if rest and spare.any():
        taken += _nearest_sum(lengths, spare, rest)
    return taken


def _nearest_sum(lengths: np.ndarray, counts: np.ndarray, rest: int) -> np.ndarray:
    """Counts whose lengths add up to the reachable sum nearest to ``rest``."""
    top = rest + min(rest, int(lengths.max()))  # beyond, taking nothing, or one document less, is nearer
    reached, by = np.zeros(top + 1, bool), np.full(top + 1, -1)
    reached[0] = True
    steps: list[tuple[int, int]] = []
    for i in np.argsort(-lengths):
        left, many = min(int(counts[i]), top // int(lengths[i])), 1
        while left and not reached[rest]:
            # Groups of 1, 2, 4, ... documents add up to every count of them.
            many = min(many, left)
            weight = many * int(lengths[i])
            new = np.flatnonzero(reached[: top + 1 - weight] & ~reached[weight:]) + weight
            reached[new], by[new] = True, len(steps)
            steps.append((i, many))
            left, many = left - many, many * 2
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - rest))])
    taken = np.zeros(len(lengths), np.int64)
    while at:
        # A sum's last group was added to a sum that was there before, so none is used twice.
        i, many = steps[by[at]]
        taken[i] += many
        at -= many * int(lengths[i])
    return taken


def _fit_source(group: pa.Table) -> pa.Table:
    """Passes and further documents for each length of one source."""
    sizes, counts = group["size"].to_numpy(), group["documents"].to_numpy()
    total, budget = int(sizes @ counts), round(group["target"][0].as_py())
    passes, rest = divmod(budget, total) if total else (0, 0)
    more = np.zeros(len(sizes), np.int64)
    real = sizes > 0
    if rest:
        more[real] = fit_budget(sizes[real], counts[real], rest)
    return pa.table({"group": group["group"], "size": sizes, "first": group["first"], "passes": np.full(len(sizes), passes), "more": more})


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES, seed: int = SEED) -> DataFrame:
    """How many words each document gives to a mix that has as many words as all documents.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words; null counts as 0).  Sources
    take the weights by turns in order of their names, a null source last.  Returns
    these columns with ``source_size``, ``target`` and ``taken``, a multiple of the
    document's size up to ``most`` times.

    Repeated rows and ids each count as documents of their own.  An empty table gives
    an empty result.  The same documents give the same mix at every run.
    """
    lot = F.xxhash64(F.lit(seed), "doc_id")
    # Sorting samples its input first, so the sizes are stored to count words once only.
    rows = materialize(docs.select("doc_id", "source", "size"), "sizes").select("doc_id", F.col("source").isNull().alias("none"), "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), lot.alias("lot"))
    rows = number_by(rows, "none", "source", "size", "lot", "doc_id")
    lengths = rows.groupBy("none", "source", "size").agg(F.count("*").alias("documents"), F.min("number").alias("first"))
    lengths = materialize(lengths, "lengths")
    sources = lengths.groupBy("none", "source").agg(F.sum(F.col("size") * F.col("documents")).alias("size"), F.min("first").alias("group"))
    sources = number_by(sources, "group", column="place")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = materialize(share_out(sources.withColumn("weight", turn), most), "sources")

    about = sources.select("none", F.coalesce("source", F.lit("")).alias("name"), F.col("size").alias("source_size"), "group", "target")
    lengths = lengths.withColumn("name", F.coalesce("source", F.lit(""))).drop("source").join(about, ["none", "name"])
    # A source has one row here for each different length of its documents.
    fitted = lengths.groupBy("group").applyInArrow(_fit_source, "group long, size long, first long, passes long, more long")
    fitted = fitted.join(about.select("group", "none", "name", "source_size", "target"), "group").drop("group")

    named = rows.withColumn("name", F.coalesce("source", F.lit("")))
    extra = (F.col("number") - F.col("first") < F.col("more")).cast("long")
    mixed = named.join(fitted, ["none", "name", "size"])
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * (F.col("passes") + extra)).alias("taken"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that every document of ``documents`` gives to a mix of their sources by WEIGHTS."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))).drop("source")

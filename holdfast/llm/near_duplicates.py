"""Near-duplicate texts: sketches find candidates, whole shingle sets confirm them.

1. One pass over the texts makes each text's set of word shingles, a digest of
   the whole set, and a fast similarity sketch cut into bands.
2. Texts with equal sets form a class; its smallest id stands for it from here on.
3. Classes that share a band meet in that band's family, named after the
   family's smallest id.  Every two members of a family are compared on their
   whole sets, in blocks of bounded size.
4. Confirmed links give connected components.

A family that is larger than one block is first compared block by block, with
its leader in each block.  Only members that this leaves apart from the leader
are then compared with all other blocks, so a large group of real copies costs
as much as its size and not its square.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.llm.hashing import mix, shingle_sets
from holdfast.llm.sketch import band_keys, sketches
from holdfast.session import materialize
from holdfast.sources.tables import read_table

#: With 32 bands of 5 coordinates, two sets of similarity 0.8 share no band in 3 of a million cases.
BANDS, ROWS = 32, 5
BLOCK_SHINGLES = 250_000
ROWS_AT_ONCE = 1000
LINKS = "a long, b long"


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Size of each text's shingle set, and the smallest id among the texts it is linked to.

    Two texts are linked if their sets' intersection has at least ``percent``
    hundredths of their union's size.  Returns one row for each input row with an
    id: ``id_column``, ``n_shingles``, ``component_id`` and ``kept`` (it is the
    smallest id of its component).  Other columns of ``docs`` are ignored.

    A null or empty text, or one of white space only, has an empty set, is linked
    with nothing and kept.  A text with fewer than ``shingle_words`` words has its
    whole word sequence as its only shingle.  Rows that repeat an id count as
    copies of one another.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where(
        "id is not null"
    )
    signed = materialize(docs.mapInArrow(_signer(shingle_words, bands, rows), SIGNED), "sketches")
    full = signed.where("n > 0")
    classes = full.groupBy("key").agg(F.min("id").alias("rep"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    classes = materialize(classes, "classes")
    banded = classes.select("rep", "n", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("rep").alias("family"), F.count("*").alias("size")).where("size > 1")
    members = materialize(banded.join(leaders.hint("merge"), "band").select("family", "rep", "n").distinct(), "families")

    wanted = members.select(F.col("rep").alias("id")).distinct()
    # The ids grow with the documents, so these joins never broadcast them.
    sets = docs.join(wanted.hint("merge"), "id", "leftsemi").mapInArrow(_set_maker(shingle_words), "rep long, shingles binary")
    sets = materialize(sets, "shingles")

    weight = members.groupBy("family").agg(F.sum("n").alias("weight"))
    blocked = members.join(weight, "family").withColumn("blocks", _parts("weight", block_shingles))
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("rep"), "blocks")).drop("weight")
    near = materialize(_within_blocks(blocked, sets, percent, block_shingles), "near")
    component = connected_components(near)

    split = blocked.where("blocks > 1")
    if not split.isEmpty():
        far = materialize(_across_blocks(split, component, sets, percent, block_shingles), "far")
        if not far.isEmpty():
            component = connected_components(near.union(far))

    return (
        signed.join(classes.select("key", "rep"), "key", "left")
        .join(component.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "rep", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
    )


SIGNED = "id long, n long, key binary, bands array<long>"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _signer(shingle_words: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values, offsets = shingle_sets(batch["text"], shingle_words)
            keys = band_keys(sketches(values, offsets, bands * rows), bands).view(np.int64)
            sums = [np.concatenate([[0], np.cumsum(mix(values + np.uint64(k)))]).astype(np.uint64) for k in (1, 2)]
            digest = np.stack([s[offsets[1:]] - s[offsets[:-1]] for s in sums], axis=1)
            n = np.diff(offsets)
            key = pa.array([d.tobytes() if k else None for d, k in zip(digest, n, strict=True)], pa.binary())
            lists = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * bands, keys.ravel())
            yield pa.record_batch([batch["id"], pa.array(n), key, lists], ["id", "n", "key", "bands"])

    return sign


def _set_maker(shingle_words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            values, offsets = shingle_sets(batch["text"], shingle_words)
            sets = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch([batch["id"], pa.array(sets, pa.binary())], ["rep", "shingles"])

    return make


def _parts(weight: str, most: int):
    return F.greatest(F.lit(1), F.ceil(F.col(weight) / most)).cast("long")


def _within_blocks(blocked: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Links between members of one block; each block of a family also holds its leader.

    Families of one block share tasks' groups, so that many small ones cost little.
    """
    total = blocked.agg(F.sum("n")).first()[0] or 0
    shared = F.pmod(F.xxhash64("family"), F.lit(1 + total // most))
    placed = blocked.select(
        "family",
        "rep",
        F.when(F.col("blocks") == 1, shared).otherwise(F.col("family")).alias("task"),
        F.explode(
            F.when(F.col("blocks") == 1, F.array(F.lit(-1).cast("long")))
            .when(F.col("rep") == F.col("family"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
            .otherwise(F.array("block"))
        ).alias("block"),
    )

    def compare(group: pa.Table) -> pa.Table:
        found = []
        for rows in _by_family(group):
            ids, held = _unpack(rows)
            found += _forest(ids, _links(held, held, percent))
        return _pairs(found)

    return placed.join(sets.hint("merge"), "rep").groupBy("task", "block").applyInArrow(compare, LINKS)


def _across_blocks(
    blocked: DataFrame, component: DataFrame, sets: DataFrame, percent: int, most: int
) -> DataFrame:
    """Links of members that are not yet joined to their family's leader with all other members."""
    named = blocked.join(component.withColumnRenamed("node", "rep"), "rep", "left")
    named = named.withColumn("component", F.coalesce("component", "rep"))
    lead = named.where("rep = family").select("family", F.col("component").alias("main"))
    named = named.join(lead, "family").withColumn("apart", F.col("component") != F.col("main"))
    loose = named.where("apart").groupBy("family").agg(F.sum("n").alias("weight"))
    named = named.join(loose.withColumn("rows", _parts("weight", most)), "family")
    row = F.pmod(F.xxhash64("rep", F.lit(1)), "rows")
    columns = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    left = named.where("apart").select("family", "rep", "component", F.lit(True).alias("left"), row.alias("row"), F.explode(columns).alias("block"))
    right = named.select("family", "rep", "component", F.lit(False).alias("left"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"), "block")

    def compare(group: pa.Table) -> pa.Table:
        is_left = group["left"].to_numpy()
        sides = [group.filter(pa.array(side)) for side in (is_left, ~is_left)]
        (a, x), (b, y) = map(_unpack, sides)
        of_a, of_b = (side["component"].to_numpy() for side in sides)
        linked = _links(x, y, percent) & (of_a[:, None] != of_b[None, :])
        i = np.flatnonzero(linked.any(axis=1))
        first = linked[i].argmax(axis=1)
        j = np.flatnonzero(linked.any(axis=0))
        return _pairs([*zip(a[i], b[first], strict=True), *zip(a[linked[:, j].argmax(axis=0)], b[j], strict=True), *_bridges(linked, a, b)])

    return left.union(right).join(sets.hint("merge"), "rep").groupBy("family", "row", "block").applyInArrow(compare, LINKS)


def _bridges(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what each row's and each column's first link leaves apart."""
    ids = np.concatenate([a, b])
    both = np.zeros((len(ids), len(ids)), bool)
    both[: len(a), len(a) :] = linked
    return _forest(ids, both | both.T)


def _by_family(group: pa.Table) -> Iterator[pa.Table]:
    group = group.sort_by("family")
    families = group["family"].to_numpy()
    cuts = [0, *(np.flatnonzero(families[1:] != families[:-1]) + 1), len(families)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield group.slice(a, b - a)


def _unpack(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    return rows["rep"].to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]


def _pairs(found: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set of one side is similar enough to each of the other."""
    sizes = [np.array([len(s) for s in side], np.int64) for side in (left, right)]
    shared = _shared(left, right)
    return 100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared)


def _shared(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Intersection sizes of all pairs, as products of 0/1 matrices over the common values."""
    values = [np.concatenate(side) if side else np.zeros(0, np.uint64) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    common, out = np.unique(values[0]), np.zeros((len(left), len(right)), np.float64)
    if left is right:
        common, times = np.unique(values[0], return_counts=True)
        common = common[times > 1]
        np.fill_diagonal(out, [len(s) for s in left])
    else:
        common = np.intersect1d(common, values[1])
    for at in range(0, len(common), columns):
        part = common[at : at + columns]
        ones = []
        for v, who, side in zip(values, owners, (left, right), strict=True):
            where = np.minimum(np.searchsorted(part, v), len(part) - 1)
            hit = part[where] == v
            ones.append(np.zeros((len(side), len(part)), np.float32))
            ones[-1][who[hit], where[hit]] = 1
        product = ones[0] @ ones[1].T
        if left is right:
            np.fill_diagonal(product, 0)
        out += product
    return out.astype(np.int64)


def _forest(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """A link to the smallest id of its connected part for each other id."""
    left, found = np.ones(len(ids), bool), []
    for start in np.argsort(ids, kind="stable"):
        if not left[start]:
            continue
        left[start] = False
        edge = [start]
        while len(edge):
            reached = np.flatnonzero(linked[edge].any(axis=0) & left)
            left[reached] = False
            found += [(int(ids[k]), int(ids[start])) for k in reached]
            edge = reached
    return found


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents`` on two-word shingles, one row per document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)

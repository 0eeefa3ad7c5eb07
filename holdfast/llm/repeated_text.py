"""Removal of long byte strings that occur more than once in a corpus.

1. Each string of ``length`` bytes belongs to an anchor, the shorter string within
   it that has the smallest hash.  Equal strings have equal anchors, so they meet
   when texts are cut into pieces, one for each stretch of strings with one anchor,
   and pieces gather by anchor.  Anchors that start at one place need no further look.
2. Equal pieces count as one with a weight.  Different pieces are joined into
   blocks of bounded size, and each block gets a Burrows-Wheeler transform.
   Extending its intervals backwards, breadth first, finds the places where
   neighbouring rotations share 0 bytes, then 1, then 2, and so on.  It stops at
   the asked length: rotations not parted by then start with the same string.
3. Strings whose weights add up to two or more are repeated.  Their bytes are cut
   from every text that holds the piece.

An anchor with more pieces than a block holds, such as that of a passage quoted in
many different texts, has its strings counted one by one by their hashes instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.hashing import BYTE_VALUES, GOLDEN, SLICE_BYTES, Spans, mix, text_bytes
from holdfast.session import materialize
from holdfast.sources.tables import read_table

LENGTH = 200
ANCHOR = 48
BLOCK_BYTES = 1 << 20
LONGEST_RUN = 1024
RUNS = "id long, start int, strings int, places int, anchor long, piece long"


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of strings with one anchor.

    Gives each one's text, first byte, number of strings, whether its anchor starts
    at one place or at several (2), the anchor's hash, and the hash of all its bytes.
    """
    width = length - anchor + 1
    for at in range(0, len(data), SLICE_BYTES):
        part = data[at : at + SLICE_BYTES + length - 1]
        count = len(part) - length + 1
        if count < 1:
            break
        spans = Spans(BYTE_VALUES[part])
        start = np.arange(len(part) - anchor + 1)
        hashes = spans.hashes(start, start + anchor)
        least, reach = hashes, 1
        while 2 * reach <= width:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < width:
            least = np.minimum(least[: reach - width], least[width - reach :])
        # A string must not run into the next text.
        whole = np.ones(count + 1, bool)
        for end in offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, at + len(part), "left")].tolist():
            whole[max(0, end - at - length + 1) : max(0, end - at)] = False
        whole[count] = False
        new = np.ones(count + 1, bool)
        new[1:count] = (least[1:count] != least[: count - 1]) | (whole[1:count] != whole[: count - 1])
        new[::LONGEST_RUN] = True
        edges = np.flatnonzero(new)
        first, after = edges[:-1], edges[1:]
        keep = whole[first]
        first, after = first[keep], after[keep]
        text = np.searchsorted(offsets, first + at, "right") - 1
        leftmost = np.lib.stride_tricks.sliding_window_view(hashes, width)[first].argmin(axis=1)
        places = 1 + (leftmost < after - first - 1)
        yield text, first + at - offsets[text], after - first, places, least[first], spans.hashes(first, after + length - 1)


def repeated_classes(text: np.ndarray, length: int) -> np.ndarray:
    """For each byte of a circular text, a number that is equal where the next ``length`` bytes are."""
    n = len(text)
    order = _sorted_rotations(text, length)
    before = text[order - 1]
    # Rotation k of the sorted ones follows, with its first byte added in front, from rotation step[k].
    step = np.argsort(before, kind="stable")
    same = np.zeros(n, bool)
    same[1:] = before[step[1:]] == before[step[:-1]]
    parted = ~same  # neighbours that share no byte
    new = np.flatnonzero(parted)
    follows = np.full(n, -1)
    direct = same & (step == np.roll(step, 1) + 1)
    follows[step[direct]] = np.flatnonzero(direct)
    wide = np.flatnonzero(same & ~direct)
    low, high = step[wide - 1], step[wide]
    for _ in range(length - 1):
        if not len(new):
            break
        # A place between two neighbours that part after one byte more has, one step on,
        # a place between them that parted just now.
        near = follows[new]
        near = near[near >= 0]
        near = near[~parted[near]]
        at = np.searchsorted(new, low, "right")
        hit = new[np.minimum(at, len(new) - 1)] <= high
        hit &= at < len(new)
        far = wide[hit]
        wide, low, high = wide[~hit], low[~hit], high[~hit]
        new = np.sort(np.concatenate([near, far]))
        parted[new] = True
    found = np.empty(n, np.int64)
    found[order] = np.cumsum(parted) - 1
    return found


def _sorted_rotations(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of the circular text's rotations, sorted by at least their first ``length`` bytes."""
    n = len(text)
    bits = np.uint64(max(1, (n - 1).bit_length()))
    known = (64 - int(bits)) // 8
    key = np.zeros(n, np.uint64)
    for k in range(known):
        key = key << np.uint64(8) | np.roll(text, -k).astype(np.uint64)
    while True:
        order, new = _order(key, bits)
        if known >= length:
            return order
        # The rank by so many bytes, with the rank so many bytes on, orders by twice as many.
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        key = (rank << bits) + np.roll(rank, -known)
        known *= 2


def _order(key: np.ndarray, bits: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and where in it a new value begins (not at the first).

    Where key and position fit into one number, sorting those numbers is fastest.
    """
    if int(key.max()).bit_length() + int(bits) <= 64:
        packed = np.sort(key << bits | np.arange(len(key), dtype=np.uint64))
        order, ranked = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), packed >> bits
    else:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
    return order, np.concatenate([[False], ranked[1:] != ranked[:-1]])


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Texts without the bytes of strings of ``length`` bytes that start at two or more places.

    ``docs`` needs ``doc_id`` and ``text``, read as UTF-8 bytes.  Rows that share an id,
    or have none, are texts of their own, and repeated rows repeat each other.  Returns ``doc_id``, ``removed`` (an array of start and end bytes, end
    exclusive, of the maximal removed runs) and ``kept`` (the remaining bytes, which
    may cut characters).  A null text counts as empty; texts shorter than
    ``length`` keep everything.  Other columns are ignored.
    """
    doc = F.col("doc_id").cast("long")
    # The key is stored with every run.  Ids serve as they are, unless rows share one or lack it.
    unclear = docs.groupBy(doc.alias("doc")).agg(F.count("*").alias("rows")).where("rows > 1 or doc is null")
    own = doc if unclear.isEmpty() else F.xxhash64(F.coalesce(doc, F.lit(-1)), "text")
    docs = docs.select(own.alias("id"), doc.alias("doc"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, *places, least, piece in _runs(*text_bytes(batch["text"]), length, anchor):
                columns = [batch["id"].take(pa.array(text)), *(pa.array(p, pa.int32()) for p in places)]
                yield pa.record_batch([*columns, pa.array(least.view(np.int64)), pa.array(piece.view(np.int64))], [c.split()[0] for c in RUNS.split(", ")])

    runs = materialize(docs.mapInArrow(cut, RUNS), "text-runs")
    shared = runs.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor")
    runs = materialize(runs.drop("places").join(shared.hint("merge"), "anchor"), "shared-runs")
    pieces = runs.groupBy("anchor", "piece").agg(F.count("*").alias("weight"), F.min(F.struct("id", "start", "strings")).alias("at"))
    pieces = materialize(pieces.select("anchor", "piece", "weight", "at.*"), "pieces")
    size = F.sum(F.col("strings") + length).alias("size")
    crowded = pieces.groupBy("anchor").agg(size).where(F.col("size") > block_bytes).select("anchor", F.lit(True).alias("crowded"))
    placed = pieces.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    total = pieces.agg(size).first()["size"] or 0
    wanted = placed.groupBy("id").agg(F.collect_list(F.struct("anchor", "piece", "weight", "start", "strings", "crowded")).alias("wanted"))
    held = docs.join(wanted.hint("merge"), "id").mapInArrow(_fetch(length), PIECES)
    held = materialize(held, "piece-texts")

    blocks = F.pmod(F.xxhash64("anchor"), F.lit(1 + 2 * total // block_bytes))
    found = held.where("not crowded").groupBy(blocks.alias("block")).applyInArrow(_search(length), REPEATED)
    single = held.where("crowded").mapInArrow(_single_strings(length), "anchor long, piece long, weight long, place int, string long, second long")
    times = single.groupBy("string", "second").agg(F.sum("weight").alias("times")).where("times > 1")
    single = single.join(times, ["string", "second"]).groupBy("anchor", "piece").agg(F.collect_list("place").alias("places"))
    single = single.mapInArrow(_stretches, REPEATED)
    found = found.unionByName(single)

    cover = runs.join(found, ["anchor", "piece"]).select(
        "id", F.struct((F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("after") + length - 1).alias("b")).alias("span")
    )
    cover = cover.groupBy("id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    return docs.join(cover.hint("merge"), "id", "left").mapInArrow(_cut_out, "doc_id long, removed array<struct<start:int,end:int>>, kept binary")


PIECES = "anchor long, piece long, weight long, crowded boolean, bytes binary"
REPEATED = "anchor long, piece long, first int, after int"


def _fetch(length: int):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the wanted pieces of each text."""
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            wanted = batch["wanted"]
            text = offsets[np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())]
            rows = wanted.flatten()
            first = text + rows.field("start").to_numpy()
            sizes = rows.field("strings").to_numpy() + length - 1
            held = pa.array([data[a : a + n].tobytes() for a, n in zip(first.tolist(), sizes.tolist(), strict=True)], pa.binary())
            names = ["anchor", "piece", "weight", "crowded"]
            yield pa.record_batch([*map(rows.field, names), held], [*names, "bytes"])

    return fetch


def _joined(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    held = pieces.to_pylist()
    return np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])


def _places(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where in the joined pieces strings start, and the piece of each."""
    each = np.diff(offsets) - length + 1
    piece = np.repeat(np.arange(len(each)), each)
    return np.arange(len(piece)) + (offsets[:-1] - np.cumsum(each) + each)[piece], piece


def _search(length: int):
    def search(group: pa.Table) -> pa.Table:
        """Stretches of repeated strings in each piece of a block."""
        text, offsets = _joined(group["bytes"])
        at, piece = _places(offsets, length)
        kind = repeated_classes(text, length)[at]
        times = np.bincount(kind, group["weight"].to_numpy()[piece])
        hit = np.concatenate([[False], times[kind] > 1, [False]])
        edge = np.concatenate([[True], piece[1:] != piece[:-1], [True]])
        first = np.flatnonzero(hit[1:] & (~hit[:-1] | edge)[: len(hit) - 1])
        last = np.flatnonzero(hit[:-1] & (~hit[1:] | edge)[: len(hit) - 1]) - 1
        own = piece[first]
        start = offsets[own]
        columns = [group["anchor"].take(pa.array(own)), group["piece"].take(pa.array(own)), pa.array((at[first] - start).astype(np.int32)), pa.array((at[last] - start + 1).astype(np.int32))]
        return pa.table(columns, ["anchor", "piece", "first", "after"])

    return search


def _single_strings(length: int):
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every string of the pieces by two hashes of its bytes."""
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                text, offsets = _joined(part["bytes"])
                at, piece = _places(offsets, length)
                hashes = [Spans(values[text]).hashes(at, at + length).view(np.int64) for values in (BYTE_VALUES, mix(BYTE_VALUES + GOLDEN))]
                own = pa.array(piece)
                columns = [part[c].take(own) for c in ("anchor", "piece", "weight")]
                yield pa.record_batch([*columns, pa.array((at - offsets[piece]).astype(np.int32)), *map(pa.array, hashes)], ["anchor", "piece", "weight", "place", "string", "second"])

    return single


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring places of each piece as one stretch."""
    for batch in batches:
        for anchor, piece, places in zip(batch["anchor"], batch["piece"], batch["places"], strict=True):
            at = np.sort(places.values.to_numpy())
            edge = np.flatnonzero(np.diff(at) != 1)
            first, last = at[np.concatenate([[0], edge + 1])], at[np.concatenate([edge, [len(at) - 1]])]
            own = [pa.array([x.as_py()] * len(first), pa.int64()) for x in (anchor, piece)]
            yield pa.record_batch([*own, pa.array(first, pa.int32()), pa.array(last + 1, pa.int32())], ["anchor", "piece", "first", "after"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and take them out."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data, merged = (text.as_py() or "").encode(), []
            for span in spans.as_py() or ():
                if merged and span["a"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["b"])
                else:
                    merged.append({"start": span["a"], "end": span["b"]})
            edges = [0, *(e for m in merged for e in (m["start"], m["end"])), len(data)]
            removed.append(merged)
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        yield pa.record_batch([batch["doc"], pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + gone).cast("long").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

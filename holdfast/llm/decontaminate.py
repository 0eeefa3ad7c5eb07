"""Benchmark passages in documents, found by fingerprints of item-sized windows.

For every benchmark item, each window of as many words in a document is a
possible copy; a document of fewer words is one window as a whole.  Windows get a 64-bit SimHash of their word shingles.  The items'
fingerprints are indexed by four 16-bit blocks: if two fingerprints differ in at
most RADIUS bits, some block differs in at most a quarter of them, so looking up
all block values that near finds every item within the radius.  Candidates are
then compared exactly: the similarity of two shingle lists is what they share,
repeats included, over what either has.

Only windows with enough shingles that occur in any item at all are
fingerprinted.  The others cannot reach the similarity asked for, so nothing is
lost.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.hashing import GOLDEN, LOWER, hash_words, mix, text_bytes
from holdfast.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 20
BLOCKS = 4
MAX_BENCHMARK_BYTES = 64 << 20
TEXTS_AT_ONCE = 500
MATCHES = "doc_id long, item_id long, similarity double, first_word long, words long"

_bytes = np.arange(256)
WORD_BYTES = np.isin(_bytes, [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]).astype(np.uint8)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, without case and ASCII punctuation, and each text's offset."""
    hashes, _, _, offsets = hash_words(*text_bytes(pc.utf8_lower(texts.cast(pa.large_string()))), WORD_BYTES, LOWER)
    return hashes, offsets


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; runs may cross texts."""
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = mix(rolled + GOLDEN) + words[k : k + len(rolled)]
    return mix(rolled)


def fingerprint(shingles: np.ndarray) -> int:
    """SimHash: each bit is the majority of the shingles' bits."""
    bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).view(np.uint64)[0])


class BenchmarkIndex:
    """Items by number of words, with their shingles and fingerprints by block value."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, radius: int = RADIUS):
        self.similarity, self.radius = similarity, radius
        hashes, offsets = _words(pa.array([text for _, text in items], pa.large_string()))
        self.ids = [i for i, _ in items]
        self.shingles: list[Counter] = []
        self.marks: list[int] = []
        self.by_size: dict[int, dict[tuple[int, int], list[int]]] = {}
        known: dict[int, list[np.ndarray]] = {}
        for k in range(len(items)):
            words = hashes[offsets[k] : offsets[k + 1]]
            own = _shingles(words, self.width(len(words))) if len(words) else words
            self.shingles.append(Counter(own.tolist()))
            self.marks.append(fingerprint(own) if len(words) else 0)
            if len(words):
                known.setdefault(self.width(len(words)), []).append(own)
                self.by_size.setdefault(len(words), {})
                for block in range(BLOCKS):
                    self.by_size[len(words)].setdefault((block, self.marks[k] >> 16 * block & 0xFFFF), []).append(k)
        self.known = {width: np.unique(np.concatenate(found)) for width, found in known.items()}
        self.screens = {}
        for width, found in self.known.items():
            self.screens[width] = np.zeros(1 << 20, bool)
            self.screens[width][found & np.uint64((1 << 20) - 1)] = True

    @staticmethod
    def width(words: int) -> int:
        return min(SHINGLE_WORDS, words)

    def near(self, size: int, mark: int) -> set[int]:
        """Items of that many words within the radius, by their blocks."""
        found = set()
        for (block, value), items in self.by_size[size].items():
            if (value ^ mark >> 16 * block & 0xFFFF).bit_count() <= self.radius // BLOCKS:
                found.update(k for k in items if (self.marks[k] ^ mark).bit_count() <= self.radius)
        return found

    def occurring(self, shingles: np.ndarray, width: int) -> np.ndarray:
        """Whether each shingle is in any item."""
        hit = self.screens[width][shingles & np.uint64((1 << 20) - 1)]
        at = np.flatnonzero(hit)
        hit[at] = np.isin(shingles[at], self.known[width])
        return hit

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """Text number, item, similarity, first word and words of each item's best window in each text."""
        words, offsets = _words(texts)
        count = np.diff(offsets)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for width in self.known:
            shingles = _shingles(words, width)
            sums = np.concatenate([[0], np.cumsum(self.occurring(shingles, width))])
            if not sums[-1]:
                continue
            for size in (s for s in self.by_size if self.width(s) == width):
                each = size - width + 1
                least = self.similarity * each - 1e-9
                enough = np.flatnonzero(sums[each:] - sums[:-each] >= least)
                text = np.searchsorted(offsets, enough, side="right") - 1
                inside = enough + size <= offsets[text + 1]
                short = np.flatnonzero((count >= width) & (count < size))
                short = short[sums[offsets[short + 1] - width + 1] - sums[offsets[short]] >= least]
                starts, found = np.concatenate([enough[inside], offsets[short]]), np.concatenate([text[inside], short])
                for start, i in zip(starts.tolist(), found.tolist(), strict=True):
                    length = min(size, int(count[i]))
                    own = shingles[start : start + length - width + 1]
                    window = None
                    for k in self.near(size, fingerprint(own)):
                        window = window or Counter(own.tolist())
                        alike = (window & self.shingles[k]).total() / (window | self.shingles[k]).total()
                        if alike >= self.similarity and (alike, -start) > best.get((i, k), (0, 0))[:2]:
                            best[i, k] = alike, -start, length
        for (i, k), (alike, start, length) in sorted(best.items()):
            yield i, self.ids[k], alike, -start - int(offsets[i]), length


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a copy or near copy of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns one row for each document row
    and item found in it: the best window's ``similarity``, its ``first_word``
    (from 0) and number of ``words``; of equally good windows, the first.  A text of
    fewer words than the item is compared as a whole.

    Words ignore case and ASCII punctuation.  Items of fewer than SHINGLE_WORDS
    words are one shingle and so match exactly or not at all.  Null texts, texts
    and items without words, and items with a null id match nothing.  The
    benchmark is sent to all executors, and refused beyond MAX_BENCHMARK_BYTES.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; pass at most {MAX_BENCHMARK_BYTES} at a time")
    index = BenchmarkIndex([(r.item_id, r.text) for r in items.orderBy("item_id", "text").collect()], similarity)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = [*shared.value.matches(part["text"])]
                if found:
                    text, *rest = map(list, zip(*found, strict=True))
                    columns = [part["doc_id"].take(pa.array(text)), *map(pa.array, rest)]
                    yield pa.record_batch(columns, [c.split()[0] for c in MATCHES.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null").mapInArrow(search, MATCHES)


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` that repeats an item of ``benchmark``, with the item."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

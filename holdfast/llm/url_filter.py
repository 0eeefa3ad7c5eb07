"""Allow and block lists over URLs, kept as cascades of Bloom filters.

A list holds keys such as ``example.org/es/``: a host and the start of a path.
The keys that could fit a URL are its host and each parent domain, joined with
each start of its path that has a listed length.

The first filter of a cascade encodes the listed keys.  It also lets some other
keys through, so the second encodes those of them that occur in the corpus, the
third the listed keys that the second lets through, and so on until a level lets
nothing wrong through.  The first level that a key fails then tells whether it is
listed, exactly for every key of the corpus, and judging URLs needs no join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdfast.llm.hashing import GOLDEN, mix
from holdfast.sources.tables import read_table

BITS_PER_KEY = 10
PROBES = 7
MAX_FILTER_BYTES = 256 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: verdict, host, start of the path
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


@dataclass(frozen=True)
class Cascade:
    """Bit arrays of the levels, the first of them encoding listed keys."""

    levels: tuple[np.ndarray, ...]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key, a row of two hashes, is listed."""
        listed = np.full(len(keys), len(self.levels) % 2 == 1)
        going = np.arange(len(keys))
        for k, bits in enumerate(self.levels):
            passed = _passes(bits, k, keys[going])
            listed[going[~passed]] = k % 2 == 1
            going = going[passed]
        return listed


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    a, b = mix(keys[:, 0].view(np.uint64) + np.uint64(level) * np.uint64(3)), keys[:, 1].view(np.uint64) | np.uint64(1)
    steps = np.arange(PROBES, dtype=np.uint64)
    return (mix(a[:, None] + steps * b[:, None]) % np.uint64(size * 64)).astype(np.int64)


def _passes(bits: np.ndarray, level: int, keys: np.ndarray) -> np.ndarray:
    at = _positions(keys, level, len(bits))
    return ((bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).all(axis=1)


def _hash_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch["h1"].to_numpy(), batch["h2"].to_numpy()], axis=1)


def _hashed(keys: DataFrame) -> DataFrame:
    return keys.select("key", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"))


def _filter_of(keys: DataFrame, level: int) -> np.ndarray:
    """The level's bit array: executors set bits, words are combined before they reach the driver."""
    n = keys.count()
    size = max(1, -(-n * BITS_PER_KEY // 64))
    if size * 8 > MAX_FILTER_BYTES:
        raise ValueError(f"{n} keys need a filter of over {MAX_FILTER_BYTES} bytes; split the list")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _positions(_hash_rows(batch), level, size).ravel()
            bit = (np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64)
            yield pa.record_batch([pa.array(at >> 6), pa.array(bit)], ["word", "bits"])

    found = keys.mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _let_through(keys: DataFrame, bits: np.ndarray, level: int) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_passes(bits, level, _hash_rows(batch))))

    return keys.mapInArrow(keep, keys.schema)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the ``key`` values of ``listed`` from all others in ``universe``.

    Null keys are ignored and repeated ones count once.  An empty list gives a
    cascade that contains nothing.
    """
    inside = _hashed(listed.where("key is not null").distinct()).cache()
    levels = [_filter_of(inside, 0)]
    passed = _let_through(_hashed(universe.where("key is not null")), levels[0], 0).distinct()
    outside = passed.join(inside, "key", "leftanti").cache()
    now, other = outside, inside
    while not now.isEmpty():
        k = len(levels)
        levels.append(_filter_of(now, k))
        now, other = _let_through(other, levels[-1], k).cache(), now
    return Cascade(tuple(levels))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def _possible_keys(host: Column, path: Column, lengths: list[int], labels: list[int]) -> Column:
    """Keys that could fit a URL, longest first; of equally long ones, the longer host first.

    Only parent domains with as many labels as some rule's host are tried, and only path
    starts as long as some rule's.
    """
    own = F.size(F.split(host, r"\."))
    parents = F.array_compact(F.array(*[F.when(own >= n, F.substring_index(host, ".", -n)) for n in labels]).cast("array<string>"))
    starts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length(path))
    starts = F.transform(starts, lambda n: F.substr(path, F.lit(1), n))
    keys = F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    ranked = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), (-F.instr(k, "/")).alias("h"), k.alias("k"))))
    return F.when(host != "", F.transform(ranked, lambda r: r["k"])).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Host, path, the longest fitting rule and the verdict for each URL.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``.  A rule fits its
    host and all subdomains if the URL's path starts with the rule's.  If several
    fit, the longest wins, and of equally long ones that with the longer host.
    Returns the columns of ``pages`` and ``judged``, a struct of host, path, rule
    (such as ``example.org/es/``, null if none fits) and verdict (``default`` if
    none fits).  A URL that is null or has no ``://`` has an empty host and path
    and fits no rule.  An empty table gives an empty result.
    """
    rules = rules.select("verdict", F.concat("host", "path").alias("key"), F.length("path").alias("n"), F.size(F.split("host", r"\.")).alias("labels"))
    rules = rules.where("key is not null")
    lengths = sorted(r.n for r in rules.select("n").distinct().collect())
    labels = sorted(r.labels for r in rules.select("labels").distinct().collect())
    url = F.col(url_column)
    keys = _possible_keys(url_host(url), url_path(url), lengths, labels)
    universe = pages.select(F.explode(keys).alias("key"))
    verdicts = sorted(r.verdict for r in rules.select("verdict").distinct().collect())
    cascades = {v: build_cascade(rules.where(F.col("verdict") == v).select("key"), universe) for v in verdicts}
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    names = np.array([*cascades, default], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"]
            offsets = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())])
            rows = np.stack([batch[h].flatten().to_numpy() for h in ("h1", "h2")], axis=1)
            first, verdict = np.full(len(keys), len(rows)), np.full(len(keys), len(names) - 1)
            for v, cascade in enumerate(shared.value.values()):
                hits = np.flatnonzero(cascade.contains(rows))
                owner, at = np.unique(np.searchsorted(offsets, hits, side="right") - 1, return_index=True)
                better = hits[at] < first[owner]
                first[owner[better]], verdict[owner[better]] = hits[at][better], v
            rule = keys.flatten().take(pa.array(first, mask=first == len(rows)))
            parts = [batch["host"], batch["path"], rule, pa.array(names[verdict], pa.string())]
            judged = pa.StructArray.from_arrays(parts, ["host", "path", "rule", "verdict"])
            yield pa.record_batch([batch["page"], judged], ["page", "judged"])

    found = pages.select(F.struct(*pages.columns).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"), keys.alias("keys"))
    found = found.withColumn("h1", F.transform("keys", lambda k: F.xxhash64(k)))
    found = found.withColumn("h2", F.transform("keys", lambda k: F.xxhash64(F.lit("second"), k)))
    judged = T.StructType([T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")])
    schema = T.StructType([found.schema["page"], T.StructField("judged", judged)])
    return found.mapInArrow(judge, schema).select("page.*", "judged")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of RULES on the URL of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(pages, rules).select("page_id", "judged.*")

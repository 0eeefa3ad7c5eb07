"""Text quality scores: random-indexing word vectors pooled per document, and a small network.

1. Every word has a fixed sparse random vector that follows from its hash.  A
   word's own vector is the sum of its neighbours' random vectors over the whole
   corpus, so words used alike get similar vectors.
2. A document is the mean of its words' vectors, with how long that mean is, how
   alike neighbouring words are, and the number of words.
3. A two-layer network learns labels from a bounded sample of labelled documents.
   Dividing its output by a temperature, fitted on labelled documents that the
   training left out, makes the scores usable as probabilities.

Words are runs of letters and digits or runs of other printable characters, in
their own case, so shouting and strewn symbols show.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.hashing import hash_words, text_bytes
from holdfast.llm.language import held_out
from holdfast.session import materialize
from holdfast.sources.tables import read_table

DIMENSIONS = 32
#: Words share this many vectors by hash, which bounds the model's size.
VECTORS = 1 << 14
NONZERO = 4
#: Most labelled documents that the network is trained on, those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
ACCEPTED = 0.3
TEXTS_AT_ONCE = 500

_bytes = np.arange(256)
KINDS = np.where(np.isin(_bytes, [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]), 1, 2).astype(np.uint8)
KINDS[:33] = 0
AS_IT_IS = np.arange(256, dtype=np.uint8)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and each text's offset in them."""
    hashes, _, _, offsets = hash_words(*text_bytes(texts), KINDS, AS_IT_IS)
    return hashes, offsets


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The partition's share of each word vector: random vectors of the words before and after."""
    sums = np.zeros(VECTORS * DIMENSIONS)
    for batch in _slices(batches):
        hashes, offsets = _words(batch["text"])
        if len(hashes) < 2:
            continue
        inside = np.ones(len(hashes) - 1, bool)
        ends = offsets[1:-1]
        inside[ends[(ends > 0) & (ends < len(hashes))] - 1] = False
        row = (hashes % np.uint64(VECTORS)).astype(np.int64) * DIMENSIONS
        for k in range(NONZERO):
            bits = (hashes >> np.uint64(20 + 8 * k)).astype(np.int64)
            at, sign = bits % DIMENSIONS, (bits >> 6 & 1) * 2.0 - 1
            for word, other in ((slice(None, -1), slice(1, None)), (slice(1, None), slice(None, -1))):
                sums += np.bincount((row[word] + at[other])[inside], sign[other][inside], len(sums))
    table = sums.reshape(VECTORS, DIMENSIONS)
    used = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch([pa.array(used), *map(pa.array, np.ascontiguousarray(table[used].T))], ["word", *_columns()])


def _columns() -> list[str]:
    return [f"x{k}" for k in range(DIMENSIONS)]


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """VECTORS rows of unit length from the neighbours of all words of all texts."""
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    sums = texts.mapInArrow(_neighbour_sums, "word long, " + ", ".join(f"{c} double" for c in _columns()))
    found = sums.groupBy("word").agg(*[F.sum(c).alias(c) for c in _columns()]).toArrow()
    vectors = np.zeros((VECTORS, DIMENSIONS), np.float32)
    vectors[found["word"].to_numpy()] = np.stack([found[c].to_numpy() for c in _columns()], axis=1)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors /= np.maximum(length, 1e-9)
    return vectors


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of features for each text; all zeros for a text without words."""
    out = np.zeros((len(texts), DIMENSIONS + 3), np.float32)
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        hashes, offsets = _words(texts.slice(at, TEXTS_AT_ONCE))
        rows = (hashes % np.uint64(VECTORS)).astype(np.int64)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True), start=at):
            if a == b:
                continue
            total, alike = np.zeros(DIMENSIONS, np.float64), 0.0
            for c in range(a, b, 1 << 16):  # bounds the memory of very long texts
                own = vectors[rows[c : min(b, c + (1 << 16) + 1)]]
                alike += np.vdot(own[1:], own[:-1])
                total += own[: min(b - c, 1 << 16)].sum(axis=0, dtype=np.float64)
            mean = total / (b - a)
            out[i, :DIMENSIONS] = mean
            out[i, DIMENSIONS:] = np.linalg.norm(mean), alike / max(1, b - a - 1), np.log1p(b - a) / 10
    return out


@dataclass(frozen=True)
class Network:
    """Two layers over standardised features; the temperature divides the output."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.tanh((features - self.centre) / self.scale @ self.inner + self.inner_bias)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (self.hidden(features) @ self.outer + self.outer_bias)[:, 0]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


def fit_network(features: np.ndarray, labels: np.ndarray, width: int = 32, steps: int = 3000, seed: int = 0) -> Network:
    """Train on four fifths of the rows and fit the temperature on the rest."""
    rng = np.random.default_rng(seed)
    if len(labels) < 10 or labels.min() == labels.max():
        prior = (labels.sum() + 1) / (len(labels) + 2)
        wide, one = features.shape[1], np.ones(features.shape[1])
        return Network(0 * one, one, np.zeros((wide, 1)), np.zeros(1), np.zeros((1, 1)), np.log([prior / (1 - prior)]))
    order = rng.permutation(len(labels))
    spare, used = order[: len(order) // 5], order[len(order) // 5 :]
    x, y = features[used].astype(np.float64), labels[used].astype(np.float64)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], width)), np.zeros(width), rng.normal(0, width**-0.5, (width, 1)), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    x = (x - centre) / scale
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(y), 256)
        hidden = np.tanh(x[rows] @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -50, 50)))) - y[rows, None]
        error /= len(rows)
        back = error @ weights[2].T * (1 - hidden**2)
        slopes = [x[rows].T @ back + 1e-5 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-5 * weights[2], error.sum(axis=0)]
        for w, g, m, v in zip(weights, slopes, first, second, strict=True):  # Adam
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    logits = Network(centre, scale, *weights).logits(features[spare])
    signed = np.where(labels[spare] > 0, logits, -logits)
    losses = {t: np.logaddexp(0, -signed / t).mean() for t in np.geomspace(0.25, 20, 60)}
    return Network(centre, scale, *weights, float(min(losses, key=losses.get)))


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(pool(texts, self.vectors))


def train_quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Word vectors from all of ``docs``, and a network trained on its labelled rows.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good, 0 is not; null teaches
    nothing).  With fewer than ten labelled rows, or only one label among them,
    every score is that label's share.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    known = labels.select("doc_id", F.col("quality").alias("label")).where("doc_id is not null and label is not null")
    chosen = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most training_rows rows

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pool(batch["text"], shared.value)
            lists = pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.record_batch([batch["doc_id"], batch["label"], lists], ["doc_id", "label", "features"])

    found = texts.mapInArrow(features, "doc_id long, label int, features array<float>").toArrow().sort_by("doc_id")
    rows = np.array(found["features"].to_pylist(), np.float32).reshape(-1, DIMENSIONS + 3)
    return QualityModel(vectors, fit_network(rows, found["label"].to_numpy()))


def quality_score(model: QualityModel, spark: SparkSession, text: Column) -> Column:
    """Probability that a text is good.  A null text scores like an empty one."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    return F.arrow_udf(score, "double")(text)


def train_on_labelled(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """The model for ``docs`` from the table ``labels``, without the labels of held-out documents."""
    return train_quality_model(docs, read_table(spark, folder, "labels").where(~held_out()))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 1 is predicted from ACCEPTED on."""
    docs = read_table(spark, folder, "documents")
    model = train_on_labelled(spark, docs, folder)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model, spark, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))

"""Language identification by known words, backing off to character n-grams.

Training counts whole words and the n-grams of words per language.  A known word
scores its log frequency in each language.  An unseen word is read as overlapping
n-grams: at each character the longest known n-gram scores, so it falls back from
four characters to one.  The language with the highest total wins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.hashing import GOLDEN, Spans, mix
from holdfast.session import materialize
from holdfast.sources.tables import read_table

LONGEST_GRAM = 4
#: Share of a language's words, or n-grams of one length, that makes one of them known.
KNOWN_SHARE = 1e-6
CHARACTERS_AT_ONCE = 1 << 20
UNDETERMINED = "und"
COUNTS = "lang string, level int, feature long, count long"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-cased characters of many texts, and the text that each belongs to.

    Texts are joined up to a bounded number of characters; longer ones come in
    pieces that end after a character that is no letter, where there is one.
    """
    held, who, size = [], [], 0
    for i, text in enumerate(texts.to_pylist()):
        text, at = text or "", 0
        while at < len(text):
            end = min(len(text), at + CHARACTERS_AT_ONCE)
            while at < end < len(text) and text[end - 1].isalpha():
                end -= 1
            end = end if end > at else min(len(text), at + CHARACTERS_AT_ONCE)
            part = text[at:end].lower() + " "
            held.append(part)
            who.append((i, len(part)))
            size, at = size + len(part), end
            if size >= CHARACTERS_AT_ONCE:
                yield _joined(held, who)
                held, who, size = [], [], 0
    if held:
        yield _joined(held, who)


def _joined(held: list[str], who: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(held).encode("utf-32-le", "replace"), np.uint32)
    text, sizes = np.array(who).T
    return codes, np.repeat(text, sizes)


@dataclass
class Words:
    """Words of one piece: where each starts and ends, and hashes of any span of characters."""

    starts: np.ndarray
    ends: np.ndarray
    spans: Spans

    @classmethod
    def of(cls, codes: np.ndarray) -> "Words":
        letter = np.concatenate([[False], _letters()[codes], [False]])
        edges = np.flatnonzero(letter[1:] != letter[:-1])
        return cls(edges[::2], edges[1::2], Spans(mix(codes.astype(np.uint64) + GOLDEN)))

    def whole(self) -> np.ndarray:
        return self.spans.hashes(self.starts, self.ends).view(np.int64)

    def grams(self, size: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n-grams of the given words (of whole words, if shorter), and the word of each."""
        length = np.minimum(self.ends - self.starts, size)[words]
        each = (self.ends - self.starts)[words] - length + 1
        first = np.cumsum(each) - each
        word = np.repeat(np.arange(len(words)), each)
        start = self.starts[words][word] + np.arange(len(word)) - first[word]
        return self.spans.hashes(start, start + length[word]).view(np.int64), word


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (level 0) and of n-grams (level n) per language in each piece."""
    for batch in batches:
        names, lang = np.unique(np.array(batch["lang"].to_pylist(), str), return_inverse=True)
        for k, name in enumerate(names):
            for codes, _ in _pieces(batch["text"].filter(pa.array(lang == k))):
                words = Words.of(codes)
                found, first, times = np.unique(words.whole(), return_index=True, return_counts=True)
                yield _counted(name, 0, found, times)
                for n in range(1, LONGEST_GRAM + 1):
                    grams, word = words.grams(n, first)
                    gram, where = np.unique(grams, return_inverse=True)
                    yield _counted(name, n, gram, np.bincount(where, times[word], len(gram)))


def _counted(lang: str, level: int, features: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    n = len(features)
    columns = [pa.array([lang] * n, pa.string()), pa.array(np.full(n, level, np.int32)), pa.array(features), pa.array(counts.astype(np.int64))]
    return pa.record_batch(columns, ["lang", "level", "feature", "count"])


@dataclass(frozen=True)
class LanguageModel:
    """For each level, the known features in ascending order and their log frequencies per language."""

    languages: tuple[str, ...]
    features: tuple[np.ndarray, ...]
    scores: tuple[np.ndarray, ...]

    def look_up(self, level: int, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the known ones among the features, and which are known."""
        known = self.features[level]
        at = np.minimum(np.searchsorted(known, features), max(0, len(known) - 1))
        hit = known[at] == features if len(known) else np.zeros(len(features), bool)
        return self.scores[level][at[hit]], hit

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Total log score of each text in each language, and its number of words."""
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts), np.int64)
        for codes, owner in _pieces(texts):
            words = Words.of(codes)
            if not len(words.starts):
                continue
            text = owner[words.starts]
            count += np.bincount(text, minlength=len(texts))
            each = np.zeros((len(text), len(self.languages)))
            scores, hit = self.look_up(0, words.whole())
            each[hit] = scores
            unseen = np.flatnonzero(~hit)
            each[unseen] = self._back_off(words, unseen)
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(text, each[:, k], len(texts))
        return total, count

    def _back_off(self, words: Words, unseen: np.ndarray) -> np.ndarray:
        """Mean score of each unseen word's n-grams, those of the longest length with a known one."""
        out = np.zeros((len(unseen), len(self.languages)))
        left = np.arange(len(unseen))
        for n in range(LONGEST_GRAM, 0, -1):
            if not len(left):
                break
            grams, word = words.grams(n, unseen[left])
            scores, hit = self.look_up(n, grams)
            times = np.bincount(word[hit], minlength=len(left))
            for k in range(len(self.languages)):
                sums = np.bincount(word[hit], scores[:, k], len(left))
                out[left, k] = sums / np.maximum(times, 1)
            left = left[times == 0]
        return out


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count words and n-grams of all texts with a language.

    Rows with a null text or language teach nothing.  A word or n-gram is known if it
    makes up KNOWN_SHARE of a language's, so a small language keeps its words beside a
    large one, and none can have more than a million of each length, whatever the
    corpus holds.  Each takes 8 bytes, and 4 more for each language, on the driver and in
    every worker.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = materialize(known.mapInArrow(_count, COUNTS).groupBy("level", "feature", "lang").agg(F.sum("count").alias("count")), "language-counts")
    totals = counts.groupBy("level", "lang").agg(F.sum("count").alias("count")).collect()
    languages = tuple(sorted({r.lang for r in totals}))
    features, scores = [], []
    for level in range(LONGEST_GRAM + 1):
        size = np.array([sum(r["count"] for r in totals if (r.level, r.lang) == (level, name)) for name in languages])
        if not languages:
            features.append(np.zeros(0, np.int64))
            scores.append(np.zeros((0, 0), np.float32))
            continue
        table = counts.where(F.col("level") == level).groupBy("feature")
        table = table.agg(*[F.sum(F.when(F.col("lang") == name, F.col("count"))).alias(f"n{k}") for k, name in enumerate(languages)])
        frequent = [f"n{k} >= {KNOWN_SHARE * n!r}" for k, n in enumerate(size.tolist()) if n]
        table = table.where(" or ".join(frequent)).fillna(0).toArrow()
        found = table["feature"].to_numpy()
        order = np.argsort(found)
        own = np.stack([table[f"n{k}"].to_numpy() for k in range(len(languages))], axis=1)
        features.append(found[order])
        scores.append(np.log((own[order] + 0.5) / (size + 0.5 * len(found) + 1)).astype(np.float32))
    return LanguageModel(languages, tuple(features), tuple(scores))


def predict_language(model: LanguageModel, spark: SparkSession, text: Column) -> Column:
    """A struct of the likeliest language and its probability for each text.

    The probability weighs the languages equally beforehand.  Of equally likely
    languages the first by name is given.  A null text, or one without letters,
    is ``und`` with score 0; so is every text if the model has no language.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        if not model.languages:
            total, count = np.zeros((len(texts), 1)), np.zeros(len(texts))
        else:
            total, count = model.score(texts)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        names = np.array([*model.languages, UNDETERMINED], object)
        best = np.where(count > 0, total.argmax(axis=1), len(names) - 1)
        score = np.where(count > 0, odds.max(axis=1) / odds.sum(axis=1), 0.0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept out of training: every fifth by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), predict_language(model, spark, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))

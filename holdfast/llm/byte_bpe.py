"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens.

A text is first cut by the split pattern; each piece is encoded on its own.
Instead of merging pair after pair, the encoder walks through a piece once: it
takes the longest token that starts at a byte, checks that it can stand beside
the token before it, and falls back to shorter tokens, or one token back, where
it cannot.  Two tokens can be neighbours exactly if merging their joined bytes
by rank gives the same two tokens again, and a sequence whose neighbours all
can is the one that merging the whole piece gives.  The answers for pairs are
remembered, so long pieces take linear time.

The longest tokens are found in the trie of an Aho-Corasick automaton.  That
library works on strings, so bytes are mapped to the Latin-1 characters of the
same number.
"""

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import read_table

#: Split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 700_000
TEXTS_AT_ONCE = 500

#: Unicode white space, as a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs that the split pattern never joins: a word with one space before it, or white space.
CHUNKS = re.compile(rf"[{SPACE}]+(?![^{SPACE}])| ?[^{SPACE}]+|[{SPACE}]+")


class Vocabulary:
    """Tokens by rank, with the encoder's tables."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pieces = regex.compile(pattern.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))
        size = max(ranks.values(), default=-1) + 1
        self.tokens: list[bytes | None] = [None] * size
        self.shorter = [-1] * size  # the longest other token that the token starts with
        self.longest: dict[str, int] = {}  # for each start of a token, the longest token that it starts with
        self.automaton = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda item: len(item[0])):
            self.tokens[rank] = token
            text, best = token.decode("latin-1"), -1
            for k in range(1, len(text)):
                best = self.longest.setdefault(text[:k], best)
            self.shorter[rank] = best
            self.longest[text] = rank
            self.automaton.add_word(text, rank)
        self.reach = max(map(len, ranks), default=0)
        self.fits: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def forget(self) -> None:
        """Free what was remembered; a worker process that waits or decodes needs none of it."""
        self.fits.clear()
        self.known.clear()

    def merged(self, piece: bytes) -> list[int]:
        """Tokens of a short piece by merging its lowest-ranked pair again and again."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            best = min((r for r in ranked if r is not None), default=None)
            if best is None:
                break
            at = ranked.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def can_follow(self, before: int, token: int) -> bool:
        """Whether the two tokens stay apart when their bytes are merged; before is -1 at the start."""
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        pair = [token] if before < 0 else [before, token]
        answer = self.fits[before << 32 | token] = self.merged(b"".join(self.tokens[t] for t in pair)) == pair
        return answer

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        longest, shorter, tokens, fits = self.longest, self.shorter, self.tokens, self.fits
        prefix, reach, text = self.automaton.longest_prefix, self.reach, piece.decode("latin-1")
        out: list[int] = []
        at, before, end = 0, -1, len(text)
        dead = set()  # bytes from which no valid way goes on
        token = longest.get(text[: prefix(text[:reach])], -1)
        while at < end:
            while token >= 0:
                after = at + len(tokens[token])
                if after not in dead:
                    fit = fits.get(before << 32 | token)
                    if fit or fit is None and self.can_follow(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                before, at = token, after
                if at < end:
                    token = longest.get(text[at : at + prefix(text[at : at + reach])], -1)
            elif out:
                dead.add(at)
                last = out.pop()
                at -= len(tokens[last])
                token = shorter[last]
                before = out[-1] if out else -1
            else:
                raise ValueError("the vocabulary lacks single bytes of the text")
        return out

    def encode_chunk(self, chunk: str) -> bytes:
        """Token ids of a chunk as packed 32-bit integers."""
        if chunk.isalpha() or chunk[1:].isalpha() and chunk[0] == " ":
            packed = array("i", self.encode_piece(chunk.encode())).tobytes()
        else:
            known = self.known.get
            packed = b"".join([known(p) or array("i", self.encode_piece(p.encode())).tobytes() for p in self.pieces.findall(chunk)])
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(chunk) <= 64:
            self.known[chunk] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        known, encode = self.known.get, self.encode_chunk
        return np.frombuffer(b"".join([known(c) or encode(c) for c in CHUNKS.findall(text)]), np.int32)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a file of base64 tokens and their ranks; once in each process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return Vocabulary(ranks)


def encode_text(text: Column, vocabulary: str) -> Column:
    """Token ids of each text as an array of integers; a null or empty text has none.

    ``vocabulary`` is the path of the ranks file, readable on every worker.
    Strings that look like special tokens are encoded as ordinary text.
    """

    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = load_vocabulary(vocabulary)
        try:
            for part in parts:
                done = []
                for at in range(0, max(1, len(part)), TEXTS_AT_ONCE):
                    ids = [tokens.encode(t or "") for t in part.slice(at, TEXTS_AT_ONCE).to_pylist()]
                    ends = np.cumsum([0, *map(len, ids)])
                    done.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int32), *ids])))
                yield pa.concat_arrays(done)
        finally:
            tokens.forget()

    return F.arrow_udf(encode, "array<int>")(text)


def decode_tokens(ids: Column, vocabulary: str) -> Column:
    """The bytes that an array of token ids stands for; a null array gives null."""

    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(load_vocabulary(vocabulary).tokens, pa.large_binary())
        for part in parts:
            # The tokens' bytes, taken in order, are the texts' bytes end to end.
            tokens = table.take(part.flatten())
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy())])
            places = np.frombuffer(tokens.buffers()[1], np.int64)[: len(tokens) + 1] if len(tokens) else np.zeros(1, np.int64)
            offsets = pa.py_buffer(places[ends.astype(np.int64)].astype(np.int32))
            texts = pa.Array.from_buffers(pa.binary(), len(part), [None, offsets, tokens.buffers()[2] or pa.py_buffer(b"")])
            yield pc.if_else(part.is_valid(), texts, None) if part.null_count else texts

    return F.arrow_udf(decode, "binary")(ids)


def encode_documents(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``token_ids``, the tokens of its text."""
    return docs.withColumn("token_ids", encode_text(F.col(text_column), vocabulary))


def default_vocabulary() -> str:
    """The multilingual ranks file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded bytes."""
    vocabulary = default_vocabulary()
    coded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return coded.withColumn("decoded", decode_tokens(F.col("token_ids"), vocabulary)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

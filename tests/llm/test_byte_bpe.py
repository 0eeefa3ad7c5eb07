import base64
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from holdfast.llm.byte_bpe import PATTERN, decode_tokens, default_vocabulary, encode_documents, load_vocabulary


@pytest.fixture(scope="module")
def reference():
    with open(default_vocabulary(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(5)
    alphabet = "aaabcdeeehinorst  \n\t'.,!0123ÄßéñЖ日本  \x1c\x1f😀́"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(400)]
    texts += ["a" * 5000, "ab" * 3000, " " * 300, "  x", "x  ", " \n x", "I'll we've 's", "<|endoftext|>", "", "١٢٣ Ⅷ ½", "\r\n\r\n a"]
    return texts


def test_encoder_equals_the_library(reference):
    vocabulary = load_vocabulary(default_vocabulary())
    for text in made_up_texts():
        assert vocabulary.encode(text).tolist() == reference.encode_ordinary(text), text[:80]


def test_round_trip_with_nulls_and_clashing_columns(spark, reference):
    rows = [(i, t, "x") for i, t in enumerate([None, *made_up_texts()[-30:]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    coded = encode_documents(docs, default_vocabulary())
    got = coded.select("doc_id", "text", "token_ids", decode_tokens(F.col("token_ids"), default_vocabulary()).alias("back")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert bytes(row.back) == (row.text or "").encode()
        assert row.token_ids == reference.encode_ordinary(row.text or "")
    nulls = spark.createDataFrame([(None,), ([],), ([65, 66],)], "ids array<int>").coalesce(1)
    back = [r[0] for r in nulls.select(decode_tokens(F.col("ids"), default_vocabulary())).collect()]
    assert back[0] is None and back[1] == b"" and back[2] == reference.decode_bytes([65, 66])
    assert encode_documents(docs.limit(0), default_vocabulary()).count() == 0


def test_workers_keep_no_words_after_a_task(spark):
    path = default_vocabulary()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts())], "doc_id long, text string")
    encode_documents(docs, path).selectExpr("sum(size(token_ids))").collect()

    def remembered(batches):
        for _ in batches:
            vocabulary = load_vocabulary(path)
            yield pa.RecordBatch.from_pydict({"n": [len(vocabulary.known) + len(vocabulary.fits)]})

    counts = spark.range(64).repartition(16).mapInArrow(remembered, "n long").collect()
    assert counts and all(r.n == 0 for r in counts)

import random
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.repeated_text import remove_repeats, repeated_classes


def expected(texts, length):
    data = {i: (t or "").encode() for i, t in texts}
    times = Counter(d[p : p + length] for d in data.values() for p in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 2, bool)
        for p in range(len(d) - length + 1):
            if times[d[p : p + length]] > 1:
                gone[p + 1 : p + 1 + length] = True
        starts, ends = (np.flatnonzero(gone[1:] & ~gone[:-1]), np.flatnonzero(gone[:-1] & ~gone[1:]))
        out[i] = [*zip(starts.tolist(), ends.tolist(), strict=True)], bytes(b for b, g in zip(d, gone[1:], strict=False) if not g)
    return out


def made_up_texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(5)]
    texts = []
    for k in range(80):
        parts = [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(3)]
        parts.insert(1, passages[0] if k % 3 == 0 else rng.choice(passages)[rng.randrange(100) :])
        texts.append(" ".join(parts))
    return [*texts, texts[0], texts[1][:150], "", None, "x" * 500, "ab" * 300, "short", passages[3] * 3]


@pytest.mark.parametrize("block", [1 << 20, 3000])
def test_equals_counting_all_strings(spark, block):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, b"k") for i, t in rows], "doc_id long, text string, kept binary").repartition(4)
    got = {r.doc_id: ([(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in remove_repeats(docs, length=100, anchor=30, block_bytes=block).collect()}
    assert got == expected(rows, 100)


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_classes_of_a_circular_text(letters):
    text = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
    text[300:420] = text[50:170]
    found, twice = repeated_classes(text, 40), np.concatenate([text, text])
    assert len(set(found)) == len({twice[i : i + 40].tobytes() for i in range(700)})
    assert len(set(zip(found, (twice[i : i + 40].tobytes() for i in range(700)), strict=True))) == len(set(found))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_that_share_an_id_or_have_none(spark):
    long, other = "".join(chr(97 + k * k % 23) for k in range(300)), "".join(chr(97 + k * k * k % 25) for k in range(300))
    rows = [(1, long), (2, long), (1, "short text"), (None, other), (None, "alone"), (None, other), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter((r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(docs, length=100, anchor=30).collect())
    assert got == Counter([(1, ""), (2, ""), (1, "short text"), (None, ""), (None, ""), (None, "alone"), (3, "")])

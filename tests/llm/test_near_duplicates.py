import random
import re

import pytest

from holdfast.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent=80):
    """Components by comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in rows}
    part = {i: {i} for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and part[a] is not part[b]:
                part[a] |= part[b]
                for c in part[b]:
                    part[c] = part[a]
    return {i: (len(sets[i]), min(part[i]), i == min(part[i])) for i in sets}


def family(seed, copies, words, changes):
    """A made-up text and copies of it with a few changed words each."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    out = []
    for _ in range(copies):
        copy = list(base)
        for _ in range(rng.randrange(changes)):
            copy[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize(("size", "block"), [(2, 250_000), (5, 250_000), (2, 1500)])
def test_equals_comparison_of_all_pairs(spark, size, block):
    texts = [*family(1, 40, 120, 20), *family(2, 15, 60, 8), *family(3, 5, 300, 3), None, "", " \t\n", "one", "One", "one two", "é É", "a b c"]
    texts += texts[:3]
    rows = list(enumerate(texts, start=5))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = near_duplicates(docs, shingle_words=size, block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows, size)
    assert len(got) == len(rows)


def test_odd_tables(spark):
    empty = near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0
    rows = [(1, "a b c d e f", "x", 0), (1, "a b c d e f", "y", 1), (None, "a b", None, 2), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, n int")
    got = sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(1, 1, True), (1, 1, True), (3, 3, True)]

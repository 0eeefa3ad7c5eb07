import random

from holdfast.llm import url_filter
from holdfast.llm.url_filter import build_cascade, judge_urls

RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "a.b", "/x"),
    ("allow", "b", "/xyz"),
]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in RULES if host and ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_equals_plain_matching(spark):
    urls = [
        "http://www.Example.ORG/es/1?x=1", "https://example.org/en", "http://notexample.org/es/", "ftp://org/", "http://org",
        "http://a.b/xyz", "http://c.a.b/xy", "http://q.b/xyz#z", "no scheme", "", None, "http:///es/", "http://É.org/#a?b", "a://b://c/x",
        "http://example.org?x=/es/", "http://a.b/x", "http://a.b/x",
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r.page_id: tuple(r.judged) for r in judge_urls(pages, rules).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.judged.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 2)  # many false positives, so many levels
    rng = random.Random(3)
    keys = [f"k{rng.randrange(10**9)}" for _ in range(3000)]
    table = spark.createDataFrame([(k,) for k in [*keys, None, keys[0]]], "key string")
    listed = spark.createDataFrame([(k,) for k in keys[:700]], "key string")
    cascade = build_cascade(listed, table)
    assert len(cascade.levels) > 2
    hashed = url_filter._hashed(table.where("key is not null")).collect()
    import numpy as np

    inside = cascade.contains(np.array([(r.h1, r.h2) for r in hashed]))
    assert {r.key for r, i in zip(hashed, inside, strict=True) if i} == set(keys[:700])


def test_hosts_with_very_many_labels(spark):
    rules = spark.createDataFrame([("block", "a.b", "/x")], "verdict string, host string, path string")
    hosts = ["a." * 4000 + "a.b", "b." * 4000 + "b"]
    pages = spark.createDataFrame([(f"http://{host}/xy",) for host in hosts], "url string")
    keys = url_filter._possible_keys(url_filter.url_host(pages.url), url_filter.url_path(pages.url), [2], [2])
    assert [r[0] for r in pages.select(keys).collect()] == [["a.b/x"], ["b.b/x"]]
    assert [r.judged.verdict for r in judge_urls(pages, rules).orderBy("url").collect()] == ["block", "allow"]

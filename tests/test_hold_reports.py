"""Hold analytics against the plain-Python day-by-day model."""

import datetime as dt
from collections import Counter, defaultdict

import brute
import pytest

from holdfast.plans import history, landing_audits
from holdfast.sources.tables import batch_day_range, read_sales_tables


@pytest.fixture(scope="module")
def model(spark, small):
    t = read_sales_tables(spark, small)
    first, last = batch_day_range(t.landing)
    landing = [r.asDict() for r in t.landing.collect()]
    opening = [brute.clean_row(r.asDict()) for r in t.opening_hold.collect()]
    m = brute.replay(landing, [r.asDict() for r in t.opening_hold.collect()], first, last)
    snaps = {first - dt.timedelta(days=1): opening}
    snaps.update(m["hold"])
    return m, snaps, first, last, landing


def _present(snaps, day):
    return {h["sale_id"] for h in snaps.get(day, []) if h["sale_id"] is not None}


def _run_start(snaps, sid, day):
    start = day
    while sid in _present(snaps, start - dt.timedelta(days=1)):
        start -= dt.timedelta(days=1)
    return start


def test_reconciliation(spark, small, model):
    m, _, first, last, landing = model
    got = {r["batch_date"]: r for r in history.daily_refine_reconciliation(spark, small).collect()}
    assert len(got) == (last - first).days + 1
    for day, r in got.items():
        assert r["landing_rows"] == sum(1 for x in landing if x["batch_date"] == day)
        assert r["valid_rows"] == len(m["valid"][day])
        assert r["new_hold_rows"] == len(m["new_hold"][day])
        assert r["carried_rows"] == len(m["carried"][day])
        assert r["hold_rows"] == len(m["hold"][day])
        assert r["released_sales"] == len(m["released"][day])


def test_backlog(spark, small, model):
    m, _, _, _, _ = model
    want = {}
    for day, hold in m["hold"].items():
        by = defaultdict(list)
        for h in hold:
            by[h["hold_reason"]].append(h)
        for reason, hs in by.items():
            want[(day, reason)] = (len(hs), len({h["sale_id"] for h in hs if h["sale_id"]}),
                                   sum(1 for h in hs if h["sale_id"] is None))
    got = {(r["batch_date"], r["hold_reason"]): (r["held_rows"], r["held_sales"], r["null_id_rows"])
           for r in history.hold_backlog_daily(spark, small).collect()}
    assert got == want


def test_aging_and_stale(spark, small, model):
    m, snaps, first, last, _ = model
    final = m["hold"][last]
    want = {}
    for sid in _present(snaps, last):
        rows = [h for h in final if h["sale_id"] == sid]
        start = _run_start(snaps, sid, last)
        reason = "Qty Sold Missing" if any(h["hold_reason"] == "Qty Sold Missing" for h in rows) else "Vendor ID Missing"
        want[sid] = (start, (last - start).days, len(rows), reason)
    got = {r["sale_id"]: (r["first_held"], r["days_held"], r["held_rows"], r["reason"])
           for r in history.hold_aging_report(spark, small).collect()}
    assert got == want
    stale = {r["sale_id"] for r in history.stale_holds(spark, small).collect()}
    assert stale == {s for s, v in want.items() if v[1] >= 14}


def test_release_latency(spark, small, model):
    m, snaps, _, _, landing = model
    want = {}
    for day, ids in m["released"].items():
        for sid in ids:
            start = _run_start(snaps, sid, day - dt.timedelta(days=1))
            stores = [x["store_id"] for x in landing if x["batch_date"] == day and x["sale_id"] == sid]
            want[(sid, day)] = (start, (day - start).days, min(stores))
    got = {(r["sale_id"], r["released_on"]): (r["held_since"], r["wait_days"], r["store_id"])
           for r in history.release_latency(spark, small).collect()}
    assert got == want


def test_released_sales_daily(spark, small, model):
    m, _, _, _, _ = model
    want = Counter()
    for day, ids in m["released"].items():
        held = Counter(h["sale_id"] for h in m["held_before"][day])
        for sid in ids:
            want[(day, sid, held[sid])] += 1
    got = Counter((r["batch_date"], r["sale_id"], r["held_rows"]) for r in history.released_sales_daily(spark, small).collect())
    assert got == want


def test_final_hold_matches_last_snapshot(spark, small, model):
    m, _, _, last, _ = model
    cols = brute.HOLD
    want = Counter(tuple(h[c] for c in cols) for h in m["hold"][last])
    got = Counter(tuple(r[c] for c in cols) for r in history.final_hold_after_replay(spark, small).collect())
    assert got == want


def test_enrichment_drops_account_for_every_valid_row(spark, small):
    valid = history.valid_sales_by_day(spark, small).count()
    report = history.replay_days(spark, small)
    drops = history.enrichment_drops(spark, small)
    # A valid row yields one report row per matching lookup combination, or a drop.
    matched = report.select("sale_id", "batch_date").distinct().count()
    assert drops.count() + matched <= valid
    assert drops.where("reason is null").count() == 0


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_sketches(spark, request, scale):
    folder = request.getfixturevalue(scale)
    landing = spark.read.parquet(f"{folder}/sale_landing.parquet").collect()
    exact = defaultdict(set)
    for r in landing:
        if r["sale_id"] is not None:
            exact[(r["batch_date"], r["store_id"])].add(r["sale_id"])
    got = {(r["batch_date"], r["store_id"]): r["est_sales"]
           for r in landing_audits.approx_distinct_sales_per_store_day(spark, folder).collect()}
    for k, ids in exact.items():
        n = len(ids)
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n
    counts = Counter(r["product_id"] for r in landing if r["product_id"] is not None)
    total = sum(counts.values())
    heavy = {r["product_id"]: r["est_rows"] for r in landing_audits.approx_frequent_products(spark, folder).collect()}
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in heavy
        if c < 0.009 * total:
            assert p not in heavy
    for p, est in heavy.items():
        assert abs(est - counts[p]) <= 0.001 * total

"""Replay of whole test tables against the plain-Python day-by-day model."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import brute
import pytest
from rows import D1, D2, held, hold_df, landing_df, sale

from holdfast.operators.refine import KEEP_ALL, LATEST
from holdfast.plans import history
from holdfast.plans.pipeline import full_replay
from holdfast.plans.replay import replay
from holdfast.schemas import HOLD_COLUMNS, LANDING_COLUMNS, QTY_MISSING, REPORT_COLUMNS
from holdfast.session import checkpoint_root, materialize_for_now
from holdfast.sources.manifest import names_in
from holdfast.sources.tables import batch_day_range, read_sales_tables


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _model(spark, folder, policy):
    t = read_sales_tables(spark, folder)
    first, last = batch_day_range(t.landing)
    return brute.replay(_rows(t.landing), _rows(t.opening_hold), first, last, policy), t


@pytest.mark.parametrize("policy", [KEEP_ALL, LATEST])
def test_replay_equals_day_by_day(spark, odd, policy):
    model, _ = _model(spark, odd, policy)
    result, _, _ = full_replay(spark, odd, policy)
    want_valid = Counter(
        tuple(v[c] for c in LANDING_COLUMNS) + (d, v["store_id"]) for d, vs in model["valid"].items() for v in vs
    )
    got_valid = Counter(
        tuple(r[c] for c in LANDING_COLUMNS) + (r["batch_date"], r["store_id"]) for r in result.valid.collect()
    )
    assert got_valid == want_valid
    want_hold = Counter(tuple(h[c] for c in HOLD_COLUMNS) + (d,) for d, hs in model["hold"].items() for h in hs)
    got_hold = Counter(tuple(r[c] for c in HOLD_COLUMNS) + (r["batch_date"],) for r in result.snapshots().collect())
    assert got_hold == want_hold
    want_rel = Counter((d, s) for d, ids in model["released"].items() for s in ids)
    got_rel = Counter((r["batch_date"], r["sale_id"]) for r in result.releases.collect())
    assert got_rel == want_rel


def _usd(amount, rate):
    if amount is None or rate is None or rate == 0:
        return None
    q = amount / float(rate)
    return float(Decimal(repr(q)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_report_rows_equal_model(spark, small):
    model, t = _model(spark, small, KEEP_ALL)
    products = [brute.clean_row(r) for r in _rows(t.products)]
    vendors = [brute.clean_row(r) for r in _rows(t.vendors)]
    rates = [brute.clean_row(r) for r in _rows(t.rates)]
    want = Counter()
    for day, valid in model["valid"].items():
        for v in valid:
            for p in products:
                if v["product_id"] is None or p["product_id"] != v["product_id"]:
                    continue
                amount = None if p["product_price"] is None else float(p["product_price"] * v["quantity_sold"])
                for vend in vendors:
                    if vend["vendor_id"] != v["vendor_id"]:
                        continue
                    for r in rates:
                        if v["sale_currency"] is None or r["currency_code"] != v["sale_currency"]:
                            continue
                        want[(v["sale_id"], v["product_id"], p["product_name"], v["quantity_sold"],
                              v["vendor_id"], v["sale_date"], amount, v["sale_currency"],
                              vend["vendor_name"], _usd(amount, r["exchange_rate"]), day)] += 1
    got = Counter(tuple(r[c] for c in REPORT_COLUMNS + ["batch_date"]) for r in history.replay_days(spark, small).collect())
    assert got == want


def test_landing_is_joined_to_the_held_sales_once(spark, monkeypatch):
    plans = []

    def store(df, name, partition_by=None):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize_for_now(df, name, partition_by)

    monkeypatch.setattr("holdfast.plans.replay.materialize_for_now", store)
    landing = landing_df(spark, [sale("a", None, "V1", D1), sale("a", 2, "V1", D2), sale("b", 1, "V1", D1)])
    result = replay(landing, hold_df(spark, []), D1, D2)
    assert sorted((r.sale_id, r.batch_date) for r in result.valid.collect()) == [("a", D2), ("b", D1)]
    assert plans[0].count("Join") == 1


def test_sales_that_never_wait_are_not_stored_again(spark):
    rows = [sale(f"S{k}", 1, "V1", D1) for k in range(300)] + [sale("H", None, "V1", D1), sale("H", 2, "V1", D2), sale(None, 1, "V1", D2)]
    root = checkpoint_root(spark)
    before = set(names_in(spark, root))
    result = replay(landing_df(spark, rows), hold_df(spark, []), D1, D2)
    stored = [spark.read.parquet(f"{root}/{name}") for name in set(names_in(spark, root)) - before]
    assert sum(part.count() for part in stored) < 30
    assert result.valid.count() == 302


@pytest.mark.parametrize("whole_hold", [True, False])
def test_sales_that_share_a_bit(spark, monkeypatch, whole_hold):
    rows = [sale("A", 1, "V1", D1), sale("A", 1, "V1", D2), sale("B", None, "V1", D1), sale("B", 2, "V1", D2), sale("C", None, "V1", D2)]
    opening = hold_df(spark, [held("D", None, "V1", QTY_MISSING)])

    def found():
        result = replay(landing_df(spark, rows), opening, D1, D2, whole_hold=whole_hold)
        tables = (result.valid, result.history, result.releases)
        return [Counter(map(tuple, table.collect())) for table in tables]

    apart = found()
    assert sum(apart[0].values()) == 3
    monkeypatch.setattr("holdfast.plans.replay.BITS", 1)
    assert found() == apart

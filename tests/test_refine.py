"""Hold and release of one day, on small hand-built rows."""

import datetime as dt
from collections import Counter

import brute
from rows import D1, D2, D3, held, hold_df, landing_df, products_df, rates_df, sale, vendors_df

from holdfast.operators.refine import KEEP_ALL, LATEST, next_hold, refine_day
from holdfast.plans.daily import run_days
from holdfast.plans.replay import replay
from holdfast.schemas import HOLD_COLUMNS, QTY_MISSING, VENDOR_MISSING
from holdfast.session import work_folder
from holdfast.sources import zones as zone_names
from holdfast.sources.tables import Dimensions, clean_landing
from holdfast.sources.zones import ZoneStore


def zones(result):
    return Counter(
        (r["zone"], r["sale_id"], r["quantity_sold"], r["vendor_id"], r["hold_reason"], r["product_id"])
        for r in result.zones().collect()
    )


def test_reason_prefers_quantity(spark):
    landing = clean_landing(landing_df(spark, [sale("A", None, None, D1)]))
    out = zones(refine_day(landing, hold_df(spark, [])))
    assert out == Counter({("hold", "A", None, None, QTY_MISSING, "P1"): 1})


def test_next_hold_is_the_refined_hold_and_is_never_broadcast(spark):
    prev = hold_df(spark, [
        held("A", None, "V1", QTY_MISSING), held("A", 4, None, VENDOR_MISSING), held("B", 2, None, VENDOR_MISSING),
        held("C", 2, None, VENDOR_MISSING), held(None, 2, None, VENDOR_MISSING),
    ])
    quiet = [sale("A", None, None, D2), sale("C", None, "V3", D2, product="P2"), sale("E", 1, None, D2), sale(None, 1, None, D2)]
    for rows in (quiet[:1] + quiet[2:], quiet, [sale("B", 3, "V2", D2), sale("F", 3, "V2", D2)]):
        landing = clean_landing(landing_df(spark, rows))
        for policy in (KEEP_ALL, LATEST):
            got = next_hold(landing, prev, policy)
            assert Counter(got.collect()) == Counter(refine_day(landing, prev, policy).counted_hold().collect())
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_next_hold_deals_landing_and_hold_out_only_a_few_times(spark):
    landing = clean_landing(landing_df(spark, [sale("A", None, None, D2), sale("B", 3, "V2", D2)]))
    got = next_hold(landing, hold_df(spark, [held("A", None, "V1", QTY_MISSING)]))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 8


def test_backfill_and_new_values_win(spark):
    prev = hold_df(spark, [held("A", None, "V1", QTY_MISSING), held("B", 2, None, VENDOR_MISSING)])
    landing = clean_landing(
        landing_df(spark, [sale("A", 3, None, D2, product="P9"), sale("B", 8, "V2", D2)])
    )
    out = zones(refine_day(landing, prev))
    assert out == Counter({("valid", "A", 3, "V1", None, "P9"): 1, ("valid", "B", 8, "V2", None, "P1"): 1})


def test_incomplete_update_doubles_hold(spark):
    # (null, V) then (null, V): the merged row and the old row are both held.
    prev = hold_df(spark, [held("A", None, "V", QTY_MISSING)])
    landing = clean_landing(landing_df(spark, [sale("A", None, "V", D2)]))
    result = refine_day(landing, prev, KEEP_ALL)
    assert result.hold().count() == 2
    latest = refine_day(landing, prev, LATEST)
    assert latest.hold().count() == 1


def test_null_sale_id_hold_rule(spark):
    prev = hold_df(spark, [held(None, None, "V", QTY_MISSING), held("A", None, "V", QTY_MISSING)])
    releasing = clean_landing(landing_df(spark, [sale("A", 1, None, D2)]))
    quiet = clean_landing(landing_df(spark, [sale("B", 1, "V", D2)]))
    assert refine_day(releasing, prev).hold().where("sale_id is null").count() == 0
    assert refine_day(quiet, prev).hold().where("sale_id is null").count() == 1
    assert refine_day(releasing, prev, LATEST).hold().where("sale_id is null").count() == 1


def test_every_landing_row_yields_output(spark):
    landing = clean_landing(
        landing_df(spark, [sale("A", 1, "V", D1), sale("A", 1, "V", D1), sale(None, None, "V", D1)])
    )
    result = refine_day(landing, hold_df(spark, []))
    assert result.valid.count() == 2
    assert result.hold().count() == 1


def test_strings_are_trimmed_and_blank_is_null(spark):
    # Made-up codes with edge spaces and a blank vendor.
    landing = clean_landing(landing_df(spark, [sale("A", 2, "   ", D1, product=" P1 "), sale("B", 1, " V ", D1)]))
    out = zones(refine_day(landing, hold_df(spark, [])))
    assert ("hold", "A", 2, None, VENDOR_MISSING, "P1") in out
    assert ("valid", "B", 1, "V", None, "P1") in out


SCENARIO = [
    # day 1: no quantity / no vendor / neither / complete
    sale("Q", None, "V1", D1, line=1),
    sale("R", 4, None, D1, line=2),
    sale("S", None, None, D1, line=3),
    sale("T", 1, "V1", D1, line=4),
    sale("U", None, "V1", D1, line=5),
    # day 2: Q completed with a new product, S gets quantity only, U still incomplete
    sale("Q", 5, None, D2, product="P7", line=1),
    sale("S", 3, None, D2, line=2),
    sale("U", None, "V1", D2, line=3),
    sale("T", 2, "V1", D2, line=4),
    # day 3: S gets vendor, U completes, R is completed late
    sale("S", None, "V4", D3, line=1),
    sale("U", 6, "V1", D3, line=2),
    sale("R", None, "V2", D3, line=3),
    sale(None, None, "V9", D3, line=4),
]


def _brute_valid(rows, policy):
    model = brute.replay([dict(zip(brute.LANDING + ["batch_date", "store_id", "line_no"], r)) for r in rows],
                         [], D1, D3, policy)
    return Counter(
        tuple(v[c] for c in brute.LANDING) + (d,) for d, vs in model["valid"].items() for v in vs
    ), Counter(tuple(h[c] for c in HOLD_COLUMNS) + (d,) for d, hs in model["hold"].items() for h in hs)


def test_replay_matches_day_by_day_model(spark):
    for policy in (KEEP_ALL, LATEST):
        landing = clean_landing(landing_df(spark, SCENARIO))
        result = replay(landing, hold_df(spark, []), D1, D3, policy)
        got_valid = Counter(
            tuple(r[c] for c in brute.LANDING) + (r["batch_date"],) for r in result.valid.collect()
        )
        got_hold = Counter(tuple(r[c] for c in HOLD_COLUMNS) + (r["batch_date"],) for r in result.snapshots().collect())
        want_valid, want_hold = _brute_valid(SCENARIO, policy)
        assert got_valid == want_valid, policy
        assert got_hold == want_hold, policy


def test_day_without_landing_carries_hold(spark):
    rows = [sale("A", 3, None, D1), sale("A", None, "V", D3)]
    result = replay(clean_landing(landing_df(spark, rows)), hold_df(spark, []), D1, D3)
    snaps = Counter((r["sale_id"], r["batch_date"]) for r in result.snapshots().collect())
    assert snaps == Counter({("A", D1): 1, ("A", D2): 1})
    assert result.valid.count() == 1


def _returns(days):
    """One sale that comes back without a quantity on every day, twice on some."""
    return [sale("A", None, None if k % 4 == 3 else "V", D1 + dt.timedelta(days=k), line=n) for k in range(days) for n in range(1 + (k % 7 == 2))]


def test_sale_incomplete_on_60_days_is_counted(spark):
    days = 60
    last = D1 + dt.timedelta(days=days)
    rows = _returns(days) + [sale("A", 3, "V", last)]
    result = replay(landing_df(spark, rows), hold_df(spark, []), D1, last)
    assert result.history.count() <= 2 * len(rows)
    held = 0
    for k in range(days):
        held += sum(r[7] == D1 + dt.timedelta(days=k) for r in rows) * max(held, 1)
    held_most = min(held, 1 << 62)
    assert [r.copies for r in result.counted_valid.groupBy("sale_id").sum("copies").toDF("sale_id", "copies").collect()] == [held_most]
    assert result.final_hold().count() == 0


def test_counted_days_equal_model(spark):
    """Day by day and all at once, stored zones hold counts, and readers get every row."""
    days = 7
    last = D1 + dt.timedelta(days=days - 1)
    rows = _returns(days)
    model = brute.replay([r.asDict() for r in landing_df(spark, rows).collect()], [], D1, last, KEEP_ALL)
    want = Counter(tuple(h[c] for c in HOLD_COLUMNS) + (d,) for d, hs in model["hold"].items() for h in hs)
    store = ZoneStore(spark, work_folder(spark, "counted"))
    dims = Dimensions(products_df(spark, []), vendors_df(spark, []), rates_df(spark, []))
    run_days(store, landing_df(spark, rows), None, dims, D1, last, empty_opening=True)
    result = replay(landing_df(spark, rows), hold_df(spark, []), D1, last)
    for snapshots in (store.read_zone(zone_names.HOLD), result.snapshots()):
        assert Counter(tuple(r) for r in snapshots.select(*HOLD_COLUMNS, "batch_date").collect()) == want
    stored = store.read_day(zone_names.HOLD, last, copies=True)
    assert stored.count() <= 2 * len(rows) < sum(r.copies for r in stored.collect())

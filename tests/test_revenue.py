"""Revenue reports against plain-Python aggregates of the collected report rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import broadcast
from rows import D1, D2, D3, TS, landing_df, products_df, rates_df, sale, vendors_df
from holdfast.plans import forecast, history, revenue
from holdfast.plans.pipeline import report_rows
from holdfast.plans.revenue import sales_report
from holdfast.sources.tables import Dimensions


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.fixture(scope="module")
def report(spark, small):
    rows, first, last = sales_report(spark, small, with_address=True)
    return [r.asDict() for r in rows.collect()], first, last


def _sum(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) if vals else None


def test_revenue_by_store_day(spark, small, report):
    rows, _, _ = report
    groups = defaultdict(list)
    for r in rows:
        groups[(r["batch_date"], r["store_id"])].append(r)
    got = {(r["batch_date"], r["store_id"]): r for r in revenue.revenue_by_store_day(spark, small).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        g = got[k]
        assert g["report_rows"] == len(rs)
        assert g["sales"] == len({r["sale_id"] for r in rs if r["sale_id"] is not None})
        assert g["units"] == _sum([r["quantity_sold"] for r in rs])
        assert close(g["usd"], _sum([r["amount_usd"] for r in rs]))


def test_top_products_by_revenue(spark, small, report):
    rows, _, _ = report
    per = defaultdict(lambda: [0.0, 0])
    for r in rows:
        if r["product_id"] is None:
            continue
        key = (r["batch_date"].replace(day=1), r["product_id"])
        per[key][0] += r["amount_usd"] or 0.0
        per[key][1] += r["quantity_sold"]
    months = defaultdict(list)
    for (m, p), (usd, units) in per.items():
        months[m].append((-usd, p, units))
    got = {(r["month"], r["rank"]): r for r in revenue.top_products_by_revenue(spark, small).collect()}
    for m, items in months.items():
        for rank, (neg, p, units) in enumerate(sorted(items)[:10], start=1):
            g = got[(m, rank)]
            assert g["product_id"] == p and close(g["usd"], -neg) and g["units"] == units


def test_rollup_levels_add_up(spark, small, report):
    rows, _, _ = report
    out = revenue.revenue_rollup_by_geography(spark, small).collect()
    totals = defaultdict(int)
    for r in out:
        totals[r["level"]] += r["report_rows"]
    assert totals[0] == len(rows) == totals[1] == totals[2] == totals[3]
    cities = {(r["vendor_add_country"], r["vendor_add_state"], r["vendor_add_city"]) for r in rows}
    assert {(r["country"], r["state"], r["city"]) for r in out if r["level"] == 3} == cities


def test_moving_average_fills_days(spark, small, report):
    rows, first, last = report
    days = (last - first).days + 1
    daily = defaultdict(float)
    stores = {r["store_id"] for r in rows}
    for r in rows:
        daily[(r["store_id"], r["batch_date"])] += r["amount_usd"] or 0.0
    got = {(r["store_id"], r["batch_date"]): r for r in revenue.store_revenue_moving_average(spark, small).collect()}
    assert len(got) == len(stores) * days
    for s in stores:
        for i in range(days):
            d = first + dt.timedelta(days=i)
            window = [daily[(s, first + dt.timedelta(days=j))] for j in range(max(0, i - 6), i + 1)]
            assert close(got[(s, d)]["avg_7d"], sum(window) / len(window))


def test_vendor_mix_and_change(spark, small, report):
    rows, _, _ = report
    units = defaultdict(lambda: defaultdict(int))
    for r in rows:
        if r["product_id"] is not None:
            units[r["vendor_id"]][r["product_id"]] += r["quantity_sold"]
    got = {r["vendor_id"]: r for r in revenue.vendor_product_mix(spark, small).collect()}
    for v, per in units.items():
        best = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert (got[v]["top_product"], got[v]["top_units"]) == best
    change = revenue.vendor_day_over_day_change(spark, small).collect()
    by_vendor = defaultdict(list)
    for r in change:
        by_vendor[r["vendor_id"]].append(r)
    for rs in by_vendor.values():
        rs.sort(key=lambda r: r["batch_date"])
        assert rs[0]["prev_usd"] is None
        for a, b in zip(rs, rs[1:]):
            assert close(b["prev_usd"], a["day_usd"]) and close(b["change"], b["day_usd"] - a["day_usd"])


def test_double_counted_and_latest_row(spark, small, report):
    rows, _, _ = report
    per = defaultdict(list)
    for r in rows:
        if r["sale_id"] is not None:
            per[r["sale_id"]].append(r)
    got = {r["sale_id"]: r for r in history.double_counted_sales(spark, small).collect()}
    want = {s for s, rs in per.items() if len(rs) > 1}
    assert set(got) == want
    for s in want:
        rs = per[s]
        total = _sum([r["amount_usd"] for r in rs])
        latest = max(r["batch_date"] for r in rs)
        top = max((r["amount_usd"] or 0.0) for r in rs if r["batch_date"] == latest)
        assert close(got[s]["total_usd"], total)
        assert close(got[s]["extra_usd"], None if total is None else total - top)
    latest_rows = {r["sale_id"]: r for r in history.report_per_sale(spark, small).collect()}
    assert set(latest_rows) == set(per)
    for s, r in latest_rows.items():
        assert r["batch_date"] == max(x["batch_date"] for x in per[s])


def test_quantiles_within_rank_tolerance(spark, small, report):
    rows, _, _ = report
    by_cur = defaultdict(list)
    for r in rows:
        if r["amount_usd"] is not None:
            by_cur[r["sale_currency"]].append(r["amount_usd"])
    got = {r["sale_currency"]: r for r in revenue.approx_amount_quantiles_by_currency(spark, small).collect()}
    assert set(got) == set(by_cur)
    for cur, vals in by_cur.items():
        vals.sort()
        n = len(vals)
        assert got[cur]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[cur][col]]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_sample_is_reproducible_and_near_one_percent(spark, small, report):
    rows, _, _ = report
    a = revenue.sample_report_for_audit(spark, small, seed=7).collect()
    b = revenue.sample_report_for_audit(spark, small, seed=7).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    per_store = defaultdict(int)
    for r in rows:
        per_store[r["store_id"]] += 1
    kept = defaultdict(int)
    for r in a:
        kept[r["store_id"]] += 1
    for s, n in per_store.items():
        assert abs(kept[s] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_forecast_within_flat_mean_error_on_held_out_week(spark, small, report):
    rows, first, last = report
    import pyspark.sql.functions as F

    r, f0, l0 = sales_report(spark, small)
    daily = forecast.daily_store_revenue(r, f0, l0)
    cut = l0 - dt.timedelta(days=7)
    train = daily.where(F.col("batch_date") <= F.lit(cut))
    pred = {(x["store_id"], x["batch_date"]): x["forecast_usd"] for x in forecast.forecast_daily(train, cut).collect()}
    actual = {(x["store_id"], x["batch_date"]): x["day_usd"]
              for x in daily.where(F.col("batch_date") > F.lit(cut)).collect()}
    means = {x["store_id"]: x["m"] for x in train.groupBy("store_id").agg(F.avg("day_usd").alias("m")).collect()}
    assert set(pred) == set(actual)
    err_model = sum(abs(pred[k] - actual[k]) for k in actual)
    err_flat = sum(abs(means[k[0]] - actual[k]) for k in actual)
    assert err_model <= 1.1 * err_flat


def _relisted(spark):
    """Sales on several days and lookups that list some codes twice or not at all."""
    landing = landing_df(spark, [
        sale("a", 2, "V1", D1), sale("a", 3, "V1", D2), sale("a", -3, "V2", D2), sale("a", 9, "V1", D3, product="P9"),
        sale("b", 1, "V1", D1, amount=5.0), sale("b", 1, "V1", D1, amount=7.0), sale("b", 1, "V1", D2, currency="XXX"),
        sale("c", -4, "V1", D1, product="P2", currency="EUR"), sale("c", 1, None, D2), sale(None, 1, "V1", D1),
    ]).where("vendor_id is not null")
    dims = Dimensions(
        products=broadcast(products_df(spark, [("P1", "Pen", 2, "USD", TS), ("P2", "Cup", 3, "USD", TS), ("P2", "Cup", 5, "USD", TS)])),
        vendors=broadcast(vendors_df(spark, [(v, n, *[None] * 5, TS) for v, n in (("V1", "One"), ("V1", "Uno"), ("V2", "Two"))])),
        rates=broadcast(rates_df(spark, [("Dollar", "USD", 1.0, TS), ("Dollar", "USD", 1.0, TS), ("Euro", "EUR", 0.5, TS)])),
    )
    return landing, dims


def _wide_rows_shuffled(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "Exchange hashpartitioning" in line and "product_name" in line]


def test_counted_report_gives_the_same_sample(spark):
    landing, dims = _relisted(spark)
    rows = report_rows(landing, dims, "batch_date", "store_id")
    got = revenue.sample_rows(revenue.counted_report(landing, dims), 0.5, 3)
    want = revenue.sample_rows(rows, 0.5, 3)
    assert Counter(map(tuple, got.select(want.columns).collect())) == Counter(map(tuple, want.collect()))
    assert _wide_rows_shuffled(want) and not _wide_rows_shuffled(got)

"""Streaming jobs against their batch counterparts and plain-Python models."""

import datetime as dt
from collections import Counter

import brute

from holdfast.plans import history
from holdfast.plans.landing_audits import LANDING_ALL
from holdfast.sources.tables import batch_day_range, read_sales_tables
from holdfast.streaming import dedup, hold_alerts, sale_day_windows


def _ms(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_hold_alerts_match_model(spark, small):
    t = read_sales_tables(spark, small)
    first, last = batch_day_range(t.landing)
    model = brute.replay([r.asDict() for r in t.landing.collect()], [r.asDict() for r in t.opening_hold.collect()],
                         first, last)
    snaps = {first - dt.timedelta(days=1): [brute.clean_row(r.asDict()) for r in t.opening_hold.collect()]}
    snaps.update(model["hold"])

    def ids(day):
        return Counter(h["sale_id"] for h in snaps.get(day, []) if h["sale_id"] is not None)

    want = Counter()
    for day in model["hold"]:
        now = ids(day)
        for sid, n in now.items():
            d1, d2, d3 = (day - dt.timedelta(days=k) for k in (1, 2, 3))
            if sid in ids(d1) and sid in ids(d2) and sid not in ids(d3):
                want[(sid, day, n)] += 1
    got = _ms(hold_alerts.stream_hold_alerts(spark, small), ["sale_id", "alert_date", "held_rows"])
    assert got == want


def test_dedup_keeps_each_distinct_row_once(spark, small):
    landing = spark.read.parquet(f"{small}/sale_landing.parquet")
    want = Counter(tuple(r) for r in landing.select(*LANDING_ALL).distinct().collect())
    got = _ms(dedup.stream_landing_dedup(spark, small), LANDING_ALL)
    assert got == want


def test_day_windows_match_python(spark, small):
    rows = spark.read.parquet(f"{small}/sale_landing.parquet").collect()
    want = {}
    for r in rows:
        if r["sale_date"] is None:
            continue
        day = r["sale_date"].astimezone(dt.timezone.utc).date() if r["sale_date"].tzinfo else r["sale_date"].date()
        if (r["batch_date"] - day).days > 3:
            continue
        key = (day, r["store_id"])
        n, units, inc = want.get(key, (0, None, 0))
        q = r["quantity_sold"]
        want[key] = (n + 1, units if q is None else (units or 0) + q,
                     inc + (1 if q is None or r["vendor_id"] is None else 0))
    got = {(r["sale_day"], r["store_id"]): (r["rows"], r["units"], r["incomplete"])
           for r in sale_day_windows.stream_sales_day_windows(spark, small).collect()}
    assert got == want

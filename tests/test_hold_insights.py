"""Value and probable vendors of sales on hold, and holds of sales that never complete."""

import datetime as dt
from collections import Counter, defaultdict

import brute
import pytest
from rows import D1, D2, D3, hold_df, landing_df, products_df, rates_df, sale, vendors_df

from holdfast.operators.refine import KEEP_ALL, LATEST
from holdfast.plans import hold_insights
from holdfast.plans.pipeline import full_replay
from holdfast.plans.replay import replay
from holdfast.schemas import LANDING_COLUMNS
from holdfast.sources.tables import Dimensions, read_sales_tables


def _dims(spark):
    return Dimensions(
        products_df(spark, [("P1", "Cup", 10, "USD", None), ("P1", "Cup", 12, "USD", None), ("P2", "Pan", None, "USD", None)]),
        vendors_df(spark, []),
        rates_df(spark, [("Dollar", "USD", 1.0, None), ("Test crown", "TCR", 4.0, None), ("None", "NIL", 0.0, None)]),
    )


def test_value_on_hold_by_hand(spark):
    rows = [
        sale("A", 2, None, D1),  # worth 24 by the dearer listing, released on day 3
        sale("B", None, "V1", D1),  # no quantity, no value
        sale("C", 3, None, D2, currency="TCR"),
        sale("C", 3, None, D2, currency="TCR"),  # a repeated row changes nothing
        sale("D", 1, None, D2, product="P2"),  # no price
        sale("E", 1, None, D2, currency="NIL"),  # no rate
        sale(None, 9, None, D1),
        sale("A", None, "V1", D3),
    ]
    result = replay(landing_df(spark, rows), hold_df(spark, []), D1, D3 + dt.timedelta(days=1))
    got = [tuple(r) for r in hold_insights.value_on_hold(result, _dims(spark)).orderBy("batch_date").collect()]
    assert got == [
        (D1, 2, 1, 24.0),
        (D2, 5, 2, 33.0),
        (D3, 4, 1, 9.0),
        (D3 + dt.timedelta(days=1), 4, 1, 9.0),
    ]


def test_value_on_hold_equals_model(spark, odd):
    tables = read_sales_tables(spark, odd)
    result, dims, _ = full_replay(spark, odd)
    rows = [r.asDict() for r in tables.landing.collect()]
    model = brute.replay(rows, [r.asDict() for r in tables.opening_hold.collect()], result.first_day, result.last_day)
    prices, rates = defaultdict(list), defaultdict(list)
    for r in dims.products.collect():
        prices[r["product_id"]].append(r["product_price"])
    for r in dims.rates.collect():
        rates[r["currency_code"]].append(r["exchange_rate"])
    got = {r["batch_date"]: r for r in hold_insights.revenue_on_hold_daily(spark, odd).collect()}
    assert set(got) == set(model["hold"])
    for day, held in model["hold"].items():
        best = {}
        for h in held:
            if h["sale_id"] is None:
                continue
            values = [best.get(h["sale_id"])] + [
                price * h["quantity_sold"] / rate
                for price in prices.get(h["product_id"], []) if price is not None and h["quantity_sold"] is not None
                for rate in rates.get(h["sale_currency"], []) if rate
            ]
            best[h["sale_id"]] = max((v for v in values if v is not None), default=None)
        known = [v for v in best.values() if v is not None]
        assert (got[day]["held_sales"], got[day]["valued_sales"]) == (len(best), len(known))
        assert got[day]["usd"] == pytest.approx(sum(known), abs=0.006 * (len(known) + 1))


def test_suggested_vendors(spark):
    held = hold_df(spark, [
        ("A", "P1", 1, None, None, None, "USD", "r"), ("A", "P1", 1, None, None, None, "USD", "r"),
        ("B", "P9", 1, None, None, None, "USD", "r"), ("C", None, 1, None, None, None, "USD", "r"),
        ("D", "P1", None, "V1", None, None, "USD", "r"), ("D", "P1", None, None, None, None, "USD", "r"),
        ("E", "P2", 1, None, None, None, "USD", "r"), (None, "P1", 1, None, None, None, "USD", "r"),
    ])
    valid = landing_df(spark, [
        sale("1", 1, "V1", D1), sale("1", 1, "V1", D2), sale("2", 1, "V1", D1), sale("2", 1, "V2", D1),
        sale("3", 1, "V3", D1, product="P2"), sale("4", 1, "V4", D1, product="P2"), sale(None, 1, "V5", D1),
    ])
    got = Counter(tuple(r) for r in hold_insights.suggest_vendors(held, valid).collect())
    assert got == Counter([
        ("A", "P1", "V1", 2, 2), ("B", "P9", None, 0, 0), ("C", None, None, 0, 0),
        ("E", "P2", "V3", 1, 2), ("E", "P2", "V4", 1, 2),
    ])


@pytest.mark.parametrize("policy", [KEEP_ALL, LATEST])
def test_header_lines_of_many_days_do_not_multiply(spark, policy):
    days = [D1 + dt.timedelta(days=k) for k in range(40)]
    header = [sale("Sale_ID", None, "Vendor_ID", day, line=k) for day in days for k in range(5)]
    others = [sale("A", None, "V1", D1), sale("B", 2, None, D1), sale("A", 4, None, D3), sale("B", None, None, D2), sale("B", None, "V2", D3)]
    result = replay(landing_df(spark, header + others), hold_df(spark, []), D1, days[-1], policy, whole_hold=False)
    assert result.history.where("sale_id = 'Sale_ID'").count() == len(header)
    columns = [*LANDING_COLUMNS, "batch_date"]
    model = brute.replay([r.asDict() for r in landing_df(spark, others).collect()], [], D1, days[-1], policy)
    want = Counter(tuple(v[c] for c in columns) for vs in model["valid"].values() for v in vs)
    assert Counter(tuple(r) for r in result.valid.select(columns).collect()) == want

"""Pricing and US dollar conversion on hand-built rows."""

import datetime as dt

from rows import D1, TS, landing_df, products_df, rates_df, sale, vendors_df

from holdfast.plans.pipeline import report_rows, usd_extract
from holdfast.sources.tables import Dimensions, clean_landing

UPD = dt.datetime(2024, 1, 1)


def dims(spark, products=None, vendors=None, rates=None):
    products = products or [("P1", "Towel", 10, "USD", UPD), ("P2", "Mat", 215000, "INR", UPD)]
    vendors = vendors or [("V1", "Acme", "1 Road", "Town", "State", "Land", "00123", UPD)]
    rates = rates or [("US Dollar", "USD", 1.0, UPD), ("Rupee", "INR", 80.0, UPD), ("Odd", "ODD", 1.6, UPD),
                      ("Zero", "ZER", 0.0, UPD), ("Null", "NUL", None, UPD)]
    return Dimensions(products_df(spark, products), vendors_df(spark, vendors), rates_df(spark, rates))


def report(spark, rows, d=None):
    valid = clean_landing(landing_df(spark, rows))
    return {r["sale_id"]: r for r in report_rows(valid, d or dims(spark), "batch_date").collect()}


def test_price_times_quantity_in_sale_currency(spark):
    # The price is taken to be in the sale's currency: 10 x 1, sold in INR at 80 per dollar.
    out = report(spark, [sale("A", 1, "V1", D1, currency="INR", amount=999.0)])
    assert out["A"]["sale_amount"] == 10.0
    assert out["A"]["amount_usd"] == 0.13
    assert out["A"]["product_name"] == "Towel"


def test_large_amount_does_not_overflow(spark):
    out = report(spark, [sale("A", 10000, "V1", D1, product="P2", currency="USD")])
    assert out["A"]["sale_amount"] == 2150000000.0


def test_float_rate_is_widened_not_reparsed(spark):
    # 1 / 1.600000023841858 rounds to 0.62; with a double rate of 1.6 it would be 0.63.
    out = report(spark, [sale("A", 1, "V1", D1, product="P3", currency="ODD")],
                 dims(spark, products=[("P3", "Pen", 1, "USD", UPD)]))
    assert out["A"]["amount_usd"] == 0.62


def test_zero_or_null_rate_keeps_row(spark):
    out = report(spark, [sale("A", 1, "V1", D1, currency="ZER"), sale("B", 1, "V1", D1, currency="NUL")])
    assert out["A"]["amount_usd"] is None and out["B"]["amount_usd"] is None


def test_unknown_codes_drop_and_duplicates_multiply(spark):
    d = dims(spark, products=[("P1", "Towel", 10, "USD", UPD), ("P1", "Towel v2", 12, "USD", UPD)])
    rows = [sale("A", 1, "V1", D1), sale("B", 1, "V9", D1), sale("C", 1, "V1", D1, product="P8"),
            sale("E", 1, "V1", D1, currency="inr")]
    valid = clean_landing(landing_df(spark, rows))
    out = report_rows(valid, d, "batch_date").collect()
    assert sorted(r["sale_amount"] for r in out) == [10.0, 12.0]
    assert {r["sale_id"] for r in out} == {"A"}


def test_usd_extract_layout(spark):
    valid = clean_landing(landing_df(spark, [sale("A", 2, "V1", D1)]))
    row = usd_extract(valid, dims(spark)).first()
    assert row["currency_code"] == "USD" and row["amount_usd"] == 20.0
    assert row["sale_date"] == TS

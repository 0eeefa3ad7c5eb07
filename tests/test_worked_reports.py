"""Reports over two made-up business days, against values worked out by hand.

The sales that reach the report, with US dollars (a yen is half a dollar here):

=====  ====  =======  ========  ======  =====  =======  ============
day    sale  product  quantity  vendor  store  dollars  sold
=====  ====  =======  ========  ======  =====  =======  ============
Feb29  A     P1       2         V1      S1     20       Thursday 10h
Feb29  B     P2       4         V2      S2     6        Thursday 10h
Feb29  E     P1       1         V2      S1     no rate  unknown
Mar 1  A     P1       3         V1      S1     30       Friday 23h
Mar 1  C     P1       1         V1      S2     10       Friday 23h
Mar 1  D     P2       10        V3      S3     30       Friday 23h
=====  ====  =======  ========  ======  =====  =======  ============

Sale C waits on hold for its quantity on the first day.
"""

import datetime as dt

import pytest
from rows import hold_df, landing_df, products_df, rates_df, sale, vendors_df

from holdfast.plans import history, revenue

FEB, MAR = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
DAY1, DAY2 = dt.date(2024, 2, 29), MAR
THURSDAY, FRIDAY = dt.datetime(2024, 2, 29, 10, 5), dt.datetime(2024, 3, 1, 23, 30)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = {
        "sale_landing": landing_df(spark, [
            sale("A", 2, "V1", DAY1, ts=THURSDAY),
            sale("B", 4, "V2", DAY1, "P2", "JPY", store="S2", ts=THURSDAY),
            sale("C", None, "V1", DAY1, ts=THURSDAY),
            sale("E", 1, "V2", DAY1, currency="XEU", ts=None),
            sale("A", 3, "V1", DAY2, ts=FRIDAY),
            sale("C", 1, None, DAY2, store="S2", ts=FRIDAY),
            sale("D", 10, "V3", DAY2, "P2", store="S3", ts=FRIDAY),
        ]),
        "hold_opening": hold_df(spark, []),
        "product_list": products_df(spark, [("P1", "Towel", 10, "USD", THURSDAY), ("P2", "Soap", 3, "USD", THURSDAY)]),
        "vendor_list": vendors_df(spark, [
            ("V1", "Acme", "Dam 1", "Delft", "ZH", "NL", "01", THURSDAY),
            ("V2", "Bolt", "Kade 2", "Breda", "NB", "NL", "02", THURSDAY),
            ("V3", None, None, None, None, None, None, THURSDAY),
        ]),
        "usd_rates": rates_df(spark, [("dollar", "USD", 1.0, THURSDAY), ("yen", "JPY", 2.0, THURSDAY), ("old", "XEU", 0.0, THURSDAY)]),
    }
    for name, table in rows.items():
        table.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


WORKED = {
    revenue.revenue_by_vendor_day: {
        (DAY1, "V1", "Acme", 1, 2, 20.0), (DAY1, "V2", "Bolt", 2, 5, 6.0),
        (DAY2, "V1", "Acme", 2, 4, 40.0), (DAY2, "V3", None, 1, 10, 30.0),
    },
    revenue.revenue_by_product_month: {
        (FEB, "P1", 1, 2, 20.0), (FEB, "P2", 1, 4, 6.0), (None, "P1", 1, 1, None),
        (MAR, "P1", 2, 4, 40.0), (MAR, "P2", 1, 10, 30.0),
    },
    revenue.revenue_by_currency_day: {
        (DAY1, "USD", 1, 20.0, 20.0, 0), (DAY1, "JPY", 1, 12.0, 6.0, 0), (DAY1, "XEU", 1, 10.0, None, 1),
        (DAY2, "USD", 3, 70.0, 70.0, 0),
    },
    revenue.top_vendors_per_country: {("NL", 1, "V1", 60.0, 3), ("NL", 2, "V2", 6.0, 2)},
    revenue.vendor_running_revenue: {
        ("V1", DAY1, 20.0, 20.0), ("V1", DAY2, 40.0, 60.0), ("V2", DAY1, 6.0, 6.0), ("V3", DAY2, 30.0, 30.0),
    },
    revenue.sales_by_weekday_hour: {(4, 10, 2, 6, 26.0), (5, 23, 3, 14, 70.0)},
    revenue.monthly_revenue_summary: {(FEB, 3, 3, 7, 26.0, 2, 2, 2), (MAR, 3, 3, 14, 70.0, 2, 2, 3)},
    revenue.store_sales_rank_monthly: {
        (FEB, "S1", 20.0, 1), (FEB, "S2", 6.0, 2), (MAR, "S1", 30.0, 1), (MAR, "S3", 30.0, 1), (MAR, "S2", 10.0, 2),
    },
}


@pytest.mark.parametrize("report", WORKED, ids=lambda report: report.__name__)
def test_worked_values(spark, tables, report):
    got = [tuple(row) for row in report(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == WORKED[report]


def test_sales_fact_keeps_the_last_day_of_each_sale(spark, tables, tmp_path):
    root = str(tmp_path / "fact")
    want = {("A", 3, DAY2), ("B", 4, DAY1), ("C", 1, DAY2), ("D", 10, DAY2), ("E", 1, DAY1)}
    columns = ["sale_id", "quantity_sold", "batch_date"]
    assert {tuple(r) for r in history.upsert_sales_fact(spark, tables, root).select(columns).collect()} == want


def test_vendor_details_of_report_rows(spark, tables):
    got = history.report_with_vendor_details(spark, tables).select("sale_id", "batch_date", "vendor_add_city").collect()
    assert sorted(map(tuple, got)) == [
        ("A", DAY1, "Delft"), ("A", DAY2, "Delft"), ("B", DAY1, "Breda"), ("C", DAY2, "Delft"), ("D", DAY2, None), ("E", DAY1, "Breda"),
    ]

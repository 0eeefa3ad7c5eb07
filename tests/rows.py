"""Helpers to build small DataFrames of landing, hold and lookup rows in tests."""

import datetime as dt

from holdfast.schemas import HOLD_DDL, LANDING_DDL, PRODUCTS_DDL, RATES_DDL, VENDORS_DDL

D1 = dt.date(2024, 2, 15)
D2 = dt.date(2024, 2, 16)
D3 = dt.date(2024, 2, 17)
TS = dt.datetime(2024, 2, 14, 10, 0, 0)

LANDING_FULL_DDL = LANDING_DDL + ", batch_date DATE, store_id STRING, line_no INT"


def sale(sale_id, qty, vendor, day, product="P1", currency="USD", amount=None, store="S1", line=1, ts=TS):
    return (sale_id, product, qty, vendor, ts, amount, currency, day, store, line)


def held(sale_id, qty, vendor, reason, product="P1", currency="USD", ts=TS):
    return (sale_id, product, qty, vendor, ts, None, currency, reason)


def landing_df(spark, rows):
    return spark.createDataFrame(rows, LANDING_FULL_DDL)


def hold_df(spark, rows):
    return spark.createDataFrame(rows, HOLD_DDL)


def products_df(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS_DDL)


def vendors_df(spark, rows):
    return spark.createDataFrame(rows, VENDORS_DDL)


def rates_df(spark, rows):
    return spark.createDataFrame(rows, RATES_DDL)

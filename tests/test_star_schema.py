"""The warehouse load: which row a sale gets, what its codes refer to, and what a second load does."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import  TS, products_df, rates_df, sale, vendors_df
from holdfast.plans.star_schema import FACT, LOOKUPS, load_sales_warehouse
from holdfast.session import work_folder
from holdfast.sources.table_store import TableStore
from holdfast.sources.tables import Dimensions

LATER = TS + dt.timedelta(days=1)


def listings(spark):
    return Dimensions(
        products_df(spark, [("P1", "a", 10, "USD", TS), (" P1", "a", 20, "USD", LATER), ("P1", "b", 9, "USD", LATER), ("P2", "c", 1, "USD", None)]),
        vendors_df(spark, [("V1", "v", *[None] * 5, TS), ("V2", "w", *[None] * 5, None)]),
        rates_df(spark, [("dollar", "USD", 1.0, TS), ("x", "XEU", 0.0, None)]),
    )


def test_second_load_changes_nothing(spark, odd):
    root = work_folder(spark, "test-load")
    facts = load_sales_warehouse(spark, odd, root)
    store = TableStore(spark, root)
    names = ["sales", "rejected_lines", *sorted({name for name, _ in LOOKUPS.values()})]
    files = {name: sorted(store.read(name).inputFiles()) for name in names}
    assert facts.columns == FACT and facts.count() == facts.select("sale_id").distinct().count() > 0
    for column, (name, key) in LOOKUPS.items():
        used = facts.where(F.col(column).isNotNull())
        rows = store.read(name).select(F.col(key).alias("key"))
        assert used.join(rows, used[column] == F.col("key")).count() == used.count()
    assert facts.where("store_id like 'R%'").count() > 0 and store.read("rejected_lines").count() > 0
    load_sales_warehouse(spark, odd, root)
    assert {name: sorted(store.read(name).inputFiles()) for name in names} == files

"""Counting, withdrawing and recovering rows of stored days."""

import datetime as dt
from collections import Counter

import pytest
from rows import D1, D2, D3, hold_df, landing_df, products_df, rates_df, sale, vendors_df

from holdfast.plans.daily import run_range, stored_report
from holdfast.session import checkpoint_root, work_folder
from holdfast.sources import zones
from holdfast.sources.manifest import names_in
from holdfast.sources.tables import Dimensions
from holdfast.sources.zones import ZoneStore

ROWS = [
    sale("A", 2, None, D1, store="S1"),
    sale("B", 1, "V1", D1, store="S2"),
    sale("A", None, "V1", D2, store="S2"),
    sale("C", 5, "v1", D2, product="p1", currency="usd", store="S2"),
    sale("D", 5, "V9", D2, store="S2"),
]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def run(spark):
    dims = Dimensions(
        products_df(spark, [("P1", "Cup", 10, "USD", None)]),
        vendors_df(spark, [("V1", "One", None, None, None, None, None, None)]),
        rates_df(spark, [("Dollar", "USD", 2.0, None)]),
    )
    store = ZoneStore(spark, work_folder(spark, "test-stored"))
    store.write_day(zones.HOLD, D1 - dt.timedelta(days=1), hold_df(spark, []))
    run_range(store, landing_df(spark, ROWS), hold_df(spark, []), dims, D1, D3)
    return store, dims


class PlacesWatched(ZoneStore):
    """Notes the zones that are written without a shuffle."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.places = set()

    def write_days(self, zone, df, days):
        if self._in_place:
            self.places.add(zone)
        return super().write_days(zone, df, days)


def test_a_stored_run_leaves_no_intermediate_copies(spark, run):
    store, dims = run

    def copies():
        return {name for name in names_in(spark, checkpoint_root(spark)) if name.startswith("replay-")}

    before = copies()
    run_range(store, landing_df(spark, ROWS), hold_df(spark, []), dims, D1, D3)
    assert copies() <= before
    assert store.read_zone(zones.VALID).count() == 4

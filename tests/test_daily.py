"""The day-by-day runner, its zones, restarts and reruns, against the keyed replay."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.operators import enrich
from holdfast.plans.daily import rerun_from, run_day, run_days, run_range, stored_report
from holdfast.plans.pipeline import report_rows
from holdfast.plans.replay import replay
from holdfast.schemas import HOLD_COLUMNS, LANDING_COLUMNS, REPORT_COLUMNS, USD_COLUMNS
from holdfast.session import work_folder
from holdfast.sources import zones
from holdfast.sources.tables import batch_day_range, read_sales_tables
from holdfast.sources.zones import ZoneStore

DAYS = 4


@pytest.fixture(scope="module")
def setup(spark, small):
    t = read_sales_tables(spark, small)
    first, _ = batch_day_range(t.landing)
    last = first + dt.timedelta(days=DAYS - 1)
    landing = t.clean_landing()
    expected = replay(landing, t.clean_opening_hold(), first, last)
    want_report = Counter(
        tuple(r) for r in report_rows(expected.valid, t.dimensions(), "batch_date").collect()
    )
    want_hold = Counter(tuple(r) for r in expected.snapshots().select(*HOLD_COLUMNS, "batch_date").collect())
    return t, first, last, landing, want_report, want_hold


def _report(store):
    return Counter(tuple(r) for r in stored_report(store).select(*REPORT_COLUMNS, "batch_date").collect())


def _holds(store):
    return Counter(tuple(r) for r in store.read_zone(zones.HOLD).select(*HOLD_COLUMNS, "batch_date").collect())


def test_strict_days_equal_replay_and_rerun_is_stable(spark, setup):
    t, first, last, landing, want_report, want_hold = setup
    store = ZoneStore(spark, work_folder(spark, "test-days"))
    run_days(store, landing, t.clean_opening_hold(), t.dimensions(), first, last, resume=False)
    assert _report(store) == want_report
    assert _holds(store) == want_hold
    dims = t.dimensions()
    expected = replay(landing, t.clean_opening_hold(), first, last)
    cols = LANDING_COLUMNS + ["batch_date", "reason"]
    want_rejects = Counter(
        tuple(r[c] for c in cols)
        for r in enrich.drop_reasons(expected.valid, dims.products, dims.vendors, dims.rates).collect()
    )
    assert Counter(tuple(r[c] for c in cols) for r in store.read_zone(zones.REJECTS).collect()) == want_rejects
    run_days(store, landing, t.clean_opening_hold(), t.dimensions(), first, last, resume=False)
    assert _report(store) == want_report


def test_resume_after_unfinished_day(spark, setup):
    t, first, last, landing, want_report, _ = setup
    store = ZoneStore(spark, work_folder(spark, "test-resume"))
    dims = t.dimensions()
    run_days(store, landing, t.clean_opening_hold(), dims, first, first)
    second = first + dt.timedelta(days=1)
    prev = store.read_day(zones.HOLD, first).select(*HOLD_COLUMNS)
    run_day(store, landing.where(F.col("batch_date") == F.lit(second)), prev, dims, second, stop_before_hold=True)
    assert not store.has_day(zones.HOLD, second)
    run_days(store, landing, t.clean_opening_hold(), dims, first, last, resume=True)
    assert _report(store) == want_report


def test_range_run_and_late_rerun(spark, setup):
    t, first, last, landing, want_report, want_hold = setup
    store = ZoneStore(spark, work_folder(spark, "test-range"))
    dims = t.dimensions()
    late_day = first + dt.timedelta(days=2)
    held_back = (F.col("store_id") == "S000000") & (F.col("batch_date") >= F.lit(late_day))
    run_range(store, landing.where(~held_back), t.clean_opening_hold(), dims, first, last)
    before = Counter(tuple(r) for r in store.read_day(zones.USD, first).select(*USD_COLUMNS).collect())
    rerun_from(store, landing, dims, late_day, last)
    assert _report(store) == want_report
    assert _holds(store) == want_hold
    after = Counter(tuple(r) for r in store.read_day(zones.USD, first).select(*USD_COLUMNS).collect())
    assert before == after


def test_missing_previous_snapshot_fails(spark, setup):
    t, first, last, landing, _, _ = setup
    store = ZoneStore(spark, work_folder(spark, "test-missing"))
    with pytest.raises(ValueError):
        run_days(store, landing, None, t.dimensions(), first, last)
    with pytest.raises(FileNotFoundError):
        rerun_from(store, landing, t.dimensions(), last, last)

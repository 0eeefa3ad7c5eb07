"""Rows that come late or in pieces, dumps that are sent again, and runs that stop halfway."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from holdfast.plans import daily, history
from holdfast.plans.landing_audits import LANDING_ALL
from holdfast.session import work_folder
from holdfast.sources import zones
from holdfast.sources.tables import batch_day_range, read_sales_tables
from holdfast.sources.zones import ZoneStore


@pytest.fixture
def two_days(request, spark, small, tmp_path):
    """The first two batch days in six files, by default the second day's first; their folder and rows."""
    landing = read_sales_tables(spark, small).landing
    first, _ = batch_day_range(landing)
    rows = landing.where(F.col("batch_date") <= F.lit(first + dt.timedelta(days=1))).select(*LANDING_ALL)
    for day in getattr(request, "param", (1, 0)):
        part = rows.where(F.col("batch_date") == F.lit(first + dt.timedelta(days=day)))
        part.repartition(3).write.mode("append").parquet(str(tmp_path / "landing"))
    return str(tmp_path / "landing"), rows


def one_file_at_a_time(spark, folder, rows):
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("stop_at", [zones.VALID, zones.PRICED, zones.USD, zones.REJECTS, zones.HOLD])
def test_stopped_rerun_is_redone(spark, small, monkeypatch, stop_at):
    tables = read_sales_tables(spark, small)
    first, _ = batch_day_range(tables.landing)
    last, late = first + dt.timedelta(days=3), first + dt.timedelta(days=1)
    landing, dims, opening = tables.clean_landing(), tables.dimensions(), tables.clean_opening_hold()
    store = ZoneStore(spark, work_folder(spark, "test-stopped"))
    store_late = landing.where((F.col("batch_date") != F.lit(late)) | (F.col("store_id") != "S000000"))
    daily.run_range(store, store_late, opening, dims, first, last)
    assert daily.first_unfinished_day(store, first, last) is None
    before = counted(daily.stored_report(store))

    write = ZoneStore.write_days

    def stopping(self, zone, df, days):
        if zone == stop_at:
            raise KeyboardInterrupt
        return write(self, zone, df, days)

    with monkeypatch.context() as patched:
        patched.setattr(ZoneStore, "write_days", stopping)
        with pytest.raises(KeyboardInterrupt):
            daily.rerun_from(store, landing, dims, late, last)
    assert daily.first_unfinished_day(store, first, last) == late
    assert counted(daily.stored_report(ZoneStore(spark, store.root))) == before
    daily.resume_range(store, landing, opening, dims, first, last)
    whole = ZoneStore(spark, work_folder(spark, "test-whole"))
    daily.run_range(whole, landing, opening, dims, first, last)
    assert Counter(map(tuple, daily.stored_report(store).collect())) == Counter(map(tuple, daily.stored_report(whole).collect()))


def test_missing_opening_hold_is_refused(spark, small):
    tables = read_sales_tables(spark, small)
    day, _ = batch_day_range(tables.landing)
    store = ZoneStore(spark, work_folder(spark, "test-opening"))
    with pytest.raises(ValueError, match="opening hold"):
        daily.run_range(store, tables.clean_landing(), None, tables.dimensions(), day, day)


def test_rerun_replaces_priced_days(spark, small):
    root = work_folder(spark, "test-priced")
    once = counted(daily.price_sales(spark, small, root))
    assert counted(daily.price_sales(spark, small, root)) == once


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_reconciliation_fails_on_a_wrong_count(spark, small):
    counts = history.daily_refine_reconciliation(spark, small)
    for name in ("pairs", "carried_rows", "valid_rows"):
        with pytest.raises(ValueError, match="do not add up"):
            history.check_refine_laws(counts.withColumn(name, F.col(name) + 1))

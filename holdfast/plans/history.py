"""Jobs over a full replay of the batch days: reports, zones and hold analytics.

Each job replays the folder's landing from its opening hold (see
``holdfast.plans.replay``) and derives its answer from the replay's valid rows,
hold history and release list.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.operators.enrich import drop_reasons, listed
from holdfast.operators.refine import COPIES, KEEP_ALL, LATEST, counted, total_copies
from holdfast.operators.report import latest_per_sale
from holdfast.plans.daily import run_in_order, stored_report
from holdfast.plans.pipeline import full_replay, replay_report, report_rows
from holdfast.plans.replay import Replay
from holdfast.schemas import HOLD_COLUMNS, LANDING_COLUMNS, QTY_MISSING, REPORT_COLUMNS, VENDOR_MISSING
from holdfast.session import materialize, work_folder
from holdfast.sources import zones
from holdfast.sources.merged_table import MergedTable
from holdfast.sources.tables import Dimensions, batch_day_range, read_sales_tables
from holdfast.sources.zones import ZoneStore

#: Rows in each part of a day of the sales fact table.
PART_ROWS = 2_000_000

# These jobs store zones under ``root``, one folder a day, days without rows included.  A
# rerun replaces them; without ``root`` a new folder is taken.


def replay_days(spark: SparkSession, folder: str, root: str | None = None, policy: str = KEEP_ALL) -> DataFrame:
    """Report rows of every batch day, each day's hold feeding the next.

    Stores every day's hold snapshot before the next day starts, and the valid, priced,
    USD and rejects zones of all days.
    """
    tables = read_sales_tables(spark, folder)
    first, last = batch_day_range(tables.landing)
    store = ZoneStore(spark, root or work_folder(spark, "replay"))
    store.reopen_from(zones.HOLD, first)
    run_in_order(store, tables.clean_landing(), tables.clean_opening_hold(), tables.dimensions(), first, last, policy)
    return stored_report(store)


def replay_days_latest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """As ``replay_days`` under the ``latest`` hold policy."""
    return replay_days(spark, folder, root, LATEST)


def _store_days(result: Replay, zone: str, rows: DataFrame, root: str | None) -> DataFrame:
    spark = rows.sparkSession
    store = ZoneStore(spark, root or work_folder(spark, zone))
    count = (result.last_day - result.first_day).days + 1
    store.write_days(zone, rows, [result.first_day + dt.timedelta(days=k) for k in range(count)])
    return store.read_zone(zone).select([c for c in rows.columns if c != COPIES])


def final_hold_after_replay(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The hold snapshot left after the last batch day, stored as the next day's opening hold."""
    result, _, _ = full_replay(spark, folder)
    store = ZoneStore(spark, root or work_folder(spark, zones.HOLD))
    store.write_day(zones.HOLD, result.last_day, result.counted_snapshot(result.last_day))
    return store.read_day(zones.HOLD, result.last_day).select(*HOLD_COLUMNS)


def valid_sales_by_day(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every day's valid zone: complete sales after hold release, with batch_date."""
    result, _, _ = full_replay(spark, folder, whole_hold=False)
    return _store_days(result, zones.VALID, result.counted_valid.select(*LANDING_COLUMNS, COPIES, "batch_date"), root)


def hold_snapshots_by_day(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every day's hold snapshot, with batch_date."""
    result, _, _ = full_replay(spark, folder)
    return _store_days(result, zones.HOLD, result.counted_snapshots(), root)


def released_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the held sales the day's landing completed, with their held row counts."""
    result, _, _ = full_replay(spark, folder)
    return result.releases.select("batch_date", "sale_id", "held_rows")


# ---- reconciliation and backlog -------------------------------------------------------


def refine_counts(result: Replay) -> DataFrame:
    """Per-day refinement counts of a replay; days without landing included."""

    def per_day(df: DataFrame, name: str, day: str = "batch_date") -> DataFrame:
        return counted(df).groupBy(F.col(day).alias("batch_date")).agg(total_copies().alias(name))

    landing = per_day(result.landing, "landing_rows")
    valid = per_day(result.counted_valid, "valid_rows")
    new_hold = per_day(result.new_hold(), "new_hold_rows")
    hold, carried, pairs = result.snapshot_sizes(), result.carried_sizes(), result.pair_counts()
    released = result.releases.groupBy("batch_date").agg(F.count(F.lit(1)).alias("released_sales"))
    out = result.days()
    for part in (landing, pairs, valid, new_hold, carried, hold, released):
        out = out.join(part, "batch_date", "left")
    counts = ["landing_rows", "pairs", "valid_rows", "new_hold_rows", "carried_rows", "hold_rows", "released_sales"]
    return out.select("batch_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def check_refine_laws(counts: DataFrame) -> DataFrame:
    """Raise if any day breaks: pairs = valid + new hold >= landing; hold = new hold + carried."""
    broken = counts.where(
        (F.col("pairs") != F.col("valid_rows") + F.col("new_hold_rows"))
        | (F.col("pairs") < F.col("landing_rows"))
        | (F.col("hold_rows") != F.col("new_hold_rows") + F.col("carried_rows"))
        | (F.col("carried_rows") < 0)
    )
    bad = [r["batch_date"] for r in broken.select("batch_date").limit(10).collect()]
    if bad:
        raise ValueError(f"refinement counts do not add up on {bad}")
    return counts


def daily_refine_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day counts: landed, paired, valid, newly held, carried, snapshot size, releases."""
    result, _, _ = full_replay(spark, folder)
    counts = materialize(refine_counts(result), "refine-counts")
    return check_refine_laws(counts)


def hold_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and hold reason: held rows, distinct held sales and rows without a sale id."""
    result, _, _ = full_replay(spark, folder)
    no_id = F.when(F.col("sale_id").isNull(), F.col(COPIES)).otherwise(0)
    rows = result.held_spans().select(
        "hold_reason", "since", "until", F.col(COPIES).alias("held_rows"), F.lit(0).alias("held_sales"), no_id.alias("null_id_rows")
    )
    sales = hold_runs(result, "sale_id", "hold_reason").select(
        "hold_reason", F.greatest("run_start", F.lit(result.first_day).cast("date")).alias("since"),
        F.col("run_end").alias("until"), F.lit(0).alias("held_rows"), F.lit(1).alias("held_sales"), F.lit(0).alias("null_id_rows"),
    )
    totals = result.daily_totals(rows.unionByName(sales.where("since < until")), "hold_reason")
    return totals.where("held_rows > 0").select("batch_date", "hold_reason", "held_rows", "held_sales", "null_id_rows")


# ---- aging ---------------------------------------------------------------------


def hold_runs(result: Replay, *keys: str) -> DataFrame:
    """Unbroken periods each sale spent on hold: ``sale_id, run_start, run_end`` (end exclusive).

    With ``keys``, periods are told apart by those columns of the hold instead of the sale id.

    A sale is on hold on a day when any of its hold rows is; the union of its
    rows' ``[born, died)`` intervals, merged where they touch or overlap, gives
    the runs.  Only distinct intervals per sale are sorted, never one row per
    held day; a row still held at the end runs to the day after the last day.
    The opening hold counts as the snapshot of the day before the first day.
    """
    keys = keys or ("sale_id",)
    after_last = F.lit(result.last_day + dt.timedelta(days=1)).cast("date")
    spans = (
        result.history.where(F.col("sale_id").isNotNull())
        .select(*keys, F.col("born").alias("s"), F.coalesce(F.col("died"), after_last).alias("e"))
        .where(F.col("s") < F.col("e"))
        .distinct()
    )
    order = Window.partitionBy(*keys).orderBy("s", "e")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = spans.withColumn("_reach", F.max("e").over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("s") > F.col("_reach")), 1).otherwise(0)
    )
    numbered = flagged.withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_run").agg(
        F.min("s").alias("run_start"), F.max("e").alias("run_end")
    ).drop("_run")


def held_since(presence_days: DataFrame) -> DataFrame:
    """For each (sale_id, batch_date) present, the first day of its unbroken run of presence."""
    w = Window.partitionBy("sale_id").orderBy("batch_date")
    island = F.date_sub(F.col("batch_date"), F.row_number().over(w).cast("int"))
    tagged = presence_days.withColumn("_island", island)
    start = Window.partitionBy("sale_id", "_island")
    return tagged.withColumn("held_since", F.min("batch_date").over(start)).drop("_island")


def _aging(result: Replay) -> DataFrame:
    last = F.lit(result.last_day).cast("date")
    after_last = F.lit(result.last_day + dt.timedelta(days=1)).cast("date")
    runs = hold_runs(result).where(F.col("run_end") == after_last)
    final = result.counted_snapshot(result.last_day).where(F.col("sale_id").isNotNull())
    per_sale = final.groupBy("sale_id").agg(
        total_copies().alias("held_rows"),
        F.max(F.when(F.col("hold_reason") == QTY_MISSING, 1).otherwise(0)).alias("_qty"),
    )
    return per_sale.join(runs.select("sale_id", F.col("run_start").alias("first_held")), "sale_id").select(
        "sale_id",
        "first_held",
        F.datediff(last, F.col("first_held")).alias("days_held"),
        "held_rows",
        F.when(F.col("_qty") == 1, F.lit(QTY_MISSING)).otherwise(F.lit(VENDOR_MISSING)).alias("reason"),
    )


def hold_aging_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale still held after the last day, aged from the start of its unbroken hold."""
    result, _, _ = full_replay(spark, folder)
    return _aging(result)


STALE_AFTER_DAYS = 14


def stale_holds(spark: SparkSession, folder: str, min_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Sales held for ``min_days`` or more by the last day, with their latest held row."""
    result, _, _ = full_replay(spark, folder)
    aged = _aging(result).where(F.col("days_held") >= min_days)
    last = F.lit(result.last_day).cast("date")
    rows = result.history.where(
        F.col("sale_id").isNotNull() & (F.col("born") <= last) & F.col("died").isNull()
    )
    kept = ["product_id", "quantity_sold", "vendor_id", "sale_date", "sale_currency"]
    latest = rows.groupBy("sale_id").agg(F.max(F.struct("born", *kept)).alias("_row")).select(
        "sale_id", *[F.col(f"_row.{c}").alias(c) for c in kept]
    )
    return aged.join(latest, "sale_id").select(
        "sale_id", "first_held", "days_held", "reason",
        "product_id", "quantity_sold", "vendor_id", "sale_date", "sale_currency",
    )


def release_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Each release with the day the sale went on hold and how many days it waited."""
    result, _, _ = full_replay(spark, folder)
    runs = hold_runs(result)
    stores = (
        result.landing.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id", F.col("batch_date").alias("released_on"))
        .agg(F.min("store_id").alias("store_id"))
    )
    rel = result.releases.select("sale_id", F.col("batch_date").alias("released_on"))
    # The sale was held the day before its release; that day lies in exactly one run.
    in_run = (F.col("run_start") < F.col("released_on")) & (F.col("run_end") >= F.col("released_on"))
    since = rel.join(runs, "sale_id").where(in_run).select(
        "sale_id", "released_on", F.col("run_start").alias("held_since")
    )
    return (
        rel.join(since, ["sale_id", "released_on"], "left")
        .join(stores, ["sale_id", "released_on"], "left")
        .select(
            "sale_id",
            "released_on",
            "held_since",
            F.datediff("released_on", "held_since").alias("wait_days"),
            "store_id",
        )
    )


# ---- enrichment audit and per-sale reports ---------------------------------------------


def enrichment_drops(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Valid rows of any day that yield no report row, with the failed lookup, stored as the rejects zone."""
    result, dims, _ = full_replay(spark, folder, whole_hold=False)
    drops = drop_reasons(result.valid, dims.products, dims.vendors, dims.rates)
    return _store_days(result, zones.REJECTS, drops.select(*LANDING_COLUMNS, "batch_date", "reason"), root)


def latest_reported(valid: DataFrame, dims: Dimensions) -> DataFrame:
    """The row that ``latest_per_sale`` picks from the report of ``valid``.

    The names and amounts of a report row follow from its codes, so each sale's row is
    picked from the narrower valid rows, and only that one is enriched.  Of several
    listings of its codes, the second pick takes the greatest.
    """
    # The amount sent by the till is not reported, so it must not decide.
    codes = [c for c in LANDING_COLUMNS if c != "sale_amount"]
    rows = listed(valid, dims.products, dims.vendors, dims.rates).select(*codes, "batch_date")
    picked = latest_per_sale(rows).withColumn("sale_amount", F.lit(None).cast("double"))
    return latest_per_sale(report_rows(picked, dims, "batch_date"))


def report_per_sale(spark: SparkSession, folder: str) -> DataFrame:
    """One report row per sale, from the latest batch day that reported it."""
    result, dims, _ = full_replay(spark, folder, whole_hold=False)
    return latest_reported(result.counted_valid, dims).select(*REPORT_COLUMNS, "batch_date")


def upsert_sales_fact(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The latest reported row of each sale, in a table that every day's report is merged into in date order.

    The table is kept under ``root``; merging the same days again changes nothing there.
    Without ``root`` a new folder is taken.
    """
    report = materialize(replay_report(spark, folder), "report", partition_by="batch_date")
    days = report.groupBy("batch_date").count().orderBy("batch_date").collect()
    buckets = 1 + max((day["count"] for day in days), default=0) // PART_ROWS
    table = MergedTable(spark, root or work_folder(spark, "sales-fact"), buckets)
    for day in days:
        table.merge(report.where(F.col("batch_date") == F.lit(day.batch_date)))
    return table.read().select(*REPORT_COLUMNS, "batch_date")


def double_counted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales reported more than once across days, with the revenue counted more than once."""
    report = replay_report(spark, folder).where(F.col("sale_id").isNotNull())
    latest = F.max(F.struct(F.col("batch_date"), F.coalesce(F.col("amount_usd"), F.lit(0.0)).alias("a")))
    agg = report.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("batch_date").alias("report_days"),
        F.sum("amount_usd").alias("total_usd"),
        latest.alias("_latest"),
    )
    return agg.where(F.col("report_rows") > 1).select(
        "sale_id",
        "report_rows",
        "report_days",
        "total_usd",
        (F.col("total_usd") - F.col("_latest.a")).alias("extra_usd"),
    )


def report_with_vendor_details(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows with the address of the vendor listing each row was enriched from."""
    result, dims, _ = full_replay(spark, folder, whole_hold=False)
    return report_rows(result.valid, dims, "batch_date", with_address=True)


def replay_days_current_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows of every day enriched from one current listing per product, vendor and currency.

    Same replay as ``replay_days``; the lookups are first reduced to their most
    recently updated row per key, so a re-issued price, a re-registered vendor
    or a currency listed twice no longer repeats a sale in the report.
    """
    from holdfast.plans.dimension_audits import current_products, current_rates, current_vendors

    result, dims, _ = full_replay(spark, folder, whole_hold=False)
    current = Dimensions(
        products=current_products(dims.products),
        vendors=current_vendors(dims.vendors),
        rates=current_rates(dims.rates),
    )
    return report_rows(result.valid, current, "batch_date")


def report_by_vendor_address_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows of every day with the vendor registration in force on the sale date.

    Where ``report_with_vendor_details`` repeats a sale once per listing of its
    vendor, each sale here takes the one registration whose period holds its
    sale date: an equi-join on vendor id, then a range filter over that
    vendor's few registrations.  The first registration also covers earlier
    dates; a sale without a date takes the current registration.
    """
    from holdfast.operators import enrich
    from holdfast.plans.dimension_audits import VENDOR_FIELDS, vendor_periods
    from holdfast.schemas import VENDOR_ADDRESS_COLUMNS

    result, dims, _ = full_replay(spark, folder, whole_hold=False)
    priced = enrich.price(result.valid, dims.products)
    periods = vendor_periods(dims.vendors).select(
        F.col("vendor_id").alias("_v_id"), *VENDOR_FIELDS, "valid_from", "valid_to", "registration"
    )
    date = F.col("sale_date")
    in_force = (
        F.when(date.isNull(), F.col("valid_to").isNull())
        .otherwise(
            ((F.col("registration") == 1) | (F.col("valid_from") <= date))
            & (F.col("valid_to").isNull() | (date < F.col("valid_to")))
        )
    )
    joined = priced.join(periods, F.col("vendor_id") == F.col("_v_id")).where(in_force)
    usd = enrich.add_usd(joined, dims.rates)
    return usd.select(*REPORT_COLUMNS, "batch_date", *VENDOR_ADDRESS_COLUMNS)

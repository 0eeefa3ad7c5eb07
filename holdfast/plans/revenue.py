"""Revenue reports over the replayed sales report (R).

R holds the report rows of every batch day (default hold policy) with
``batch_date`` and the ``store_id`` of the landing row each came from.  Every
report here is a grouped aggregate or a window over R; sums of ``amount_usd``
ignore nulls (a missing or zero rate) unless stated otherwise.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.calendar import month_start, utc_date, utc_hour, utc_iso_weekday
from holdfast.operators.refine import COPIES, counted, total_copies
from holdfast.plans.pipeline import full_replay, report_rows
from holdfast.schemas import LANDING_COLUMNS, REPORT_COLUMNS
from holdfast.sources.tables import Dimensions


def sales_report(spark: SparkSession, folder: str, with_address: bool = False) -> tuple[DataFrame, dt.date, dt.date]:
    """R with batch_date and store_id, and the replayed day range."""
    result, dims, _ = full_replay(spark, folder, whole_hold=False)
    rows = report_rows(result.valid, dims, "batch_date", "store_id", with_address=with_address)
    return rows, result.first_day, result.last_day


def _usd0() -> Column:
    return F.coalesce(F.col("amount_usd"), F.lit(0.0))


def _rows() -> Column:
    return F.count(F.lit(1)).alias("report_rows")


def _units() -> Column:
    return F.sum(F.col("quantity_sold").cast("long")).alias("units")


def revenue_by_vendor_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch day and vendor: report rows, units and US dollars."""
    r, _, _ = sales_report(spark, folder)
    return r.groupBy("batch_date", "vendor_id", "vendor_name").agg(
        _rows(), _units(), F.sum("amount_usd").alias("usd")
    )


def revenue_by_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch day and store: report rows, distinct sales, units and US dollars."""
    r, _, _ = sales_report(spark, folder)
    return r.groupBy("batch_date", "store_id").agg(
        _rows(), F.countDistinct("sale_id").alias("sales"), _units(), F.sum("amount_usd").alias("usd")
    )


def revenue_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and UTC calendar month of the sale: report rows, units and US dollars."""
    r, _, _ = sales_report(spark, folder)
    month = month_start(utc_date(F.col("sale_date"))).alias("month")
    return r.groupBy(month, "product_id").agg(_rows(), _units(), F.sum("amount_usd").alias("usd"))


def revenue_by_currency_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch day and sale currency: local amount, US dollars and rows without a rate."""
    r, _, _ = sales_report(spark, folder)
    return r.groupBy("batch_date", "sale_currency").agg(
        _rows(),
        F.sum("sale_amount").alias("local_amount"),
        F.sum("amount_usd").alias("usd"),
        F.count(F.when(F.col("amount_usd").isNull(), 1)).alias("no_usd_rows"),
    )


TOP_PRODUCTS = 10
TOP_VENDORS = 5


def top_products_by_revenue(spark: SparkSession, folder: str, top: int = TOP_PRODUCTS) -> DataFrame:
    """The ``top`` products by US dollar revenue in each calendar month of batch days."""
    r, _, _ = sales_report(spark, folder)
    per = (
        r.where(F.col("product_id").isNotNull())
        .groupBy(month_start(F.col("batch_date")).alias("month"), "product_id")
        .agg(F.sum(_usd0()).alias("usd"), _units())
    )
    w = Window.partitionBy("month").orderBy(F.col("usd").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("month", "rank", "product_id", "usd", "units")


def top_vendors_per_country(spark: SparkSession, folder: str, top: int = TOP_VENDORS) -> DataFrame:
    """The ``top`` vendors by US dollar revenue in each vendor country over the whole period."""
    r, _, _ = sales_report(spark, folder, with_address=True)
    per = (
        r.where(F.col("vendor_add_country").isNotNull())
        .groupBy("vendor_add_country", "vendor_id")
        .agg(F.sum(_usd0()).alias("usd"), _rows())
    )
    w = Window.partitionBy("vendor_add_country").orderBy(F.col("usd").desc(), F.col("vendor_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("vendor_add_country", "rank", "vendor_id", "usd", "report_rows")


def revenue_rollup_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """US dollar revenue at city, state, country and grand-total level of the vendor address."""
    r, _, _ = sales_report(spark, folder, with_address=True)
    rolled = r.rollup(
        F.col("vendor_add_country").alias("country"),
        F.col("vendor_add_state").alias("state"),
        F.col("vendor_add_city").alias("city"),
    ).agg(F.grouping_id().alias("_gid"), _rows(), F.sum("amount_usd").alias("usd"))
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return rolled.select(level.cast("int").alias("level"), "country", "state", "city", "report_rows", "usd")


def _vendor_days(r: DataFrame) -> DataFrame:
    return r.groupBy("vendor_id", "batch_date").agg(F.sum(_usd0()).alias("day_usd"))


def vendor_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's cumulative US dollar revenue through each day it had report rows."""
    r, _, _ = sales_report(spark, folder)
    w = Window.partitionBy("vendor_id").orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _vendor_days(r).withColumn("running_usd", F.sum("day_usd").over(w))


def vendor_day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's daily revenue against its previous day with report rows."""
    r, _, _ = sales_report(spark, folder)
    w = Window.partitionBy("vendor_id").orderBy("batch_date")
    days = _vendor_days(r).withColumn("prev_usd", F.lag("day_usd").over(w))
    return days.withColumn("change", F.col("day_usd") - F.col("prev_usd"))


MOVING_DAYS = 7


def store_revenue_moving_average(spark: SparkSession, folder: str, days: int = MOVING_DAYS) -> DataFrame:
    """Each store's daily revenue on every batch day (0 without sales) and its trailing mean."""
    r, first, last = sales_report(spark, folder)
    daily = r.groupBy("store_id", "batch_date").agg(F.sum(_usd0()).alias("day_usd"))
    grid = (
        r.select("store_id")
        .distinct()
        .select(
            "store_id",
            F.explode(
                F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 DAY"))
            ).alias("batch_date"),
        )
    )
    filled = grid.join(daily, ["store_id", "batch_date"], "left").withColumn(
        "day_usd", F.coalesce(F.col("day_usd"), F.lit(0.0))
    )
    w = Window.partitionBy("store_id").orderBy("batch_date").rowsBetween(-(days - 1), Window.currentRow)
    return filled.withColumn("avg_7d", F.avg("day_usd").over(w)).select(
        "store_id", "batch_date", "day_usd", "avg_7d"
    )


def sales_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows, units and US dollars by ISO weekday and hour of the sale, in UTC."""
    r, _, _ = sales_report(spark, folder)
    return (
        r.where(F.col("sale_date").isNotNull())
        .groupBy(utc_iso_weekday("sale_date").alias("weekday"), utc_hour("sale_date").alias("hour"))
        .agg(_rows(), _units(), F.sum("amount_usd").alias("usd"))
    )


def monthly_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month of batch days: rows, sales, units, revenue and distinct dimensions."""
    r, _, _ = sales_report(spark, folder)
    return r.groupBy(month_start(F.col("batch_date")).alias("month")).agg(
        _rows(),
        F.countDistinct("sale_id").alias("sales"),
        _units(),
        F.sum("amount_usd").alias("usd"),
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("vendor_id").alias("vendors"),
        F.countDistinct("store_id").alias("stores"),
    )


def store_sales_rank_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by US dollar revenue within each month (dense rank, ties share)."""
    r, _, _ = sales_report(spark, folder)
    per = r.groupBy(month_start(F.col("batch_date")).alias("month"), "store_id").agg(
        F.sum(_usd0()).alias("usd")
    )
    w = Window.partitionBy("month").orderBy(F.col("usd").desc())
    return per.withColumn("rank", F.dense_rank().over(w).cast("int"))


def vendor_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: distinct products, rows, units and the best-selling product by units."""
    r, _, _ = sales_report(spark, folder)
    totals = r.groupBy("vendor_id").agg(
        F.countDistinct("product_id").alias("products"), _rows(), _units()
    )
    per_product = (
        r.where(F.col("product_id").isNotNull())
        .groupBy("vendor_id", "product_id")
        .agg(F.sum(F.col("quantity_sold").cast("long")).alias("top_units"))
    )
    w = Window.partitionBy("vendor_id").orderBy(F.col("top_units").desc_nulls_last(), F.col("product_id"))
    best = (
        per_product.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("vendor_id", F.col("product_id").alias("top_product"), "top_units")
    )
    return totals.join(best, "vendor_id", "left").select(
        "vendor_id", "products", "report_rows", "units", "top_product", "top_units"
    )


# ---- approximate and sampled reports -------------------------------------------------------

QUANTILES = (0.5, 0.9, 0.99)


def approx_amount_quantiles_by_currency(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of US dollar amounts per sale currency, and exact n.

    ``percentile_approx`` keeps a fixed-size summary per group; with the default
    accuracy the rank error is at most n / 10000.
    """
    r, _, _ = sales_report(spark, folder)
    q = F.percentile_approx("amount_usd", list(QUANTILES), accuracy)
    agg = (
        r.where(F.col("amount_usd").isNotNull())
        .groupBy("sale_currency")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return agg.select(
        "sale_currency",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def counted_report(valid: DataFrame, dims: Dimensions) -> DataFrame:
    """Report rows with ``batch_date``, ``store_id`` and ``copies``.

    Equal sales are counted before names and amounts are added, so a later grouping of the
    report rows finds them together and does not shuffle the wider rows.
    """
    # The amount sent by the till is not reported, so sales that differ in it only are equal.
    codes = [c for c in LANDING_COLUMNS if c != "sale_amount"]
    sales = counted(valid).groupBy(*codes, "batch_date", "store_id").agg(total_copies().alias(COPIES))
    return report_rows(sales.withColumn("sale_amount", F.lit(None).cast("double")), dims, "batch_date", "store_id", COPIES)


AUDIT_FRACTION = 0.01
AUDIT_SEED = 20240215


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly for ``seed``.

    Identical rows are first counted with an aggregate (partial counts before
    the shuffle, so a large group of copies costs no memory); a row that has
    ``copies`` already counts as so many.  Copy ``i`` of a
    row is then kept when a hash of the seed, the row and ``i`` falls under
    the fraction, so the draw depends neither on partitioning nor on task order.
    """
    cols = [c for c in df.columns if c != COPIES]
    scale = 1_000_000
    copies = counted(df).groupBy(*cols).agg(total_copies().alias("_copies"))
    numbered = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy")), F.lit(scale))
    return numbered.where(draw < F.lit(int(round(fraction * scale)))).drop("_copy")


def sample_report_for_audit(
    spark: SparkSession, folder: str, fraction: float = AUDIT_FRACTION, seed: int = AUDIT_SEED
) -> DataFrame:
    """A reproducible Bernoulli sample of report rows with their store, for manual audit."""
    result, dims, _ = full_replay(spark, folder, whole_hold=False)
    return sample_rows(counted_report(result.counted_valid, dims), fraction, seed)

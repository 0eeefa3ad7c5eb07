"""What the sales on hold are worth, and which vendors they probably belong to."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.operators import enrich
from holdfast.plans.pipeline import full_replay
from holdfast.plans.replay import Replay
from holdfast.sources.tables import Dimensions

# Cents add up exactly in this type, so amounts that leave the hold leave no remainder.
USD = "decimal(28,2)"


def value_on_hold(result: Replay, dims: Dimensions) -> DataFrame:
    """Per day: sales on hold, those with a known value, and their value in US dollars.

    A held row with a quantity is worth price x quantity, converted as in the
    report; it needs no vendor.  A sale counts once a day, with the largest value
    among its held rows and their listings.  Rows without a sale id are left out.
    """
    held = result.held_spans().where(F.col("sale_id").isNotNull()).select(
        "sale_id", "product_id", "quantity_sold", F.lit(None).cast("double").alias("sale_amount"),
        "sale_currency", "since", "until",
    ).distinct()
    valued = enrich.add_usd(enrich.price(held, dims.products), dims.rates)
    span = ["sale_id", "since", "until"]
    values = (
        held.select(*span, F.lit(None).cast(USD).alias("usd"))
        .unionByName(valued.select(*span, F.col("amount_usd").cast(USD).alias("usd")))
        .groupBy(*span)
        .agg(F.max("usd").alias("usd"))
    )
    # A sale has at most one span for each pair of days, so its spans fit one row.
    sales = values.groupBy("sale_id").agg(F.collect_list(F.struct("since", "until", "usd")).alias("spans"))
    days = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.array(s["since"], s["until"])))))
    stretches = sales.select("spans", days.alias("days")).select(
        "spans", F.explode(F.arrays_zip(F.col("days").alias("since"), F.expr("slice(days, 2, size(days))").alias("until"))).alias("at")
    )
    covering = F.filter("spans", lambda s: (s["since"] <= F.col("at.since")) & (s["until"] >= F.col("at.until")))
    daily = stretches.where(F.col("at.until").isNotNull()).select("at.*", covering.alias("held")).where(F.size("held") > 0)
    usd = F.array_max("held.usd")
    totals = result.daily_totals(
        daily.select(
            "since", "until", F.lit(1).alias("held_sales"), usd.isNotNull().cast("int").alias("valued_sales"),
            F.coalesce(usd, F.lit(0).cast(USD)).alias("usd"),
        )
    )
    return result.days().join(totals, "batch_date", "left").select(
        "batch_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("held_sales", "valued_sales")],
        F.coalesce(F.col("usd").cast("double"), F.lit(0.0)).alias("usd"),
    )


def revenue_on_hold_daily(spark: SparkSession, folder: str) -> DataFrame:
    """US dollar value of the sales on hold after each batch day: revenue no report shows yet."""
    result, dims, _ = full_replay(spark, folder)
    return value_on_hold(result, dims)


def suggest_vendors(hold: DataFrame, valid: DataFrame) -> DataFrame:
    """For each held sale without a vendor, the vendor that sold its product most often.

    ``hold`` is a snapshot and ``valid`` complete sales.  A vendor's count is its
    distinct sales of the product.  Vendors with equal counts give a row each; a
    product without complete sales gives one row without a vendor.
    """
    waiting = (
        hold.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.max("vendor_id").alias("_vendor"), F.collect_set(F.struct("product_id")).alias("_products"))
        .where(F.col("_vendor").isNull())
        .select("sale_id", F.explode("_products").alias("_p"))
        .select("sale_id", F.col("_p.product_id").alias("product_id"))
    )
    sold = valid.where("sale_id is not null and product_id is not null and vendor_id is not null")
    by_vendor = sold.groupBy("product_id", "vendor_id").agg(F.countDistinct("sale_id").alias("vendor_sales"))
    place = F.rank().over(Window.partitionBy("product_id").orderBy(F.desc("vendor_sales")))
    best = by_vendor.withColumn("_place", place).where("_place = 1").drop("_place")
    by_product = sold.groupBy("product_id").agg(F.countDistinct("sale_id").alias("product_sales"))
    return waiting.join(best.join(by_product, "product_id"), "product_id", "left").select(
        "sale_id", "product_id", "vendor_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("vendor_sales", "product_sales")],
    )


def suggest_held_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """A probable vendor for each sale that the last batch day leaves on hold without one."""
    result, _, _ = full_replay(spark, folder)
    return suggest_vendors(result.final_hold(), result.valid)

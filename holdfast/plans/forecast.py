"""Store revenue forecast for the coming batch days.

Each store's daily US dollar revenue (0 on days without report rows) is
forecast as the median of its most recent days, scaled by a day-of-week
factor: the median of that weekday over the whole history against the
overall median, shrunk towards 1 when the weekday has few days.  Medians keep
single bulk sales from swinging the forecast, and they minimise the absolute
error the forecast is judged by.  All fitting is done with grouped aggregates,
one group per store.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.plans.revenue import sales_report

HORIZON_DAYS = 7
FIT_DAYS = 28


def daily_store_revenue(report: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per store of the report and batch day in range: ``day_usd`` (0 without sales)."""
    daily = report.groupBy("store_id", "batch_date").agg(
        F.sum(F.coalesce(F.col("amount_usd"), F.lit(0.0))).alias("day_usd")
    )
    grid = report.select("store_id").distinct().select(
        "store_id",
        F.explode(
            F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 DAY"))
        ).alias("batch_date"),
    )
    return grid.join(daily, ["store_id", "batch_date"], "left").withColumn(
        "day_usd", F.coalesce(F.col("day_usd"), F.lit(0.0))
    )


def _weekday(d):
    return ((F.dayofweek(d) + F.lit(5)) % 7 + 1).cast("int")


# Pseudo-days of weight given to a neutral weekday factor of 1.
WEEKDAY_SHRINK = 4


def forecast_daily(
    daily: DataFrame, last: dt.date, horizon: int = HORIZON_DAYS, fit_days: int = FIT_DAYS
) -> DataFrame:
    """Forecast ``horizon`` days after ``last`` from a dense ``store_id, batch_date, day_usd`` series."""
    last_lit = F.lit(last).cast("date")
    age = F.datediff(last_lit, F.col("batch_date"))
    level = daily.where(age < fit_days).groupBy("store_id").agg(
        F.percentile_approx("day_usd", 0.5, 10_000).alias("level")
    )
    overall = daily.groupBy("store_id").agg(
        F.percentile_approx("day_usd", 0.5, 10_000).alias("_median"),
        F.count(F.lit(1)).alias("history_days"),
    )
    by_weekday = daily.groupBy("store_id", _weekday(F.col("batch_date")).alias("weekday")).agg(
        F.percentile_approx("day_usd", 0.5, 10_000).alias("_wmedian"), F.count(F.lit(1)).alias("_wdays")
    )
    raw = F.when(F.col("_median") > 0, F.col("_wmedian") / F.col("_median")).otherwise(F.lit(1.0))
    factors = by_weekday.join(overall, "store_id").select(
        "store_id",
        "weekday",
        "history_days",
        ((F.col("_wdays") * raw + F.lit(WEEKDAY_SHRINK)) / (F.col("_wdays") + F.lit(WEEKDAY_SHRINK))).alias(
            "factor"
        ),
    )
    ahead = level.select(
        "store_id", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ).withColumn("batch_date", F.date_add(last_lit, F.col("horizon")))
    ahead = ahead.withColumn("weekday", _weekday(F.col("batch_date")))
    return ahead.join(factors, ["store_id", "weekday"]).select(
        "store_id",
        "batch_date",
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias("forecast_usd"),
        F.col("history_days").cast("int").alias("history_days"),
    )


def forecast_store_daily_revenue(spark: SparkSession, folder: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast each store's US dollar revenue for the ``horizon`` days after the last batch day."""
    report, first, last = sales_report(spark, folder)
    return forecast_daily(daily_store_revenue(report, first, last), last, horizon)

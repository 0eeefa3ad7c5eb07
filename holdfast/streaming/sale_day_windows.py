"""Landed rows and units per store and UTC day of sale, in event-time windows.

A row is too late when its sale day is more than ``LATE_DAYS`` days before the
batch day that carried it; such rows are not counted and go to a side output.
The per-day aggregates are kept as state until the watermark, which trails the
newest sale day by one day more, passes them: rows up to and including
``LATE_DAYS`` days late still find their window open.  Updated aggregates of each micro-batch are appended to a
log keyed by batch id; the newest value of each key is the result.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.calendar import utc_date
from holdfast.session import work_folder
from holdfast.streaming.common import run_to_end, table_stream

LATE_DAYS = 3


def on_time(stream: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    return stream.where(
        F.col("sale_date").isNotNull()
        & (F.datediff(F.col("batch_date"), utc_date("sale_date")) <= late_days)
    )


def too_late(stream: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    return stream.where(
        F.col("sale_date").isNotNull()
        & (F.datediff(F.col("batch_date"), utc_date("sale_date")) > late_days)
    )


def day_windows(stream: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Streaming aggregate per (sale_day, store_id) with a watermark on the sale day."""
    rows = on_time(stream, late_days).withColumn("sale_day", utc_date("sale_date"))
    # A sale dated in the future counts as of its batch day here, or it would close the windows of all others.
    rows = rows.withColumn("_day_ts", F.least("sale_day", "batch_date").cast("timestamp"))
    return (
        rows.withWatermark("_day_ts", f"{late_days + 1} days")
        .groupBy("_day_ts", "sale_day", "store_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("quantity_sold").cast("long")).alias("units"),
            F.count(F.when(F.col("quantity_sold").isNull() | F.col("vendor_id").isNull(), 1)).alias(
                "incomplete"
            ),
        )
        .withColumn("seen_day", F.to_date("_day_ts"))
        .drop("_day_ts")
    )


def latest_values(log: DataFrame) -> DataFrame:
    """The newest emitted aggregates of each (sale_day, store_id), added up over the days they came for."""
    counts = ["rows", "units", "incomplete"]
    newest = F.max(F.struct("_batch", *counts)).alias("newest")
    newest = log.groupBy("sale_day", "store_id", "seen_day").agg(newest).select("sale_day", "store_id", "newest.*")
    return newest.groupBy("sale_day", "store_id").agg(*[F.sum(c).alias(c) for c in counts])


def stream_sales_day_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing table through the day windows; returns the final window values."""
    out = work_folder(spark, "sale-day-windows")
    source = table_stream(spark, folder, "sale_landing")

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/log/batch={batch_id}"
        )

    windows = (
        day_windows(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoint_windows")
        .foreachBatch(append_updates)
        .trigger(availableNow=True)
        .start()
    )
    late = (
        too_late(source)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint_late")
        .option("path", f"{out}/late_rows")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(windows)
    run_to_end(late)
    log = spark.read.parquet(f"{out}/log")
    return latest_values(log.withColumn("_batch", F.col("_batch").cast("long"))).select(
        "sale_day", "store_id", "rows", "units", "incomplete"
    )

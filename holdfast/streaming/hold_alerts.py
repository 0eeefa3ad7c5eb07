"""Alert when a sale has sat on hold through three consecutive batch days.

Runs inside the streamed refinement: after the days of a micro-batch are
refined, alerts of those days are derived from the stored snapshots and each
day's alerts replace that day's folder, so an alert is stored once even when a
batch is retried or a day is rerun.  A sale alerts on day D when it is in the
snapshots of D, D-1 and D-2 but not of D-3.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.plans.history import held_since
from holdfast.streaming.common import day_list
from holdfast.streaming.refine_stream import HOLD_DIR, StreamedRefinement, run_streamed_refinement

ALERT_DIR = "alerts"
CONSECUTIVE_DAYS = 3


def hold_alerts(snapshots: DataFrame, days: int = CONSECUTIVE_DAYS) -> DataFrame:
    """Alerts from snapshots (hold layout + batch_date): sale_id, alert_date, held_rows."""
    rows = snapshots.where(F.col("sale_id").isNotNull())
    per_day = rows.groupBy("sale_id", "batch_date").agg(F.count(F.lit(1)).alias("held_rows"))
    runs = held_since(per_day.select("sale_id", "batch_date"))
    alerts = runs.where(F.datediff("batch_date", "held_since") == days - 1)
    return alerts.join(per_day, ["sale_id", "batch_date"]).select(
        "sale_id", F.col("batch_date").alias("alert_date"), "held_rows"
    )


class AlertingRefinement(StreamedRefinement):
    def after_days(self, start: dt.date, end: dt.date) -> None:
        lookback = start - dt.timedelta(days=CONSECUTIVE_DAYS)
        snaps = self.zones.read_zone(HOLD_DIR).where(
            F.col("batch_date").between(F.lit(lookback).cast("date"), F.lit(end).cast("date"))
        )
        opening_day = self.first_day() - dt.timedelta(days=1)
        if lookback <= opening_day:
            snaps = snaps.unionByName(
                self.opening_hold.withColumn("batch_date", F.lit(opening_day).cast("date"))
            )
        alerts = hold_alerts(snaps).where(F.col("alert_date") >= F.lit(start).cast("date"))
        self.zones.write_days(
            ALERT_DIR, alerts.withColumnRenamed("alert_date", "batch_date"), day_list(start, end)
        )

    def first_day(self) -> dt.date:
        return self.processed_days()[0]

    def alerts(self) -> DataFrame:
        if not self.zones.written_days(ALERT_DIR):
            return self.spark.createDataFrame([], "sale_id STRING, alert_date DATE, held_rows BIGINT")
        return self.zones.read_zone(ALERT_DIR).select(
            "sale_id", F.col("batch_date").alias("alert_date"), "held_rows"
        )


def stream_hold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing table through the refinement and return every stored alert."""
    return run_streamed_refinement(spark, folder, AlertingRefinement).alerts()

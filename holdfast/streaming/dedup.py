"""Drop landing rows repeated unchanged in the stream (a dump uploaded twice).

Each micro-batch keeps its distinct whole rows that are not stored yet.  The
stored rows of the batch days that it carries are all it compares with, so
nothing is kept in memory for a day once its rows are in, and a row that comes
late, or a dump that is sent again weeks later, is still judged rightly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans.landing_audits import LANDING_ALL
from holdfast.session import work_folder
from holdfast.sources.zones import is_directory
from holdfast.streaming.common import run_to_end, table_stream


def stored_rows(spark: SparkSession, out: str) -> DataFrame:
    """All rows kept so far, with the micro-batch that brought them."""
    path = f"{out.rstrip('/')}/rows"
    rows = spark.read.option("basePath", path).parquet(path)
    return rows.withColumn("batch_date", F.col("batch_date").cast("date"))


def start_dedup(stream: DataFrame, out: str) -> StreamingQuery:
    """Write each distinct whole landing row once under ``out``, by batch day.

    A micro-batch that runs again after a stop replaces what it wrote.
    """

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*LANDING_ALL).distinct()
        if is_directory(spark, f"{out}/rows"):
            days = [r[0] for r in rows.select("batch_date").distinct().collect()]
            seen = stored_rows(spark, out).where(F.col("batch_date").isin(days) & (F.col("_batch") != batch_id))
            seen = seen.select(*[F.col(c).alias(f"_seen_{c}") for c in LANDING_ALL])
            same = [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in LANDING_ALL]
            rows = rows.join(seen, same, "left_anti")
        rows.hint("rebalance", "batch_date").write.mode("overwrite").partitionBy("batch_date").parquet(
            f"{out}/rows/_batch={batch_id}"
        )

    return (
        stream.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(keep_new)
        .trigger(availableNow=True)
        .start()
    )


def stream_landing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing table through the dedup and return what is stored."""
    out = work_folder(spark, "landing-dedup")
    run_to_end(start_dedup(table_stream(spark, folder, "sale_landing"), out))
    return stored_rows(spark, out).select(*LANDING_ALL)

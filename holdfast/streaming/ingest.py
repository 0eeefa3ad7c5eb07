"""Ingest raw store dump files as they arrive.

Files under ``<source>/Sales_Landing/SalesDump_<ddMMyyyy>/<store>.dat`` are
read as a file stream, one whole file per row, so line numbers are exact.
Each micro-batch is parsed with the declared landing schema
(``holdfast.sources.dumps``); parsed rows go to the landing zone and failing
lines, with their reason, to a rejects table, both partitioned by batch day
and store.  A file is one store's dump of one day, so replacing its
(batch_date, store_id) partition makes a redelivered file yield its rows
once.  The stream's checkpoint records which files were read, so a restart
reads none twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources.dumps import (
    SCANNED_COLUMNS,
    batch_day_from_path,
    file_lines,
    scan_lines,
    store_from_path,
    validate_lines,
)

# A corrected dump is sent to an arrival folder of its own, as ``<arrival>/Sales_Landing/...``,
# because a file stream reads no path twice.
DUMP_GLOB = "{Sales_Landing,*/Sales_Landing}/SalesDump_*/*.dat"
LANDING_DIR = "landing"
REJECTS_DIR = "rejects"


def dump_file_stream(spark: SparkSession, source_root: str) -> DataFrame:
    """Whole dump files as a stream: ``_file`` (full path) and ``value`` (the text)."""
    return (
        spark.readStream.format("text")
        .option("wholetext", True)
        .load(f"{source_root.rstrip('/')}/{DUMP_GLOB}")
        .select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_sent"), "value")
    )


def newest_files(files: DataFrame) -> DataFrame:
    """The file sent last for each dump of a micro-batch."""
    dump = F.regexp_extract("_file", r"Sales_Landing/.*$", 0)
    newest = files.groupBy(dump.alias("_dump")).agg(F.max(F.struct("_sent", "_file", "value")).alias("_newest"))
    return newest.select("_newest._file", "_newest.value")


def _write_partitions(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date", "store_id")
        .parquet(path)
    )


def start_ingest(spark: SparkSession, source_root: str, out_root: str, checkpoint: str) -> StreamingQuery:
    out = out_root.rstrip("/")

    def handle_batch(files: DataFrame, batch_id: int) -> None:
        lines = file_lines(newest_files(files)).persist()
        _write_partitions(scan_lines(lines).select(*SCANNED_COLUMNS), f"{out}/{LANDING_DIR}")
        rejects = validate_lines(lines).withColumn("batch_date", batch_day_from_path(F.col("path")))
        _write_partitions(rejects.withColumn("store_id", store_from_path(F.col("path"))), f"{out}/{REJECTS_DIR}")
        lines.unpersist()

    return (
        dump_file_stream(spark, source_root)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )


def read_landing_zone(spark: SparkSession, out_root: str) -> DataFrame:
    path = f"{out_root.rstrip('/')}/{LANDING_DIR}"
    return (
        spark.read.option("basePath", path)
        .parquet(path)
        .withColumn("batch_date", F.col("batch_date").cast("date"))
        .select(*SCANNED_COLUMNS)
    )


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    path = f"{out_root.rstrip('/')}/{REJECTS_DIR}"
    return spark.read.option("basePath", path).parquet(path).select("path", "line_no", "line", "reason")

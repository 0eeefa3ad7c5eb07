"""Consecutive numbers for the rows of a large table, without one task that sees them all."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.session import materialize

#: ``monotonically_increasing_id`` counts a partition's rows in its lower bits.
PARTITION_BITS = 33


def number_in_place(df: DataFrame, column: str = "number") -> DataFrame:
    """Number the rows from 0 in the order of the partitions and of the rows in them.

    The rows are stored once with their place.  The sizes of the partitions, one row
    each, are added up on the driver, and the sum of those before a partition is added
    to the places of its rows.
    """
    placed = materialize(df.withColumn(column, F.monotonically_increasing_id()), "numbered")
    partition = F.shiftright(column, PARTITION_BITS)
    sizes = placed.groupBy(partition.alias("partition")).agg(F.count("*").alias("rows")).collect()
    before, starts = 0, []
    for part, rows in sorted(sizes):
        starts.append((part, before - (part << PARTITION_BITS)))
        before += rows
    shifts = df.sparkSession.createDataFrame(starts, "partition long, shift long")
    shifted = placed.join(F.broadcast(shifts), partition == F.col("partition"))  # one row a partition
    return shifted.withColumn(column, F.col(column) + F.col("shift")).select(*placed.columns)


def number_by(df: DataFrame, *order: str, column: str = "number") -> DataFrame:
    """Number the rows from 0 in ascending order of some columns, nulls first.

    Rows equal in all of them get different numbers in any order.  No key can crowd a
    task if the last column tells rows apart.
    """
    return number_in_place(df.repartitionByRange(*order).sortWithinPartitions(*order), column)

from pyspark.sql import functions as F

from holdfast.operators.numbering import number_by


def test_numbers_follow_the_order(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("key"), F.when(F.col("id") % 5 > 0, F.crc32(F.col("id").cast("string").cast("binary"))).alias("lot"))
    got = number_by(rows.repartition(13), "key", "lot").orderBy("number").collect()
    assert [r.number for r in got] == list(range(5000))
    keys = [(r.key, r.lot is not None, r.lot or 0) for r in got]
    assert keys == sorted(keys)
    assert number_by(rows.limit(0), "key").count() == 0

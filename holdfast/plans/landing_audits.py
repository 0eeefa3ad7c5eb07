"""Data-quality audits of the landed till rows.

These read ``sale_landing`` directly (no hold chain) and are plain grouped
aggregates, so each comes with a SQL statement of the same result over the
tables registered as views; tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.calendar import utc_date
from holdfast.functions.text import clean
from holdfast.sources.tables import read_table

LANDING_ALL = [
    "sale_id",
    "product_id",
    "quantity_sold",
    "vendor_id",
    "sale_date",
    "sale_amount",
    "sale_currency",
    "batch_date",
    "store_id",
    "line_no",
]

#: Landing rows that one task compares with each other.
ROWS_A_TASK = 500_000


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_landing")


def _count_if(cond: Column, name: str) -> Column:
    return F.count(F.when(cond, 1)).alias(name)


def landing_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch day and store: rows, distinct rows, missing values, distinct sales, incomplete rows.

    Equal rows are counted first, then the rows of each sale, then those of the dump, so no
    row is copied for each kind of distinct count.  The number of tasks grows with the
    landing, so the memory of each does not.
    """
    landing = _landing(spark, folder)
    placed = landing.repartition(1 + landing.count() // ROWS_A_TASK, "batch_date", "store_id", "sale_id")
    rows = placed.groupBy(*LANDING_ALL).agg(F.count(F.lit(1)).alias("rows"))
    found = {
        "null_sale_id": clean("sale_id").isNull(),
        "null_quantity": F.col("quantity_sold").isNull(),
        "null_vendor": clean("vendor_id").isNull(),
        "null_product": clean("product_id").isNull(),
        "null_currency": clean("sale_currency").isNull(),
        "null_sale_date": F.col("sale_date").isNull(),
        "incomplete": F.col("quantity_sold").isNull() | clean("vendor_id").isNull(),
    }
    sales = rows.groupBy("batch_date", "store_id", "sale_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(F.when(wanted, F.col("rows")).otherwise(0)).alias(name) for name, wanted in found.items()],
    )
    total = {name: F.sum(name).alias(name) for name in ("rows", "distinct_rows", *found)}
    incomplete = total.pop("incomplete")
    return sales.groupBy("batch_date", "store_id").agg(
        *total.values(), F.count("sale_id").alias("distinct_sales"), incomplete
    )


LANDING_QUALITY_PROFILE_SQL = """
SELECT batch_date, store_id,
       count(*) AS rows,
       count(DISTINCT (sale_id, product_id, quantity_sold, vendor_id, sale_date, sale_amount,
                       sale_currency, batch_date, store_id, line_no)) AS distinct_rows,
       count(*) FILTER (WHERE nullif(trim(sale_id), '') IS NULL) AS null_sale_id,
       count(*) FILTER (WHERE quantity_sold IS NULL) AS null_quantity,
       count(*) FILTER (WHERE nullif(trim(vendor_id), '') IS NULL) AS null_vendor,
       count(*) FILTER (WHERE nullif(trim(product_id), '') IS NULL) AS null_product,
       count(*) FILTER (WHERE nullif(trim(sale_currency), '') IS NULL) AS null_currency,
       count(*) FILTER (WHERE sale_date IS NULL) AS null_sale_date,
       count(DISTINCT sale_id) AS distinct_sales,
       count(*) FILTER (WHERE quantity_sold IS NULL OR nullif(trim(vendor_id), '') IS NULL) AS incomplete
FROM sale_landing
GROUP BY batch_date, store_id
"""


def exact_duplicate_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole landing rows that arrived more than once unchanged, with their number of copies."""
    landing = _landing(spark, folder)
    return (
        landing.groupBy(*LANDING_ALL)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


EXACT_DUPLICATE_LANDING_ROWS_SQL = """
SELECT sale_id, product_id, quantity_sold, vendor_id, sale_date, sale_amount, sale_currency,
       batch_date, store_id, line_no, count(*) AS copies
FROM sale_landing
GROUP BY ALL
HAVING count(*) > 1
"""

LATE_AFTER_DAYS = 7


def late_arriving_sales(spark: SparkSession, folder: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Landing rows whose sale happened more than ``days`` days before its batch day."""
    landing = _landing(spark, folder)
    lag = F.datediff(F.col("batch_date"), utc_date("sale_date"))
    return (
        landing.where(F.col("sale_date").isNotNull())
        .select("sale_id", "store_id", "batch_date", "sale_date", lag.alias("lag_days"))
        .where(F.col("lag_days") > days)
    )


LATE_ARRIVING_SALES_SQL = """
SELECT sale_id, store_id, batch_date, sale_date,
       CAST(date_diff('day', CAST(timezone('UTC', sale_date) AS DATE), batch_date) AS INTEGER) AS lag_days
FROM sale_landing
WHERE sale_date IS NOT NULL
  AND date_diff('day', CAST(timezone('UTC', sale_date) AS DATE), batch_date) > 7
"""

BULK_QUANTITY = 1000


def quantity_outliers(spark: SparkSession, folder: str, bulk: int = BULK_QUANTITY) -> DataFrame:
    """Returns, zero quantities and bulk quantities per store: rows, units and distinct sales."""
    landing = _landing(spark, folder)
    q = F.col("quantity_sold")
    kind = F.when(q < 0, "return").when(q == 0, "zero").when(q > bulk, "bulk")
    return (
        landing.where(q.isNotNull())
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .groupBy("store_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(q.cast("long")).alias("units"),
            F.countDistinct("sale_id").alias("sales"),
        )
    )


QUANTITY_OUTLIERS_SQL = """
SELECT store_id, kind, count(*) AS rows, sum(quantity_sold)::BIGINT AS units,
       count(DISTINCT sale_id) AS sales
FROM (SELECT *, CASE WHEN quantity_sold < 0 THEN 'return' WHEN quantity_sold = 0 THEN 'zero'
                     WHEN quantity_sold > 1000 THEN 'bulk' END AS kind
      FROM sale_landing WHERE quantity_sold IS NOT NULL)
WHERE kind IS NOT NULL
GROUP BY store_id, kind
"""


def sale_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: till amounts checked against price x quantity, mismatches and totals."""
    landing = _landing(spark, folder)
    products = read_table(spark, folder, "product_list")
    rows = landing.where(
        F.col("quantity_sold").isNotNull() & F.col("vendor_id").isNotNull() & F.col("sale_amount").isNotNull()
    ).select("store_id", clean("product_id").alias("_pid"), "quantity_sold", "sale_amount")
    prices = products.where(F.col("product_price").isNotNull()).select(
        clean("product_id").alias("_pid"), "product_price"
    )
    paired = rows.join(prices, "_pid").withColumn(
        "computed", F.col("product_price").cast("long") * F.col("quantity_sold").cast("long")
    )
    return paired.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.col("sale_amount") != F.col("computed").cast("double"), 1)).alias("mismatched"),
        F.sum("sale_amount").alias("sent_total"),
        F.sum("computed").cast("double").alias("computed_total"),
    )


SALE_AMOUNT_MISMATCH_SQL = """
WITH p AS (SELECT nullif(trim(product_id), '') AS pid, product_price FROM product_list
           WHERE product_price IS NOT NULL),
     l AS (SELECT store_id, nullif(trim(product_id), '') AS pid, quantity_sold, sale_amount
           FROM sale_landing
           WHERE quantity_sold IS NOT NULL AND vendor_id IS NOT NULL AND sale_amount IS NOT NULL)
SELECT store_id, count(*) AS checked,
       count(*) FILTER (WHERE sale_amount <> CAST(product_price AS BIGINT) * quantity_sold) AS mismatched,
       sum(sale_amount) AS sent_total,
       CAST(sum(CAST(product_price AS BIGINT) * quantity_sold) AS DOUBLE) AS computed_total
FROM l JOIN p ON l.pid = p.pid
GROUP BY store_id
"""


def incomplete_rate_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: rows losing the quantity, rows losing only the vendor, and their share."""
    landing = _landing(spark, folder)
    qty_missing = F.col("quantity_sold").isNull()
    vendor_missing = ~qty_missing & clean("vendor_id").isNull()
    agg = landing.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(qty_missing, "qty_missing"),
        _count_if(vendor_missing, "vendor_missing"),
    )
    return agg.withColumn(
        "incomplete_share", (F.col("qty_missing") + F.col("vendor_missing")) / F.col("rows")
    )


INCOMPLETE_RATE_BY_STORE_SQL = """
SELECT store_id, count(*) AS rows,
       count(*) FILTER (WHERE quantity_sold IS NULL) AS qty_missing,
       count(*) FILTER (WHERE quantity_sold IS NOT NULL AND nullif(trim(vendor_id), '') IS NULL)
         AS vendor_missing,
       (count(*) FILTER (WHERE quantity_sold IS NULL)
        + count(*) FILTER (WHERE quantity_sold IS NOT NULL AND nullif(trim(vendor_id), '') IS NULL))
         / count(*) AS incomplete_share
FROM sale_landing
GROUP BY store_id
"""


def missing_store_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Days strictly between a store's first and last dump on which it sent nothing."""
    landing = _landing(spark, folder)
    sent = landing.select("store_id", "batch_date").distinct()
    span = sent.groupBy("store_id").agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
    inner = span.where(F.datediff("hi", "lo") >= 2).select(
        "store_id",
        F.explode(
            F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1), F.expr("INTERVAL 1 DAY"))
        ).alias("batch_date"),
    )
    return inner.join(sent, ["store_id", "batch_date"], "left_anti")


MISSING_STORE_DUMPS_SQL = """
WITH sent AS (SELECT DISTINCT store_id, batch_date FROM sale_landing),
     span AS (SELECT store_id, min(batch_date) AS lo, max(batch_date) AS hi FROM sent GROUP BY store_id),
     days AS (SELECT store_id, CAST(d AS DATE) AS batch_date
              FROM span, generate_series(lo + 1, hi - 1, INTERVAL 1 DAY) AS g(d)
              WHERE hi - lo >= 2)
SELECT store_id, batch_date FROM days
EXCEPT SELECT store_id, batch_date FROM sent
"""


def unknown_reference_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product, vendor and currency codes in landed sales that the lookup tables do not know."""
    kinds = {"product": "product_id", "vendor": "vendor_id", "currency": "sale_currency"}
    lists = {"product": ("product_list", "product_id"), "vendor": ("vendor_list", "vendor_id"), "currency": ("usd_rates", "currency_code")}
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), clean(col).alias("code")) for kind, col in kinds.items()])
    codes = _landing(spark, folder).select("batch_date", F.explode(pairs).alias("_pair"))
    counted = codes.where(F.col("_pair.code").isNotNull()).groupBy("_pair.kind", "_pair.code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    )
    known = [read_table(spark, folder, table).select(F.lit(kind).alias("kind"), clean(key).alias("code")) for kind, (table, key) in lists.items()]
    return counted.join(known[0].unionByName(known[1]).unionByName(known[2]), ["kind", "code"], "left_anti")


UNKNOWN_REFERENCE_CODES_SQL = """
WITH codes AS (
  SELECT 'product' AS kind, nullif(trim(product_id), '') AS code, batch_date FROM sale_landing
  UNION ALL SELECT 'vendor', nullif(trim(vendor_id), ''), batch_date FROM sale_landing
  UNION ALL SELECT 'currency', nullif(trim(sale_currency), ''), batch_date FROM sale_landing
), known AS (
  SELECT 'product' AS kind, nullif(trim(product_id), '') AS code FROM product_list
  UNION SELECT 'vendor', nullif(trim(vendor_id), '') FROM vendor_list
  UNION SELECT 'currency', nullif(trim(currency_code), '') FROM usd_rates
)
SELECT kind, code, count(*) AS rows, min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM codes
WHERE code IS NOT NULL AND (kind, code) NOT IN (SELECT (kind, code) FROM known WHERE code IS NOT NULL)
GROUP BY kind, code
"""


# ---- sketches ----------------------------------------------------------------------------

# The sketch keeps up to 2^14 hashes a group.  A group with fewer distinct sales is
# counted exactly, and a larger one with a relative error of about 0.8%.
SKETCH_LOG_ENTRIES = 14


def approx_distinct_sales_per_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sales per store and day from a theta sketch of bounded memory."""
    # Sketches skip empty strings, which are ids like others; their hashes are not skipped.
    sale = F.when(F.col("sale_id").isNotNull(), F.xxhash64("sale_id"))
    sketch = F.theta_sketch_agg(sale, SKETCH_LOG_ENTRIES)
    found = _landing(spark, folder).groupBy("batch_date", "store_id").agg(sketch.alias("_sketch"))
    return found.select("batch_date", "store_id", F.theta_sketch_estimate("_sketch").cast("long").alias("est_sales"))


HEAVY_SHARE = 0.01


def approx_frequent_products(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Products carrying at least ``share`` of landed rows.

    A frequent-items pass (one scan, bounded memory) proposes at most 2/share
    candidates, among them every product with that share; only those are
    counted, and the share is applied to the counts.
    """
    landing = _landing(spark, folder).where(F.col("product_id").isNotNull()).select("product_id")
    total = landing.count()
    candidates = landing.freqItems(["product_id"], support=share / 2).first()[0]
    if total == 0 or not candidates:
        return spark.createDataFrame([], "product_id STRING, est_rows BIGINT")
    counted = (
        landing.where(F.col("product_id").isin(candidates))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    return counted.where(F.col("est_rows") >= F.lit(share * total))

"""The reporting warehouse: one fact row for each sale, beside tables of what its codes mean.

Both store feeds are loaded: typed dumps and those raw text lines that can be read as
landing rows.  They run through hold and release together.  Each sale's latest report
becomes its fact row, and products, vendors, currencies, stores and days get a row each
in tables of their own.  A load is checked before it is published: every code of a fact
row has to be in its table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.calendar import month_start, utc_date
from holdfast.operators.listings import latest_listings
from holdfast.operators.report import latest_per_sale
from holdfast.plans.pipeline import usd_extract
from holdfast.plans.raw_dumps import read_pos_lines
from holdfast.plans.replay import replay
from holdfast.session import materialize, work_folder
from holdfast.sources.dumps import line_failure, scan_lines, validate_lines
from holdfast.sources.table_store import TableStore
from holdfast.sources.tables import Dimensions, batch_day_range, clean_landing, read_sales_tables

FACT = ["sale_id", "store_id", "product_id", "vendor_id", "currency_code", "sale_day", "batch_date", "quantity_sold", "sale_amount", "amount_usd"]
#: For each code column of the fact table, the table that explains it and its key there.
LOOKUPS = {
    "product_id": ("products", "product_id"),
    "vendor_id": ("vendors", "vendor_id"),
    "currency_code": ("currencies", "currency_code"),
    "store_id": ("stores", "store_id"),
    "sale_day": ("days", "day"),
    "batch_date": ("days", "day"),
}


def fact_rows(valid: DataFrame, dims: Dimensions) -> DataFrame:
    """The latest reported row of each sale; of several on one day, the greatest."""
    report = usd_extract(valid, dims).where("sale_id is not null")
    columns = {"currency_code": F.col("sale_currency"), "sale_day": utc_date("sale_date")}
    return latest_per_sale(report.select([columns.get(c, F.col(c)).alias(c) for c in FACT]))


def explaining_tables(facts: DataFrame, landing: DataFrame, dims: Dimensions) -> dict[str, DataFrame]:
    """A row for every listed product, vendor and currency, every store, and every day of a fact row."""
    day = F.explode(F.array_distinct(F.array("sale_day", "batch_date"))).alias("day")
    days = facts.select(day).where("day is not null").distinct()
    stores = landing.where("store_id is not null").groupBy("store_id")
    return {
        "products": dims.products,
        "vendors": dims.vendors,
        "currencies": dims.rates,
        "stores": stores.agg(F.min("batch_date").alias("first_dump"), F.max("batch_date").alias("last_dump")),
        "days": days.select("day", month_start("day").alias("month"), F.year("day").alias("year"), (F.weekday("day") + 1).alias("iso_weekday")),
    }


def check_codes(facts: DataFrame, tables: dict[str, DataFrame]) -> None:
    """Raise an error if a code or day of a fact row has no row, or several, in its table."""
    for column, (name, key) in LOOKUPS.items():
        rows = tables[name].groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
        used = facts.where(F.col(column).isNotNull()).select(column).distinct()
        wrong = used.join(rows, F.col(column) == F.col("_key"), "left").where("_rows is null or _rows > 1")
        if found := [str(r[0]) for r in wrong.select(column).limit(5).collect()]:
            raise ValueError(f"{column} of fact rows not found once in {name}: {', '.join(found)}")


def load_warehouse(store: TableStore, valid: DataFrame, landing: DataFrame, dims: Dimensions, rejects: DataFrame) -> None:
    """Write the fact table and its lookup tables, check them, then publish them together.

    ``valid`` are complete sales with ``store_id`` and ``batch_date``; ``dims`` has one
    listing for each code; ``rejects`` are raw lines to keep in quarantine.
    """
    written = store.write({"sales": fact_rows(valid, dims)})
    facts = store.read_stored(written["sales"])
    written |= store.write(explaining_tables(facts, landing, dims) | {"rejected_lines": rejects})
    check_codes(facts, {name: store.read_stored(entry) for name, entry in written.items()})
    store.publish(written)


def load_sales_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load both store feeds into the warehouse under ``root`` (a new folder, if not given); its fact table."""
    tables, lines = read_sales_tables(spark, folder), read_pos_lines(spark, folder)
    scanned = clean_landing(scan_lines(lines.where(line_failure().isNull())))
    landing = materialize(tables.clean_landing().unionByName(scanned).where("batch_date is not null"), "both-feeds")
    store = TableStore(spark, root or work_folder(spark, "warehouse"))
    first, last = batch_day_range(landing)
    valid = landing.limit(0)
    if first is not None:
        valid = replay(landing, tables.clean_opening_hold(), first, last, whole_hold=False).valid
    load_warehouse(store, valid, landing, latest_listings(tables.dimensions()), validate_lines(lines))
    return store.read("sales").select(*FACT)

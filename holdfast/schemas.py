"""Declared layouts of every table the pipeline reads or writes.

Files are bound by position, so each step ends with a ``select`` in the order
given here.  Every field is nullable: file scans do not enforce nullability and
the till data is dirty.
"""

from pyspark.sql import types as T

# Reasons written into the hold snapshot, quantity first when both are missing.
QTY_MISSING = "Qty Sold Missing"
VENDOR_MISSING = "Vendor ID Missing"

LANDING_DDL = (
    "sale_id STRING, product_id STRING, quantity_sold INT, vendor_id STRING, "
    "sale_date TIMESTAMP, sale_amount DOUBLE, sale_currency STRING"
)
HOLD_DDL = LANDING_DDL + ", hold_reason STRING"
PRODUCTS_DDL = (
    "product_id STRING, product_name STRING, product_price INT, "
    "product_price_currency STRING, product_updated_date TIMESTAMP"
)
VENDORS_DDL = (
    "vendor_id STRING, vendor_name STRING, vendor_add_street STRING, vendor_add_city STRING, "
    "vendor_add_state STRING, vendor_add_country STRING, vendor_add_zip STRING, "
    "vendor_updated_date TIMESTAMP"
)
RATES_DDL = (
    "currency STRING, currency_code STRING, exchange_rate FLOAT, currency_updated_date TIMESTAMP"
)

LANDING_COLUMNS = [
    "sale_id",
    "product_id",
    "quantity_sold",
    "vendor_id",
    "sale_date",
    "sale_amount",
    "sale_currency",
]
HOLD_COLUMNS = LANDING_COLUMNS + ["hold_reason"]
PRICED_COLUMNS = [
    "sale_id",
    "product_id",
    "product_name",
    "quantity_sold",
    "vendor_id",
    "sale_date",
    "sale_amount",
    "sale_currency",
]
RATE_COLUMNS = ["currency", "currency_code", "exchange_rate", "currency_updated_date"]
USD_COLUMNS = PRICED_COLUMNS + ["vendor_name"] + RATE_COLUMNS + ["amount_usd"]
REPORT_COLUMNS = PRICED_COLUMNS + ["vendor_name", "amount_usd"]
VENDOR_ADDRESS_COLUMNS = [
    "vendor_add_street",
    "vendor_add_city",
    "vendor_add_state",
    "vendor_add_country",
    "vendor_add_zip",
]
# Columns of a landing row that are not part of the sale itself but travel with
# it so reports can be cut by store.
LANDING_EXTRA_COLUMNS = ["batch_date", "store_id", "line_no"]


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "FLOAT": T.FloatType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def struct(ddl: str) -> T.StructType:
    """StructType of a flat ``name TYPE, ...`` column list (all fields nullable)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


LANDING_SCHEMA = struct(LANDING_DDL)
HOLD_SCHEMA = struct(HOLD_DDL)
REPORT_SCHEMA = struct(
    "sale_id STRING, product_id STRING, product_name STRING, quantity_sold INT, vendor_id STRING, "
    "sale_date TIMESTAMP, sale_amount DOUBLE, sale_currency STRING, vendor_name STRING, "
    "amount_usd DOUBLE, batch_date DATE"
)

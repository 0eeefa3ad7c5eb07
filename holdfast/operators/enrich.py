"""Pricing and enrichment of complete sales.

* ``price``   joins the product list: adds the name and sets the amount to
  price x quantity.  The product's price currency is not consulted: the price
  is taken to be in the sale's currency.
* ``add_vendor`` joins the vendor list for the vendor name (and, on request,
  the address).
* ``add_usd`` joins the rate table and divides by units-per-dollar.

All joins are exact, case-sensitive inner joins on cleaned keys: a sale whose
product, vendor or currency is unknown is dropped here (see
``enrichment_drops`` for the audit), and a key listed twice in a lookup
multiplies the sale's rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.money import amount_usd, line_amount
from holdfast.schemas import RATE_COLUMNS, VENDOR_ADDRESS_COLUMNS


def price(valid: DataFrame, products: DataFrame, keep_price_currency: bool = False) -> DataFrame:
    """Add ``product_name`` after ``product_id`` and set ``sale_amount`` to price x quantity.

    Extra columns of ``valid`` are kept after the priced layout.
    """
    lookup_cols = [
        F.col("product_id").alias("_p_id"),
        F.col("product_name"),
        F.col("product_price"),
    ]
    if keep_price_currency:
        lookup_cols.append(F.col("product_price_currency"))
    lookup = products.where(F.col("product_id").isNotNull()).select(*lookup_cols)
    joined = valid.join(lookup, F.col("product_id") == F.col("_p_id"), "inner")
    out = []
    for c in valid.columns:
        if c == "sale_amount":
            out.append(line_amount(F.col("product_price"), F.col("quantity_sold")).alias(c))
        else:
            out.append(F.col(c))
        if c == "product_id":
            out.append(F.col("product_name"))
    if keep_price_currency:
        out.append(F.col("product_price_currency"))
    return joined.select(*out)


def add_vendor(priced: DataFrame, vendors: DataFrame, with_address: bool = False) -> DataFrame:
    """Append ``vendor_name`` (and the five address columns when asked)."""
    cols = [F.col("vendor_id").alias("_v_id"), F.col("vendor_name")]
    if with_address:
        cols += [F.col(c) for c in VENDOR_ADDRESS_COLUMNS]
    lookup = vendors.select(*cols)
    joined = priced.join(lookup, F.col("vendor_id") == F.col("_v_id"), "inner")
    return joined.drop("_v_id")


def add_usd(df: DataFrame, rates: DataFrame, keep_rate_columns: bool = True) -> DataFrame:
    """Append the matched rate row and ``amount_usd`` = sale_amount / exchange_rate."""
    lookup = rates.select(*RATE_COLUMNS).withColumn("_r_code", F.col("currency_code"))
    joined = df.join(lookup, F.col("sale_currency") == F.col("_r_code"), "inner")
    joined = joined.withColumn("amount_usd", amount_usd(F.col("sale_amount"), F.col("exchange_rate")))
    drop = ["_r_code"] + ([] if keep_rate_columns else RATE_COLUMNS)
    return joined.drop(*drop)


def listed(valid: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame) -> DataFrame:
    """Valid rows whose product, vendor and currency are all listed: those the enrichment keeps."""
    rows = valid
    for column, lookup, key in (("product_id", products, "product_id"), ("vendor_id", vendors, "vendor_id"), ("sale_currency", rates, "currency_code")):
        rows = rows.join(lookup.select(F.col(key).alias("_listed")), F.col(column) == F.col("_listed"), "left_semi")
    return rows


def drop_reasons(valid: DataFrame, products: DataFrame, vendors: DataFrame, rates: DataFrame) -> DataFrame:
    """Valid rows the enrichment drops, with the first lookup that fails.

    ``reason`` is ``unknown product`` (null or unlisted product id), else
    ``unknown vendor``, else ``unknown currency``.  Each lookup is reduced to
    its distinct keys first, so the check never multiplies rows.
    """

    def keys(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.where(F.col(col).isNotNull()).select(F.col(col).alias(f"_{flag}")).distinct()

    tagged = (
        valid.join(keys(products, "product_id", "p"), F.col("product_id") == F.col("_p"), "left")
        .join(keys(vendors, "vendor_id", "v"), F.col("vendor_id") == F.col("_v"), "left")
        .join(keys(rates, "currency_code", "c"), F.col("sale_currency") == F.col("_c"), "left")
    )
    reason = (
        F.when(F.col("_p").isNull(), F.lit("unknown product"))
        .when(F.col("_v").isNull(), F.lit("unknown vendor"))
        .when(F.col("_c").isNull(), F.lit("unknown currency"))
    )
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_p", "_v", "_c")

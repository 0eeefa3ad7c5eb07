"""The enrichment chain shared by the one-day and multi-day jobs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import enrich
from holdfast.operators.refine import KEEP_ALL
from holdfast.plans.replay import Replay, replay
from holdfast.schemas import (
    LANDING_COLUMNS,
    PRICED_COLUMNS,
    REPORT_COLUMNS,
    USD_COLUMNS,
    VENDOR_ADDRESS_COLUMNS,
)
from holdfast.sources.tables import Dimensions, SalesTables, batch_day_range, read_sales_tables


def usd_extract(valid: DataFrame, dims: Dimensions, with_address: bool = False) -> DataFrame:
    """Price valid rows, add the vendor and the US dollar amount.

    Output: the 14 USD-extract columns, then the extra columns of ``valid``
    (batch_date, store_id, ...), then the vendor address when asked.
    """
    extras = [c for c in valid.columns if c not in LANDING_COLUMNS]
    priced = enrich.price(valid, dims.products)
    with_vendor = enrich.add_vendor(priced, dims.vendors, with_address=with_address)
    usd = enrich.add_usd(with_vendor, dims.rates)
    address = VENDOR_ADDRESS_COLUMNS if with_address else []
    return usd.select(*USD_COLUMNS, *extras, *address)


def priced_zone(valid: DataFrame, dims: Dimensions) -> DataFrame:
    extras = [c for c in valid.columns if c not in LANDING_COLUMNS]
    return enrich.price(valid, dims.products).select(*PRICED_COLUMNS, *extras)


def report_rows(valid: DataFrame, dims: Dimensions, *extra: str, with_address: bool = False) -> DataFrame:
    """The ten report columns for valid rows, plus requested extra columns."""
    usd = usd_extract(valid, dims, with_address=with_address)
    address = VENDOR_ADDRESS_COLUMNS if with_address else []
    return usd.select(*REPORT_COLUMNS, *extra, *address)


def full_replay(
    spark: SparkSession, folder: str, policy: str = KEEP_ALL, whole_hold: bool = True
) -> tuple[Replay, Dimensions, SalesTables]:
    """Replay every batch day of a folder's landing from its opening hold.

    ``whole_hold`` is as for ``replay``.
    """
    tables = read_sales_tables(spark, folder)
    first, last = batch_day_range(tables.landing)
    result = replay(tables.clean_landing(), tables.clean_opening_hold(), first, last, policy, whole_hold)
    return result, tables.dimensions(), tables


def replay_report(
    spark: SparkSession, folder: str, *extra: str, policy: str = KEEP_ALL, with_address: bool = False
) -> DataFrame:
    """R: the report rows of every replayed day with ``batch_date`` (and extra columns)."""
    result, dims, _ = full_replay(spark, folder, policy, whole_hold=False)
    return report_rows(result.valid, dims, "batch_date", *extra, with_address=with_address)

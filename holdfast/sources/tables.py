"""Readers for the typed Parquet tables of the sales domain.

A folder holds one ``<name>.parquet`` per table.  Readers return lazy
DataFrames, so column pruning and filters reach the Parquet scan.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.text import clean_columns
from holdfast.schemas import HOLD_COLUMNS, LANDING_COLUMNS, LANDING_EXTRA_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Dimensions:
    """The three undated lookup tables, strings cleaned."""

    products: DataFrame
    vendors: DataFrame
    rates: DataFrame


@dataclass(frozen=True)
class SalesTables:
    """Raw tables of one folder."""

    landing: DataFrame
    opening_hold: DataFrame
    products: DataFrame
    vendors: DataFrame
    rates: DataFrame

    def dimensions(self) -> Dimensions:
        return Dimensions(
            products=clean_columns(self.products),
            vendors=clean_columns(self.vendors),
            rates=clean_columns(self.rates),
        )

    def clean_landing(self) -> DataFrame:
        return clean_landing(self.landing)

    def clean_opening_hold(self) -> DataFrame:
        return clean_columns(self.opening_hold.select(*HOLD_COLUMNS))


def read_sales_tables(spark: SparkSession, folder: str) -> SalesTables:
    return SalesTables(
        landing=read_table(spark, folder, "sale_landing"),
        opening_hold=read_table(spark, folder, "hold_opening"),
        products=read_table(spark, folder, "product_list"),
        vendors=read_table(spark, folder, "vendor_list"),
        rates=read_table(spark, folder, "usd_rates"),
    )


def clean_landing(landing: DataFrame) -> DataFrame:
    """Landing rows in layout order plus batch day, store and line, strings cleaned."""
    extra = [c for c in LANDING_EXTRA_COLUMNS if c in landing.columns]
    return clean_columns(landing.select(*LANDING_COLUMNS, *extra))


def batch_day_range(landing: DataFrame) -> tuple:
    """First and last batch day present in a landing table (one small aggregate)."""
    row = landing.agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi")).first()
    return row["lo"], row["hi"]

"""Money arithmetic of the pricing and conversion steps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: Column, quantity: Column) -> Column:
    """Price times quantity, exact in 64 bits and returned as a double.

    Both factors are 32-bit in the source layouts; the product can pass 2^31
    for bulk sales, so it is widened before multiplying.
    """
    return (price.cast("long") * quantity.cast("long")).cast("double")


def amount_usd(amount: Column, rate: Column) -> Column:
    """Local amount divided by units-per-dollar, rounded half up to cents.

    The 32-bit rate is widened exactly to double.  A null or zero rate gives a
    null amount rather than an error, so the row stays in the report.
    """
    return F.round(F.try_divide(amount.cast("double"), rate.cast("double")), 2)

"""Column expressions shared by the operators; all run inside the JVM."""

from holdfast.functions.calendar import month_start, utc_date, utc_hour, utc_iso_weekday
from holdfast.functions.money import amount_usd, line_amount
from holdfast.functions.text import clean, clean_columns

__all__ = [
    "amount_usd",
    "clean",
    "clean_columns",
    "line_amount",
    "month_start",
    "utc_date",
    "utc_hour",
    "utc_iso_weekday",
]

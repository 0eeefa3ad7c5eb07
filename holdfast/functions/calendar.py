"""Calendar parts of a timestamp taken in UTC, independent of the session time zone.

The arithmetic works on microseconds since the epoch, so a report gives the
same day, hour and weekday whatever ``spark.sql.session.timeZone`` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_EPOCH = "1970-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_days(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 in UTC."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_add(F.lit(_EPOCH).cast("date"), utc_days(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of the instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_iso_weekday(ts: Column | str) -> Column:
    """ISO day of week in UTC: 1 Monday to 7 Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_days(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")

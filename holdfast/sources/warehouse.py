"""Warehouse sink: append a day's report to a table over JDBC.

The connection URL, user and password come from the caller.  The table is
created on the first append (ten report columns, nullable) and is never
replaced, so running a day twice stores its rows twice.
"""

from pyspark.sql import DataFrame

from holdfast.schemas import REPORT_COLUMNS

REPORT_TABLE = "sales_report"


def append_report(
    report: DataFrame,
    url: str,
    user: str | None = None,
    password: str | None = None,
    table: str = REPORT_TABLE,
    driver: str | None = None,
) -> None:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    report.select(*REPORT_COLUMNS).write.mode("append").jdbc(url, table, properties=props)


def read_report(spark, url: str, user: str | None = None, password: str | None = None,
                table: str = REPORT_TABLE, driver: str | None = None) -> DataFrame:
    props = {k: v for k, v in (("user", user), ("password", password), ("driver", driver)) if v is not None}
    return spark.read.jdbc(url, table, properties=props)

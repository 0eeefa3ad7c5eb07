"""holdfast: a Spark-native daily retail sales pipeline.

Point-of-sale rows arrive once per business day.  A sale without a quantity or
a vendor is put on hold; a later batch that supplies the missing value releases
it.  Complete sales are priced from the product list, joined to the vendor
list, converted to US dollars and published as a per-sale report.

Everything is expressed with the DataFrame API so Catalyst plans the joins and
shuffles:

* ``holdfast.functions``  column expressions (cleaning, parsing, money, calendar)
* ``holdfast.sources``    table readers, raw dump scanning, dated zones, sinks
* ``holdfast.operators``  hold/release, pricing, enrichment and report steps
* ``holdfast.plans``      one-day and multi-day jobs and the analytics built on them
* ``holdfast.streaming``  Structured Streaming versions of ingestion and refinement
"""

from holdfast.schemas import (
    HOLD_COLUMNS,
    LANDING_COLUMNS,
    PRICED_COLUMNS,
    REPORT_COLUMNS,
    USD_COLUMNS,
)

__all__ = [
    "HOLD_COLUMNS",
    "LANDING_COLUMNS",
    "PRICED_COLUMNS",
    "REPORT_COLUMNS",
    "USD_COLUMNS",
]

"""The daily batch job: one business day end to end, and a strict day-by-day runner.

For each day the job reads that day's landing and the previous day's hold
snapshot, then writes, in this order:

1. the valid zone (complete sales after hold release),
2. the priced zone (product name, amount = price x quantity),
3. the USD extract zone (vendor name, rate columns, amount in US dollars),
   and beside it the rejects zone: valid rows the enrichment dropped, with
   the lookup that failed,
4. the hold snapshot, which the next day reads.

A day's zones are published together, so a day whose snapshot is there is a
finished day: a stopped run resumes after the last such day and redoes an
unfinished day in full.  Published days replace earlier ones, so reruns never
duplicate rows.

``holdfast.plans.replay`` computes the same rows for a whole range of days in
far fewer Spark jobs; this runner is the operational form that keeps every
day's zones.
"""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import enrich
from holdfast.operators.refine import (
    COPIES,
    FROM_HOLD,
    KEEP_ALL,
    LATEST,
    DayRefinement,
    counted,
    is_complete,
    next_hold,
    pair_with_hold,
    refine_day,
)
from holdfast.plans.pipeline import priced_zone
from holdfast.plans.replay import BIT, bits_of, replay, with_bit
from holdfast.schemas import (
    HOLD_COLUMNS,
    HOLD_SCHEMA,
    LANDING_COLUMNS,
    PRICED_COLUMNS,
    REPORT_COLUMNS,
    USD_COLUMNS,
)
from holdfast.session import work_folder
from holdfast.sources import legacy, warehouse, zones
from holdfast.sources.tables import Dimensions, batch_day_range, read_sales_tables
from holdfast.sources.zones import ZoneStore


def usd_from_priced(priced: DataFrame, dims: Dimensions) -> DataFrame:
    extras = [c for c in priced.columns if c not in PRICED_COLUMNS]
    with_vendor = enrich.add_vendor(priced, dims.vendors)
    return enrich.add_usd(with_vendor, dims.rates).select(*USD_COLUMNS, *extras)


@contextmanager
def refined(landing_day: DataFrame, previous_hold: DataFrame, policy: str) -> Iterator[DayRefinement]:
    """A day's refinement whose pairs are worked out once and kept while it is stored."""
    result = refine_day(landing_day, previous_hold, policy)
    result.pairs.persist()
    try:
        yield result
    finally:
        result.pairs.unpersist()


def refine_and_store(
    store: ZoneStore,
    landing_day: DataFrame,
    previous_hold: DataFrame,
    day: dt.date,
    policy: str = KEEP_ALL,
) -> None:
    """Refine one day and publish its valid zone and its hold snapshot together."""
    with refined(landing_day, previous_hold, policy) as result, store.together():
        store.write_day(zones.VALID, day, result.counted_valid)
        store.write_day(zones.HOLD, day, result.counted_hold())


def run_day(
    store: ZoneStore,
    landing_day: DataFrame,
    previous_hold: DataFrame,
    dims: Dimensions,
    day: dt.date,
    policy: str = KEEP_ALL,
    stop_before_hold: bool = False,
) -> None:
    """Run one business day and publish all its zones at one moment.

    ``stop_before_hold`` ends the day before its snapshot is written, leaving it
    unfinished (used to exercise restarts).
    """
    store.reopen_from(zones.HOLD, day)
    with refined(landing_day, previous_hold, policy) as result, store.together() as written:
        store.write_day(zones.VALID, day, result.counted_valid)
        valid = store.read_day(zones.VALID, day, copies=True)
        store.write_day(zones.PRICED, day, priced_zone(valid, dims))
        priced = store.read_day(zones.PRICED, day, copies=True)
        store.write_day(zones.USD, day, usd_from_priced(priced, dims))
        store.write_day(zones.REJECTS, day, rejects(valid, dims))
        if stop_before_hold:
            written.clear()
            return
        store.write_day(zones.HOLD, day, result.counted_hold())


def enrich_days(store: ZoneStore, dims: Dimensions, first: dt.date, last: dt.date) -> None:
    """Store the priced, USD and rejects zones of a range of days from their valid zone."""
    days = _days(first, last)
    with store.together():
        valid = store.read_zone(zones.VALID, copies=True).where(_in_range(first, last))
        with store.in_place():
            store.write_days(zones.PRICED, priced_zone(valid, dims), days)
            priced = store.read_zone(zones.PRICED, copies=True).where(_in_range(first, last))
            store.write_days(zones.USD, usd_from_priced(priced, dims), days)
        store.write_days(zones.REJECTS, rejects(valid, dims), days)


def run_in_order(
    store: ZoneStore,
    landing: DataFrame,
    opening_hold: DataFrame,
    dims: Dimensions,
    first: dt.date,
    last: dt.date,
    policy: str = KEEP_ALL,
) -> None:
    """Refine days strictly in date order, each from the stored hold of the day before.

    The landing is first stored by day, so each day reads its own rows only.  Only the
    holds have to be worked out one after another; once they are stored, one job pairs
    the landing of all days with the holds before them for the valid zone, and the
    other zones follow.  A run that was stopped goes on after the last stored hold.
    """
    begin = first_unfinished_day(store, first, last)
    if begin is not None:
        store.reopen_from(zones.USD, begin)
        previous = opening_hold if begin == first else _hold_before(store, begin)
        _hold_in_order(store, landing, previous, begin, last, policy)
    enriched = set(store.written_days(zones.USD))
    missing = next((day for day in _days(first, last) if day not in enriched), None)
    if missing is not None:
        _enrich_from_holds(store, opening_hold, dims, first, missing, last)


def redo_in_order(store: ZoneStore, landing: DataFrame, dims: Dimensions, start: dt.date, last: dt.date, policy: str = KEEP_ALL) -> None:
    """Redo ``start`` .. ``last`` from the stored hold of the day before, and publish all days at one moment.

    Until then, and if the redo stops, readers see the days as they were.
    """
    previous = _hold_before(store, start)
    with store.together():
        _hold_in_order(store, landing, previous, start, last, policy)
        _enrich_from_holds(store, previous, dims, start, start, last)


def _hold_before(store: ZoneStore, day: dt.date) -> DataFrame:
    before = day - dt.timedelta(days=1)
    if not store.has_day(zones.HOLD, before):
        raise FileNotFoundError(f"hold snapshot of {before} is missing")
    return store.read_day(zones.HOLD, before, copies=True).select(*HOLD_COLUMNS, COPIES)


def _hold_in_order(store: ZoneStore, landing: DataFrame, previous: DataFrame, begin: dt.date, last: dt.date, policy: str) -> None:
    """Store the landing of a range of days, then their holds one after another."""
    with store.in_place():
        store.write_days(zones.LANDING, landing.where(_in_range(begin, last)), _days(begin, last))
    for day in _days(begin, last):
        store.write_day(zones.HOLD, day, next_hold(store.read_day(zones.LANDING, day), previous, policy))
        previous = store.read_day(zones.HOLD, day, copies=True)


def _enrich_from_holds(store: ZoneStore, opening_hold: DataFrame, dims: Dimensions, first: dt.date, begin: dt.date, last: dt.date) -> None:
    with store.together():
        with store.in_place():
            store.write_days(zones.VALID, valid_from_holds(store, opening_hold, first, begin, last), _days(begin, last))
        enrich_days(store, dims, begin, last)


def valid_from_holds(store: ZoneStore, opening_hold: DataFrame, first: dt.date, begin: dt.date, last: dt.date) -> DataFrame:
    """Complete sales of ``begin`` .. ``last``, from the stored landing and the hold of each day before.

    Rows whose sale is on none of the holds are complete or not as they are.  Only the
    others are shuffled, to pair them, and gathered by day again.
    """
    landing = store.read_zone(zones.LANDING).where(_in_range(begin, last))
    before = store.read_zone(zones.HOLD, copies=True).where(_in_range(begin - dt.timedelta(days=1), last - dt.timedelta(days=1)))
    before = before.select(*HOLD_COLUMNS, COPIES, F.date_add("batch_date", 1).alias("batch_date"))
    if begin == first:
        opening = counted(opening_hold).select(*HOLD_COLUMNS, COPIES, F.lit(first).alias("batch_date"))
        before = before.where(F.col("batch_date") > F.lit(first)).unionByName(opening)
    marked = with_bit(landing, bits_of(before.where(F.col("sale_id").isNotNull())))
    meets = F.col(BIT) & F.col("sale_id").isNotNull()
    alone = counted(marked.where(~meets & is_complete()).drop(BIT))
    pairs = pair_with_hold(marked.where(meets).drop(BIT), before, "batch_date").where(is_complete()).drop(FROM_HOLD)
    return alone.unionByName(pairs.hint("rebalance", "batch_date"))


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def first_unfinished_day(store: ZoneStore, first: dt.date, last: dt.date) -> dt.date | None:
    """The day after the last consecutive day, from ``first``, whose hold snapshot is complete."""
    done = set(store.written_days(zones.HOLD))
    return next((day for day in _days(first, last) if day not in done), None)


def run_days(
    store: ZoneStore,
    landing: DataFrame,
    opening_hold: DataFrame | None,
    dims: Dimensions,
    first: dt.date,
    last: dt.date,
    policy: str = KEEP_ALL,
    resume: bool = True,
    start: dt.date | None = None,
    empty_opening: bool = False,
) -> ZoneStore:
    """Run business days strictly in date order, each day's hold feeding the next.

    ``landing`` holds cleaned rows of any number of days with ``batch_date``.
    ``opening_hold`` is the snapshot of the day before ``first``; pass None with
    ``empty_opening=True`` to start from an explicitly empty hold.  With
    ``resume`` the run starts after the last day whose snapshot is complete.
    ``start`` forces a rerun from that day, reading the stored snapshot of the
    day before (used when a late dump arrives for a processed day).
    """
    if opening_hold is None and not empty_opening:
        raise ValueError("no opening hold: pass one, or request an empty opening hold")
    spark = store.spark
    opening = (
        counted(opening_hold).select(*HOLD_COLUMNS, COPIES)
        if opening_hold is not None
        else spark.createDataFrame([], HOLD_SCHEMA)
    )
    begin = start or (first_unfinished_day(store, first, last) if resume else first)
    if begin is None:
        return store
    for day in _days(begin, last):
        if day == first:
            previous = opening
        else:
            before = day - dt.timedelta(days=1)
            if not store.has_day(zones.HOLD, before):
                raise FileNotFoundError(f"hold snapshot of {before} is missing")
            previous = store.read_day(zones.HOLD, before, copies=True).select(*HOLD_COLUMNS, COPIES)
        landing_day = landing.where(F.col("batch_date") == F.lit(day).cast("date"))
        run_day(store, landing_day, previous, dims, day, policy)
    return store


def run_range(
    store: ZoneStore,
    landing: DataFrame,
    opening_hold: DataFrame | None,
    dims: Dimensions,
    first: dt.date,
    last: dt.date,
    policy: str = KEEP_ALL,
    empty_opening: bool = False,
) -> ZoneStore:
    """Compute ``first`` .. ``last`` with the keyed replay and store every day's zones.

    Same zones as ``run_days`` in a handful of Spark jobs instead of several
    per day.  All days count as unfinished from the start on and are published at
    one moment, so no reader sees old and new days mixed.  As there, a missing
    opening hold is an error unless an empty one is asked for.
    """
    if opening_hold is None and not empty_opening:
        raise ValueError("no opening hold: pass one, or request an empty opening hold")
    spark = store.spark
    store.reopen_from(zones.HOLD, first)
    opening = (
        counted(opening_hold).select(*HOLD_COLUMNS, COPIES)
        if opening_hold is not None
        else spark.createDataFrame([], HOLD_SCHEMA)
    )
    result = replay(landing, opening, first, last, policy)
    days = _days(first, last)
    with store.together():
        with store.in_place():
            store.write_days(zones.VALID, result.valid_by_day(), days)
            # A hold row is copied for each of its days only where it is written.
            store.write_days(zones.HOLD, result.counted_snapshots(), days)
        enrich_days(store, dims, first, last)
    result.discard()
    return store


def rerun_from(
    store: ZoneStore, landing: DataFrame, dims: Dimensions, start: dt.date, last: dt.date,
    policy: str = KEEP_ALL,
) -> ZoneStore:
    """Recompute ``start`` .. ``last`` from the stored snapshot of the day before ``start``.

    Used when a late dump arrives for a processed day: later days depend on it
    through the hold, so all of them are replaced; earlier days are untouched.
    """
    return run_range(store, landing, _hold_before(store, start), dims, start, last, policy)


def resume_range(
    store: ZoneStore,
    landing: DataFrame,
    opening_hold: DataFrame | None,
    dims: Dimensions,
    first: dt.date,
    last: dt.date,
    policy: str = KEEP_ALL,
) -> ZoneStore:
    """Continue a stopped run: redo everything after the last day whose snapshot is complete.

    A day whose zones were partly written but whose snapshot is missing is
    recomputed in full and its folders replaced, so no day is missing or doubled.
    """
    begin = first_unfinished_day(store, first, last)
    if begin is None:
        return store
    if begin == first:
        return run_range(store, landing, opening_hold, dims, first, last, policy)
    return rerun_from(store, landing, dims, begin, last, policy)


def rejects(valid: DataFrame, dims: Dimensions) -> DataFrame:
    """Valid rows the enrichment drops, beside the report, with the failed lookup."""
    extras = [c for c in valid.columns if c not in LANDING_COLUMNS]
    return enrich.drop_reasons(valid, dims.products, dims.vendors, dims.rates).select(
        *LANDING_COLUMNS, *extras, "reason"
    )


def _in_range(first: dt.date, last: dt.date):
    return F.col("batch_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))


def stored_report(store: ZoneStore) -> DataFrame:
    """The ten report columns and batch_date of every stored day's USD extract."""
    return store.read_zone(zones.USD).select(*REPORT_COLUMNS, "batch_date")


# ---- jobs over a folder of tables -------------------------------------------------


def _refine_first_day(spark: SparkSession, folder: str, policy: str) -> DataFrame:
    tables = read_sales_tables(spark, folder)
    day = batch_day_range(tables.landing)[0]
    store = ZoneStore(spark, work_folder(spark, "refine"))
    landing = tables.clean_landing().where(F.col("batch_date") == F.lit(day).cast("date"))
    refine_and_store(store, landing, tables.clean_opening_hold(), day, policy)
    valid = store.read_day(zones.VALID, day).select(
        F.lit("valid").alias("zone"), *HOLD_COLUMNS[:-1], F.lit(None).cast("string").alias("hold_reason")
    )
    hold = store.read_day(zones.HOLD, day).select(F.lit("hold").alias("zone"), *HOLD_COLUMNS)
    return valid.unionByName(hold)


def refine_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the first batch day against the opening hold; valid and hold rows tagged by zone."""
    return _refine_first_day(spark, folder, KEEP_ALL)


def refine_daily_sales_latest(spark: SparkSession, folder: str) -> DataFrame:
    """As ``refine_daily_sales`` with the ``latest`` hold policy."""
    return _refine_first_day(spark, folder, LATEST)


def _complete_landing(spark: SparkSession, folder: str):
    tables = read_sales_tables(spark, folder)
    landing = tables.clean_landing().select(*HOLD_COLUMNS[:-1], "batch_date")
    complete = landing.where(F.col("quantity_sold").isNotNull() & F.col("vendor_id").isNotNull())
    return complete, tables.dimensions()


def price_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Price every complete landing row (all days) and store the priced zone under ``root``.

    A rerun replaces the days it prices.  Without ``root`` a new folder is taken.
    """
    complete, dims = _complete_landing(spark, folder)
    store = ZoneStore(spark, root or work_folder(spark, "priced"))
    return store.replace_zone(zones.PRICED, priced_zone(complete, dims))


def enrich_vendor_usd(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the USD extract of every complete landing row: vendor name, rate columns, US dollars.

    ``root`` is as for ``price_sales``.
    """
    complete, dims = _complete_landing(spark, folder)
    priced = priced_zone(complete, dims)
    store = ZoneStore(spark, root or work_folder(spark, "usd"))
    return store.replace_zone(zones.USD, usd_from_priced(priced, dims)).select(
        *PRICED_COLUMNS, "batch_date", "vendor_name", *USD_COLUMNS[9:]
    )


def daily_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first batch day end to end and return its ten-column report."""
    tables = read_sales_tables(spark, folder)
    day = batch_day_range(tables.landing)[0]
    store = ZoneStore(spark, work_folder(spark, "daily"))
    landing = tables.clean_landing().where(F.col("batch_date") == F.lit(day).cast("date"))
    run_day(store, landing, tables.clean_opening_hold(), tables.dimensions(), day)
    return store.read_day(zones.USD, day).select(*REPORT_COLUMNS)


def export_usd_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first batch day and write its USD extract as legacy pipe-delimited files.

    Returns the data lines of the written files (headers excluded).
    """
    tables = read_sales_tables(spark, folder)
    day = batch_day_range(tables.landing)[0]
    root = work_folder(spark, "export")
    store = ZoneStore(spark, f"{root}/zones")
    landing = tables.clean_landing().where(F.col("batch_date") == F.lit(day).cast("date"))
    run_day(store, landing, tables.clean_opening_hold(), tables.dimensions(), day)
    usd = store.read_day(zones.USD, day).select(*USD_COLUMNS)
    path = legacy.write_legacy_day(usd, f"{root}/legacy", legacy.USD_PREFIX, day)
    return legacy.read_data_lines(spark, path, "|".join(USD_COLUMNS))


def export_report_warehouse(
    spark: SparkSession, folder: str, url: str, user: str | None = None, password: str | None = None
) -> None:
    """Run the first batch day and append its ten-column report to the warehouse table."""
    report = daily_sales_report(spark, folder)
    warehouse.append_report(report, url, user, password)


# ---- SQL statements of the one-day results (over the tables as views) -----------------

_CLEAN_LANDING_SQL = """
  SELECT nullif(trim(sale_id), '') AS sale_id, nullif(trim(product_id), '') AS product_id, quantity_sold,
         nullif(trim(vendor_id), '') AS vendor_id, sale_date, sale_amount,
         nullif(trim(sale_currency), '') AS sale_currency, batch_date
  FROM sale_landing
"""

_REFINE_FIRST_DAY_SQL = """
WITH l AS (SELECT * FROM ({landing}) WHERE batch_date = (SELECT min(batch_date) FROM sale_landing)),
h AS (
  SELECT nullif(trim(sale_id), '') AS sale_id, nullif(trim(product_id), '') AS product_id, quantity_sold,
         nullif(trim(vendor_id), '') AS vendor_id, sale_date, sale_amount,
         nullif(trim(sale_currency), '') AS sale_currency, nullif(trim(hold_reason), '') AS hold_reason
  FROM hold_opening
),
pairs AS (
  SELECT l.sale_id, l.product_id, coalesce(l.quantity_sold, h.quantity_sold) AS quantity_sold,
         coalesce(l.vendor_id, h.vendor_id) AS vendor_id, l.sale_date, l.sale_amount, l.sale_currency,
         h.sale_id IS NOT NULL AS from_hold
  FROM l LEFT JOIN h ON l.sale_id = h.sale_id
),
released AS (
  SELECT DISTINCT sale_id FROM pairs
  WHERE from_hold AND quantity_sold IS NOT NULL AND vendor_id IS NOT NULL
)
SELECT 'valid' AS zone, sale_id, product_id, quantity_sold, vendor_id, sale_date, sale_amount, sale_currency,
       CAST(NULL AS VARCHAR) AS hold_reason
FROM pairs WHERE quantity_sold IS NOT NULL AND vendor_id IS NOT NULL
UNION ALL
SELECT 'hold', sale_id, product_id, quantity_sold, vendor_id, sale_date, sale_amount, sale_currency,
       CASE WHEN quantity_sold IS NULL THEN 'Qty Sold Missing' ELSE 'Vendor ID Missing' END
FROM pairs WHERE quantity_sold IS NULL OR vendor_id IS NULL
UNION ALL
SELECT 'hold', h.* FROM h WHERE {carried}
"""

REFINE_DAILY_SALES_SQL = _REFINE_FIRST_DAY_SQL.format(
    landing=_CLEAN_LANDING_SQL,
    carried="(h.sale_id IS NOT NULL AND h.sale_id NOT IN (SELECT sale_id FROM released))"
    " OR (h.sale_id IS NULL AND NOT EXISTS (SELECT 1 FROM released))",
)

REFINE_DAILY_SALES_LATEST_SQL = _REFINE_FIRST_DAY_SQL.format(
    landing=_CLEAN_LANDING_SQL,
    carried="h.sale_id IS NULL OR h.sale_id NOT IN (SELECT sale_id FROM l WHERE sale_id IS NOT NULL)",
)

# Rounding half up on the quotient's shortest decimal form, as the report does.
_USD_SQL = (
    "CASE WHEN exchange_rate IS NULL OR exchange_rate = 0 OR sale_amount IS NULL THEN NULL ELSE "
    "CAST(round(CAST(CAST(sale_amount / CAST(exchange_rate AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 2)"
    " AS DOUBLE) END"
)

PRICE_SALES_SQL = """
WITH v AS (SELECT * FROM ({landing}) WHERE quantity_sold IS NOT NULL AND vendor_id IS NOT NULL),
p AS (SELECT nullif(trim(product_id), '') AS pid, nullif(trim(product_name), '') AS product_name,
             product_price FROM product_list)
SELECT v.sale_id, v.product_id, p.product_name, v.quantity_sold, v.vendor_id, v.sale_date,
       CAST(CAST(p.product_price AS BIGINT) * v.quantity_sold AS DOUBLE) AS sale_amount,
       v.sale_currency, v.batch_date
FROM v JOIN p ON v.product_id = p.pid
""".format(landing=_CLEAN_LANDING_SQL)

ENRICH_VENDOR_USD_SQL = """
WITH priced AS ({priced}),
vd AS (SELECT nullif(trim(vendor_id), '') AS vid, nullif(trim(vendor_name), '') AS vendor_name FROM vendor_list),
r AS (SELECT nullif(trim(currency), '') AS currency, nullif(trim(currency_code), '') AS currency_code,
             exchange_rate, currency_updated_date FROM usd_rates),
joined AS (
  SELECT priced.*, vd.vendor_name, r.currency, r.currency_code, r.exchange_rate, r.currency_updated_date
  FROM priced JOIN vd ON priced.vendor_id = vd.vid JOIN r ON priced.sale_currency = r.currency_code
)
SELECT *, {usd} AS amount_usd FROM joined
""".format(priced=PRICE_SALES_SQL, usd=_USD_SQL)

DAILY_SALES_REPORT_SQL = """
WITH valid AS (SELECT * FROM ({refine}) WHERE zone = 'valid'),
p AS (SELECT nullif(trim(product_id), '') AS pid, nullif(trim(product_name), '') AS product_name,
             product_price FROM product_list),
vd AS (SELECT nullif(trim(vendor_id), '') AS vid, nullif(trim(vendor_name), '') AS vendor_name FROM vendor_list),
r AS (SELECT nullif(trim(currency_code), '') AS currency_code, exchange_rate FROM usd_rates),
joined AS (
  SELECT valid.sale_id, valid.product_id, p.product_name, valid.quantity_sold, valid.vendor_id, valid.sale_date,
         CAST(CAST(p.product_price AS BIGINT) * valid.quantity_sold AS DOUBLE) AS sale_amount,
         valid.sale_currency, vd.vendor_name, r.exchange_rate
  FROM valid JOIN p ON valid.product_id = p.pid JOIN vd ON valid.vendor_id = vd.vid
       JOIN r ON valid.sale_currency = r.currency_code
)
SELECT sale_id, product_id, product_name, quantity_sold, vendor_id, sale_date, sale_amount, sale_currency,
       vendor_name, {usd} AS amount_usd
FROM joined
""".format(refine=REFINE_DAILY_SALES_SQL, usd=_USD_SQL)

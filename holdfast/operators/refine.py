"""Hold and release: one batch day's landing against the previous hold snapshot.

A landing row pairs with every held row of the same (non-null) sale id, or
stands alone.  The pair keeps the landing row's values except that a missing
quantity or vendor is taken from the held row.  Complete pairs are valid;
the others go on hold with a reason.  Held rows are carried to the new
snapshot unless their sale was released (default policy ``keep_all``) or,
under ``latest``, unless the sale appears in the day's landing at all.

Nothing is deduplicated: repeated landing rows and repeated held rows stay
repeated, as the daily files do.  An incomplete row of a sale thus repeats every
row the sale has on hold, and a sale that comes back incomplete day after day
doubles its held rows each time.  So equal rows are kept once, with their number in
a column ``copies``; ``expand`` gives them one by one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.schemas import HOLD_COLUMNS, QTY_MISSING, VENDOR_MISSING

KEEP_ALL = "keep_all"
LATEST = "latest"
POLICIES = (KEEP_ALL, LATEST)

# Flag set on pairs that matched a held row.
FROM_HOLD = "_from_hold"

# How many equal rows a row stands for.
COPIES = "copies"
# Numbers of copies stop here, after 62 incomplete returns of one sale; no table could hold the rows.
MOST_COPIES = 1 << 62


def check_policy(policy: str) -> str:
    if policy not in POLICIES:
        raise ValueError(f"hold policy must be one of {POLICIES}, not {policy!r}")
    return policy


def is_complete() -> Column:
    """A sale row is complete when both quantity and vendor are present."""
    return F.col("quantity_sold").isNotNull() & F.col("vendor_id").isNotNull()


def hold_reason() -> Column:
    """Quantity is reported first when both fields are missing."""
    return F.when(F.col("quantity_sold").isNull(), F.lit(QTY_MISSING)).otherwise(F.lit(VENDOR_MISSING))


def counted(rows: DataFrame) -> DataFrame:
    """The rows with their ``copies``, one each if they are not counted yet."""
    return rows if COPIES in rows.columns else rows.withColumn(COPIES, F.lit(1).cast("long"))


def expand(rows: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, without that column; others as they are."""
    if COPIES not in rows.columns:
        return rows
    names = [c for c in rows.columns if c != COPIES]
    times = F.array_repeat(F.lit(True), F.coalesce(COPIES, F.lit(1)).cast("int"))
    return rows.select(*names, F.explode(times).alias(COPIES)).select(*names)


def total_copies() -> Column:
    """The rows of a group, copies included."""
    return F.coalesce(F.try_sum(COPIES), F.lit(MOST_COPIES)).cast("long")


def pair_with_hold(landing: DataFrame, hold: DataFrame, *keys: str) -> DataFrame:
    """Left-join landing rows to held rows of the same sale and backfill the two fields.

    Only the quantity and vendor of a held row matter here, so the held rows of a
    sale are first counted by these two.  ``keys`` are further columns in which a held
    row has to equal a landing row, such as the day.

    Output: the landing columns (backfilled) plus ``_from_hold`` and ``copies``.  Rows
    with a null sale id never match; they skip the join entirely, so they cannot pile
    up in the one shuffle partition that null keys hash to.  The hold grows with the
    sales, so it is merged by sale id and never broadcast, which would send it through
    the driver for each day.
    """
    held = (
        counted(hold)
        .where(F.col("sale_id").isNotNull())
        .groupBy(
            *[F.col(key).alias(f"_held_{key}") for key in ("sale_id", *keys)],
            F.col("quantity_sold").alias("_held_qty"),
            F.col("vendor_id").alias("_held_vendor"),
        )
        .agg(F.least(total_copies(), F.lit(MOST_COPIES)).alias(COPIES))
        .hint("merge")
    )
    keyed = landing.where(F.col("sale_id").isNotNull())
    joined = keyed.join(held, [F.col(key) == F.col(f"_held_{key}") for key in ("sale_id", *keys)], "left")
    backfilled = {
        "quantity_sold": F.coalesce(F.col("quantity_sold"), F.col("_held_qty")),
        "vendor_id": F.coalesce(F.col("vendor_id"), F.col("_held_vendor")),
    }
    paired = joined.select(
        *[backfilled[c].alias(c) if c in backfilled else F.col(c) for c in landing.columns],
        F.col("_held_sale_id").isNotNull().alias(FROM_HOLD),
        F.coalesce(COPIES, F.lit(1)).cast("long").alias(COPIES),
    )
    alone = landing.where(F.col("sale_id").isNull()).withColumn(FROM_HOLD, F.lit(False))
    return paired.unionByName(counted(alone))


def released_sales(valid_pairs: DataFrame) -> DataFrame:
    """Distinct sale ids that had a held row and now have a complete pair."""
    return valid_pairs.where(F.col(FROM_HOLD)).select("sale_id").distinct()


def new_hold_rows(incomplete_pairs: DataFrame) -> DataFrame:
    return incomplete_pairs.withColumn("hold_reason", hold_reason())


def carry_forward(
    previous_hold: DataFrame, landing: DataFrame, released: DataFrame, policy: str
) -> DataFrame:
    """Held rows that stay on hold, unchanged and with their old reason.

    ``keep_all``: rows of sales not released today.  A held row with a null
    sale id survives only on a day that released nothing.
    ``latest``: rows of sales absent from today's landing; null ids always stay.
    """
    keyed = previous_hold.where(F.col("sale_id").isNotNull())
    no_id = previous_hold.where(F.col("sale_id").isNull())
    if check_policy(policy) == KEEP_ALL:
        kept = keyed.join(released.hint("merge"), "sale_id", "left_anti")
        return kept.unionByName(no_id.where(~released.exists()))
    seen = landing.where(F.col("sale_id").isNotNull()).select("sale_id").distinct()
    return keyed.join(seen.hint("merge"), "sale_id", "left_anti").unionByName(no_id)


@dataclass(frozen=True)
class DayRefinement:
    """The outputs of refining one batch day, equal rows counted in ``copies``.

    All but ``released`` are derived from ``pairs``; a job that stores several of them
    caches it first, so landing and hold are joined once.
    """

    counted_valid: DataFrame  # landing layout (+ extra columns of the landing rows)
    new_hold: DataFrame  # incomplete pairs, hold layout (+ extras)
    carried: DataFrame  # previous-hold rows kept, hold layout
    released: DataFrame  # sale_id
    pairs: DataFrame  # landing rows with the held rows they met

    @property
    def valid(self) -> DataFrame:
        """The day's complete sales, one row each."""
        return expand(self.counted_valid)

    def counted_hold(self) -> DataFrame:
        """The day's hold snapshot in the hold layout, with ``copies``."""
        return self.new_hold.select(*HOLD_COLUMNS, COPIES).unionByName(self.carried.select(*HOLD_COLUMNS, COPIES))

    def hold(self) -> DataFrame:
        """The day's hold snapshot in the hold layout, one row each."""
        return expand(self.counted_hold())

    def zones(self) -> DataFrame:
        """Valid and hold rows together, tagged by ``zone``."""
        valid = self.valid.select(
            F.lit("valid").alias("zone"),
            *HOLD_COLUMNS[:-1],
            F.lit(None).cast("string").alias("hold_reason"),
        )
        hold = self.hold().select(F.lit("hold").alias("zone"), *HOLD_COLUMNS)
        return valid.unionByName(hold)


def refine_day(landing: DataFrame, previous_hold: DataFrame, policy: str = KEEP_ALL) -> DayRefinement:
    """Refine one day's cleaned landing rows against the previous cleaned hold snapshot."""
    check_policy(policy)
    previous_hold = counted(previous_hold).select(*HOLD_COLUMNS, COPIES)
    pairs = pair_with_hold(landing, previous_hold)
    valid = pairs.where(is_complete())
    incomplete = pairs.where(~is_complete())
    released = released_sales(valid)
    return DayRefinement(
        counted_valid=valid.drop(FROM_HOLD),
        new_hold=new_hold_rows(incomplete).drop(FROM_HOLD),
        carried=carry_forward(previous_hold, landing, released, policy),
        released=released,
        pairs=pairs,
    )


def next_hold(landing: DataFrame, previous_hold: DataFrame, policy: str = KEEP_ALL) -> DataFrame:
    """The hold snapshot after a day, with ``copies``, for jobs that store the valid rows later.

    Equals ``refine_day(...).counted_hold()``.  Only incomplete landing rows can go on hold,
    so the others stay out of the pairing.  Whether a sale is released follows from what its
    landing rows have and its held rows lack, so landing and hold meet once by sale for that.
    """
    check_policy(policy)
    previous_hold = counted(previous_hold).select(*HOLD_COLUMNS, COPIES)
    keyed = previous_hold.where(F.col("sale_id").isNotNull())
    no_id = previous_hold.where(F.col("sale_id").isNull())
    fields = keyed.select("sale_id", "quantity_sold", "vendor_id", COPIES).repartition("sale_id")
    waiting = pair_with_hold(landing.where(~is_complete()), fields).where(~is_complete())

    has_quantity, has_vendor = F.col("quantity_sold").isNotNull(), F.col("vendor_id").isNotNull()
    arrived = (
        landing.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.bool_or(is_complete()).alias("_both"), F.bool_or(has_quantity).alias("_qty"), F.bool_or(has_vendor).alias("_vendor"))
    )
    completes = F.col("_both") | (F.col("_qty") & has_vendor) | (F.col("_vendor") & has_quantity) | (has_quantity & has_vendor)
    released = F.bool_or(F.col("_both").isNotNull() & completes).over(Window.partitionBy("sale_id"))
    met = keyed.join(arrived.hint("merge"), "sale_id", "left").withColumn("_released", released)
    if policy == KEEP_ALL:
        carried = met.where(~F.col("_released"))
        no_id = no_id.where(~met.where("_released").exists())
    else:
        carried = met.where(F.col("_both").isNull())
    parts = [part.select(*HOLD_COLUMNS, COPIES) for part in (new_hold_rows(waiting), carried, no_id)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

"""Multi-day replay of the hold chain in a handful of keyed Spark steps.

Replaying batch days one at a time costs one chain of jobs per day, and each
day's hold feeds the next.  The hold of a sale, however, depends only on that
sale's own rows: it changes on the days the sale appears in the landing and is
carried unchanged in between.  Only the rule for held rows without a sale id
couples sales, and it needs nothing but the set of days on which some sale was
released.

So the replay runs per sale instead of per day:

1. Sales that are never incomplete and not in the opening hold never touch the
   hold; all their rows are valid on their own day with no state at all.
   These are most rows.  They are neither shuffled nor stored, but read from the
   landing where they are wanted.
2. The remaining ("stateful") rows are numbered by the sale's n-th distinct
   batch day (a dense rank partitioned by sale id).  Step n refines every sale's
   n-th day against that sale's current hold, in one distributed join.  The
   number of steps is the largest number of days a held sale appears on, a
   small number, instead of the number of days.
3. Rows with a null sale id never pair; they are held from the day they arrive
   until the next day that released any sale (``keep_all``) or forever
   (``latest``).

Every hold row is recorded with the day it entered the hold (``born``) and the
first day it was no longer in the snapshot (``died``, null while still held).
Any day's snapshot, release list or reconciliation follows from that history,
and the result equals running the days one at a time (checked by tests against
``plans.daily``).

Equal rows are kept once with their number in ``copies``, since a sale that comes
back incomplete repeats all its held rows.  So a sale has no more rows here than it
has in the landing, for each different quantity and vendor it was held with.
"""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.refine import (
    COPIES,
    FROM_HOLD,
    KEEP_ALL,
    MOST_COPIES,
    check_policy,
    counted,
    expand,
    hold_reason,
    is_complete,
    pair_with_hold,
    total_copies,
)
from holdfast.schemas import HOLD_COLUMNS, LANDING_COLUMNS
from holdfast.session import checkpoint_root, materialize_for_now

STEP = "_step"
BIT = "_bit"
#: Bits that stand for the ids of sales that wait.  Their number bounds what is broadcast; more
#: sales than bits cost time only, since rows that share a bit are looked at by sale.
BITS = 1 << 27
NEXT_DAY = "_next_day"
# Step number of rows whose sale never pairs with its hold.
UNPAIRED = 0
# Step number of rows whose sale never needs the hold.
STATELESS = -1
EXTRA = ["batch_date", "store_id", "line_no"]
# Columns of the per-step state table: a hold or landing row plus bookkeeping.
STATE_COLUMNS = HOLD_COLUMNS + EXTRA + [COPIES, "born", "died", "kind", "released"]


def _day_lit(day: dt.date):
    return F.lit(day).cast("date")


@dataclass(frozen=True)
class Replay:
    """Result of replaying ``first_day`` .. ``last_day``.

    unpaired  valid rows of sales that never met the hold, read where they lie in the landing
    history   every hold row instance: hold layout + copies, born, died (exclusive; null = still held)
    releases  one row per (batch_date, sale_id) released, with the held rows it had
    landing   the cleaned landing rows of the replayed days
    paired    the other valid rows; both have the landing layout + batch_date, store_id, line_no, copies
    stored    functions that each delete an intermediate copy behind these tables
    """

    first_day: dt.date
    last_day: dt.date
    policy: str
    history: DataFrame
    releases: DataFrame
    landing: DataFrame
    unpaired: DataFrame
    paired: DataFrame
    stored: tuple[Callable[[], None], ...] = ()

    @property
    def counted_valid(self) -> DataFrame:
        """Every valid row of every day: landing layout + batch_date, store_id, line_no, copies."""
        return self.unpaired.unionByName(self.paired)

    def valid_by_day(self) -> DataFrame:
        """``counted_valid`` to be stored by day where the rows are.

        Only the rows that come out of the hold are gathered by day first.
        """
        return self.unpaired.unionByName(self.paired.hint("rebalance", "batch_date"))

    def discard(self) -> None:
        """Delete the intermediate copies that the rows are read from, once the rows are stored elsewhere."""
        for delete in self.stored:
            delete()

    @property
    def valid(self) -> DataFrame:
        """Every valid row of every day, one by one."""
        return expand(self.counted_valid)

    @property
    def opening_day(self) -> dt.date:
        return self.first_day - dt.timedelta(days=1)

    def days(self) -> DataFrame:
        """One row per batch day of the replay (``batch_date``)."""
        spark = self.history.sparkSession
        n = (self.last_day - self.first_day).days
        return spark.range(0, n + 1).select(
            F.date_add(_day_lit(self.first_day), F.col("id").cast("int")).alias("batch_date")
        )

    def snapshots(self) -> DataFrame:
        """Every day's hold snapshot: hold layout + batch_date."""
        return expand(self.counted_snapshots())

    def counted_snapshots(self) -> DataFrame:
        """Every day's hold snapshot with ``copies``."""
        start = F.greatest(F.col("born"), _day_lit(self.first_day))
        end = F.least(
            F.coalesce(F.date_sub(F.col("died"), 1), _day_lit(self.last_day)), _day_lit(self.last_day)
        )
        alive = self.history.where(start <= end)
        return alive.select(
            *HOLD_COLUMNS, COPIES, F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("batch_date")
        )

    def snapshot_sizes(self) -> DataFrame:
        """Rows in each day's snapshot (``batch_date``, ``hold_rows``), without expanding the snapshots."""
        return self._sizes(0, "hold_rows")

    def carried_sizes(self) -> DataFrame:
        """Rows in each day's snapshot that were on hold the day before (``batch_date``, ``carried_rows``)."""
        return self._sizes(1, "carried_rows")

    def _sizes(self, after: int, name: str) -> DataFrame:
        """Per day, the hold rows that entered at least ``after`` days ago and have not left.

        Each hold row adds one on the day it counts from (or on the first day, for
        rows held before it) and removes one on the day it leaves; a running
        sum over the days gives the sizes.  Only per-day counts are shuffled.
        """
        first = _day_lit(self.first_day)
        counts_from = F.greatest(F.date_add("born", after), first)
        entered = self.history.groupBy(counts_from.alias("batch_date")).agg(
            _exact(COPIES).alias("_in")
        )
        left = (
            self.history.where(F.col("died").isNotNull())
            .groupBy(F.greatest(F.col("died"), first).alias("batch_date"))
            .agg(_exact(COPIES).alias("_out"))
        )
        days = self.days().join(entered, "batch_date", "left").join(left, "batch_date", "left")
        change = F.coalesce(F.col("_in"), F.lit(0)) - F.coalesce(F.col("_out"), F.lit(0))
        running = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return days.select("batch_date", _long(F.sum(change).over(running)).alias(name))

    def held_spans(self) -> DataFrame:
        """Hold rows with the days of the replay they were held: ``since`` to ``until`` (exclusive)."""
        since = F.greatest(F.col("born"), _day_lit(self.first_day))
        until = F.coalesce(F.col("died"), _day_lit(self.last_day + dt.timedelta(days=1)))
        return self.history.withColumn("since", since).withColumn("until", until).where("since < until")

    def daily_totals(self, spans: DataFrame, *keys: str) -> DataFrame:
        """Per key and day, the sums of the other columns over the spans that cover the day.

        ``spans`` has ``since`` and ``until`` (exclusive).  Each span adds its values
        on one day and takes them back on another, so spans are never copied for
        every day; only the sums per day are.  Days before the first span are left out.
        """
        names = [c for c in spans.columns if c not in (*keys, "since", "until")]
        ends = F.array(
            F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")),
            F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")),
        )
        edges = spans.select(*keys, *names, F.explode(ends).alias("_end"))
        changes = edges.groupBy(*keys, F.col("_end.day").alias("day")).agg(
            *[F.sum(F.col(c) * F.col("_end.sign")).alias(c) for c in names]
        )
        order = Window.partitionBy(*keys).orderBy("day")
        running = changes.select(
            *keys, "day", *[F.sum(c).over(order).alias(c) for c in names],
            F.coalesce(F.date_sub(F.lead("day").over(order), 1), _day_lit(self.last_day)).alias("_to"),
        )
        days = F.explode(F.sequence("day", "_to", F.expr("INTERVAL 1 DAY"))).alias("batch_date")
        return running.where("day <= _to").select(*keys, days, *names)

    def pair_counts(self) -> DataFrame:
        """Per day, landing rows times the rows their sale had on hold, at least one each (``pairs``).

        Counted from the landing and the hold history, not from the refined rows.
        """
        rows = self.landing.groupBy("batch_date", "sale_id").agg(F.count(F.lit(1)).alias("_rows"))
        held = self.history.where(F.col("sale_id").isNotNull()).select(F.col("sale_id").alias("_held"), COPIES, "born", "died")
        before = (F.col("born") < F.col("batch_date")) & (F.col("died").isNull() | (F.col("died") >= F.col("batch_date")))
        matched = rows.join(held, (F.col("sale_id") == F.col("_held")) & before, "left")
        each = matched.groupBy("batch_date", "sale_id").agg(
            (F.first("_rows") * F.coalesce(_exact(COPIES), F.lit(1))).alias("_pairs")
        )
        return each.groupBy("batch_date").agg(_long(F.sum("_pairs")).alias("pairs"))

    def snapshot(self, day: dt.date) -> DataFrame:
        """The hold snapshot at the end of ``day`` (the opening hold for the day before the first)."""
        return expand(self.counted_snapshot(day))

    def counted_snapshot(self, day: dt.date) -> DataFrame:
        """The hold snapshot at the end of ``day`` with ``copies``."""
        d = _day_lit(day)
        return self.history.where(
            (F.col("born") <= d) & (F.col("died").isNull() | (F.col("died") > d))
        ).select(*HOLD_COLUMNS, COPIES)

    def final_hold(self) -> DataFrame:
        return self.snapshot(self.last_day)

    def new_hold(self) -> DataFrame:
        """Hold rows created by each replayed day (hold layout + copies, batch_date)."""
        return self.history.where(F.col("born") >= _day_lit(self.first_day)).select(
            *HOLD_COLUMNS, COPIES, F.col("born").alias("batch_date")
        )


def _exact(column: str):
    """A sum of counts that cannot overflow."""
    return F.sum(F.col(column).cast("decimal(20,0)"))


def _long(total):
    """An exact count as a long, which holds up to MOST_COPIES."""
    return F.least(total, F.lit(MOST_COPIES)).cast("long")


def replay(
    landing: DataFrame,
    opening_hold: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    policy: str = KEEP_ALL,
    whole_hold: bool = True,
) -> Replay:
    """Replay cleaned landing rows (with ``batch_date``) from a cleaned opening hold.

    The opening hold may have ``copies``.  A sale that comes back on many days takes a
    step for each.  Jobs that need only valid rows and releases pass
    ``whole_hold=False``: sales whose rows never carry a quantity, or never a vendor,
    such as the header lines of text dumps, then stay out of the pairing.  They can
    yield neither valid rows nor releases, and ``history`` has each of their rows
    once, those of the opening hold to the end.
    """
    check_policy(policy)
    spark = landing.sparkSession
    checkpoint_root(spark)
    opening_day = first_day - dt.timedelta(days=1)
    for c in EXTRA:
        if c not in landing.columns:
            landing = landing.withColumn(c, F.lit(None).cast("string" if c == "store_id" else "int"))
    landing = landing.select(*LANDING_COLUMNS, *EXTRA).where(
        F.col("batch_date").between(_day_lit(first_day), _day_lit(last_day))
    )
    opening = counted(opening_hold).select(*HOLD_COLUMNS, COPIES)

    # 1. Tell most sales that never need the hold from the others, where they are: an
    # incomplete or held sale sets a bit, and rows whose bit is not set stay in the landing.
    no_id = landing.where(F.col("sale_id").isNull())
    null_id_new = no_id.where(~is_complete())
    keyed = landing.where(F.col("sale_id").isNotNull())
    opening_ids = opening.where(F.col("sale_id").isNotNull()).select("sale_id")

    def marked(incomplete_in: DataFrame) -> DataFrame:
        waiting = incomplete_in.where(~is_complete()).select("sale_id")
        return with_bit(keyed, bits_of(waiting.unionByName(opening_ids)))

    candidates, delete = materialize_for_now(marked(keyed).where(BIT).drop(BIT), "replay-candidates")
    stored = [delete]

    # 2. Number each stateful sale's batch days.  The numbering runs over
    # distinct (sale, day) pairs, at most one per day for each sale, and is
    # joined back on both keys, so a sale with very many rows is spread over
    # its days.  Here the sales that only share a bit with a stateful one come out.
    has = {"_qty": F.col("quantity_sold").isNotNull(), "_vendor": F.col("vendor_id").isNotNull()}
    waits = {"_waits": ~is_complete()}
    opening_keyed = opening.where(F.col("sale_id").isNotNull()).withColumn("batch_date", F.lit(None).cast("date"))
    sale_days = (
        candidates.select("sale_id", "batch_date", *[v.alias(k) for k, v in (has | waits).items()])
        .unionByName(opening_keyed.select("sale_id", "batch_date", *[v.alias(k) for k, v in has.items()], F.lit(True).alias("_waits")))
        .groupBy("sale_id", "batch_date")
        .agg(*[F.max(k).alias(k) for k in has | waits])
    )
    sale = Window.partitionBy("sale_id")
    by_day = sale.orderBy(F.col("batch_date").asc_nulls_last())
    paired = F.lit(True) if whole_hold else F.max("_qty").over(sale) & F.max("_vendor").over(sale)
    numbered = sale_days.select(
        "sale_id",
        "batch_date",
        F.when(~F.max("_waits").over(sale), STATELESS).when(paired, F.dense_rank().over(by_day)).otherwise(UNPAIRED).alias(STEP),
        F.lead("batch_date").over(by_day).alias(NEXT_DAY),
    ).where(F.col("batch_date").isNotNull())
    stateful, delete = materialize_for_now(
        candidates.join(numbered, ["sale_id", "batch_date"]).select(*LANDING_COLUMNS, *EXTRA, STEP, NEXT_DAY),
        "replay-stateful",
        partition_by=STEP,
    )
    stored.append(delete)
    steps = stateful.agg(F.max(STEP)).first()[0] or 0

    held = _as_state(
        opening.where(F.col("sale_id").isNotNull()), kind="held", born=_day_lit(opening_day)
    )
    # The candidates have all incomplete rows, so the same bits come from fewer rows.
    direct_valid = [marked(candidates).where(~F.col(BIT)), no_id.where(is_complete()), stateful.where(F.col(STEP) == STATELESS)]
    valid_parts = [counted(rows.select(*LANDING_COLUMNS, *EXTRA)) for rows in direct_valid]
    history_parts = []
    if not whole_hold:
        unpaired = stateful.where(F.col(STEP) == UNPAIRED).withColumn("hold_reason", hold_reason())
        waiting = _as_state(unpaired, kind="held", born=F.col("batch_date"), died=None if policy == KEEP_ALL else F.col(NEXT_DAY))
        history_parts.append(waiting)
    release_parts = []
    for step in range(1, steps + 1):
        out, delete = materialize_for_now(
            _fold_step(stateful.where(F.col(STEP) == step).drop(STEP, NEXT_DAY), held, policy), f"replay-step{step}"
        )
        stored.append(delete)
        valid_parts.append(out.where(F.col("kind") == "valid").select(*LANDING_COLUMNS, *EXTRA, COPIES))
        history_parts.append(out.where(F.col("kind").isin("ended", "final")))
        release_parts.append(
            out.where((F.col("kind") == "ended") & F.col("released"))
            .groupBy(F.col("died").alias("batch_date"), "sale_id")
            .agg(total_copies().alias("held_rows"))
        )
        held = out.where(F.col("kind") == "held").withColumn("released", F.lit(None).cast("boolean"))
    history_parts.append(held)

    releases = _union(release_parts, spark, "batch_date DATE, sale_id STRING, held_rows BIGINT")

    # 3. Rows without a sale id.
    null_held = _as_state(
        opening.where(F.col("sale_id").isNull()), kind="held", born=_day_lit(opening_day)
    ).unionByName(
        _as_state(
            null_id_new.withColumn("hold_reason", hold_reason()),
            kind="held",
            born=F.col("batch_date"),
        )
    )
    if policy == KEEP_ALL:
        null_held = _expire_on_next_release(null_held, releases, first_day, last_day)
    history_parts.append(null_held)

    history = _union([h.select(*HOLD_COLUMNS, COPIES, "born", "died") for h in history_parts], spark, None)
    unpaired, paired = _union(valid_parts[:2], spark, None), _union(valid_parts[2:], spark, None)
    return Replay(first_day, last_day, policy, history, releases, landing, unpaired, paired, tuple(stored))


def _place():
    """The bit of a row's sale id."""
    return F.pmod(F.xxhash64("sale_id"), F.lit(BITS).cast("long"))


def bits_of(sales: DataFrame) -> DataFrame:
    """The bits that the sale ids set, in words of 64: ``_word``, ``_bits``."""
    one = F.expr("shiftleft(1L, cast(_place & 63 as int))")
    places = sales.select(_place().alias("_place"))
    return places.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(one).alias("_bits"))


def with_bit(rows: DataFrame, words: DataFrame) -> DataFrame:
    """The rows with ``_bit``: whether the bit of their sale id is set."""
    found = rows.join(F.broadcast(words), F.shiftright(_place(), 6) == F.col("_word"), "left")
    is_set = F.coalesce(F.getbit("_bits", F.pmod(_place(), F.lit(64)).cast("int")) == 1, F.lit(False))
    return found.withColumn(BIT, is_set).drop("_word", "_bits")


def _as_state(df: DataFrame, kind: str, born, died=None) -> DataFrame:
    """Give hold rows the state layout."""
    df, cols = counted(df), []
    for c in STATE_COLUMNS:
        if c == "born":
            cols.append(born.alias("born"))
        elif c == "died":
            cols.append((F.lit(None).cast("date") if died is None else died).alias("died"))
        elif c == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif c == "released":
            cols.append(F.lit(None).cast("boolean").alias("released"))
        elif c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string" if c == "store_id" else "int" if c == "line_no" else "date").alias(c))
    return df.select(*cols)


def _fold_step(day_rows: DataFrame, held: DataFrame, policy: str) -> DataFrame:
    """Refine each sale's next batch day against its current hold.

    Both inputs are hash-partitioned by sale id once; the joins and the
    aggregate below reuse that partitioning.  Pairs and held rows each come out
    of one pass, tagged by ``kind``.

    Output rows (state layout), by ``kind``:
      valid  complete pairs of the day
      held   the sale's hold after the day: new incomplete pairs (born that day)
             and carried rows (born earlier)
      ended  hold rows that left the hold that day (``died`` set)
      final  hold rows of sales that do not appear again: held to the end
    """
    day_rows = day_rows.repartition("sale_id")
    held = held.drop("died").repartition("sale_id")

    active = day_rows.groupBy("sale_id").agg(F.max("batch_date").alias("_day"))
    held_now = held.join(active, "sale_id", "left")
    waiting = held_now.where(F.col("_day").isNotNull())

    pairs = pair_with_hold(day_rows, waiting.select(*HOLD_COLUMNS, COPIES))
    released = (
        pairs.where(is_complete() & F.col(FROM_HOLD))
        .groupBy("sale_id")
        .agg(F.lit(True).alias("_rel"))
    )

    complete = is_complete()
    pair_rows = pairs.select(
        *LANDING_COLUMNS,
        F.when(~complete, hold_reason()).alias("hold_reason"),
        *EXTRA,
        COPIES,
        F.when(~complete, F.col("batch_date")).cast("date").alias("born"),
        F.lit(None).cast("date").alias("died"),
        F.when(complete, F.lit("valid")).otherwise(F.lit("held")).alias("kind"),
        F.lit(None).cast("boolean").alias("released"),
    )

    # Held rows: of sales absent today (final), released or left today (ended), or still held.
    flagged = held_now.join(released, "sale_id", "left").withColumn(
        "released", F.col("_day").isNotNull() & F.coalesce(F.col("_rel"), F.lit(False))
    )
    leaves = F.col("released") if policy == KEEP_ALL else F.lit(True)
    kind = (
        F.when(F.col("_day").isNull(), F.lit("final"))
        .when(leaves, F.lit("ended"))
        .otherwise(F.lit("held"))
    )
    held_rows = flagged.select(
        *HOLD_COLUMNS,
        *EXTRA,
        COPIES,
        "born",
        F.when(F.col("_day").isNotNull() & leaves, F.col("_day")).cast("date").alias("died"),
        kind.alias("kind"),
        "released",
    )
    return pair_rows.unionByName(held_rows)


def _expire_on_next_release(
    rows: DataFrame, releases: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Set ``died`` to the first day after ``born`` on which any sale was released.

    The lookup has one row per calendar day of the replay, so it is broadcast.
    """
    spark = rows.sparkSession
    n = (last_day - first_day).days
    start = first_day - dt.timedelta(days=1)
    days = spark.range(0, n + 2).select(
        F.date_add(_day_lit(start), F.col("id").cast("int")).alias("born")
    )
    release_days = releases.select(F.col("batch_date").alias("born")).distinct().withColumn("_r", F.lit(1))
    marked = days.join(release_days, "born", "left")
    after = Window.orderBy("born").rowsBetween(1, Window.unboundedFollowing)
    nxt = marked.select(
        "born", F.min(F.when(F.col("_r") == 1, F.col("born"))).over(after).alias("_next_release")
    )
    joined = rows.drop("died").join(F.broadcast(nxt), "born", "left")
    return joined.withColumn("died", F.col("_next_release")).drop("_next_release")


def _union(parts: list, spark, ddl: str | None) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], ddl)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Dated zones: the stored rows of each zone and business day.

Layout under a root folder::

    <root>/<zone>/run=<id>/batch_date=<yyyy-MM-dd>/part-*.parquet
    <root>/_published/<number>.json

Every write goes to a run folder of its own.  The newest manifest (see
``holdfast.sources.manifest``) says which run holds each day of each zone, and which
days have no rows.  Replacing days, of any number of zones, is therefore one moment
for readers: they see all old or all new days, and a run that stops halfway leaves
the old ones.  Folders of replaced days stay until someone removes them.

Every zone has a column ``copies``: how many equal rows a stored row stands for.
Readers get each row as often as it says, or the column itself if they ask for it.
"""

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdfast.operators.refine import counted, expand
from holdfast.sources.manifest import Manifests, State, file_system, names_in

VALID = "valid"
HOLD = "hold"
PRICED = "priced"
USD = "usd"
REJECTS = "rejects"
LANDING = "landing"

DAY_FOLDER = "batch_date="
#: Zones keep every day, so they are packed more tightly than by default.
COMPRESSION = "zstd"
#: Folder name, after ``batch_date=``, of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _name(day: dt.date | None) -> str:
    return day.isoformat() if day else NO_DAY


class ZoneStore:
    """Zones under one root folder, as a reader sees them or as one run writes them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Manifests(spark, f"{self.root}/_published")
        self._waiting: list[tuple[str, dict[str, Any]]] | None = None
        self._in_place = False

    def zone_path(self, zone: str) -> str:
        return f"{self.root}/{zone}"

    # ---- writing --------------------------------------------------------------------

    @contextmanager
    def together(self) -> Iterator[list]:
        """Publish all that is written inside at one moment; nothing, if an error ends it.

        The store itself reads what it has written so far.  Clearing the list that
        this gives takes the writes back.
        """
        if self._waiting is not None:
            yield self._waiting
            return
        self._waiting = []
        try:
            yield self._waiting
            changes = self._waiting
        finally:
            self._waiting = None
        if changes:
            self._manifests.publish(lambda state: _changed(state, changes))

    @contextmanager
    def in_place(self) -> Iterator[None]:
        """Write days without another shuffle inside: each task adds a file to every day it has rows of.

        For rows that come from large files or from stored days, so that the files stay
        few for their size.
        """
        self._in_place = True
        try:
            yield
        finally:
            self._in_place = False

    def _put(self, zone: str, schema: T.StructType, days: dict[str, str]) -> None:
        with self.together() as changes:
            changes.append((zone, {"schema": schema.jsonValue(), "days": days}))

    def write_day(self, zone: str, day: dt.date, df: DataFrame) -> None:
        """Replace one day of a zone.  A ``batch_date`` column, if present, is not stored."""
        rows, run = counted(df.drop("batch_date")), uuid.uuid4().hex[:12]
        rows.write.parquet(f"{self.zone_path(zone)}/run={run}/{DAY_FOLDER}{_name(day)}", compression=COMPRESSION)
        self._put(zone, rows.schema, {_name(day): run})

    def write_days(self, zone: str, df: DataFrame, days: Iterable[dt.date]) -> list[str]:
        """Replace ``days``, and all others that ``df`` has rows for, in one job.

        ``df`` has ``batch_date``; days without rows become empty.  Returns the names
        of the days with rows.
        """
        rows, run = counted(df), uuid.uuid4().hex[:12]
        path = f"{self.zone_path(zone)}/run={run}"
        # A day's rows together, large days in several files.
        placed = rows if self._in_place else rows.hint("rebalance", "batch_date")
        placed.write.partitionBy("batch_date").parquet(path, compression=COMPRESSION)
        found = [n.removeprefix(DAY_FOLDER) for n in names_in(self.spark, path) if n.startswith(DAY_FOLDER)]
        self._put(zone, rows.drop("batch_date").schema, dict.fromkeys(map(_name, days), "") | dict.fromkeys(found, run))
        return found

    def replace_zone(self, zone: str, df: DataFrame) -> DataFrame:
        """Replace the days that ``df`` has rows for and return their stored rows, columns as in ``df``.

        Rows without a day are stored as one more day.
        """
        return self._read(zone, self.write_days(zone, df, [])).select(df.columns)

    def reopen_from(self, zone: str, day: dt.date) -> None:
        """Take ``day`` and all later days of a zone as unfinished until they are written again.

        Readers still see them.  Called before a run touches any of them, so that a run
        that stops halfway is not taken for finished because of an earlier one.
        """

        def reopen(state: State) -> State:
            known = state.get(zone, {"days": {}})
            later = {d for d in known["days"] if d != NO_DAY and d >= day.isoformat()}
            return state | {zone: known | {"unfinished": sorted(later | set(known.get("unfinished", [])))}}

        if self._zone(zone):
            self._manifests.publish(reopen)

    # ---- reading --------------------------------------------------------------------

    def _zone(self, zone: str) -> dict[str, Any]:
        return _changed(self._manifests.current(), self._waiting or []).get(zone, {})

    def _read(self, zone: str, days: Iterable[str] | None = None, copies: bool = False) -> DataFrame:
        known = self._zone(zone)
        if not known:
            raise FileNotFoundError(f"zone {zone} has no days under {self.root}")
        runs = {d: known["days"][d] for d in (known["days"] if days is None else days)}
        schema = T.StructType.fromJson(known["schema"]).add("run", "string").add("batch_date", "date")
        path = self.zone_path(zone)
        paths = [f"{path}/run={run}/{DAY_FOLDER}{day}" for day, run in runs.items() if run]
        if paths:
            rows = self.spark.read.schema(schema).option("basePath", path).parquet(*paths)
        else:
            rows = self.spark.createDataFrame([], schema)
        return rows.drop("run") if copies else expand(rows.drop("run"))

    def read_day(self, zone: str, day: dt.date, copies: bool = False) -> DataFrame:
        """One day's rows with ``batch_date``; ``copies`` asks for that column."""
        if _name(day) not in self._zone(zone).get("days", {}):
            raise FileNotFoundError(f"zone {zone} has no {day} under {self.root}")
        return self._read(zone, [_name(day)], copies)

    def read_zone(self, zone: str, copies: bool = False) -> DataFrame:
        """All days of a zone; a filter on ``batch_date`` prunes their folders."""
        return self._read(zone, None, copies)

    def has_day(self, zone: str, day: dt.date) -> bool:
        """Whether the day is written, and was so after the last reopening that covers it."""
        return day in self.written_days(zone)

    def written_days(self, zone: str) -> list[dt.date]:
        """Finished days of a zone, in date order."""
        known = self._zone(zone)
        return sorted(map(dt.date.fromisoformat, set(known.get("days", {})) - {NO_DAY, *known.get("unfinished", [])}))


def _changed(state: State, changes: list[tuple[str, dict[str, Any]]]) -> State:
    """A manifest with some days replaced; a zone has all columns that any of its runs wrote."""
    for zone, new in changes:
        old = state.get(zone, {})
        fields = {f["name"]: f for f in new["schema"]["fields"]}
        fields |= {f["name"]: f for f in old.get("schema", {"fields": []})["fields"] if f["name"] not in fields}
        unfinished = [d for d in old.get("unfinished", []) if d not in new["days"]]
        schema = {"type": "struct", "fields": list(fields.values())}
        state = state | {zone: {"schema": schema, "days": old.get("days", {}) | new["days"], "unfinished": unfinished}}
    return state


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    return [name for name in names_in(spark, path) if is_directory(spark, f"{path}/{name}")]


def is_directory(spark: SparkSession, path: str) -> bool:
    files, place = file_system(spark, path)
    return bool(files.exists(place)) and bool(files.getFileStatus(place).isDirectory())

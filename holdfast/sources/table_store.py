"""Undated tables that are replaced as one set."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdfast.sources.manifest import Manifests


class TableStore:
    """Tables under one root folder; the newest manifest names the folder of each.

    All tables of a load become visible at one moment.  A table whose rows are the same
    as before keeps its folder, so loading the same data again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._manifests = Manifests(spark, f"{self.root}/_published")

    def write(self, tables: dict[str, DataFrame]) -> dict[str, dict]:
        """Store tables without publishing them; returns what ``publish`` needs."""
        stored = {}
        for name, rows in tables.items():
            folder = f"{name}/run={uuid.uuid4().hex[:12]}"
            rows.write.parquet(f"{self.root}/{folder}")
            stored[name] = {"folder": folder, "schema": rows.schema.jsonValue()}
            stored[name]["rows"] = _fingerprint(self.read_stored(stored[name]))
        return stored

    def read_stored(self, entry: dict) -> DataFrame:
        """A table that was written but may not be published yet."""
        return self.spark.read.schema(T.StructType.fromJson(entry["schema"])).parquet(f"{self.root}/{entry['folder']}")

    def publish(self, stored: dict[str, dict]) -> None:
        """Let readers see the stored tables that differ from the published ones."""
        same = lambda old, new: old is not None and (old["rows"], old["schema"]) == (new["rows"], new["schema"])
        current = self._manifests.current()
        if changed := {name: new for name, new in stored.items() if not same(current.get(name), new)}:
            self._manifests.publish(lambda state: state | changed)

    def read(self, name: str) -> DataFrame:
        entry = self._manifests.current().get(name)
        if entry is None:
            raise FileNotFoundError(f"table {name} is not published under {self.root}")
        return self.read_stored(entry)


def _fingerprint(rows: DataFrame) -> list[str]:
    """The number of rows and the sums of two hashes of each, which no order changes."""
    hashes = [F.xxhash64(F.lit(seed), F.to_json(F.struct(*rows.columns))).cast("decimal(20,0)") for seed in (1, 2)]
    return [str(value) for value in rows.agg(F.count(F.lit(1)), *map(F.sum, hashes)).first()]

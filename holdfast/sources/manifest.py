"""Numbered manifests: one small file says which folders readers see.

A writer puts new data into folders of its own and then publishes a manifest that
names them.  The manifest with the highest number counts, once it is whole.  So
everything it changes becomes visible at one moment, a writer that stops before it
changes nothing, and file times play no part.
"""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

State = dict[str, Any]
ATTEMPTS = 20


def file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The file system of a path, and the path for its methods."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    files, place = file_system(spark, folder)
    return [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []


class Manifests:
    """The manifests in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _numbers(self) -> list[int]:
        names = (name.removesuffix(".json") for name in names_in(self.spark, self.folder))
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"

    def _read(self, number: int) -> State | None:
        files, place = file_system(self.spark, self._path(number))
        stream = files.open(place)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        except ValueError:  # still being written
            return None
        finally:
            stream.close()

    def current(self) -> State:
        """The newest whole manifest; empty if there is none."""
        return next((state for n in self._numbers() if (state := self._read(n)) is not None), {})

    def publish(self, change: Callable[[State], State]) -> State:
        """Change the current manifest and make the result the new one.

        If another writer takes the next number first, the change is applied to what
        that one published.
        """
        for _ in range(ATTEMPTS):
            numbers = self._numbers()
            state = change(self.current())
            files, place = file_system(self.spark, self._path(numbers[0] + 1 if numbers else 1))
            try:
                stream = files.create(place, False)
            except Exception as error:
                if not files.exists(place):
                    raise error
                continue
            stream.write(bytearray(json.dumps(state).encode()))
            stream.close()
            return state
        raise RuntimeError(f"other writers kept publishing to {self.folder}")

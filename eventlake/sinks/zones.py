"""Replacing single dates of a zone that a streaming sink writes.

The sink keeps its own log of committed files, and editing it, or the files, would break
the stream. So the zone stays as it is, and a list beside it tells readers which of its
files to leave out and which others to read instead:

    <zone>-repairs/<k>.json             the k-th list (the greatest is live)
    <zone>-repairs/data/repair=<id>/    rows written in place of files left out

What the stream writes later is in neither part of the list, so readers find it at once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlake.sinks import fs


class RepairableZone:
    """A Parquet zone partitioned by one column, with replaced files."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: str = "date"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.repairs = f"{self.path}-repairs"
        self.schema = schema
        self.by = by

    def _latest(self) -> int:
        return max((int(n.removesuffix(".json")) for n in fs.list_names(self.spark, self.repairs)
                    if n.endswith(".json") and not n.startswith(".")), default=0)

    def _lists(self, number: int) -> tuple[set[str], set[str]]:
        if not number:
            return set(), set()
        found = json.loads(fs.read_text(self.spark, f"{self.repairs}/{number:08d}.json"))
        return set(found["left_out"]), set(found["added"])

    def _written(self) -> list[str]:
        return self.spark.read.schema(self.schema).parquet(self.path).inputFiles()

    def files(self) -> list[str]:
        """The files that hold the zone's rows now."""
        left_out, added = self._lists(self._latest())
        return sorted((set(self._written()) - left_out) | added)

    def value_of(self, file: str) -> str:
        """The partition value in a file's path, as it is written there."""
        return next(part for part in reversed(file.split("/")) if part.startswith(f"{self.by}=")).partition("=")[2]

    def read(self) -> DataFrame:
        """The zone's rows, from exactly :meth:`files`."""
        files = self.files()
        inside = [f for f in files if f"{self.repairs.rpartition('/')[2]}/data/" not in f]
        parts = [self.spark.read.schema(self.schema).option("basePath", base).parquet(*some).select(*self.schema.names)
                 for base, some in ((self.path, inside), (f"{self.repairs}/data", sorted(set(files) - set(inside)))) if some]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def replace(self, files: Collection[str], rows: DataFrame | None) -> None:
        """Leave out ``files`` and read ``rows`` instead, in one step. Of two repairs at
        the same time one fails."""
        number = self._latest()
        left_out, added = self._lists(number)
        new: set[str] = set()
        if rows is not None:
            folder = f"{self.repairs}/data/repair={uuid.uuid4().hex[:12]}"
            rows.select(*self.schema.names).hint("rebalance", self.by).write.partitionBy(self.by).parquet(folder)
            new = {path for path, _ in fs.data_files(self.spark, folder)}
        gone = set(files)
        fs.write_text(self.spark, f"{self.repairs}/{number + 1:08d}.json", json.dumps(
            {"left_out": sorted(left_out | (gone - added)), "added": sorted((added - gone) | new)}))

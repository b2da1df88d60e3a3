"""Tables published through file manifests.

A table here is Parquet data plus versions, each the list of the table's live data
files and the last micro-batch in it. Every publish adds a version and never edits
data in place, so a reader always sees a whole one:

    <root>/data/batch=<n>/       files written by micro-batch n
    <root>/compacted/c=<id>/     files written by a compaction
    <root>/versions/<k>.json     version k (the greatest is live)
    <root>/manifest/manifest     the live version's files, one full path a line

Outside engines read the manifest, whose place never changes (Hive-compatible symlink
tables in Athena, Presto, Trino). So does the view that a table can be given a name for.

Appends add a batch's files, an upsert replaces the list with its new snapshot, a
compaction replaces it with fewer, larger files. A batch that a version already holds
is not applied again, and a publish fails if the table changed since its writer read
it. One table takes its batches from one checkpoint. The file list lives on the driver,
as Spark's own file index does; data never does.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlake.sinks import fs

MANIFEST_FILE = "manifest"
BUCKET = "bucket"
SYMLINK_TABLE_DDL = """CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({columns})
ROW FORMAT SERDE 'org.apache.hadoop.hive.ql.io.parquet.serde.ParquetHiveSerDe'
STORED AS INPUTFORMAT 'org.apache.hadoop.hive.ql.io.SymlinkTextInputFormat'
OUTPUTFORMAT 'org.apache.hadoop.hive.ql.io.HiveIgnoreKeyTextOutputFormat'
LOCATION '{location}'"""


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 format: str = "parquet", location: str | None = None,
                 properties: dict[str, str] | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with columns from a ``StructType``."""
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING {format}"
    if location:
        sql += f" LOCATION '{location}'"
    if properties:
        props = ", ".join(f"'{k}'='{v}'" for k, v in properties.items())
        sql += f" TBLPROPERTIES ({props})"
    spark.sql(sql)


def table_append_sink(stream: DataFrame, table: str, checkpoint: str,
                      format: str = "parquet") -> StreamingQuery:
    """Append everything available in a stream to a catalog table, then stop."""
    return (stream.writeStream.format(format).outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).toTable(table))


def consume(df: DataFrame) -> None:
    """Run a DataFrame to the end without writing anything."""
    df.write.format("noop").mode("overwrite").save()


class TableChanged(RuntimeError):
    """Another writer published the table first; read it again and retry."""


@dataclass(frozen=True)
class Version:
    """One published state of a table; number 0 is before the first publish."""

    number: int = 0
    files: tuple[str, ...] = ()
    last_batch: int | None = None

    def holds(self, batch_id: int) -> bool:
        return self.last_batch is not None and batch_id <= self.last_batch


class ManifestTable:
    """A Parquet table whose live files are listed by its latest version.

    With ``name``, the session has a view of that name that follows the manifest.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.name = name

    # -- versions -------------------------------------------------------
    def version_numbers(self) -> list[int]:
        return sorted(int(n.removesuffix(".json"))
                      for n in fs.list_names(self.spark, f"{self.root}/versions")
                      if n.endswith(".json") and not n.startswith("."))

    def latest_version(self) -> int | None:
        return max(self.version_numbers(), default=None)

    def version(self, number: int | None = None) -> Version:
        """A published version, the live one by default."""
        number = self.latest_version() if number is None else number
        if number is None:
            return Version()
        found = json.loads(fs.read_text(self.spark, self._version_path(number)))
        return Version(number, tuple(found["files"]), found["last_batch"])

    def version_after(self, batch_id: int) -> Version:
        """The table as it stood once a batch was in it, before any later batch."""
        for number in reversed(self.version_numbers()):
            found = self.version(number)
            if found.last_batch is None or found.last_batch <= batch_id:
                return found
        return Version()

    def _version_path(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}.json"

    def live_files(self) -> list[str]:
        """Paths listed by the latest version, in order."""
        return list(self.version().files)

    def exists(self) -> bool:
        return self.latest_version() is not None

    # -- reading ----------------------------------------------------------
    def read(self, version: Version | None = None) -> DataFrame:
        """The rows of a version (the live one by default), from exactly its files."""
        return self._rows((version or self.version()).files)

    def _rows(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*files).select(*self.schema.names)

    def read_manifest(self) -> DataFrame:
        """The rows that an outside engine finds: of exactly the files that the published
        manifest lists, in one scan however many batches wrote them."""
        manifest = fs.read_text(self.spark, f"{self.root}/manifest/{MANIFEST_FILE}")
        return self._rows(manifest.splitlines())

    def publish_view(self, name: str) -> DataFrame:
        """Point the session's view ``name`` at what the manifest lists now."""
        self.read_manifest().createOrReplaceTempView(name)
        return self.spark.table(name)

    def external_table_ddl(self, name: str) -> str:
        """Hive DDL of a symlink table over the manifest, for engines that read
        manifests natively. It stays right as the table changes."""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in self.schema)
        return SYMLINK_TABLE_DDL.format(name=name, columns=cols, location=f"{self.root}/manifest")

    # -- writing ----------------------------------------------------------
    def publish(self, files: Sequence[str], base: Version | None = None,
                last_batch: int | None = None) -> bool:
        """Make ``files`` the live ones; False if they are already.

        ``base`` is the version that the caller's work started from (the live one by
        default). Raises :class:`TableChanged` if there is a later one. A version is a
        small list of paths, written from the driver as Spark's own sink logs are.
        """
        base = base or self.version()
        wanted = sorted(set(files))
        last_batch = base.last_batch if last_batch is None else last_batch
        changed = not base.number or (wanted, last_batch) != (list(base.files), base.last_batch)
        if changed:
            if (self.latest_version() or 0) != base.number:
                raise TableChanged(self.root)
            fs.write_text(self.spark, self._version_path(base.number + 1),
                          json.dumps({"last_batch": last_batch, "files": wanted}))
        fs.write_text(self.spark, f"{self.root}/manifest/{MANIFEST_FILE}",
                      "".join(f"{p}\n" for p in wanted), replace=True)
        if self.name:
            self.publish_view(self.name)
        return changed

    def batch_folder(self, batch_id: int) -> str:
        return f"{self.root}/data/batch={batch_id}"

    def is_committed(self, batch_id: int) -> bool:
        return fs.exists(self.spark, f"{self.batch_folder(batch_id)}/_SUCCESS")

    def write_batch(self, df: DataFrame, batch_id: int, bucket: Column | None = None) -> list[str]:
        """Write a micro-batch's rows once; a replay returns the committed files. With
        ``bucket``, rows of one value share a file and no other row is in it.

        A replayed batch is still consumed (a ``noop`` write), so the stateful
        operators feeding it commit their state for the batch.
        """
        if self.is_committed(batch_id):
            consume(df)
            return self.batch_files(batch_id)
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])
        if bucket is None:
            rows.write.mode("overwrite").parquet(self.batch_folder(batch_id))
        else:
            (rows.withColumn(BUCKET, bucket).repartition(BUCKET).write.mode("overwrite")
             .partitionBy(BUCKET).parquet(self.batch_folder(batch_id)))
        files = self.batch_files(batch_id)
        fs.remember_made(files)
        return files

    def batch_files(self, batch_id: int) -> list[str]:
        """Committed data files of a batch folder."""
        return [p for p, _ in fs.data_files(self.spark, self.batch_folder(batch_id))]

    def batch_rows(self, batch_id: int) -> DataFrame:
        """Rows a batch wrote (empty if it wrote none)."""
        return self._rows(self.batch_files(batch_id))

    def bucket_of(self, file: str) -> str | None:
        """The bucket whose rows a file holds, as written in its path; None if the file
        was written without buckets."""
        folder = file.rsplit("/", 2)[-2]
        return folder.partition("=")[2] if folder.startswith(f"{BUCKET}=") else None

    def batch_of(self, file: str) -> int | None:
        """The micro-batch that wrote a file; None for a compaction."""
        found = re.search(r"/data/batch=(-?\d+)/", file)
        return int(found[1]) if found else None

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless the table holds them already."""
        base = self.version()
        if base.holds(batch_id):
            consume(df)
            return
        self.publish([*base.files, *self.write_batch(df, batch_id)], base, batch_id)

    def replace_with_batch(self, df: DataFrame, batch_id: int) -> None:
        """Make a batch's rows the whole table (a new snapshot)."""
        base = self.version()
        self.publish(self.write_batch(df, batch_id), base, batch_id)

    def compact(self, target_file_bytes: int = 128 * 1024 * 1024) -> None:
        """Rewrite the live files into fewer, larger ones, then publish them.

        Rows are unchanged. The old files stay on storage (earlier versions stay
        readable) but are no longer listed.
        """
        base = self.version()
        if not base.files:
            return
        sizes = dict(self._sizes())
        total = sum(sizes.get(p, 0) for p in base.files)
        n_out = max(1, min(len(base.files), math.ceil(total / target_file_bytes)))
        out = f"{self.root}/compacted/c={uuid.uuid4().hex[:12]}"
        self.read(base).repartition(n_out).write.mode("errorifexists").parquet(out)
        files = [p for p, _ in fs.data_files(self.spark, out)]
        fs.remember_made(files)
        self.publish(files, base)

    def stored_files(self) -> list[str]:
        """All data files stored for the table, live or not."""
        return [p for p, _ in self._sizes()]

    def delete_unused(self) -> list[str]:
        """Delete the data files that the live version doesn't use; returns them.

        Older versions can't be read afterwards. Batches stay known, so that jobs go on
        from their checkpoints. Files that another process wrote stay: run this in the
        application that runs the table's jobs.
        """
        live = set(self.version().files)
        return [p for p in self.stored_files() if p not in live and fs.delete_made(self.spark, p)]

    def _sizes(self) -> list[tuple[str, int]]:
        return (fs.data_files(self.spark, f"{self.root}/data")
                + fs.data_files(self.spark, f"{self.root}/compacted"))

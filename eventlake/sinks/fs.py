"""Driver-side file-system checks through Hadoop's FileSystem API.

Used only for small metadata questions (does a commit marker exist, which
version folders are there); data is always read and written by Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Files that this process wrote. Only these may be deleted by it.
_made: set[str] = set()


def remember_made(paths: Iterable[str]) -> None:
    _made.update(paths)


def delete_made(spark: SparkSession, path: str) -> bool:
    """Delete a file that this process wrote; False, and no change, for any other."""
    if path not in _made:
        return False
    p, fs = _fs(spark, path)
    fs.delete(p, False)
    _made.discard(path)
    return True


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] if it is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Full paths and sizes of the visible Parquet files under ``path``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    root = len(p.toString())
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        file = st.getPath().toString()
        hidden = any(part.startswith(("_", ".")) for part in file[root:].split("/") if part)
        if file.endswith(".parquet") and not hidden:
            out.append((file, int(st.getLen())))
    return sorted(out)


def read_text(spark: SparkSession, path: str) -> str:
    """Whole content of a small UTF-8 file."""
    p, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Create a small UTF-8 file. It is written beside its final name and renamed into
    place in one step, so readers never see half a file, and of two writers one fails.
    With ``replace`` it takes the place of an earlier file."""
    p, fs = _fs(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    tmp = hadoop.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.valueOf("OVERWRITE" if replace else "NONE")
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(p), options)

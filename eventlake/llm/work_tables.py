"""Intermediate tables that jobs keep in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlake.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder, and read
    from there.

    Later stages then start from files that every executor can read, so a lost
    executor costs its running tasks only, nothing is computed twice, and Spark
    knows the table's size when it plans joins. The folder is new for each call
    and belongs to the caller's session; it can be deleted once the results
    that were derived from it have been saved.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_in_buckets(df: DataFrame, name: str, by: str) -> DataFrame:
    """As :func:`written`, with the rows of each value of ``by`` in one bucket. Grouping
    by that column then reads them in place; only what they are joined with is shuffled.

    The catalog holds the table no longer than it takes to look it up.
    """
    session = df.sparkSession
    path = new_work_dir(session, name)
    table = path.rpartition("/")[2].replace("-", "_")
    buckets = int(session.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, by).option("path", path).saveAsTable(table)
    found = session.table(table)
    session.sql(f"DROP TABLE {table}")
    return found

"""Failed transmissions and the success that later resolved each of them.

One declarant can send a large share of all events, so its events are never ordered
in one task: they are searched within each hour, and a summary of one row per hour
tells the first success of any later hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.aggregates import ERROR_COMPANY, SUCCESS_COMPANY
from eventlake.plans.topic_events import event_table

GROUP = ["declarant", "product_code"]


def next_successes(events: DataFrame) -> DataFrame:
    """Every error with the earliest later success of its declarant and product (of
    equally early ones, the least id). All fields of the success are NULL if there is
    none, and for errors without declarant, product or time.

    ``events`` has the columns id, declarant, product_code, company_code and time, and
    no id twice.
    """
    is_error = F.col("company_code") == ERROR_COMPANY
    complete = F.col("declarant").isNotNull() & F.col("product_code").isNotNull() \
        & F.col("time").isNotNull()
    outcomes = events.where(F.col("company_code").isin(ERROR_COMPANY, SUCCESS_COMPANY))
    timed = (outcomes.where(complete)
             .withColumn("hour", F.date_trunc("hour", "time"))
             .withColumn("success", F.when(~is_error, F.struct("time", "id"))))

    # Latest first, so that a frame of later events grows row by row.
    latest_first = (Window.partitionBy(*GROUP, "hour").orderBy(-F.unix_micros("time"))
                    .rangeBetween(Window.unboundedPreceding, -1))
    errors = timed.withColumn("same_hour", F.min("success").over(latest_first)).where(is_error)

    later_hours = (Window.partitionBy(*GROUP).orderBy(F.col("hour").desc())
                   .rowsBetween(Window.unboundedPreceding, -1))
    hours = (timed.groupBy(*GROUP, "hour").agg(F.min("success").alias("first"))
             .select(*GROUP, "hour", F.min("first").over(later_hours).alias("later_hour")))

    found = errors.join(hours, [*GROUP, "hour"]) \
        .withColumn("next", F.coalesce("same_hour", "later_hour"))
    columns = ["id", *GROUP, "time"]
    unmatched = outcomes.where(is_error & ~complete).select(*columns)
    return (found.select(*columns, F.col("next.id").alias("next_success_id"),
                         F.col("next.time").alias("next_success_time"))
            .unionByName(unmatched, allowMissingColumns=True))


def transmission_error_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed transmissions of the archived topic, with what resolved them and when."""
    events = event_table(spark, tables_dir).withColumn("declarant", F.col("key").cast("string"))
    waited = F.unix_micros("next_success_time") - F.unix_micros("time")
    return next_successes(events).select(
        "id", *GROUP, F.col("time").alias("error_time"), "next_success_id", "next_success_time",
        (waited / 3_600_000_000).alias("hours_to_success"))

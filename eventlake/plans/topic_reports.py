"""Batch reports over the archived topic: framing, envelopes, deliveries, events.

Every function takes ``(spark, tables_dir)``, reads the ``topic_records``
(and where payloads matter ``schema_versions``) table there, and returns a
lazy DataFrame. Heavy work is built-in Spark expressions; only payload
decoding runs in an Arrow-batched UDF, after de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.envelope import (
    ENVELOPE_ATTRIBUTES, envelope_by_position as positional_envelope,
    flatten_envelope as named_envelope, header_text, parse_instant,
    register_header_function,
)
from eventlake.functions.frames import frame_schema_id, is_framed, unframe_messages as split_frames
from eventlake.functions.payloads import decode_payloads as decode_frames
from eventlake.operators.aggregates import outcome_counts, outcome_measures
from eventlake.operators.ranking import top_k_per_group
from eventlake.operators.sequences import offset_gaps as find_gaps
from eventlake.plans.topic_events import event_schemas, event_table, main_topic, records
from eventlake.session import new_work_dir

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000
# Percentile sketches are sized for a rank error far below 1% of a group.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of distinct-count sketches (5% is 5 sigma).
DISTINCT_RSD = 0.01

HEADER_LOOKUP_SQL = """
SELECT topic, partition, offset,
       hex(find_header_value(headers, 'specversion')) AS spec_hex,
       hex(find_header_value(headers, 'id')) AS id_hex
FROM topic_records
"""


def unframe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magic byte, schema id and body hex of every record value, both topics."""
    return split_frames(records(spark, tables_dir))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every main-topic payload decoded with the schema its frame names."""
    recs = main_topic(records(spark, tables_dir)).select("topic", "partition", "offset", "value")
    out = decode_frames(recs, event_schemas(spark, tables_dir))
    return out.select(
        "topic", "partition", "offset",
        frame_schema_id("value").alias("schema_id"),
        "decoded",
        F.col("payload.data.product_code").alias("product_code"),
        F.col("payload.data.company_code").alias("company_code"),
        F.col("payload.data.channel").alias("channel"),
    )


def flatten_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten envelope attributes of each main-topic record, by header name."""
    return named_envelope(main_topic(records(spark, tables_dir)))


def envelope_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy positional envelope reading of each main-topic record."""
    return positional_envelope(main_topic(records(spark, tables_dir)))


def header_lookup_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``find_header_value`` registered for SQL and queried over all records."""
    register_header_function(spark)
    records(spark, tables_dir).createOrReplaceTempView("topic_records")
    return spark.sql(HEADER_LOOKUP_SQL)


def envelope_problems(recs: DataFrame, schemas) -> DataFrame:
    """Main-topic records with a sorted list of every envelope/payload problem.

    Set logic uses native array functions (``array_except``,
    ``array_intersect``); the per-element lambdas for repeated keys only run
    on the rare rows whose key list has duplicates.
    """
    expected = F.array(*[F.lit(k) for k in ENVELOPE_ATTRIBUTES])
    keys = F.coalesce(F.col("headers.key"), F.array().cast("array<string>"))
    missing = F.array_except(expected, keys)
    repeats = F.array_distinct(F.filter(
        F.transform(F.sequence(F.lit(1), F.size(keys)),
                    lambda i: F.when(F.array_position(keys, F.element_at(keys, i)) < i,
                                     F.element_at(keys, i))),
        lambda k: k.isNotNull()))
    has_repeats = F.size(keys) != F.size(F.array_distinct(keys))
    none = F.array().cast("array<string>")

    def prefixed(prefix, arr):
        return F.transform(arr, lambda k: F.concat(F.lit(prefix), k))

    codes = F.concat(
        F.when(F.size(keys) == 0, F.array(F.lit("no_headers"))).otherwise(none),
        F.when(F.size(missing) > 0, prefixed("missing:", missing)).otherwise(none),
        F.when(has_repeats, prefixed("repeated:", repeats)).otherwise(none),
        F.when(F.array_intersect(keys, expected) != F.array_intersect(expected, keys),
               F.array(F.lit("out_of_order"))).otherwise(none),
        F.when(F.array_contains(keys, F.lit("time"))
               & parse_instant(header_text("headers", "time")).isNull(),
               F.array(F.lit("bad_time"))).otherwise(none),
        F.when(F.col("value").isNull(), F.array(F.lit("null_value"))).otherwise(none),
        F.when(~F.col("decoded"), F.array(F.lit("undecodable"))).otherwise(none),
    )
    decoded = decode_frames(main_topic(recs), schemas).drop("payload")
    return (decoded.withColumn("problems", F.sort_array(F.array_distinct(codes)))
            .where(F.size("problems") > 0)
            .drop("decoded"))


def quarantine_envelopes(recs: DataFrame, schemas, path: str) -> DataFrame:
    """Write flagged records, unchanged plus their problems, to ``path``."""
    envelope_problems(recs, schemas).write.mode("errorifexists").parquet(path)
    return recs.sparkSession.read.parquet(path)


def envelope_validation(spark: SparkSession, tables_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Main-topic records breaking the envelope or payload layout, quarantined."""
    path = new_work_dir(spark, "envelope-quarantine", work_dir)
    flagged = quarantine_envelopes(records(spark, tables_dir),
                                   event_schemas(spark, tables_dir), path)
    return flagged.select("topic", "partition", "offset", "problems")


def schema_version_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (topic, framed schema id) and the broker time span."""
    recs = records(spark, tables_dir)
    sid = F.when(is_framed("value"), frame_schema_id("value")).alias("schema_id")
    return (recs.groupBy("topic", sid)
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))


def _with_id(recs: DataFrame) -> DataFrame:
    return recs.withColumn("id", header_text("headers", "id"))


def redelivery_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, NULL ids, distinct ids, redeliveries."""
    recs = _with_id(records(spark, tables_dir))
    out = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("id").isNull()).cast("bigint").alias("n_null_id"),
        F.countDistinct("id").alias("n_distinct_ids"),
    )
    return out.withColumn("n_redelivered",
                          F.col("n_records") - F.col("n_null_id") - F.col("n_distinct_ids"))


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once per topic, with count and time span."""
    recs = _with_id(records(spark, tables_dir)).where(F.col("id").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (recs.groupBy("topic", "id")
            .agg(F.count(F.lit(1)).alias("n_deliveries"),
                 F.countDistinct("partition").alias("n_partitions"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 first.getField("offset").alias("first_offset"))
            .where(F.col("n_deliveries") >= 2))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges inside each topic partition's archived span."""
    return find_gaps(records(spark, tables_dir), ["topic", "partition"], "offset")


def partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, next offset, records, latest time."""
    return (records(spark, tables_dir).groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 (F.max("offset") + 1).alias("next_offset"),
                 F.count(F.lit(1)).alias("n_records"), F.max("timestamp").alias("max_ts")))


def event_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per event date and declared type, variants kept."""
    ev = event_table(spark, tables_dir)
    return ev.groupBy("date", "type").agg(F.count(F.lit(1)).alias("n_events"))


def _decoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_table(spark, tables_dir)


def daily_transmission_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per event date and product with success and error counts."""
    ev = _decoded_events(spark, tables_dir)
    return outcome_counts(ev, ["date", "product_code"], F.col("company_code"))


def transmission_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per producing source and product with success and error counts."""
    ev = _decoded_events(spark, tables_dir)
    return outcome_counts(ev, ["source", "product_code"], F.col("company_code"))


def hourly_transmission_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per event-time hour and product; late events count in their hour."""
    ev = _decoded_events(spark, tables_dir).where(F.col("time").isNotNull())
    ev = ev.withColumn("hour_start", F.date_trunc("hour", "time"))
    return outcome_counts(ev, ["hour_start", "product_code"], F.col("company_code"))


def company_volume_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the ten companies with the most events."""
    ev = _decoded_events(spark, tables_dir).where(
        F.col("product_code").isNotNull() & F.col("company_code").isNotNull())
    counts = ev.groupBy("product_code", "company_code").agg(F.count(F.lit(1)).alias("n_events"))
    ranked = top_k_per_group(counts, ["product_code"],
                             [F.col("n_events").desc(), F.col("company_code").asc()], 10)
    return ranked.select("product_code", "rank", "company_code", "n_events")


def _micros(c) -> F.Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def late_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker arrival date: events, untimed events, events over a day late."""
    ev = event_table(spark, tables_dir)
    late_micros = _micros("timestamp") - _micros("time")
    return (ev.groupBy(F.to_date("timestamp").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("time").isNull()).cast("bigint").alias("n_untimed"),
                 F.count_if(late_micros > 24 * MICROS_PER_HOUR).cast("bigint").alias("n_late"),
                 F.max(late_micros / F.lit(float(MICROS_PER_HOUR))).alias("max_late_hours")))


def delivery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 of broker time minus event time, per product."""
    ev = _decoded_events(spark, tables_dir).where(F.col("time").isNotNull())
    lag = (_micros("timestamp") - _micros("time")) / F.lit(float(MICROS_PER_SECOND))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (ev.groupBy("product_code")
            .agg(F.count(F.lit(1)).alias("n_events"), q.alias("_q"))
            .select("product_code", "n_events",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_declarants_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and approximate distinct declarants (message keys) per event date;
    events without a key count as events only."""
    ev = event_table(spark, tables_dir).where(F.col("time").isNotNull())
    return (ev.groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.approx_count_distinct("key", DISTINCT_RSD).cast("double")
                 .alias("approx_declarants")))


def declarant_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declarant: events, successes, errors, first and last event time."""
    ev = _decoded_events(spark, tables_dir).withColumn("declarant", F.col("key").cast("string"))
    measures = outcome_measures(F.col("company_code"))
    return ev.groupBy("declarant").agg(
        F.count(F.lit(1)).alias("n_events"),
        *[F.count_if(p).cast("bigint").alias(n) for n, p in measures.items()],
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per product and submission channel, channel text kept exactly."""
    ev = _decoded_events(spark, tables_dir)
    return ev.groupBy("product_code", "channel").agg(F.count(F.lit(1)).alias("n_events"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views named after them) stating what some
# of the reports above return; the tests compare each report with it.
# Times come out as UTC wall-clock TIMESTAMPs.


def _duck_header(name: str) -> str:
    """DuckDB text of the first header keyed ``name``."""
    return f"decode(list_filter(headers, lambda h: h.key = '{name}')[1].value)"


_DUCK_ISO = (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")


def _duck_instant(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_DUCK_ISO}') "
            f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) END")


UNFRAMED_MESSAGES_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 1 THEN ('0x' || substr(hex(value), 1, 2))::INTEGER END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id,
       CASE WHEN octet_length(value) >= 5 THEN substr(hex(value), 11) END AS body_hex
FROM topic_records
"""

NAMED_ENVELOPE_SQL = f"""
WITH t AS (
  SELECT topic, "partition", "offset",
         {', '.join(f'{_duck_header(a)} AS "{a}"' for a in ENVELOPE_ATTRIBUTES if a != 'time')},
         {_duck_instant(_duck_header('time'))} AS "time"
  FROM topic_records WHERE topic = 'filing.transmitted')
SELECT topic, "partition", "offset", {', '.join(f'"{a}"' for a in ENVELOPE_ATTRIBUTES)},
       CAST("time" AS DATE) AS "date"
FROM t
"""

POSITIONAL_ENVELOPE_SQL = f"""
SELECT topic, "partition", "offset", {_duck_header('specversion')} AS specversion,
       {', '.join(f'decode(headers[{i + 1}].value) AS "{"time_text" if a == "time" else a}"'
                  + (f', {_duck_instant(f"decode(headers[{i + 1}].value)")} AS "time"'
                     if a == "time" else '')
                  for i, a in enumerate(ENVELOPE_ATTRIBUTES) if i > 0)}
FROM topic_records WHERE topic = 'filing.transmitted'
"""

HEADER_HEX_SQL = """
SELECT topic, "partition", "offset",
       hex(list_filter(headers, lambda h: h.key = 'specversion')[1].value) AS spec_hex,
       hex(list_filter(headers, lambda h: h.key = 'id')[1].value) AS id_hex
FROM topic_records
"""

SCHEMA_ID_MIX_SQL = """
SELECT topic,
       CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
            THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id,
       count(*) AS n_records, timezone('UTC', min("timestamp")) AS first_ts,
       timezone('UTC', max("timestamp")) AS last_ts
FROM topic_records GROUP BY ALL
"""

PARTITION_REDELIVERY_SQL = f"""
WITH r AS (SELECT topic, "partition", {_duck_header('id')} AS id FROM topic_records)
SELECT topic, "partition", count(*) AS n_records,
       count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       count(DISTINCT id) AS n_distinct_ids,
       count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id) AS n_redelivered
FROM r GROUP BY ALL
"""

REPEATED_IDS_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset", "timestamp", {_duck_header('id')} AS id
           FROM topic_records)
SELECT topic, id, count(*) AS n_deliveries, count(DISTINCT "partition") AS n_partitions,
       timezone('UTC', min("timestamp")) AS first_ts, timezone('UTC', max("timestamp")) AS last_ts,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM r WHERE id IS NOT NULL GROUP BY topic, id HAVING count(*) >= 2
"""

MISSING_OFFSETS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt > "offset" + 1
"""

PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") + 1 AS next_offset, count(*) AS n_records,
       timezone('UTC', max("timestamp")) AS max_ts
FROM topic_records GROUP BY ALL
"""

_DUCK_EVENTS = f"""
WITH r AS (
  SELECT "timestamp", "partition", "offset", {_duck_header('id')} AS id,
         {_duck_header('time')} AS time_text, {_duck_header('type')} AS "type"
  FROM topic_records WHERE topic = 'filing.transmitted'),
e AS (SELECT * FROM r WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1),
ev AS (SELECT *, {_duck_instant('time_text')} AS "time" FROM e)
"""

EVENTS_BY_DATE_TYPE_SQL = _DUCK_EVENTS + """
SELECT CAST("time" AS DATE) AS "date", "type", count(*) AS n_events
FROM ev GROUP BY ALL
"""

LATE_EVENTS_BY_ARRIVAL_SQL = _DUCK_EVENTS + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date, count(*) AS n_events,
       count(*) FILTER (WHERE "time" IS NULL) AS n_untimed,
       count(*) FILTER (WHERE epoch_us("timestamp") - epoch_us("time") > 86400000000) AS n_late,
       max((epoch_us("timestamp") - epoch_us("time")) / 3600000000.0) AS max_late_hours
FROM ev GROUP BY ALL
"""


def envelope_problem_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker arrival date and problem code: main-topic records showing it.

    The daily operations view of the envelope quarantine: which layout
    problems producers send, and when they started.
    """
    flagged = envelope_problems(records(spark, tables_dir), event_schemas(spark, tables_dir))
    return (flagged.select(F.to_date("timestamp").alias("arrival_date"),
                           F.explode("problems").alias("problem"))
            .groupBy("arrival_date", "problem")
            .agg(F.count(F.lit(1)).alias("n_records")))

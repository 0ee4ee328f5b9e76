"""Single-purpose streaming queries over shop events.

No query uses a watermark: events count however late they arrive, so state must never expire.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, when

from tallymill.functions.clock import minutes, timestamp_ntz_literal, period_start
from tallymill.operators import events
from tallymill.operators.events import CART, EVENT_COLUMNS, PURCHASE, RECORD_KEY, VIEW
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import create_run_folder
from tallymill.sources.sizing import repartition_if_small
from tallymill.sources.tables import read_table, stream_log_table
from tallymill.sources.topics import stream_topics
from tallymill.streaming.keyed import KeyedTable
from tallymill.streaming.runner import append_stream, publish_batches

EVENTS = "events"
TOTALS = "totals"

FIRST_RUN_CUTOFF = datetime(2025, 10, 6)

# An event is late if it arrives more than this long after the end of its hourly window.
LATE_AFTER_MINUTES = 60


def read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop topic as a stream, starting from the earliest record."""
    return stream_log_table(spark, data_dir, "shop_event_log")


def _upsert_totals(
    totals: DataFrame, keys: list[str], output: Output, every: str | None
) -> DataFrame:
    table = KeyedTable(TOTALS, keys, totals.schema)
    publish_batches(totals, output, table.upsert, every)
    return table.read(output)


def pass_on_orders(
    log: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Append purchase and add-to-cart events to a table."""
    return append_stream(
        events.events_of_type(log, PURCHASE, CART), output, EVENTS, every
    )


def enrich(log: DataFrame, output: Output, every: str | None = None) -> DataFrame:
    """Append all events to a table, enriched with hour, day, month and a weekend flag."""
    return append_stream(
        events.with_calendar(events.parse_events(log)), output, EVENTS, every
    )


def count_by_type(
    log: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Maintain a table of event counts by type."""
    totals = events.parse_events(log).groupBy("event").agg(count("*").alias("total"))
    return _upsert_totals(totals, ["event"], output, every)


def count_views(log: DataFrame, output: Output, every: str | None = None) -> DataFrame:
    """Maintain a table of each product's view count and latest view time."""
    totals = (
        events.events_of_type(log, VIEW)
        .groupBy("product")
        .agg(count("*").alias("views"), F.max("event_time").alias("last_viewed_at"))
    )
    return _upsert_totals(totals, ["product"], output, every)


def count_by_hour(
    log: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Maintain counts and amounts by hour, city and event type, counting late events separately."""
    keys = ["hour_start", "city", "event"]
    is_late = col("appended_at") - col("hour_start") > minutes(60 + LATE_AFTER_MINUTES)
    totals = (
        events.parse_events(log, "appended_at")
        .withColumn("hour_start", period_start(col("event_time")))
        .groupBy(*keys)
        .agg(
            count_if(~is_late).alias("on_time"),
            F.sum(when(~is_late, col("price")).otherwise(0)).alias("amount"),
            count_if(is_late).alias("late"),
        )
    )
    return _upsert_totals(totals, keys, output, every)


def drop_repeats(log: DataFrame, output: Output, every: str | None = None) -> DataFrame:
    """Deduplicate events across micro-batches and append them to a table.

    ``dropDuplicates`` would shuffle all duplicates of an event to one task, whereas an aggregation
    combines them map-side. An event is new if its earliest and latest batch timestamps are equal.
    """
    dedup_keys = ["topic", *EVENT_COLUMNS]
    new_events = (
        events.parse_events(log)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*dedup_keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .select(*dedup_keys)
    )
    publish_batches(
        new_events, output, lambda batch, version: version.write(EVENTS, batch), every
    )
    return output.appended(EVENTS, new_events.schema)


def stream_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, filtering for purchase and add-to-cart events."""
    return pass_on_orders(
        read_log_stream(spark, data_dir), Output.temporary(spark, "orders")
    )


def stream_event_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, adding calendar columns to every event."""
    return enrich(read_log_stream(spark, data_dir), Output.temporary(spark, "enriched"))


def stream_event_counts(
    spark: SparkSession, data_dir: str, first_run_ends: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Replay the topic in two runs and return counts by type at the cutoff and at the end."""
    log = repartition_if_small(
        read_table(spark, data_dir, "shop_event_log"), *RECORD_KEY
    )
    topic_dir = create_run_folder(spark, "replayed-topic")
    output = Output.temporary(spark, "event-counts")

    def append_and_count(records: DataFrame) -> DataFrame:
        records.write.mode("append").parquet(topic_dir)
        return count_by_type(stream_topics(spark, topic_dir), output)

    before_cutoff = col("appended_at") < timestamp_ntz_literal(first_run_ends)
    cutoff_counts = append_and_count(log.where(before_cutoff)).withColumnRenamed(
        "total", "total_at_stop"
    )
    return cutoff_counts.join(
        append_and_count(log.where(~before_cutoff)), "event", "right"
    ).fillna(0)


def stream_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, maintaining view counts per product."""
    return count_views(
        read_log_stream(spark, data_dir), Output.temporary(spark, "views")
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, maintaining hourly aggregates per city and event type."""
    return count_by_hour(
        read_log_stream(spark, data_dir), Output.temporary(spark, "hourly")
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, removing duplicate events."""
    return drop_repeats(
        read_log_stream(spark, data_dir), Output.temporary(spark, "dedup")
    )

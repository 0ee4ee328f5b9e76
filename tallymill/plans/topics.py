"""Keyed message producer, plus topic and consumer group reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
)

from tallymill.functions.text import null_to_zero
from tallymill.operators import topics
from tallymill.operators.joins import union_all
from tallymill.operators.ordering import top_per_key
from tallymill.operators.topics import PARTITION_KEY
from tallymill.sources.outputs import QUARANTINE, VERSION_COLUMN, Output
from tallymill.sources.schemas import BIGINT, LOG_RECORD, TEXT, extend_schema, struct
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import broadcast_if_few_rows
from tallymill.sources.tables import read_table
from tallymill.sources.topics import (
    KAFKA_PREFIX,
    append_records,
    read_topic_folder,
    read_topics,
)

TOPIC_PARTITIONS = 3
HEAD_RECORDS = 6

SENT = "sent"
DELIVERED = "delivered"
OFFSETS = "offsets"

_PUBLISHED_SCHEMA = struct(
    line_id=BIGINT,
    topic=TEXT,
    msg_key=TEXT,
    msg_value=TEXT,
    key_seq=BIGINT,
    partition_no=BIGINT,
    offset_no=BIGINT,
)
_DELIVERY_SCHEMA = extend_schema(LOG_RECORD, group_id=TEXT)
_OFFSET_SCHEMA = struct(
    group_id=TEXT, topic=TEXT, partition_no=BIGINT, committed_offset=BIGINT
)


def publish_keyed(
    feed: DataFrame,
    address: str,
    output: Output,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish unsent ``key:payload`` lines and return all records sent so far.

    Folder-backed topics store line IDs with their records. Kafka brokers don't, and assign
    partitions and offsets themselves, so records sent to Kafka are tracked in ``output``. A line is
    sent twice only if the job stops between sending and recording it. Lines without a colon are
    written to the quarantine table in ``output``.
    """

    def read_sent_records() -> DataFrame:
        if address.startswith(KAFKA_PREFIX):
            return output.appended(SENT, _PUBLISHED_SCHEMA)
        return read_topic_folder(output.spark, address, _PUBLISHED_SCHEMA)

    parsed = topics.split_keyed(feed)
    sent = read_sent_records()
    unsent = (
        parsed.where(isnotnull("msg_value"))
        .drop("line")
        .join(sent, "line_id", "left_anti")
    )
    with output.publish() as version:
        version.write(
            QUARANTINE, parsed.where(isnull("msg_value")).select(*feed.columns)
        )
        if address.startswith(KAFKA_PREFIX):
            # Per-key ordering is preserved only if a single task sends all messages for the key.
            by_key = version.write(SENT, unsent).repartition("topic", "msg_key")
            append_records(by_key.sortWithinPartitions("line_id"), address)
        else:
            append_records(
                topics.append_positions(unsent, sent, num_partitions), address
            )
    return read_sent_records()


def poll(
    log: DataFrame, group_id: str, output: Output, limit: int | None = None
) -> DataFrame:
    """Deliver a consumer group's unread records, up to ``limit`` per topic, then commit offsets.

    Returns each partition's ``committed_offset``, ``log_end_offset`` and ``lag`` after the run.
    Multiple groups can share an output, and each receives every record exactly once.
    """
    offset = col("offset_no")
    committed = col("committed_offset")
    commits = output.appended(OFFSETS, _OFFSET_SCHEMA).where(
        col("group_id") == group_id
    )
    positions = commits.groupBy(*PARTITION_KEY).agg(
        F.max(committed).alias("committed_offset")
    )
    unread = log.join(
        broadcast_if_few_rows(positions), list(PARTITION_KEY), "left"
    ).where(committed.isNull() | (offset >= committed))
    if limit is not None:
        unread = top_per_key(
            unread, ["topic"], ["partition_no", "offset_no"], limit, "turn"
        )
    group_col = lit(group_id).alias("group_id")
    with output.publish() as version:
        delivered = version.write(
            DELIVERED, unread.select(*LOG_RECORD.names, group_col)
        )
        offset_sources = [
            positions,
            delivered.withColumn("committed_offset", offset + 1),
            log.withColumns({"log_start": offset, "log_end": offset + 1}),
        ]
        next_offset = coalesce(F.max(committed), F.min("log_start"))
        offsets = (
            union_all(offset_sources)
            .groupBy(group_col, *PARTITION_KEY)
            .agg(
                next_offset.alias("committed_offset"),
                F.max("log_end").alias("log_end_offset"),
                null_to_zero(F.max("log_end") - next_offset).alias("lag"),
            )
        )
        return version.write(OFFSETS, offsets)


def round_trip(
    feed: DataFrame,
    address: str,
    group_id: str,
    output: Output,
    limit: int = HEAD_RECORDS,
) -> DataFrame:
    """Publish the feed, then consume it in two polls, the first capped at ``limit`` per topic.

    Returns a delivery summary per topic and key, with the partition's final committed offset.
    """
    sent = publish_keyed(feed, address, output.child("producer"))
    consumer_output = output.child("consumer")
    log = read_topics(output.spark, address, group=group_id).join(
        broadcast_if_few_rows(sent.select("topic").distinct()), "topic", "left_semi"
    )
    poll(log, group_id, consumer_output, limit)
    first_poll_version = consumer_output.versions()[-1].name
    offsets = poll(log, group_id, consumer_output).select(
        *PARTITION_KEY, "committed_offset"
    )
    key_stats = (
        consumer_output.read(DELIVERED, _DELIVERY_SCHEMA)
        .where(col("group_id") == group_id)
        .groupBy("topic", "msg_key", "partition_no")
        .agg(
            F.count("*").alias("delivered"),
            count_if(col(VERSION_COLUMN) == first_poll_version).alias("first_run"),
            min_by("msg_value", "offset_no").alias("first_value"),
            max_by("msg_value", "offset_no").alias("last_value"),
        )
    )
    with_offsets = key_stats.join(broadcast_if_few_rows(offsets), list(PARTITION_KEY))
    return with_offsets.select(*key_stats.columns, "committed_offset")


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_table(spark, data_dir, name).withColumn("source", lit(name))
        for name in ("shop_event_log", "tally_log")
    )


def tally_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending tally reports, partitioning by key and preserving per-key order."""
    output = Output.temporary(spark, "producer")
    feed = read_table(spark, data_dir, "tally_feed_lines")
    return publish_keyed(feed, f"{output.folder}/topics", output)


def tally_topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending tally reports and read them with a consumer group that stops and resumes."""
    output = Output.temporary(spark, "round-trip")
    feed = read_table(spark, data_dir, "tally_feed_lines")
    return round_trip(feed, f"{output.folder}/topics", "tally-board", output)


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of messages and keys across each topic's partitions."""
    return topics.key_distribution(_read_logs(spark, data_dir))


def topic_head(
    spark: SparkSession, data_dir: str, count: int = HEAD_RECORDS
) -> DataFrame:
    """Return the first ``count`` messages of each topic."""
    return topics.first_records(_read_logs(spark, data_dir), count)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, which cause lag to overstate the unread record count."""
    return topics.offset_gaps(_read_logs(spark, data_dir))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed offset, log end offset and lag per consumer group and partition."""
    positions = topics.latest_committed_offsets(
        read_table(spark, data_dir, "group_commits")
    )
    return topics.group_lag(
        _read_logs(spark, data_dir), materialize(positions, "positions")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag at every offset commit."""
    commits = read_table(spark, data_dir, "group_commits")
    return topics.lag_history(_read_logs(spark, data_dir), commits)

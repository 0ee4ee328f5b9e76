"""Keyed messages, tally payloads and consumer group offsets in a partitioned log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tallymill.functions.clock import period_start
from tallymill.functions.text import (
    substring_after,
    as_integer,
    substring_before,
    empty_to_null,
    null_to_zero,
    format_console_line,
)
from tallymill.operators.events import RECORD_KEY
from tallymill.operators.joins import join_lookup, join_salted, union_all
from tallymill.operators.ordering import (
    sequenced,
    top_per_key,
    with_previous,
    with_running,
)
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import broadcast_if_few_rows

PARTITION_KEY = ("topic", "partition_no")
POSITION_KEY = ("group_id", *PARTITION_KEY)

# Records are counted in blocks of 2^14 offsets to avoid recounting a partition per consumer group.
_OFFSET_BLOCK_BITS = 14


def split_keyed(feed: DataFrame) -> DataFrame:
    """Add each line's ``msg_key`` and ``msg_value``; the latter is null if there is no colon."""
    key = substring_before(col("line"), ":")
    value = substring_after(col("line"), ":")
    return feed.withColumns({"msg_key": key, "msg_value": value})


def append_positions(
    messages: DataFrame, log: DataFrame, num_partitions: int
) -> DataFrame:
    """Hash-partition new messages by key and number them by ``line_id``, continuing from ``log``.

    ``offset_no`` increments per partition and ``key_seq`` per key. Both are zero-based.
    """
    df = messages.withColumn(
        "partition_no", pmod(xxhash64("msg_key"), lit(num_partitions))
    )
    counter_keys = {"key_seq": ["topic", "msg_key"], "offset_no": PARTITION_KEY}
    for name, keys in counter_keys.items():
        last_assigned = log.groupBy(*keys).agg(F.max(name).alias(name))
        df = join_salted(df, last_assigned, keys, ["line_id"], "left").fillna(-1, name)
    numbered = sequenced(df, "line_id")
    for name, keys in counter_keys.items():
        counted = with_running(numbered, keys, "added", lit(1))
        numbered = counted.withColumn(name, col(name) + col("added"))
    return numbered.select(*messages.columns, "key_seq", "partition_no", "offset_no")


def _payload_item(name: str) -> Column:
    """Extract the value of the last ``name=value`` token in a space-delimited message."""
    # With no match, substring_index returns the whole padded message, whose first token is empty.
    padded = concat(lit(" "), "msg_value")
    return substring_before(substring_index(padded, f" {name}=", -1), " ")


def with_tally(log: DataFrame) -> DataFrame:
    """Add ``mesa`` and ``votos`` from the message payload, each null if missing or malformed."""
    return log.withColumns(
        {
            "mesa": empty_to_null(_payload_item("mesa")),
            "votos": as_integer(_payload_item("votos")),
        }
    )


def consumed_records(log: DataFrame) -> DataFrame:
    """Return each record with its console consumer output line and parsed tally."""
    line = format_console_line(
        "Partition:",
        col("partition_no"),
        " | Offset:",
        col("offset_no"),
        " | ",
        col("msg_key"),
        " | ",
        col("msg_value"),
    )
    return with_tally(
        log.select(*RECORD_KEY, "msg_key", "msg_value", line.alias("line"))
    )


def key_distribution(log: DataFrame) -> DataFrame:
    """Summarize how each key's messages are distributed across the topic's partitions."""
    per_key = log.groupBy(*PARTITION_KEY, "msg_key").agg(
        count("*").alias("messages"),
        count_if(isnull("msg_value")).alias("null_values"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )
    sizes = log.groupBy(*PARTITION_KEY).agg(count("*").alias("records"))
    return join_lookup(
        per_key, materialize(sizes, "sizes"), PARTITION_KEY, ["msg_key"]
    ).select(
        *per_key.columns,
        (col("messages") / col("records")).alias("partition_share"),
        count("*").over(Window.partitionBy("topic", "msg_key")).alias("key_partitions"),
    )


def first_records(log: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` records per ``source`` and topic, by partition and offset."""
    order_cols = ["partition_no", "offset_no"]
    return top_per_key(log, ["source", "topic"], order_cols, limit, "seq").select(
        "source", "topic", "seq", *order_cols, "msg_key", "msg_value"
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive records in each partition."""
    offset = col("offset_no")
    prev_offset = col("before")
    block = col("offsets")
    # Collapse each block into contiguous ranges first, so only the ranges need a global sort.
    offsets = sort_array(collect_set(offset)).alias("offsets")
    starts = F.filter(block, lambda x, i: ~(x - get(block, i - 1)).eqNullSafe(1))
    ends = F.filter(block, lambda x, i: ~(get(block, i + 1) - x).eqNullSafe(1))
    ranges = (
        log.groupBy(*PARTITION_KEY, _offset_block("offset_no"))
        .agg(offsets)
        .select(
            *PARTITION_KEY, inline(arrays_zip(starts, ends)).alias("offset_no", "last")
        )
    )
    return (
        with_previous(
            sequenced(ranges, *RECORD_KEY), PARTITION_KEY, "before", col("last")
        )
        .where(offset > prev_offset + 1)
        .select(
            *PARTITION_KEY,
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing"),
        )
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition as ``current_offset``, even if it rewinds."""
    latest = F.max(struct("committed_at", "committed_offset"))
    return (
        commits.where(isnotnull("committed_offset"))
        .groupBy(*POSITION_KEY)
        .agg(
            latest["committed_offset"].alias("current_offset"),
            F.max("committed_at").alias("committed_at"),
        )
    )


def _join_consumer_groups(
    df: DataFrame, group_offsets: DataFrame, how: str
) -> DataFrame:
    """Join rows to each consumer group on their topic and its offset in their partition."""
    subscriptions = broadcast_if_few_rows(
        group_offsets.select("group_id", "topic").distinct()
    )
    offset_lookup = (
        broadcast_if_few_rows(group_offsets) if how == "left" else group_offsets
    )
    return df.join(subscriptions, "topic").join(offset_lookup, list(POSITION_KEY), how)


def unread_records(log: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Return the records at or after each consumer group's current offset in its topics.

    If a group has no offset for a partition, all of that partition's records are returned.
    """
    current_offset = col("current_offset")
    joined = _join_consumer_groups(log, group_offsets, "left")
    return joined.where(current_offset.isNull() | (col("offset_no") >= current_offset))


def _offset_block(offset_col: str) -> Column:
    return shiftright(offset_col, _OFFSET_BLOCK_BITS)


def group_lag(log: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Compute the current offset, log end offset, lag and unread count per group and partition."""
    current_offset = col("current_offset")
    records = log.select(
        *PARTITION_KEY, "offset_no", _offset_block("offset_no").alias("block")
    )
    blocks = records.groupBy(*PARTITION_KEY, "block").agg(
        count("*").alias("records"), F.max("offset_no").alias("last_offset")
    )
    is_fully_unread = current_offset.isNull() | (
        col("block") > _offset_block("current_offset")
    )
    full_blocks = _join_consumer_groups(blocks, group_offsets, "full").withColumn(
        "unread", when(is_fully_unread, col("records"))
    )
    current_blocks = group_offsets.withColumn("block", _offset_block("current_offset"))
    current_block_unread = (
        records.join(current_blocks, [*PARTITION_KEY, "block"])
        .where(col("offset_no") >= current_offset)
        .select(*POSITION_KEY, lit(1).alias("unread"))
    )
    log_end = F.max("last_offset") + 1
    return (
        union_all([full_blocks, current_block_unread])
        .groupBy(*POSITION_KEY)
        .agg(
            F.max(current_offset).alias("current_offset"),
            log_end.alias("log_end_offset"),
            (log_end - F.max(current_offset)).alias("offset_lag"),
            null_to_zero(F.sum("unread")).alias("unread"),
        )
    )


def lag_history(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each commit with the log end offset and lag at commit time, and a rewind flag."""
    deduped_commits = (
        commits.where(isnotnull("committed_offset"))
        .groupBy(*POSITION_KEY, col("committed_at").alias("at"))
        .agg(F.max("committed_offset").alias("committed_offset"))
    )
    # Appends have a null group_id, so they sort before commits with the same timestamp.
    events = union_all([deduped_commits, _arrivals(log, deduped_commits)])
    timeline = sequenced(events, *PARTITION_KEY, "at", "group_id")
    with_end = with_running(
        timeline, PARTITION_KEY, "log_end", col("last_offset") + 1, F.max
    )
    commit_rows = with_end.where(isnotnull("group_id"))
    committed = col("committed_offset")
    lagged = with_previous(commit_rows, POSITION_KEY, "before", committed)
    return lagged.select(
        *POSITION_KEY,
        col("at").alias("committed_at"),
        committed,
        col("log_end").alias("log_end_offset"),
        (col("log_end") - committed).alias("offset_lag"),
        (committed < col("before")).eqNullSafe(True).alias("rewound"),
    )


def _arrivals(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the highest offset per partition and append time.

    A minute in which the partition has no commits is aggregated into one row.
    """
    commit_minutes = commits.select(
        *PARTITION_KEY,
        period_start(col("at"), 1).alias("minute"),
        lit(True).alias("watched"),
    ).distinct()
    appended_at = col("appended_at")
    return (
        log.withColumn("minute", period_start(appended_at, 1))
        .join(
            materialize(commit_minutes, "commit-minutes"),
            [*PARTITION_KEY, "minute"],
            "left",
        )
        .withColumn("at", when(col("watched"), appended_at).otherwise(col("minute")))
        .groupBy(*PARTITION_KEY, "at")
        .agg(F.max("offset_no").alias("last_offset"))
    )

"""Consume the tally topics from the earliest offsets or from each group's committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, localtimestamp

from tallymill.operators import topics
from tallymill.operators.joins import join_null_safe, union_all
from tallymill.operators.ordering import first_per_key
from tallymill.operators.topics import POSITION_KEY
from tallymill.sources.outputs import Output, Version
from tallymill.sources.schemas import BIGINT, TEXT, TIME, extend_schema, struct
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import read_table, stream_log_table
from tallymill.streaming.keyed import KeyedTable
from tallymill.streaming.runner import append_stream, publish_batches

RECORDS = "records"

_COMMIT_SCHEMA = struct(
    group_id=TEXT,
    topic=TEXT,
    partition_no=BIGINT,
    committed_at=TIME,
    resumed_from=BIGINT,
)
# Offset range and record count delivered per group and partition since resuming from a commit.
DELIVERIES = KeyedTable(
    "positions",
    _COMMIT_SCHEMA.names,
    extend_schema(
        _COMMIT_SCHEMA, first_offset=BIGINT, new_offset=BIGINT, delivered=BIGINT
    ),
)

# Tracks the processed commits and each group's starting offsets for the pass over the log that
# began at ``first_version``.
_STARTS_TABLE = "starts"
_START_SCHEMA = extend_schema(
    _COMMIT_SCHEMA, current_offset=BIGINT, first_version=BIGINT
)


def consume(
    log: DataFrame, group: str, output: Output, trigger_interval: str | None = None
) -> DataFrame:
    """Parse each record's payload and append the record to the consumer group's output table."""
    return append_stream(
        topics.consumed_records(log), output.child(group), RECORDS, trigger_interval
    )


def resume_groups(
    log: DataFrame,
    commits: DataFrame,
    output: Output,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Deliver unread records to each consumer group and return its progress per partition.

    Records and new offsets are published atomically. All groups share one pass over the log. If a
    commit rewinds a group's offset or a new subscriber appears, the log is replayed and the other
    groups skip the records they have already received.
    """
    start_offsets_df, first_version = _plan_pass(commits, output)

    def deliver_batch(batch: DataFrame, version: Version) -> None:
        unread_df = topics.unread_records(batch, start_offsets_df).drop(
            "current_offset"
        )
        delivered_df = version.write(RECORDS, unread_df).withColumns(
            {
                "first_offset": col("offset_no"),
                "new_offset": col("offset_no") + 1,
                "delivered": lit(1),
            }
        )
        DELIVERIES.accumulate(
            delivered_df, version, first_offset=F.min, new_offset=F.max
        )

    publish_batches(log, output, deliver_batch, trigger_interval, first_version)
    return _read_latest_deliveries(output)


def _plan_pass(commits: DataFrame, output: Output) -> tuple[DataFrame, int]:
    """Publish and return each group's starting offsets and the first version of the log pass."""
    offset_store = output.child(_STARTS_TABLE)
    previous_df = offset_store.latest(_STARTS_TABLE, _START_SCHEMA)
    first_version = previous_df.agg(F.max("first_version")).first()[0] or 0
    latest_df = topics.latest_committed_offsets(commits).withColumn(
        "resumed_from", col("current_offset")
    )
    pending_df = materialize(
        join_null_safe(latest_df, previous_df, _COMMIT_SCHEMA.names, "left_anti"),
        "new-commits",
    )
    unchanged_df = previous_df.join(pending_df, list(POSITION_KEY), "left_anti").drop(
        "first_version"
    )
    if output.versions():
        delivered_df = DELIVERIES.read(output).withColumnRenamed(
            "new_offset", "current_offset"
        )
        progress_df = union_all([previous_df, delivered_df]).select(*pending_df.columns)
        if _needs_replay(pending_df, progress_df):
            first_version = output.next_number()
            unaffected_df = progress_df.join(
                pending_df, list(POSITION_KEY), "left_anti"
            )
            order = map(desc, ("committed_at", "resumed_from", "current_offset"))
            unchanged_df = first_per_key(unaffected_df, POSITION_KEY, *order)
    first_version_col = lit(first_version).cast("long")
    start_offsets_df = pending_df.unionByName(unchanged_df).withColumn(
        "first_version", first_version_col
    )
    with offset_store.publish() as version:
        return (
            version.write(_STARTS_TABLE, start_offsets_df).drop("first_version"),
            first_version,
        )


def _needs_replay(commits: DataFrame, progress: DataFrame) -> bool:
    """Return whether a new commit needs records that the current pass may have already read past."""
    max_offsets_df = progress.groupBy(*POSITION_KEY).agg(
        F.max("current_offset").alias("passed")
    )
    rewinds_df = commits.join(max_offsets_df, list(POSITION_KEY)).where(
        col("current_offset") < col("passed")
    )
    return not (
        rewinds_df.isEmpty()
        and commits.join(progress, ["group_id", "topic"], "anti").isEmpty()
    )


def _read_latest_deliveries(output: Output) -> DataFrame:
    order = desc("committed_at"), desc("resumed_from")
    return first_per_key(DELIVERIES.read(output), POSITION_KEY, *order).drop(
        "committed_at"
    )


def new_commits(output: Output) -> DataFrame:
    """Return each group's current offsets as rows to append to the commits table."""
    return _read_latest_deliveries(output).select(
        *POSITION_KEY,
        col("new_offset").alias("committed_offset"),
        localtimestamp().alias("committed_at"),
    )


def tally_topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tally topics from the earliest offsets and return each record with its payload."""
    log = stream_log_table(spark, data_dir, "tally_log")
    return consume(log, "console", Output.temporary(spark, "consumer"))


def consumer_group_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume every consumer group from its committed offsets and commit the new offsets."""
    return resume_groups(
        stream_log_table(spark, data_dir, "tally_log"),
        read_table(spark, data_dir, "group_commits"),
        Output.temporary(spark, "groups"),
    )

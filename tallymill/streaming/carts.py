"""Maintain a streaming table of add-to-cart events with no subsequent purchase.

Each micro-batch appends its unpurchased carts and records its purchases as withdrawals (range
tombstones). A withdrawal covers all carts for a user and product in a time range, including
late-arriving ones, so a batch needs no table lookup. Withdrawals apply on read and on compaction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallymill.functions.clock import minutes
from tallymill.operators import events, shopping
from tallymill.operators.events import CART, is_event
from tallymill.operators.shopping import PURCHASE_WINDOW_MINUTES
from tallymill.sources.outputs import VERSION_COLUMN, Output, Tables, Version
from tallymill.sources.schemas import BIGINT, INT, TEXT, TIME, struct
from tallymill.sources.scratch import cached
from tallymill.streaming.keyed import select_covering_versions, get_versions_to_compact
from tallymill.streaming.runner import publish_batches
from tallymill.streaming.shop import read_log_stream

CARTS = "carts"
WITHDRAWALS = "withdrawals"
LATEST_EVENT = "latest_event"

_SCHEMAS = {
    CARTS: struct(
        topic=TEXT,
        partition_no=BIGINT,
        offset_no=BIGINT,
        user_id=TEXT,
        product=TEXT,
        price=INT,
        event_time=TIME,
    ),
    WITHDRAWALS: struct(user_id=TEXT, product=TEXT, hour=TIME, until=TIME, since=TIME),
    LATEST_EVENT: struct(event_time=TIME),
}


def _stored(output: Output, versions: Sequence[Version]) -> Tables:
    return {
        name: output.read(name, _SCHEMAS[name], versions).drop(VERSION_COLUMN)
        for name in _SCHEMAS
    }


def _apply_withdrawals(tables: Tables) -> Tables:
    """Merge the withdrawals and remove the carts they cover."""
    withdrawals_df = shopping.merge_coverage(tables[WITHDRAWALS])
    return {
        CARTS: shopping.with_purchase_flag(tables[CARTS], withdrawals_df)
        .where("NOT bought")
        .drop("bought"),
        WITHDRAWALS: withdrawals_df,
        LATEST_EVENT: tables[LATEST_EVENT].agg(F.max("event_time").alias("event_time")),
    }


def _write_batch(batch: DataFrame, version: Version) -> None:
    with cached(batch):
        incoming = {
            CARTS: batch.where(is_event(CART)).drop("event"),
            WITHDRAWALS: shopping.purchase_coverage(batch),
            LATEST_EVENT: batch.select("event_time"),
        }
        existing = _stored(version.output, get_versions_to_compact(version))
        combined = {
            name: existing[name].unionByName(incoming[name]) for name in existing
        }
        version.write_all(_apply_withdrawals(combined))


def track_carts(log: DataFrame, output: Output, every: str | None = None) -> DataFrame:
    """Maintain the unpurchased carts table. A purchase removes its cart however late it arrives."""
    events_df = events.filter_attributable_events(events.parse_events(log)).drop(
        "category", "city"
    )
    publish_batches(events_df, output, _write_batch, every)
    return read_unpurchased_carts(output)


def read_unpurchased_carts(output: Output) -> DataFrame:
    """Read carts, marked abandoned if over an hour older than the latest event, otherwise open."""
    versions = select_covering_versions(output.versions())
    tables = _stored(output, versions)
    if len(versions) > 1:
        tables = _apply_withdrawals(tables)
    max_event_time = tables[LATEST_EVENT].agg(F.max("event_time")).scalar()
    is_expired = max_event_time - col("event_time") > minutes(PURCHASE_WINDOW_MINUTES)
    return tables[CARTS].withColumn(
        "status", when(is_expired, "abandoned").otherwise("open")
    )


def stream_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the carts with no purchase within an hour."""
    return track_carts(
        read_log_stream(spark, data_dir), Output.temporary(spark, "carts")
    )

"""Parse records from a shop's topic into typed events. Supports batch and streaming DataFrames."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    hour,
    isnotnull,
    isnull,
    lit,
    month,
    raise_error,
    struct,
    to_json,
    when,
)

from tallymill.functions.clock import is_weekend, format_iso_seconds, local_time
from tallymill.functions.json_values import (
    with_column_evaluated_once,
    is_valid_json,
    with_json_text_fields,
)
from tallymill.functions.text import format_console_line

RECORD_KEY = ("topic", "partition_no", "offset_no")
EVENT_COLUMNS = (
    "user_id",
    "event",
    "product",
    "category",
    "city",
    "price",
    "event_time",
)

VIEW = "VIEW_PRODUCT"
CART = "ADD_CART"
PURCHASE = "PURCHASE"

# Fields of an event's JSON payload.
EVENT_FIELDS = ("user", "event", "product", "category", "city", "price", "timestamp")

# Prefixes of the JSON Unicode escapes for uppercase letters and the underscore.
_ESCAPED_CAPITALS = (r"\u004", r"\u005")


def is_event(*types: str) -> Column:
    """Return true if the event type exactly matches one of ``types``."""
    return col("event").isin(*types)


def _decode_messages(log: DataFrame) -> DataFrame:
    """Parse each message into event columns. Invalid prices and timestamps become null."""
    parsed, fields = with_json_text_fields(
        log, "message", col("msg_value"), *EVENT_FIELDS
    )
    price = fields["price"]
    return parsed.select(
        *log.columns,
        isnotnull("message").alias("is_object"),
        col("message.user").alias("user_id"),
        *(f"message.{name}" for name in ("event", "product", "category", "city")),
        when(price.text.isNull(), 0)
        .otherwise(price.integer().try_cast("int"))
        .alias("price"),
        local_time(col("message.timestamp")).alias("event_time"),
    )


def _is_valid_event() -> Column:
    return isnotnull("event") & isnotnull("price") & isnotnull("event_time")


def _rejection_reason() -> Column:
    return (
        when(
            ~col("is_object"),
            when(is_valid_json(col("msg_value")), "not_object").otherwise("bad_json"),
        )
        .when(isnull("event"), "no_event")
        .when(isnull("price"), "bad_price")
        .when(isnull("event_time"), "bad_time")
    )


def validate_messages(log: DataFrame, strict: bool = False) -> DataFrame:
    """Add event columns to every record, and a rejection ``reason`` to invalid ones.

    With ``strict``, fail the job on the first invalid record instead.
    """
    reason = _rejection_reason()
    if strict:
        position = concat_ws("/", *RECORD_KEY)
        reason = when(
            ~_is_valid_event(),
            raise_error(format_console_line(reason, " at ", position)),
        )
    return (
        _decode_messages(log)
        .withColumn("reason", reason.cast("string"))
        .drop("is_object")
    )


def parse_events(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid events with their topic, partition, offset and any ``extra_cols``."""
    validated = with_column_evaluated_once(
        _decode_messages(log), "accepted", _is_valid_event()
    )
    return validated.where("accepted").select(*RECORD_KEY, *EVENT_COLUMNS, *extra_cols)


def events_of_type(log: DataFrame, *types: str) -> DataFrame:
    """Return events of the given types, prefiltering by substring to avoid needless parsing."""
    if all(re.fullmatch("[A-Z_]+", name) for name in types):
        log = log.where(
            reduce(or_, map(col("msg_value").contains, [*types, *_ESCAPED_CAPITALS]))
        )
    return parse_events(log).where(is_event(*types))


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return records that failed validation, with their raw payloads."""
    return validated.where(isnotnull("reason")).select(
        *RECORD_KEY, "appended_at", "reason", "msg_value"
    )


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Filter to events that have both a user and a product."""
    return events.dropna(subset=["user_id", "product"])


def with_calendar(events: DataFrame) -> DataFrame:
    """Add the hour, day of month, month and weekend flag derived from the event time."""
    event_time = col("event_time")
    return events.withColumns(
        {
            "event_hour": hour(event_time),
            "event_day": dayofmonth(event_time),
            "event_month": month(event_time),
            "weekend": is_weekend(event_time),
        }
    )


def event_messages(events: DataFrame) -> DataFrame:
    """Serialise each event as a compact JSON message with a null key."""
    payload = struct(
        col("user_id").alias("user"),
        "event",
        "product",
        "category",
        "city",
        "price",
        format_iso_seconds(col("event_time")).alias("timestamp"),
    )
    return events.select(
        *RECORD_KEY,
        lit(None).cast("string").alias("msg_key"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("msg_value"),
    )

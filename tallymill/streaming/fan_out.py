"""End-to-end event job that reads the topic once and fans out to five sinks and a quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from tallymill.functions.text import null_to_zero, format_console_line
from tallymill.operators import events
from tallymill.operators.events import CART, PURCHASE, VIEW, is_event
from tallymill.operators.joins import join_null_safe
from tallymill.session import run_concurrently
from tallymill.sources.outputs import QUARANTINE, Output, Version
from tallymill.sources.schemas import BIGINT, TEXT, struct
from tallymill.sources.scratch import cached
from tallymill.streaming.keyed import KeyedTable
from tallymill.streaming.runner import publish_batches
from tallymill.streaming.shop import read_log_stream

# The five sink names, which also prefix their output lines.
RECEIVED = "RECIBIDO"
FILTERED = "FILTRADO"
ENRICHED = "TRANSFORMADO"
TYPE_TOTALS = "CONTEO_EVENTOS"
VIEW_TOTALS = "PRODUCTO_ACTIVO"

LINES = "lines"
COUNTERS = KeyedTable(
    "counters", ["sink", "subject"], struct(sink=TEXT, subject=TEXT, total=BIGINT)
)

_TOTALS_PER_CHUNK = 10_000


def _route_to_sink(sink: str, subject: Column) -> Column:
    return F.struct(lit(sink).alias("sink"), subject.alias("subject"))


def _explode_emissions(valid_df: DataFrame, *sink_records: Column) -> DataFrame:
    """Explode each event into one row per non-null sink record."""
    return valid_df.select(inline(array(*sink_records))).where(isnotnull("sink"))


def _build_event_lines(valid_df: DataFrame) -> DataFrame:
    event = col("event")
    summary_line = format_console_line(
        event, " | ", col("product"), " | ", col("user_id")
    )
    calendar_line = format_console_line(
        event,
        " | hora=",
        col("event_hour"),
        " dia=",
        col("event_day"),
        " mes=",
        col("event_month"),
        " finDeSemana=",
        col("weekend"),
    )
    return _explode_emissions(
        events.with_calendar(valid_df),
        _route_to_sink(RECEIVED, summary_line),
        when(is_event(PURCHASE, CART), _route_to_sink(FILTERED, summary_line)),
        _route_to_sink(ENRICHED, calendar_line),
    )


def _increment_counters(valid_df: DataFrame, version: Version) -> DataFrame:
    """Return the counters a batch updates, with their increment (``added``) and new ``total``."""
    counter_keys_df = _explode_emissions(
        valid_df,
        _route_to_sink(TYPE_TOTALS, col("event")),
        when(is_event(VIEW), _route_to_sink(VIEW_TOTALS, col("product"))),
    )
    increments_df = counter_keys_df.groupBy(*COUNTERS.keys).agg(
        count("*").alias("added")
    )
    joined_df = join_null_safe(
        increments_df, COUNTERS.before(version, increments_df), COUNTERS.keys, "left"
    )
    return joined_df.withColumn("total", null_to_zero("total") + col("added"))


def _build_running_total_lines(counters_df: DataFrame) -> DataFrame:
    """Build one line for each running total a counter reached in the batch.

    Lines don't identify the triggering event, so events don't need to be co-located or sorted by
    key. Each range of totals is split into chunks and repartitioned to avoid skew from hot keys.
    """
    total = col("total")
    start = col("first")
    chunk_size = lit(_TOTALS_PER_CHUNK)
    unit = when(col("sink") == VIEW_TOTALS, " visualizaciones").otherwise("")
    return (
        counters_df.withColumn(
            "first", explode(sequence(total - col("added") + 1, total, chunk_size))
        )
        .repartition(counters_df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "value", explode(sequence(start, least(start + chunk_size - 1, total)))
        )
        .select(
            "sink",
            format_console_line(col("subject"), " = ", col("value"), unit).alias(
                "subject"
            ),
        )
    )


def _write_batch(judged: DataFrame, version: Version) -> None:
    with cached(judged):
        valid_df = judged.where(isnull("reason"))
        counters_df = _increment_counters(valid_df, version)
        emitted_df = _build_event_lines(valid_df).unionByName(
            _build_running_total_lines(counters_df)
        )
        lines_df = emitted_df.select(
            concat_ws(" | ", "sink", "subject").alias("line"), "sink"
        )
        run_concurrently(
            judged.sparkSession,
            lambda: COUNTERS.upsert(counters_df, version),
            lambda: lines_df.write.partitionBy("sink").parquet(version.path(LINES)),
            lambda: version.write(QUARANTINE, events.rejected_messages(judged)),
        )


def fan_out(
    log: DataFrame,
    output: Output,
    trigger_interval: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write to the five sinks, one folder each, and return every ``line`` so far with its ``sink``.

    Invalid messages are quarantined, or fail the job if ``strict`` is set.
    """
    validated_df = events.validate_messages(log, strict)
    pruned_df = validated_df.withColumn(
        "msg_value", when(isnotnull("reason"), col("msg_value"))
    )
    publish_batches(pruned_df, output, _write_batch, trigger_interval)
    return output.appended(LINES, struct(line=TEXT, sink=TEXT))


def shop_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end event job on the topic and count the occurrences of each output line."""
    lines_df = fan_out(
        read_log_stream(spark, data_dir), Output.temporary(spark, "event-job")
    )
    return lines_df.groupBy("line", "sink").agg(count("*").alias("times"))

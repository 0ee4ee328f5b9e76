"""Record validation, normalisation and metrics for cleaning jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    array_union,
    col,
    concat,
    count,
    count_if,
    lit,
    map_from_arrays,
    regexp_replace,
    size,
    substr,
    to_json,
    try_parse_json,
    when,
)

from tallymill.functions.json_values import is_valid_json, json_field_names, on_one_line
from tallymill.functions.text import strip
from tallymill.operators.records import BLANK, REJOINED, is_dropped, is_record
from tallymill.operators.vote_files import with_integers

COUNT_NAMES = (
    "total",
    "kept",
    "dropped_parse",
    "dropped_missing",
    "blank",
    "rejoined",
    "lines_lost",
)

_BYTE_ORDER_MARK = "\ufeff"


def read_record(
    rows: DataFrame,
    required: Sequence[str] = (),
    fill: bool = False,
    integers: Sequence[str] = (),
) -> DataFrame:
    """Add the single-line ``record`` and its ``is_kept`` flag. Used as a ``LineFiles`` reader.

    A record missing a ``required`` field is rejected, unless ``fill`` adds the field as null,
    which only works for objects. A field with a null value counts as present. Filling also adds
    ``filled`` (the added field names) and ``members`` (the resulting field count). Fields listed
    in ``integers`` are extracted into their own columns.
    """
    text = col("text")
    record = col("record")
    present = col("present")
    parsed = with_integers(rows, text, *integers).withColumn(
        "record", on_one_line(text)
    )
    if not required:
        return parsed.withColumn("is_kept", text.isNotNull())
    required_fields = lit(list(required))
    is_object = col("is_object")
    missing = array_except(required_fields, present)
    columns = {"is_kept": is_object & (size(missing) == 0)}
    if fill:
        filled_record = when(
            size(missing) > 0, _with_null_fields(record, present, missing)
        )
        columns = {
            "is_kept": is_object,
            "record": filled_record.otherwise(record),
            "filled": missing,
            "members": size(array_union(present, required_fields)),
        }
    return (
        parsed.withColumn("present", json_field_names(text))
        .withColumns(columns)
        .drop("present")
    )


def _with_null_fields(record: Column, present: Column, missing: Column) -> Column:
    nulls = to_json(map_from_arrays(missing, array_repeat(lit(None), size(missing))))
    record_prefix = regexp_replace(record, r"\}\s*\z", "")
    return when(size(present) == 0, nulls).otherwise(
        concat(record_prefix, lit(","), substr(nulls, lit(2)))
    )


def corruption_causes(records: DataFrame) -> DataFrame:
    """Count unrecoverable lines per file and likely cause, with the first affected line number."""
    text = col("lost_text")
    cause = (
        when(text.startswith(_BYTE_ORDER_MARK), "byte_order_mark")
        .when(is_valid_json(strip(text)), "foreign_padding")
        .when(~text.startswith("{"), "fragment")
        # try_parse_json stops after the first value, so it succeeds if only trailing text is bad.
        .when(try_parse_json(text).isNull(), "cut")
        .when(text.endswith("}"), "glued")
        .otherwise("trailing_text")
    )
    return (
        records.where(is_dropped())
        .groupBy("path", cause.alias("cause"))
        .agg(count("*").alias("lines"), F.min("first_line").alias("first_line"))
    )


def cleaning_counts(records: DataFrame, *keys: str) -> DataFrame:
    """Count records read, kept and dropped. A multiline block counts as one record."""
    status = col("status")
    is_kept = col("is_kept")
    return records.groupBy(*keys).agg(
        count("*").alias("total"),
        count_if(is_kept).alias("kept"),
        count_if(is_dropped()).alias("dropped_parse"),
        count_if(is_record() & ~is_kept).alias("dropped_missing"),
        count_if(status == BLANK).alias("blank"),
        count_if(status == REJOINED).alias("rejoined"),
        F.sum(when(is_dropped(), col("lines")).otherwise(0)).alias("lines_lost"),
    )

"""Inspect and normalise JSON documents with an unknown schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get_json_object,
    isnotnull,
    lit,
    nullif,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

from tallymill.functions.deep_clean import deep_clean
from tallymill.functions.json_values import (
    with_column_evaluated_once,
    is_blank_line,
    is_string,
    is_valid_json,
    string_value,
    strip_line,
    typed_value,
    with_json_struct,
)
from tallymill.functions.text import substring_before


def describe_envelopes(files: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with a ``readable`` flag and columns describing its envelope."""
    body = col("body")
    data = col("envelope.data")
    data_kind = col("data_kind")
    variant_type = substring_before(schema_of_variant(data), "<")
    parsed = with_json_struct(
        files, "envelope", body, "success VARIANT, message VARIANT, data VARIANT"
    ).withColumn(
        "data_kind",
        when(variant_type == "ARRAY", "list")
        .when(variant_type == "OBJECT", "object")
        .when(variant_type != "VOID", "scalar"),
    )
    entries = coalesce(
        data.try_cast("array<variant>"),
        try_variant_get(data, "$.content", "array<variant>"),
    )
    return parsed.select(
        *files.drop("body").columns,
        (isnotnull("envelope") | is_valid_json(body)).alias("readable"),
        typed_value(col("envelope.success"), "boolean").alias("success"),
        string_value(col("envelope.message")).alias("message"),
        data_kind,
        array_size(entries).alias("entries"),
        # Prefer get_json_object: serialising the variant is slower and turns 70.0 into 70.
        when(is_string(data), to_json(data))
        .when(
            data_kind.isNotNull(),
            coalesce(get_json_object(body, "$.data"), to_json(data)),
        )
        .alias("data_json"),
    )


def clean_documents(files: DataFrame) -> DataFrame:
    """Replace each ``.json`` file's ``body`` with a ``readable`` flag and the cleaned document."""
    documents = files.where(col("path").endswith(".json"))
    return with_column_evaluated_once(documents, "result", deep_clean("body")).select(
        *files.drop("body").columns,
        isnotnull("result.cleaned").alias("readable"),
        "result.*",
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Clean each non-blank line as a separate JSON document.

    Invalid JSON is preserved in ``invalid_line``. ``cleaned`` is null for invalid lines and for
    lines that are empty after cleaning.
    """
    line = col("line")
    cleaned = col("result.cleaned")
    non_blank_lines = lines.where(~is_blank_line(line))
    results = with_column_evaluated_once(
        non_blank_lines, "result", deep_clean(strip_line(line))
    )
    return results.select(
        *lines.drop("line").columns,
        when(cleaned.isNull(), line).alias("invalid_line"),
        "result.*",
    ).withColumn("cleaned", nullif("cleaned", lit("null")))

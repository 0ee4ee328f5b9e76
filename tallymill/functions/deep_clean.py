"""Recursive normalisation of JSON with an unknown schema.

Spark has no expression that transforms arbitrarily nested values, so this step runs as a Python
UDF over Arrow batches.
"""

import json
import sys
from collections.abc import Iterator
from json.encoder import encode_basestring
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType

METRIC_NAMES = ("scalars", "text_chars", "removed")

_RESULT_SCHEMA = StructType(
    [
        StructField("cleaned", StringType()),
        *(StructField(name, LongType()) for name in METRIC_NAMES),
    ]
)
_INVALID_RESULT = (None, None, None, None)
# An input batch can hold thousands of whole documents, so yield results in chunks of this size.
_CHARS_PER_BATCH = 1 << 20


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _build_decoder() -> json.JSONDecoder:
    # Keep numbers as their original bytes to avoid losing precision.
    return json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=_reject_constant
    )


def _clean_any_depth(text: str, decoder: json.JSONDecoder) -> tuple:
    """Clean JSON, falling back to the pure-Python parser (heap frames) on a RecursionError."""
    try:
        return _clean(text, decoder)
    except RecursionError:
        original_limit, decoder = sys.getrecursionlimit(), _build_decoder()
    decoder.scan_once = py_make_scanner(decoder)
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        return _clean(text, decoder)
    finally:
        sys.setrecursionlimit(original_limit)


def _clean(text: str, decoder: json.JSONDecoder) -> tuple:
    scalar_count = char_count = removed_count = 0

    def clean_value(value) -> str | None:
        """Return the cleaned value as JSON text, or None if it should be dropped."""
        nonlocal scalar_count, char_count, removed_count
        value_type = type(value)
        if value_type is str:
            value = value.strip()
            if not value:
                return None
            scalar_count += 1
            char_count += len(value)
            return encode_basestring(value)
        if value_type is bytes or value_type is bool:
            scalar_count += 1
            return value.decode() if value_type is bytes else json.dumps(value)
        if value_type is dict:
            entries = [
                f"{encode_basestring(key)}:{field_json}"
                for key, raw_value in value.items()
                if (field_json := clean_value(raw_value))
            ]
            removed_count += len(value) - len(entries)
            return "{" + ",".join(entries) + "}"
        if value_type is list:
            entries = [
                item_json
                for raw_value in value
                if (item_json := clean_value(raw_value))
            ]
            removed_count += len(value) - len(entries)
            return "[" + ",".join(entries) + "]"
        return None

    try:
        cleaned = clean_value(decoder.decode(text)) or "null"
    except ValueError:
        return _INVALID_RESULT
    # Lone surrogates can't be encoded as UTF-8, so write them back as escape sequences.
    return (
        cleaned.encode("utf-8", "backslashreplace"),
        scalar_count,
        char_count,
        removed_count,
    )


@arrow_udf(_RESULT_SCHEMA)
def deep_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Recursively trim strings and remove null or blank fields and array elements.

    Returns a struct of ``cleaned`` (single-line JSON), ``scalars`` (number of remaining scalars),
    ``text_chars`` (total length of string values) and ``removed`` (number of dropped values). All
    fields are null for invalid JSON. A null or blank top-level value becomes ``null``.
    """
    decoder = _build_decoder()
    fields = [("cleaned", pa.string()), *((name, pa.int64()) for name in METRIC_NAMES)]
    for batch in batches:
        results, buffered_chars = [], 0
        for row_number, value in enumerate(batch, 1):
            text = value.as_py() or ""
            results.append(_clean_any_depth(text, decoder) if text else _INVALID_RESULT)
            buffered_chars += len(text)
            if buffered_chars >= _CHARS_PER_BATCH or row_number == len(batch):
                yield pa.array(results, pa.struct(fields))
                results, buffered_chars = [], 0

"""Strict JSON parsing on the JVM.

Spark's parsers stop at the end of the first value and ignore whatever follows, so a record with
trailing garbage, or two concatenated records, would be accepted as valid. The text is therefore
parsed as the first element of an array, followed by a random sentinel. The text is exactly one
value only if the sentinel is parsed as the second element. This takes a single parse.

Size never makes a value invalid: the parser's limits on nesting depth, number length and string
length are lifted. The field name limit can't be, so long names are truncated in the parsed copy.
"""

import secrets
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    map_keys,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    translate,
    try_parse_json,
    when,
)

from tallymill.functions.text import as_integer, is_blank, strip

_SENTINEL = "s" + secrets.token_hex(8)
_SOURCE_COLUMN = f"{_SENTINEL}_source"
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    **_UNLIMITED_PARSER_OPTIONS,
}
_MAX_FIELD_NAME_LENGTH = 50_000
# Spark traverses variants recursively, which is safe up to this depth.
MAX_VARIANT_DEPTH = 1000

# Matches a complete JSON string literal.
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

_SURROGATE_PAIR = r"\\ud[89ab]..\\ud[c-f].."
_ESCAPE_OR_PLAIN_RUN = rf"(?i){_SURROGATE_PAIR}|\\u....|\\.|[^\\]++"
_NON_ASCII_ESCAPE = rf"(?i)\A(?:{_SURROGATE_PAIR}|\\u(?!00[0-7]|d[89a-f]))"


def _shorten_field_names(text: Column) -> Column:
    """Truncate long field names to fit the parser's limit, without changing JSON validity."""
    json_char = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
    name_or_string = rf'("{json_char}{{0,{_MAX_FIELD_NAME_LENGTH // 5}}}+){json_char}*+("\s*+:)|({STRING_LITERAL}?)'
    may_exceed_limit = (octet_length(text) > _MAX_FIELD_NAME_LENGTH) & text.rlike(
        rf'\\"|"[^"]{{{_MAX_FIELD_NAME_LENGTH // 5}}}'
    )
    return when(
        may_exceed_limit, regexp_replace(text, name_or_string, "$1$2$3")
    ).otherwise(text)


def _limit_variant_depth(text: Column) -> Column:
    """Apply ``_shorten_field_names`` and replace too deeply nested arrays and objects with null."""
    shortened = _shorten_field_names(text)

    def process_token(acc: Column, token: Column) -> Column:
        is_opening = token.isin("[", "{")
        is_closing = token.isin("]", "}")
        depth = acc["depth"] + is_opening.cast("int")
        crosses_limit = is_opening & (depth == MAX_VARIANT_DEPTH + 1)
        output_token = when(depth <= MAX_VARIANT_DEPTH, token).when(
            crosses_limit, "null"
        )
        output_text = coalesce(concat(acc["kept"], output_token), acc["kept"])
        return struct(
            (depth - is_closing.cast("int")).alias("depth"), output_text.alias("kept")
        )

    tokens = regexp_extract_all(
        shortened, lit(rf'(?:{STRING_LITERAL}|[^"\[\]{{}}]++)++|.'), 0
    )
    pruned = aggregate(
        tokens, expr("named_struct('depth', 0, 'kept', '')"), process_token
    )["kept"]
    without_strings = regexp_replace(text, f"{STRING_LITERAL}?", "")
    may_exceed_limit = (regexp_count(text, lit(r"[\[{]")) > MAX_VARIANT_DEPTH) & (
        regexp_count(without_strings, lit(r"[\[{](?=[^\[\]{}]*+[\[{])"))
        >= MAX_VARIANT_DEPTH
    )
    # Fast path: most inputs are too short to exceed the depth limit, so skip the bracket scan.
    return (
        when(octet_length(text) <= MAX_VARIANT_DEPTH, text)
        .when(may_exceed_limit, when(is_valid_json(text), pruned))
        .otherwise(shortened)
    )


@cache
def _parseable_source(for_variants: bool) -> Column:
    """Fit the source column to the parser's limits. Cached, as the expression is slow to build."""
    source = col(_SOURCE_COLUMN)
    return (
        _limit_variant_depth(source) if for_variants else _shorten_field_names(source)
    )


def _parse_with_sentinel(text: Column, item_type: str) -> Column:
    """Parse into a struct of ``error`` and a ``[value, sentinel]`` array named by the sentinel."""
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return from_json(
        wrapped, f"{_SENTINEL} ARRAY<{item_type}>, error STRING", _STRICT_PARSER_OPTIONS
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters don't re-evaluate it.

    Catalyst inlines a projected expression into every filter that it pushes down, but it doesn't
    inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def with_json_struct(
    df: DataFrame, name: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Add ``text`` parsed as a struct of ``fields_ddl``, or null unless it is one matching object.

    Declare a field as VARIANT where its JSON type matters and as STRING to read it as text. In a
    variant, anything nested more than ``MAX_VARIANT_DEPTH`` levels deep in the text reads as null.
    """
    return _with_parsed_json(df, name, text, _build_struct_ddl(fields_ddl)).drop(
        _SOURCE_COLUMN
    )


def with_json_map(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add ``text`` parsed as a map of variants, or null unless it is exactly one JSON object."""
    return _with_parsed_json(df, name, text, "MAP<STRING, VARIANT>").drop(
        _SOURCE_COLUMN
    )


def _build_struct_ddl(fields_ddl: str) -> str:
    fields = ", ".join(filter(None, [fields_ddl, f"{_SENTINEL} BOOLEAN"]))
    return f"STRUCT<{fields}>"


def _with_parsed_json(
    df: DataFrame, name: str, text: Column, item_type: str
) -> DataFrame:
    """Add the parsed value, plus a source column to avoid duplicating the source expression."""
    error = col(name)["error"]
    items = col(name)[_SENTINEL]
    is_single_value = error.isNull() & get(items, 1)[_SENTINEL].isNotNull()
    source = _parseable_source("VARIANT" in item_type)
    prepared_df = df.withColumn(_SOURCE_COLUMN, text).withColumn(_SOURCE_COLUMN, source)
    parsed_df = with_column_evaluated_once(
        prepared_df, name, _parse_with_sentinel(col(_SOURCE_COLUMN), item_type)
    )
    return parsed_df.withColumn(name, when(is_single_value, get(items, 0)))


def is_valid_json(text: Column) -> Column:
    """Return true if the text is exactly one JSON value of any type. Never returns null."""

    def matches_sentinels(items: Column, *flags: str) -> Column:
        expected_items = ", ".join(
            f"named_struct('{_SENTINEL}', boolean({flag}))" for flag in flags
        )
        expected = expr(
            f"named_struct('{_SENTINEL}', array({expected_items}), 'error', string(null))"
        )
        return _parse_with_sentinel(
            _shorten_field_names(items), _build_struct_ddl("")
        ).eqNullSafe(expected)

    # Check objects first, as they are by far the most common. Other text is one value if it is valid
    # as both a field value and an array element; the parser checks both without materialising them.
    suffix = f',"{_SENTINEL}":false}}'
    wrapped = concat(lit('{"":'), text, lit(suffix + ',{"":['), text, lit("]" + suffix))
    return matches_sentinels(text, "null", "true") | matches_sentinels(
        wrapped, "false", "false", "true"
    )


def json_field_names(valid_json: Column) -> Column:
    """Return the field names of a JSON object, or null for any other value."""
    fields = from_json(
        _limit_variant_depth(valid_json),
        "MAP<STRING, VARIANT>",
        _UNLIMITED_PARSER_OPTIONS,
    )
    # json_object_keys is faster, but is subject to the parser's default limits.
    return coalesce(json_object_keys(valid_json), map_keys(fields))


def strip_line(line: Column) -> Column:
    """Trim a JSON line, skipping lines that already start and end with braces."""
    return when(line.startswith("{") & line.endswith("}"), line).otherwise(strip(line))


def is_blank_line(line: Column) -> Column:
    """Return true for a blank line, without decoding lines that start with ``{``."""
    return when(line.startswith("{"), False).otherwise(is_blank(line))


def is_string(value: Column) -> Column:
    """Return true if the variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def string_value(value: Column) -> Column:
    """Return the variant's text if it is a JSON string, otherwise null."""
    return when(is_string(value), value.cast("string"))


def typed_value(value: Column, sql_type: str) -> Column:
    """Cast a variant to a boolean or numeric ``sql_type``, without coercion between JSON types.

    Integer types accept only in-range numbers written without a fraction or exponent.
    """
    value_type = schema_of_variant(value)
    type_checks = {
        "boolean": value_type == "BOOLEAN",
        "double": ~value_type.isin("STRING", "BOOLEAN"),
    }
    return when(
        type_checks.get(sql_type, value_type == "BIGINT"), value.try_cast(sql_type)
    )


def integer_value(value: Column) -> Column:
    """Cast a JSON number (truncated toward zero) or integer string to BIGINT; otherwise null."""
    value_type = schema_of_variant(value)
    # Without the bound check, a double of exactly 2**63 would be cast to the maximum BIGINT.
    return when(value_type == "STRING", as_integer(value.cast("string"))).when(
        (value_type != "BOOLEAN")
        & ((value_type != "DOUBLE") | (value.try_cast("double") < 2.0**63)),
        value.try_cast("bigint"),
    )


@dataclass(frozen=True)
class JsonField:
    """A top-level field of the JSON object ``source``, already extracted as ``text``.

    Strings are much cheaper to process than variants and are usually sufficient: 7 and "7" are
    the same integer. The source is reparsed only when the field's JSON type is needed.
    """

    source: Column
    name: str
    text: Column

    @property
    def value(self) -> Column:
        """The field as a variant. Requires a second parse."""
        return from_json(
            self.source, f"{self.name} VARIANT", _UNLIMITED_PARSER_OPTIONS
        )[self.name]

    def integer(self) -> Column:
        """Return the field's ``integer_value``."""
        fallback = when(self.text.isNotNull(), integer_value(self.value))
        return coalesce(as_integer(self.text), fallback)

    def string(self) -> Column:
        """Return the field's ``string_value``."""
        is_ambiguous = self.text.rlike(r'\A(?:[-0-9{\["]|true|false)')
        return when(is_ambiguous, string_value(self.value)).otherwise(self.text)


def with_json_text_fields(
    df: DataFrame, name: str, text: Column, *fields: str
) -> tuple[DataFrame, dict[str, JsonField]]:
    """Parse like ``with_json_struct`` with STRING fields, also returning the fields by name."""
    item = col(name)
    item_type = _build_struct_ddl(", ".join(f"{field} STRING" for field in fields))
    parsed_df = _with_parsed_json(df, name, text, item_type)
    parsed_df = parsed_df.withColumn(
        name, item.withField(_SOURCE_COLUMN, col(_SOURCE_COLUMN))
    ).drop(_SOURCE_COLUMN)
    return parsed_df, {
        field: JsonField(item[_SOURCE_COLUMN], field, item[field]) for field in fields
    }


def on_one_line(valid_json: Column) -> Column:
    """Rewrite JSON on a single line, with non-ASCII characters unescaped.

    The text is edited directly rather than parsed and reserialised, to preserve numeric precision.
    """

    def unescape(token: Column) -> Column:
        character = try_parse_json(concat(lit('"'), token, lit('"'))).cast("string")
        return when(token.rlike(_NON_ASCII_ESCAPE), character).otherwise(
            translate(token, "\r\n", "  ")
        )

    tokens = regexp_extract_all(valid_json, lit(_ESCAPE_OR_PLAIN_RUN), 0)
    needs_rewrite = (
        valid_json.contains("\\u")
        | valid_json.contains("\n")
        | valid_json.contains("\r")
    )
    return when(needs_rewrite, array_join(transform(tokens, unescape), "")).otherwise(
        valid_json
    )

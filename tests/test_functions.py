"""Edge-case tests for column functions."""

import json
import sys
import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    lit,
    parse_json,
    try_variant_get,
)

from tallymill.functions import clock, json_values, markup, paths, text
from tallymill.functions.deep_clean import deep_clean
from tests.comparing import rows_of


@pytest.fixture
def apply(spark):
    def evaluate(function, values):
        column = explode(lit(list(values)).cast("array<string>")).alias("value")
        df = (
            spark.range(1).select(column).select(function(col("value")).alias("result"))
        )
        return dict(zip(values, (row["result"] for row in rows_of(df)), strict=True))

    return evaluate


def test_whitespace_matches_python_isspace():
    spaces = filter(str.isspace, map(chr, range(sys.maxunicode)))
    assert text.WHITE_SPACE == "".join(spaces)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.strip, {"\u3000\x1f a b\t\xa0": "a b", "\ufeffé": "\ufeffé", None: None}),
        (text.is_blank, {None: True, "": True, "\u2028 ": True, "\n0": False}),
        (
            text.as_integer,
            {" +007\n": 7, "-0": 0, "1.0": None, "1\x00": None, str(2**63): None},
        ),
        (text.comma_list, {" a,,b ,a": ["a", "b", "a"], " , ": [], None: []}),
        (text.yes_no, {" SÍ ": True, "N": False, "maybe": None, "": None}),
        (paths.lookup_code, {"030104": "30104", "000": "0", "AB1": "AB1", "": ""}),
        (
            clock.local_time,
            {
                "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
                "2024-02-29T23:59:59.123456789": datetime(
                    2024, 2, 29, 23, 59, 59, 123456
                ),
                "2025-02-29T00:00": None,
                "2025-03-09T02:30:00Z": None,
                "2025-03-09": None,
            },
        ),
        (
            markup.decode_entities,
            {
                "a & b": "a & b",
                "&amp;quot;&quot;": '&quot;"',
                f"&#{'9' * 5000};": "\ufffd",
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_function_handles_edge_cases(apply, function, expected):
    assert apply(function, expected) == expected


def test_is_valid_json_requires_exactly_one_value(apply):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\r\n',
        "null",
        "-0.5e3",
        '""',
        "[]",
        '{"a":1,"a":2}',
    ]
    # These malformed inputs are synthetic.
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{},{}",
        "1,2",
        "1]",
        "{}]}",
        "\ufeff{}",
        "NaN",
        "01",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": "\t"}',
        '{"a": 1,}',
        '{"a": Infinity}',
        "{}\xa0",
        "// c\n1",
    ]
    actual = apply(json_values.is_valid_json, valid + invalid)
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_single_line_json_preserves_values_and_numeric_precision(apply):
    expected = {
        '{"a":\r\n1.10, "b": 1e400}': '{"a":  1.10, "b": 1e400}',
        r'"\u00F1 \ud83d\ude00"': '"ñ 😀"',
        r'"\\u00f1 \u000a \u0022 \ud800"': r'"\\u00f1 \u000a \u0022 \ud800"',
    }
    assert apply(json_values.on_one_line, expected) == expected


def test_deep_clean_preserves_numbers_and_empty_containers(apply):
    def clean_json(value):
        return deep_clean(value)["cleaned"]

    expected = {
        '{"a":" x ","b":"","c":null,"d":{"e":" "},"f":["",null," y "],"g":0,"h":false," i":[]}': (
            '{"a":"x","d":{},"f":["y"],"g":0,"h":false," i":[]}'
        ),
        "[1e400, 0.10000000000000000001, -0]": "[1e400,0.10000000000000000001,-0]",
        r'"\ud800"': r'"\ud800"',
        '"  "': "null",
        "{bad": None,
        "[" * 100_000: None,
    }
    assert apply(clean_json, expected) == expected
    cleaned_values = set(expected.values()) - {None}
    assert all(
        before == after for before, after in apply(clean_json, cleaned_values).items()
    )


def test_deep_clean_limits_peak_memory_on_large_batch():
    texts = pa.array([json.dumps([" " + "x" * 100_000, None]), None, ""] * 300)
    tracemalloc.start()
    try:
        chunks = deep_clean.func(iter([texts]))
        char_counts = [
            count for chunk in chunks for count in chunk.field("text_chars").to_pylist()
        ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert char_counts == [100_000, None, None] * 300
    assert peak < texts.nbytes / 4


def test_folder_names_are_safe_and_distinct(apply):
    names = apply(
        text.folder_name, ["w1", "a/b.jsonl", "", "é", "è", "x" * 300, "x" * 301]
    )
    assert names["w1"] == "w1"
    assert len(set(names.values())) == len(names)
    assert all(name.isascii() and 0 < len(name) < 100 for name in names.values())


def test_landing_path_round_trips_through_request_route(apply):
    def round_trip(path):
        route = paths.request_route(path, lit(10))
        return paths.landing_path(concat(lit("https://results.example/backend"), route))

    expected = [
        paths.CALENDAR_PATH,
        paths.DEPARTMENTS_PATH,
        "raw/ubigeos/provincias/03.json",
        "raw/ubigeos/distritos/0301.json",
        "raw/locales/030104.json",
        "raw/actas/listado/030104_pagina_12.json",
        "raw/actas/detalle/77.json",
    ]
    assert list(apply(round_trip, expected).values()) == expected


def test_json_text_fields_distinguish_strings_from_other_types(spark):
    values = [7, "7", 7.9, "7.9", True, "true", {"a": 1}, '{"a":1}', "text", None]
    rows = [(index, json.dumps({"m": value})) for index, value in enumerate(values)]
    df = spark.createDataFrame(rows, "id INT, t STRING")
    parsed, fields = json_values.with_json_text_fields(df, "parsed", col("t"), "m")
    actual = (
        parsed.orderBy("id")
        .select(fields["m"].integer(), fields["m"].string())
        .collect()
    )
    assert [row[0] for row in actual] == [7, 7, 7] + [None] * 7
    assert [row[1] for row in actual] == [
        v if isinstance(v, str) else None for v in values
    ]


def test_json_parsing_tolerates_oversized_unrelated_fields(spark):
    extras = [
        "[" * 30_000 + '"]"' + "]" * 30_000,
        "1" * 2000,
        '{"' + "\\n😀" * 30_000 + '": 0}',
    ]
    bodies = [f'{{"data": [{{"x": {extra}, "id": 7}}]}}' for extra in extras]
    malformed = [bodies[0].replace('"]"', "oops"), bodies[2].replace('": 0', '\\x": 0')]
    df = spark.createDataFrame(enumerate(bodies + malformed), "place INT, body STRING")
    parsed = json_values.with_json_struct(
        df, "read", col("body"), "data ARRAY<VARIANT>"
    )
    ids = try_variant_get(get("read.data", 0), "$.id", "int")
    actual = (
        parsed.orderBy("place")
        .select(ids, json_values.is_valid_json(col("body")))
        .collect()
    )
    assert list(map(tuple, actual)) == [(7, True)] * 3 + [(None, False)] * 2


def test_integer_value_returns_null_on_int64_overflow(spark):
    numbers = [
        "9.223372036854775808e18",
        "-9.223372036854775808e18",
        "9223372036854775807.5",
    ]
    columns = (json_values.integer_value(parse_json(lit(number))) for number in numbers)
    assert tuple(spark.range(1).select(*columns).first()) == (None, -(2**63), 2**63 - 1)

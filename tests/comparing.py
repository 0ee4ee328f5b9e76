"""Helpers for comparing results regardless of row order."""

import math
from collections import Counter
from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from tallymill.sources.outputs import FILES
from tests.plain.values import JsonMatcher


def rows_of(frame):
    return frame.toArrow().to_pylist()


def collect_sorted_tuples(frame, *columns):
    rows = rows_of(frame.select(*columns) if columns else frame)
    return sorted((tuple(row.values()) for row in rows), key=repr)


def read_part_lines(folder):
    """Read the lines of all part files under a folder, in path order."""
    texts = (part.read_text("utf-8") for part in sorted(Path(folder).rglob("part-*")))
    return "".join(texts).split("\n")[:-1]


def read_published_files(output):
    """Return the contents of the files in the latest output version, keyed by relative path."""
    folder = Path(output.versions()[-1].path(FILES))
    files = filter(Path.is_file, folder.rglob("*"))
    return {str(file.relative_to(folder)): file.read_text("utf-8") for file in files}


def max_partition_share(frame):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(frame.select(spark_partition_id()).toArrow().column(0).to_pylist())
    return max(sizes.values()) / sizes.total()


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return expected == actual


def assert_same_rows(actual, expected):
    actual, expected = list(actual), list(expected)
    all_rows = actual + expected
    assert len({frozenset(row) for row in all_rows}) <= 1, "the columns differ"
    approx_columns = {
        name
        for row in all_rows
        for name in row
        if isinstance(row[name], float | JsonMatcher)
    }

    def row_key(row):
        return repr(
            [(name, row[name]) for name in sorted(row) if name not in approx_columns]
        )

    unexpected = set(map(row_key, actual)) - set(map(row_key, expected))
    missing = set(map(row_key, expected)) - set(map(row_key, actual))
    if unexpected or missing:
        raise AssertionError(
            f"extra: {sorted(unexpected)[:2]}\nmissing: {sorted(missing)[:2]}"
        )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        for name in approx_columns:
            assert _values_match(
                actual_row[name], expected_row[name]
            ), f"{name} of {row_key(actual_row)}"

"""Ordered window operations that stay parallel on skewed keys.

A plain window sends all rows of a key to one task. Here the sorted rows are first split into
slices of bounded size. Windows are partitioned by key and slice, and a second, much smaller
window over the per-slice aggregates carries values forward from earlier slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    lag,
    max_by,
    monotonically_increasing_id,
)

from tallymill.sources.scratch import materialize

SEQUENCE = "sequence_no"
SLICE_ROWS = 1 << 14

_SLICE = "slice_no"


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], *order: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_per_key(df, keys, order, 1, "first_place").drop("first_place")


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in column ``name``.

    Spark applies the window group limit in every task before the shuffle, so a hot key costs no
    more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).where(col(name) <= limit)


def sequenced(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a ``sequence_no`` that increases in the given order but may have gaps.

    The numbers depend on sampled range boundaries, so they are materialized to keep them stable
    across task retries. Sampling also evaluates everything after the last shuffle an extra time,
    so input that comes straight from expensive parsing should be cached.
    """
    numbered = df.orderBy(*order).withColumn(SEQUENCE, monotonically_increasing_id())
    return materialize(numbered, "sequenced")


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: Column,
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add a running sum, minimum or maximum per key to the output of ``sequenced``."""

    def aggregate_up_to(window, frame_end: int) -> Column:
        return agg_func(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return _across_slices(
        df.withColumn(name, value),
        keys,
        name,
        summary=agg_func(name),
        carry=lambda summary_window: aggregate_up_to(summary_window, -1),
        result=lambda slice_window: aggregate_up_to(slice_window, Window.currentRow),
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the lagged value per key to the output of ``sequenced``; null for a key's first row."""
    return _across_slices(
        df.withColumn(name, value),
        keys,
        name,
        summary=max_by(name, SEQUENCE),
        carry=lag(name).over,
        result=lag(name).over,
    )


def _across_slices(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    summary: Column,
    carry: Callable[..., Column],
    result: Callable[..., Column],
) -> DataFrame:
    """Evaluate a window per slice, seeded with the value carried over from earlier slices.

    The seed is a temporary row with a null sequence number, so it sorts first in its slice.
    """
    sliced = df.withColumn(_SLICE, expr(f"{SEQUENCE} div {SLICE_ROWS}"))
    seed_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(summary.alias(name))
        .withColumn(name, carry(Window.partitionBy(*keys).orderBy(_SLICE)))
        .where(col(name).isNotNull())
    )
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(asc_nulls_first(SEQUENCE))
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(name, result(slice_window))
        .where(col(SEQUENCE).isNotNull())
        .drop(_SLICE)
    )

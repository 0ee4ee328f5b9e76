"""Compute exact quantiles of integer values from a histogram.

Aggregating counts first means that only each group's distinct values are sorted. Turnout in basis
points and wait time in seconds have low cardinality, regardless of the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences of each distinct value per key, as ``times``."""
    return df.groupBy(*keys, column).agg(count("*").alias("times"))


def at_or_above_percentile(keys: Sequence[str], column: str, percent: int) -> Column:
    """Return a histogram value if its cumulative frequency per key reaches ``percent``, else null.

    The minimum of this column is the percentile: for the median, the lower middle value.
    """
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("times").over(window.orderBy(column))
    return when(
        cumulative_count * 100 >= F.sum("times").over(window) * percent, col(column)
    )

"""Size-based heuristics for repartitioning and broadcast joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

# Spark's minimum split size for a file scan, in bytes.
_SMALLEST_SPLIT = 4 << 20
# Below this size, the shuffle costs more than parallel parsing saves.
_MIN_REPARTITION_BYTES = 512 << 10
# Files of this size decompress to at most tens of megabytes of text.
_SAFE_TO_BROADCAST = 2 << 20
# This many keys use tens of megabytes of memory.
_FEW_KEYS = 500_000


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (very large if unknown) without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(
    df: DataFrame, *cols: Column | str, size: int | None = None
) -> DataFrame:
    """Repartition a scan across all cores if it is too small for Spark to split.

    JSON compresses about 30x, so a file that Spark reads in one task can still take seconds to
    parse. Inputs of a few megabytes per core or more are never shuffled. ``size`` defaults to
    Spark's estimate for a batch scan and must be passed explicitly for a stream.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = _estimate_input_bytes(df) if size is None else size
    if _MIN_REPARTITION_BYTES <= size < num_cores * _SMALLEST_SPLIT // 2:
        return df.repartition(num_cores, *cols)
    return df


def broadcast_if_small(df: DataFrame, source: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if the ``source`` it was derived from is small.

    Otherwise the join strategy is left to adaptive query execution, which uses runtime statistics
    and splits skewed partitions if a shuffle is needed.
    """
    return broadcast(df) if _estimate_input_bytes(source) <= _SAFE_TO_BROADCAST else df


def is_broadcastable_count(count: int) -> bool:
    """Return whether ``count`` narrow rows are safe to broadcast."""
    return count <= _FEW_KEYS


def broadcast_if_few_rows(keys: DataFrame, max_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, cheap-to-compute DataFrame if its row count is low.

    If it is empty, the optimizer eliminates the join. Pass a known upper bound on the number of
    rows as ``max_count`` to skip the count.
    """
    count = keys.count() if max_count is None else max_count
    if count == 0:
        return keys.limit(0)
    return broadcast(keys) if is_broadcastable_count(count) else keys

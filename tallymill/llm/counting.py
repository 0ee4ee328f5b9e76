"""Global row numbering and frequent keys, without moving all rows to a single partition."""

import json
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    get,
    lit,
    log2,
    octet_length,
    shiftright,
    struct,
)

from tallymill.operators.ordering import SEQUENCE, sequenced

# Number of low bits in a sequence number that hold the row's index within its partition.
_ROW_INDEX_BITS = 33
# Overhead per collected row, excluding the key's bytes.
_ROW_BYTES = 16


def assign_row_numbers(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Return ``row`` structs with a zero-based ``number`` in sort order, and the row count.

    Rows are range-partitioned, sorted and materialised; only the partition sizes are collected.
    """
    sequenced_df = sequenced(df.select(struct("*").alias("row")), *order_by)
    partition_id = shiftright(SEQUENCE, _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(sequenced_df.groupBy(partition_id).count().collect())
    partitions = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate((partition_sizes.get(index, 0) for index in partitions), initial=0)
    )
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<long>"), partition_id
    )
    row_number = partition_offset + col(SEQUENCE).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return sequenced_df.select("row", row_number.alias("number")), offsets[-1]


def collect_most_frequent(counts: DataFrame, key: str, max_bytes: int) -> pa.Table:
    """Collect the highest-``count`` rows that are guaranteed to fit in ``max_bytes``.

    The cutoff is chosen up front from a log-scale histogram of the counts (around 100 buckets).
    """
    bucket = floor(8 * log2("count"))
    histogram = (
        counts.groupBy(bucket).agg(F.sum(octet_length(key) + _ROW_BYTES)).collect()
    )
    for bucket_id, bucket_bytes in sorted(histogram, reverse=True):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return counts.where(bucket > bucket_id).toArrow()
    return counts.toArrow()

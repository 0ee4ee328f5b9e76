"""Shuffle billions of small records as one compressed row (parcel) per block and target partition.

Spark's per-row overhead would multiply the size of records that are only a few bytes long. The
``part`` column holds the target partition id, and the partition count is chosen so that each
partition's records fit in a task's memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tallymill.llm.arrays import runs

PARCEL_SCHEMA = "part long, count long, records binary"


def choose_num_partitions(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return a partition count that meets ``target_size`` and uses every shuffle partition."""
    return max(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // target_size),
    )


def pack_records(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Compress records into one row per target partition, preserving their order within each."""
    downcast_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    order = np.argsort(downcast_ids, kind="stable")
    partition_ids, codec = downcast_ids[order], pa.Codec("zstd")
    matrix = np.take(records, order).view(np.uint8).reshape(-1, records.itemsize)
    partition_runs = runs(partition_ids)
    # Transpose into byte planes (byte stream split): grouping similar bytes improves compression.
    payloads = [
        codec.compress(matrix[run].T.tobytes(), asbytes=True) for run in partition_runs
    ]
    return pa.record_batch(
        {
            "part": pa.array(
                [int(partition_ids[run.start]) for run in partition_runs], pa.int64()
            ),
            "count": pa.array(
                [run.stop - run.start for run in partition_runs], pa.int64()
            ),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress the packed rows and concatenate their records in row order."""
    counts = packed["count"].to_pylist()
    codec = pa.Codec("zstd")
    matrix = np.empty((sum(counts), dtype.itemsize), np.uint8)
    offset = 0
    for count, payload in zip(counts, packed["records"].to_pylist(), strict=True):
        planes = np.frombuffer(
            codec.decompress(payload, count * dtype.itemsize), np.uint8
        )
        matrix[offset : offset + count] = planes.reshape(dtype.itemsize, count).T
        offset += count
    return matrix.reshape(-1).view(dtype)

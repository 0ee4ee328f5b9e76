"""Deterministically shuffle the corpus into shards using a Feistel permutation of row numbers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from tallymill.llm.arrays import GOLDEN_RATIO_64, mix64
from tallymill.llm.corpus import deduplicate_by_id
from tallymill.llm.counting import assign_row_numbers

_FEISTEL_ROUNDS = 8


def permute(
    indices: np.ndarray, count: int, seed: int, inverse: bool = False
) -> np.ndarray:
    """Apply a seeded permutation of ``range(count)``, or its inverse, to each index.

    A Feistel network permutes the smallest domain with an even bit width that covers the range.
    Out-of-range results are permuted again until they fall below ``count`` (cycle walking), which
    takes fewer than four steps on average.
    """
    values = np.asarray(indices).astype(np.uint64)
    if (values >= count).any():
        raise ValueError(f"only the numbers from 0 to below {count} have a place")
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    seeds = mix64(np.full(_FEISTEL_ROUNDS, seed % (1 << 64), np.uint64))
    round_keys = mix64(
        seeds + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        if inverse:
            for key in round_keys[::-1]:
                left, right = right ^ (mix64(left + key) & mask), left
        else:
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Assign each ``doc_id`` a ``row_number`` in id order, a ``shard`` and a ``slot`` within it.

    Shuffled positions are assigned round-robin, so shard row counts differ by at most one and
    slots are contiguous from 0. The result depends only on the ids, the number of shards and the
    seed. A data loader can resume without a lookup table: ``permute`` with ``inverse`` returns the
    row number at position ``slot * shards + shard``.

    Only ``doc_id`` is read, so null, empty, long and duplicate texts get no special treatment.
    Duplicate ids are assigned once, null ids are dropped, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_ids, count = assign_row_numbers(
        docs.select("doc_id").dropna().distinct(), "row.doc_id"
    )

    @arrow_udf("long")
    def permute_udf(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permute(row_numbers.to_numpy(), count, seed))

    return numbered_ids.withColumn("position", permute_udf("number")).select(
        "row.doc_id",
        col("number").alias("row_number"),
        (col("position") % shards).cast("int").alias("shard"),
        expr(f"position div {shards}").alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write the documents to ``path`` as ``shard=<n>/`` partitions with files in slot order.

    ``path`` must not exist yet. Each shard is written by multiple tasks, each covering a range of
    slots. Existing ``shard`` and ``slot`` columns are replaced.
    """
    assignments = assign_shards(docs, shards, seed).drop("row_number")
    sharded_docs = (
        deduplicate_by_id(docs).drop("shard", "slot").join(assignments, "doc_id")
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)

"""Track the latest record per key in Spark's state store, with keys hashed into buckets.

Each state entry needs a Python call of about a millisecond, far more than a record comparison.
Bucketing caps the number of calls for large batches, while small ones touch only their own buckets.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    from_json,
    lit,
    lpad,
    pmod,
    regexp_extract,
    struct,
    timestamp_diff,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Changing this invalidates checkpointed state. Ten million keys is about 2,400 per bucket.
NUM_BUCKETS = 4096

_CHANGE_SCHEMA = "key string, arrivals long, figure string, replaced string"
_CHANGE_COLUMNS = pd.Index(["key", "arrivals", "figure", "replaced"])


def stream_latest_changes(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Emit the row count (``arrivals``) and any change to the latest row, per micro-batch and key.

    Rows are compared by the ``order`` columns, which must be non-null ``timestamp_ntz``, integer or
    string values. If a batch contains a newer row, ``figure`` holds its ``values`` and ``replaced``
    holds those of the previous latest row, if any. Otherwise both are null.
    """
    value_schema, key_schema = (
        stream.select(*names).schema for names in (values, keys)
    )
    sort_keys = (_encode_sort_key(stream, name) for name in order)
    sortable_record = concat_ws(" ", *sort_keys, to_json(struct(*values)))
    changes_df = (
        stream.select(
            to_json(struct(*keys)).alias("key"), sortable_record.alias("figure")
        )
        .mapInArrow(_reduce_per_key, "key string, figure string, arrivals long")
        .withColumn("bucket", pmod(xxhash64("key"), lit(NUM_BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_latest_state,
            _CHANGE_SCHEMA,
            "figures binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def parse_values(name: str) -> Column:
        return from_json(regexp_extract(name, r"(?s)\{.*", 0), value_schema).alias(name)

    return changes_df.withColumn("key", from_json("key", key_schema)).select(
        "key.*", "arrivals", parse_values("figure"), parse_values("replaced")
    )


def _encode_sort_key(df: DataFrame, name: str) -> Column:
    """Encode a column as a hex string whose lexicographic order matches the column's sort order."""
    dtype, value = dict(df.dtypes)[name], col(name)
    if dtype == "string":
        return F.hex(value)
    if dtype == "timestamp_ntz":
        value = timestamp_diff("MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), value)
    return lpad(F.hex(value.cast("long").bitwiseXOR(-(2**63))), 16, "0")


def _reduce_per_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to one row per key to limit shuffle skew from hot keys."""
    for batch in batches:
        groups = pa.table(batch).group_by("key", use_threads=False)
        reduced = groups.aggregate([("figure", "max"), ([], "count_all")])
        yield from reduced.rename_columns(["key", "figure", "arrivals"]).to_batches()


def _update_latest_state(
    bucket: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_records = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    latest_in_batch = {}
    row_counts = Counter()
    changes = []
    for chunk in chunks:
        for key, record, count, _ in chunk.to_numpy().tolist():
            latest_in_batch[key] = max(latest_in_batch.get(key, ""), record)
            row_counts[key] += count
    for key, record in latest_in_batch.items():
        if record > stored_records.get(key, ""):
            changes.append([key, row_counts[key], record, stored_records.get(key)])
            stored_records[key] = record
        else:
            changes.append([key, row_counts[key], None, None])
    state.update((zlib.compress(json.dumps(stored_records).encode(), 1),))
    yield pd.DataFrame(changes, columns=_CHANGE_COLUMNS, dtype=object)

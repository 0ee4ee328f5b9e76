"""Salted join of group aggregates back to their rows, for heavily skewed keys.

Each row is hashed to one of 64 salts. The aggregation records the salts present in each group as
a bitmask, and the group's aggregates are replicated once per salt present.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    when,
)

_NUM_SALTS = 64


def _salt(salt_by: str) -> Column:
    return expr(f"shiftleft(1L, int(pmod(xxhash64({salt_by}), {_NUM_SALTS})))")


def salts(salt_by: str = "doc_id") -> Column:
    """Return the salt bitmask aggregate that ``salted_join`` requires for each group."""
    return bit_or(_salt(salt_by)).alias("salts")


def salted_join(
    df: DataFrame, aggregates: DataFrame, join_key: str, salt_by: str = "doc_id"
) -> DataFrame:
    """Inner join rows to their group's aggregates, which must include the ``salts`` column."""
    salt_bits = array(
        *(shiftleft(lit(1).cast("long"), shift) for shift in range(_NUM_SALTS))
    )
    group_salts = when(bit_count("salts") == 1, array("salts")).otherwise(
        F.filter(salt_bits, lambda bit: bit.bitwiseAND(col("salts")) != 0)
    )
    replicated = aggregates.withColumn("salt", explode(group_salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(replicated, [join_key, "salt"])
        .drop("salt")
    )

"""Union helpers, and null-safe, salted, lookup and size-limited cross joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    raise_error,
    size,
    struct,
    when,
    xxhash64,
)

from tallymill.sources.sizing import is_broadcastable_count

SALTS = 4096
MAX_FIXED_ROWS = 100_000


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def row_counts(tables: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Count rows for each key found in any table, with one count column per table."""
    tagged_dfs = (df.select(*keys, lit(1).alias(name)) for name, df in tables.items())
    return (
        union_all(tagged_dfs)
        .groupBy(*keys)
        .agg(*(count(name).alias(name) for name in tables))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping one column for each join key."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``df`` to ``lookup_df``, which has one row per key, using salted keys.

    Adaptive execution can't split a skewed join whose other side comes straight from an
    aggregation. Instead, rows are salted with a hash of ``salt_columns``, and each lookup row is
    replicated once per salt seen with its key: many times for a hot key, once for a rare one.
    """
    salted = df.withColumn("salt", pmod(xxhash64(*salt_columns), lit(SALTS)))
    replicated = salted.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Broadcast join ``lookup_df`` if it is small enough, otherwise use ``join_salted``.

    The size check counts the lookup rows and assumes that they are narrow.
    """
    if is_broadcastable_count(lookup_df.count()):
        return df.join(broadcast(lookup_df), list(keys))
    return join_salted(df, lookup_df, keys, salt_columns)


def cross_join_small(df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join with a small reference table, such as the departments of the country.

    The table is sent to the tasks as a scalar subquery. To prevent a row explosion, the job fails
    if it has more than ``MAX_FIXED_ROWS`` rows.
    """
    items = collect_list(struct(*small_df.columns))
    size_error = raise_error(
        f"a fixed list must not have more than {MAX_FIXED_ROWS} rows"
    )
    collected = small_df.limit(MAX_FIXED_ROWS + 1).agg(
        when(size(items) <= MAX_FIXED_ROWS, items).otherwise(size_error)
    )
    return df.withColumn("fixed_list", collected.scalar()).select(
        *df.columns, inline("fixed_list")
    )

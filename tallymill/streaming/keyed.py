"""Merge-on-read keyed tables that streaming micro-batches update by appending changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tallymill.operators.joins import join_null_safe
from tallymill.operators.ordering import first_per_key
from tallymill.sources.outputs import VERSION_COLUMN, Output, Version

# Tiered compaction: every 16th version compacts the last 16, every 256th the last 256, and so on.
# Read and write amplification therefore grow only logarithmically with the number of versions.
MERGE_EVERY = 16


def first_covered_version(number: int) -> int:
    """Return the oldest version number whose changes are included in version ``number``."""
    span = 1
    while (number + 1) % (span * MERGE_EVERY) == 0:
        span *= MERGE_EVERY
    return number + 1 - span


def select_covering_versions(
    versions: Sequence[Version], since: int = 0
) -> list[Version]:
    """Return the minimal set of versions covering all changes from version ``since`` onward."""
    selected, number = [], len(versions) - 1
    while number >= since:
        selected.append(versions[number])
        number = first_covered_version(number) - 1
    return selected


def get_versions_to_compact(version: Version) -> list[Version]:
    """Return the earlier versions that must be compacted into this one."""
    return select_covering_versions(
        version.earlier, first_covered_version(version.number)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table that exposes the latest row per key, if that row matches the ``alive`` predicate."""

    name: str
    keys: Sequence[str]
    schema: StructType
    alive: str = "true"

    def read(self, output: Output) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._newest(output, select_covering_versions(output.versions())).where(
            self.alive
        )

    def before(self, version: Version, keys_df: DataFrame) -> DataFrame:
        """Look up the rows for the keys in ``keys_df`` in the snapshot preceding ``version``."""
        return self._newest(
            version.output, select_covering_versions(version.earlier), keys_df
        ).where(self.alive)

    def upsert(self, changed: DataFrame, version: Version) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        df = changed.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        if versions_to_compact := get_versions_to_compact(version):
            existing_df = self._newest(version.output, versions_to_compact).withColumn(
                "age", lit(1)
            )
            combined_df = df.withColumn("age", lit(0)).unionByName(existing_df)
            df = first_per_key(combined_df, self.keys, "age").drop("age")
        version.write(
            self.name,
            df if first_covered_version(version.number) else df.where(self.alive),
        )

    def accumulate(
        self,
        increments: DataFrame,
        version: Version,
        **agg_funcs: Callable[[str], Column],
    ) -> None:
        """Aggregate increments into the table by key, summing columns not given in ``agg_funcs``.

        This scans the table, so it suits totals whose key cardinality doesn't grow with the stream.
        """
        measures = [name for name in self.schema.names if name not in self.keys]
        agg_exprs = [agg_funcs.get(name, F.sum)(name).alias(name) for name in measures]
        increments = increments.groupBy(*self.keys).agg(*agg_exprs)
        combined_df = increments.unionByName(self.before(version, increments))
        self.upsert(combined_df.groupBy(*self.keys).agg(*agg_exprs), version)

    def _newest(
        self,
        output: Output,
        versions: Sequence[Version],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        df = output.read(self.name, self.schema, versions)
        if keys_df is not None:
            df = join_null_safe(df, keys_df.select(*self.keys), self.keys, "left_semi")
        if len(versions) > 1:
            df = first_per_key(df, self.keys, desc(VERSION_COLUMN))
        return df.drop(VERSION_COLUMN)

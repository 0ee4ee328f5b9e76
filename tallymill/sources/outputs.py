"""Publish versioned outputs that reruns can replace and interrupted runs cannot corrupt.

Each job run writes its tables to ``<folder>/<table>/version=<name>/`` and then creates the empty
commit marker ``<folder>/_commits/<name>``. Readers see only committed versions, so all tables from
a run become visible atomically. Nothing is overwritten or deleted.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from tallymill.session import run_concurrently
from tallymill.sources import files
from tallymill.sources.filesystem import Location
from tallymill.sources.schemas import TEXT, extend_schema
from tallymill.sources.scratch import create_run_folder
from tallymill.sources.tables import empty_table

VERSION_COLUMN = "version"

# Table for input records that a job cannot process.
QUARANTINE = "quarantine"

# Table names for a folder of plain files and its manifest.
FILES = "files"
FILE_LIST = "file_list"

# Writer options for large JSON Lines outputs, which repeat field names on every line. Gzip is not
# splittable, so each file is capped at roughly the amount of text one task should read.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": "50000",
}

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Version:
    """The tables written by a single job run or streaming micro-batch."""

    output: "Output"
    name: str
    # Previously committed versions, oldest first. Only valid while this version is being written.
    earlier: Sequence["Version"] = field(default=(), compare=False, repr=False)

    @property
    def number(self) -> int:
        """The 0-based sequence number of this version within its output."""
        return int(self.name.partition("-")[0])

    def path(self, table: str) -> str:
        """Return the folder path of a table in this version."""
        return f"{self.output.folder}/{table}/{VERSION_COLUMN}={self.name}"

    def write(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Write a table as Parquet or JSON Lines and return it read back from storage.

        Partition columns missing from ``df`` are ignored. ``options`` are passed to the writer.
        """
        writer = df.write.partitionBy(
            [name for name in partition_by if name in df.columns]
        )
        writer.format(file_format).options(ignoreNullFields=False, **options).save(
            self.path(table)
        )
        stored = self.output.spark.read.load(self.path(table), file_format, df.schema)
        return stored.select(*df.columns)

    def write_all(
        self,
        tables: Tables,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> Tables:
        """Write multiple tables concurrently and return them read back from storage."""
        writes = [
            partial(self.write, *item, file_format, partition_by)
            for item in tables.items()
        ]
        return dict(
            zip(tables, run_concurrently(self.output.spark, *writes), strict=True)
        )

    def write_text(self, table: str, df: DataFrame, line_col: Column | str) -> None:
        """Write one line of text per row, preserving the order of sorted input."""
        df.select(line_col).write.text(self.path(table))

    def write_files(self, df: DataFrame, order_col: str, line_col: str) -> DataFrame:
        """Write the lines for each ``path`` to a single file and return the file manifest.

        A row with a null line ensures that its file exists but adds no content.
        """
        lines = df.select("path", col(order_col).cast("long"), line_col).toDF(
            "path", "place", "line"
        )
        return self.write(FILE_LIST, files.write_files(lines, self.path(FILES)))


@dataclass(frozen=True)
class Output:
    """A job's versioned output folder. Only one run may write to it at a time."""

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> "Output":
        """Create an empty output on shared storage that is deleted on application exit."""
        return cls(spark, create_run_folder(spark, label))

    def child(self, name: str) -> "Output":
        """Return the nested output for one stage of a multi-stage job."""
        return Output(self.spark, f"{self.folder}/{name}")

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        names = Location(self.spark, f"{self.folder}/_commits").names()
        return [Version(self, name) for name in names]

    def next_number(self) -> int:
        """Return the next version number."""
        return _next_version_number(self.versions())

    @contextmanager
    def publish(self, history: list[Version] | None = None) -> Iterator[Version]:
        """Open a new version and commit it if the block exits without an exception.

        Jobs that publish repeatedly can pass the result of ``versions()`` as ``history``. The list
        is updated in place, which avoids listing the commits on every call.
        """
        history = self.versions() if history is None else history
        name = f"{_next_version_number(history):010d}-{uuid.uuid4().hex[:8]}"
        yield Version(self, name, history)
        Location(self.spark, f"{self.folder}/_commits/{name}").create_empty()
        history.append(Version(self, name))

    def current_paths(self) -> dict[str, str]:
        """Return the path of each table in the latest version, including nested stage outputs."""
        latest, paths = self.versions()[-1:], {}
        for name in Location(self.spark, self.folder).names():
            if latest and Location(self.spark, latest[0].path(name)).exists():
                paths[name] = latest[0].path(name)
            elif self.child(name).versions():
                stage_paths = self.child(name).current_paths()
                paths |= {
                    f"{name}/{table}": path for table, path in stage_paths.items()
                }
        return paths

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        versions: Sequence[Version] | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read a table from the given versions (all by default), with a ``version`` column.

        If a schema is provided, a table that was never written is returned as an empty DataFrame.
        """
        paths = [
            v.path(table) for v in (self.versions() if versions is None else versions)
        ]
        reader = self.spark.read.format(file_format).option(
            "basePath", f"{self.folder}/{table}"
        )
        if schema is None:
            if not paths:
                raise FileNotFoundError(f"nothing has been published in {self.folder}")
            return reader.load(paths)
        schema = extend_schema(schema, **{VERSION_COLUMN: TEXT})
        if not paths:
            return empty_table(self.spark, schema)
        return reader.schema(schema).load(paths).select(*schema.names)

    def latest(
        self, table: str, schema: StructType | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the latest version of a table that is fully replaced on every run."""
        return self.read(table, schema, self.versions()[-1:], file_format).drop(
            VERSION_COLUMN
        )

    def last_written(self, table: str) -> DataFrame:
        """Read the latest committed snapshot of a table that not every run writes."""
        partitions = set(Location(self.spark, f"{self.folder}/{table}").names())
        versions = [
            v for v in self.versions() if f"{VERSION_COLUMN}={v.name}" in partitions
        ]
        return self.read(table, None, versions[-1:]).drop(VERSION_COLUMN)

    def appended(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read all committed versions of an append-only table."""
        return self.read(table, schema).drop(VERSION_COLUMN)

    def current(
        self,
        table: str,
        scope_table: str,
        keys: Sequence[str],
        file_format: str = "parquet",
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the current state of a table where each run replaces the keys in ``scope_table``.

        Versions whose keys have all been superseded are skipped.
        """
        versions = self.versions()
        if len(versions) <= 1:
            return self.read(table, schema, versions, file_format).drop(VERSION_COLUMN)
        latest_per_key = (
            self.read(scope_table, None, versions)
            .groupBy(*keys)
            .agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
        )
        active_names = {
            *latest_per_key.agg(collect_set(VERSION_COLUMN)).first()[0],
            versions[-1].name,
        }
        df = self.read(
            table, schema, [v for v in versions if v.name in active_names], file_format
        )
        return df.join(latest_per_key, [*keys, VERSION_COLUMN], "left_semi").select(
            *df.drop(VERSION_COLUMN).columns
        )


def _next_version_number(versions: Sequence[Version]) -> int:
    return versions[-1].number + 1 if versions else 0


def open_file_source(
    spark: SparkSession, source: str, name_pattern: str = "*"
) -> files.FileSource:
    """Open the files at ``source``, resolving a job output to its latest version's text files.

    A table folder within an output is resolved the same way, so readers never mix versions.
    """
    source = source.rstrip("/") or "/"
    parent, _, name = source.rpartition("/")
    if Output(spark, source).versions():
        tables = Output(spark, source).current_paths()
        text_paths = [
            path
            for path in tables.values()
            if not any(
                file.endswith(".parquet") for file in Location(spark, path).names()
            )
        ]
        if FILES not in tables and len(text_paths) != 1:
            raise ValueError(f"name one of the tables in {source}: {', '.join(tables)}")
        source = tables.get(FILES) or text_paths[0]
    elif versions := Output(spark, parent or ".").versions():
        latest_path = versions[-1].path(name)
        source = latest_path if Location(spark, latest_path).exists() else source
    return files.FileSource(spark, source, name_pattern)

"""Readers for the input tables, each stored as a ``<name>.parquet`` file or folder."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallymill.sources.filesystem import Location
from tallymill.sources.schemas import TABLES
from tallymill.sources.sizing import repartition_if_small


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from unions and joins."""
    null_row = lit(None).cast(schema).alias("row")
    return spark.range(1).select(null_row).select("row.*").limit(0)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder, including both existing and newly added files.

    ``batch_bytes`` splits a backlog into micro-batches of about that size, which limits
    reprocessing after a restart.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    location = Location(spark, path)
    if location.exists() and not location.is_folder():
        # The file source only accepts directories and globs, so pass a single file as a glob.
        path = re.sub(r"([^/]+)\Z", r"{\1}", path)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])


def stream_log_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table of log records, repartitioning small inputs to use all cores."""
    size = Location(spark, table_path(data_dir, name)).size()
    return repartition_if_small(
        stream_table(spark, data_dir, name), "partition_no", "offset_no", size=size
    )

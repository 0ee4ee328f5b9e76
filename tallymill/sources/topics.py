"""Read and write topics of log records, backed by Kafka or a folder of Parquet files.

An address of the form ``kafka://host:9092`` specifies brokers and requires Spark's Kafka connector
on the classpath. Any other address is a file or folder with the ``LOG_RECORD`` schema.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp
from pyspark.sql.types import StructType

from tallymill.sources.filesystem import Location
from tallymill.sources.schemas import LOG_RECORD
from tallymill.sources.tables import empty_table, stream_parquet

KAFKA_PREFIX = "kafka://"


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source columns to the log record schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").cast("timestamp_ntz").alias("appended_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert log records to Kafka sink columns. Kafka assigns the partitions and offsets."""
    return records.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def kafka_options(
    address: str, topics: Sequence[str], group: str | None
) -> dict[str, str]:
    """Build Kafka source options for the topics (all if empty) and an optional consumer group."""
    return {
        "kafka.bootstrap.servers": address.removeprefix(KAFKA_PREFIX),
        "startingOffsets": "earliest",
        **({"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}),
        **({"kafka.group.id": group} if group else {}),
    }


def _filter_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    return records.where(col("topic").isin(*topics)) if topics else records


def stream_topics(
    spark: SparkSession,
    address: str,
    topics: Sequence[str] = (),
    batch_bytes: int | None = None,
    group: str | None = None,
) -> DataFrame:
    """Stream the given topics (all by default) from their earliest offsets."""
    if not address.startswith(KAFKA_PREFIX):
        return _filter_topics(
            stream_parquet(spark, address, LOG_RECORD, batch_bytes), topics
        )
    options = kafka_options(address, topics, group)
    return from_kafka(spark.readStream.load(format="kafka", **options))


def read_topics(
    spark: SparkSession,
    address: str,
    topics: Sequence[str] = (),
    group: str | None = None,
) -> DataFrame:
    """Batch-read the records currently in the given topics (all by default)."""
    if not address.startswith(KAFKA_PREFIX):
        return _filter_topics(read_topic_folder(spark, address, LOG_RECORD), topics)
    return from_kafka(
        spark.read.load(format="kafka", **kafka_options(address, topics, group))
    )


def read_topic_folder(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read all records in a folder, or return an empty DataFrame if it doesn't exist."""
    if not Location(spark, folder).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)


def append_records(records: DataFrame, address: str) -> None:
    """Append records to their topics.

    Appends to a folder are atomic: records are staged in an underscore-prefixed directory that
    Spark's readers ignore, which is then renamed.
    """
    if address.startswith(KAFKA_PREFIX):
        options = {"kafka.bootstrap.servers": address.removeprefix(KAFKA_PREFIX)}
        to_kafka(records).write.save(format="kafka", **options)
        return
    spark = records.sparkSession
    batch_dir = f"batch-{uuid.uuid4().hex}"
    records.withColumn("appended_at", localtimestamp()).write.parquet(
        f"{address}/_{batch_dir}"
    )
    Location(spark, f"{address}/_{batch_dir}").rename(
        Location(spark, f"{address}/{batch_dir}")
    )

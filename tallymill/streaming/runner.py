"""Helpers for writing a stream to an output exactly once, including across restarts.

A stream's checkpoint is stored inside its output folder. By default a query stops after processing
the records available at startup; with a trigger interval such as ``"10 seconds"`` it keeps running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallymill.sources.filesystem import Location
from tallymill.sources.outputs import Output, Version


def _checkpoint_path(output: Output, first_version: int = 0) -> str:
    return f"{output.folder}/_progress" + (f"-{first_version}" if first_version else "")


def _run_query(writer: DataStreamWriter, checkpoint: str, every: str | None) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream: DataFrame, output: Output, table: str, every: str | None = None
) -> DataFrame:
    """Append a stateless stream to a Parquet table and return the full table."""
    path = f"{output.folder}/{table}"
    _run_query(
        stream.writeStream.format("parquet").option("path", path),
        _checkpoint_path(output),
        every,
    )
    return output.spark.read.schema(stream.schema).parquet(path)


def publish_batches(
    stream: DataFrame,
    output: Output,
    write_batch: Callable[[DataFrame, Version], object],
    every: str | None = None,
    first_version: int = 0,
) -> None:
    """Write each micro-batch with ``write_batch`` and publish it as one output version.

    For an aggregation, a batch contains only the updated rows. Batch n becomes version n, so a
    batch that Spark replays after a restart is detected and not written again. A higher
    ``first_version`` starts from a new checkpoint and numbers its versions from that value.
    """
    history = output.versions()
    checkpoint = _checkpoint_path(output, first_version)
    if len(history) > first_version and not Location(output.spark, checkpoint).exists():
        raise ValueError(
            f"{output.folder} holds results, but no stream's progress to go on from"
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if first_version + batch_id < len(history):
            # A replayed batch must still be evaluated so that Spark commits its state updates.
            batch.write.format("noop").mode("append").save()
            return
        with output.publish(history) as version:
            write_batch(batch, version)

    _run_query(
        stream.writeStream.outputMode("update").foreachBatch(publish_batch),
        checkpoint,
        every,
    )

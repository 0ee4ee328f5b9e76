"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_sessions: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(
        spark, f"{_get_scratch_root(spark)}/tallymill-{label}-{uuid.uuid4().hex}"
    )


def create_run_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a local session may leave that setting out; it then uses the temporary directory.
    """
    return _create_temp_folder(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to Parquet on shared storage and read it back.

    This truncates the lineage, enables column pruning downstream, and lets Spark choose between
    broadcast and shuffle joins based on the table's actual size.
    """
    spark = rows.sparkSession
    path = f"{create_run_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Workspace:
    """Context manager for a job's intermediate tables, which are deleted on exit.

    After each table is written to shared storage, its upstream shuffle files are cleaned up. A
    multi-step job therefore only needs enough local disk for its largest step.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._label = label

    def __enter__(self) -> "Workspace":
        self._folder = _create_temp_folder(self.spark, self._label)
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique path inside the workspace."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize the DataFrame as a table that is kept until the ``with`` block exits."""
        return self._write(rows, self.new_path(), *partition_by)

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a table that is kept until the application exits."""
        return self._write(rows, f"{create_run_folder(self.spark, self._label)}/rows")

    def _write(self, rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
        with releasing_shuffles(self.spark):
            rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return self.spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the ``with`` block.

    The setting is session-wide, so it is reference-counted and restored by the last thread to exit.
    """
    with _shuffle_cleanup_lock:
        ref_count, original = _shuffle_cleanup_sessions.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _shuffle_cleanup_sessions[spark] = ref_count + 1, original
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, _ = _shuffle_cleanup_sessions.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_sessions[spark] = ref_count - 1, original
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

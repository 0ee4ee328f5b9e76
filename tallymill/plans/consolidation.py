"""Clean the workers' vote files and consolidate them into one directory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, desc, lit, when

from tallymill.functions.paths import VOTE_FILE_NAME
from tallymill.functions.text import folder_name, null_to_zero
from tallymill.operators.cleaning import COUNT_NAMES, cleaning_counts, read_record
from tallymill.operators.joins import union_all
from tallymill.operators.ordering import first_per_key
from tallymill.operators.records import LineFiles
from tallymill.operators.vote_files import with_integers
from tallymill.session import run_concurrently
from tallymill.sources.filesystem import Location
from tallymill.sources.outputs import GZIP_OPTIONS, VERSION_COLUMN, Output, Version
from tallymill.sources.schemas import BIGINT, TEXT, struct
from tallymill.sources.scratch import Workspace
from tallymill.sources.sizing import broadcast_if_few_rows
from tallymill.sources.tables import read_table

RECORDS = "votos_consolidados"
_UPLOADS = "uploads"

_RECORD_SCHEMA = struct(record=TEXT, worker=TEXT)
_UPLOAD_COUNTS = ("files", "lines_read", *COUNT_NAMES)
_UPLOAD_SCHEMA = struct(worker_id=TEXT, **dict.fromkeys(_UPLOAD_COUNTS, BIGINT))


def vote_file_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines from files that have the worker vote file name."""
    return lines.where(col("path").endswith(f"/{VOTE_FILE_NAME}"))


@dataclass(frozen=True)
class ConsolidatedVotes:
    """A directory of cleaned, gzipped JSONL files, partitioned by the uploading worker."""

    output: Output

    def exists(self) -> bool:
        """Return whether anything has been uploaded to this output."""
        return Location(
            self.output.spark, f"{self.output.folder}/{_UPLOADS}"
        ).exists() and bool(self.output.versions())

    def upload(self, lines: DataFrame, listed: DataFrame | None = None) -> None:
        """Clean and publish the files, replacing their workers' previous uploads.

        Files in ``listed`` also count as uploaded, so an empty file clears its worker's votes.
        """
        with Workspace(self.output.spark, "upload") as workspace:
            files = LineFiles(lines, read_record, work=workspace)
            uploaded_files = (
                files.extents if listed is None else union_all([files.extents, listed])
            )
            self._publish(uploaded_files, files.read_dropping_blocks())

    def _publish(self, files: DataFrame, segments: DataFrame) -> None:
        valid_records = segments.where("is_kept").select(_partition(), "record")
        input_counts = files.groupBy("worker_id").agg(
            count_distinct("path").alias("files"), F.sum("lines").alias("lines_read")
        )
        uploads = (
            union_all([input_counts, cleaning_counts(segments, "worker_id")])
            .groupBy("worker_id")
            .agg(*_sums(*_UPLOAD_COUNTS))
        )
        writer = valid_records.write.options(**GZIP_OPTIONS).partitionBy("worker")
        with self.output.publish() as version:
            run_concurrently(
                self.output.spark,
                lambda: writer.text(version.path(RECORDS)),
                lambda: version.write(_UPLOADS, uploads),
            )

    def uploads(self) -> DataFrame:
        """Return each worker's latest upload, with its ``version`` and cleaning counts."""
        return first_per_key(
            self.output.read(_UPLOADS, _UPLOAD_SCHEMA),
            ["worker_id"],
            desc(VERSION_COLUMN),
        )

    def records(self) -> DataFrame:
        """Return every ``record`` from each worker's latest upload, with its ``worker_id``."""
        latest_uploads = self.uploads().select(
            "worker_id", _partition(), VERSION_COLUMN
        )
        versions = self.output.versions()
        if len(versions) > 1:
            active_versions = latest_uploads.agg(collect_set(VERSION_COLUMN)).first()[0]
            versions = [
                version for version in versions if version.name in active_versions
            ]
        records = self._stored(versions).join(
            broadcast_if_few_rows(latest_uploads), ["worker", VERSION_COLUMN]
        )
        return records.select("worker_id", "record")

    def last_upload(self) -> DataFrame:
        """Return every ``record`` from the most recent upload only, ignoring earlier uploads."""
        return self._stored(self.output.versions()[-1:]).select("record")

    def report(self, workers: DataFrame) -> DataFrame:
        """Report each worker's upload status and the totals of its stored data."""
        record_metrics = with_integers(self.records(), col("record"), "nvotos").select(
            "worker_id", lit(1).alias("records"), col("nvotos").alias("votos")
        )
        status = when(F.sum("files") > 0, "published").otherwise("not_found")
        return (
            union_all([workers.select("worker_id"), self.uploads(), record_metrics])
            .groupBy("worker_id")
            .agg(
                status.alias("status"),
                *_sums("files", "lines_read", "records", "votos"),
            )
        )

    def _stored(self, versions: list[Version]) -> DataFrame:
        """Read these versions, skipping empty ones: Spark can't read a text table with no partitions."""

        def has_records(version: Version) -> bool:
            names = Location(self.output.spark, version.path(RECORDS)).names()
            return any(name.startswith("worker=") for name in names)

        return self.output.read(
            RECORDS, _RECORD_SCHEMA, list(filter(has_records, versions)), "text"
        )


def _sums(*names: str) -> list[Column]:
    return [null_to_zero(F.sum(name)).alias(name) for name in names]


def _partition() -> Column:
    return folder_name(col("worker_id")).alias("worker")


def votes_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all workers' vote files twice and report the result to show uploads are idempotent."""
    lines = read_table(spark, data_dir, "vote_lines")
    consolidated = ConsolidatedVotes(Output.temporary(spark, "consolidated"))
    consolidated.upload(vote_file_lines(lines))
    consolidated.upload(vote_file_lines(lines))
    return consolidated.report(lines)

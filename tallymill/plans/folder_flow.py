"""Repair and normalise the workers' JSONL files, and publish them with their vote totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tallymill.functions.text import null_to_zero
from tallymill.operators import documents, vote_files
from tallymill.operators.cleaning import cleaning_counts, read_record
from tallymill.operators.joins import union_all
from tallymill.operators.records import LineFiles, is_dropped
from tallymill.operators.vote_files import TOTAL_KEY
from tallymill.plans.cleaning import COUNTS
from tallymill.plans.vote_totals import write_totals
from tallymill.session import run_concurrently
from tallymill.sources.files import FileSource
from tallymill.sources.outputs import FILES, QUARANTINE, Output
from tallymill.sources.scratch import Workspace
from tallymill.sources.tables import read_table

SUMMARY = "summary"

_FIGURES = ("records", "scalars", "text_chars", "pares", "votos")


def publish_folder(
    lines: DataFrame, output: Output, listed: DataFrame | None = None
) -> DataFrame:
    """Repair, normalise and publish the ``.jsonl`` files, then read them back and sum the votes.

    Every non-empty file is published, as is every file in ``listed``, even if no records remain.
    The files, totals and repair report are published together as one version. Returns per-file
    metrics: ``records``, their ``scalars`` and ``text_chars``, the number of distinct
    department-party pairs (``pares``) and ``votos``.
    """
    spark = output.spark
    with Workspace(spark, "folder-flow") as workspace, output.publish() as version:
        files = LineFiles(
            lines.where(col("path").endswith(".jsonl")), read_record, work=workspace
        )
        paths = (files.extents if listed is None else listed).select("path").distinct()
        segments = files.read_dropping_blocks()
        records = segments.where("is_kept").selectExpr(
            "path", "first_line", "record AS line"
        )
        cleaned = workspace.store(
            documents.clean_lines(records).where(isnotnull("cleaned"))
        )
        report = {
            QUARANTINE: segments.where(is_dropped()).select(
                "path", "first_line", "lines", "lost_text"
            ),
            COUNTS: paths.join(
                cleaning_counts(segments, "path"), "path", "left"
            ).fillna(0),
        }
        written_files, _ = run_concurrently(
            spark,
            lambda: version.write_files(
                union_all([cleaned, paths]), "first_line", "cleaned"
            ),
            lambda: version.write_all(report),
        )

        file_counts = workspace.store(
            _count_per_file(FileSource(spark, version.path(FILES)))
        )
        write_totals(
            vote_files.vote_totals(file_counts.where(col("pares") > 0)), version
        )
        metrics = union_all(
            [written_files.join(file_counts, "stored_as", "left"), cleaned]
        )
        sums = (null_to_zero(F.sum(name)).alias(name) for name in _FIGURES)
        return version.write(SUMMARY, metrics.groupBy("path").agg(*sums))


def _count_per_file(source: FileSource) -> DataFrame:
    """Aggregate lines and votes by file, department and party (both null for non-vote lines)."""
    return (
        vote_files.with_vote(source.lines(), col("line"))
        .groupBy(col("path").alias("stored_as"), *TOTAL_KEY)
        .agg(
            count("*").alias("records"),
            isnotnull("partido").cast("int").alias("pares"),
            F.sum("votos").alias("votos"),
        )
    )


def worker_folder_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, normalise and publish the vote files, and return per-file metrics."""
    lines = read_table(spark, data_dir, "vote_lines")
    return publish_folder(lines, Output.temporary(spark, "folder-flow"))

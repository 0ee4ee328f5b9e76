"""Aggregate votes by department and party from vote files or landed documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from tallymill.functions.json_values import is_blank_line, strip_line
from tallymill.functions.text import folder_name, null_to_zero
from tallymill.operators import details, geography, listing, vote_files
from tallymill.operators.joins import union_all
from tallymill.operators.listing import ACTA_KEY
from tallymill.operators.records import LineFiles, is_record
from tallymill.operators.vote_files import TOTAL_KEY
from tallymill.plans import ingest
from tallymill.plans.consolidation import ConsolidatedVotes, vote_file_lines
from tallymill.plans.landed import LandedTables
from tallymill.session import run_concurrently
from tallymill.sources.files import FileSource
from tallymill.sources.outputs import GZIP_OPTIONS, QUARANTINE, Output, Version
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import repartition_if_small
from tallymill.sources.tables import read_table

TOTALS = "totals"
PAIRS = "pairs"
COMPACT = "votes"


@dataclass(frozen=True)
class VoteCountResult:
    """Vote totals and a report on the lines excluded from them."""

    totals: DataFrame
    report: DataFrame


def write_totals(totals: DataFrame, version: Version, *prefix_cols: str) -> None:
    """Write the totals as sorted, tab-separated text."""
    version.write_text(
        TOTALS,
        totals.orderBy(*prefix_cols, *TOTAL_KEY),
        vote_files.total_line(*prefix_cols),
    )


def _publish_totals(totals: DataFrame, output: Output, *prefix_cols: str) -> None:
    with output.publish() as version:
        write_totals(totals, version, *prefix_cols)


def count_votes(lines: DataFrame, output: Output) -> VoteCountResult:
    """Sum votes from lines that are JSON objects and publish the totals as tab-separated text.

    The report is a single row with ``skipped`` and ``blank`` line counts.
    """
    line = col("line")
    # Non-vote lines are grouped under a null key, so they are counted in the same pass.
    aggregated = vote_files.vote_totals(
        vote_files.with_vote(lines, strip_line(line)),
        count("*").alias("lines"),
        count_if(is_blank_line(line)).alias("blank"),
    )
    aggregated = materialize(aggregated, "totals")
    totals = aggregated.where(isnotnull("partido")).select(*TOTAL_KEY, "votos")
    _publish_totals(totals, output)
    excluded_counts = aggregated.where(isnull("partido")).agg(
        null_to_zero(F.sum("lines") - F.sum("blank")).alias("skipped"),
        null_to_zero(F.sum("blank")).alias("blank"),
    )
    return VoteCountResult(totals, excluded_counts)


def map_pairs(lines: DataFrame, output: Output) -> DataFrame:
    """Publish each vote line as key-value text and return the votes with a ``pair`` column."""
    votes = vote_files.parse_votes(lines, strip_line(col("line"))).drop("line")
    pairs = materialize(votes, "pairs").withColumn("pair", vote_files.pair_line())
    with output.publish() as version:
        version.write_text(PAIRS, pairs, "pair")
    return pairs


def reduce_pairs(lines: DataFrame, output: Output) -> DataFrame:
    """Aggregate key-value lines, sorted or not, and publish the totals as tab-separated text."""
    totals = materialize(vote_files.pair_totals(lines), "totals")
    _publish_totals(totals, output)
    return totals.withColumn("line", vote_files.total_line())


def consolidate_and_count(
    lines: DataFrame, output: Output, file_list: DataFrame | None = None
) -> VoteCountResult:
    """Clean, consolidate and aggregate worker vote files, including empty ones in ``file_list``.

    The report contains the cleaning step's counts for each worker.
    """
    consolidated = ConsolidatedVotes(output.child("consolidated"))
    consolidated.upload(vote_file_lines(lines), file_list)
    totals = vote_files.vote_totals(
        vote_files.parse_votes(consolidated.records(), col("record")),
        count("*").alias("lineas"),
        count_distinct("worker_id").alias("workers"),
    )
    totals = materialize(totals, "totals")
    _publish_totals(totals, output.child("count"))
    return VoteCountResult(totals, consolidated.uploads())


def count_landed(landed: LandedTables, output: Output) -> VoteCountResult:
    """Convert landed documents to vote files, consolidate them and compute totals per election.

    Each stage publishes its output before the next reads it, and a rerun replaces each in turn.
    The report contains the cleaning step's counts.
    """
    pages = listing.latest_pages(landed.listing_pages)
    entries = listing.page_entries(pages, geography.district_lookup(landed.geo_files))
    actas = details.attach_details(
        listing.deduplicate_entries_with_id(entries), landed.acta_details
    )
    with output.child("processed").publish() as version:
        version.write(ingest.VOTES, details.vote_rows(actas), "json", **GZIP_OPTIONS)

    consolidated = ConsolidatedVotes(output.child("consolidated"))
    vote_lines = FileSource(output.spark, version.path(ingest.VOTES)).numbered_lines()
    consolidated.upload(vote_lines.withColumn("worker_id", lit("ingest")))
    totals = (
        vote_files.parse_votes(consolidated.last_upload(), col("record"), ACTA_KEY)
        .groupBy("id_eleccion", *TOTAL_KEY)
        .agg(
            F.sum("votos").alias("votos"),
            count("*").alias("lineas"),
            count_distinct("id_acta").alias("actas"),
        )
    )
    totals = materialize(totals, "totals")
    _publish_totals(totals, output.child("count"), "id_eleccion")
    return VoteCountResult(totals, consolidated.uploads())


def compact_votes(lines: DataFrame, output: Output) -> DataFrame:
    """Publish one typed row per acta and tally sheet position, partitioned by department.

    Records missing this key are quarantined by file path and line number. Their raw text is not
    copied because it may contain personal data.
    """
    records = (
        LineFiles(lines, vote_files.read_keyed_vote).read_resyncing().where(is_record())
    )
    missing_key = records.where(~vote_files.has_key()).select(
        "path", "first_line", *TOTAL_KEY, "votos"
    )
    # Rebalance so that small departments get one file each and large ones are split into several.
    deduplicated = (
        vote_files.last_written(records)
        .withColumn("department", folder_name(col("departamento")))
        .hint("rebalance", "department")
    )
    with output.publish() as version:
        run_concurrently(
            output.spark,
            lambda: deduplicated.write.partitionBy("department").parquet(
                version.path(COMPACT)
            ),
            lambda: version.write(QUARANTINE, missing_key),
        )
    return output.latest(COMPACT, deduplicated.schema).drop("department")


def audit_totals(lines: DataFrame) -> DataFrame:
    """Compare raw totals with those after each cleaning strategy and after deduplicating actas."""
    files = LineFiles(lines, vote_files.read_keyed_vote)
    cleaned, resynced = run_concurrently(
        lines.sparkSession, files.read_dropping_blocks, files.read_resyncing
    )
    variants = {
        "votos_raw": files.read_line_by_line().where("is_vote"),
        "votos_clean": cleaned.where("is_vote"),
        "votos_resync": resynced.where("is_vote"),
        "votos_unique": vote_files.last_written(resynced),
    }
    aliased = (
        df.select(*TOTAL_KEY, col("votos").alias(name)) for name, df in variants.items()
    )
    sum_exprs = (null_to_zero(F.sum(name)).alias(name) for name in variants)
    return union_all(aliased).groupBy(*TOTAL_KEY).agg(*sum_exprs)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "vote_lines"), "path", "line_no"
    ).drop("worker_id")


def votes_by_department_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main vote count, aggregating the vote files by department and party."""
    return count_votes(
        _read_lines(spark, data_dir), Output.temporary(spark, "count")
    ).totals


def vote_pairs_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vote line to its department, party, vote count and key-value text."""
    return map_pairs(_read_lines(spark, data_dir), Output.temporary(spark, "pairs"))


def vote_pairs_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the votes in key-value lines by department and party."""
    lines = read_table(spark, data_dir, "vote_pair_lines")
    return reduce_pairs(lines, Output.temporary(spark, "count"))


def consolidated_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum votes by department and party after cleaning and consolidating the vote files."""
    lines = read_table(spark, data_dir, "vote_lines")
    return consolidate_and_count(lines, Output.temporary(spark, "vote-flow")).totals


def election_totals_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from landed documents to totals by election, department and party."""
    landed = LandedTables.from_tables(spark, data_dir)
    return count_landed(landed, Output.temporary(spark, "election-flow")).totals


def vote_lines_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the vote files into one typed table, removing duplicates appended by restarts."""
    lines = read_table(spark, data_dir, "vote_lines")
    return compact_votes(lines, Output.temporary(spark, "compact"))


def vote_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how malformed lines, lossy cleaning and duplicate actas affect each total."""
    return audit_totals(read_table(spark, data_dir, "vote_lines"))


def vote_lines_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the vote files' schema: each field's JSON types and how often it is missing."""
    return vote_files.profile_fields(_read_lines(spark, data_dir))

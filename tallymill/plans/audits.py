"""Audit reports that flag actas for review."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import audits, listing
from tallymill.operators.details import FILE_KEY
from tallymill.plans.actas import (
    acta_summary,
    read_current_details,
    read_detailed_actas,
    read_entries,
)
from tallymill.sources.tables import read_table


def acta_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actas whose vote lines don't sum to their totals, or whose totals are inconsistent."""
    return audits.arithmetic_errors(read_current_details(spark, data_dir))


def listing_detail_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actas that differ between the listing and the details, or appear in only one."""
    listed_actas = listing.deduplicate_entries_with_id(read_entries(spark, data_dir))
    return audits.reconciliation_mismatches(
        listed_actas, read_current_details(spark, data_dir)
    )


def acta_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recounts as each party's vote change between consecutive versions of an acta."""
    return audits.recounts(read_table(spark, data_dir, "acta_details"))


def attachment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per department, the actas with scanned sheets and the votes without a scan."""
    return audits.scan_coverage(read_detailed_actas(spark, data_dir))


def turnout_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling tables whose turnout is an outlier within their district."""
    return audits.odd_turnouts(acta_summary(spark, data_dir))


def identical_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct actas with identical vote counts, which may indicate copying."""
    return audits.duplicate_tallies(read_current_details(spark, data_dir))


def linked_acta_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of actas linked by a shared scan or polling table code."""
    return audits.linked_groups(read_current_details(spark, data_dir))


def acta_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acta's timeline as validity intervals for point-in-time state lookups."""
    periods = audits.state_periods(read_current_details(spark, data_dir))
    return periods.select(*FILE_KEY, "periodo", "id_acta", "estado", "desde", "hasta")


def acta_state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time between acta processing states, by capture method."""
    return audits.state_transition_durations(
        audits.state_periods(read_current_details(spark, data_dir))
    )

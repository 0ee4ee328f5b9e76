"""The five flattened acta tables, enriched with geographic context."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import details, geography, listing
from tallymill.sources.tables import read_table


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and materialize the district lookup for reports that use it more than once."""
    return geography.materialize_districts(read_table(spark, data_dir, "geo_files"))


def read_entries(
    spark: SparkSession, data_dir: str, districts: DataFrame | None = None
) -> DataFrame:
    """Read the entries of the latest listing pages, including duplicate actas."""
    pages = listing.latest_pages(read_table(spark, data_dir, "listing_pages"))
    if districts is None:
        districts = geography.district_lookup(read_table(spark, data_dir, "geo_files"))
    return listing.page_entries(pages, districts)


def read_detailed_actas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listed actas that have a detail record, with the detail in the ``data`` column."""
    listed_actas = listing.deduplicate_entries_with_id(read_entries(spark, data_dir))
    return details.attach_details(
        listed_actas, read_table(spark, data_dir, "acta_details")
    )


def read_current_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest detail record for each acta, whether or not it is listed."""
    return details.latest_details(read_table(spark, data_dir, "acta_details"))


def acta_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed acta, using the latest valid version of each page."""
    return listing.deduplicate_entries(read_entries(spark, data_dir))


def acta_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals, state and array sizes of each listed acta that has a detail record."""
    return details.summary_rows(read_detailed_actas(spark, data_dir))


def acta_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per acta vote line, with its first candidate."""
    return details.vote_rows(read_detailed_actas(spark, data_dir))


def acta_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per acta processing step."""
    return details.timeline_rows(read_detailed_actas(spark, data_dir))


def acta_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scanned file attached to an acta."""
    return details.attachment_rows(read_detailed_actas(spark, data_dir))

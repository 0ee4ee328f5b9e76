"""Crawl progress tracking: file readability, listing completeness, checkpoints and pending work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tallymill.operators import documents, geography, listing, progress
from tallymill.operators.joins import cross_join_small, union_all
from tallymill.operators.listing import DISTRICT_KEY
from tallymill.operators.ordering import first_per_key
from tallymill.plans.actas import read_entries
from tallymill.plans.landed import LandedTables
from tallymill.session import run_concurrently
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import repartition_if_small
from tallymill.sources.tables import read_table

CHECKPOINTS = "checkpoints"
WORK_LIST = "work_list"


def read_feeds_and_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed geography feeds and listing pages, tagged with their ``source`` table."""
    tables = (
        repartition_if_small(read_table(spark, data_dir, name)).withColumn(
            "source", lit(name)
        )
        for name in ("geo_files", "listing_pages")
    )
    return union_all(tables).select(
        "source", "id_eleccion", "worker_id", "path", "body"
    )


def consolidate_listings(listing_pages: DataFrame, output: Output) -> DataFrame:
    """Publish one JSON file per district with all its entries, and return each district's ids."""
    pages = materialize(listing.latest_pages(listing_pages), "pages")
    with output.publish() as version:
        version.write_files(progress.consolidated_documents(pages), "part", "body")
    return progress.consolidated_lists(pages)


def update_checkpoints(
    listing_pages: DataFrame, page_checkpoints: DataFrame, output: Output
) -> DataFrame:
    """Publish one checkpoint per district, set to the last page before the first gap."""
    return publish_checkpoints(
        progress.page_index(listing_pages), page_checkpoints, output
    )


def publish_checkpoints(
    page_index: DataFrame, page_checkpoints: DataFrame, output: Output
) -> DataFrame:
    """Publish checkpoints as ``update_checkpoints`` does, from a precomputed ``page_index``."""
    latest_checkpoints = progress.latest_checkpoint_pages(page_checkpoints)
    if output.versions():
        published = output.latest(CHECKPOINTS, latest_checkpoints.schema)
        latest_checkpoints = first_per_key(
            latest_checkpoints.unionByName(published),
            DISTRICT_KEY,
            desc("actualizado_en"),
            "ultima_pagina",
        )
    merged = progress.merge_checkpoints(
        latest_checkpoints, progress.last_contiguous_pages(page_index)
    )
    with output.publish() as version:
        return version.write(CHECKPOINTS, merged)


def plan_crawl(landed: LandedTables, output: Output) -> DataFrame:
    """Publish the next crawl's work list: every required file that hasn't landed."""
    districts, page_index = run_concurrently(
        output.spark,
        lambda: geography.materialize_districts(landed.geo_files),
        lambda: materialize(progress.page_index(landed.listing_pages), "page-index"),
    )
    elections = listing.elections(landed.listing_pages)
    entries = listing.page_entries(
        listing.latest_pages(landed.listing_pages), districts
    )
    pending_requests = [
        cross_join_small(
            elections, progress.pending_feeds(landed.geo_files, districts)
        ),
        progress.pending_pages(page_index, elections, districts),
        progress.pending_detail_requests(
            listing.deduplicate_entries_with_id(entries), landed.acta_details
        ),
    ]
    with output.publish() as version:
        return version.write(WORK_LIST, union_all(pending_requests))


def landed_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the readability and envelope contents of each landed feed and page."""
    return documents.describe_envelopes(read_feeds_and_pages(spark, data_dir))


def listing_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each district's pages into one list of actas, in page order."""
    pages = read_table(spark, data_dir, "listing_pages")
    return consolidate_listings(pages, Output.temporary(spark, "listings"))


def listing_resume_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page to resume from for each worker and district."""
    return progress.resume_pages(
        read_table(spark, data_dir, "listing_pages"),
        read_table(spark, data_dir, "page_checkpoints"),
    )


def listing_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each district's listing is complete and which pages are missing."""
    page_index = progress.page_index(read_table(spark, data_dir, "listing_pages"))
    return progress.completeness(materialize(page_index, "page-index"))


def page_checkpoint_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile checkpoints with the landed pages so that a restart doesn't skip any page."""
    return update_checkpoints(
        read_table(spark, data_dir, "listing_pages"),
        read_table(spark, data_dir, "page_checkpoints"),
        Output.temporary(spark, "checkpoints"),
    ).drop("actualizado_en")


def acta_details_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed actas whose details have not been fetched yet."""
    listed_actas = listing.deduplicate_entries_with_id(read_entries(spark, data_dir))
    return progress.pending_details(
        listed_actas, read_table(spark, data_dir, "acta_details")
    )


def worker_crawl_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a crawl's load balance across workers and the amount of duplicated work."""
    landed = LandedTables.from_tables(spark, data_dir)
    return progress.worker_loads(landed.listing_pages, landed.acta_details)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files reachable from the crawl root that have not landed yet."""
    return plan_crawl(
        LandedTables.from_tables(spark, data_dir), Output.temporary(spark, "frontier")
    )

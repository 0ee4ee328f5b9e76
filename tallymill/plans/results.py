"""Reports on election results and vote count progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tallymill.operators import details, geography, listing, results
from tallymill.plans.actas import (
    acta_summary,
    read_current_details,
    read_detailed_actas,
    read_districts,
    read_entries,
)
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import read_table

SAMPLE = "sample"


def votes_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each party's votes and vote share by district, province, department and overall."""
    return results.votes_by_place(read_detailed_actas(spark, data_dir))


def district_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's leading party, runner-up and the margin between them."""
    return results.winners(read_detailed_actas(spark, data_dir))


def turnout_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's turnout with that of its department."""
    return results.province_turnout(acta_summary(spark, data_dir))


def count_progress_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of counted, observed and pending actas per department."""
    districts = read_districts(spark, data_dir)
    listed_actas = listing.deduplicate_entries(read_entries(spark, data_dir, districts))
    elections = listing.elections(read_table(spark, data_dir, "listing_pages"))
    return results.department_progress(listed_actas, elections, districts)


def count_progress_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's cumulative votes and vote share by hour."""
    return results.hourly_count(read_current_details(spark, data_dir))


def polling_place_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actas and eligible voters per polling place, including unused and unknown places."""
    districts = read_districts(spark, data_dir)
    listed_actas = listing.deduplicate_entries(read_entries(spark, data_dir, districts))
    polling_places = geography.polling_places(
        read_table(spark, data_dir, "geo_files"), districts
    )
    return results.place_load(listed_actas, polling_places)


def vote_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each party's final votes, imputing uncounted actas from the nearest counted ones."""
    entries = read_entries(spark, data_dir).select(
        *listing.ACTA_KEY,
        *results.PLACE_CODES,
        "pagina",
        "posicion",
        "total_electores_habiles"
    )
    entries = materialize(entries, "entries")
    acta_details = read_table(spark, data_dir, "acta_details")
    actas_with_id = details.attach_details(
        listing.deduplicate_entries_with_id(entries), acta_details, "left"
    )
    return results.projected_votes(actas_with_id, entries.where(isnull("id_acta")))


def quick_count(
    actas: DataFrame, output: Output, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Publish a sample of actas, stratified by department, and estimate vote shares from it."""
    sample = materialize(results.draw_sample(actas, sampling_interval, seed), "sample")
    with output.publish() as version:
        version.write(SAMPLE, sample.where(isnotnull("peso")).drop("lines"))
    return results.estimated_shares(sample)


def quick_count_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each party's vote share from a 10% random sample of each department's actas."""
    output = Output.temporary(spark, "quick-count")
    return quick_count(read_current_details(spark, data_dir), output)

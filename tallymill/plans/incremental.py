"""Resumable, incremental ingestion of all departments."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tallymill.functions.clock import timestamp_ntz_literal
from tallymill.functions.text import null_to_zero
from tallymill.operators import details, geography, listing
from tallymill.operators.geography import GEO_CONTEXT
from tallymill.operators.joins import union_all
from tallymill.operators.listing import ACTA_KEY, PAGE_KEY
from tallymill.plans import ingest
from tallymill.plans.landed import LandedTables
from tallymill.session import run_concurrently
from tallymill.sources.outputs import Output
from tallymill.sources.schemas import (
    BIGINT,
    BOOLEAN,
    LANDED_FILE,
    TEXT,
    TIME,
    extend_schema,
    struct,
)
from tallymill.sources.scratch import Workspace, materialize
from tallymill.sources.sizing import broadcast_if_few_rows

FIRST_RUN_ENDS = datetime(2025, 10, 10, 12)

_FILES = "files_taken_in"
_PAGES = "parsed_pages"
_ELECTIONS = "changed_elections"
_ACTAS = "changed_actas"

_LEDGER_SCHEMA = extend_schema(LANDED_FILE, kind=TEXT, has_data=BOOLEAN)
_ORIGIN_SCHEMA = struct(
    **dict.fromkeys(GEO_CONTEXT, TEXT), worker_id=TEXT, modified_at=TIME
)
_ACTA_ORIGIN_SCHEMA = struct(id_eleccion=BIGINT, id_acta=BIGINT, origin=_ORIGIN_SCHEMA)


@dataclass(frozen=True)
class IncrementalIngest:
    """Incrementally maintains the eight processed tables for all elections in one output.

    The output tracks every ingested file. A run parses only new pages, rebuilds an election's
    listing only when there are new pages or feeds, and rewrites detail rows only for actas whose
    location or latest detail version has changed. Each run is published as one output version, so
    an interrupted run has no effect on the next.
    """

    output: Output

    def run(self, landed: LandedTables) -> bool:
        """Ingest files landed since the last run; return whether anything was written."""
        ingested_files = self.output.appended(_FILES, _LEDGER_SCHEMA)
        pending_files = _file_keys(landed).join(
            ingested_files, [*LANDED_FILE.names, "kind"], "left_anti"
        )
        new_files, districts = run_concurrently(
            self.output.spark,
            lambda: materialize(pending_files, "new-files"),
            lambda: geography.materialize_districts(landed.geo_files),
        )
        file_count, feed_count = new_files.agg(
            count("*"), count_if(col("kind") == "feed")
        ).first()
        if not file_count and self.output.versions():
            return False
        all_files = ingested_files.unionByName(new_files)
        # A changed feed can change the location of actas in any election.
        affected_pages = (all_files if feed_count else new_files).where(
            col("kind") == "page"
        )
        new_pages = landed.listing_pages.join(
            broadcast_if_few_rows(new_files.where(col("kind") == "page")),
            LANDED_FILE.names,
            "semi",
        )
        geo_tables = ingest.geography_tables(landed.geo_files, districts)
        with self.output.publish() as version:
            written_tables = version.write_all(
                {
                    _FILES: new_files,
                    _PAGES: listing.parse_pages(new_pages).where(isnotnull("content")),
                    _ELECTIONS: listing.elections(affected_pages),
                    **(geo_tables if feed_count or not version.earlier else {}),
                }
            )
            elections = written_tables[_ELECTIONS]
            listed_actas = version.write(
                ingest.LISTING,
                self._listing(elections, written_tables[_PAGES], districts),
            )
            changed_actas = version.write(
                _ACTAS,
                self._changed_actas(elections, listed_actas, all_files, new_files),
            )
            origins = changed_actas.select(*ACTA_KEY, "origin.*")
            join_keys = [*ACTA_KEY, "worker_id", "modified_at"]
            detail_versions = details.with_acta_id(landed.acta_details).join(
                broadcast_if_few_rows(origins.select(*join_keys)), join_keys, "semi"
            )
            with Workspace(self.output.spark, "changed-actas") as workspace:
                actas = workspace.store(
                    origins.join(detail_versions.hint("merge"), join_keys)
                )
                version.write_all(ingest.detail_tables(actas))
        return True

    def table(self, name: str) -> DataFrame:
        """Return the current snapshot of a processed table."""
        if name in (ingest.PROVINCES, ingest.DISTRICTS, ingest.POLLING_PLACES):
            return self.output.last_written(name)
        if name == ingest.LISTING:
            return self.output.current(name, _ELECTIONS, ["id_eleccion"])
        return self.output.current(name, _ACTAS, ACTA_KEY)

    def origins(self) -> DataFrame:
        """Return each stored acta's ``origin``: its location and source detail version."""
        return self.output.current(
            _ACTAS, _ACTAS, ACTA_KEY, schema=_ACTA_ORIGIN_SCHEMA
        ).dropna()

    def _listing(
        self, elections: DataFrame, new_pages: DataFrame, districts: DataFrame
    ) -> DataFrame:
        """Rebuild each election's full listing, since an acta may reappear on any later page."""
        existing_pages = self.output.appended(_PAGES, new_pages.schema)
        page_versions = existing_pages.join(
            broadcast_if_few_rows(elections), "id_eleccion", "semi"
        )
        pages = listing.latest_copies(page_versions.unionByName(new_pages), PAGE_KEY)
        return listing.deduplicate_entries(listing.page_entries(pages, districts))

    def _changed_actas(
        self,
        elections: DataFrame,
        listed_actas: DataFrame,
        all_files: DataFrame,
        new_files: DataFrame,
    ) -> DataFrame:
        """Return actas whose origin differs from the stored one; removed actas have a null origin.

        Only actas in the rebuilt ``elections`` and actas with a new file are compared.
        """
        detail_versions = details.with_acta_id(all_files.where("has_data"))
        old_origins = self.origins().join(elections, "id_eleccion", "semi")
        if self.output.versions():
            new_details = details.with_acta_id(new_files.where("has_data"))
            other_election_details = new_details.join(elections, "id_eleccion", "anti")
            updated_keys = broadcast_if_few_rows(
                other_election_details.select(*ACTA_KEY)
            )

            def add_updated_actas(
                rebuilt_rows: DataFrame, stored_rows: DataFrame
            ) -> DataFrame:
                return rebuilt_rows.unionByName(
                    stored_rows.join(updated_keys, list(ACTA_KEY), "semi")
                )

            listed_actas = add_updated_actas(listed_actas, self.table(ingest.LISTING))
            old_origins = add_updated_actas(old_origins, self.origins())
            detail_versions = add_updated_actas(
                detail_versions.join(elections, "id_eleccion", "semi"), detail_versions
            )
        origin = F.struct(*_ORIGIN_SCHEMA.names).alias("origin")
        latest_details = listing.latest_copies(detail_versions, ACTA_KEY)
        new_origins = listed_actas.join(latest_details, list(ACTA_KEY)).select(
            *ACTA_KEY, origin
        )
        joined = new_origins.join(
            old_origins.withColumnRenamed("origin", "stored"), list(ACTA_KEY), "full"
        )
        return joined.where(~col("origin").eqNullSafe(col("stored"))).drop("stored")


def _file_keys(landed: LandedTables) -> DataFrame:
    """Return each landed file's key. Feeds have no election or worker, so they get placeholders."""
    feeds = landed.geo_files.withColumns({"id_eleccion": lit(0), "worker_id": lit("")})
    actas = landed.acta_details.withColumn("has_data", details.has_data())
    files_by_kind = {"feed": feeds, "page": landed.listing_pages, "detail": actas}
    labelled = (
        files.withColumn("kind", lit(kind)) for kind, files in files_by_kind.items()
    )
    return union_all(labelled).select(*_LEDGER_SCHEMA.names)


def election_ingest_resume(
    spark: SparkSession, data_dir: str, first_run_ends: datetime = FIRST_RUN_ENDS
) -> DataFrame:
    """Ingest files landed before the cutoff, then the rest, and report each acta's change type."""
    landed = LandedTables.from_tables(spark, data_dir)
    before_cutoff = col("modified_at") < timestamp_ntz_literal(first_run_ends)
    job = IncrementalIngest(Output.temporary(spark, "incremental-ingest"))
    job.run(landed.where(listing_pages=before_cutoff, acta_details=before_cutoff))
    first_run_origins = job.origins().withColumnRenamed("origin", "first")
    job.run(landed)

    def has_changed(field: str) -> Column:
        return col("origin")[field] != col("first")[field]

    vote_row_counts = job.table(ingest.VOTES).groupBy(*ACTA_KEY).count()
    return (
        job.table(ingest.SUMMARY)
        .join(job.origins(), list(ACTA_KEY))
        .join(first_run_origins, list(ACTA_KEY), "left")
        .join(vote_row_counts, list(ACTA_KEY), "left")
        .select(
            *ACTA_KEY,
            "ubigeo_distrito",
            "codigo_estado_acta",
            null_to_zero("count").alias("filas_votos"),
            when(isnull("first"), "added")
            .when(has_changed("worker_id") | has_changed("ubigeo_distrito"), "replaced")
            .otherwise("kept")
            .alias("cambio"),
        )
    )

"""Crawl each election level by level, fetching all missing feeds, pages and details."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallymill.functions import paths
from tallymill.functions.json_values import is_valid_json
from tallymill.functions.text import null_to_zero
from tallymill.operators import geography, listing, progress, responses
from tallymill.operators.details import FILE_KEY
from tallymill.operators.joins import cross_join_small, union_all
from tallymill.operators.listing import DISTRICT_KEY
from tallymill.plans.landed import LandedTables
from tallymill.plans.progress import CHECKPOINTS, publish_checkpoints
from tallymill.plans.responses import DOCUMENTS
from tallymill.session import run_concurrently
from tallymill.sources.outputs import QUARANTINE, VERSION_COLUMN, Output, Tables
from tallymill.sources.schemas import BIGINT, INT, LANDING, TABLES, TEXT, struct
from tallymill.sources.scratch import Workspace
from tallymill.sources.service import RecordedService, Service
from tallymill.sources.sizing import broadcast_if_small
from tallymill.sources.tables import empty_table, read_table

REQUESTS = "requests"

_REQUEST_SCHEMA = struct(
    id_eleccion=BIGINT,
    path=TEXT,
    run_no=INT,
    tipo=TEXT,
    response_id=BIGINT,
    url=TEXT,
    status=INT,
    outcome=TEXT,
    entries=INT,
)
_ELECTION_KEY = ("id_eleccion",)
_CHILD_FEEDS = {
    "departamento": (paths.PROVINCES, "provincias"),
    "provincia": (paths.DISTRICTS, "distritos"),
    "distrito": (paths.POLLING_PLACES, "locales"),
}


@dataclass(frozen=True)
class Crawl:
    """An incremental crawl that extends any previously ``landed`` documents, writing to ``output``.

    Pending requests are always derived from landed documents, never from ``checkpoints``, so an
    interrupted crawl can simply be rerun. Responses are published in batches, so an interruption
    loses at most one batch. A feed fetched by the crawl applies only to its own election.
    """

    service: Service
    output: Output
    landed: LandedTables | None = None
    checkpoints: DataFrame | None = None
    worker_id: str = "crawler"
    with_calendar: bool = False
    requests_per_wave: int = 100_000

    def known(self) -> LandedTables:
        """Return the previously landed documents combined with those fetched so far."""
        fetched = LandedTables.from_output(self.output)
        if self.landed is None:
            return fetched
        return self.landed.plus(fetched) if self.output.versions() else self.landed

    def requests(self) -> DataFrame:
        """Return the request log for all runs so far, including outcomes."""
        return self.output.appended(REQUESTS, _REQUEST_SCHEMA)

    def run(self, elections: DataFrame, launches: DataFrame) -> DataFrame:
        """Crawl the valid launches' departments in these elections; return the requests made.

        Each document is requested at most once per run; any still missing are retried in the next.
        The run ends by publishing updated page checkpoints to the ``checkpoints`` stage.
        """
        run_no = (self.requests().agg(F.max("run_no")).first()[0] or 0) + 1
        with Workspace(self.output.spark, "crawl") as workspace:
            valid_launches = workspace.store(
                geography.validate_launches(launches).where(col("status") == "ok")
            )
            elections = workspace.store(
                elections.limit(0) if valid_launches.isEmpty() else elections
            )
            crawl_run = _CrawlRun(self, workspace, run_no, elections, valid_launches)
            districts, feeds = crawl_run.places()
            index = crawl_run.pages(districts, feeds)
            checkpoints = self.checkpoints or empty_table(
                workspace.spark, TABLES["page_checkpoints"]
            )
            run_concurrently(
                workspace.spark,
                lambda: crawl_run.details(districts),
                lambda: publish_checkpoints(
                    index, checkpoints, self.output.child(CHECKPOINTS)
                ),
            )
        return self.requests().where(col("run_no") == run_no)


@dataclass(frozen=True)
class _CrawlRun:
    """A single crawl run that traverses the hierarchy top-down for all elections at once."""

    crawl: Crawl
    work: Workspace
    run_no: int
    elections: DataFrame
    launches: DataFrame

    def places(self) -> tuple[DataFrame, DataFrame]:
        """Fetch the geography feeds; return all districts, ``assigned`` or not, and all feeds."""
        files = self._feed_files()
        feeds = self.work.store(geography.readable_feeds(files, _ELECTION_KEY))
        feeds = self._fetch_feeds(feeds, self._missing_roots(files, feeds))
        departments = self._assigned(geography.departments(feeds, _ELECTION_KEY))
        feeds = self._fetch_feeds(
            feeds, _missing_child_feed_requests(departments, "departamento", feeds)
        )
        provinces = self._assigned(geography.provinces(feeds, _ELECTION_KEY))
        feeds = self._fetch_feeds(
            feeds, _missing_child_feed_requests(provinces, "provincia", feeds)
        )
        return (
            self.work.store(self._assigned(geography.districts(feeds, _ELECTION_KEY))),
            feeds,
        )

    def pages(self, districts: DataFrame, feeds: DataFrame) -> DataFrame:
        """Fetch polling places and listing pages, following pagination; return the full page index."""
        assigned_districts = districts.where(
            "assigned AND ubigeo_distrito != ''"
        ).select(*DISTRICT_KEY)
        index = self.work.store(progress.page_index(self.crawl.known().listing_pages))
        feed_requests = [_missing_child_feed_requests(districts, "distrito", feeds)]
        while True:
            missing_pages = progress.missing_pages(
                index.join(assigned_districts, list(DISTRICT_KEY), "left_semi"),
                assigned_districts,
            )
            landed = self._fetch(
                union_all([progress.page_requests(missing_pages), *feed_requests])
            )
            if landed is None:
                return index
            new_pages = self.work.store(
                progress.page_index(LandedTables.from_landings(landed).listing_pages)
            )
            index = index.unionByName(new_pages)
            feed_requests = []
            if new_pages.where(col("total_paginas") > 1).isEmpty():
                return index

    def details(self, districts: DataFrame) -> None:
        """Fetch details for actas whose last entry is in a department with detail downloads enabled."""
        known = self.crawl.known()
        entries = listing.page_entries(
            listing.latest_pages(known.listing_pages), districts
        )
        listed_actas = self._assigned(
            listing.deduplicate_entries_with_id(entries)
        ).where("descargar_detalle")
        # The crawl only lands details that have data, so there is no need to parse them to check.
        fetched = self.crawl.output.appended(DOCUMENTS, LANDING)
        previously_landed = self.crawl.landed or LandedTables.from_landings(
            fetched.limit(0)
        )
        pending = progress.pending_detail_requests(
            listed_actas, previously_landed.acta_details
        )
        self._fetch(pending.join(fetched, list(FILE_KEY), "left_anti"))

    def _assigned(self, places: DataFrame) -> DataFrame:
        assignments = (
            self.launches.withColumn(
                "ubigeo_departamento", explode("ubigeos_asignados")
            )
            .groupBy("ubigeo_departamento")
            .agg(bool_or("descargar_detalle").alias("descargar_detalle"))
        )
        assignments = broadcast_if_small(assignments, self.launches)
        joined = places.join(assignments, "ubigeo_departamento", "left")
        return joined.withColumn("assigned", isnotnull("descargar_detalle"))

    def _feed_files(self) -> DataFrame:
        """Return each election's fetched feeds plus the previously landed feeds shared by all."""
        fetched = self.crawl.output.appended(DOCUMENTS, LANDING).where(
            "path NOT LIKE 'raw/actas/%'"
        )
        feeds = [fetched.select(*FILE_KEY, col("document").alias("body"))]
        if self.crawl.landed:
            feeds.append(cross_join_small(self.crawl.landed.geo_files, self.elections))
        return union_all(feeds).join(self.elections, "id_eleccion", "left_semi")

    def _missing_roots(self, files: DataFrame, feeds: DataFrame) -> DataFrame:
        def build_missing_requests(
            path: str, kind: str, landed: DataFrame
        ) -> DataFrame:
            requests = self.elections.withColumns(
                {"path": lit(path), "tipo": lit(kind)}
            )
            return requests.join(
                landed.where(col("path") == path), list(FILE_KEY), "left_anti"
            )

        root_requests = build_missing_requests(
            paths.DEPARTMENTS_PATH, "departamentos", feeds
        )
        if not self.crawl.with_calendar:
            return root_requests
        valid_files = files.where(is_valid_json(col("body")))
        return root_requests.unionByName(
            build_missing_requests(paths.CALENDAR_PATH, "fecha", valid_files)
        )

    def _fetch_feeds(self, feeds: DataFrame, requests: DataFrame) -> DataFrame:
        """Fetch the requested feeds and union those that land with the existing ``feeds``."""
        landed = self._fetch(requests)
        if landed is None:
            return feeds
        new_feeds = geography.readable_feeds(
            landed.withColumnRenamed("document", "body"), _ELECTION_KEY
        )
        return feeds.unionByName(self.work.store(new_feeds))

    def _fetch(self, requests: DataFrame) -> DataFrame | None:
        """Fetch files and return those that land, or None if this run already requested them all."""
        output = self.crawl.output
        previous_attempts = (
            self.crawl.requests()
            .groupBy(*FILE_KEY)
            .agg(count("*").alias("attempts"), F.max("run_no").alias("last_run"))
        )
        requests = self.work.store(
            requests.join(previous_attempts, list(FILE_KEY), "left")
            .where(null_to_zero("last_run") < self.run_no)
            .select(*FILE_KEY, "tipo", (null_to_zero("attempts") + 1).alias("attempt"))
        )
        num_batches = math.ceil(requests.count() / self.crawl.requests_per_wave)
        if not num_batches:
            return None
        history = output.versions()
        for validated in self._in_waves(requests, num_batches):
            with output.publish(history) as version:
                version.write_all(_build_output_tables(validated))
        return output.read(DOCUMENTS, LANDING, history[-num_batches:]).drop(
            VERSION_COLUMN
        )

    def _in_waves(self, requests: DataFrame, num_batches: int) -> Iterator[DataFrame]:
        """Yield each batch's materialized responses. A live service is called lazily, per batch.

        A recorded service needs a full scan on every call, so all its batches are fetched at once.
        """
        if num_batches == 1:
            yield self.work.store(self._ask(requests))
            return
        batch_col = pmod(xxhash64(*FILE_KEY), lit(num_batches))
        is_live = self.crawl.service.is_live
        rows = (requests if is_live else self._ask(requests)).withColumn(
            "wave", batch_col
        )
        rows = self.work.store(rows.repartition("wave") if is_live else rows, "wave")
        for batch_id in range(num_batches):
            batch = rows.where(col("wave") == batch_id).drop("wave")
            yield self.work.store(self._ask(batch)) if is_live else batch

    def _ask(self, requests: DataFrame) -> DataFrame:
        """Fetch and validate responses, keeping ``body`` only for those without a document."""
        raw_responses = self.crawl.service.fetch(requests).withColumns(
            {"worker_id": lit(self.crawl.worker_id), "run_no": lit(self.run_no)}
        )
        body = when(~col("good"), col("body"))
        return responses.validate_responses(raw_responses).withColumn("body", body)


def _build_output_tables(validated: DataFrame) -> Tables:
    return {
        REQUESTS: validated.select(*_REQUEST_SCHEMA.names),
        DOCUMENTS: validated.where(col("outcome") == "landed").select(*LANDING.names),
        QUARANTINE: responses.quarantine_records(validated.where(isnotnull("status"))),
    }


def _missing_child_feed_requests(
    places: DataFrame, level: str, feeds: DataFrame
) -> DataFrame:
    """Build requests for the missing child feeds of the assigned places at ``level``."""
    code, (path_template, kind) = col(f"ubigeo_{level}"), _CHILD_FEEDS[level]
    requests = places.where(col("assigned") & (code != "")).select(
        "id_eleccion", path_template.path(code).alias("path"), lit(kind).alias("tipo")
    )
    return requests.join(feeds, list(FILE_KEY), "left_anti")


def election_crawl_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each election against its recorded service, restart, and return the request log."""
    landed = LandedTables.from_tables(spark, data_dir)
    crawl = Crawl(
        RecordedService(read_table(spark, data_dir, "service_responses")),
        Output.temporary(spark, "crawl"),
        landed,
        read_table(spark, data_dir, "page_checkpoints"),
    )
    elections = listing.elections(landed.listing_pages)
    launches = read_table(spark, data_dir, "worker_launches")
    crawl.run(elections, launches)
    crawl.run(elections, launches)
    return crawl.requests()

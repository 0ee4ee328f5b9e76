"""Worker ingest: transform landed documents into eight processed tables and a manifest."""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    localtimestamp,
    size,
    struct,
    when,
)

from tallymill.functions.text import folder_name
from tallymill.operators import details, geography, listing
from tallymill.operators.geography import GEO_CONTEXT
from tallymill.operators.joins import cross_join_small, row_counts
from tallymill.operators.listing import ACTA_KEY
from tallymill.plans.landed import LandedTables
from tallymill.session import run_concurrently
from tallymill.sources.outputs import Output, Tables, Version
from tallymill.sources.schemas import TABLES
from tallymill.sources.scratch import Workspace
from tallymill.sources.sizing import broadcast_if_few_rows, broadcast_if_small
from tallymill.sources.tables import empty_table, read_table

# Processed table names.
PROVINCES = "provincias_por_departamento"
DISTRICTS = "distritos_por_provincia"
POLLING_PLACES = "locales_por_distrito"
LISTING = "actas_listado_por_distrito"
SUMMARY = "actas_detalle_resumen"
VOTES = "actas_detalle_votos"
TIMELINE = "actas_detalle_linea_tiempo"
ATTACHMENTS = "actas_detalle_archivos"

MANIFEST = "manifest_worker"
_WORKERS = "workers"

# Map each manifest row counter to the table it counts.
_GEO_COUNTERS = {
    "provincias": PROVINCES,
    "distritos": DISTRICTS,
    "locales": POLLING_PLACES,
}
_ACTA_COUNTERS = {
    "actas_listado": LISTING,
    "actas_detalle": SUMMARY,
    "votos_detalle": VOTES,
    "lineas_tiempo": TIMELINE,
    "archivos_acta": ATTACHMENTS,
}
COUNTERS = ("departamentos", *_GEO_COUNTERS, *_ACTA_COUNTERS, "errores_detalle")

_OWNER_COLUMNS = ("launch_id", "worker_id", "worker")
_PARTITION_COLUMNS = ("id_eleccion", "worker")


def geography_tables(geo_files: DataFrame, districts: DataFrame) -> Tables:
    """Build the province, district and polling place tables."""
    return {
        PROVINCES: geography.provinces(geo_files),
        DISTRICTS: geography.with_code_forms(districts),
        POLLING_PLACES: geography.polling_places(geo_files, districts),
    }


def detail_tables(actas: DataFrame, *extra_columns: str) -> Tables:
    """Flatten acta details into four processed tables, passing ``extra_columns`` through."""
    return {
        SUMMARY: details.summary_rows(actas, *extra_columns),
        VOTES: details.vote_rows(actas, *extra_columns),
        TIMELINE: details.timeline_rows(actas, *extra_columns),
        ATTACHMENTS: details.attachment_rows(actas, *extra_columns),
    }


def ingest(
    landed: LandedTables,
    launches: DataFrame,
    output: Output,
    file_format: str = "parquet",
    elections: DataFrame | None = None,
) -> DataFrame:
    """Ingest all valid launches in one run and return a manifest per launch and election.

    ``elections`` defaults to those with a landed listing page. Documents are read once, regardless
    of the number of launches. Each row is written for every launch assigned to its department,
    replacing the previous output of that launch's worker. If there is no department list, nothing
    is published and all counters are 0.
    """
    departments = geography.departments(landed.geo_files)
    valid_launches = (
        geography.assignments(launches, departments)
        .where("status = 'ok'")
        .drop("status")
    )
    elections = elections or listing.elections(landed.listing_pages)
    if departments.isEmpty():
        return _manifests(elections, valid_launches, _empty_tables(output.spark))
    with output.publish() as version:
        return write_ingest(landed, valid_launches, elections, version, file_format)


def write_ingest(
    landed: LandedTables,
    launches: DataFrame,
    elections: DataFrame,
    version: Version,
    file_format: str = "parquet",
    replace_all: bool = False,
) -> DataFrame:
    """Write the tables partitioned by election and worker, and return the manifests.

    ``launches`` must list each launch's known departments in ``departamentos``. Each level's tables
    are written while the next level is computed. Manifest counts come from the materialized
    intermediate data, which avoids reading back the many output partitions.
    With ``replace_all``, the version also supersedes the output of all other workers.
    """
    spark = version.output.spark

    def write_concurrently(
        tables: Tables, next_step: Callable[[], DataFrame]
    ) -> DataFrame:
        write = partial(version.write_all, tables, file_format, _PARTITION_COLUMNS)
        return run_concurrently(spark, next_step, write)[0]

    with Workspace(spark, "ingest") as workspace:

        def materialize_geography() -> tuple[DataFrame, DataFrame]:
            feeds = workspace.store(geography.readable_feeds(landed.geo_files))
            return feeds, workspace.store(geography.districts(feeds))

        launches, elections, (feeds, districts) = run_concurrently(
            spark,
            lambda: workspace.store(launches),
            lambda: workspace.store(elections),
            materialize_geography,
        )
        assignments, workers = _department_assignments(launches), launches.select(
            "worker_id"
        )
        if replace_all:
            workers = workers.union(
                version.output.appended(_WORKERS, workers.schema)
            ).distinct()

        def write_listing(geo_tables: Tables) -> DataFrame:
            assigned_actas = _assigned_listing(
                landed, assignments, elections, districts
            )
            listed_actas = workspace.store(
                _join_assignments(assigned_actas, assignments, "descargar_detalle")
            )
            listing_tables = {LISTING: listed_actas.drop("descargar_detalle")}
            return write_concurrently(
                listing_tables,
                lambda: write_details(listed_actas, geo_tables | listing_tables),
            )

        def write_details(
            listed_actas: DataFrame, upstream_tables: Tables
        ) -> DataFrame:
            flattened = detail_tables(
                workspace.store(_attach_assigned_details(listed_actas, landed)),
                *_OWNER_COLUMNS,
            )
            return write_concurrently(
                flattened, lambda: write_manifests(upstream_tables | flattened)
            )

        def write_manifests(tables: Tables) -> DataFrame:
            return version.write(
                MANIFEST, _manifests(elections, launches, tables), file_format
            )

        def write_geography() -> DataFrame:
            geo_tables = _place_tables(feeds, districts, assignments)
            return write_concurrently(geo_tables, lambda: write_listing(geo_tables))

        return run_concurrently(
            spark, write_geography, lambda: version.write(_WORKERS, workers)
        )[0]


def _department_assignments(launches: DataFrame) -> DataFrame:
    """Explode launches into one row per assigned department, keeping the worker columns."""
    department = explode("departamentos").alias("ubigeo_departamento")
    with_folder = launches.withColumn("worker", folder_name(col("worker_id")))
    return broadcast_if_small(
        with_folder.select(*_OWNER_COLUMNS, "descargar_detalle", department), launches
    )


def _rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by the partition columns so tasks don't each write a file to every partition.

    Adaptive query execution splits partitions that are too large for one task.
    """
    return df.hint(
        "rebalance", *(name for name in _PARTITION_COLUMNS if name in df.columns)
    )


def _join_assignments(
    df: DataFrame, assignments: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each row to every launch assigned to its department."""
    joined = df.join(assignments, "ubigeo_departamento").select(
        *df.columns, *_OWNER_COLUMNS, *extra_columns
    )
    return _rebalance_for_write(joined)


def _place_tables(
    geo_files: DataFrame, districts: DataFrame, assignments: DataFrame
) -> Tables:
    tables = geography_tables(geo_files, districts)
    return {name: _join_assignments(df, assignments) for name, df in tables.items()}


def _assigned_listing(
    landed: LandedTables,
    assignments: DataFrame,
    elections: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """Return the deduplicated acta listing for the assigned departments.

    An acta may have duplicates in any other department, so ids are read from those pages too.
    """
    assigned_departments = assignments.select(
        "ubigeo_departamento", lit(True).alias("assigned")
    )
    flagged_districts = districts.join(
        assigned_departments.distinct(), "ubigeo_departamento", "left"
    )
    elections = broadcast_if_small(elections, elections)
    pages = landed.listing_pages.join(elections, "id_eleccion", "semi")
    entries = listing.page_entries(
        listing.latest_pages(pages),
        broadcast_if_small(flagged_districts, districts),
        col("assigned"),
    )
    return listing.deduplicate_entries(entries).where(isnotnull("ubigeo_departamento"))


def _attach_assigned_details(
    listed_actas: DataFrame, landed: LandedTables
) -> DataFrame:
    """Return actas with geography, owner and latest ``data``, for launches with details enabled."""
    requested_actas = listed_actas.where("descargar_detalle").select(
        *ACTA_KEY, *GEO_CONTEXT, struct(*_OWNER_COLUMNS).alias("owner")
    )
    matched_details = details.with_acta_id(landed.acta_details).join(
        broadcast_if_few_rows(requested_actas.select(*ACTA_KEY)), list(ACTA_KEY), "semi"
    )
    actas = details.attach_details(requested_actas, matched_details)
    return _rebalance_for_write(
        actas.select(*ACTA_KEY, *GEO_CONTEXT, "owner.*", "data")
    )


@cache
def _empty_tables(spark: SparkSession) -> Tables:
    """Return an empty DataFrame for each of the eight processed tables."""
    empty_inputs = {name: empty_table(spark, schema) for name, schema in TABLES.items()}
    feeds = empty_inputs["geo_files"]
    districts = geography.districts(feeds)
    listed_actas = listing.page_entries(
        listing.latest_pages(empty_inputs["listing_pages"]), districts
    )
    actas = details.attach_details(listed_actas, empty_inputs["acta_details"])
    launches = geography.assignments(
        empty_inputs["worker_launches"], geography.departments(feeds)
    )
    tables = {
        **geography_tables(feeds, districts),
        LISTING: listed_actas,
        **detail_tables(actas),
    }
    assignments = _department_assignments(launches)
    return {name: _join_assignments(df, assignments) for name, df in tables.items()}


def _manifests(elections: DataFrame, launches: DataFrame, tables: Tables) -> DataFrame:
    geo_counts = row_counts(
        {name: tables[table] for name, table in _GEO_COUNTERS.items()}, "launch_id"
    )
    acta_counts = row_counts(
        {name: tables[table] for name, table in _ACTA_COUNTERS.items()}
        | {"identified": tables[LISTING].where(isnotnull("id_acta"))},
        "id_eleccion",
        "launch_id",
    )
    error_count = when(
        col("descargar_detalle"), col("identified") - col("actas_detalle")
    )
    return (
        cross_join_small(elections, launches)
        .join(geo_counts, "launch_id", "left")
        .join(acta_counts, ["id_eleccion", "launch_id"], "left")
        .fillna(0)
        .select(
            "id_eleccion",
            "launch_id",
            "worker_id",
            "storage_mode",
            "ubigeos_asignados",
            *{"carga_total"}.intersection(launches.columns),
            size("departamentos").cast("bigint").alias("departamentos"),
            *_GEO_COUNTERS,
            *_ACTA_COUNTERS,
            error_count.otherwise(0).alias("errores_detalle"),
            localtimestamp().alias("fecha_ejecucion"),
        )
    )


def single_launch(
    spark: SparkSession,
    department_codes: str | Sequence[str],
    worker_id: str | None = None,
    include_details: bool | str = True,
    storage_mode: str = "local",
) -> DataFrame:
    """Build a one-row launches DataFrame from a worker's arguments; raise ValueError if invalid."""
    codes_csv = (
        department_codes
        if isinstance(department_codes, str)
        else ",".join(department_codes)
    )
    arguments = (1, worker_id, codes_csv, storage_mode, str(include_details))
    launch = spark.createDataFrame([arguments], TABLES["worker_launches"])
    status = geography.validate_launches(launch).first().status
    if status != "ok":
        raise ValueError(f"invalid launch arguments: {status}")
    return launch


def ingest_worker(
    landed: LandedTables,
    department_codes: str | Sequence[str],
    output: Output,
    worker_id: str | None = None,
    include_details: bool | str = True,
    storage_mode: str = "local",
    file_format: str = "parquet",
    elections: DataFrame | None = None,
) -> DataFrame:
    """Ingest the given departments as a single worker and return its manifests.

    Raises ValueError for invalid arguments and LookupError if no department list has landed.
    """
    launch = single_launch(
        output.spark, department_codes, worker_id, include_details, storage_mode
    )
    if geography.departments(landed.geo_files).isEmpty():
        raise LookupError("the list of departments is missing or unreadable")
    return ingest(landed, launch, output, file_format, elections)


def read_ingested(
    output: Output, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a processed table or the manifest, using each worker's latest published version."""
    schema = None if table == MANIFEST else _empty_tables(output.spark)[table].schema
    return output.current(table, _WORKERS, ["worker_id"], file_format, schema).drop(
        "worker"
    )


def election_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest for every valid launch and return the manifests with their ten counters."""
    launches = read_table(spark, data_dir, "worker_launches")
    output = Output.temporary(spark, "ingest")
    return ingest(LandedTables.from_tables(spark, data_dir), launches, output).drop(
        "fecha_ejecucion"
    )

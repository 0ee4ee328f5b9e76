"""Coordinator job: load-balance departments across workers and run each worker's ingest."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.operators import geography, listing
from tallymill.operators.joins import union_all
from tallymill.plans import ingest
from tallymill.plans.landed import LandedTables
from tallymill.sources.outputs import Output

DEFAULT_ELECTION = 10
DEFAULT_WORKERS = 4
PLAN = "plan"

_LAUNCH_SCHEMA = (
    "launch_id BIGINT, worker_id STRING, ubigeos_asignados ARRAY<STRING>, "
    "departamentos ARRAY<STRING>, carga_total BIGINT"
)


def assign_departments(departments: Sequence[Row], workers: int) -> list[dict]:
    """Greedily assign each department to the least-loaded worker; ties go to the first worker."""
    plan = [
        dict(worker_no=n, carga_total=0, departamentos=[])
        for n in range(1, workers + 1)
    ]
    for department in departments:
        least_loaded = min(plan, key=lambda worker: worker["carga_total"])
        least_loaded["carga_total"] += department.peso
        least_loaded["departamentos"].append(
            {"ubigeo": department.ubigeo, "nombre": department.nombre}
        )
    return plan


def orchestrate(
    landed: LandedTables, workers: int, elections: DataFrame, output: Output
) -> DataFrame:
    """Publish the plan, all workers' tables and their manifests, and return the manifests.

    The run replaces all previous output, including that of workers absent from the new plan.
    Raises ValueError if ``workers`` is less than 1 and LookupError if there are no departments.
    """
    if workers < 1:
        raise ValueError("there must be at least one worker")
    # All departments come from one document, so the list is small enough to collect.
    departments = (
        geography.department_weights(landed.geo_files).orderBy("orden").collect()
    )
    if not departments:
        raise LookupError("the list of departments is missing, unreadable or empty")
    plan = assign_departments(departments, workers)
    plan_json = lit(json.dumps(plan, ensure_ascii=False, indent=2))
    with output.publish() as version:
        version.write_text(PLAN, output.spark.range(1, numPartitions=1), plan_json)
        launches = _launches(output.spark, plan)
        return ingest.write_ingest(
            landed, launches, elections, version, replace_all=True
        )


def _launches(spark: SparkSession, plan: list[dict]) -> DataFrame:
    rows = []
    for worker in plan:
        worker_no, codes = worker["worker_no"], [
            department["ubigeo"] for department in worker["departamentos"]
        ]
        non_empty_codes = [code for code in codes if code]
        rows.append(
            (
                worker_no,
                f"worker_{worker_no}",
                codes,
                non_empty_codes,
                worker["carga_total"],
            )
        )
    return (
        spark.createDataFrame(rows, _LAUNCH_SCHEMA)
        .coalesce(1)
        .withColumns({"storage_mode": lit("local"), "descargar_detalle": lit(True)})
    )


def known_elections(landed: LandedTables) -> DataFrame:
    """Return the elections with landed listing pages or details, plus the default election."""
    spark = landed.geo_files.sparkSession
    default_election = spark.range(1, numPartitions=1).select(
        lit(DEFAULT_ELECTION).alias("id_eleccion")
    )
    crawled_elections = (
        table.select("id_eleccion")
        for table in (landed.listing_pages, landed.acta_details)
    )
    return listing.elections(union_all([default_election, *crawled_elections]))


def election_orchestrate(
    spark: SparkSession, data_dir: str, workers: int = DEFAULT_WORKERS
) -> DataFrame:
    """Balance departments across workers, run each worker's ingest and return the manifests."""
    landed = LandedTables.from_tables(spark, data_dir)
    column_types = {
        "id_eleccion": "BIGINT",
        "worker_no": "INT",
        "ubigeos_asignados": "ARRAY<STRING>",
    }
    column_types |= dict.fromkeys(("carga_total", *ingest.COUNTERS), "BIGINT")
    if geography.departments(landed.geo_files).isEmpty():
        return spark.createDataFrame([], ", ".join(map(" ".join, column_types.items())))
    output = Output.temporary(spark, "orchestration")
    manifests = orchestrate(landed, workers, known_elections(landed), output)
    return manifests.withColumn("worker_no", col("launch_id").cast("int")).select(
        *column_types
    )

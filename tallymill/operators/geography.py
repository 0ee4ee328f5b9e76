"""Build the hierarchy of departments, provinces, districts and polling places.

Each level is a folder of ingested feeds, and a feed's parent is identified only by its path.
Codes are deduplicated within each level by smallest parent code, then by position in the feed.
``scope`` lists any additional key columns that distinguish feeds, such as the election.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode_outer,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    try_variant_get,
    when,
)

from tallymill.functions import paths
from tallymill.functions.json_values import with_json_struct
from tallymill.functions.text import (
    comma_list,
    empty_to_null,
    null_to_empty,
    strip,
    yes_no,
)
from tallymill.operators.joins import union_all
from tallymill.operators.ordering import first_per_key
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import broadcast_if_small

DEPARTMENT = ("ubigeo_departamento", "nombre_departamento")
PROVINCE = ("ubigeo_provincia", "nombre_provincia")
DISTRICT = ("ubigeo_distrito", "nombre_distrito")
GEO_CONTEXT = (*DEPARTMENT, *PROVINCE, *DISTRICT)

STORAGE_MODES = ("local", "hdfs")
DEFAULT_WORKER_PREFIX = "worker_chunk_"


def readable_feeds(geo_files: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the ``path`` and ``entries`` of every feed that is valid JSON with a data array.

    The result can be passed anywhere ``geo_files`` is expected, so jobs that traverse the
    hierarchy repeatedly can avoid reparsing the files.
    """
    if "entries" in geo_files.columns:
        return geo_files
    parsed = with_json_struct(geo_files, "feed", col("body"), "data ARRAY<VARIANT>")
    feeds = parsed.select(*scope, "path", col("feed.data").alias("entries"))
    return feeds.where(isnotnull("entries"))


def _entries(feeds: DataFrame, scope: Sequence[str]) -> DataFrame:
    entries = posexplode("entries").alias("posicion", "entry")
    return readable_feeds(feeds, scope).select(*scope, "path", entries)


def _entry_field(name: str) -> Column:
    return try_variant_get("entry", f"$.{name}", "string")


def _place(level: tuple[str, str]) -> list[Column]:
    code, name = level
    return [
        null_to_empty(strip(_entry_field("ubigeo"))).alias(code),
        _entry_field("nombre").alias(name),
    ]


def _join_children(
    parents: DataFrame,
    parent_key: Sequence[str],
    geo_files: DataFrame,
    folder: paths.DocumentFolder,
    *columns: Column,
) -> DataFrame:
    path, (*scope, parent_code) = col("path"), parent_key
    entries = _entries(geo_files.where(folder.holds(path)), scope)
    children = entries.select(
        *scope, folder.code(path).alias(parent_code), "posicion", *columns
    )
    return parents.join(children, list(parent_key))


def departments(geo_files: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per department, with its ``posicion`` in the national list."""
    entries = _entries(geo_files.where(col("path") == paths.DEPARTMENTS_PATH), scope)
    department_rows = entries.select(*scope, *_place(DEPARTMENT), "posicion")
    return first_per_key(department_rows, [*scope, "ubigeo_departamento"], "posicion")


def provinces(geo_files: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per province of a known department."""
    parents = departments(geo_files, scope).drop("posicion")
    key = [*scope, "ubigeo_departamento"]
    joined = _join_children(parents, key, geo_files, paths.PROVINCES, *_place(PROVINCE))
    deduped = first_per_key(
        joined, [*scope, "ubigeo_provincia"], "ubigeo_departamento", "posicion"
    )
    return deduped.select(*scope, *DEPARTMENT, *PROVINCE)


def districts(geo_files: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per district of a known province, with its full geographic context."""
    parents = provinces(geo_files, scope)
    key = [*scope, "ubigeo_provincia"]
    joined = _join_children(parents, key, geo_files, paths.DISTRICTS, *_place(DISTRICT))
    deduped = first_per_key(
        joined, [*scope, "ubigeo_distrito"], "ubigeo_provincia", "posicion"
    )
    return deduped.select(*scope, *GEO_CONTEXT)


def district_lookup(geo_files: DataFrame) -> DataFrame:
    """Return the district lookup table, broadcast if small enough to avoid a shuffle on joins."""
    return broadcast_if_small(districts(geo_files), geo_files)


def materialize_districts(geo_files: DataFrame) -> DataFrame:
    """Materialize the districts for jobs that use them more than once."""
    return materialize(districts(geo_files), "districts")


def with_code_forms(known_districts: DataFrame) -> DataFrame:
    """Add each district code's length and the normalised form used for acta lookups."""
    code = col("ubigeo_distrito")
    return known_districts.withColumns(
        {
            "longitud_ubigeo_distrito": length(code),
            "id_ubigeo_actas": paths.lookup_code(code),
        }
    )


def polling_places(geo_files: DataFrame, known_districts: DataFrame) -> DataFrame:
    """Return one row per district and polling place code, treating null as a regular code."""
    joined = _join_children(
        known_districts,
        ["ubigeo_distrito"],
        geo_files,
        paths.POLLING_PLACES,
        _entry_field("codigoLocalVotacion").alias("codigo_local_votacion"),
        _entry_field("nombreLocalVotacion").alias("nombre_local_votacion"),
    )
    deduped = first_per_key(
        joined, ["ubigeo_distrito", "codigo_local_votacion"], "posicion"
    )
    return deduped.select(
        *GEO_CONTEXT, "codigo_local_votacion", "nombre_local_votacion"
    )


def department_weights(geo_files: DataFrame) -> DataFrame:
    """Count provinces and districts per department, ranking by district count descending."""
    levels = [
        departments(geo_files),
        provinces(geo_files),
        districts(geo_files).drop("ubigeo_provincia"),
    ]
    counts = (
        union_all(levels)
        .groupBy(*DEPARTMENT)
        .agg(
            count("ubigeo_provincia").alias("provincias"),
            count("ubigeo_distrito").alias("peso"),
            F.min("posicion").alias("posicion"),
        )
    )
    # An unpartitioned window is safe because all departments come from a single document.
    rank_window = Window.orderBy(desc("peso"), "posicion")
    return counts.select(
        col("ubigeo_departamento").alias("ubigeo"),
        col("nombre_departamento").alias("nombre"),
        "provincias",
        "peso",
        row_number().over(rank_window).alias("orden"),
    )


def validate_launches(launches: DataFrame) -> DataFrame:
    """Apply defaults to each launch's arguments and add a validation ``status``."""
    codes = col("ubigeos_asignados")
    flag = col("descargar_detalle")
    arguments = launches.withColumn(
        "ubigeos_asignados", comma_list(col("ubigeos"))
    ).select(
        "launch_id",
        coalesce(
            empty_to_null(col("worker_id")),
            concat(lit(DEFAULT_WORKER_PREFIX), get(codes, 0)),
        ).alias("worker_id"),
        codes,
        coalesce("storage_mode", lit("local")).alias("storage_mode"),
        when(flag.isNull(), True).otherwise(yes_no(flag)).alias("descargar_detalle"),
    )
    return arguments.withColumn(
        "status",
        when(~col("storage_mode").isin(*STORAGE_MODES), "bad_storage")
        .when(flag.isNull(), "bad_flag")
        .when(size(codes) == 0, "no_codes")
        .otherwise("ok"),
    )


def assignments(launches: DataFrame, known_departments: DataFrame) -> DataFrame:
    """Validate launches and collect their known department codes into ``departamentos``."""
    validated = validate_launches(launches)
    return (
        validated.withColumn("code", explode_outer("ubigeos_asignados"))
        .join(known_departments, col("code") == col("ubigeo_departamento"), "left")
        .groupBy(*validated.columns)
        .agg(sort_array(collect_set("ubigeo_departamento")).alias("departamentos"))
    )

"""Parse and deduplicate the paginated acta listings that workers land for each district."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    struct,
    try_variant_get,
    when,
)

from tallymill.functions import paths
from tallymill.functions.json_values import typed_value, with_json_struct
from tallymill.operators.geography import GEO_CONTEXT
from tallymill.operators.ordering import first_per_key
from tallymill.sources.schemas import LISTING_ENTRY, to_json_field_name
from tallymill.sources.sizing import repartition_if_small

DISTRICT_KEY = ("id_eleccion", "ubigeo_distrito")
PAGE_KEY = (*DISTRICT_KEY, "pagina")
ACTA_KEY = ("id_eleccion", "id_acta")

# Listing columns that map directly to an entry's JSON field of the same name in camel case.
ENTRY_COLUMNS = (
    "id_mesa",
    "codigo_mesa",
    "numero_copia",
    "id_ubigeo_eleccion",
    "id_ambito_geografico",
    "id_ubigeo",
    "centro_poblado",
    "nombre_local_votacion",
    "codigo_local_votacion",
    "total_electores_habiles",
    "total_votos_emitidos",
    "total_votos_validos",
    "total_asistentes",
    "porcentaje_participacion_ciudadana",
    "estado_acta",
    "estado_computo",
    "codigo_estado_acta",
    "descripcion_estado_acta",
)

_LISTING_ORDER = ("pagina", "ubigeo_distrito", "posicion")


def latest_copies(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently modified copy of each file, breaking ties by highest worker id."""
    return first_per_key(files, keys, desc("modified_at"), desc("worker_id"))


def elections(listing_pages: DataFrame) -> DataFrame:
    """Return the distinct ids of the crawled elections."""
    return listing_pages.select("id_eleccion").distinct()


def page_files(listing_pages: DataFrame) -> DataFrame:
    """Filter to page files and extract ``ubigeo_distrito`` and ``pagina`` from their paths."""
    return listing_pages.where(col("path").rlike(paths.PAGE_PATTERN)).withColumns(
        {
            "ubigeo_distrito": regexp_extract("path", paths.PAGE_PATTERN, 1),
            "pagina": regexp_extract("path", paths.PAGE_PATTERN, 2).try_cast("int"),
        }
    )


def parse_pages(listing_pages: DataFrame) -> DataFrame:
    """Parse each page copy into ``total_paginas`` and ``content``, which is null if unusable."""
    schema = "data STRUCT<totalPaginas VARIANT, content ARRAY<VARIANT>>"
    files = repartition_if_small(
        page_files(listing_pages), "id_eleccion", "path", "worker_id"
    )
    return with_json_struct(files, "page", col("body"), schema).select(
        *PAGE_KEY,
        "worker_id",
        "modified_at",
        typed_value(col("page.data.totalPaginas"), "int").alias("total_paginas"),
        "page.data.content",
    )


def latest_pages(listing_pages: DataFrame) -> DataFrame:
    """Return the latest usable copy of each page."""
    return latest_copies(
        parse_pages(listing_pages).where(isnotnull("content")), PAGE_KEY
    )


def entry_field(entry: Column, field_name: str) -> Column:
    """Extract a field from a listing entry and cast it to its schema type."""
    sql_type = LISTING_ENTRY[field_name].dataType.simpleString()
    if sql_type == "string":
        return try_variant_get(entry, f"$.{field_name}", sql_type)
    return typed_value(try_variant_get(entry, f"$.{field_name}", "variant"), sql_type)


def page_entries(
    pages: DataFrame, known_districts: DataFrame, populate_when: Column | None = None
) -> DataFrame:
    """Explode the known districts' pages into one row per entry, including duplicate actas.

    ``known_districts`` may be scoped by election. Entries that don't satisfy ``populate_when`` keep
    only their listing position and id, which is enough for deduplication.
    """
    entry = col("entry")
    populate = lit(True) if populate_when is None else populate_when
    attributes = {name: col(name) for name in GEO_CONTEXT}
    attributes |= {
        name: entry_field(entry, to_json_field_name(name)) for name in ENTRY_COLUMNS
    }
    del attributes["ubigeo_distrito"]
    return (
        pages.join(
            known_districts,
            [key for key in DISTRICT_KEY if key in known_districts.columns],
        )
        .select("*", posexplode("content").alias("posicion", "entry"))
        .withColumns(
            {name: when(populate, value) for name, value in attributes.items()}
        )
        .withColumn("id_acta", entry_field(entry, "id"))
        .select(
            "id_eleccion", *GEO_CONTEXT, "pagina", "posicion", "id_acta", *ENTRY_COLUMNS
        )
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the last entry for each acta in listing order, plus all entries with a null id."""
    # Key null-id entries by listing position to keep them distinct and avoid null-key skew.
    fallback_key = when(isnull("id_acta"), struct(*_LISTING_ORDER))
    return first_per_key(entries, [*ACTA_KEY, fallback_key], *map(desc, _LISTING_ORDER))


def deduplicate_entries_with_id(entries: DataFrame) -> DataFrame:
    """Keep the last entry for each non-null acta id, partitioned for the join with the details."""
    entries_with_id = entries.where(isnotnull("id_acta"))
    return first_per_key(entries_with_id, ACTA_KEY, *map(desc, _LISTING_ORDER))

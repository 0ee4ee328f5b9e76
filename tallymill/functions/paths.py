"""The layout of a worker's landing folder and its mapping to API routes."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    lpad,
    regexp_extract,
    url_encode,
    when,
)

from tallymill.functions.text import as_integer, empty_to_null


@dataclass(frozen=True)
class DocumentFolder:
    """A folder containing one JSON document per code."""

    folder: str

    def path(self, code: Column) -> Column:
        """Build the document path for a code."""
        return concat(lit(self.folder), code.cast("string"), lit(".json"))

    def holds(self, path: Column) -> Column:
        """Return true if the path is a JSON document under this folder."""
        return path.startswith(self.folder) & path.endswith(".json")

    def code(self, path: Column) -> Column:
        """Extract the code from a document path under this folder."""
        return regexp_extract(path, rf"(?s)\A{re.escape(self.folder)}(.*)\.json\z", 1)


# Landing paths by document type.
CALENDAR_PATH = "raw/fecha/listarFecha.json"
DEPARTMENTS_PATH = "raw/ubigeos/departamentos/departamentos.json"
PROVINCES = DocumentFolder("raw/ubigeos/provincias/")
DISTRICTS = DocumentFolder("raw/ubigeos/distritos/")
POLLING_PLACES = DocumentFolder("raw/locales/")
LISTINGS = DocumentFolder("raw/actas/listado/")
CHECKPOINTS = DocumentFolder("raw/actas/checkpoints/")
DETAILS = DocumentFolder("raw/actas/detalle/")
VOTE_FILE_NAME = "actas_detalle_votos.jsonl"

# Matches a listing page path, capturing the district and page number.
PAGE_PATTERN = rf"\A{LISTINGS.folder}([^/]*)_pagina_(0|[1-9][0-9]{{0,8}})\.json\z"

# Fixed API request parameters: the national scope and the number of entries per listing page.
GEOGRAPHIC_SCOPE = 1
PAGE_SIZE = 100


def page_path(district: Column, page: Column) -> Column:
    """Build the path for one page of a district's acta listing."""
    return LISTINGS.path(concat(district, lit("_pagina_"), page.cast("string")))


def lookup_code(district: Column) -> Column:
    """Normalise a district code for acta lookups: 030104 becomes 30104."""
    return coalesce(as_integer(district).cast("string"), district)


def landing_path(url: Column) -> Column:
    """Map a request URL to the landing path for its response, or null if it has none."""

    def extract_query_param(name: str) -> Column:
        pattern = rf"\A[^?#]*\?(?:[^#]*?&)??{name}=([0-9]+)(?:[&#]|\z)"
        return empty_to_null(regexp_extract(url, pattern, 1))

    route = regexp_extract(url, r"\A[^?#]*/backend(/[^?#]*)", 1)
    acta_id = empty_to_null(regexp_extract(route, r"\A/actas/([0-9]+)\z", 1))
    ubigeo = extract_query_param("idUbigeo")
    district = when(length(ubigeo) < 6, lpad(ubigeo, 6, "0")).otherwise(ubigeo)
    return (
        when(route == "/actas", page_path(district, extract_query_param("pagina")))
        .when(route == "/ubigeos/locales", POLLING_PLACES.path(ubigeo))
        .when(
            route == "/ubigeos/distritos",
            DISTRICTS.path(extract_query_param("idUbigeoProvincia")),
        )
        .when(
            route == "/ubigeos/provincias",
            PROVINCES.path(extract_query_param("idUbigeoDepartamento")),
        )
        .when(route == "/ubigeos/departamentos", DEPARTMENTS_PATH)
        .when(route == "/fecha/listarFecha", CALENDAR_PATH)
        .otherwise(DETAILS.path(acta_id))
    )


def request_route(path: Column, election_id: Column) -> Column:
    """Map a landing path to the API route and query string that fetch its document."""

    def build_ubigeo_route(level: str, *parent_params: Column) -> Column:
        base_route = lit(
            f"/ubigeos/{level}?idAmbitoGeografico={GEOGRAPHIC_SCOPE}&idEleccion="
        )
        return concat(base_route, election_id.cast("string"), *parent_params)

    def append_code(prefix: str, folder: DocumentFolder) -> Column:
        return concat(lit(prefix), url_encode(folder.code(path)))

    page_route = format_string(
        f"/actas?pagina=%s&tamanio={PAGE_SIZE}&idAmbitoGeografico={GEOGRAPHIC_SCOPE}&idUbigeo=%s",
        regexp_extract(path, PAGE_PATTERN, 2),
        url_encode(lookup_code(regexp_extract(path, PAGE_PATTERN, 1))),
    )
    return (
        when(DETAILS.holds(path), append_code("/actas/", DETAILS))
        .when(path.rlike(PAGE_PATTERN), page_route)
        .when(
            POLLING_PLACES.holds(path),
            append_code("/ubigeos/locales?idUbigeo=", POLLING_PLACES),
        )
        .when(
            DISTRICTS.holds(path),
            build_ubigeo_route(
                "distritos", append_code("&idUbigeoProvincia=", DISTRICTS)
            ),
        )
        .when(
            PROVINCES.holds(path),
            build_ubigeo_route(
                "provincias", append_code("&idUbigeoDepartamento=", PROVINCES)
            ),
        )
        .when(path == DEPARTMENTS_PATH, build_ubigeo_route("departamentos"))
        .when(path == CALENDAR_PATH, "/fecha/listarFecha")
    )

"""Decode an acta's nested detail document and flatten it into four tables.

Any input columns named in ``extra_cols`` are appended to each flattened table.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from tallymill.functions import paths
from tallymill.functions.json_values import integer_value, string_value, typed_value
from tallymill.functions.text import empty_to_null, null_to_zero
from tallymill.functions.votes import party_label, parse_vote_count
from tallymill.operators.geography import GEO_CONTEXT
from tallymill.operators.listing import ACTA_KEY, latest_copies
from tallymill.sources.schemas import DETAIL, TEXT, to_json_field_name, struct

FILE_KEY = ("id_eleccion", "path")

# Acta state codes and scanned sheet type codes.
COUNTED, OBSERVED, PENDING = "C", "O", "P"
COUNT_SHEET, OPENING_SHEET = "1", "2"


def decode_detail(data: Column) -> Column:
    """Cast a variant to the full detail struct. A type mismatch nulls only the affected field."""
    # Bind the cast to a lambda variable so it isn't re-evaluated for every field.
    raw_detail = array(data.try_cast(_variant_read_type(DETAIL)))
    return transform(raw_detail, lambda detail: _cast_to_declared_type(detail, DETAIL))[
        0
    ]


def _variant_read_type(dtype: DataType, name: str = "") -> DataType:
    """Return ``dtype`` with VARIANT wherever a cast would conflate strings and numbers."""
    if isinstance(dtype, StructType):
        return struct(
            **{
                field.name: _variant_read_type(field.dataType, field.name)
                for field in dtype
            }
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_variant_read_type(dtype.elementType))
    return dtype if dtype == TEXT and name != "nvotos" else VariantType()


def _cast_to_declared_type(value: Column, dtype: DataType, name: str = "") -> Column:
    if _variant_read_type(dtype, name) == dtype:
        return value
    if isinstance(dtype, StructType):
        return F.struct(
            *(
                _cast_to_declared_type(value[f.name], f.dataType, f.name).alias(f.name)
                for f in dtype
            )
        )
    if isinstance(dtype, ArrayType):
        return transform(
            value, lambda item: _cast_to_declared_type(item, dtype.elementType)
        )
    if dtype == TEXT:
        # Votes are stored as strings, but the number 7.5 must count as 7 and "7.5" as no votes.
        number = integer_value(value).cast("string")
        return coalesce(string_value(value), number, value.cast("string"))
    return typed_value(value, dtype.simpleString())


def has_data() -> Column:
    """Return true for rows with non-null ``data``.

    The first term doesn't affect the result. It enables nested schema pruning: without a field
    reference, the Parquet scan would read the whole struct just for the null check.
    """
    return col("data.id").eqNullSafe(0) | isnotnull("data")


def with_data(acta_details: DataFrame) -> DataFrame:
    """Filter to ingested detail files with non-null ``data``."""
    return acta_details.where(isnotnull("data"))


def latest_details(acta_details: DataFrame) -> DataFrame:
    """Return the latest non-null version of each detail file, including unlisted files."""
    return latest_copies(with_data(acta_details), FILE_KEY)


def with_acta_id(acta_details: DataFrame) -> DataFrame:
    """Parse ``id_acta`` from each path, keeping only files at an acta's canonical detail path."""
    path = col("path")
    with_id = acta_details.withColumn(
        "id_acta", paths.DETAILS.code(path).try_cast("bigint")
    )
    return with_id.where(paths.DETAILS.path(col("id_acta")) == path)


def attach_details(
    listing: DataFrame, acta_details: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join listed actas to their latest ``data``, with its ``worker_id`` and ``modified_at``."""
    latest = latest_copies(with_acta_id(with_data(acta_details)), ACTA_KEY)
    # Use a sort-merge join, since both sides are already sorted by the join key. Details also
    # compress so well that their size on disk could mislead Spark into broadcasting them.
    details = latest.select(*ACTA_KEY, "worker_id", "modified_at", "data").hint("merge")
    return listing.join(details, list(ACTA_KEY), how)


def _fields(parent: str, *columns: str) -> list[Column]:
    return [col(f"{parent}.{to_json_field_name(name)}").alias(name) for name in columns]


def summary_rows(actas: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per acta with its scalar fields, array sizes and geographic context."""
    return actas.select(
        *ACTA_KEY,
        *_fields("data", "codigo_mesa", "descripcion_mesa"),
        col("data.ubigeoNivel01").alias("departamento"),
        col("data.ubigeoNivel02").alias("provincia"),
        col("data.ubigeoNivel03").alias("distrito"),
        *_fields(
            "data",
            "centro_poblado",
            "nombre_local_votacion",
            "total_electores_habiles",
            "total_votos_emitidos",
            "total_votos_validos",
            "total_asistentes",
            "porcentaje_participacion_ciudadana",
            "estado_acta",
            "estado_computo",
            "codigo_estado_acta",
            "descripcion_estado_acta",
            "estado_acta_resolucion",
            "estado_descripcion_acta_resolucion",
            "descripcion_sub_estado_acta",
        ),
        null_to_zero(array_size("data.detalle.nposicion")).alias(
            "cantidad_detalle_votos"
        ),
        null_to_zero(array_size("data.lineaTiempo.codigoEstadoActa")).alias(
            "cantidad_linea_tiempo"
        ),
        null_to_zero(array_size("data.archivos.tipo")).alias("cantidad_archivos"),
        *_fields(
            "data", "codigo_solucion_tecnologica", "descripcion_solucion_tecnologica"
        ),
        *GEO_CONTEXT,
        *extra_cols,
    )


def _explode_detail_array(
    actas: DataFrame, array_field: str, columns: Iterable[Column], *extra_cols: str
) -> DataFrame:
    items = actas.select(
        *ACTA_KEY,
        *GEO_CONTEXT,
        *extra_cols,
        *_fields("data", "codigo_mesa"),
        posexplode(f"data.{array_field}").alias("indice", "item"),
    )
    return items.select(
        *ACTA_KEY, "indice", "codigo_mesa", *columns, *GEO_CONTEXT, *extra_cols
    )


def vote_rows(actas: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per vote line, with the personal data of its first candidate."""
    candidate = get("item.candidato", 0)
    columns = [
        *_fields(
            "item",
            "descripcion",
            "estado",
            "grafico",
            "cargo",
            "sexo",
            "total_candidatos",
            "nvotos",
            "nagrupacion_politica",
            "nporcentaje_votos_validos",
            "nporcentaje_votos_emitidos",
            "ccodigo",
            "nposicion",
        ),
        candidate["apellidoPaterno"].alias("candidato_apellido_paterno"),
        candidate["apellidoMaterno"].alias("candidato_apellido_materno"),
        candidate["nombres"].alias("candidato_nombres"),
        candidate["cdocumentoIdentidad"].alias("candidato_documento"),
    ]
    return _explode_detail_array(actas, "detalle", columns, *extra_cols)


def timeline_rows(actas: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per step in an acta's processing timeline."""
    columns = _fields(
        "item",
        "codigo_estado_acta",
        "descripcion_estado_acta",
        "descripcion_estado_acta_resolucion",
        "fecha_registro",
    )
    return _explode_detail_array(actas, "lineaTiempo", columns, *extra_cols)


def attachment_rows(actas: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per scanned file attached to an acta."""
    columns = [
        col("item.id").alias("id_archivo"),
        *_fields("item", "tipo", "nombre", "descripcion"),
        col("item.daudFechaCreacion").alias("fecha_creacion"),
    ]
    return _explode_detail_array(actas, "archivos", columns, *extra_cols)


def pruned_vote_lines() -> Column:
    """Return the vote lines of ``data`` with only the fields needed to count votes.

    Selecting the three fields explicitly lets the Parquet scan prune the others, so counts never
    read or shuffle candidates' personal data.
    """
    return arrays_zip(
        col("data.detalle.nagrupacionPolitica").alias("codigo"),
        col("data.detalle.descripcion").alias("descripcion"),
        col("data.detalle.nvotos").alias("nvotos"),
    )


def explode_vote_lines(
    actas: DataFrame, *extra_cols: Column | str, lines: Column | None = None
) -> DataFrame:
    """Return one row per vote line with ``partido`` and ``votos``, including blank and void votes.

    Pass ``lines`` to explode a precomputed ``pruned_vote_lines`` column instead of using ``data``.
    """
    exploded = actas.select(
        *extra_cols, inline(pruned_vote_lines() if lines is None else lines)
    )
    return exploded.withColumns(
        {
            "partido": party_label(col("codigo"), col("descripcion")),
            "votos": parse_vote_count(col("nvotos")),
        }
    ).drop("descripcion", "nvotos")


def explode_party_lines(
    actas: DataFrame, *extra_cols: Column | str, lines: Column | None = None
) -> DataFrame:
    """Like ``explode_vote_lines``, but keep only lines with a party code."""
    return explode_vote_lines(actas, *extra_cols, lines=lines).where(
        col("codigo") != ""
    )


def vote_sum(parties_only: bool = False) -> Column:
    """Sum the votes in ``data``, optionally for party lines only. Return 0 if there are none."""

    def add_votes(total: Column, line: Column) -> Column:
        is_included = (
            empty_to_null(line["codigo"]).isNotNull() if parties_only else lit(True)
        )
        return total + when(is_included, parse_vote_count(line["nvotos"])).otherwise(0)

    return null_to_zero(
        aggregate(pruned_vote_lines(), lit(0).cast("bigint"), add_votes)
    )


def has_scan(sheet_type: str) -> Column:
    """Return whether ``data`` has a scanned sheet of the given type. Never null."""
    return array_contains("data.archivos.tipo", sheet_type).eqNullSafe(True)

"""Schemas for the source API's JSON documents and the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of the schema with the given fields appended."""
    return StructType([*schema, *struct(**fields)])


def to_json_field_name(column: str) -> str:
    """Convert a snake_case column name to the API's camelCase, e.g. id_mesa to idMesa."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


# Response schemas of the results service, using the API's original field names.
LISTING_ENTRY = struct(
    id=BIGINT,
    idMesa=BIGINT,
    codigoMesa=TEXT,
    numeroCopia=TEXT,
    idUbigeoEleccion=BIGINT,
    idAmbitoGeografico=INT,
    idUbigeo=BIGINT,
    centroPoblado=TEXT,
    nombreLocalVotacion=TEXT,
    codigoLocalVotacion=TEXT,
    totalElectoresHabiles=BIGINT,
    totalVotosEmitidos=BIGINT,
    totalVotosValidos=BIGINT,
    totalAsistentes=BIGINT,
    porcentajeParticipacionCiudadana=DOUBLE,
    estadoActa=TEXT,
    estadoComputo=TEXT,
    codigoEstadoActa=TEXT,
    descripcionEstadoActa=TEXT,
)
CANDIDATE = struct(
    apellidoPaterno=TEXT, apellidoMaterno=TEXT, nombres=TEXT, cdocumentoIdentidad=TEXT
)
VOTE_LINE = struct(
    descripcion=TEXT,
    estado=TEXT,
    grafico=TEXT,
    cargo=TEXT,
    sexo=TEXT,
    totalCandidatos=INT,
    nvotos=TEXT,
    nagrupacionPolitica=TEXT,
    nporcentajeVotosValidos=DOUBLE,
    nporcentajeVotosEmitidos=DOUBLE,
    ccodigo=TEXT,
    nposicion=INT,
    candidato=ArrayType(CANDIDATE),
)
TIMELINE_STEP = struct(
    codigoEstadoActa=TEXT,
    descripcionEstadoActa=TEXT,
    descripcionEstadoActaResolucion=TEXT,
    fechaRegistro=TEXT,
)
SCAN = struct(id=TEXT, tipo=TEXT, nombre=TEXT, descripcion=TEXT, daudFechaCreacion=TEXT)
DETAIL = struct(
    id=BIGINT,
    codigoMesa=TEXT,
    descripcionMesa=TEXT,
    idEleccion=INT,
    ubigeoNivel01=TEXT,
    ubigeoNivel02=TEXT,
    ubigeoNivel03=TEXT,
    centroPoblado=TEXT,
    nombreLocalVotacion=TEXT,
    totalElectoresHabiles=BIGINT,
    totalVotosEmitidos=BIGINT,
    totalVotosValidos=BIGINT,
    totalAsistentes=BIGINT,
    porcentajeParticipacionCiudadana=DOUBLE,
    estadoActa=TEXT,
    estadoComputo=TEXT,
    codigoEstadoActa=TEXT,
    descripcionEstadoActa=TEXT,
    estadoActaResolucion=TEXT,
    estadoDescripcionActaResolucion=TEXT,
    descripcionSubEstadoActa=TEXT,
    codigoSolucionTecnologica=TEXT,
    descripcionSolucionTecnologica=TEXT,
    detalle=ArrayType(VOTE_LINE),
    lineaTiempo=ArrayType(TIMELINE_STEP),
    archivos=ArrayType(SCAN),
)

LANDED_FILE = struct(path=TEXT, id_eleccion=BIGINT, worker_id=TEXT, modified_at=TIME)
LANDED_DOCUMENT = extend_schema(LANDED_FILE, body=TEXT)
LANDING = struct(
    id_eleccion=BIGINT,
    path=TEXT,
    response_id=BIGINT,
    worker_id=TEXT,
    fetched_at=TIME,
    document=TEXT,
)
LOG_RECORD = struct(
    topic=TEXT,
    partition_no=BIGINT,
    offset_no=BIGINT,
    appended_at=TIME,
    msg_key=TEXT,
    msg_value=TEXT,
)

TABLES = {
    "geo_files": struct(path=TEXT, modified_at=TIME, body=TEXT),
    "worker_launches": struct(
        launch_id=BIGINT,
        worker_id=TEXT,
        ubigeos=TEXT,
        storage_mode=TEXT,
        descargar_detalle=TEXT,
    ),
    "listing_pages": LANDED_DOCUMENT,
    "page_checkpoints": LANDED_DOCUMENT,
    "acta_details": extend_schema(
        LANDED_FILE, success=BOOLEAN, message=TEXT, data=DETAIL
    ),
    "api_responses": struct(
        response_id=BIGINT,
        id_eleccion=BIGINT,
        worker_id=TEXT,
        url=TEXT,
        fetched_at=TIME,
        status=INT,
        content_type=TEXT,
        headers=TEXT,
        body=TEXT,
    ),
    "service_responses": struct(
        response_id=BIGINT,
        id_eleccion=BIGINT,
        url=TEXT,
        fetched_at=TIME,
        status=INT,
        content_type=TEXT,
        headers=TEXT,
        body=TEXT,
    ),
    "vote_lines": struct(path=TEXT, line_no=BIGINT, worker_id=TEXT, line=TEXT),
    "vote_pair_lines": struct(path=TEXT, line=TEXT),
    "shop_event_log": LOG_RECORD,
    "tally_log": LOG_RECORD,
    "tally_feed_lines": struct(line_id=BIGINT, topic=TEXT, line=TEXT),
    "group_commits": struct(
        group_id=TEXT,
        topic=TEXT,
        partition_no=BIGINT,
        committed_offset=BIGINT,
        committed_at=TIME,
    ),
}

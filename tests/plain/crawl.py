"""Plain-Python reference implementations for geography, listings, details and crawl state."""

import re
from collections import Counter
from datetime import datetime
from functools import cache

from tests.plain.values import (
    INVALID,
    JsonMatcher,
    as_integer,
    as_text,
    to_camel_case,
    group_by,
    get_field,
    newest,
    parse_json,
    select_fields,
    table,
    whole,
)

ROOT_FEED_PATH = "raw/ubigeos/departamentos/departamentos.json"
LEVELS = ("departamento", "provincia", "distrito")
GEO_COLUMNS = [f"{kind}_{level}" for level in LEVELS for kind in ("ubigeo", "nombre")]
ACTA_COLUMNS = ["id_eleccion", "id_acta", *GEO_COLUMNS]
TOTAL_COLUMNS = "total_electores_habiles total_votos_emitidos total_votos_validos total_asistentes".split()
STATE_COLUMNS = (
    "estado_acta estado_computo codigo_estado_acta descripcion_estado_acta".split()
)


def detail_path(id_acta):
    return f"raw/actas/detalle/{id_acta}.json"


def normalize_code(code):
    return code if as_integer(code) is None else str(as_integer(code))


@cache
def feeds(folder):
    data = {
        row["path"]: get_field(parse_json(row["body"]), "data")
        for row in table(folder, "geo_files")
    }
    return {
        path: entries for path, entries in data.items() if isinstance(entries, list)
    }


def _read_geo_level(folder, level, parents_by_path):
    rows_by_code = {}
    for path, parent in parents_by_path.items():
        for entry in feeds(folder).get(path, []):
            code = (as_text(get_field(entry, "ubigeo")) or "").strip()
            fields = {
                f"ubigeo_{level}": code,
                f"nombre_{level}": as_text(get_field(entry, "nombre")),
            }
            rows_by_code.setdefault(code, parent | fields)
    return list(rows_by_code.values())


def _index_by_feed_path(places, code_column, feed_dir):
    return {
        f"raw/{feed_dir}/{p[code_column]}.json": p
        for p in sorted(places, key=lambda p: p[code_column])
    }


def departments(folder):
    return _read_geo_level(folder, "departamento", {ROOT_FEED_PATH: {}})


def geo_provinces(folder):
    parents = _index_by_feed_path(
        departments(folder), "ubigeo_departamento", "ubigeos/provincias"
    )
    return _read_geo_level(folder, "provincia", parents)


@cache
def geo_districts(folder):
    parents = _index_by_feed_path(
        geo_provinces(folder), "ubigeo_provincia", "ubigeos/distritos"
    )
    rows = _read_geo_level(folder, "distrito", parents)
    for row in rows:
        row["longitud_ubigeo_distrito"] = len(row["ubigeo_distrito"])
        row["id_ubigeo_actas"] = normalize_code(row["ubigeo_distrito"])
    return rows


@cache
def geo_polling_places(folder):
    rows_by_key = {}
    for path, district in _index_by_feed_path(
        geo_districts(folder), "ubigeo_distrito", "locales"
    ).items():
        for entry in feeds(folder).get(path, []):
            fields = _extract_text_fields(
                entry, "codigo_local_votacion", "nombre_local_votacion"
            )
            rows_by_key.setdefault(
                (path, fields["codigo_local_votacion"]),
                select_fields(district, *GEO_COLUMNS) | fields,
            )
    return list(rows_by_key.values())


def _extract_text_fields(entry, *names):
    return {name: as_text(get_field(entry, to_camel_case(name))) for name in names}


def _fields(value, *names):
    return {name: get_field(value, to_camel_case(name)) for name in names}


def district_weights(folder):
    province_counts = Counter(
        row["ubigeo_departamento"] for row in geo_provinces(folder)
    )
    weights = Counter(row["ubigeo_departamento"] for row in geo_districts(folder))
    ranked = sorted(
        departments(folder), key=lambda row: -weights[row["ubigeo_departamento"]]
    )
    for rank, (code, name) in enumerate((row.values() for row in ranked), 1):
        metrics = dict(provincias=province_counts[code], peso=weights[code])
        yield dict(ubigeo=code, nombre=name, orden=rank) | metrics


def worker_assignments(folder):
    known_codes = {row["ubigeo_departamento"] for row in departments(folder)}
    flag_values = dict.fromkeys("true 1 yes y si sí".split(), True)
    flag_values |= dict.fromkeys("false 0 no n".split(), False)
    for launch in table(folder, "worker_launches"):
        codes = [
            code.strip()
            for code in (launch["ubigeos"] or "").split(",")
            if code.strip()
        ]
        mode = "local" if launch["storage_mode"] is None else launch["storage_mode"]
        raw_flag = launch["descargar_detalle"]
        flag = True if raw_flag is None else flag_values.get(raw_flag.lower().strip())
        errors = {
            "bad_storage": mode not in ("local", "hdfs"),
            "bad_flag": flag is None,
            "no_codes": not codes,
        }
        yield dict(
            launch_id=launch["launch_id"],
            worker_id=launch["worker_id"]
            or (f"worker_chunk_{codes[0]}" if codes else None),
            ubigeos_asignados=codes,
            storage_mode=mode,
            descargar_detalle=flag,
            status=next((name for name, failed in errors.items() if failed), "ok"),
            departamentos=sorted(known_codes.intersection(codes)),
        )


def elections(folder):
    return {row["id_eleccion"] for row in table(folder, "listing_pages")}


@cache
def page_files(folder):
    pattern = re.compile(r"raw/actas/listado/([^/]*)_pagina_(0|[1-9][0-9]{0,8})\.json")
    return [
        row
        | dict(
            district=match[1],
            page=int(match[2]),
            data=get_field(parse_json(row["body"]), "data"),
        )
        for row in table(folder, "listing_pages")
        if (match := pattern.fullmatch(row["path"]))
    ]


def pages(folder, before=datetime.max):
    valid_pages = (
        page
        for page in page_files(folder)
        if isinstance(get_field(page["data"], "content"), list)
        and page["modified_at"] < before
    )
    latest_pages = map(newest, group_by(valid_pages, "id_eleccion", "path").values())
    return sorted(latest_pages, key=lambda page: (page["page"], page["district"]))


def _parse_listing_entry(entry):
    turnout = get_field(entry, "porcentajeParticipacionCiudadana")
    integer_fields = _fields(
        entry, "id_mesa", "id_ubigeo_eleccion", "id_ubigeo", *TOTAL_COLUMNS
    )
    return {
        "id_acta": whole(get_field(entry, "id")),
        "id_ambito_geografico": whole(get_field(entry, "idAmbitoGeografico"), 32),
        "porcentaje_participacion_ciudadana": (
            turnout if type(turnout) in (int, float) else None
        ),
        **{name: whole(value) for name, value in integer_fields.items()},
        **_extract_text_fields(
            entry, "codigo_mesa", "numero_copia", "centro_poblado", *STATE_COLUMNS
        ),
        **_extract_text_fields(entry, "nombre_local_votacion", "codigo_local_votacion"),
    }


@cache
def acta_listing(folder, before=datetime.max):
    geo_lookup = {
        row["ubigeo_distrito"]: select_fields(row, *GEO_COLUMNS)
        for row in geo_districts(folder)
    }
    rows = {}
    for page in pages(folder, before):
        for position, entry in enumerate(
            page["data"]["content"] if page["district"] in geo_lookup else []
        ):
            row = dict(
                id_eleccion=page["id_eleccion"], pagina=page["page"], posicion=position
            )
            row |= geo_lookup[page["district"]] | _parse_listing_entry(entry)
            rows[
                row["id_eleccion"],
                object() if row["id_acta"] is None else row["id_acta"],
            ] = row
    return list(rows.values())


@cache
def details(folder, before=datetime.max):
    rows = (
        r
        for r in table(folder, "acta_details")
        if r["data"] and r["modified_at"] < before
    )
    return {
        key: newest(versions)
        for key, versions in group_by(rows, "id_eleccion", "path").items()
    }


def identified(folder, before=datetime.max):
    rows = (row for row in acta_listing(folder, before) if row["id_acta"] is not None)
    return {(row["id_eleccion"], detail_path(row["id_acta"])): row for row in rows}


def actas_with_details(folder, before=datetime.max):
    for key, row in identified(folder, before).items():
        if detail := details(folder, before).get(key):
            yield select_fields(row, *ACTA_COLUMNS) | select_fields(
                detail, "data", "worker_id"
            )


def acta_summary(folder):
    for acta in actas_with_details(folder):
        data = acta["data"]
        yield {
            **select_fields(acta, *ACTA_COLUMNS),
            **_fields(
                data,
                "codigo_mesa",
                "descripcion_mesa",
                "centro_poblado",
                *TOTAL_COLUMNS,
                *STATE_COLUMNS,
            ),
            **_fields(
                data, "nombre_local_votacion", "porcentaje_participacion_ciudadana"
            ),
            **_fields(
                data, "estado_acta_resolucion", "estado_descripcion_acta_resolucion"
            ),
            **_fields(
                data, "codigo_solucion_tecnologica", "descripcion_solucion_tecnologica"
            ),
            **_fields(data, "descripcion_sub_estado_acta"),
            "departamento": data["ubigeoNivel01"],
            "provincia": data["ubigeoNivel02"],
            "distrito": data["ubigeoNivel03"],
            "cantidad_detalle_votos": len(data["detalle"] or []),
            "cantidad_linea_tiempo": len(data["lineaTiempo"] or []),
            "cantidad_archivos": len(data["archivos"] or []),
        }


def _explode_detail_array(folder, name):
    for acta in actas_with_details(folder):
        for index, item in enumerate(acta["data"][name] or []):
            yield select_fields(acta, *ACTA_COLUMNS) | _fields(
                acta["data"], "codigo_mesa"
            ) | {"indice": index}, item


def acta_votes(folder):
    for row, line in _explode_detail_array(folder, "detalle"):
        first_candidate = (get_field(line, "candidato") or [None])[0]
        yield {
            **row,
            **_fields(
                line, "descripcion", "estado", "grafico", "cargo", "sexo", "ccodigo"
            ),
            **_fields(
                line, "total_candidatos", "nvotos", "nagrupacion_politica", "nposicion"
            ),
            **_fields(line, "nporcentaje_votos_validos", "nporcentaje_votos_emitidos"),
            "candidato_apellido_paterno": get_field(first_candidate, "apellidoPaterno"),
            "candidato_apellido_materno": get_field(first_candidate, "apellidoMaterno"),
            "candidato_nombres": get_field(first_candidate, "nombres"),
            "candidato_documento": get_field(first_candidate, "cdocumentoIdentidad"),
        }


def acta_timeline(folder):
    columns = [
        *STATE_COLUMNS[2:],
        "descripcion_estado_acta_resolucion",
        "fecha_registro",
    ]
    return [
        row | _fields(event, *columns)
        for row, event in _explode_detail_array(folder, "lineaTiempo")
    ]


def acta_attachments(folder):
    for row, attachment in _explode_detail_array(folder, "archivos"):
        fields = dict(
            id_archivo=get_field(attachment, "id"),
            fecha_creacion=get_field(attachment, "daudFechaCreacion"),
        )
        yield row | fields | _fields(attachment, "tipo", "nombre", "descripcion")


def acta_details_pending(folder):
    files = group_by(table(folder, "acta_details"), "id_eleccion", "path")
    columns = [
        "id_eleccion",
        "id_acta",
        "ubigeo_departamento",
        "ubigeo_distrito",
        "codigo_mesa",
    ]
    for key, row in identified(folder).items():
        if key not in details(folder):
            reason = "no_data" if files[key] else "absent"
            yield select_fields(row, *columns) | dict(
                copias=len(files[key]), motivo=reason
            )


def election_ingest(folder):
    return _build_manifests(folder, worker_assignments(folder), elections(folder))


def election_orchestrate(folder):
    loads = dict.fromkeys(range(1, 5), 0)
    codes_by_worker = {worker: [] for worker in range(1, 5)}
    for department in district_weights(folder):
        worker = min(loads, key=loads.get)
        loads[worker] += department["peso"]
        codes_by_worker[worker].append(department["ubigeo"])
    defaults = dict(
        worker_id=None, storage_mode=None, status="ok", descargar_detalle=True
    )
    launches = [
        defaults
        | dict(
            launch_id=worker,
            ubigeos_asignados=codes,
            departamentos=[*filter(None, codes)],
        )
        for worker, codes in codes_by_worker.items()
    ]
    election_ids = {
        10,
        *elections(folder),
        *(row["id_eleccion"] for row in table(folder, "acta_details")),
    }
    for row in (
        _build_manifests(folder, launches, election_ids) if departments(folder) else []
    ):
        worker, _, _ = map(row.pop, ("launch_id", "worker_id", "storage_mode"))
        yield row | dict(worker_no=worker, carga_total=loads[worker])


def _build_manifests(folder, launches, election_ids):
    base_tables = dict(
        departamentos=departments,
        provincias=geo_provinces,
        distritos=geo_districts,
        locales=geo_polling_places,
        actas_listado=acta_listing,
    )
    detail_tables = dict(
        actas_detalle=acta_summary,
        votos_detalle=acta_votes,
        lineas_tiempo=acta_timeline,
        archivos_acta=acta_attachments,
        errores_detalle=acta_details_pending,
    )
    counts_by_table = {
        name: Counter(
            (row.get("id_eleccion"), row["ubigeo_departamento"])
            for row in get_rows(folder)
        )
        for name, get_rows in (base_tables | detail_tables).items()
    }
    for launch in launches:
        for election in election_ids if launch["status"] == "ok" else []:
            row = select_fields(
                launch, "launch_id", "worker_id", "storage_mode", "ubigeos_asignados"
            )
            for name, counts in counts_by_table.items():
                included_codes = launch["departamentos"] * (
                    name in base_tables or launch["descargar_detalle"]
                )
                row[name] = sum(
                    counts[election, code] + counts[None, code]
                    for code in included_codes
                )
            yield row | {"id_eleccion": election}


def election_ingest_resume(folder):
    initial_load = group_by(
        actas_with_details(folder, datetime(2025, 10, 10, 12)), "id_eleccion", "id_acta"
    )
    lineage_columns = ("worker_id", "ubigeo_distrito")
    for acta in actas_with_details(folder):
        previous = initial_load[acta["id_eleccion"], acta["id_acta"]]
        same_lineage = previous and select_fields(
            previous[0], *lineage_columns
        ) == select_fields(acta, *lineage_columns)
        yield select_fields(acta, "id_eleccion", "id_acta", "ubigeo_distrito") | dict(
            codigo_estado_acta=acta["data"]["codigoEstadoActa"],
            filas_votos=len(acta["data"]["detalle"] or []),
            cambio="kept" if same_lineage else "replaced" if previous else "added",
        )


def feeds_and_pages(folder):
    for source in ("geo_files", "listing_pages"):
        for row in table(folder, source):
            metadata = {
                name: row.get(name) for name in ("id_eleccion", "worker_id", "path")
            }
            yield metadata | {"source": source}, parse_json(row["body"])


def landed_file_scan(folder):
    for row, body in feeds_and_pages(folder):
        success, message, data = (
            get_field(body, name) for name in ("success", "message", "data")
        )
        entries = data if isinstance(data, list) else get_field(data, "content")
        type_names = {list: "list", dict: "object", type(None): None}
        yield row | dict(
            readable=body is not INVALID,
            success=success if isinstance(success, bool) else None,
            message=message if isinstance(message, str) else None,
            data_kind=type_names.get(type(data), "scalar"),
            entries=len(entries) if isinstance(entries, list) else None,
            data_json=None if data is None else JsonMatcher(data),
        )


def listing_consolidate(folder):
    for (election, district), district_pages in group_by(
        pages(folder), "id_eleccion", "district"
    ).items():
        ids = [
            whole(get_field(entry, "id"))
            for page in district_pages
            for entry in page["data"]["content"]
        ]
        yield dict(
            id_eleccion=election,
            ubigeo_distrito=district,
            id_ubigeo_actas=normalize_code(district),
            paginas=len(district_pages),
            total_actas_descargadas=len(ids),
            ids=ids,
        )


def checkpoints(folder):
    for row in table(folder, "page_checkpoints"):
        if match := re.fullmatch(r"raw/actas/checkpoints/([^/]*)\.json", row["path"]):
            page = whole(get_field(parse_json(row["body"]), "ultima_pagina"), 32)
            yield row | dict(district=match[1], noted=None if (page or 0) < 0 else page)


def listing_resume_page(folder):
    files = [*checkpoints(folder), *page_files(folder)]
    for group in group_by(files, "id_eleccion", "worker_id", "district").values():
        checkpointed = [row["noted"] for row in group if row.get("noted") is not None]
        written = [(row["modified_at"], row["page"]) for row in group if "page" in row]
        yield select_fields(group[0], "id_eleccion", "worker_id") | dict(
            ubigeo_distrito=group[0]["district"],
            pagina=(
                checkpointed[0] if checkpointed else max(written)[1] if written else 0
            ),
            origen="checkpoint" if checkpointed else "pages" if written else "start",
        )


def listing_missing_pages(folder):
    pages_by_district = group_by(pages(folder), "id_eleccion", "district")
    for key in group_by(page_files(folder), "id_eleccion", "district"):
        totals = {
            whole(page["data"].get("totalPaginas"), 32)
            for page in pages_by_district[key]
        } - {None}
        missing = set(range(max([1, *totals]))) - {
            page["page"] for page in pages_by_district[key]
        }
        yield dict(
            id_eleccion=key[0],
            ubigeo_distrito=key[1],
            total_paginas=max(totals, default=None),
            paginas=len(pages_by_district[key]),
            faltantes=sorted(missing),
            completo=not missing,
        )


def page_checkpoint_upsert(folder):
    valid_rows = (row for row in checkpoints(folder) if row["noted"] is not None)
    checkpointed = {
        k: newest(v)["noted"]
        for k, v in group_by(valid_rows, "id_eleccion", "district").items()
    }
    last_contiguous_pages = {}
    for page in pages(folder):
        key = page["id_eleccion"], page["district"]
        if page["page"] == last_contiguous_pages.get(key, -1) + 1:
            last_contiguous_pages[key] = page["page"]
    for key, page in (checkpointed | last_contiguous_pages).items():
        previous = checkpointed.get(key)
        yield dict(
            id_eleccion=key[0],
            ubigeo_distrito=key[1],
            pagina_anterior=previous,
            ultima_pagina=page,
            accion=(
                "inserted"
                if previous is None
                else "unchanged" if previous == page else "updated"
            ),
        )


def worker_crawl_balance(folder):
    files = table(folder, "listing_pages") + table(folder, "acta_details")
    files.sort(key=lambda row: (row["modified_at"], row["worker_id"]))
    for election_files in group_by(files, "id_eleccion").values():
        by_path, by_worker = group_by(election_files, "path"), group_by(
            election_files, "worker_id"
        )
        for worker_files in by_worker.values():
            yield select_fields(worker_files[0], "id_eleccion", "worker_id") | dict(
                files=len(worker_files),
                started_at=worker_files[0]["modified_at"],
                ended_at=worker_files[-1]["modified_at"],
                redundant=sum(
                    row is not by_path[row["path"],][0] for row in worker_files
                ),
                relative_load=len(worker_files) * len(by_worker) / len(election_files),
            )


def crawl_frontier(folder):
    required_feeds = {ROOT_FEED_PATH: "departamentos"}
    for get_places, code_column, feed_dir in (
        (departments, "ubigeo_departamento", "ubigeos/provincias"),
        (geo_provinces, "ubigeo_provincia", "ubigeos/distritos"),
        (geo_districts, "ubigeo_distrito", "locales"),
    ):
        places = [place for place in get_places(folder) if place[code_column]]
        required_feeds |= dict.fromkeys(
            _index_by_feed_path(places, code_column, feed_dir), feed_dir.split("/")[-1]
        )
    totals = group_by(listing_missing_pages(folder), "id_eleccion", "ubigeo_distrito")
    required_files = dict.fromkeys(identified(folder), "detalle")
    for election in elections(folder):
        required_files |= {
            (election, path): kind for path, kind in required_feeds.items()
        }
        for code in filter(
            None, (row["ubigeo_distrito"] for row in geo_districts(folder))
        ):
            page_count = max(
                [1, *(row["total_paginas"] or 0 for row in totals[election, code])]
            )
            for page in range(page_count):
                required_files[
                    election, f"raw/actas/listado/{code}_pagina_{page}.json"
                ] = "listado"
    landed = {*details(folder), *group_by(pages(folder), "id_eleccion", "path")}
    for (election, path), kind in required_files.items():
        if path not in feeds(folder) and (election, path) not in landed:
            yield dict(id_eleccion=election, path=path, tipo=kind)

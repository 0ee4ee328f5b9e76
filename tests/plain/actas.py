"""Plain-Python reference implementations of the acta (tally sheet) aggregations and audits."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import mean, median_low

from tests.plain import crawl
from tests.plain.values import (
    as_integer,
    to_camel_case,
    normalize_department,
    group_by,
    parse_local_time,
    get_field,
    resolve_party,
    select_fields,
    safe_divide,
    table,
)

FILE_KEY = ("id_eleccion", "path")
DISTRICT_KEY = ("id_eleccion", "ubigeo_distrito")
DEPARTMENT_KEY = ("id_eleccion", "ubigeo_departamento")


def current(folder):
    return crawl.details(folder).values()


def tally(*actas, parties_only=False):
    votes = Counter()
    for line in (line for acta in actas for line in acta["data"]["detalle"] or []):
        code = get_field(line, "nagrupacionPolitica")
        if code or not parties_only:
            party = resolve_party(code, get_field(line, "descripcion"))
            votes[party] += as_integer(get_field(line, "nvotos")) or 0
    return votes


def _sum_column(rows, name):
    return sum(row[name] or 0 for row in rows)


def acta_arithmetic_check(folder):
    for acta in current(folder):
        data = acta["data"]
        votes_cast = acta["data"]["totalVotosEmitidos"]
        for rule, actual, declared in (
            (
                "valid_sum",
                tally(acta, parties_only=True).total(),
                data["totalVotosValidos"],
            ),
            ("cast_sum", tally(acta).total(), votes_cast),
            ("attendance", votes_cast, data["totalAsistentes"]),
            ("electors", votes_cast, data["totalElectoresHabiles"]),
        ):
            if None in (actual, declared) or actual == declared:
                continue
            if rule != "electors" or actual > declared:
                violation = dict(
                    regla=rule, id_acta=data["id"], hallado=actual, declarado=declared
                )
                yield select_fields(acta, *FILE_KEY) | violation


def listing_detail_reconcile(folder):
    listing_by_key = crawl.identified(folder)
    details_by_key = crawl.details(folder)
    for key in listing_by_key | details_by_key:
        entry, data = listing_by_key.get(key), get_field(
            details_by_key.get(key), "data"
        )
        columns = (
            ["codigo_mesa", "codigo_estado_acta", *crawl.TOTAL_COLUMNS]
            if entry and data
            else []
        )
        mismatched = [
            name for name in columns if entry[name] != data[to_camel_case(name)]
        ]
        if mismatched or not columns:
            yield dict(
                id_eleccion=key[0],
                path=key[1],
                resultado=(
                    "differs" if columns else "only_listing" if entry else "only_detail"
                ),
                campos=mismatched,
                ubigeo_distrito=get_field(entry, "ubigeo_distrito"),
            )


def acta_revision_diff(folder):
    rows_with_data = (row for row in table(folder, "acta_details") if row["data"])
    for versions in group_by(rows_with_data, *FILE_KEY).values():
        versions.sort(
            key=lambda version: (version["modified_at"], version["worker_id"])
        )
        for revision, (earlier, later) in enumerate(pairwise(versions), 2):
            before, after = tally(earlier), tally(later)
            for party in {*before, *after}:
                if before.get(party) != after.get(party):
                    yield select_fields(
                        later, *FILE_KEY, "worker_id", "modified_at"
                    ) | dict(
                        revision=revision,
                        partido=party,
                        votos_antes=before.get(party),
                        votos_despues=after.get(party),
                        diferencia=after[party] - before[party],
                    )


def attachment_coverage(folder):
    def get_attachment_types(data):
        return [get_field(attachment, "tipo") for attachment in data["archivos"] or []]

    for actas in group_by(crawl.actas_with_details(folder), *DEPARTMENT_KEY).values():
        payloads = [acta["data"] for acta in actas]
        missing_tally_scan = (
            data for data in payloads if "1" not in get_attachment_types(data)
        )
        yield select_fields(actas[0], *DEPARTMENT_KEY) | dict(
            actas=len(payloads),
            archivos=sum(len(get_attachment_types(data)) for data in payloads),
            con_escrutinio=sum("1" in get_attachment_types(data) for data in payloads),
            con_instalacion=sum("2" in get_attachment_types(data) for data in payloads),
            sin_archivos=sum(not get_attachment_types(data) for data in payloads),
            votos_sin_respaldo=_sum_column(missing_tally_scan, "totalVotosEmitidos"),
        )


def _has_turnout_data(row):
    return (row["total_electores_habiles"] or 0) > 0 and row[
        "total_asistentes"
    ] is not None


def turnout_outliers(folder):
    rows = (
        r
        for r in crawl.acta_summary(folder)
        if _has_turnout_data(r) and r["total_asistentes"] >= 0
    )
    for actas in group_by(rows, *DISTRICT_KEY).values():
        turnouts = [
            10000 * r["total_asistentes"] // r["total_electores_habiles"] for r in actas
        ]
        median = median_low(turnouts)
        mad = median_low(abs(turnout - median) for turnout in turnouts)
        for acta, turnout in zip(actas, turnouts, strict=True):
            if len(actas) >= 10 and abs(turnout - median) > 5 * mad > 0:
                metrics = dict(
                    participacion_pb=turnout, mediana_pb=median, desviacion_pb=mad
                )
                yield select_fields(acta, *DISTRICT_KEY, "id_acta") | metrics


def _label_group_members(group, **values):
    if len(group) > 1:
        values |= dict(grupo=min(acta["path"] for acta in group), actas=len(group))
        yield from (select_fields(acta, *FILE_KEY) | values for acta in group)


def identical_tallies(folder):
    groups = defaultdict(list)
    for acta in current(folder):
        if votes := frozenset(item for item in tally(acta).items() if item[1]):
            groups[acta["id_eleccion"], votes].append(acta)
    for group in groups.values():
        yield from _label_group_members(group, votos=tally(group[0]).total())


def linked_acta_groups(folder):
    for actas in group_by(current(folder), "id_eleccion").values():
        components = []
        for acta in actas:
            link_keys = {
                ("scan", get_field(scan, "id"))
                for scan in acta["data"]["archivos"] or []
            }
            link_keys = {
                key
                for key in link_keys | {("mesa", acta["data"]["codigoMesa"])}
                if key[1]
            }
            connected = [
                component for component in components if component[0] & link_keys
            ]
            components = [
                component for component in components if not component[0] & link_keys
            ]
            components.append(
                (
                    link_keys.union(*(c[0] for c in connected)),
                    sum((c[1] for c in connected), [acta]),
                )
            )
        for link_keys, members in components:
            yield from _label_group_members(
                members, mesas=sum(kind == "mesa" for kind, _ in link_keys)
            )


def acta_state_history(folder):
    for acta in current(folder):
        events = (
            (
                parse_local_time(get_field(event, "fechaRegistro")),
                index,
                get_field(event, "codigoEstadoActa"),
            )
            for index, event in enumerate(acta["data"]["lineaTiempo"] or [])
        )
        sorted_events = sorted(event for event in events if None not in event)
        starts = [
            next(run) for _, run in groupby(sorted_events, lambda event: event[2])
        ]
        for number, (start, next_start) in enumerate(pairwise([*starts, [None]]), 1):
            period = dict(
                periodo=number, estado=start[2], desde=start[0], hasta=next_start[0]
            )
            yield select_fields(acta, *FILE_KEY) | period | {
                "id_acta": acta["data"]["id"]
            }


def acta_state_durations(folder):
    durations_by_transition = defaultdict(list)
    for key, periods in group_by(acta_state_history(folder), *FILE_KEY).items():
        technology = crawl.details(folder)[key]["data"]["codigoSolucionTecnologica"]
        for period, next_period in pairwise(periods):
            duration = (period["hasta"] - period["desde"]) // timedelta(seconds=1)
            durations_by_transition[
                key[0], technology, period["estado"], next_period["estado"]
            ].append(duration)
    key_columns = ("id_eleccion", "tecnologia", "estado", "estado_siguiente")
    for transition, durations in durations_by_transition.items():
        percentiles = {
            f"p{p}_s": sorted(durations)[math.ceil(p * len(durations) / 100) - 1]
            for p in (50, 95)
        }
        metrics = dict(
            transiciones=len(durations), media_s=mean(durations), max_s=max(durations)
        )
        yield dict(zip(key_columns, transition, strict=True)) | percentiles | metrics


def votes_geo_rollup(folder):
    actas = [acta | {"ubigeo_total": ""} for acta in crawl.actas_with_details(folder)]
    for level in ("distrito", "provincia", "departamento", "total"):
        for (election, code), group in group_by(
            actas, "id_eleccion", f"ubigeo_{level}"
        ).items():
            votes = tally(*group)
            acta_counts = Counter(party for acta in group for party in tally(acta))
            for party, count in votes.items():
                key = dict(
                    id_eleccion=election, nivel=level, ubigeo=code, partido=party
                )
                share = safe_divide(count, votes.total())
                yield key | dict(votos=count, actas=acta_counts[party], cuota=share)


def district_votes(folder):
    for actas in group_by(crawl.actas_with_details(folder), *DISTRICT_KEY).values():
        if (votes := tally(*actas, parties_only=True)).total() > 0:
            yield actas[0], votes


def district_winners(folder):
    for district, votes in district_votes(folder):
        winner, runner_up, *_ = [
            *sorted(votes.items(), key=lambda v: (-v[1], v[0])),
            (None, None),
        ]
        yield select_fields(district, *DISTRICT_KEY, "nombre_distrito") | dict(
            ganador=winner[0],
            votos_ganador=winner[1],
            segundo=runner_up[0],
            votos_segundo=runner_up[1],
            votos_partidos=votes.total(),
            margen=(winner[1] - (runner_up[1] or 0)) / votes.total(),
        )


def turnout_by_province(folder):
    def get_turnout_totals(rows):
        rows = list(filter(_has_turnout_data, rows))
        return _sum_column(rows, "total_asistentes"), _sum_column(
            rows, "total_electores_habiles"
        )

    for department_actas in group_by(
        crawl.acta_summary(folder), *DEPARTMENT_KEY
    ).values():
        for actas in group_by(department_actas, "ubigeo_provincia").values():
            yield select_fields(
                actas[0], *DEPARTMENT_KEY, "ubigeo_provincia", "nombre_provincia"
            ) | dict(
                actas=len(actas),
                actas_medibles=sum(map(_has_turnout_data, actas)),
                asistentes=get_turnout_totals(actas)[0],
                electores=get_turnout_totals(actas)[1],
                participacion=safe_divide(*get_turnout_totals(actas)),
                participacion_departamento=safe_divide(
                    *get_turnout_totals(department_actas)
                ),
            )


def count_progress_by_department(folder):
    actas_by_department = group_by(crawl.acta_listing(folder), *DEPARTMENT_KEY)
    for election in crawl.elections(folder):
        for (code,), districts in group_by(
            crawl.geo_districts(folder), "ubigeo_departamento"
        ).items():
            actas = actas_by_department[election, code]
            state_counts = Counter(row["codigo_estado_acta"] for row in actas)
            uncounted = (row for row in actas if row["codigo_estado_acta"] != "C")
            yield select_fields(
                districts[0], "ubigeo_departamento", "nombre_departamento"
            ) | dict(
                id_eleccion=election,
                distritos=len(districts),
                distritos_con_actas=len(group_by(actas, "ubigeo_distrito")),
                actas=len(actas),
                contabilizadas=state_counts["C"],
                observadas=state_counts["O"],
                pendientes=state_counts["P"],
                otras=len(actas) - sum(state_counts[state] for state in "COP"),
                electores_por_contar=_sum_column(uncounted, "total_electores_habiles"),
                avance=safe_divide(state_counts["C"], len(actas)),
            )


def _counted_with_hour(folder):
    for acta in current(folder):
        events = filter(None, acta["data"]["lineaTiempo"] or [])
        timestamps = {
            parse_local_time(e["fechaRegistro"])
            for e in events
            if e["codigoEstadoActa"] == "C"
        }
        if acta["data"]["codigoEstadoActa"] == "C" and timestamps - {None}:
            if tally(acta, parties_only=True):
                hour = max(timestamps - {None}).replace(
                    minute=0, second=0, microsecond=0
                )
                yield acta | {"hora": hour}


def count_progress_curve(folder):
    for actas in group_by(_counted_with_hour(folder), "id_eleccion").values():
        cumulative_votes = Counter(dict.fromkeys(tally(*actas, parties_only=True), 0))
        for _, hourly_actas in sorted(group_by(actas, "hora").items()):
            votes = tally(*hourly_actas, parties_only=True)
            cumulative_votes.update(votes)
            for party, count in cumulative_votes.items():
                yield select_fields(hourly_actas[0], "id_eleccion", "hora") | dict(
                    partido=party,
                    votos=votes[party],
                    votos_acumulados=count,
                    cuota_acumulada=safe_divide(count, cumulative_votes.total()),
                )


def vote_projection(folder):
    electors_column = "total_electores_habiles"
    listing_rows = (
        row for row in crawl.acta_listing(folder) if (row[electors_column] or 0) > 0
    )
    for (election,), actas in group_by(listing_rows, "id_eleccion").items():
        counted, uncounted = [], []
        for row in actas:
            detail = crawl.details(folder).get(
                (election, crawl.detail_path(row["id_acta"])), {}
            )
            is_counted = get_field(detail, "data", "codigoEstadoActa") == "C"
            (counted if is_counted else uncounted).append(row | detail)
        votes = tally(*counted, parties_only=True)
        projected = votes.copy()
        for row in uncounted:
            levels = (
                "ubigeo_distrito",
                "ubigeo_provincia",
                "ubigeo_departamento",
                "id_eleccion",
            )
            baselines = (
                [acta for acta in counted if acta[level] == row[level]]
                for level in levels
            )
            baseline = next(filter(None, baselines), [])
            for party, count in tally(*baseline, parties_only=True).items():
                projected[party] += (
                    row[electors_column]
                    * count
                    / _sum_column(baseline, electors_column)
                )
        for party, count in votes.items():
            metrics = dict(votos_contados=count, votos_proyectados=projected[party])
            yield dict(id_eleccion=election, partido=party) | metrics


def polling_place_load(folder):
    places_by_district = group_by(crawl.geo_polling_places(folder), "ubigeo_distrito")
    for (_, district), district_actas in group_by(
        crawl.acta_listing(folder), *DISTRICT_KEY
    ).items():
        places_by_code = group_by(
            places_by_district[district,], "codigo_local_votacion"
        )
        actas_by_code = group_by(district_actas, "codigo_local_votacion")
        for code in {*places_by_code, *actas_by_code}:
            places, actas = places_by_code[code], actas_by_code[code]
            yield select_fields(district_actas[0], *DISTRICT_KEY) | dict(
                codigo_local_votacion=code[0],
                nombre_local_votacion=(
                    places[0]["nombre_local_votacion"] if places else None
                ),
                situacion=(
                    "unknown_place"
                    if not places
                    else "matched" if actas else "no_actas"
                ),
                actas=len(actas),
                mesas=len({row["codigo_mesa"] for row in actas} - {None}),
                electores=_sum_column(actas, "total_electores_habiles"),
            )


def stream_vote_totals(folder):
    vote_counts = defaultdict(list)
    for acta in current(folder):
        department = normalize_department(acta["data"]["ubigeoNivel01"])
        for party, count in tally(acta).items():
            vote_counts[acta["id_eleccion"], department, party].append(count)
    for (election, department, party), counts in vote_counts.items():
        key = dict(id_eleccion=election, departamento=department, partido=party)
        yield key | dict(votos=sum(counts), actas=len(counts))

"""Plain-Python reference implementations for response parsing, landing and detail upserts."""

import html
import re
from functools import cache
from itertools import groupby
from urllib.parse import urlsplit

from tests.plain.crawl import ROOT_FEED_PATH, detail_path, details
from tests.plain.values import (
    INVALID,
    as_integer,
    as_text,
    group_by,
    get_field,
    parse_json,
    select_fields,
    table,
    whole,
)

ROUTES = {
    "/actas": "raw/actas/listado/{idUbigeo:0>6}_pagina_{pagina}.json",
    "/ubigeos/locales": "raw/locales/{idUbigeo}.json",
    "/ubigeos/distritos": "raw/ubigeos/distritos/{idUbigeoProvincia}.json",
    "/ubigeos/provincias": "raw/ubigeos/provincias/{idUbigeoDepartamento}.json",
    "/ubigeos/departamentos": ROOT_FEED_PATH,
    "/fecha/listarFecha": "raw/fecha/listarFecha.json",
}
APP_SHELL_MARKERS = [
    ["<app-root"],
    ["<!doctype html"],
    ["<html", "main-"],
    ["runtime", "polyfills"],
]


def _iter_json_candidates(text):
    if text[:1] in ("{", "["):
        yield "direct", text
    for block in re.findall(r"(?is)<pre[^>]*>(.*?)</pre>", text):
        yield "pre", html.unescape(block).strip()
    if any(
        all(marker in text[:3000].lower() for marker in group)
        for group in APP_SHELL_MARKERS
    ):
        yield "app_html", None
    if text.endswith("}") and (
        envelope := re.search(r'\{"success"\s*:\s*(true|false)', text)
    ):
        yield "trailing", text[envelope.start() :]
    yield "no_json", None


@cache
def attempts(folder, name="api_responses"):
    rows = []
    for response, *_ in group_by(table(folder, name), "response_id").values():
        outcome, document = next(
            _iter_json_candidates(html.unescape(response["body"] or "").strip())
        )
        if response["status"] != 200:
            outcome, document = "http_error", None
        elif document is not None and parse_json(document) is INVALID:
            outcome, document = "bad_json", None
        rows.append(
            response
            | dict(outcome=outcome, document=document, good=document is not None)
        )
    return sorted(rows, key=lambda row: (row["fetched_at"], row["response_id"]))


def response_extract(folder):
    return [
        select_fields(row, "response_id", "outcome", "document")
        for row in attempts(folder)
    ]


def response_quarantine(folder):
    columns = (
        "response_id id_eleccion worker_id url status content_type headers".split()
    )
    for row in attempts(folder):
        if not row["good"]:
            body = row["body"] or ""
            yield select_fields(row, *columns) | dict(
                reason=row["outcome"],
                body_head=body[:8000],
                preview=" ".join(body[:160].split("\n")),
                body_chars=len(body),
            )


def landing_path(url):
    parts = urlsplit(url)
    route = parts.path.partition("/backend")[2]
    if match := re.fullmatch(r"/actas/([0-9]+)", route):
        return detail_path(match[1])
    try:
        return ROUTES[route].format_map(
            dict(re.findall(r"(\w+)=([0-9]+)(?:&|\Z)", parts.query))
        )
    except KeyError:
        return None


def response_landing(folder):
    columns = ["id_eleccion", "response_id", "worker_id", "fetched_at", "document"]
    landed = {}
    for row in attempts(folder):
        payload = parse_json(row["document"])
        path = landing_path(row["url"])
        if isinstance(payload, dict) and payload and path:
            landed.setdefault(
                (row["id_eleccion"], path),
                select_fields(row, *columns) | {"path": path},
            )
    return landed.values()


def fetch_retry_report(folder):
    for url_attempts in group_by(attempts(folder), "id_eleccion", "url").values():
        successes = [row for row in url_attempts if row["good"]]
        yield select_fields(url_attempts[0], "id_eleccion", "url") | dict(
            attempts=len(url_attempts),
            failures=len(url_attempts) - len(successes),
            first_at=url_attempts[0]["fetched_at"],
            first_good_at=successes[0]["fetched_at"] if successes else None,
            failures_before=(
                url_attempts.index(successes[0]) if successes else len(url_attempts)
            ),
            last_status=url_attempts[-1]["status"],
            resolved=bool(successes),
        )


def fetch_outages(folder):
    for worker_attempts in group_by(
        attempts(folder), "id_eleccion", "worker_id"
    ).values():
        streaks = [
            list(streak)
            for _, streak in groupby(worker_attempts, lambda row: row["good"])
        ]
        for streak, next_streak in zip(streaks, [*streaks[1:], [{}]], strict=True):
            if not streak[0]["good"] and len(streak) >= 3:
                yield select_fields(streak[0], "id_eleccion", "worker_id") | dict(
                    first_response_id=streak[0]["response_id"],
                    started_at=streak[0]["fetched_at"],
                    ended_at=streak[-1]["fetched_at"],
                    failures=len(streak),
                    urls=len({row["url"] for row in streak}),
                    recovered_at=next_streak[0].get("fetched_at"),
                )


def acta_detail_upsert(folder):
    existing = {
        key: (detail["modified_at"], detail["data"])
        for key, detail in details(folder).items()
    }
    incoming = {}
    for row in attempts(folder):
        data = get_field(parse_json(row["document"]), "data")
        match = re.search(r"/backend/actas/([0-9]+)\Z", row["url"])
        if match and isinstance(data, dict) and data:
            incoming[row["id_eleccion"], detail_path(match[1])] = (
                row["fetched_at"],
                data,
            )
    for key in existing | incoming:
        if key not in existing or key not in incoming:
            action = "untouched" if key in existing else "inserted"
        else:
            action = "updated" if incoming[key][0] > existing[key][0] else "stale"
        version_at, data = (
            incoming if action in ("inserted", "updated") else existing
        )[key]
        lines = data["detalle"] if isinstance(data.get("detalle"), list) else []
        yield dict(
            id_eleccion=key[0],
            path=key[1],
            accion=action,
            version_at=version_at,
            id_acta=whole(data.get("id")),
            codigo_estado_acta=as_text(data.get("codigoEstadoActa")),
            lineas=len(lines),
            votos=sum(as_integer(get_field(line, "nvotos")) or 0 for line in lines),
        )

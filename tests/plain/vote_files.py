"""Pure-Python reference implementations of vote file cleaning, normalization and aggregation."""

from collections import Counter, defaultdict
from functools import cache

from tests.plain.crawl import acta_votes, feeds_and_pages
from tests.plain.values import (
    INVALID,
    JsonMatcher,
    as_integer,
    as_text,
    normalize_department,
    group_by,
    get_field,
    parse_json,
    resolve_party,
    select_fields,
    table,
)

REQUIRED_FIELDS = ["id_acta", "nombre_departamento", "nvotos"]
TOTAL_KEY = ("departamento", "partido")


def _parse_shortest_prefix(lines):
    """Return the line count and parsed value of the shortest prefix that is valid JSON.

    Only objects and arrays can span lines. Return (None, INVALID) if no prefix parses.
    """
    for length, last_line in enumerate(lines, 1):
        if length == 1 or last_line.rstrip()[-1:] in ("}", "]"):
            if (value := parse_json("\n".join(lines[:length]))) is not INVALID:
                return length, value
        if lines[0].lstrip()[0] not in "{[":
            break
    return None, INVALID


def read_file(lines, limit, resync):
    lines = sorted(lines, key=lambda row: row["line_no"])
    texts = [row["line"] or "" for row in lines]
    pos = 0
    while pos < len(lines):
        length, value, status = 1, INVALID, "blank"
        if texts[pos].strip():
            length, value = _parse_shortest_prefix(texts[pos : pos + limit])
            status = "whole" if length == 1 else "rejoined"
        last_line = lines[pos + (length or 1) - 1]["line_no"]
        if length is None:
            length, status = (
                (1, "rejected")
                if resync
                else (len(texts[pos : pos + limit]), "dropped")
            )
        span = dict(first_line=lines[pos]["line_no"], last_line=last_line, lines=length)
        yield select_fields(lines[pos], "path", "worker_id") | span | dict(
            status=status, value=value
        )
        pos += length


@cache
def pieces(folder, resync=False):
    files = group_by(table(folder, "vote_lines"), "path").values()
    return [segment for lines in files for segment in read_file(lines, 1000, resync)]


def records(folder, resync=False):
    return [
        segment for segment in pieces(folder, resync) if segment["value"] is not INVALID
    ]


@cache
def single_lines(folder):
    non_blank = (
        row for row in table(folder, "vote_lines") if (row["line"] or "").strip()
    )
    return [row | {"value": parse_json(row["line"].strip())} for row in non_blank]


def _to_record_row(piece):
    value = piece["value"]
    return select_fields(piece, "path", "first_line", "last_line") | dict(
        id_acta=as_integer(get_field(value, "id_acta")),
        nvotos=as_integer(get_field(value, "nvotos")),
        record=None if value is INVALID else JsonMatcher(value),
    )


def jsonl_clean(folder):
    return map(_to_record_row, records(folder))


def jsonl_clean_resync(folder):
    non_blank = (
        segment for segment in pieces(folder, True) if segment["status"] != "blank"
    )
    return [
        _to_record_row(segment) | select_fields(segment, "status")
        for segment in non_blank
    ]


def _find_missing_fields(value):
    return [
        name
        for name in REQUIRED_FIELDS
        if not isinstance(value, dict) or name not in value
    ]


def jsonl_required_stats(folder):
    for (path,), group in group_by(pieces(folder), "path").items():
        status_counts = Counter(segment["status"] for segment in group)
        valid_count = sum(
            not _find_missing_fields(segment["value"]) for segment in group
        )
        yield dict(
            path=path,
            total=len(group),
            kept=valid_count,
            dropped_parse=status_counts["dropped"],
            dropped_missing=status_counts["whole"]
            + status_counts["rejoined"]
            - valid_count,
            blank=status_counts["blank"],
            rejoined=status_counts["rejoined"],
            lines_lost=sum(
                segment["lines"] for segment in group if segment["status"] == "dropped"
            ),
        )


def jsonl_fill_missing(folder):
    for record in records(folder):
        if isinstance(record["value"], dict):
            filled = dict.fromkeys(REQUIRED_FIELDS) | record["value"]
            yield select_fields(record, "path", "first_line") | dict(
                filled=_find_missing_fields(record["value"]),
                members=len(filled),
                record=JsonMatcher(filled),
            )


def _classify_damage(text):
    has_valid_prefix = any(
        parse_json(text[:end]) is not INVALID for end in range(len(text))
    )
    causes = {
        "byte_order_mark": text[0] == "\ufeff",
        "foreign_padding": parse_json(text.strip()) is not INVALID,
        "fragment": text[0] != "{",
        "cut": not has_valid_prefix,
        "glued": text[-1] == "}",
    }
    return next(filter(causes.get, causes), "trailing_text")


def vote_file_damage(folder):
    texts = {
        (row["path"], row["line_no"]): row["line"]
        for row in table(folder, "vote_lines")
    }
    rejected = (
        segment for segment in pieces(folder, True) if segment["status"] == "rejected"
    )
    classified = (
        row | {"cause": _classify_damage(texts[row["path"], row["first_line"]])}
        for row in rejected
    )
    for group in group_by(classified, "path", "cause").values():
        yield select_fields(group[0], "path", "cause", "first_line") | {
            "lines": len(group)
        }


def votes(rows):
    for row in rows:
        if isinstance(value := row["value"], dict):
            yield row | dict(
                departamento=normalize_department(value.get("nombre_departamento")),
                partido=resolve_party(
                    value.get("nagrupacion_politica"), value.get("descripcion")
                ),
                votos=as_integer(value.get("nvotos"))
                or int(value.get("nvotos") is True),
            )


def _totals(rows, *keys):
    for group in group_by(rows, *keys, *TOTAL_KEY).values():
        total = sum(row["votos"] for row in group)
        yield select_fields(group[0], *keys, *TOTAL_KEY) | {"votos": total}, group


def votes_by_department_party(folder):
    return [total for total, _ in _totals(votes(single_lines(folder)))]


def vote_pairs_map(folder):
    for row in votes(single_lines(folder)):
        pair = (
            "|".join(select_fields(row, *TOTAL_KEY).values()) + "\t" + str(row["votos"])
        )
        yield select_fields(row, "path", "line_no", *TOTAL_KEY, "votos") | {
            "pair": pair
        }


def vote_pairs_reduce(folder):
    pairs = []
    for row in table(folder, "vote_pair_lines"):
        key, _, value = (row["line"] or "").strip().partition("\t")
        department, separator, party = key.partition("|")
        if separator and as_integer(value) is not None:
            pairs.append(
                dict(departamento=department, partido=party, votos=as_integer(value))
            )
    return [
        total | {"line": "\t".join(map(str, total.values()))}
        for total, _ in _totals(pairs)
    ]


def _filter_uploaded(rows):
    return [row for row in rows if row["path"].endswith("/actas_detalle_votos.jsonl")]


def votes_consolidate(folder):
    records_by_worker = group_by(_filter_uploaded(records(folder)), "worker_id")
    for worker_key, lines in group_by(table(folder, "vote_lines"), "worker_id").items():
        yield dict(
            worker_id=worker_key[0],
            status="published" if _filter_uploaded(lines) else "not_found",
            files=len({row["path"] for row in _filter_uploaded(lines)}),
            lines_read=len(_filter_uploaded(lines)),
            records=len(records_by_worker[worker_key]),
            votos=sum(
                _to_record_row(row)["nvotos"] or 0
                for row in records_by_worker[worker_key]
            ),
        )


def consolidated_vote_totals(folder):
    for total, group in _totals(votes(_filter_uploaded(records(folder)))):
        yield total | dict(lineas=len(group), workers=len(group_by(group, "worker_id")))


def election_totals_end_to_end(folder):
    lines = votes(row | {"value": row} for row in acta_votes(folder))
    for total, group in _totals(lines, "id_eleccion"):
        yield total | dict(lineas=len(group), actas=len(group_by(group, "id_acta")))


def vote_lines_compact(folder):
    keyed = (
        row
        | {
            name: as_integer(row["value"].get(name))
            for name in ("id_acta", "nposicion")
        }
        for row in votes(records(folder, True))
    )
    for key, group in group_by(keyed, "id_acta", "nposicion").items():
        if None not in key:
            last = max(group, key=lambda row: (row["path"], row["first_line"]))
            fields = dict(ubigeo_distrito=as_text(last["value"].get("ubigeo_distrito")))
            fields |= select_fields(
                last, "id_acta", "nposicion", *TOTAL_KEY, "votos", "path", "first_line"
            )
            yield fields | {"copias": len(group)}


def vote_totals_audit(folder):
    votes_by_method = dict(
        votos_raw=votes(single_lines(folder)),
        votos_clean=votes(records(folder)),
        votos_resync=votes(records(folder, True)),
        votos_unique=vote_lines_compact(folder),
    )
    totals = defaultdict(lambda: dict.fromkeys(votes_by_method, 0))
    for method, vote_rows in votes_by_method.items():
        for row in vote_rows:
            totals[row["departamento"], row["partido"]][method] += row["votos"]
    return [
        dict(zip(TOTAL_KEY, key, strict=True)) | sums for key, sums in totals.items()
    ]


def vote_lines_field_profile(folder):
    objects = [
        row["value"] for row in single_lines(folder) if isinstance(row["value"], dict)
    ]
    for field in {name for value in objects for name in value}:
        values = [value[field] for value in objects if field in value]
        type_counts, strings = Counter(map(type, values)), [
            v for v in values if isinstance(v, str)
        ]
        yield dict(
            field=field,
            n_string=type_counts[str],
            n_number=type_counts[int] + type_counts[float],
            n_boolean=type_counts[bool],
            n_nested=type_counts[list] + type_counts[dict],
            n_null=type_counts[type(None)],
            n_absent=len(objects) - len(values),
            n_blank=sum(not text.strip() for text in strings),
            max_chars=max(map(len, strings), default=None),
        )


def _is_null_or_blank(value):
    return value is None or isinstance(value, str) and not value.strip()


def _walk_nodes(value):
    yield value
    if isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _walk_nodes(child)


def normalised(value):
    match value:
        case dict():
            return {
                name: normalised(item)
                for name, item in value.items()
                if not _is_null_or_blank(item)
            }
        case list():
            return [normalised(item) for item in value if not _is_null_or_blank(item)]
        case str():
            return value.strip() or None
    return value


def _clean_and_measure(value):
    cleaned_nodes = list(_walk_nodes(normalised(value)))
    return dict(
        cleaned=JsonMatcher(cleaned_nodes[0]),
        scalars=sum(isinstance(node, str | int | float) for node in cleaned_nodes),
        text_chars=sum(len(node) for node in cleaned_nodes if isinstance(node, str)),
        removed=len(list(_walk_nodes(value))) - len(cleaned_nodes),
    )


def deep_clean_lines(folder):
    for row in single_lines(folder):
        if row["value"] is not INVALID and not _is_null_or_blank(row["value"]):
            yield select_fields(row, "path", "line_no") | _clean_and_measure(
                row["value"]
            )


def deep_clean_documents(folder):
    for row, body in feeds_and_pages(folder):
        if row["path"].endswith(".json"):
            metrics = (
                dict.fromkeys(_clean_and_measure(None))
                if body is INVALID
                else _clean_and_measure(body)
            )
            yield row | metrics | {"readable": body is not INVALID}


def worker_folder_deep_clean(folder):
    documents = table(folder, "listing_pages") + table(folder, "page_checkpoints")
    stats = {
        row["worker_id"]: dict(
            json_files=0, jsonl_files=0, failed_files=0, jsonl_records=0
        )
        for row in documents + table(folder, "vote_lines")
    }
    for row in documents:
        if row["path"].endswith(".json"):
            metric = (
                "failed_files" if parse_json(row["body"]) is INVALID else "json_files"
            )
            stats[row["worker_id"]][metric] += 1
    lines_by_file = group_by(single_lines(folder), "worker_id", "path")
    for worker, path in group_by(table(folder, "vote_lines"), "worker_id", "path"):
        values = [row["value"] for row in lines_by_file[worker, path]]
        if path.endswith(".jsonl") and INVALID in values:
            stats[worker]["failed_files"] += 1
        elif path.endswith(".jsonl"):
            stats[worker]["jsonl_files"] += 1
            stats[worker]["jsonl_records"] += sum(
                not _is_null_or_blank(value) for value in values
            )
    return [counts | {"worker_id": worker} for worker, counts in stats.items()]


def worker_folder_flow(folder):
    by_path = group_by(
        (
            record
            for record in records(folder)
            if not _is_null_or_blank(record["value"])
        ),
        "path",
    )
    for (path,) in group_by(table(folder, "vote_lines"), "path"):
        metrics = [_clean_and_measure(record["value"]) for record in by_path[path,]]
        vote_rows = list(
            votes({"value": normalised(record["value"])} for record in by_path[path,])
        )
        if path.endswith(".jsonl"):
            yield dict(
                path=path,
                records=len(metrics),
                scalars=sum(row["scalars"] for row in metrics),
                text_chars=sum(row["text_chars"] for row in metrics),
                pares=len(group_by(vote_rows, *TOTAL_KEY)),
                votos=sum(row["votos"] for row in vote_rows),
            )

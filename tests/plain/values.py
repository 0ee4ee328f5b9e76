"""Helpers for loading tables and parsing JSON, integers and timestamps."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime
from functools import cache

import pyarrow.parquet as pq

INVALID = object()


class JsonMatcher:
    """Matches any JSON string encoding the same value, ignoring whitespace and key order."""

    def __init__(self, value):
        self.text = json.dumps(value, sort_keys=True)

    def __eq__(self, text):
        return isinstance(text, str) and JsonMatcher(json.loads(text)).text == self.text

    def __repr__(self):
        return f"Json({self.text})"


@cache
def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def select_fields(row, *names):
    return {name: row[name] for name in names}


def newest(copies):
    return max(copies, key=lambda row: (row["modified_at"], row["worker_id"]))


def _reject_constant(constant):
    raise ValueError(constant)


def parse_json(text):
    try:
        return json.loads(text or "", parse_constant=_reject_constant)
    except ValueError:
        return INVALID


def get_field(value, *field_path):
    for name in field_path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def whole(value, bits=64):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def as_integer(value, bits=64):
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value.strip()):
        value = int(value.strip())
    if type(value) is float and math.isfinite(value):
        value = int(value)
    return whole(value, bits)


def parse_local_time(text):
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?"
    if not isinstance(text, str) or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def to_camel_case(name):
    return re.sub(r"_(.)", lambda match: match[1].upper(), name)


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def normalize_department(name):
    return name.strip() if isinstance(name, str) else "DESCONOCIDO"


def resolve_party(code, description):
    if code:
        return as_text(code)
    return (
        description.strip() if isinstance(description, str) else "VOTOS BLANCOS/NULOS"
    )

"""Pure-Python reference implementations of the shop event queries."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from itertools import pairwise

from tests.plain.topics import RECORD_KEY, shown
from tests.plain.values import (
    INVALID,
    as_integer,
    as_text,
    group_by,
    parse_local_time,
    get_field,
    parse_json,
    select_fields,
    table,
)

EVENT_COLUMNS = (
    "user_id",
    "event",
    "product",
    "category",
    "city",
    "price",
    "event_time",
)
VIEW = "VIEW_PRODUCT"
CART = "ADD_CART"
PURCHASE = "PURCHASE"
HOUR = timedelta(hours=1)


@cache
def judged(folder):
    rows = []
    for record in table(folder, "shop_event_log"):
        payload = parse_json(record["msg_value"])
        row = {
            name: as_text(get_field(payload, name.removesuffix("_id")))
            for name in EVENT_COLUMNS
        }
        row["price"] = 0 if row["price"] is None else as_integer(payload["price"], 32)
        row["event_time"] = parse_local_time(get_field(payload, "timestamp"))
        errors = {
            "bad_json": payload is INVALID,
            "not_object": not isinstance(payload, dict),
            "no_event": row["event"] is None,
            "bad_price": row["price"] is None,
            "bad_time": row["event_time"] is None,
        }
        rows.append(record | row | {"reason": next(filter(errors.get, errors), None)})
    return rows


@cache
def events(folder):
    valid_rows = (row for row in judged(folder) if not row["reason"])
    return sorted(
        valid_rows, key=lambda row: [row[name] for name in ("event_time", *RECORD_KEY)]
    )


def drop_nulls(rows, *columns):
    return [row for row in rows if all(row[column] is not None for column in columns)]


def filter_by_event_type(rows, *event_types):
    return [row for row in rows if row["event"] in event_types]


def attributable_events(folder):
    return drop_nulls(events(folder), "user_id", "product")


def _count_distinct(rows, name):
    return len({row[name] for row in rows} - {None})


def _sum_prices(rows):
    return sum(row["price"] for row in rows)


def event_parse(folder):
    return [select_fields(row, *RECORD_KEY, *EVENT_COLUMNS) for row in events(folder)]


def event_quarantine(folder):
    rejected = drop_nulls(judged(folder), "reason")
    return [
        select_fields(row, *RECORD_KEY, "appended_at", "reason", "msg_value")
        for row in rejected
    ]


def event_json_publish(folder):
    for row in events(folder):
        message = {name.removesuffix("_id"): row[name] for name in EVENT_COLUMNS[:-1]}
        message["timestamp"] = row["event_time"].isoformat(timespec="seconds")
        text = json.dumps(message, ensure_ascii=False, separators=(",", ":"))
        text = re.sub(
            r"\\u(....)|\\.", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
        )
        yield select_fields(row, *RECORD_KEY) | dict(msg_key=None, msg_value=text)


def event_running_counts(folder):
    event_counts, view_counts = Counter(), Counter()
    for row in events(folder):
        event_counts[row["event"]] += 1
        view_counts[row["product"]] += row["event"] == VIEW
        yield select_fields(row, *RECORD_KEY, "event", "product", "event_time") | dict(
            event_total=event_counts[row["event"]],
            product_views=view_counts[row["product"]] if row["event"] == VIEW else None,
        )


def event_sessions(folder):
    sessions = []
    for user_events in group_by(
        drop_nulls(events(folder), "user_id"), "user_id"
    ).values():
        sessions.append([user_events[0]])
        for previous, row in pairwise(user_events):
            if row["event_time"] - previous["event_time"] > HOUR / 2:
                sessions.append([])
            sessions[-1].append(row)
    for session in sessions:
        yield dict(
            user_id=session[0]["user_id"],
            started_at=session[0]["event_time"],
            ended_at=session[-1]["event_time"],
            events=len(session),
            views=len(filter_by_event_type(session, VIEW)),
            carts=len(filter_by_event_type(session, CART)),
            purchases=len(filter_by_event_type(session, PURCHASE)),
            products=_count_distinct(session, "product"),
            revenue=_sum_prices(filter_by_event_type(session, PURCHASE)),
        )


def event_funnel(folder):
    funnels = defaultdict(lambda: dict(viewers=0, carters=0, buyers=0))
    for (_, product), group in group_by(
        attributable_events(folder), "user_id", "product"
    ).items():
        for step, metric in (
            (VIEW, "viewers"),
            (CART, "carters"),
            (PURCHASE, "buyers"),
        ):
            if not (step_events := filter_by_event_type(group, step)):
                break
            funnels[product][metric] += 1
            group = [
                row
                for row in group
                if row["event_time"] >= step_events[0]["event_time"]
            ]
    for product, counts in funnels.items():
        yield counts | dict(
            product=product, conversion=counts["buyers"] / counts["viewers"]
        )


def top_products_by_city(folder):
    for (city,), group in group_by(
        drop_nulls(filter_by_event_type(events(folder), VIEW), "product"), "city"
    ).items():
        views = Counter(row["product"] for row in group)
        for rank, product in enumerate(
            sorted(views, key=lambda p: (-views[p], p))[:5], 1
        ):
            metrics = dict(views=views[product], city_share=views[product] / len(group))
            yield dict(city=city, place=rank, product=product) | metrics


def revenue_cube(folder):
    purchases = filter_by_event_type(stream_event_enrich(folder), PURCHASE)
    bits = dict(city=4, category=2, weekend=1)
    for grouping_id in range(8):
        dimensions = [name for name, bit in bits.items() if not grouping_id & bit]
        for group in group_by(purchases, *dimensions).values():
            key = (
                dict.fromkeys(bits)
                | select_fields(group[0], *dimensions)
                | {"rolled_up": grouping_id}
            )
            buyers = _count_distinct(group, "user_id")
            yield key | dict(
                purchases=len(group), buyers=buyers, revenue=_sum_prices(group)
            )


def product_navigation_rank(folder):
    views = filter_by_event_type(attributable_events(folder), VIEW)
    edges = Counter(
        (previous["product"], row["product"])
        for user_views in group_by(views, "user_id").values()
        for previous, row in pairwise(user_views)
        if previous["product"] != row["product"]
        and row["event_time"] - previous["event_time"] <= HOUR / 2
    )
    out_degree, in_degree = (
        Counter(edge[end] for edge in edges.elements()) for end in (0, 1)
    )
    products = {row["product"] for row in views}
    scores = {product: 1 / len(products) for product in products}
    for _ in range(20):
        dangling_mass = sum(
            score for product, score in scores.items() if not out_degree[product]
        )
        contribs = {product: dangling_mass / len(products) for product in products}
        for (source, target), weight in edges.items():
            contribs[target] += scores[source] * weight / out_degree[source]
        scores = {
            product: 0.15 / len(products) + 0.85 * contribs[product]
            for product in products
        }
    for name, score in scores.items():
        yield dict(
            product=name,
            score=score,
            moves_in=in_degree[name],
            moves_out=out_degree[name],
        )


def stream_event_filter(folder):
    return filter_by_event_type(event_parse(folder), PURCHASE, CART)


def stream_event_enrich(folder):
    for row in event_parse(folder):
        time = row["event_time"]
        date_parts = dict(
            event_day=time.day, event_month=time.month, weekend=time.isoweekday() > 5
        )
        yield row | date_parts | {"event_hour": time.hour}


def stream_product_views(folder):
    for (product,), views in group_by(
        filter_by_event_type(events(folder), VIEW), "product"
    ).items():
        yield dict(
            product=product, views=len(views), last_viewed_at=views[-1]["event_time"]
        )


def counts_by_type(folder):
    totals = Counter(row["event"] for row in events(folder))
    return [dict(event=event, total=total) for event, total in totals.items()]


def stream_event_counts(folder):
    cutoff = datetime(2025, 10, 6)
    cutoff_counts = Counter(
        row["event"] for row in events(folder) if row["appended_at"] < cutoff
    )
    return [
        row | {"total_at_stop": cutoff_counts[row["event"]]}
        for row in counts_by_type(folder)
    ]


def stream_hourly_activity(folder):
    hourly = (
        row
        | {"hour_start": row["event_time"].replace(minute=0, second=0, microsecond=0)}
        for row in events(folder)
    )
    for group in group_by(hourly, "hour_start", "city", "event").values():
        on_time = [
            row for row in group if row["appended_at"] <= row["hour_start"] + 2 * HOUR
        ]
        metrics = dict(
            on_time=len(on_time),
            amount=_sum_prices(on_time),
            late=len(group) - len(on_time),
        )
        yield select_fields(group[0], "hour_start", "city", "event") | metrics


def stream_event_dedup(folder):
    groups = group_by(events(folder), "topic", *EVENT_COLUMNS).values()
    return [select_fields(group[0], "topic", *EVENT_COLUMNS) for group in groups]


def carts(folder):
    for group in group_by(attributable_events(folder), "user_id", "product").values():
        for cart in filter_by_event_type(group, CART):
            delays = (
                row["event_time"] - cart["event_time"]
                for row in filter_by_event_type(group, PURCHASE)
            )
            yield cart | {
                "bought": any(timedelta(0) <= delay <= HOUR for delay in delays)
            }


def stream_cart_abandonment(folder):
    max_event_time = max(
        (row["event_time"] for row in attributable_events(folder)), default=None
    )
    for cart in carts(folder):
        if not cart["bought"]:
            status = (
                "abandoned" if max_event_time - cart["event_time"] > HOUR else "open"
            )
            fields = select_fields(
                cart, *RECORD_KEY, "user_id", "product", "price", "event_time"
            )
            yield fields | {"status": status}


def shop_event_stream(folder):
    templates = {
        "RECIBIDO": "{event} | {product} | {user_id}",
        "FILTRADO": "{event} | {product} | {user_id}",
        "TRANSFORMADO": "{event} | hora={event_hour} dia={event_day} mes={event_month}"
        " finDeSemana={weekend}",
        "CONTEO_EVENTOS": "{event} = {event_total}",
        "PRODUCTO_ACTIVO": "{product} = {product_views} visualizaciones",
    }
    sink_filters = {"FILTRADO": (PURCHASE, CART), "PRODUCTO_ACTIVO": (VIEW,)}
    line_counts = Counter()
    for row, totals in zip(
        stream_event_enrich(folder), event_running_counts(folder), strict=True
    ):
        values = {name: shown(value) for name, value in (row | totals).items()}
        values["weekend"] = json.dumps(row["weekend"])
        for sink, template in templates.items():
            if sink not in sink_filters or row["event"] in sink_filters[sink]:
                line_counts[sink, f"{sink} | {template.format_map(values)}"] += 1
    return [
        dict(line=line, sink=sink, times=count)
        for (sink, line), count in line_counts.items()
    ]

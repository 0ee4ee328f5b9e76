"""Results service clients that fetch over HTTP from the executors or replay recorded responses."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, lru_cache, partial
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import HTTPCookieProcessor, OpenerDirector, Request, build_opener

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    dense_rank,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tallymill.functions.paths import DETAILS, landing_path, request_route
from tallymill.operators.joins import union_all
from tallymill.sources.schemas import INT, TEXT, TIME, extend_schema
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import broadcast_if_few_rows

_RESPONSE_FIELDS = {
    "fetched_at": TIME,
    "status": INT,
    "content_type": TEXT,
    "headers": TEXT,
    "body": TEXT,
}
_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)
_RESPONSES_PER_BATCH = 200


class Service(Protocol):
    """Interface for fetching documents from the results service."""

    @property
    def is_live(self) -> bool:
        """Whether requests hit a live service, in which case responses must be saved promptly."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add response columns to each (``id_eleccion``, ``path``, ``attempt``) request.

        The added columns are ``response_id``, ``url``, ``fetched_at``, ``status``,
        ``content_type``, ``headers`` and ``body``. The status is null if there was no response.
        """


@dataclass(frozen=True)
class ElectionServices:
    """One service per election, since page and detail URLs don't identify the election."""

    services: Mapping[int, Service]

    def __post_init__(self):
        services = self.services.values()
        base_urls = [
            svc.base_url.rstrip("/") for svc in services if isinstance(svc, HttpService)
        ]
        if len(set(base_urls)) < len(base_urls):
            raise ValueError("each election needs a service of its own")

    @property
    def is_live(self) -> bool:
        """Whether any of the services is live."""
        return any(service.is_live for service in self.services.values())

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Route each request to its election's service."""
        return union_all(
            service.fetch(requests.where(col("id_eleccion") == election_id))
            for election_id, service in self.services.items()
        )


def _build_cookie_opener() -> OpenerDirector:
    return build_opener(HTTPCookieProcessor())


@dataclass(frozen=True)
class HttpService:
    """HTTP client for one election, with fixed concurrency and a delay after each request."""

    base_url: str
    connections: int = 8
    pause_seconds: float = 0.05
    timeout_seconds: float = 30
    attempts: int = 3
    headers: Mapping[str, str] = field(
        default_factory=lambda: {"Accept": "application/json"}
    )
    new_opener: Callable[[], OpenerDirector] = _build_cookie_opener

    is_live = True

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch every requested document. A retried task refetches only its own partition."""
        if requests.select("id_eleccion").distinct().count() > 1:
            raise ValueError("each election needs a service of its own")
        route = request_route(col("path"), col("id_eleccion"))
        with_url_df = requests.withColumn(
            "url", concat(lit(self.base_url.rstrip("/")), route)
        )
        response_id = when(
            isnotnull("status"), xxhash64("id_eleccion", "path", "attempt")
        )
        return (
            with_url_df.repartition(self.connections, "url")
            .sortWithinPartitions("url")
            .mapInPandas(
                self._answer_all, extend_schema(with_url_df.schema, **_RESPONSE_FIELDS)
            )
            .withColumn("response_id", response_id)
        )

    def _answer_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Two formats of a district code can map to the same URL, so cache to fetch it only once.
        fetch_url = lru_cache(1)(partial(self._answer, self.new_opener()))
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                chunk = batch.iloc[start : start + _RESPONSES_PER_BATCH]
                responses = list(map(fetch_url, chunk["url"]))
                yield chunk.join(
                    pd.DataFrame(responses, chunk.index, list(_RESPONSE_FIELDS))
                )

    def _answer(self, opener: OpenerDirector, url: str) -> tuple:
        """Fetch with exponential backoff until the status is non-retryable or attempts run out."""
        for attempt in range(self.attempts):
            try:
                status, *content = self._ask(opener, url)
            except (OSError, HTTPException) as error:
                status, content = None, [None, None, repr(error)]
            time.sleep(self.pause_seconds * 4**attempt)
            if status not in _RETRYABLE_STATUSES:
                break
        return datetime.now(), status, *content

    def _ask(self, opener: OpenerDirector, url: str) -> tuple:
        request = Request(url, headers=dict(self.headers))
        try:
            response = opener.open(request, timeout=self.timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            body = response.read().decode("utf-8", "replace")
            return (
                response.status,
                response.headers.get("Content-Type"),
                str(dict(response.headers)),
                body,
            )


@dataclass(frozen=True)
class RecordedService:
    """Service that replays a crawl from recorded responses, without network access or delays."""

    responses: DataFrame

    is_live = False

    @property
    def _with_paths(self) -> DataFrame:
        return self.responses.withColumn("path", landing_path(col("url")))

    @cached_property
    def _without_details(self) -> DataFrame:
        """Non-detail responses. Details are most of the data; only the last crawl level uses them."""
        return materialize(
            self._with_paths.where(~DETAILS.holds(col("path"))), "recording"
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Match the nth attempt for each election and path to its nth recorded response."""
        join_keys = ["id_eleccion", "path"]
        window = Window.partitionBy(*join_keys).orderBy("fetched_at", "response_id")
        attempt = dense_rank().over(window)
        is_detail = DETAILS.holds(col("path"))
        max_attempt, needs_details = requests.agg(
            F.max("attempt"), bool_or(is_detail)
        ).first()
        responses_df = self._with_paths if needs_details else self._without_details
        matched_df = (
            responses_df.join(
                broadcast_if_few_rows(requests.select(*join_keys)),
                join_keys,
                "left_semi",
            )
            .select(
                *join_keys,
                attempt.alias("attempt"),
                "response_id",
                "url",
                *_RESPONSE_FIELDS,
            )
            .where(col("attempt") <= (max_attempt or 0))
            .dropDuplicates([*join_keys, "attempt"])
        )
        return requests.join(matched_df, [*join_keys, "attempt"], "left")

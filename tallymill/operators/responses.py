"""Extract JSON from raw HTTP responses and report on failed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    length,
    max_by,
    min_by,
    regexp_extract,
    size,
    substring,
    translate,
    try_variant_get,
    when,
)

from tallymill.functions import paths
from tallymill.functions.json_values import (
    with_column_evaluated_once,
    is_valid_json,
    strip_line,
    typed_value,
    with_json_struct,
)
from tallymill.functions.markup import decode_entities, is_app_shell
from tallymill.functions.text import (
    OPTIONAL_WHITESPACE,
    empty_to_null,
    null_to_empty,
    strip,
)
from tallymill.operators.details import FILE_KEY, decode_detail
from tallymill.operators.ordering import (
    SEQUENCE,
    first_per_key,
    sequenced,
    with_running,
)
from tallymill.sources.schemas import LANDING

# Truncation limits for a quarantined body: the debugging excerpt and the listing preview.
BODY_HEAD_CHARS = 8000
PREVIEW_CHARS = 160

MIN_OUTAGE_FAILURES = 3

_ATTEMPT_ORDER = ("fetched_at", "response_id")
# The atomic group stops backtracking at the first opening tag, so unclosed tags are scanned once.
_FIRST_PRE = r"(?is)\A(?>.*?<pre)[^>]*+>(.*?)</pre>"
_TRAILING_ENVELOPE = (
    rf'(?s)\{{"success"{OPTIONAL_WHITESPACE}:{OPTIONAL_WHITESPACE}(?:true|false).*'
)
_NON_EMPTY_OBJECT = r'\A\{\s*"'


def extract_documents(responses: DataFrame) -> DataFrame:
    """Apply ``with_document`` and deduplicate by ``response_id``, keeping the earliest fetch."""
    return first_per_key(with_document(responses), ["response_id"], "fetched_at")


def with_document(responses: DataFrame, envelope_schema: str = "") -> DataFrame:
    """Add each response's ``outcome``, a ``good`` flag and, if valid, its JSON ``document``.

    The JSON is taken from the whole body (direct), the first ``<pre>`` block (pre) or an envelope
    after log text (trailing). Only the first matching location is parsed, with no fallback if it
    is invalid (bad_json). Other outcomes are http_error, app_html and no_json. If
    ``envelope_schema`` is given (see ``with_json_struct``), the parse that validates the document
    also adds those fields as an ``envelope`` struct.
    """
    text = col("text")
    found_in = col("found_in")
    candidate = col("candidate")
    is_http_ok = col("status") == 200
    body = when(is_http_ok, null_to_empty(col("body")))
    decoded = responses.withColumn("decoded", decode_entities(body))
    classified = decoded.withColumn("text", strip_line(col("decoded"))).withColumn(
        "found_in",
        when(~is_http_ok, "http_error")
        .when(text.startswith("{") | text.startswith("["), "direct")
        .when(text.rlike(_FIRST_PRE), "pre")
        .when(is_app_shell(text), "app_html")
        .when(text.endswith("}") & text.rlike(_TRAILING_ENVELOPE), "trailing")
        .otherwise("no_json"),
    )
    pre_content = when(found_in == "pre", regexp_extract(text, _FIRST_PRE, 1))
    extracted = with_column_evaluated_once(
        classified,
        "candidate",
        when(found_in == "direct", text)
        .when(found_in == "trailing", regexp_extract(text, _TRAILING_ENVELOPE, 0))
        .otherwise(strip(decode_entities(pre_content))),
    )
    valid = col("valid")
    is_valid = is_valid_json(candidate)
    output_cols = responses.columns
    if envelope_schema:
        extracted = with_json_struct(extracted, "envelope", candidate, envelope_schema)
        is_valid = isnotnull("envelope") | is_valid
        output_cols = [*output_cols, "envelope"]
    return with_column_evaluated_once(extracted, "valid", is_valid).select(
        *output_cols,
        when(candidate.isNotNull() & ~valid, "bad_json")
        .otherwise(found_in)
        .alias("outcome"),
        when(valid, candidate).alias("document"),
        valid.alias("good"),
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Apply ``with_document`` and validate each payload against its request type (``tipo``).

    The outcome is ``landed`` if the data has the expected shape: an array, whose size is added as
    ``entries``, or a non-empty object for detail and calendar requests. Any other shape gives
    ``no_data``, and a missing response gives ``no_answer``.
    """
    request_type = col("tipo")
    data = col("envelope.data")
    expects_object = request_type.isin("detalle", "fecha")
    items = when(
        request_type == "listado", try_variant_get(data, "$.content", "array<variant>")
    )
    entry_count = array_size(
        items.when(~expects_object, data.try_cast("array<variant>"))
    )
    has_fields = expects_object & (size(data.try_cast("map<string, variant>")) > 0)
    outcome = (
        when(isnull("status"), "no_answer")
        .when(isnull("document"), col("outcome"))
        .when(entry_count.isNotNull() | has_fields, "landed")
        .otherwise("no_data")
    )
    parsed = with_document(responses, "data VARIANT")
    return parsed.withColumns({"outcome": outcome, "entries": entry_count}).drop(
        "envelope"
    )


def quarantine_records(extracted: DataFrame) -> DataFrame:
    """Build a debugging record, with a raw body excerpt, for each response without a document."""
    body = null_to_empty(col("body"))
    return extracted.where(~col("good")).select(
        "response_id",
        "id_eleccion",
        "worker_id",
        "url",
        "status",
        "content_type",
        "headers",
        col("outcome").alias("reason"),
        substring(body, 1, BODY_HEAD_CHARS).alias("body_head"),
        translate(substring(body, 1, PREVIEW_CHARS), "\n", " ").alias("preview"),
        length(body).alias("body_chars"),
    )


def first_successful_responses(extracted: DataFrame) -> DataFrame:
    """Return the earliest response with a non-empty JSON object per election and ``path``."""
    successful = extracted.where(
        isnotnull("path") & col("document").rlike(_NON_EMPTY_OBJECT)
    )
    return first_per_key(successful.select(*LANDING.names), FILE_KEY, *_ATTEMPT_ORDER)


def decode_details(documents: DataFrame, text: str) -> DataFrame:
    """Replace the JSON column named by ``text`` with ``success``, ``message`` and typed ``data``.

    ``data`` is null unless that field of the detail document is a non-empty object.
    """
    envelope_schema = "success VARIANT, message STRING, data VARIANT"
    data = col("envelope.data")
    has_fields = size(data.try_cast("map<string, variant>")) > 0
    parsed = with_json_struct(documents, "envelope", col(text), envelope_schema)
    decoded = parsed.withColumns(
        {
            "success": typed_value(col("envelope.success"), "boolean"),
            "message": col("envelope.message"),
        }
    )
    detail = when(has_fields, decode_detail(data))
    return with_column_evaluated_once(decoded, "data", detail).drop("envelope", text)


def refreshed_details(responses: DataFrame) -> DataFrame:
    """Return the latest detail fetched for each acta, using the landed file schema."""
    acta_id = empty_to_null(regexp_extract("url", r"/backend/actas/([0-9]+)\z", 1))
    documents = extract_documents(responses.where(acta_id.isNotNull())).select(
        paths.DETAILS.path(acta_id).alias("path"),
        "id_eleccion",
        "worker_id",
        col("fetched_at").alias("modified_at"),
        "response_id",
        "document",
    )
    decoded = decode_details(documents, "document").where(isnotnull("data"))
    latest = first_per_key(decoded, FILE_KEY, desc("modified_at"), desc("response_id"))
    return latest.drop("response_id")


def _with_running_success_count(extracted: DataFrame, keys: list[str]) -> DataFrame:
    attempts = extracted.select(
        "id_eleccion", "worker_id", "url", "status", "good", *_ATTEMPT_ORDER
    )
    ordered = sequenced(attempts, *keys, *_ATTEMPT_ORDER)
    return with_running(ordered, keys, "good_so_far", col("good").cast("int"))


def retries(extracted: DataFrame) -> DataFrame:
    """Summarize attempts, failures and the time of the first success per election and URL."""
    keys = ["id_eleccion", "url"]
    is_success = col("good")
    return (
        _with_running_success_count(extracted, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("attempts"),
            count_if(~is_success).alias("failures"),
            F.min("fetched_at").alias("first_at"),
            F.min(when(is_success, col("fetched_at"))).alias("first_good_at"),
            count_if(col("good_so_far") == 0).alias("failures_before"),
            max_by("status", SEQUENCE).alias("last_status"),
            bool_or(is_success).alias("resolved"),
        )
    )


def outages(extracted: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES) -> DataFrame:
    """Find each worker's runs of at least ``min_failures`` failures and their recovery times."""
    keys = ["id_eleccion", "worker_id"]
    is_success = col("good")
    # Consecutive failures and the success that ends them share the same count of prior successes.
    prior_successes = (col("good_so_far") - is_success.cast("int")).alias("run")
    return (
        _with_running_success_count(extracted, keys)
        .groupBy(*keys, prior_successes)
        .agg(
            min_by("response_id", SEQUENCE).alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max(when(~is_success, col("fetched_at"))).alias("ended_at"),
            count_if(~is_success).alias("failures"),
            count_distinct(when(~is_success, col("url"))).alias("urls"),
            F.max(when(is_success, col("fetched_at"))).alias("recovered_at"),
        )
        .where(col("failures") >= min_failures)
        .drop("run")
    )

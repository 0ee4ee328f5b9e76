"""Land raw HTTP responses, quarantine unusable ones and upsert refreshed details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnull, struct, when

from tallymill.functions.paths import landing_path
from tallymill.functions.text import null_to_zero
from tallymill.operators import details, responses
from tallymill.operators.details import FILE_KEY
from tallymill.sources.outputs import QUARANTINE, Output
from tallymill.sources.schemas import TABLES
from tallymill.sources.scratch import materialize
from tallymill.sources.sizing import repartition_if_small
from tallymill.sources.tables import read_table

DOCUMENTS = "documents"
DETAILS = "details"


def _filter_new_rows(
    df: DataFrame, output: Output, table: str, *keys: str
) -> DataFrame:
    existing = output.appended(table, df.schema)
    return df.join(existing, list(keys), "left_anti").select(*df.columns)


def land_responses(raw_responses: DataFrame, output: Output) -> DataFrame:
    """Append documents that haven't landed yet, quarantine failures and return all documents.

    Documents are stored as rows of one table, keyed by election and path, not as separate files.
    """
    extracted = responses.extract_documents(raw_responses).withColumns(
        {"path": landing_path(col("url")), "body": when(~col("good"), col("body"))}
    )
    extracted = materialize(extracted, "responses")
    landings = responses.first_successful_responses(extracted)
    failures = responses.quarantine_records(extracted)
    with output.publish() as version:
        version.write_all(
            {
                DOCUMENTS: _filter_new_rows(landings, output, DOCUMENTS, *FILE_KEY),
                QUARANTINE: _filter_new_rows(
                    failures, output, QUARANTINE, "response_id"
                ),
            }
        )
    return output.appended(DOCUMENTS, landings.schema)


def quarantine_responses(raw_responses: DataFrame, output: Output) -> DataFrame:
    """Append failed responses that aren't quarantined yet and return all quarantine records."""
    failures = responses.quarantine_records(responses.extract_documents(raw_responses))
    with output.publish() as version:
        version.write(
            QUARANTINE, _filter_new_rows(failures, output, QUARANTINE, "response_id")
        )
    return output.appended(QUARANTINE, failures.schema)


def refresh_details(
    acta_details: DataFrame, raw_responses: DataFrame, output: Output
) -> DataFrame:
    """Upsert details by election and path, and publish them with the merge action in ``accion``.

    A response replaces an existing detail only if it was fetched after that detail was written.
    """
    schema = TABLES["acta_details"]
    payload = struct(*(name for name in schema.names if name not in FILE_KEY))
    existing = details.latest_details(
        acta_details.unionByName(output.latest(DETAILS, schema))
    )
    updates = responses.refreshed_details(raw_responses).select(
        *FILE_KEY, payload.alias("fresh")
    )
    joined = existing.select(*FILE_KEY, payload.alias("stored")).join(
        updates, list(FILE_KEY), "full"
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(isnull("fresh"), "untouched")
        .when(col("fresh.modified_at") > col("stored.modified_at"), "updated")
        .otherwise("stale")
    )
    latest_payload = when(action.isin("inserted", "updated"), col("fresh")).otherwise(
        col("stored")
    )
    merged = joined.select(
        *FILE_KEY, action.alias("accion"), latest_payload.alias("survivor")
    )
    with output.publish() as version:
        return version.write(DETAILS, merged.select(*FILE_KEY, "accion", "survivor.*"))


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "api_responses"))


def response_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome and the JSON extracted from its body."""
    extracted = responses.extract_documents(_read_raw(spark, data_dir))
    return extracted.select("response_id", "outcome", "document")


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every response that yields no JSON, for debugging."""
    return quarantine_responses(
        _read_raw(spark, data_dir), Output.temporary(spark, "quarantine")
    )


def response_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first usable response for each election and path."""
    return land_responses(
        _read_raw(spark, data_dir), Output.temporary(spark, "landing")
    )


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts and failures per URL, and whether any attempt succeeded."""
    return responses.retries(responses.extract_documents(_read_raw(spark, data_dir)))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which a worker was blocked or the service was down."""
    return responses.outages(responses.extract_documents(_read_raw(spark, data_dir)))


def acta_detail_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refreshed details into the existing ones and summarise each resulting record."""
    merged = refresh_details(
        read_table(spark, data_dir, "acta_details"),
        _read_raw(spark, data_dir),
        Output.temporary(spark, "details"),
    )
    return merged.select(
        *FILE_KEY,
        "accion",
        col("modified_at").alias("version_at"),
        col("data.id").alias("id_acta"),
        col("data.codigoEstadoActa").alias("codigo_estado_acta"),
        null_to_zero(array_size("data.detalle.nvotos")).alias("lineas"),
        details.vote_sum().alias("votos"),
    )

"""Streaming vote totals, where a newer record retracts the one it supersedes.

Each micro-batch is reduced to the latest record per polling table or acta, which is compared with
the record in Spark's state store. Only the deltas are applied to the totals, so the cost of a
batch depends on its own size rather than on the full history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, isnotnull, isnull, lit

from tallymill.functions.text import null_to_zero
from tallymill.functions.votes import department_label
from tallymill.operators import details, topics
from tallymill.operators.details import FILE_KEY
from tallymill.operators.joins import union_all
from tallymill.operators.vote_files import TOTAL_KEY
from tallymill.sources.outputs import QUARANTINE, Output, Version
from tallymill.sources.schemas import BIGINT, TEXT, struct
from tallymill.sources.scratch import cached
from tallymill.sources.tables import stream_log_table, stream_table
from tallymill.streaming.keyed import KeyedTable
from tallymill.streaming.latest import stream_latest_changes
from tallymill.streaming.runner import publish_batches

REPORTED_TOTALS = KeyedTable(
    "totals",
    ["topic", "msg_key"],
    struct(topic=TEXT, msg_key=TEXT, mesas=BIGINT, votos=BIGINT, reportes=BIGINT),
)
LANDED_TOTALS = KeyedTable(
    "totals",
    ["id_eleccion", *TOTAL_KEY],
    struct(
        id_eleccion=BIGINT, departamento=TEXT, partido=TEXT, votos=BIGINT, actas=BIGINT
    ),
    alive="actas > 0",
)


def _write_reported_totals(batch: DataFrame, version: Version) -> None:
    with cached(batch):
        deltas = batch.where(isnull("rejected")).withColumns(
            {
                "mesas": (isnotnull("figure") & isnull("replaced")).cast("int"),
                "votos": null_to_zero("figure.votos") - null_to_zero("replaced.votos"),
                "reportes": col("arrivals"),
            }
        )
        version.write(
            QUARANTINE, batch.where(isnotnull("rejected")).select("rejected.*")
        )
        REPORTED_TOTALS.accumulate(deltas, version)


def total_reports(
    log: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Maintain totals by topic and message key, using each polling table's latest report."""
    records = topics.with_tally(log)
    is_valid = isnotnull("mesa") & isnotnull("votos")
    changes = stream_latest_changes(
        records.where(is_valid),
        keys=["topic", "msg_key", "mesa"],
        order=["appended_at", "partition_no", "offset_no"],
        values=["votos"],
    )
    rejected = records.where(~is_valid).select(F.struct("*").alias("rejected"))
    publish_batches(
        union_all([changes, rejected]), output, _write_reported_totals, every
    )
    return REPORTED_TOTALS.read(output)


def _compute_deltas(changes: DataFrame) -> DataFrame:
    """Compute vote and acta count deltas per file and party, negating superseded copies."""
    signed_versions = explode(create_map(lit(1), "figure", lit(-1), "replaced"))
    signed_df = changes.select(
        *FILE_KEY, signed_versions.alias("actas", "side")
    ).select("*", "side.*")
    return (
        details.explode_vote_lines(
            signed_df, *FILE_KEY, "actas", "departamento", lines=col("lines")
        )
        .groupBy(*FILE_KEY, *TOTAL_KEY, "actas")
        .agg(F.sum(col("votos") * col("actas")).alias("votos"))
    )


def _write_landed_totals(batch: DataFrame, version: Version) -> None:
    with cached(_compute_deltas(batch)) as deltas:
        LANDED_TOTALS.accumulate(deltas, version)


def total_landings(
    acta_details: DataFrame, output: Output, every: str | None = None
) -> DataFrame:
    """Maintain totals by department and party, using the latest copy of each detail file."""
    copies = details.with_data(acta_details).select(
        *FILE_KEY,
        "modified_at",
        "worker_id",
        department_label(col("data.ubigeoNivel01")).alias("departamento"),
        details.pruned_vote_lines().alias("lines"),
    )
    changes = stream_latest_changes(
        copies,
        FILE_KEY,
        order=["modified_at", "worker_id"],
        values=["departamento", "lines"],
    )
    publish_batches(changes, output, _write_landed_totals, every)
    return LANDED_TOTALS.read(output)


def stream_tally_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tally topics, maintaining reported vote totals per department."""
    log = stream_log_table(spark, data_dir, "tally_log")
    return total_reports(log, Output.temporary(spark, "tallies"))


def stream_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming detail files, maintaining vote totals by department and party."""
    acta_details = stream_table(spark, data_dir, "acta_details")
    return total_landings(acta_details, Output.temporary(spark, "live-count"))

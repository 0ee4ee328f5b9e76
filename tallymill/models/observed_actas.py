"""Predict which actas are held for review ("observed") from their vote counts and scans."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exists

from tallymill.functions.text import null_to_empty
from tallymill.functions.votes import parse_vote_count
from tallymill.models import classifier
from tallymill.operators import details
from tallymill.operators.details import (
    COUNT_SHEET,
    COUNTED,
    FILE_KEY,
    OBSERVED,
    OPENING_SHEET,
)
from tallymill.plans.actas import read_current_details
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize

# One in this many actas, selected by id, is held out for model evaluation.
HOLD_OUT_ONE_IN = 5

# Keyword in a vote line's description that identifies challenged votes.
CHALLENGED = "IMPUGNADOS"


def _is_challenge(line: Column) -> Column:
    return null_to_empty(line["descripcion"]).contains(CHALLENGED) & (
        parse_vote_count(line["nvotos"]) > 0
    )


def _features() -> dict[str, Column]:
    """Return the feature expressions by name.

    Ruling scans are excluded: they are created after the decision and would leak the label.
    """
    votes_cast = col("data.totalVotosEmitidos")
    eligible_voters = col("data.totalElectoresHabiles")
    return {
        "capture": col("data.codigoSolucionTecnologica"),
        "no_totals": votes_cast.isNull(),
        "valid_sum_off": details.vote_sum(parties_only=True)
        != col("data.totalVotosValidos"),
        "cast_sum_off": details.vote_sum() != votes_cast,
        "attendance_off": votes_cast != col("data.totalAsistentes"),
        "too_many_votes": votes_cast > eligible_voters,
        "challenged_votes": exists(details.pruned_vote_lines(), _is_challenge),
        "count_sheet": details.has_scan(COUNT_SHEET),
        "opening_sheet": details.has_scan(OPENING_SHEET),
    }


def score_actas(actas: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict each acta's probability of being observed (``riesgo``), regardless of its status."""
    scored = classifier.with_predicted_probability(
        actas.withColumns(_features()), model, "riesgo"
    )
    return scored.select(*FILE_KEY, "riesgo")


def train(actas: DataFrame, output: Output) -> DataFrame:
    """Train on counted and observed actas, publish the model, and score them, holdout included."""
    status = col("data.codigoEstadoActa")
    features = _features()
    examples = materialize(
        actas.where(status.isin(COUNTED, OBSERVED)).select(
            *FILE_KEY,
            (status == OBSERVED).alias("observada"),
            (col("data.id") % HOLD_OUT_ONE_IN).eqNullSafe(0).alias("held_out"),
            *(expr.alias(name) for name, expr in features.items()),
        ),
        "acta-examples",
    )
    model = classifier.fit(examples.where("NOT held_out"), "observada", list(features))
    scored = classifier.with_predicted_probability(examples, model, "riesgo").drop(
        *features
    )
    metrics = classifier.quality(scored.where("held_out"), "observada", "riesgo")
    classifier.publish(model, metrics, output)
    return scored


def observed_acta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the observed-acta model and return each acta's predicted risk and actual label."""
    return train(
        read_current_details(spark, data_dir), Output.temporary(spark, "acta-model")
    )

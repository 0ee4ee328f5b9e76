"""Train, score, evaluate and persist logistic regression models on low-cardinality features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from tallymill.operators.joins import union_all
from tallymill.session import run_concurrently
from tallymill.sources.outputs import Output

MODEL_TABLE = "model"
QUALITY_TABLE = "quality"

_NUM_HASHED_FEATURES = 1 << 12
_REGULARIZATION = 1e-3
_SCORE_DIGITS = 6
_CURVE_DIGITS = 4


def fit(examples: DataFrame, label: str, features: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression for a boolean label. Null feature values are ignored.

    Identical examples are aggregated into one weighted row, so the input is scanned once regardless
    of the number of optimizer iterations. One all-null placeholder example per class keeps the
    problem solvable even if the input is empty or missing a class.
    """
    aggregated = examples.groupBy(
        *features, col(label).cast("double").alias("label")
    ).count()
    placeholders = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(1).alias("count")
    )
    # Sort the rows so that floating-point sums, and therefore the model, are deterministic.
    weighted = union_all([aggregated, placeholders]).orderBy(
        *features, "label", "count"
    )
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="hashed",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            featuresCol="hashed",
            weightCol="count",
            probabilityCol="chances",
            regParam=_REGULARIZATION,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted)


def with_predicted_probability(
    df: DataFrame, model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    probability = F.round(vector_to_array(col("chances"))[1], _SCORE_DIGITS)
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def quality(scored: DataFrame, label: str, probability_col: str) -> DataFrame:
    """Return one row of metrics: example count, positive count, ROC AUC and Brier score."""
    error = col(probability_col) - col(label).cast("double")
    # Rounding to four digits caps the curve at 10,001 points, few enough for a single partition.
    score_bins = scored.groupBy(
        F.round(probability_col, _CURVE_DIGITS).alias("score")
    ).agg(
        count_if(label).alias("positives"),
        count_if(~col(label)).alias("negatives"),
        F.sum(error * error).alias("squared_error"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("score")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return score_bins.withColumn("pairs_won", col("positives") * negatives_below).agg(
        (positives + negatives).alias("examples"),
        positives.alias("positives"),
        try_divide(F.sum("pairs_won"), positives.cast("double") * negatives).alias(
            "roc_area"
        ),
        try_divide(F.sum("squared_error"), positives + negatives).alias("brier_score"),
    )


def publish(model: PipelineModel, metrics: DataFrame, output: Output) -> None:
    """Publish a model together with its evaluation metrics."""
    with output.publish() as version:
        run_concurrently(
            output.spark,
            lambda: model.save(version.path(MODEL_TABLE)),
            lambda: version.write(QUALITY_TABLE, metrics),
        )


def load(output: Output) -> PipelineModel:
    """Load the latest published model."""
    return PipelineModel.load(output.versions()[-1].path(MODEL_TABLE))

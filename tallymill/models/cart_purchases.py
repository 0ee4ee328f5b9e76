"""Predict whether an add-to-cart event converts to a purchase within an hour."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, log2

from tallymill.functions.clock import is_weekend, minutes, timestamp_ntz_literal
from tallymill.models import classifier
from tallymill.operators import shopping
from tallymill.operators.events import (
    CART,
    PURCHASE,
    RECORD_KEY,
    filter_attributable_events,
    is_event,
)
from tallymill.operators.joins import join_salted
from tallymill.operators.shopping import PURCHASE_WINDOW_MINUTES, SHOPPER_KEY
from tallymill.plans.shop import read_events
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize

TRAINING_CUTOFF = datetime(2025, 10, 13)
FEATURES = ("price_level", "no_price", "weekend", "buying_habit")

# Smooth each user's conversion rate with a prior of this many carts, half of them purchased.
_PRIOR_CARTS = 6


def _quantize(value: Column, steps_per_unit: int) -> Column:
    return F.round(value * steps_per_unit) / steps_per_unit


def _count_on_prior_days(event_type: str) -> Column:
    daily_count = count_if(is_event(event_type))
    return (
        F.sum(daily_count).over(Window.partitionBy("user_id").orderBy("day"))
        - daily_count
    )


def cart_features(orders: DataFrame) -> DataFrame:
    """Build features for each cart event from its own fields and the user's prior days."""
    with_day = orders.withColumn("day", col("event_time").cast("date"))
    purchases = _count_on_prior_days(PURCHASE)
    carts = _count_on_prior_days(CART)
    conversion_rate = least(
        (purchases + _PRIOR_CARTS / 2) / (carts + _PRIOR_CARTS), lit(1.0)
    )
    rates = with_day.groupBy("user_id", "day").agg(
        _quantize(conversion_rate, 20).alias("buying_habit")
    )
    return join_salted(
        with_day.where(is_event(CART)), rates, ["user_id", "day"], RECORD_KEY
    ).select(
        *RECORD_KEY,
        *SHOPPER_KEY,
        "event_time",
        _quantize(log2("price"), 8).alias("price_level"),
        (col("price") <= 0).alias("no_price"),
        is_weekend(col("event_time")).alias("weekend"),
        "buying_habit",
    )


def _build_orders(events: DataFrame) -> DataFrame:
    orders = (
        filter_attributable_events(events)
        .where(is_event(CART, PURCHASE))
        .drop("category", "city")
    )
    return materialize(orders, "orders")


def score_carts(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict the purchase ``probability`` for every cart event."""
    scored = classifier.with_predicted_probability(
        cart_features(_build_orders(events)), model, "probability"
    )
    return scored.select(*RECORD_KEY, *SHOPPER_KEY, "probability")


def train(events: DataFrame, training_cutoff: datetime, output: Output) -> DataFrame:
    """Train on events before the cutoff, publish the model, and score carts from the cutoff on."""
    orders = _build_orders(events)
    features = materialize(cart_features(orders), "cart-features")
    carts = materialize(
        shopping.with_purchase_flag(features, shopping.purchase_coverage(orders)),
        "carts",
    )
    event_time = col("event_time")
    cutoff = timestamp_ntz_literal(training_cutoff)
    # Exclude the last hour's carts to avoid leakage: their labels depend on post-cutoff events.
    training_carts = carts.where(event_time < cutoff - minutes(PURCHASE_WINDOW_MINUTES))
    model = classifier.fit(training_carts, "bought", FEATURES)
    scored = classifier.with_predicted_probability(
        carts.where(event_time >= cutoff), model, "probability"
    )
    classifier.publish(
        model, classifier.quality(scored, "bought", "probability"), output
    )
    return scored.select(*RECORD_KEY, *SHOPPER_KEY, "bought", "probability")


def cart_purchase_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train the cart conversion model and score carts added at or after the training cutoff."""
    orders = read_events(spark, data_dir, CART, PURCHASE)
    return train(orders, training_cutoff, Output.temporary(spark, "cart-model"))

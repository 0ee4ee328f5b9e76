"""Recommend new products based on each user's category affinity.

A product's score is proportional to the probability that the user interacts with it next: the
user's interaction count in its category, smoothed toward the global distribution, times the
product's share of that category's interactions. The ranking within a category is the same for all
users, so a user's exact top-k unseen products are among the top-ranked products in their
categories and overall. This avoids both a user-product cross join and a product self-join.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    mode,
    sequence,
    when,
)

from tallymill.functions.clock import timestamp_ntz_literal
from tallymill.functions.text import null_to_empty, null_to_zero
from tallymill.operators.events import (
    CART,
    PURCHASE,
    VIEW,
    filter_attributable_events,
    is_event,
)
from tallymill.operators.joins import join_lookup, union_all
from tallymill.operators.ordering import SEQUENCE, sequenced, top_per_key, with_running
from tallymill.operators.shopping import SHOPPER_KEY
from tallymill.plans.shop import event_parse
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize

RECOMMENDATIONS = "recommendations"
QUALITY = "quality"

TRAINING_ENDS = datetime(2025, 10, 13)
PLACES = 5

# Smoothing prior: pseudo-interactions added per user, following the global distribution.
_PRIOR_CONTACTS = 4


def _product_popularity(train_df: DataFrame) -> DataFrame:
    """Return each product's category, ``users`` count, category rank and overall rank."""
    products = train_df.groupBy("product").agg(
        null_to_empty(mode("category", deterministic=True)).alias("category"),
        count("*").alias("users"),
    )
    ranked = sequenced(products, desc("users"), "product")
    ranked = with_running(ranked, ["category"], "category_rank", lit(1))
    return materialize(
        with_running(ranked, [], "overall_rank", lit(1)).drop(SEQUENCE), "charts"
    )


def _candidates(train_df: DataFrame, places: int) -> DataFrame:
    """Return each user's unseen candidate products with their ``score`` and ``overall_rank``."""
    popularity = _product_popularity(train_df)
    category_totals = popularity.groupBy("category").agg(
        F.sum("users").alias("category_users")
    )
    seen_counts = (
        join_lookup(train_df.drop("category"), popularity, ["product"], ["user_id"])
        .groupBy("user_id", "category")
        .agg(count("*").alias("known"))
    )
    profiles = materialize(
        join_lookup(seen_counts, category_totals, ["category"], ["user_id"]), "tastes"
    )
    user_totals = profiles.groupBy("user_id").agg(F.sum("known").alias("known"))

    def get_top_products(
        user_counts: DataFrame, rank_col: str, *partition_cols: str
    ) -> DataFrame:
        ranks = explode(sequence(lit(1), col("known") + places)).alias(rank_col)
        lookup_keys = user_counts.select("user_id", *partition_cols, ranks)
        return join_lookup(
            lookup_keys, popularity, [*partition_cols, rank_col], ["user_id"]
        )

    affinity = null_to_zero(col("known") / col("category_users"))
    prior = _PRIOR_CONTACTS / popularity.agg(F.sum("users")).scalar()
    return (
        get_top_products(profiles, "category_rank", "category")
        .unionByName(get_top_products(user_totals, "overall_rank"))
        .distinct()
        .join(train_df, list(SHOPPER_KEY), "left_anti")
        .join(profiles, ["user_id", "category"], "left")
        .select(
            *SHOPPER_KEY,
            "overall_rank",
            (col("users") * (affinity + prior)).alias("score")
        )
    )


def _count_hits(
    recs_by_metric: dict[str, DataFrame], holdout_df: DataFrame
) -> DataFrame:
    """Count, per strategy, the users who interacted with a recommendation in the holdout set."""
    all_recs = union_all(
        df.withColumn(name, col("user_id")) for name, df in recs_by_metric.items()
    )
    hits = all_recs.join(holdout_df, list(SHOPPER_KEY), "left_semi")
    return hits.agg(*(count_distinct(name).alias(name) for name in recs_by_metric))


def recommend(
    events: DataFrame, training_cutoff: datetime, output: Output, places: int = PLACES
) -> DataFrame:
    """Publish each user's top unseen products, with hit counts against a popularity baseline."""
    is_training = col("event_time") < timestamp_ntz_literal(training_cutoff)
    interactions = materialize(
        filter_attributable_events(events)
        .where(is_event(VIEW, CART, PURCHASE))
        .groupBy(*SHOPPER_KEY)
        .agg(
            bool_or(is_training).alias("past"),
            F.min(when(is_training, col("category"))).alias("category"),
        ),
        "contacts",
    )
    candidates = materialize(
        _candidates(interactions.where("past"), places), "candidates"
    )
    recs = top_per_key(
        candidates, ["user_id"], [desc("score"), "product"], places, "place"
    )
    baseline_recs = top_per_key(
        candidates, ["user_id"], ["overall_rank"], places, "place"
    )
    with output.publish() as version:
        recs = version.write(
            RECOMMENDATIONS, recs.select("user_id", "place", "product", "score")
        )
        recs_by_metric = {"hits": recs, "popular_hits": baseline_recs}
        version.write(
            QUALITY, _count_hits(recs_by_metric, interactions.where("NOT past"))
        )
    return recs


def product_recommendations(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_ENDS
) -> DataFrame:
    """Recommend five unseen products per user based on past view, cart and purchase events."""
    output = Output.temporary(spark, "recommendations")
    return recommend(event_parse(spark, data_dir), training_cutoff, output)

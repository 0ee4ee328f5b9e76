"""Clickstream analytics: running totals, sessions, funnels, rankings and cart conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.clock import is_weekend, minutes, period_start, seconds_between
from tallymill.functions.text import null_to_zero
from tallymill.operators.events import (
    CART,
    PURCHASE,
    RECORD_KEY,
    VIEW,
    filter_attributable_events,
    is_event,
)
from tallymill.operators.joins import join_null_safe, join_salted
from tallymill.operators.ordering import (
    SEQUENCE,
    sequenced,
    top_per_key,
    with_previous,
    with_running,
)
from tallymill.sources.scratch import cached, materialize

SHOPPER_KEY = ("user_id", "product")
EVENT_ORDER = ("event_time", *RECORD_KEY)

# The session inactivity timeout and the cart-to-purchase attribution window.
VISIT_GAP_MINUTES = 30
PURCHASE_WINDOW_MINUTES = 60

# 2^13 HyperLogLog registers give a standard error of about 1%.
_SKETCH_BITS = 13
# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def running_counts(events: DataFrame) -> DataFrame:
    """Return each event with a running count by event type and, for views, by product."""
    with cached(events.select(*RECORD_KEY, "event", "product", "event_time")) as parsed:
        ordered = sequenced(parsed, *EVENT_ORDER)
    by_type = with_running(ordered, ["event"], "event_total", lit(1))
    by_product = with_running(
        by_type, ["product"], "product_views", when(is_event(VIEW), 1)
    )
    views = when(is_event(VIEW), col("product_views"))
    return by_product.withColumn("product_views", views).drop(SEQUENCE)


def sessions(events: DataFrame) -> DataFrame:
    """Return one row per user session, starting a new session after a gap of over 30 minutes.

    Events in the same 30-minute bucket always share a session, so they are pre-aggregated. The
    window that links buckets then processes at most 48 rows per user and day, regardless of skew.
    """
    event_time = col("event_time")
    counts = {
        "events": F.count("*"),
        "views": count_if(is_event(VIEW)),
        "carts": count_if(is_event(CART)),
        "purchases": count_if(is_event(PURCHASE)),
    }
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    bucket_totals = materialize(
        events.where(isnotnull("user_id"))
        .groupBy(
            "user_id",
            period_start(event_time, VISIT_GAP_MINUTES).alias("slot"),
            "product",
        )
        .agg(
            F.min(event_time).alias("started_at"),
            F.max(event_time).alias("ended_at"),
            *(count.alias(name) for name, count in counts.items()),
            F.sum(when(is_event(PURCHASE), col("price")).otherwise(0)).alias("revenue"),
        ),
        "visit-cells",
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = col("started_at") - lag("ended_at").over(user_window)
    session_ids = (
        bucket_totals.groupBy("user_id", "slot")
        .agg(*time_bounds)
        .withColumn("begins", gap > minutes(VISIT_GAP_MINUTES))
        .select("user_id", "slot", count_if("begins").over(user_window).alias("visit"))
    )
    return (
        bucket_totals.join(session_ids, ["user_id", "slot"])
        .groupBy("user_id", "visit")
        .agg(
            *time_bounds,
            *(F.sum(name).alias(name) for name in counts),
            count_distinct("product").alias("products"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("visit")
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count the users per product who reach each funnel step in order: view, cart, purchase."""
    event_time = col("event_time")
    steps = filter_attributable_events(events).where(is_event(VIEW, CART, PURCHASE))
    steps = materialize(steps.select(*SHOPPER_KEY, "event", event_time), "funnel-steps")
    # A user converts if and only if a cart event falls between the first view and last purchase.
    viewers = (
        steps.groupBy(*SHOPPER_KEY)
        .agg(
            F.min(when(is_event(VIEW), event_time)).alias("first_view"),
            F.max(when(is_event(CART), event_time)).alias("last_cart"),
            F.max(when(is_event(PURCHASE), event_time)).alias("last_purchase"),
        )
        .where(isnotnull("first_view"))
    )
    carts = steps.where(is_event(CART)).distinct()
    buyers = (
        join_salted(carts, viewers, SHOPPER_KEY, ["event_time"])
        .where(event_time.between(col("first_view"), col("last_purchase")))
        .groupBy("product")
        .agg(count_distinct("user_id").alias("buyers"))
    )
    return (
        viewers.groupBy("product")
        .agg(
            F.count("*").alias("viewers"),
            count_if(col("last_cart") >= col("first_view")).alias("carters"),
        )
        .join(buyers, "product", "left")
        .fillna(0, "buyers")
        .withColumn("conversion", col("buyers") / col("viewers"))
    )


def most_viewed_by_city(events: DataFrame, top_n: int) -> DataFrame:
    """Return each city's ``top_n`` most viewed products, with their share of its views."""
    views = (
        events.where(is_event(VIEW) & isnotnull("product"))
        .groupBy("city", "product")
        .agg(F.count("*").alias("views"))
    )
    top_products = top_per_key(
        views, ["city"], [desc("views"), "product"], top_n, "place"
    )
    city_totals = views.groupBy("city").agg(F.sum("views").alias("city_views"))
    share = col("views") / col("city_views")
    return join_null_safe(top_products, city_totals, ["city"]).select(
        "city", "place", "product", "views", share.alias("city_share")
    )


def purchase_cube(events: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and revenue over a cube of city, category and weekend."""
    dimensions = ["city", "category", "weekend"]
    # Pre-aggregate per buyer, since the cube expands each input row eightfold.
    per_buyer = (
        events.where(is_event(PURCHASE))
        .withColumn("weekend", is_weekend(col("event_time")))
        .groupBy(*dimensions, "user_id")
        .agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue"))
    )
    return (
        per_buyer.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("purchases").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
        .select("rolled_up", *dimensions, "purchases", "buyers", "revenue")
    )


def product_reach(events: DataFrame) -> DataFrame:
    """Count views and approximate distinct viewers per product and day.

    Rows with a null ``view_date`` hold the totals across all days.
    """
    # Hash the ID because the sketch ignores empty strings, which are valid user IDs.
    viewer_sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS)
    daily = (
        filter_attributable_events(events)
        .where(is_event(VIEW))
        .groupBy("product", col("event_time").cast("date").alias("day"))
        .agg(F.count("*").alias("views"), viewer_sketch.alias("viewers"))
    )
    return (
        daily.withColumn("view_date", explode(array("day", lit(None))))
        .groupBy("product", "view_date")
        .agg(
            F.sum("views").alias("views"),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("users"),
        )
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Summarize ingestion latency in milliseconds per topic and arrival date."""
    appended_at = col("appended_at")
    delay_ms = floor(seconds_between(col("event_time"), appended_at) * 1000).cast(
        "bigint"
    )
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "delay", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        events.withColumn("delay", delay_ms)
        .groupBy("topic", appended_at.cast("date").alias("arrival_date"))
        .agg(
            F.count("*").alias("events"),
            F.min("delay").alias("min_ms"),
            F.max("delay").alias("max_ms"),
            *(
                estimates[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def product_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from a ``source`` to a ``target`` product in users' consecutive views.

    ``source`` is null unless the previous view was of a different product and within 30 minutes.
    """
    views = (
        filter_attributable_events(events)
        .where(is_event(VIEW))
        .select(*SHOPPER_KEY, *EVENT_ORDER)
    )
    with cached(views):
        ordered = sequenced(views, "user_id", *EVENT_ORDER)
    lagged = with_previous(
        ordered, ["user_id"], "before", struct("product", "event_time")
    )
    switched = (col("before.product") != col("product")) & (
        col("event_time") - col("before.event_time") <= minutes(VISIT_GAP_MINUTES)
    )
    return lagged.groupBy(
        when(switched, col("before.product")).alias("source"),
        col("product").alias("target"),
    ).agg(F.count("*").alias("weight"))


def transition_totals(transitions: DataFrame) -> DataFrame:
    """Count the incoming and outgoing transitions of every viewed product."""
    endpoints = transitions.select(
        when(isnotnull("source"), col("weight")).alias("weight"),
        posexplode(array("target", "source")).alias("end", "product"),
    )
    return (
        endpoints.where(isnotnull("product"))
        .groupBy("product")
        .agg(
            null_to_zero(F.sum(when(col("end") == 0, col("weight")))).alias("moves_in"),
            null_to_zero(F.sum(when(col("end") == 1, col("weight")))).alias(
                "moves_out"
            ),
        )
    )


def _cart_hour(timestamp: Column) -> Column:
    return period_start(timestamp, PURCHASE_WINDOW_MINUTES)


def purchase_coverage(events: DataFrame) -> DataFrame:
    """Compute the time bounds within which carts convert, per user, product and hourly bucket.

    A purchase's one-hour lookback window spans two buckets: its own ``until`` the purchase time,
    and the previous one ``since`` an hour earlier. Two bounds per bucket cover any number of
    purchases, so carts can be matched with a many-to-one equi-join.
    """
    end = col("event_time")
    start = end - minutes(PURCHASE_WINDOW_MINUTES)
    null_ts = lit(None).cast("timestamp_ntz")

    def build_bounds(timestamp: Column, until: Column, since: Column) -> Column:
        hour = _cart_hour(timestamp).alias("hour")
        return struct(hour, until.alias("until"), since.alias("since"))

    bounds = array(build_bounds(end, end, null_ts), build_bounds(start, null_ts, start))
    purchases = filter_attributable_events(events).where(is_event(PURCHASE))
    return merge_coverage(purchases.select(*SHOPPER_KEY, inline(bounds)))


def merge_coverage(coverage: DataFrame) -> DataFrame:
    """Merge purchase coverage into one row per user, product and hour."""
    return coverage.groupBy(*SHOPPER_KEY, "hour").agg(
        F.max("until").alias("until"), F.min("since").alias("since")
    )


def with_cart_hour(carts: DataFrame) -> DataFrame:
    """Add the ``hour`` bucket used as a join key against purchase coverage."""
    return carts.withColumn("hour", _cart_hour(col("event_time")))


def with_purchase_flag(carts: DataFrame, coverage: DataFrame) -> DataFrame:
    """Flag each cart event as ``bought`` if the user purchased the product within the next hour."""
    event_time = col("event_time")
    joined = join_salted(
        with_cart_hour(carts), coverage, [*SHOPPER_KEY, "hour"], RECORD_KEY, "left"
    )
    bought = ((event_time <= col("until")) | (event_time >= col("since"))).eqNullSafe(
        True
    )
    return joined.select(*carts.columns, bought.alias("bought"))

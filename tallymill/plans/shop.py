"""Batch jobs and reports over the shop's event topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tallymill.operators import events, shopping
from tallymill.operators.events import PURCHASE, RECORD_KEY, VIEW
from tallymill.operators.graphs import page_rank
from tallymill.sources.outputs import QUARANTINE, Output
from tallymill.sources.schemas import LOG_RECORD, TEXT, extend_schema
from tallymill.sources.scratch import materialize, create_run_folder
from tallymill.sources.sizing import repartition_if_small
from tallymill.sources.tables import read_table
from tallymill.sources.topics import append_records, read_topic_folder

TOP_PRODUCTS = 5
RANK_ITERATIONS = 20
CLEAN_TOPIC = "clean-events"


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of the shop's topic."""
    return repartition_if_small(
        read_table(spark, data_dir, "shop_event_log"), *RECORD_KEY
    )


def read_events(spark: SparkSession, data_dir: str, *event_types: str) -> DataFrame:
    """Read events of the given types."""
    return events.events_of_type(read_log(spark, data_dir), *event_types)


def quarantine_messages(
    event_log: DataFrame, output: Output, strict: bool = False
) -> DataFrame:
    """Quarantine messages that aren't valid events, or fail on the first if ``strict`` is set."""
    rejected = events.rejected_messages(events.validate_messages(event_log, strict))
    with output.publish() as version:
        return version.write(QUARANTINE, rejected)


def publish_events(
    parsed_events: DataFrame, address: str, topic: str = CLEAN_TOPIC
) -> None:
    """Append events to a topic as compact JSON messages without a key.

    With a folder sink, each message keeps its original partition, offset and ``source_topic``.
    """
    messages = events.event_messages(parsed_events).withColumnRenamed(
        "topic", "source_topic"
    )
    append_records(messages.withColumn("topic", lit(topic)), address)


def event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's valid messages into typed events."""
    return events.parse_events(read_log(spark, data_dir))


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid message with its rejection reason."""
    return quarantine_messages(
        read_log(spark, data_dir), Output.temporary(spark, "quarantine")
    )


def event_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events to a clean topic as compact JSON messages."""
    folder = create_run_folder(spark, "clean-topic")
    publish_events(event_parse(spark, data_dir), folder)
    published = read_topic_folder(
        spark, folder, extend_schema(LOG_RECORD, source_topic=TEXT)
    )
    return published.withColumn("topic", col("source_topic")).drop(
        "appended_at", "source_topic"
    )


def event_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running totals the stream would report at each event, in event-time order."""
    return shopping.running_counts(event_parse(spark, data_dir))


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's events into sessions, with their views, cart additions and purchases."""
    return shopping.sessions(event_parse(spark, data_dir))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per product at each funnel stage: view, cart and purchase."""
    return shopping.funnel(event_parse(spark, data_dir))


def top_products_by_city(
    spark: SparkSession, data_dir: str, places: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the most viewed products in each city, up to rank ``places``."""
    return shopping.most_viewed_by_city(read_events(spark, data_dir, VIEW), places)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by city, category and weekend, with all subtotals."""
    return shopping.purchase_cube(read_events(spark, data_dir, PURCHASE))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct viewer count for each product, per day and overall."""
    return shopping.product_reach(read_events(spark, data_dir, VIEW))


def approx_event_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of event arrival delay per topic and day."""
    return shopping.arrival_delays(
        events.parse_events(read_log(spark, data_dir), "appended_at")
    )


def product_navigation_rank(
    spark: SparkSession, data_dir: str, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Compute each product's PageRank in the graph of user transitions between products."""
    transitions = materialize(
        shopping.product_transitions(read_events(spark, data_dir, VIEW)), "moves"
    )
    products = shopping.transition_totals(transitions)
    nodes = products.select(col("product").alias("node"))
    scores = page_rank(nodes, transitions.where(isnotnull("source")), iterations)
    return scores.withColumnRenamed("node", "product").join(products, "product")

"""Check that skew-handling operators return the same results when forced to split hot keys."""

import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallymill.operators import graphs, joins, jumps, ordering, progress, records
from tallymill.operators.cleaning import read_record
from tallymill.operators.records import LineFiles
from tallymill.sources import sizing
from tallymill.sources.schemas import TABLES
from tests.awkward import EdgeCaseGenerator
from tests.comparing import (
    assert_same_rows,
    max_partition_share,
    rows_of,
    collect_sorted_tuples,
)
from tests.plain.vote_files import read_file


def test_running_aggregates_and_lag_span_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 8)
    rng = random.Random(1)
    rows = [
        (
            position,
            rng.choice(["hot"] * 5 + ["a", "b", None]),
            rng.choice([None, *range(-5, 9)]),
        )
        for position in range(400)
    ]
    expected, values_by_key = [], {}
    for position, key, value in rows:
        preceding = values_by_key.setdefault(key, [None])
        non_null = [number for number in [*preceding, value] if number is not None]
        running_sum, running_max = (
            (sum(non_null), max(non_null)) if non_null else (None, None)
        )
        expected.append((position, running_sum, running_max, preceding[-1]))
        preceding.append(value)

    df = spark.createDataFrame(rows[::-1], "place INT, key STRING, value INT")
    df, value = ordering.sequenced(df, "place"), col("value")
    df = ordering.with_running(df, ["key"], "sum", value)
    df = ordering.with_running(df, ["key"], "max", value, F.max)
    df = ordering.with_previous(df, ["key"], "before", value)
    assert collect_sorted_tuples(df, "place", "sum", "max", "before") == sorted(
        expected, key=repr
    )


def generate_json_fragments(seed, count):
    """Generate random lines of short JSON fragments that only occasionally form a valid value."""
    tokens = [
        "[",
        "[",
        "]",
        "]",
        "[1,",
        ",",
        "1",
        "{}",
        "{}",
        '{"a":',
        "}",
        "] [",
        '"]"',
        '"',
        "",
    ]
    return random.Random(seed).choices(tokens, k=count)


@pytest.mark.parametrize(
    ("limit", "broadcast_limit"), [(1, 10**6), (3, 10**6), (12, 0)]
)
def test_chunked_file_read_matches_sequential_read(
    spark, monkeypatch, limit, broadcast_limit
):
    monkeypatch.setattr(sizing, "_FEW_KEYS", broadcast_limit)
    for module in (jumps, records):
        monkeypatch.setattr(module, "FAN_IN", 6)
    lines_by_path = {
        "rough": EdgeCaseGenerator(limit).file_lines(700, 0.3),
        "smooth": EdgeCaseGenerator(limit).file_lines(700, 0.01),
        "loose": generate_json_fragments(limit, 5000),
    }
    lines = [
        dict(path=path, line_no=line_no, worker_id="w", line=line)
        for path in lines_by_path
        for line_no, line in enumerate(lines_by_path[path], 1)
    ]
    files = LineFiles(
        spark.createDataFrame(lines, TABLES["vote_lines"]), read_record, limit
    )
    for resync, segments in enumerate(
        [files.read_dropping_blocks(), files.read_resyncing()]
    ):
        expected = [
            {name: segment[name] for name in segment if name != "value"}
            for path in lines_by_path
            for segment in read_file(
                [row for row in lines if row["path"] == path], limit, resync
            )
        ]
        assert_same_rows(rows_of(segments.select(*expected[0])), expected)


def test_record_can_reach_but_not_exceed_block_limit(spark):
    def make_rows(path, length):
        texts = ["[", *["1,"] * (length - 3), "1", "]", "{}"]
        return [(path, line_no, "w", text) for line_no, text in enumerate(texts, 1)]

    lines = spark.createDataFrame(
        make_rows("fits", 1000) + make_rows("long", 1001), TABLES["vote_lines"]
    )
    segments = LineFiles(lines, read_record).read_dropping_blocks()
    assert collect_sorted_tuples(segments, "path", "status", "lines") == [
        ("fits", "rejoined", 1000),
        ("fits", "whole", 1),
        ("long", "dropped", 1000),
        ("long", "dropped", 2),
    ]


@pytest.fixture
def shuffled_joins(setting, monkeypatch):
    """Disable broadcast joins and AQE so only salting can distribute a key across partitions."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(sizing, "_FEW_KEYS", 0)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, shuffled_joins):
    skewed_df = spark.range(3000).withColumn("key", greatest("id", lit(1999)))
    key_counts = skewed_df.where("key < 2500").groupBy("key").count()
    salted_df = joins.join_salted(skewed_df, key_counts, ["key"], ["id"], "left")
    assert Counter(row["count"] for row in rows_of(salted_df)) == {
        2000: 2000,
        1: 500,
        None: 500,
    }
    enriched_df = joins.join_lookup(skewed_df, key_counts, ["key"], ["id"])
    assert (
        max_partition_share(salted_df) < 0.2 and max_partition_share(enriched_df) < 0.2
    )
    assert max_partition_share(skewed_df.join(key_counts, "key")) > 0.8


def test_page_rank_distributes_hub_edges_across_partitions(
    spark, shuffled_joins, monkeypatch
):
    nodes = spark.range(2000).toDF("node")
    edges = nodes.selectExpr("0L AS source", "node AS target", "node % 3 + 1 AS weight")
    edges = edges.union(nodes.where("node % 20 = 1").selectExpr("node", "0", "1"))
    unsalted_ranks = rows_of(graphs.page_rank(nodes, edges, 3))
    monkeypatch.setattr(graphs, "LINKS_PER_SALT", 20)
    original_follow_salted = graphs.follow_salted
    join_results = []

    def spy_follow_salted(*args):
        join_results.append(original_follow_salted(*args))
        return join_results[-1]

    monkeypatch.setattr(graphs, "follow_salted", spy_follow_salted)
    assert_same_rows(rows_of(graphs.page_rank(nodes, edges, 3)), unsalted_ranks)
    assert max_partition_share(join_results[0]) < 0.25


def test_large_missing_page_range_is_expanded_across_partitions(spark):
    page_index = spark.sql(
        "SELECT 1L id_eleccion, '01' ubigeo_distrito, 0 pagina, true usable, 4000000 total_paginas"
    )
    missing_df = progress.missing_pages(page_index)
    assert missing_df.count() == 3_999_999 and max_partition_share(missing_df) < 0.6
    max_range_df = progress.missing_pages(
        page_index.withColumn("total_paginas", lit(2**31 - 1))
    )
    assert len(max_range_df.take(3)) == 3


def test_cross_join_small_rejects_table_over_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FIXED_ROWS", 3)
    assert (
        joins.cross_join_small(spark.range(2), spark.range(3).toDF("item")).count() == 6
    )
    with pytest.raises(Py4JJavaError, match="fixed list"):
        joins.cross_join_small(spark.range(2), spark.range(4).toDF("item")).count()


def test_connected_components_handles_long_random_chains_and_stars(spark):
    nodes = random.Random(2).sample(range(1000), 400)
    chain, star = nodes[:200], nodes[200:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star), (-1, -1)]
    components = graphs.connected_components(
        spark.createDataFrame(edges, "node INT, other INT")
    )
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(star, min(star))
    assert collect_sorted_tuples(components) == sorted(expected.items(), key=repr)

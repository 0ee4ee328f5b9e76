"""Tests for physical plan properties that jobs need in order to scale to large datasets."""

import re

import pytest

from tallymill.plans import actas, audits, progress, results, shop, topics
from tallymill.sources import sizing
from tallymill.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "report",
    [
        actas.acta_summary,
        actas.acta_timeline,
        audits.acta_arithmetic_check,
        audits.acta_state_history,
        progress.acta_details_pending,
        results.votes_geo_rollup,
    ],
)
def test_unused_pii_columns_are_pruned(spark, sample_dir, plan_of, report):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: .*", plan_of(report(spark, sample_dir)))
    )
    assert "data:struct" in read_schemas and "candidato:" not in read_schemas


@pytest.mark.parametrize("report", [actas.read_current_details, topics.topic_head])
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_dir, plan_of, report
):
    plan = plan_of(report(spark, sample_dir))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_events_are_parsed_once_and_not_shuffled(spark, sample_dir, plan_of):
    plan = plan_of(shop.event_parse(spark, sample_dir).where("event = 'PURCHASE'"))
    assert plan.count(":true}]}") == 1
    assert "Exchange" not in plan


def test_broadcast_join_requires_small_source(
    spark, sample_dir, plan_of, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in plan_of(actas.acta_listing(spark, sample_dir))
    monkeypatch.setattr(sizing, "_SAFE_TO_BROADCAST", 1000)
    assert "Broadcast" not in plan_of(actas.acta_listing(spark, sample_dir))


def test_splittable_scan_is_not_repartitioned(spark, large_dir, monkeypatch):
    lines = read_table(spark, large_dir, "vote_lines")
    monkeypatch.setattr(sizing, "_SMALLEST_SPLIT", 1 << 30)
    assert sizing.repartition_if_small(lines) is not lines
    monkeypatch.setattr(sizing, "_SMALLEST_SPLIT", 1 << 10)
    assert sizing.repartition_if_small(lines) is lines

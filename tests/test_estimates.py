"""Tests for the invariants and holdout accuracy of sketches, samples and models."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallymill.functions.clock import timestamp_ntz_literal
from tallymill.models import (
    cart_purchases,
    classifier,
    district_clusters,
    observed_actas,
    recommendations,
)
from tallymill.plans import results, shop
from tallymill.plans.actas import read_current_details, read_detailed_actas
from tests.comparing import assert_same_rows, rows_of, collect_sorted_tuples
from tests.plain import actas as plain_actas
from tests.plain import shop as plain_shop
from tests.plain.topics import RECORD_KEY
from tests.plain.values import group_by, select_fields

BORDER = cart_purchases.TRAINING_CUTOFF


def roc_area(rows, label, score_col):
    positives = np.array([row[score_col] for row in rows if row[label]])[:, None]
    negatives = np.array([row[score_col] for row in rows if not row[label]])
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    views = plain_shop.filter_by_event_type(
        plain_shop.attributable_events(data_dir), plain_shop.VIEW
    )
    dated = [
        row | {"view_date": day}
        for row in views
        for day in (row["event_time"].date(), None)
    ]
    groups = group_by(dated, "product", "view_date")
    estimates = rows_of(shop.approx_product_reach(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row["product"], row["view_date"]]
        assert row["views"] == len(group)
        assert row["users"] == pytest.approx(
            len(group_by(group, "user_id")), rel=0.05, abs=1
        )


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    dated = [
        row | {"day": row["appended_at"].date()} for row in plain_shop.events(data_dir)
    ]
    groups = group_by(dated, "topic", "day")
    estimates = rows_of(shop.approx_event_delay(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        delays = sorted(
            (event["appended_at"] - event["event_time"]) // timedelta(milliseconds=1)
            for event in groups[row["topic"], row["arrival_date"]]
        )
        assert (row["events"], row["min_ms"], row["max_ms"]) == (
            len(delays),
            delays[0],
            delays[-1],
        )
        for percent in (50, 95, 99):
            low, high = (
                (percent / 100 + margin) * len(delays) for margin in (-0.002, 0.002)
            )
            assert (
                row[f"p{percent}_ms"]
                in delays[max(math.floor(low) - 1, 0) : math.ceil(high)]
            )


def test_quick_count_uses_weighted_ten_percent_sample_per_department(
    spark, data_dir, output
):
    estimates = rows_of(
        results.quick_count(read_current_details(spark, data_dir), output)
    )
    sample_rows = rows_of(output.latest(results.SAMPLE))
    weights = {(row["id_eleccion"], row["path"]): row["peso"] for row in sample_rows}
    expected = []
    for (election,), actas in group_by(
        plain_actas.current(data_dir), "id_eleccion"
    ).items():
        stratum_sizes = Counter(acta["data"]["ubigeoNivel01"] for acta in actas)
        sample_sizes = Counter(
            row["departamento"] for row in sample_rows if row["id_eleccion"] == election
        )
        assert sample_sizes == {
            stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
        }
        votes = Counter()
        for acta in actas:
            stratum, weight = acta["data"]["ubigeoNivel01"], weights.get(
                (election, acta["path"]), 0
            )
            assert weight in (0, stratum_sizes[stratum] / sample_sizes[stratum])
            for party, count in plain_actas.tally(acta, parties_only=True).items():
                votes[party] += count * weight
        counts = dict(
            id_eleccion=election, actas=len(actas), actas_muestra=sample_sizes.total()
        )
        for party, count in votes.items():
            expected.append(
                counts | dict(partido=party, cuota_estimada=count / votes.total())
            )
    assert_same_rows(estimates, expected)


def test_quick_count_is_deterministic_and_close_to_full_count(spark, large_dir):
    first, second = (
        collect_sorted_tuples(results.quick_count_sample(spark, large_dir))
        for _ in "12"
    )
    assert first == second
    by_election = group_by(plain_actas.current(large_dir), "id_eleccion")
    totals = {
        key[0]: plain_actas.tally(*actas, parties_only=True)
        for key, actas in by_election.items()
    }
    for election, party, _, sample_size, share in first:
        assert (
            abs(share - totals[election][party] / totals[election].total())
            <= sample_size**-0.5
        )


def check_clusters(spark, data_dir, output):
    """Validate the clusters and return the fraction of variance unexplained for each election."""
    actas = read_detailed_actas(spark, data_dir)
    assignments = rows_of(district_clusters.cluster_districts(actas, output))
    profiles = group_by(
        rows_of(output.latest(district_clusters.PROFILES)), "id_eleccion", "grupo"
    )
    votes = {
        (district["id_eleccion"], district["ubigeo_distrito"]): tally
        for district, tally in plain_actas.district_votes(data_dir)
    }
    assert len(assignments) == len(votes)
    unexplained_ratios = []
    for (election,), rows in group_by(assignments, "id_eleccion").items():
        tallies = [votes[election, row["ubigeo_distrito"]] for row in rows]
        parties = sorted(set().union(*tallies))
        shares = np.array(
            [
                [counts[party] / counts.total() for party in parties]
                for counts in tallies
            ]
        )
        labels = np.array([row["grupo"] for row in rows])
        centroids = {
            label: shares[labels == label].mean(axis=0) for label in set(labels)
        }
        assert len(centroids) <= 4
        for (label,), members in group_by(rows, "grupo").items():
            assert label == min(row["ubigeo_distrito"] for row in members)
            profile = {
                row["partido"]: row["cuota_media"] for row in profiles[election, label]
            }
            assert [profile[party] for party in parties] == pytest.approx(
                centroids[label]
            )
        for row, tally, share in zip(rows, tallies, shares, strict=True):
            min_distance = min(
                np.linalg.norm(share - centroid) for centroid in centroids.values()
            )
            assert row["distancia"] == pytest.approx(min_distance, abs=1e-9)
            assert row["votos_partidos"] == tally.total()
        total_sum_squares = ((shares - shares.mean(axis=0)) ** 2).sum()
        unexplained_ratios.append(
            sum(row["distancia"] ** 2 for row in rows) / total_sum_squares
        )
    return unexplained_ratios


def test_districts_are_assigned_to_nearest_centroid(spark, data_dir, output):
    check_clusters(spark, data_dir, output)


def test_clusters_explain_substantial_district_variance(spark, large_dir, output):
    assert max(check_clusters(spark, large_dir, output)) <= 0.6


def test_every_counted_or_observed_acta_is_scored(spark, data_dir):
    scored = observed_actas.observed_acta_model(spark, data_dir)
    expected = [
        select_fields(acta, "id_eleccion", "path")
        | dict(
            observada=acta["data"]["codigoEstadoActa"] == "O",
            held_out=acta["data"]["id"] is not None and acta["data"]["id"] % 5 == 0,
        )
        for acta in plain_actas.current(data_dir)
        if acta["data"]["codigoEstadoActa"] in ("C", "O")
    ]
    assert_same_rows(
        rows_of(scored.where("riesgo BETWEEN 0 AND 1").drop("riesgo")), expected
    )


def test_acta_model_detects_observed_actas_in_holdout_set(spark, large_dir, output):
    actas = read_current_details(spark, large_dir)
    scored = observed_actas.train(actas, output)
    auc = roc_area(rows_of(scored.where("held_out")), "observada", "riesgo")
    assert auc >= 0.72
    assert output.latest(classifier.QUALITY_TABLE).first().roc_area == pytest.approx(
        auc, abs=0.002
    )

    risks = collect_sorted_tuples(scored, "id_eleccion", "path", "riesgo")
    assert set(risks) <= set(
        collect_sorted_tuples(
            observed_actas.score_actas(actas, classifier.load(output))
        )
    )
    state = when(col("data.id") % 5 == 0, "O").otherwise(col("data.codigoEstadoActa"))
    relabelled = actas.withColumn(
        "data", col("data").withField("codigoEstadoActa", state)
    )
    rescored = observed_actas.train(relabelled, output)
    assert set(risks) <= set(
        collect_sorted_tuples(rescored, "id_eleccion", "path", "riesgo")
    )


def test_every_recent_cart_is_scored(spark, data_dir):
    scored = cart_purchases.cart_purchase_model(spark, data_dir)
    scored = scored.where("probability BETWEEN 0 AND 1")
    recent = (
        cart for cart in plain_shop.carts(data_dir) if cart["event_time"] >= BORDER
    )
    expected = [
        select_fields(cart, *RECORD_KEY, "user_id", "product", "bought")
        for cart in recent
    ]
    assert_same_rows(rows_of(scored.drop("probability")), expected)


def test_cart_model_predicts_purchases_without_temporal_leakage(
    spark, large_dir, output
):
    events = shop.event_parse(spark, large_dir)
    scored = cart_purchases.train(events, BORDER, output)
    assert roc_area(rows_of(scored), "bought", "probability") >= 0.65

    predictions = set(collect_sorted_tuples(scored.drop("bought")))
    assert predictions <= set(
        collect_sorted_tuples(
            cart_purchases.score_carts(events, classifier.load(output))
        )
    )
    early_events = events.where(
        col("event_time") < timestamp_ntz_literal(BORDER + timedelta(days=2, hours=15))
    )
    early_predictions = set(
        collect_sorted_tuples(
            cart_purchases.train(early_events, BORDER, output).drop("bought")
        )
    )
    assert early_predictions and early_predictions < predictions


def products_by_user(data_dir, past):
    event_types = (plain_shop.VIEW, plain_shop.CART, plain_shop.PURCHASE)
    interactions = plain_shop.filter_by_event_type(
        plain_shop.attributable_events(data_dir), *event_types
    )
    by_user = group_by(
        (row for row in interactions if (row["event_time"] < BORDER) == past), "user_id"
    )
    return {
        user: {row["product"] for row in events} for (user,), events in by_user.items()
    }


def test_recommends_top_five_unseen_products_per_user(spark, data_dir, output):
    history = products_by_user(data_dir, past=True)
    catalogue = set().union(*history.values())
    recommended = recommendations.product_recommendations(spark, data_dir)
    by_user = group_by(rows_of(recommended.orderBy("place")), "user_id")
    for user, seen in history.items():
        user_recs = by_user.pop((user,), [])
        assert [row["place"] for row in user_recs] == [*range(1, 6)][
            : len(catalogue - seen)
        ]
        assert len({row["product"] for row in user_recs} & (catalogue - seen)) == len(
            user_recs
        )
        assert user_recs == sorted(
            user_recs, key=lambda row: (-row["score"], row["product"])
        )
    assert not by_user

    events = shop.event_parse(spark, data_dir)
    all_ranked = recommendations.recommend(
        events, BORDER, output, places=len(catalogue) + 1
    )
    assert collect_sorted_tuples(recommended) == collect_sorted_tuples(
        all_ranked.where("place <= 5")
    )


def test_recommendations_outperform_popularity_baseline(spark, large_dir, output):
    history = products_by_user(large_dir, past=True)
    holdout = products_by_user(large_dir, past=False)
    recommended = rows_of(
        recommendations.recommend(shop.event_parse(spark, large_dir), BORDER, output)
    )
    hits = {
        row["user_id"]
        for row in recommended
        if row["product"] in holdout.get(row["user_id"], ())
    }
    user_counts = Counter(product for seen in history.values() for product in seen)
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline_hits = sum(
        not holdout.get(user, set()).isdisjoint(
            [p for p in popular_products if p not in seen][:5]
        )
        for user, seen in history.items()
    )
    assert collect_sorted_tuples(output.latest(recommendations.QUALITY)) == [
        (len(hits), baseline_hits)
    ]
    assert len(hits) > baseline_hits

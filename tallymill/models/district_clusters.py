"""Cluster districts by voting pattern.

Spark aggregates the vote lines to one total per district and party. The result for each election
is bounded by the number of districts (a few thousand), regardless of the number of actas. Elections
are therefore clustered in parallel, each in a single task that can afford many k-means restarts.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from tallymill.operators.details import explode_party_lines
from tallymill.operators.listing import DISTRICT_KEY
from tallymill.plans.actas import read_detailed_actas
from tallymill.sources.outputs import Output
from tallymill.sources.scratch import materialize

PROFILES = "group_profiles"

NUM_CLUSTERS = 4

_RESTARTS = 20
_MAX_ITERATIONS = 300
_CLUSTER_SCHEMA = (
    "id_eleccion BIGINT, ubigeo_distrito STRING, votos_partidos BIGINT, grupo STRING,"
    " distancia DOUBLE, perfil MAP<STRING, DOUBLE>"
)


class _KMeansResult(NamedTuple):
    labels: np.ndarray
    centres: np.ndarray
    distances: np.ndarray


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def _k_means(points: np.ndarray, k: int, seed: int) -> _KMeansResult:
    """Run Lloyd's algorithm with k-means++ initialization."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while (
        len(centroids) < k
        and (sq_dists := _squared_distances(points, centroids).min(axis=1)).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sq_dists / sq_dists.sum())]
        )
    labels = None
    for _ in range(_MAX_ITERATIONS):
        nearest = _squared_distances(points, centroids).argmin(axis=1)
        if np.array_equal(nearest, labels):
            break
        used_labels, labels = np.unique(nearest, return_inverse=True)
        centroids = np.stack(
            [points[nearest == label].mean(axis=0) for label in used_labels]
        )
    return _KMeansResult(
        labels, centroids, np.linalg.norm(points - centroids[labels], axis=1)
    )


def _cluster_election(votes: pd.DataFrame, num_clusters: int) -> pd.DataFrame:
    """Cluster the districts of one election.

    Each cluster is identified by its first district, whose row holds the centroid in ``perfil``.
    """
    pivoted = (
        votes.set_index([*DISTRICT_KEY, "partido"])["votos"]
        .sort_index()
        .unstack(fill_value=0)
    )
    pivoted = pivoted[pivoted.sum(axis=1) > 0]
    if pivoted.empty:
        return pd.DataFrame()
    districts = pivoted.sum(axis=1).reset_index(name="votos_partidos")
    shares = pivoted.to_numpy() / districts[["votos_partidos"]].to_numpy()
    runs = (_k_means(shares, num_clusters, seed) for seed in range(_RESTARTS))
    best = min(runs, key=lambda run: (run.distances**2).sum())
    cluster_ids = districts.groupby(best.labels)["ubigeo_distrito"].transform("first")
    profiles = [
        (
            dict(zip(pivoted.columns, best.centres[label], strict=True))
            if is_first
            else None
        )
        for label, is_first in zip(best.labels, ~cluster_ids.duplicated(), strict=True)
    ]
    return districts.assign(
        grupo=cluster_ids, distancia=best.distances, perfil=profiles
    )


def cluster_districts(
    actas: DataFrame, output: Output, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster each election's districts by party vote share and publish the centroids."""
    clustered = materialize(
        explode_party_lines(actas, *DISTRICT_KEY)
        .groupBy(*DISTRICT_KEY, "partido")
        .agg(F.sum("votos").alias("votos"))
        .groupBy("id_eleccion")
        .applyInPandas(
            lambda votes: _cluster_election(votes, num_clusters), _CLUSTER_SCHEMA
        ),
        "clusters",
    )
    with output.publish() as version:
        shares = explode("perfil").alias("partido", "cuota_media")
        version.write(PROFILES, clustered.select("id_eleccion", "grupo", shares))
    return clustered.drop("perfil")


def district_vote_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's cluster assignment and its distance from the centroid."""
    output = Output.temporary(spark, "clusters")
    return cluster_districts(read_detailed_actas(spark, data_dir), output)

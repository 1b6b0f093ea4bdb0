"""Cluster neighborhoods by their distribution of offenses and times of day.

A profile has one share per offense and time band, so its dimensionality is unbounded. K-means only
needs the pairwise distances between profiles, so Spark reduces the fact table to a distance matrix
whose size is bounded by the minimum share of incidents that a neighborhood must have.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from blotter.operators.facts import INCIDENT_COUNT, sum_measures, totals
from blotter.operators.frames import create_literal_table
from blotter.scratch import Workspace

_MAX_ITERATIONS = 300
_RESULT_SCHEMA = f"neighborhood string, {INCIDENT_COUNT} bigint, cluster_no int, squared_distance double"


def compute_profile_distances(
    fact: DataFrame, min_share: float = 0.002
) -> tuple[dict[str, int], np.ndarray]:
    """Return incident counts per neighborhood, sorted by name, and the squared distances between their profiles.

    Only neighborhoods with at least ``min_share`` of all incidents are included, so there are at most
    ``1 / min_share``. A null time band is a separate band. Identical profiles have a distance of exactly 0.
    """
    valid_df = fact.filter((col(INCIDENT_COUNT) > 0) & col("neighborhood").isNotNull())
    with Workspace(fact.sparkSession, "mix") as workspace:
        counts_df = workspace.store(
            valid_df.groupBy("neighborhood", "offense", "time_band").agg(
                *sum_measures([INCIDENT_COUNT])
            )
        )
        share = col(INCIDENT_COUNT) / counts_df.agg(F.sum(INCIDENT_COUNT)).scalar()
        incident_counts = dict(
            sorted(
                totals(counts_df, ["neighborhood"]).filter(share >= min_share).collect()
            )
        )
        matrix_idx = (
            array_position(
                lit(list(incident_counts)).cast("array<string>"), col("neighborhood")
            )
            - 1
        )
        cell = struct(
            matrix_idx.alias("place"),
            col(INCIDENT_COUNT).cast("decimal(18, 0)").alias("count"),
        )
        features_df = (
            counts_df.filter(matrix_idx >= 0)
            .groupBy("offense", "time_band")
            .agg(collect_list(cell).alias("cells"))
        )
        pairs_df = features_df.select("cells", explode("cells").alias("one")).select(
            "one", explode("cells").alias("other")
        )
        dot_products = (
            pairs_df.groupBy("one.place", "other.place")
            .agg(expr("sum(one.count * other.count)"))
            .collect()
        )

    gram_matrix = np.zeros((len(incident_counts), len(incident_counts)))
    counts = list(incident_counts.values())
    for i, j, dot_product in dot_products:
        gram_matrix[i, j] = int(dot_product) / (counts[i] * counts[j])
    squared_norms = gram_matrix.diagonal()
    return incident_counts, np.maximum(
        squared_norms[:, None] + squared_norms - 2 * gram_matrix, 0
    )


def cluster_neighborhoods(
    fact: DataFrame, k: int = 5, min_share: float = 0.002, n_init: int = 20
) -> DataFrame:
    """Group the larger neighborhoods into ``k`` clusters with k-means, keeping the lowest inertia of ``n_init`` runs.

    Clusters are numbered from 1, ordered by their first neighborhood name. There are fewer than ``k`` only
    if there are fewer distinct profiles. ``squared_distance`` is measured to the assigned cluster's centroid.
    """
    incident_counts, distances = compute_profile_distances(fact, min_share)
    rows = []
    if incident_counts:
        fits = [
            _k_means(distances, k, np.random.default_rng(seed))
            for seed in range(n_init)
        ]
        labels, sq_distances = min(
            fits, key=lambda fit: (-len(set(fit[0])), sum(fit[1]))
        )
        cluster_numbers = {
            label: number for number, label in enumerate(dict.fromkeys(labels), start=1)
        }
        rows = [
            (*item, cluster_numbers[label], sq_distance)
            for item, label, sq_distance in zip(
                incident_counts.items(), labels, sq_distances
            )
        ]
    return create_literal_table(fact.sparkSession, rows, _RESULT_SCHEMA)


def _k_means(
    distances: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[list[int], list[float]]:
    """Run k-means from a k-means++ initialization; return each point's label and squared distance to its centroid."""
    seeds = [rng.integers(len(distances))]
    while len(seeds) < k and (min_distances := distances[seeds].min(axis=0)).any():
        seeds.append(rng.choice(len(distances), p=min_distances / min_distances.sum()))
    labels = distances[seeds].argmin(axis=0)
    for _ in range(_MAX_ITERATIONS):
        membership = np.unique(labels)[:, None] == labels
        weights = membership / membership.sum(axis=1, keepdims=True)
        # In squared terms, the distance to a centroid is the mean distance to its points minus half their mean pairwise distance.
        mean_distances = weights @ distances
        centroid_distances = np.maximum(
            mean_distances - (mean_distances * weights).sum(axis=1, keepdims=True) / 2,
            0,
        )
        labels, previous_labels = centroid_distances.argmin(axis=0), labels
        if (labels == previous_labels).all():
            break
    return labels.tolist(), centroid_distances.min(axis=0).tolist()

"""Evaluate models on held-out years and dirty data."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.models import offenses
from blotter.models.attempts import predict_attempt_probabilities
from blotter.models.clusters import cluster_neighborhoods
from blotter.models.forecast import forecast_year
from blotter.models.offenses import OffenseModel, predict_offenses
from blotter.operators.cleaning import clean_incidents, standardize_rows
from blotter.operators.facts import filter_department
from blotter.operators.series import build_monthly_series
from blotter.queries import predictions, tables
from tests import plain_python
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.plain_python import standard
from tests.rows import (
    FACT_ARROW_SCHEMA,
    RAW_ARROW_SCHEMA,
    CLEANING_SPEC,
    collect_dicts,
    make_fact_row,
    create_df,
    make_incident,
    make_dirty_facts,
    make_dirty_incidents,
    collect_single_row,
    store,
)


def log_loss(labels: list[bool], probabilities: list[float]) -> float:
    return -sum(
        math.log(prob if label else 1 - prob)
        for label, prob in zip(labels, probabilities)
    )


def test_attempt_probabilities_outperform_base_rate(spark, data_dir):
    clean_rows = collect_dicts(tables.clean(spark, data_dir))
    base_rate = np.mean(
        [row["attempted"] == "SI" for row in clean_rows if row["event_year"] <= 2021]
    )
    scored_rows = collect_dicts(predictions.predict_attempts(spark, data_dir))
    held_out = [
        (row["event_id"], row["attempted"])
        for row in clean_rows
        if row["event_year"] > 2021 and row["event_id"]
    ]
    assert sorted((row["event_id"], row["attempted"]) for row in scored_rows) == sorted(
        held_out
    )
    labels = [row["attempted"] == "SI" for row in scored_rows]
    loss = log_loss(labels, [row["attempt_probability"] for row in scored_rows])
    assert loss <= 0.92 * log_loss(labels, [base_rate] * len(scored_rows))


@pytest.mark.parametrize(
    ("flags", "probability"), [([], 0.5), (["NO", "NO"], 0.25), (["SI"] * 3, 0.8)]
)
def test_empty_or_single_class_training_set_gives_constant_probability(
    spark, flags, probability
):
    rows = [make_incident(f"E{i}", attempted=flag) for i, flag in enumerate(flags)]
    train_df = clean_incidents(create_df(spark, rows, RAW_ARROW_SCHEMA), CLEANING_SPEC)
    test_df = clean_incidents(
        create_df(spark, [make_incident(offense="NUEVO")], RAW_ARROW_SCHEMA),
        CLEANING_SPEC,
    )
    assert [
        row["attempt_probability"]
        for row in collect_dicts(predict_attempt_probabilities(train_df, test_df))
    ] == [probability]


def write_unique_events(output_dir, get_overrides=lambda row: {}) -> str:
    """Write dirty incidents deduplicated by event ID, so column overrides cannot affect which rows are kept."""
    events = plain_python.deduplicate_by_event_id(make_dirty_incidents(700)).values()
    store(
        output_dir / "incidents.parquet",
        [{**row, **get_overrides(row)} for row in events],
        RAW_ARROW_SCHEMA,
    )
    return str(output_dir)


def test_attempt_probabilities_have_no_label_leakage(spark, tmp_path):
    def override_held_out_label(row: dict) -> dict:
        return (
            {"attempted": "SI"} if plain_python.number(row["event_year"]) > 2021 else {}
        )

    data_dirs = write_unique_events(tmp_path), write_unique_events(
        tmp_path / "flipped", override_held_out_label
    )
    original, relabeled = (
        collect_sorted_rows(predictions.predict_attempts(spark, path).drop("attempted"))
        for path in data_dirs
    )
    assert_same_rows(original, relabeled)
    assert all(0 < probability < 1 for _, probability in original)


def is_held_out(row: dict) -> bool:
    return bool(standard(row["offense"])) and standard(row["event_year"]) == "2024"


def test_offense_predictions_outperform_majority_class_baseline(spark, data_dir):
    deduplicated_rows = plain_python.deduplicate_by_event_id(
        collect_dicts(tables.read_incidents(spark, data_dir))
    ).values()
    rows_with_id = [row for row in deduplicated_rows if standard(row["event_id"])]
    events = [
        (row["event_id"], standard(row["offense"]), is_held_out(row))
        for row in rows_with_id
    ]
    class_counts = Counter(
        offense for _, offense, held_out in events if offense and not held_out
    )
    events_to_score = [
        (event_id, offense)
        for event_id, offense, held_out in events
        if held_out or not offense
    ]
    scored_rows = collect_sorted_rows(
        predictions.impute_missing_offense(spark, data_dir)
    )
    assert Counter(row[:2] for row in scored_rows) == Counter(events_to_score)
    assert {predicted for *_, predicted in scored_rows} <= set(class_counts)
    ((majority_class, _),) = class_counts.most_common(1)
    matches = [
        (actual == predicted, actual == majority_class)
        for _, actual, predicted in scored_rows
        if actual
    ]
    accuracy, baseline = np.mean(matches, axis=0)
    assert accuracy >= baseline + 0.12


def test_offense_model_does_not_limit_number_of_classes(spark):
    rows = [
        make_incident(offense=f"O{i}", neighborhood=f"N{i}")
        for i in range(250)
        for _ in range(2 + i % 2)
    ]
    train_df = standardize_rows(create_df(spark, rows, RAW_ARROW_SCHEMA), CLEANING_SPEC)
    scored_df = (
        predict_offenses(train_df, train_df)
        .select("offense", "predicted_offense")
        .distinct()
    )
    assert collect_sorted_rows(scored_df) == sorted(
        (f"O{i}", f"O{i}") for i in range(250)
    )


def reference_naive_bayes(
    train_rows: list[tuple], test_rows: list[tuple]
) -> dict[tuple, str]:
    """Fit naive Bayes on ``(offense, *values)`` rows and return the top-scoring offense for each test row."""
    class_counts = Counter(offense for offense, *_ in train_rows)
    feature_counts = Counter(
        (offense, *feature)
        for offense, *values in train_rows
        for feature in enumerate(values)
    )
    cardinalities = [len(set(column)) for column in zip(*train_rows)][1:]

    def score(offense: str, values: tuple) -> float:
        class_count = class_counts[offense]
        likelihoods = [
            (feature_counts[offense, i, value] + 0.5)
            / (class_count + 0.5 * cardinalities[i])
            for i, value in enumerate(values)
        ]
        return round(math.log(class_count * math.prod(likelihoods)), 8)

    return {
        values: min(
            class_counts, key=lambda offense: (-score(offense, values), offense)
        )
        for values in test_rows
    }


@pytest.mark.parametrize("first_depth", [1, 6, 1000])
def test_pruned_search_matches_exhaustive_offense_scoring(
    spark, monkeypatch, first_depth
):
    monkeypatch.setattr(offenses, "_FIRST_DEPTH", first_depth)
    rng = random.Random(4)
    domains = (["SI", "NO"], list("abcd"), [None, *"0123456789"])
    train_rows = [
        (f"O{i}", *map(rng.choice, domains)) for i in range(20) for _ in range(5 + i)
    ]
    # Duplicate each offense under a new label to force ties on every input. Half of the new labels sort first.
    train_rows += [
        ("NP"[int(offense[1:]) % 2] + offense, *values)
        for offense, *values in train_rows
    ]
    test_rows = list(product(*[[*domain, "new"] for domain in domains]))
    feature_schema = "x string, y string, z string"
    train_df = spark.createDataFrame(train_rows, f"offense string, {feature_schema}")
    scored_rows = predict_offenses(
        train_df, spark.createDataFrame(test_rows, feature_schema), "xyz"
    ).collect()
    assert len(scored_rows) == len(test_rows) and {
        row[:3]: row[3] for row in scored_rows
    } == reference_naive_bayes(train_rows, test_rows)


def test_search_stops_early_for_feature_value_shared_by_all_offenses(spark):
    ids_df = spark.range(6000).selectExpr("id % 2000 AS id")
    train_df = ids_df.selectExpr(
        "'O' || id AS offense", "'NO' AS attempted", "'N' || id AS place"
    )
    features_df = train_df.selectExpr("array(attempted, place) AS _values").distinct()
    top_candidates = (
        OffenseModel.fit(train_df, ["attempted", "place"])
        .leaders(features_df, depth=2)
        .collect()
    )
    expected = {(f"N{i}", f"O{i}", True) for i in range(2000)}
    assert {
        (values[1], offense, is_certain)
        for values, offense, is_certain in top_candidates
    } == expected


def test_offense_predictions_have_no_label_leakage(spark, tmp_path):
    relabeled_dir = write_unique_events(
        tmp_path / "hidden", lambda row: {"offense": "OTRO"} if is_held_out(row) else {}
    )
    data_dirs = write_unique_events(tmp_path), relabeled_dir
    original_df, relabeled_df = (
        predictions.impute_missing_offense(spark, path).drop("stated_offense")
        for path in data_dirs
    )
    assert collect_sorted_rows(original_df) == collect_sorted_rows(relabeled_df)


@pytest.mark.parametrize(("known", "suggested"), [(["HURTO"], "HURTO"), ([None], None)])
def test_offense_predictions_with_one_or_no_training_class(spark, known, suggested):
    train_df = standardize_rows(
        create_df(
            spark,
            [make_incident(offense=offense) for offense in known],
            RAW_ARROW_SCHEMA,
        ),
        CLEANING_SPEC,
    )
    test_df = standardize_rows(
        create_df(spark, [dict.fromkeys(RAW_ARROW_SCHEMA.names)], RAW_ARROW_SCHEMA),
        CLEANING_SPEC,
    )
    assert (
        collect_single_row(predict_offenses(train_df, test_df))["predicted_offense"]
        == suggested
    )


@pytest.mark.parametrize("folder", ["data_dir", "large_data_dir"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, folder):
    folder = request.getfixturevalue(folder)
    series_df = build_monthly_series(
        tables.read_capital_counts(spark, folder), ["neighborhood"]
    )
    monthly_counts = {
        (name, month): count for name, month, count in collect_sorted_rows(series_df)
    }
    forecast = collect_sorted_rows(
        predictions.forecast_neighborhood_months(spark, folder)
    )
    assert Counter(name for name, *_ in forecast) == {
        name: 12 for name, month in monthly_counts if month.year < 2024
    }
    assert all(
        actual == monthly_counts.get((name, month), 0)
        for name, month, actual, _ in forecast
    )
    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in forecast)
    baseline_errors = [
        actual - monthly_counts.get((name, month.replace(year=2023)), 0)
        for name, month, actual, _ in forecast
    ]
    assert squared_error <= 0.8 * sum(error**2 for error in baseline_errors)


def test_forecast_is_non_negative_and_has_no_lookahead_bias(spark):
    fact_df = filter_department(
        create_df(spark, make_dirty_facts(600), FACT_ARROW_SCHEMA)
    )
    input_dfs = fact_df, fact_df.filter("event_year < 2024")
    full_data_forecast, history_only_forecast = (
        collect_sorted_rows(forecast_year(df, 2024, 2005).drop("actual_count"))
        for df in input_dfs
    )
    assert_same_rows(full_data_forecast, history_only_forecast)
    assert all(math.isfinite(count) and count >= 0 for *_, count in full_data_forecast)


def test_missing_year_does_not_bias_forecast_downward(spark):
    fact_df = create_df(
        spark,
        [make_fact_row(120, event_year=year) for year in (2019, 2020, 2021, 2023)],
        FACT_ARROW_SCHEMA,
    )
    assert forecast_year(fact_df, 2024, 2005).agg(F.sum("forecast_count")).first()[
        0
    ] == pytest.approx(120)


def check_clusters(fact_df) -> float:
    """Validate clusters against recomputed profiles and centroids, and return the unexplained variance ratio."""
    counts = defaultdict(Counter)
    for row in collect_dicts(fact_df.filter("incident_count > 0")):
        counts[row["neighborhood"]][row["offense"], row["time_band"]] += row[
            "incident_count"
        ]
    total_incidents = sum(feature_counts.total() for feature_counts in counts.values())
    assignments = collect_sorted_rows(cluster_neighborhoods(fact_df))
    eligible = [
        (name, feature_counts.total())
        for name, feature_counts in counts.items()
        if feature_counts.total() * 500 >= total_incidents
    ]
    assert [row[:2] for row in assignments] == sorted(eligible)

    features = list(
        {feature for feature_counts in counts.values() for feature in feature_counts}
    )
    profiles = np.array(
        [
            [counts[name][feature] / incidents for feature in features]
            for name, incidents, *_ in assignments
        ]
    )
    labels = np.array([row[2] for row in assignments])
    distances = np.array([row[3] for row in assignments])
    assert set(labels) == set(range(1, min(5, len(np.unique(profiles, axis=0))) + 1))
    centroids = [
        profiles[labels == label].mean(axis=0) for label in sorted(set(labels))
    ]
    squared_distances = np.array(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert distances == pytest.approx(
        squared_distances[labels - 1, range(len(assignments))], abs=1e-12
    )
    assert (distances <= squared_distances.min(axis=0) + 1e-6).all()
    return distances.sum() / ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_clusters_explain_most_of_the_variance(spark, large_data_dir):
    assert check_clusters(tables.read_capital_counts(spark, large_data_dir)) <= 0.3


def test_clustering_handles_dirty_data(spark):
    check_clusters(
        filter_department(create_df(spark, make_dirty_facts(600), FACT_ARROW_SCHEMA))
    )


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    rows = [
        make_fact_row(i + 1, neighborhood=f"N{i}", offense="ABC"[i % 3])
        for i in range(9)
    ]
    assert check_clusters(create_df(spark, rows, FACT_ARROW_SCHEMA)) == 0

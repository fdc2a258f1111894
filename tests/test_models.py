"""Evaluate models on held-out dates and check for leakage of future data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from dueboard.models import (
    breach,
    classification,
    clearance_chain,
    clearance_time,
    forecast,
    profiles,
)
from dueboard.plans import predictions
from dueboard.sources.tables import read_archive
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    query_sorted_rows,
)
from tests.support.tables import AS_OF, archive, make_snapshot

SPLIT_DATE = date(2024, 3, 29)

BREACH_CASES_SQL = """
    SELECT mailbox_id, old.report_date, old.ticket_id,
           if(has_next_day, coalesce(new.deadline <= new.as_of, false), NULL)
    FROM ${shared/next_day_moves}
    WHERE old.level3 AND old.deadline > old.as_of AND old.deadline <= old.cutoff
"""


def mean_squared_error(errors):
    return fmean(error**2 for error in errors)


def test_breach_model_beats_base_rate_baseline(spark, large_dir):
    cases = query_sorted_rows(large_dir, BREACH_CASES_SQL)
    scored = collect_sorted_rows(predictions.predict_deadline_breach(spark, large_dir))
    assert [row[:4] for row in scored] == [
        case for case in cases if case[1] >= date(2024, 3, 25)
    ]

    base_rate = fmean(
        label
        for _, day, _, label in cases
        if label is not None and day < date(2024, 3, 24)
    )
    labeled = [
        (label, probability) for *_, label, probability in scored if label is not None
    ]
    model_mse = mean_squared_error(
        label - probability for label, probability in labeled
    )
    assert model_mse <= 0.8 * mean_squared_error(
        label - base_rate for label, _ in labeled
    )


def test_breach_model_handles_edge_cases_without_data_leakage(spark, awkward_dir):
    archive_df = read_archive(spark, awkward_dir)
    scored = collect_sorted_rows(breach.predict_deadline_breach(archive_df, SPLIT_DATE))
    cases = query_sorted_rows(awkward_dir, BREACH_CASES_SQL)
    assert [row[:4] for row in scored] == [
        case for case in cases if case[1] >= SPLIT_DATE
    ]
    assert all(0 <= row[4] <= 1 for row in scored)

    truncated_df = archive_df.filter(col("as_of").cast("date") <= SPLIT_DATE)
    truncated_scored_df = breach.predict_deadline_breach(truncated_df, SPLIT_DATE).drop(
        "breached"
    )
    expected = [(*row[:3], row[4]) for row in scored if row[1] == SPLIT_DATE]
    assert collect_sorted_rows(truncated_scored_df) == expected != []


def test_clearance_time_model_beats_geometric_mean_baseline(spark, large_dir):
    sql = """SELECT mailbox_id, ticket_id, first_seen, epoch(cleared_at - first_seen) / 3600,
                    cleared_at < '2024-03-25', first_seen >= '2024-03-25'
             FROM ${ticket_lifecycles}"""
    tickets = query_sorted_rows(large_dir, sql)
    scored = collect_sorted_rows(predictions.predict_clearance_time(spark, large_dir))
    assert_same_rows(
        (row[:4] for row in scored), (row[:4] for row in tickets if row[5])
    )

    mean_log_hours = fmean(math.log(row[3]) for row in tickets if row[4])
    labeled = [
        (math.log(actual), math.log(predicted))
        for *_, actual, predicted in scored
        if actual
    ]
    model_mse = mean_squared_error(actual - predicted for actual, predicted in labeled)
    assert model_mse <= 0.95 * mean_squared_error(
        actual - mean_log_hours for actual, _ in labeled
    )


def test_clearance_time_model_handles_edge_cases_without_data_leakage(
    spark, awkward_dir
):
    def predict_for_split_date(df):
        scored_df = clearance_time.predict_clearance_time(df, SPLIT_DATE).drop(
            "actual_hours"
        )
        return collect_sorted_rows(
            scored_df.filter(col("first_seen").cast("date") == SPLIT_DATE)
        )

    archive_df = read_archive(spark, awkward_dir)
    scored = predict_for_split_date(archive_df)
    assert scored and all(0 < hours < math.inf for *_, hours in scored)
    truncated_scored = predict_for_split_date(
        archive_df.filter(col("as_of").cast("date") <= SPLIT_DATE)
    )
    assert truncated_scored == [
        (*ticket, pytest.approx(hours)) for *ticket, hours in scored
    ]


def test_classifier_beats_majority_class_baseline(spark, large_dir):
    sql = """SELECT mailbox_id, ticket_id, classification, as_of >= '2024-03-25'
             FROM ${shared/first_sightings}"""
    tickets = query_sorted_rows(large_dir, sql)
    scored = collect_sorted_rows(predictions.suggest_classification(spark, large_dir))
    assert [row[:3] for row in scored] == [row[:3] for row in tickets if row[3]]

    train_counts = Counter(
        label for *_, label, is_test in tickets if label is not None and not is_test
    )
    assert all(
        predicted in train_counts and 0 <= confidence <= 1
        for *_, predicted, confidence in scored
    )
    labeled = [
        (label, predicted) for _, _, label, predicted, _ in scored if label is not None
    ]
    baseline_accuracy = fmean(
        label == max(train_counts, key=train_counts.get) for label, _ in labeled
    )
    assert (
        fmean(label == predicted for label, predicted in labeled)
        >= baseline_accuracy + 0.3
    )


def test_classifier_uses_full_remark_and_ignores_case(spark):
    labels = {"скинато влакно": "Fibre", "шум на парица": "Copper"}
    train_rows = [
        {"last_remark": remark, "classification": label}
        for remark, label in labels.items()
    ]
    remarks = ["ВЛАКНО!", "x " * 30_000 + "влакно", "шум", None]
    test_rows = [
        {"ticket_id": f"N{n}", "last_remark": remark}
        for n, remark in enumerate(remarks)
    ]
    next_day = AS_OF + timedelta(days=1)
    archive_df = archive(
        spark,
        make_snapshot(*train_rows, train_rows[1]),
        make_snapshot(*test_rows, as_of=next_day),
    )
    suggestions = collect_sorted_rows(
        classification.suggest_classification(archive_df, next_day.date())
    )
    assert [row[3] for row in suggestions] == ["Fibre", "Fibre", "Copper", "Copper"]


def test_classifier_supports_high_cardinality_labels(spark):
    train_rows = [
        {"last_remark": f"fault k{n}", "classification": f"cause {n}"}
        for n in range(260)
    ]
    test_rows = [
        {**ticket, "ticket_id": f"N{n}"} for n, ticket in enumerate(train_rows)
    ]
    next_day = AS_OF + timedelta(days=1)
    archive_df = archive(
        spark,
        make_snapshot(*train_rows, *train_rows[:200]),
        make_snapshot(*test_rows, as_of=next_day),
    )
    suggestions_df = classification.suggest_classification(archive_df, next_day.date())
    assert suggestions_df.filter("suggested = classification").count() == 260


def test_forecast_beats_last_value_baseline(spark, large_dir):
    sql = "SELECT mailbox_id, report_date, open_count FROM ${kpi_trend}"
    counts = {
        (mailbox_id, day): count
        for mailbox_id, day, count in query_sorted_rows(large_dir, sql)
    }
    last_counts = {
        mailbox_id: count
        for (mailbox_id, day), count in counts.items()
        if day < date(2024, 4, 1)
    }
    expected_keys = [
        (mailbox_id, date(2024, 4, day))
        for mailbox_id in last_counts
        for day in range(1, 8)
    ]
    forecasts = collect_sorted_rows(predictions.forecast_open_backlog(spark, large_dir))
    assert [row[:3] for row in forecasts] == [
        (*key, counts.get(key)) for key in expected_keys
    ]

    labeled = [row for row in forecasts if row[2] is not None]
    model_mae = fmean(abs(actual - predicted) for _, _, actual, predicted in labeled)
    assert model_mae < 0.9 * fmean(
        abs(actual - last_counts[mailbox_id]) for mailbox_id, _, actual, _ in labeled
    )


def test_forecast_is_non_negative_and_has_no_data_leakage(spark, awkward_dir):
    archive_df = read_archive(spark, awkward_dir)
    full_forecast, truncated_forecast = (
        collect_sorted_rows(
            forecast.forecast_open_backlog(df, SPLIT_DATE).drop("actual_count")
        )
        for df in (
            archive_df,
            archive_df.filter(col("as_of").cast("date") < SPLIT_DATE),
        )
    )
    assert full_forecast == truncated_forecast
    assert min(predicted for *_, predicted in full_forecast) >= 0


def test_models_fall_back_to_defaults_without_training_data(spark):
    archive_df = archive(spark, make_snapshot({"deadline": "16.01.2024"}))
    today = AS_OF.date()
    assert (
        breach.predict_deadline_breach(archive_df, today).first().breach_probability
        == 0.5
    )
    assert (
        clearance_time.predict_clearance_time(archive_df, today).first().predicted_hours
        == 24
    )
    assert (
        classification.suggest_classification(archive_df, today).first().suggested
        is None
    )


@pytest.mark.parametrize("stays", [True, False])
def test_models_train_on_a_single_outcome(spark, stays):
    days = [AS_OF + timedelta(days=day) for day in range(4)]
    train_ticket = {
        "ticket_id": "old",
        "deadline": "16.01.2024",
        "classification": "Fibre",
    }
    archive_df = archive(
        spark,
        make_snapshot(train_ticket),
        make_snapshot(train_ticket if stays else {"ticket_id": None}, as_of=days[1]),
        make_snapshot({"ticket_id": None}, as_of=days[2]),
        make_snapshot({"deadline": "19.01.2024"}, as_of=days[3]),
    )
    today = days[3].date()
    assert breach.predict_deadline_breach(archive_df, today).first()[
        -1
    ] == pytest.approx(float(stays))
    hours = (
        clearance_time.predict_clearance_time(archive_df, today).first().predicted_hours
    )
    assert hours == pytest.approx(48 if stays else 24)
    assert (
        classification.suggest_classification(archive_df, today).first().suggested
        == "Fibre"
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_clusters_explain_substantial_profile_variance(spark, request, folder):
    sql = """
        SELECT mailbox_id, region, technician, count(*), avg((deadline < as_of)::INT),
               avg((deadline > as_of AND deadline <= cutoff)::INT), count(group_id) / count(*)
        FROM ${shared/daily_rows} WHERE level3 AND assigned AND deadline IS NOT NULL
        GROUP BY mailbox_id, region, technician HAVING count(*) >= 20
    """
    data_dir = request.getfixturevalue(folder)
    actual = collect_sorted_rows(
        predictions.cluster_technician_profiles(spark, data_dir)
    )
    assert_same_rows((row[:-1] for row in actual), query_sorted_rows(data_dir, sql))

    def sum_of_squares(rows):
        return np.var([row[4:7] for row in rows], axis=0).sum() * len(rows)

    clusters = [
        [row for row in actual if row[-1] == cluster_no] for cluster_no in range(4)
    ]
    assert sum(map(len, clusters)) == len(actual)
    assert sum(map(sum_of_squares, clusters)) <= 0.55 * sum_of_squares(actual)


@pytest.mark.parametrize(
    ("rows_each", "expected"), [(19, []), (20, [("A", 0), ("B", 0)])]
)
def test_clustering_handles_no_profiles_or_identical_profiles(
    spark, rows_each, expected
):
    archive_df = archive(
        spark, make_snapshot(*[{"technician": "A"}, {"technician": "B"}] * rows_each)
    )
    clustered_df = profiles.cluster_technician_profiles(archive_df)
    assert collect_sorted_rows(clustered_df, "technician", "cluster_no") == expected


def test_each_profile_gets_own_cluster_when_fewer_profiles_than_clusters(spark):
    archive_df = archive(
        spark, make_snapshot(*[{"technician": "A"}, {"group_id": "G1"}] * 20)
    )
    assert collect_sorted_rows(
        profiles.cluster_technician_profiles(archive_df), "cluster_no"
    ) == [(0,), (1,)]


def test_expected_days_match_value_iteration(spark, awkward_dir):
    sql = """
        SELECT mailbox_id,
               if(old.queue IN ('SSOD', 'CSOD'), old.queue, 'other'), old.sla_status = 'overdue',
               if(new.queue IN ('SSOD', 'CSOD'), new.queue, 'other'), new.sla_status = 'overdue'
        FROM ${shared/next_day_moves} WHERE has_next_day
    """
    transitions = defaultdict(list)
    for mailbox_id, team, overdue, *target in query_sorted_rows(awkward_dir, sql):
        transitions[mailbox_id, team, overdue].append((mailbox_id, *target))
    days = {}
    for _ in range(300):
        days = {
            state: 1 + fmean(days.get(target, 0) for target in targets)
            for state, targets in transitions.items()
        }

    actual = collect_sorted_rows(predictions.expected_days_to_clear(spark, awkward_dir))
    assert_same_rows(
        actual,
        ((*state, len(transitions[state]), days[state]) for state in transitions),
    )


def test_expected_days_are_null_for_states_that_may_never_clear(spark):
    queues_by_day = [["CSOD", "CSOD", "FIELD"], ["SSOD"], ["SSOD"]]
    snapshots = (
        make_snapshot(
            *({"queue": queue} for queue in queues), as_of=AS_OF + timedelta(days=day)
        )
        for day, queues in enumerate(queues_by_day)
    )
    actual_df = clearance_chain.expected_days_to_clear(archive(spark, *snapshots))
    expected = [("CSOD", 2, None), ("SSOD", 1, None), ("other", 1, 1.0)]
    assert collect_sorted_rows(actual_df, "team", "moves", "expected_days") == expected

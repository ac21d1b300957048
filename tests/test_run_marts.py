"""Run marts against values worked out by hand."""

import datetime as dt

import pytest

from pacekeep.operators import runs

REPS = (
    "activity_id long, athlete_id long, rep_number int, start_elapsed_s double, start_distance_m double, rep_time_s double, "
    "rep_distance_m double, nominal_distance_m double, gps_distance_m double, pace_s_per_km double, pace_s_per_mi double, "
    "avg_hr double, max_hr double, recovery_time_s double, recovery_distance_m double"
)


def _reps(spark, rows):
    """Reps from (activity, number, seconds, metres, standard metres)."""
    return spark.createDataFrame(
        [(a, 7, n, 0.0, 0.0, s, m, standard, m, s / m * 1000, s / m * 1609.344, None, None, None, None) for a, n, s, m, standard in rows], REPS
    )


def test_labels_group_reps_by_distance_in_order_of_the_first(spark):
    reps = _reps(spark, [(1, 1, 80.0, 400.0, 400.0), (1, 2, 170.0, 800.0, 800.0), (1, 3, 82.0, 400.0, 400.0), (2, 1, 300.0, 1230.0, None)])
    found = {row.activity_id: (row.workout_rep_count, row.workout_label) for row in runs.workout_labels(reps).collect()}
    assert found == {1: (3, "2 x 400 m + 1 x 800 m"), 2: (1, "1 x 1230 m")}


def test_rep_facts_compare_with_reps_of_the_same_distance(spark):
    reps = _reps(
        spark,
        [(1, 1, 80.0, 400.0, 400.0), (1, 2, 83.0, 400.0, 400.0), (1, 3, 80.0, 400.0, 400.0), (1, 4, 170.0, 800.0, 800.0), (2, 1, 70.0, 400.0, 400.0)],
    )
    facts = spark.createDataFrame([(1, dt.date(2026, 3, 5), True), (2, dt.date(2026, 3, 6), False)], "activity_id long, run_date date, is_valid_run boolean")
    found = {row.rep_number: (row.rep_time_vs_avg_s, row.is_fastest_rep) for row in runs.workout_rep_facts(reps, facts).collect()}
    assert found == {1: (-1.0, True), 2: (2.0, False), 3: (-1.0, True), 4: (0.0, True)}


def test_best_rep_takes_the_earliest_of_equal_times(spark):
    reps = _reps(spark, [(1, 1, 80.0, 400.0, 400.0), (2, 1, 79.0, 401.0, 400.0), (3, 1, 79.0, 400.0, 400.0), (3, 2, 60.0, 333.0, None), (4, 1, 90.0, 400.0, 400.0)])
    days = {1: dt.date(2026, 3, 5), 2: dt.date(2026, 3, 9), 3: dt.date(2026, 3, 7), 4: dt.date(2026, 4, 1)}
    facts = spark.createDataFrame([(a, day, True) for a, day in days.items()], "activity_id long, run_date date, is_valid_run boolean")
    best = runs.best_rep_by_distance_month(runs.workout_rep_facts(reps, facts)).collect()
    assert {(row.month_start, row.reps, row.sessions, row.best_rep_time_s, row.best_activity_id) for row in best} == {
        (dt.date(2026, 3, 1), 3, 3, 79.0, 3),
        (dt.date(2026, 4, 1), 1, 1, 90.0, 4),
    }


def test_run_facts_of_a_run_with_everything_and_one_with_nothing(spark):
    activities = spark.createDataFrame(
        [
            (1, 7, "Track", dt.date(2026, 3, 5), 8046.72, 2400.0, 2500.0, 35.0, None, 181.0, False),
            (2, 7, None, None, 150.0, None, 60.0, None, 120.0, None, True),
        ],
        "activity_id long, athlete_id long, activity_name string, run_date date, distance_m double, moving_time_s double, "
        "elapsed_time_s double, elev_gain_m double, avg_hr double, max_hr double, is_manual_entry boolean",
    )
    splits = spark.createDataFrame(
        [(1, 8, 280.0, 5.5, True)],
        "activity_id long, full_km_splits long, fastest_km_pace_s double, km_pace_stddev_s double, is_negative_split boolean",
    )
    streams = spark.createDataFrame(
        [(1, 0.9, 151.5, 10, 20, 30, 40, 50, 0.03)],
        "activity_id long, hr_coverage_pct double, avg_hr_time_weighted double, hr_zone_1_s long, hr_zone_2_s long, "
        "hr_zone_3_s long, hr_zone_4_s long, hr_zone_5_s long, aerobic_decoupling_pct double",
    )
    labels = spark.createDataFrame([(1, 6, "6 x 400 m")], "activity_id long, workout_rep_count long, workout_label string")
    full, bare = (row.asDict() for row in runs.run_facts(activities, splits, streams, labels).orderBy("activity_id").collect())
    assert full == {
        "activity_id": 1, "athlete_id": 7, "activity_name": "Track", "run_date": dt.date(2026, 3, 5),
        "distance_km": 8.05, "distance_mi": 5.0, "moving_time_s": 2400.0, "elapsed_time_s": 2500.0,
        "avg_pace_s_per_km": pytest.approx(298.2582), "avg_pace_s_per_mi": pytest.approx(480.0), "elev_gain_m": 35.0,
        "avg_hr": 151.5, "max_hr": 181.0, "is_manual_entry": False, "hr_coverage_pct": 0.9,
        "hr_zone_1_s": 10, "hr_zone_2_s": 20, "hr_zone_3_s": 30, "hr_zone_4_s": 40, "hr_zone_5_s": 50,
        "aerobic_decoupling_pct": 0.03, "full_km_splits": 8, "fastest_km_pace_s": 280.0, "km_pace_stddev_s": 5.5,
        "is_negative_split": True, "is_interval_workout": True, "workout_rep_count": 6, "workout_label": "6 x 400 m",
        "is_valid_run": True,
    }
    known = {"activity_id": 2, "athlete_id": 7, "distance_km": 0.15, "distance_mi": 0.09, "elapsed_time_s": 60.0, "avg_hr": 120.0,
             "is_manual_entry": True, "is_interval_workout": False, "is_valid_run": False}
    assert bare == dict.fromkeys(full) | known

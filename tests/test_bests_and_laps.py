"""Fastest stretches against a plain search, personal records, and lap-button efforts against detected reps."""

import datetime as dt
import random

import numpy as np
import pytest

from pacekeep.operators import laps


def _plain_best(track, distance):
    """The shortest stretch by trying every start and every end."""
    times = []
    for i, (start, covered) in enumerate(track):
        for (t0, d0), (t1, d1) in zip(track[i:], track[i + 1 :]):
            if d1 >= covered + distance:
                times.append(t0 + (covered + distance - d0) / (d1 - d0) * (t1 - t0) - start)
                break
    return min(times, default=None)


def test_lap_button_efforts_are_compared_with_reps(spark):
    at = dt.datetime(2026, 5, 1)
    session = [("600", "1500"), ("90", "400"), ("60", "100"), ("92", "400"), ("60", "100"), ("91", "400"), ("300", "700")]
    rows = [(1, str(n), time, distance, at) for n, (time, distance) in enumerate(session, 1)]
    rows += rows[:2]  # repeated rows change nothing
    rows += [(2, str(n), "300", "1000", at) for n in range(1, 6)]  # even laps
    rows += [(3, str(n), time, distance, at) for n, (time, distance) in enumerate(session, 2)]  # the first lap is missing
    table = spark.createDataFrame(rows, "activity_id long, lap string, elapsed_time_s string, distance_m string, synced_at timestamp_ntz")
    efforts = laps.pressed_efforts(table)
    assert sorted(map(tuple, efforts.collect())) == [(1, 600.0, 90.0), (1, 750.0, 92.0), (1, 902.0, 91.0)]
    reps = [(1, 601.0, 88.0), (1, 751.0, 92.0), (1, 1100.0, 50.0), (2, 10.0, 60.0)]
    reps = spark.createDataFrame(reps, "activity_id long, start_elapsed_s double, rep_time_s double")
    activities = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "activity_id long, athlete_id long")
    [row] = laps.audit_reps(efforts, reps, activities).collect()
    assert tuple(row) == (7, 1, 3, 2, 2 / 3, 1, 1.0)

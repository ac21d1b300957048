"""Small hand-built inputs for the operator tests."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql import types as T

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("elapsed_s", T.IntegerType()),
        T.StructField("distance_m", T.DoubleType()),
        T.StructField("heart_rate_bpm", T.DoubleType()),
        T.StructField("altitude_m", T.DoubleType()),
        T.StructField("speed_m_s", T.DoubleType()),
    ]
)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("distance_m", T.DoubleType()),
        T.StructField("moving_time_s", T.DoubleType()),
        T.StructField("is_manual_entry", T.BooleanType()),
    ]
)


def _speed(activity: int, t: int) -> float:
    if activity == 1:
        if 300 <= t < 1050:
            return 5.0 if (t - 300) % 250 < 160 else 2.0
        return 3.0
    if activity == 2:
        return 3.0 + 0.25 * math.sin(t / 90)
    if activity == 3:
        return 3.0 if t < 1000 else 4.5
    return 3.0 if t % 180 < 120 else 1.2


def rep_case_samples(spark: SparkSession, athlete_id: int = 7):
    """Four runs sampled every 2 s for 1500 s: intervals, steady, one long finish, walk breaks."""
    rows = []
    for a in (1, 2, 3, 4):
        dist = 0.0
        for t in range(0, 1500, 2):
            v = _speed(a, t)
            rows.append((a, athlete_id, t, dist, None, None, v))
            dist += 2 * v
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def rep_case_activities(spark: SparkSession, athlete_id: int = 7):
    import datetime as dt

    d = dt.date(2026, 9, 1)
    return spark.createDataFrame(
        [(a, athlete_id, d, 4500.0, 1500.0, False) for a in (1, 2, 3, 4)], ACTIVITY_SCHEMA
    )

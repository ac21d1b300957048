import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pacekeep.operators import intervals
from tests.fixtures import ACTIVITY_SCHEMA, SAMPLE_SCHEMA, rep_case_activities, rep_case_samples


def test_three_800m_reps_are_found_and_other_runs_give_none(spark):
    reps = intervals.detect_reps(rep_case_samples(spark), rep_case_activities(spark)).orderBy("rep_number").collect()
    assert [r["activity_id"] for r in reps] == [1, 1, 1]
    assert [r["nominal_distance_m"] for r in reps] == [800, 800, 800]
    assert [r["rep_time_s"] for r in reps] == [160.0, 160.0, 160.0]
    assert [r["recovery_time_s"] for r in reps] == [None, 90.0, 90.0]
    assert all(abs(r["pace_s_per_km"] - 200.0) < 1e-9 for r in reps)


def test_reps_do_not_depend_on_other_athletes(spark):
    alone = intervals.detect_reps(rep_case_samples(spark), rep_case_activities(spark))
    other_samples = rep_case_samples(spark, athlete_id=8).withColumn("activity_id", F.col("activity_id") + 100)
    other_acts = rep_case_activities(spark, athlete_id=8).withColumn("activity_id", F.col("activity_id") + 100)
    both = intervals.detect_reps(
        rep_case_samples(spark).unionByName(other_samples), rep_case_activities(spark).unionByName(other_acts)
    ).filter(F.col("activity_id") < 100)
    assert sorted(alone.collect()) == sorted(both.collect())


@pytest.mark.parametrize(
    "gps, expected", [(700.0, None), (1560.0, 1609), (790.0, 800), (400.0, 400), (250.0, None), (215.0, 200), (5400.0, 5000)]
)
def test_snap_to_standard(spark, gps, expected):
    df = spark.createDataFrame([(gps,)], "d double")
    assert df.select(intervals.snap_to_standard("d").alias("s")).first()["s"] == expected


def test_snap_changes_standard_at_the_geometric_mean(spark):
    middle = math.sqrt(1500 * 1609)
    df = spark.createDataFrame([(middle - 0.01,), (middle + 0.01,)], "d double")
    assert [row.s for row in df.select(intervals.snap_to_standard("d").alias("s")).collect()] == [1500, 1609]


def _flagged(spark, times):
    rows = [(1, 1, t, float(t), None, None, 5.0) for t in times]
    s = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    return s.select("*", F.lit(True).alias("is_fast"))


def test_gaps_of_eight_seconds_merge_and_nine_split(spark):
    times = [0, 2, 10, 12, 21, 23]
    efforts = intervals.find_efforts(_flagged(spark, times)).orderBy("first_s").collect()
    assert [(e["first_s"], e["last_s"]) for e in efforts] == [(0, 12), (21, 23)]


def test_levels_equal_means_over_the_samples_of_each_stretch(spark):
    rnd, rows, t = random.Random(3), [], 0
    for _ in range(400):
        rows.append((1, 1, t, float(t), None, None, round(rnd.uniform(1, 6), 3)))
        t += rnd.choice([1, 2, 2, 3, 9, 14])
    fast = F.floor(F.col("elapsed_s") / 150) % 2 == 0
    flagged = spark.createDataFrame(rows, SAMPLE_SCHEMA).select("*", fast.alias("is_fast"))
    levels = intervals.edge_levels(intervals.find_efforts(intervals.add_speed_sums(flagged))).collect()
    assert len(levels) > 8

    def mean(begin, end):
        own = [row[6] for row in rows if begin <= row[2] <= end]
        return sum(own) / len(own) if own else None

    for row in levels:
        first, last = row["first_s"], row["last_s"]
        inside = mean(first + 10, last - 10) or mean(first, last)
        before, after = mean(first - 40, first - 12) or inside, mean(last + 12, last + 40) or inside
        assert row["rep_speed"] == pytest.approx(inside, abs=1e-9)
        assert row["start_level"] == pytest.approx((before + inside) / 2, abs=1e-9)
        assert row["end_level"] == pytest.approx((after + inside) / 2, abs=1e-9)


def test_asof_interpolation_matches_brute_force(spark):
    rnd = random.Random(5)
    samples = []
    for a in (1, 2):
        t, d = 0, 0.0
        for _ in range(60):
            samples.append((a, 1, t, d, None, None, 3.0))
            t += rnd.choice([1, 2, 2, 3, 7])
            d += rnd.uniform(0, 10)
    # a repeated time point and a zero gap are left out: sample times are unique per activity
    points = [(a, x + 0.5 * rnd.random()) for a in (1, 2) for x in range(-3, 200, 7)]
    s_df = spark.createDataFrame(samples, SAMPLE_SCHEMA)
    p_df = spark.createDataFrame(points, "activity_id bigint, at_s double")
    got = {(r["activity_id"], r["at_s"]): r["distance_m"] for r in intervals.interpolate_asof(p_df, s_df).collect()}

    def brute(a, at):
        mine = sorted((t, d) for (aa, _, t, d, *_rest) in samples if aa == a)
        before = [x for x in mine if x[0] <= at]
        if not before:
            return None
        t0, d0 = before[-1]
        after = [x for x in mine if x[0] > t0]
        if not after:
            return d0
        t1, d1 = after[0]
        return d0 + (at - t0) / (t1 - t0) * (d1 - d0)

    for (a, at), value in got.items():
        want = brute(a, at)
        assert (value is None and want is None) or abs(value - want) < 1e-9


def test_usual_speed_matches_brute_force_median(spark):
    rnd = random.Random(11)
    base = dt.date(2025, 1, 1)
    rows = []
    for k in range(160):
        athlete = 1 + k % 2
        rows.append(
            (k, athlete, base + dt.timedelta(days=rnd.randint(0, 400)), rnd.choice([900.0, 5000.0, 8000.0, 12000.0]),
             rnd.choice([0.0, 1500.0, 2400.0, 3000.0]), rnd.random() < 0.1)
        )
    acts = spark.createDataFrame(rows, ACTIVITY_SCHEMA)
    got = {r["activity_id"]: r["usual_speed_m_s"] for r in intervals.trailing_usual_speed(acts).collect()}

    def median(xs):
        xs = sorted(xs)
        if not xs:
            return None
        m = len(xs) // 2
        return xs[m] if len(xs) % 2 else (xs[m - 1] + xs[m]) / 2

    for k, athlete, day, dist, moving, manual in rows:
        window = [
            d / m for (_, a, dd, d, m, man) in rows
            if a == athlete and 0 <= (day - dd).days <= 60 and d >= 1600 and m > 0 and not man
        ]
        want = median(window)
        assert (got[k] is None and want is None) or abs(got[k] - want) < 1e-9


def test_normal_switch_hides_reps_and_workout_switch_redetects(spark):
    samples = rep_case_samples(spark)
    acts = rep_case_activities(spark)
    reps = intervals.detect_reps(samples, acts)
    overrides = spark.createDataFrame(
        [
            (7, 1, "Workout", dt.datetime(2026, 9, 2)),
            (7, 1, "Normal", dt.datetime(2026, 9, 3)),
            (7, 3, "Workout", dt.datetime(2026, 9, 2)),
            (7, 999, "Workout", dt.datetime(2026, 9, 2)),
        ],
        "athlete_id bigint, activity_id bigint, mode string, set_at timestamp_ntz",
    )
    out = intervals.apply_run_overrides(reps, samples, acts, overrides).collect()
    assert all(r["activity_id"] != 1 for r in out)
    forced = [r for r in out if r["activity_id"] == 3]
    assert forced and all(r["rep_source"] == "override" for r in forced)


def test_edge_distances_equal_asof_interpolation(spark, data_root):
    import os

    from pacekeep.plans.inputs import Inputs

    i = Inputs(spark, os.path.join(data_root, "sf0.01"))
    flagged = intervals.flag_samples(intervals.smooth_series(i.samples))
    levels = intervals.edge_levels(intervals.find_efforts(intervals.add_speed_sums(flagged)))
    edges = intervals.refine_edges(levels, flagged)
    points = edges.select("activity_id", "effort_id", F.col("start_s").alias("at_s"), F.col("start_distance_m").alias("mine"))
    points = points.unionByName(
        edges.select("activity_id", "effort_id", F.col("end_s").alias("at_s"), F.col("end_distance_m").alias("mine"))
    )
    looked_up = intervals.interpolate_asof(points, flagged.select("activity_id", "elapsed_s", "distance_m")).collect()
    assert looked_up
    for r in looked_up:
        assert abs(r["mine"] - r["distance_m"]) <= 1e-9 * max(1.0, abs(r["distance_m"]))

"""Invariants the jobs promise, checked on the shipped tables."""

import os

import pytest
from pyspark.sql import functions as F

from pacekeep.operators import calendar, nutrition
from pacekeep.plans import queries
from pacekeep.plans.incremental import AthleteSubset
from pacekeep.plans.inputs import Inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_zone_seconds_sum_to_seconds_with_heart_rate(spark, root):
    rows = queries.stream_metrics(spark, root).collect()
    for r in rows:
        zones = sum(r[f"hr_zone_{k}_s"] for k in range(1, 6))
        assert abs(zones - r["hr_coverage_pct"] * r["stream_duration_s"]) < 1e-6 * max(1, r["stream_duration_s"])


def test_sample_weights_sum_to_the_span(spark, root):
    weights = queries.sample_weights(spark, root)
    spans = weights.groupBy("activity_id").agg(
        F.sum("sample_s").alias("w"), (F.max("elapsed_s") - F.min("elapsed_s") + 1).alias("span")
    )
    assert spans.filter(F.col("w") != F.col("span")).count() == 0


def test_weekly_zone_sums_match_per_activity_zones(spark, root):
    weekly = queries.hr_zone_weekly(spark, root)
    total_weekly = weekly.agg(*[F.sum(f"zone_{k}_s") for k in range(1, 6)]).first()
    i = Inputs(spark, root)
    valid = i.activities.filter(F.col("distance_m") >= 200).select("activity_id")
    per_run = i.stream_stats.join(valid, "activity_id").agg(*[F.sum(f"hr_zone_{k}_s") for k in range(1, 6)]).first()
    assert [v or 0 for v in total_weekly] == [v or 0 for v in per_run]


def test_weekly_volume_totals_agree_across_week_rules(spark, root):
    vol = queries.weekly_volume_by_unit(spark, root)
    totals = vol.groupBy("unit", "athlete_id", "week_rule").agg(F.sum("distance").alias("d"), F.sum("runs").alias("n"))
    by = {}
    for r in totals.collect():
        by.setdefault((r["unit"], r["athlete_id"]), []).append((r["d"], r["n"]))
    for values in by.values():
        assert len(values) == 2
        (d1, n1), (d2, n2) = values
        assert n1 == n2 and abs(d1 - d2) < 1e-6 * max(1.0, abs(d1))


def test_other_athletes_do_not_change_an_athletes_results(spark, root):
    everyone = Inputs(spark, root)
    athlete = everyone.laps.select("athlete_id").distinct().orderBy("athlete_id").first()["athlete_id"]
    alone = AthleteSubset(spark, root, spark.createDataFrame([(athlete,)], "athlete_id bigint"))
    for job in (
        lambda i: calendar.training_load(calendar.daily_volume(i.activities)),
        lambda i: nutrition.daily_nutrition(i.days, i.goals, i.activities),
        lambda i: i.stream_stats.join(i.activities.select("activity_id", "athlete_id"), "activity_id"),
    ):
        mine = job(alone).collect()
        from_all = job(everyone).filter(F.col("athlete_id") == athlete).collect()
        assert sorted(mine) == sorted(from_all)

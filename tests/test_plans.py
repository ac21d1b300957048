"""Whole-job properties on the shipped tables: plans stay in the JVM, results
ignore partitioning, approximate answers stay within their error bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from pacekeep.operators import intervals, staging
from pacekeep.plans import queries
from pacekeep.plans.inputs import Inputs
from pacekeep.plans.tables import warehouse_tables

PLAN_JOBS = [
    "volume_ramp_entry",
    "stream_metrics",
    "route_profile",
    "detect_workout_reps",
    "daily_nutrition",
    "weekly_summary",
    "run_splits",
    "usual_speed_60d",
]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_have_no_python_udf_or_cartesian_product(spark, small, name):
    plan = getattr(queries, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = queries.stream_metrics(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "cadence" not in plan and "watts" not in plan


def test_results_ignore_shuffle_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(queries.training_load_daily(spark, small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(queries.training_load_daily(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_approx_pace_quantiles_are_actual_values_within_rank_error(spark, small):
    i = Inputs(spark, small)
    values = {}
    for r in i.activities.collect():
        ok = (r["distance_m"] or 0) >= 200 and not r["is_manual_entry"] and (r["moving_time_s"] or 0) > 0
        if ok:
            values.setdefault(r["athlete_id"], []).append(r["moving_time_s"] / r["distance_m"] * 1000)
    for row in queries.approx_pace_quantiles(spark, small).collect():
        xs = sorted(values[row["athlete_id"]])
        n = len(xs)
        for q, col in ((0.1, "p10_pace_s_per_km"), (0.5, "p50_pace_s_per_km"), (0.9, "p90_pace_s_per_km")):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [k + 1 for k, x in enumerate(xs) if abs(x - row[col]) < 1e-9]
            assert ranks, "returned value must be an actual value"
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_weekly_active_athletes_exact_for_small_counts(spark, small):
    i = Inputs(spark, small)
    exact = (
        i.valid_runs.groupBy(F.trunc("run_date", "week").alias("week_start"))
        .agg(F.countDistinct("athlete_id").alias("n"))
        .collect()
    )
    got = {r["week_start"]: r["active_athletes"] for r in queries.approx_weekly_active_athletes(spark, small).collect()}
    assert {r["week_start"]: r["n"] for r in exact} == got


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unique_samples_are_dealt_out_once_for_all_work_on_an_activity(spark, small):
    assert _plan(Inputs(spark, small).stream_stats).count("Exchange hashpartitioning") == 1


def _shuffles(plan) -> int:
    """Shuffles in a physical plan, without those that made the copies it reads."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    inputs = plan.children()
    return (plan.nodeName() == "Exchange") + sum(_shuffles(inputs.apply(n)) for n in range(inputs.size()))


def test_no_table_of_all_seconds_is_held_in_memory(spark, small):
    samples = Inputs(spark, small).samples
    assert "Aggregate" not in _plan(samples)
    assert _plan(samples).count("Sort [") == _plan(staging.by_time(samples)).count("Sort [") == 1


def test_stream_metrics_are_computed_once_for_all_tables(spark, small):
    assert "Window" not in _plan(warehouse_tables(Inputs(spark, small))["int_stream_metrics"])


def test_both_speed_levels_come_from_one_pass_over_a_run(spark, small):
    flagged = intervals.flag_samples(intervals.smooth_series(Inputs(spark, small).samples))
    assert _plan(flagged).count("percentile(") == 1


def test_numbers_are_cleaned_without_a_trimmed_copy_of_each_cell(spark, small):
    assert "trim(" not in _plan(queries.stage_sensor_samples(spark, small))

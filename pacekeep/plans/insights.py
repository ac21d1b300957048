"""Questions that athletes and their coaches ask of the stored history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacekeep.functions.calendar import week_start
from pacekeep.operators import bests, heart_rate, history, laps, nutrition, staging
from pacekeep.operators.calendar import run_km
from pacekeep.operators.intervals import STANDARD_DISTANCES_M
from pacekeep.plans.inputs import Inputs
from pacekeep.plans.tables import warehouse_tables
from pacekeep.sources.io import kept_partitioned, materialize


def long_run_share_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete and Monday week, how much of the distance came from the longest run."""
    km = F.col("km")
    return (
        Inputs(spark, root)
        .valid_runs.where("run_date is not null")
        .select("athlete_id", week_start("run_date", "mon").alias("week_start"), run_km().alias("km"))
        .groupBy("athlete_id", "week_start")
        .agg(F.count("*").alias("runs"), F.sum(km).alias("run_km"), F.max(km).alias("long_run_km"))
        .withColumn("long_run_share", F.col("long_run_km") / F.col("run_km"))
    )


def weekly_volume_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Weekly volume as reported when the week closed, beside the volume that later syncs left.

    Each synced version of an activity counts in the week of its own run date: as reported if it was the latest
    one when that week ended, and as current if no later version exists.
    """
    versions = staging.latest_activity_rows(Inputs(spark, root).laps, by=("activity_id", "synced_at"))
    following = F.lead("synced_at").over(Window.partitionBy("activity_id").orderBy("synced_at"))
    close = F.date_add("week_start", 7).cast("timestamp_ntz")
    synced, following_sync = (F.col(name).cast("timestamp_ntz") for name in ("synced_at", "following"))
    runs = (
        staging.type_activities(versions, keep_sync=True)
        .withColumn("following", following)
        .where(staging.valid_run() & F.col("run_date").isNotNull())
        .withColumn("week_start", week_start("run_date", "mon"))
        .withColumn("reported", (synced < close) & F.coalesce(following_sync >= close, F.lit(True)))
        .withColumn("current", F.col("following").isNull())
        .where("reported or current")
    )
    sides = [
        column
        for side in ("reported", "current")
        for column in (F.count_if(side).alias(f"{side}_runs"), F.sum(F.when(F.col(side), run_km()).otherwise(0.0)).alias(f"{side}_km"))
    ]
    late = F.round(F.col("current_km") - F.col("reported_km"), 2)
    return runs.groupBy("athlete_id", "week_start").agg(*sides).withColumn("late_km", late)


def activity_history(spark: SparkSession, root: str) -> DataFrame:
    """Store what the export said about each run at any moment, and what each sync changed."""
    return materialize(history.activity_history(Inputs(spark, root).laps), "activity_history")


def fuelling_effect(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's runs after days that hit the calorie target, beside those after days that missed it."""
    i = Inputs(spark, root)
    days = nutrition.goal_adherence(nutrition.daily_with_goals(staging.stage_intake_days(_all_intake_rows(i)), i.goals))
    # A day logged twice is a hit if one of its rows is.
    before = days.groupBy("athlete_id", F.date_add("log_date", 1).alias("run_date")).agg(F.max("hit_calorie_goal").alias("hit"))
    state = F.when(F.col("hit"), "hit").when(~F.col("hit"), "missed").otherwise("unknown")
    timed = F.col("moving_time_s").isNotNull()
    pace = F.try_divide(F.sum("moving_time_s"), F.sum(F.when(timed, F.col("distance_m")))) * 1000
    return (
        i.valid_runs.join(i.stream_stats, "activity_id", "left")
        .join(before, ["athlete_id", "run_date"], "left")
        .groupBy("athlete_id", state.alias("day_before"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            pace.alias("avg_pace_s_per_km"),
            F.avg(F.coalesce("avg_hr", "avg_hr_time_weighted")).alias("avg_hr"),
            F.avg("aerobic_decoupling_pct").alias("avg_decoupling_pct"),
        )
    )


def _all_intake_rows(i: Inputs) -> DataFrame:
    """The nutrition log with its archived part."""
    return i.intake_rows.unionByName(i.raw("intake_log_archive"), allowMissingColumns=True)


def goal_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """Mean intake and hit rates under an athlete's old targets beside those under the new ones."""
    i = Inputs(spark, root)
    rows = _all_intake_rows(i)
    goals = i.goals.withColumns({"since": F.col("valid_from"), "until": F.col("valid_to")})
    days = nutrition.point_in_time_join(
        staging.stage_intake_days(rows), goals, keep=(*nutrition.GOAL_COLUMNS, "since", "until")
    ).where("since is not null")
    share = lambda hit: F.avg(F.coalesce(F.col(hit), F.lit(False)).cast("int"))
    measures = {
        "days": F.count("*"),
        "avg_calories": F.avg("calories"),
        "avg_protein_g": F.avg("protein_g"),
        "protein_hit_rate": share("hit_protein_goal"),
        "calorie_hit_rate": share("hit_calorie_goal"),
    }
    windows = (
        nutrition.goal_adherence(days)
        .groupBy("athlete_id", "since", "until")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )

    def side(edge: str, suffix: str) -> DataFrame:
        renamed = [F.col(name).alias(f"{name}_{suffix}") for name in measures]
        return windows.select("athlete_id", F.col(edge).alias("change_date"), *renamed)

    starts = i.goals.select("athlete_id", F.col("valid_from").alias("change_date"))
    ends = i.goals.select("athlete_id", F.col("valid_to").alias("change_date"))
    key = ["athlete_id", "change_date"]
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("days_before", "days_after")]
    rest = [f"{name}_{suffix}" for name in list(measures)[1:] for suffix in ("before", "after")]
    return (
        starts.intersect(ends)
        .join(side("until", "before"), key, "left")
        .join(side("since", "after"), key, "left")
        .where("days_before > 0 or days_after > 0")
        .select(*key, *counts, *rest)
    )


def _best_times(i: Inputs, distances: tuple[int, ...]) -> DataFrame:
    """Every valid run's fastest stretch over each distance, stored."""
    runs = i.valid_runs.select("activity_id", "athlete_id", "run_date")
    return materialize(bests.fastest_stretches(i.samples, distances).join(runs, "activity_id"), "run_best_times")


def personal_best_progression(spark: SparkSession, root: str) -> DataFrame:
    """Store every run's fastest stretch over the standard distances, then list each personal record as it fell."""
    records = bests.personal_records(_best_times(Inputs(spark, root), STANDARD_DISTANCES_M))
    return records.select("athlete_id", "distance_m", "run_date", "activity_id", "best_time_s", "gain_s")


def critical_speed_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's critical speed and distance reserve, month by month, from the best times of three months."""
    return bests.critical_speed(_best_times(Inputs(spark, root), bests.CRITICAL_DISTANCES_M))


def missing_heart_rate_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Average heart rate of every run with samples, estimated from the athlete's other runs."""
    efforts = heart_rate.run_efforts(Inputs(spark, root).share("samples").samples)
    return heart_rate.estimate_heart_rate(materialize(efforts, "run_efforts"))


def rep_detection_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete, the share of lap-button efforts that rep detection finds, its false reps and its time error."""
    i = Inputs(spark, root).share("activities", "samples")
    return laps.audit_reps(materialize(laps.pressed_efforts(i.laps), "pressed_efforts"), i.reps, i.activities)


#: Stored tables by the job that makes them, with their keys.  The second entry names the date or id that must be there.
_STORED = {
    "date_spine": ("dim_date", "date_day", ("athlete_id", "date_day")),
    "training_load_daily": ("fct_training_load_daily", "date_day", ("athlete_id", "date_day")),
    "weekly_summary": ("mart_weekly_summary", "week_start", ("athlete_id", "week_start")),
    "daily_with_goals": (None, "log_date", ("athlete_id", "log_date")),
    "daily_nutrition": ("fct_daily_nutrition", "log_date", ("athlete_id", "log_date")),
    "run_facts": ("fct_runs", "activity_id", ("activity_id",)),
    "split_metrics": ("int_split_metrics", "activity_id", ("activity_id",)),
    "stream_metrics": ("int_stream_metrics", "activity_id", ("activity_id",)),
    "stage_mile_splits": ("stg_mile_splits", "activity_id", ("activity_id", "split_number")),
    "run_splits": ("fct_run_splits", "activity_id", ("activity_id", "split_unit", "split_number")),
    "route_profile": ("fct_run_route_profile", "activity_id", ("activity_id", "segment_index")),
    "detect_workout_reps": ("int_workout_reps", "activity_id", ("activity_id", "rep_number")),
    "workout_rep_facts": ("fct_workout_reps", "activity_id", ("activity_id", "rep_number")),
    "goal_history": ("stg_goals", "day_type", None),
}


def mart_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables of a build, then count repeated keys, missing keys and orphans in the stored copies."""
    i = Inputs(spark, root).share("activities")
    with kept_partitioned(staging.by_time(i.samples)) as i.samples:
        built = warehouse_tables(i) | {None: nutrition.daily_with_goals(i.days, i.goals)}
        stored = {name: materialize(built[source], name) for name, (source, *_) in _STORED.items()}
    return integrity_failures(stored)


def integrity_failures(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per table and check with the number of failures."""
    failures = {}
    for name, (_, needed, key) in _STORED.items():
        failures[name, "not_null"] = stored[name].where(F.col(needed).isNull())
        if key:
            failures[name, "unique"] = stored[name].groupBy(*key).count().where("count > 1")
    for name in ("run_splits", "route_profile", "workout_rep_facts"):
        failures[name, "parent"] = stored[name].join(stored["run_facts"].select("activity_id"), "activity_id", "left_anti")
    dates = stored["date_spine"].select("athlete_id", F.col("date_day").alias("log_date"))
    failures["daily_nutrition", "parent"] = stored["daily_nutrition"].join(dates, ["athlete_id", "log_date"], "left_anti")
    failures["run_splits", "accepted"] = stored["run_splits"].where("split_unit is null or split_unit not in ('km', 'mi')")
    rows = [
        rows.agg(F.count("*").alias("failures")).select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failures")
        for (table, check), rows in failures.items()
    ]
    return reduce(DataFrame.unionByName, rows)

"""One job per report or check, each taking ``(spark, root)`` where ``root`` holds the raw exports.

The functions only wire staged inputs to operators; the logic lives in
``pacekeep.operators``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeep.functions.cleaning import clean_numeric, is_blank, parse_pace
from pacekeep.operators import calendar, intervals, nutrition, runs, series, staging
from pacekeep.plans.inputs import Inputs
from pacekeep.sources.io import kept_partitioned, materialize

# --- staging ---------------------------------------------------------------


def stage_activities(spark: SparkSession, root: str) -> DataFrame:
    """Store the typed activities: latest sync per activity, lowest lap representing it."""
    return materialize(Inputs(spark, root).activities, "stg_activities")


def stage_km_splits(spark: SparkSession, root: str) -> DataFrame:
    """Typed kilometre splits with pace recomputed from time and distance."""
    return Inputs(spark, root).km_splits


def stage_mile_splits(spark: SparkSession, root: str) -> DataFrame:
    """Typed mile splits with pace recomputed from time and distance."""
    return Inputs(spark, root).mile_splits


def stage_sensor_samples(spark: SparkSession, root: str) -> DataFrame:
    """Typed samples, repeated rows kept as exported."""
    return staging.stage_samples(Inputs(spark, root).sample_rows)


def stage_intake_days(spark: SparkSession, root: str) -> DataFrame:
    """Real logged days of the nutrition sheet with typed macros."""
    return Inputs(spark, root).days


def goal_history(spark: SparkSession, root: str) -> DataFrame:
    """The wide targets sheet as a type-2 history, windows read from the headers."""
    return Inputs(spark, root).goals


MACRO_CELLS = ("protein", "carbs", "fat", "calories", "maintenance_calories")


def clean_numeric_cells(spark: SparkSession, root: str) -> DataFrame:
    """Per macro column: cells that are numbers, blank, or junk."""
    rows = Inputs(spark, root).intake_rows
    aggs = []
    for c in MACRO_CELLS:
        num = clean_numeric(c).isNotNull()
        blank = is_blank(c)
        aggs += [
            F.sum(num.cast("bigint")).alias(f"{c}__n"),
            F.sum(blank.cast("bigint")).alias(f"{c}__b"),
            F.sum((~num & ~blank).cast("bigint")).alias(f"{c}__j"),
        ]
    counts = rows.agg(*aggs)
    parts = [
        counts.select(
            F.lit(c).alias("column_name"),
            F.coalesce(F.col(f"{c}__n"), F.lit(0)).alias("numeric_cells"),
            F.coalesce(F.col(f"{c}__b"), F.lit(0)).alias("blank_cells"),
            F.coalesce(F.col(f"{c}__j"), F.lit(0)).alias("junk_cells"),
        )
        for c in MACRO_CELLS
    ]
    return reduce(DataFrame.unionByName, parts)


def parse_pace_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct grade-adjusted pace text, its seconds and how often it occurs."""
    rows = Inputs(spark, root).km_rows
    return (
        rows.groupBy(F.col("grade_adj_pace").alias("pace_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("pace_text", parse_pace("pace_text").alias("seconds"), "rows")
    )


def sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Nutrition sheet rows normalised to plain text (blank rows dropped)."""
    from pacekeep.sources.sheet import normalize_sheet

    return normalize_sheet(Inputs(spark, root).intake_rows)


# --- calendar and load -------------------------------------------------------


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Dense per-athlete calendar over run and log dates with week, month, day name and sync coverage."""
    i = Inputs(spark, root)
    return calendar.date_spine(i.activities, i.days)


def daily_run_volume(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled count and rounded km of valid runs per athlete and covered day."""
    return calendar.daily_volume(Inputs(spark, root).activities)


def training_load_daily(spark: SparkSession, root: str) -> DataFrame:
    """Store acute 7-day and chronic 28-day running load and their ratio per athlete and covered day."""
    return materialize(volume_ramp_entry(spark, root), "fct_training_load_daily")


def volume_ramp_entry(spark: SparkSession, root: str) -> DataFrame:
    """Is training volume ramping too fast: raw laps straight to daily acute and chronic load."""
    return calendar.training_load(calendar.daily_volume(Inputs(spark, root).activities))


def weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete and Monday week: running volume, long run and pace beside nutrition adherence."""
    i = Inputs(spark, root)
    spine = calendar.date_spine(i.activities, i.days)
    weekly = calendar.weekly_summary(spine, i.activities, i.nutrition)
    return materialize(weekly, "mart_weekly_summary").orderBy("athlete_id", "week_start")


def weekly_volume_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Weekly valid-run volume per athlete for Sunday and Monday weeks, in km and miles."""
    acts = Inputs(spark, root).activities
    parts = [calendar.weekly_volume(acts, rule, unit) for rule in ("sun", "mon") for unit in ("km", "mi")]
    return reduce(DataFrame.unionByName, parts)


# --- nutrition ---------------------------------------------------------------


def daily_with_goals(spark: SparkSession, root: str) -> DataFrame:
    """Each logged day with the targets in force for its athlete and day type on that date."""
    i = Inputs(spark, root)
    return nutrition.daily_with_goals(i.days, i.goals)


def goal_adherence(spark: SparkSession, root: str) -> DataFrame:
    """Per logged day: deltas to the targets in force, hit flags and energy from macros."""
    i = Inputs(spark, root)
    return nutrition.goal_adherence(nutrition.daily_with_goals(i.days, i.goals)).select(
        "athlete_id",
        "log_date",
        "goal_id",
        "calories_vs_goal",
        "protein_g_vs_goal",
        "hit_protein_goal",
        "hit_calorie_goal",
        "calories_from_macros",
    )


def intake_rolling_3d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing three-calendar-day mean calories and protein per athlete and logged date."""
    return nutrition.intake_rolling_3d(Inputs(spark, root).days)


DAILY_NUTRITION_COLUMNS = (
    "athlete_id",
    "log_date",
    "day_type",
    "calories",
    "protein_g",
    "goal_id",
    "calories_goal",
    "protein_g_goal",
    "hit_protein_goal",
    "hit_calorie_goal",
    "calories_from_macros",
    "calories_3d_avg",
    "protein_g_3d_avg",
    "strava_runs",
    "strava_run_km",
)


def daily_nutrition(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily nutrition mart with every goal column and return its headline columns."""
    return materialize(Inputs(spark, root).nutrition, "fct_daily_nutrition").select(*DAILY_NUTRITION_COLUMNS)


# --- sensor series -----------------------------------------------------------


def sample_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each unique sample weighted by the gap to the next sample of its activity."""
    s = Inputs(spark, root).samples
    return series.sample_weights(s).select("activity_id", "elapsed_s", "sample_s")


def stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per activity: time-weighted duration, moving time, HR coverage and mean, zone seconds, decoupling."""
    return Inputs(spark, root).stream_stats


def split_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Pacing profile per activity from its full kilometre splits."""
    return Inputs(spark, root).split_stats


def route_profile(spark: SparkSession, root: str) -> DataFrame:
    """Valid runs compressed into 100 m route segments with pace, altitude and heart rate."""
    i = Inputs(spark, root)
    return series.route_profile(i.samples, i.activities)


def hr_zone_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Seconds per heart-rate zone per athlete and Monday week over valid runs."""
    i = Inputs(spark, root)
    return series.hr_zone_weekly(i.samples, i.activities)


def decoupling_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly aerobic decoupling of valid runs with at least 80 % HR coverage, per athlete."""
    i = Inputs(spark, root)
    return series.decoupling_trend_weekly(i.stream_stats, i.activities)


def split_pace_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly median and best full-kilometre split pace of valid runs, per athlete."""
    i = Inputs(spark, root)
    return series.split_pace_by_month(i.km_splits, i.activities)


# --- interval detection ------------------------------------------------------


def smoothed_speed(spark: SparkSession, root: str) -> DataFrame:
    """Centred ±6 s mean speed of each sample, the first stage of interval detection."""
    s = intervals.smooth_series(Inputs(spark, root).samples)
    return s.select("activity_id", "elapsed_s", "smoothed_speed_m_s")


def usual_speed_60d(spark: SparkSession, root: str) -> DataFrame:
    """Each activity's usual speed: median of the athlete's eligible runs in the trailing 60 days."""
    return intervals.trailing_usual_speed(Inputs(spark, root).activities)


def speed_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per activity easy, fast and threshold speeds and whether it could hold intervals."""
    return intervals.speed_thresholds(intervals.smooth_series(Inputs(spark, root).samples))


def fast_efforts(spark: SparkSession, root: str) -> DataFrame:
    """Islands of fast samples in candidate interval runs, short gaps merged."""
    flagged = intervals.flag_samples(intervals.smooth_series(Inputs(spark, root).samples))
    return intervals.find_efforts(flagged).select(
        "activity_id",
        F.col("effort_id").cast("int").alias("effort_number"),
        "first_s",
        "last_s",
        "avg_hr",
        "max_hr",
    )


def rep_edges(spark: SparkSession, root: str) -> DataFrame:
    """Each effort's refined start and end with the levels that placed them."""
    flagged = intervals.flag_samples(intervals.smooth_series(Inputs(spark, root).samples))
    levels = intervals.edge_levels(intervals.find_efforts(intervals.add_speed_sums(flagged)))
    edges = intervals.refine_edges(levels, flagged)
    return levels.select(
        "activity_id", "effort_id", "first_s", "last_s", "rep_speed", "start_level", "end_level"
    ).join(
        edges.select("activity_id", "effort_id", "start_s", "end_s", "start_distance_m", "end_distance_m"),
        ["activity_id", "effort_id"],
    )


def distance_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Distance at the middle of each activity plus a quarter second, by as-of interpolation."""
    s = Inputs(spark, root).samples.filter(F.col("distance_m").isNotNull())
    points = s.groupBy("activity_id").agg(
        ((F.min("elapsed_s") + F.max("elapsed_s")) / F.lit(2.0) + F.lit(0.25)).alias("at_s")
    )
    return intervals.interpolate_asof(points, s).select("activity_id", "at_s", "distance_m")


def snap_standard_distance(spark: SparkSession, root: str) -> DataFrame:
    """Lap distances of each activity's current version snapped to standard distances."""
    laps = Inputs(spark, root).laps
    latest = laps.groupBy("activity_id").agg(F.max("synced_at").alias("_latest"))
    current = laps.join(latest, "activity_id").filter(F.col("synced_at") == F.col("_latest"))
    d = clean_numeric("distance_m")
    return current.filter(d > 0).select(
        "activity_id",
        "lap",
        d.alias("distance_m"),
        intervals.snap_to_standard(d).cast("int").alias("nominal_distance_m"),
    )


def detect_workout_reps(spark: SparkSession, root: str) -> DataFrame:
    """Interval reps of every run, detected from the speed stream alone."""
    return Inputs(spark, root).reps


def apply_rep_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Detected reps after each athlete's latest Workout/Normal switch per run."""
    i = Inputs(spark, root)
    return intervals.apply_run_overrides(
        i.reps, i.samples, i.activities, i.override_rows, i.params, materialize=materialize
    )


# --- run marts ---------------------------------------------------------------


def workout_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per workout run, rep count and a label such as '4 x 400 m + 2 x 800 m'."""
    return runs.workout_labels(Inputs(spark, root).reps)


def run_facts(spark: SparkSession, root: str) -> DataFrame:
    """The per-run mart: distance, pace, HR, zones, decoupling, split profile, workout label, validity."""
    return Inputs(spark, root).share("samples").runs


def run_splits(spark: SparkSession, root: str) -> DataFrame:
    """Kilometre and mile splits of valid runs in one table with a partial-split flag."""
    i = Inputs(spark, root)
    return runs.run_splits(i.km_splits, i.mile_splits, i.activities)


def workout_rep_facts(spark: SparkSession, root: str) -> DataFrame:
    """Reps of valid runs with run date, gap to the mean of same-distance reps and fastest flag."""
    i = Inputs(spark, root).share("samples")
    return runs.workout_rep_facts(i.reps, i.runs)


def best_rep_by_distance_month(spark: SparkSession, root: str) -> DataFrame:
    """Fastest snapped rep per athlete, standard distance and month, to follow interval progression."""
    return runs.best_rep_by_distance_month(workout_rep_facts(spark, root))


# --- checks ------------------------------------------------------------------


# --- reports -----------------------------------------------------------------


def sync_lag_by_athlete(spark: SparkSession, root: str) -> DataFrame:
    """How late activities reach the export, per athlete that holds them now."""
    laps = Inputs(spark, root).laps
    current = F.max(F.struct(staging.activity_version_key(laps), "athlete_id", "run_date"))
    per_activity = (
        laps.groupBy("activity_id")
        .agg(current.alias("current"), F.min("synced_at").alias("first_sync"), F.max("synced_at").alias("last_sync"))
        .select("current.athlete_id", staging.parse_iso_date("current.run_date").alias("run_date"), "first_sync", "last_sync")
    )
    lag = F.datediff(F.to_date("first_sync"), F.col("run_date"))
    return (
        per_activity.withColumn("lag_days", lag)
        .groupBy("athlete_id")
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.sum((F.col("lag_days") > 7).cast("bigint")).alias("late_activities"),
            F.sum((F.col("last_sync") > F.col("first_sync")).cast("bigint")).alias("resynced_activities"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
        .select(
            "athlete_id",
            "activities",
            F.coalesce("late_activities", F.lit(0)).alias("late_activities"),
            F.coalesce("resynced_activities", F.lit(0)).alias("resynced_activities"),
            "max_lag_days",
        )
    )


def approx_pace_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of run pace per athlete (mergeable sketch)."""
    acts = Inputs(spark, root).activities
    pace = F.col("moving_time_s") / F.col("distance_m") * F.lit(1000.0)
    values = acts.filter(
        staging.valid_run("distance_m") & ~F.col("is_manual_entry") & (F.col("moving_time_s") > 0)
    ).select("athlete_id", pace.alias("pace"))
    q = F.percentile_approx("pace", [0.1, 0.5, 0.9], accuracy)
    return values.groupBy("athlete_id").agg(q.alias("_q")).select(
        "athlete_id",
        F.col("_q")[0].alias("p10_pace_s_per_km"),
        F.col("_q")[1].alias("p50_pace_s_per_km"),
        F.col("_q")[2].alias("p90_pace_s_per_km"),
    )


def approx_weekly_active_athletes(spark: SparkSession, root: str, lg_k: int = 15) -> DataFrame:
    """Approximate distinct athletes with a valid run per Monday week, from mergeable HLL sketches."""
    acts = Inputs(spark, root).valid_runs
    return (
        acts.groupBy(F.trunc("run_date", "week").alias("week_start"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("athlete_id", lg_k)).alias("active_athletes"))
        .select("week_start", F.col("active_athletes").cast("bigint"))
    )

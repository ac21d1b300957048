"""The data checks of the warehouse, over its tables by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeep.operators import quality

#: Key of each table, and the parent whose key must hold its first column.
KEYS = {
    "stg_mile_splits": (("activity_id", "split_number"), None),
    "int_split_metrics": (("activity_id",), None),
    "int_stream_metrics": (("activity_id",), None),
    "int_workout_reps": (("activity_id", "rep_number"), None),
    "dim_date": (("athlete_id", "date_day"), None),
    "fct_runs": (("activity_id",), "stg_activities"),
    "fct_run_splits": (("activity_id", "split_unit", "split_number"), "fct_runs"),
    "fct_run_route_profile": (("activity_id", "segment_index"), "fct_runs"),
    "fct_workout_reps": (("activity_id", "rep_number"), "fct_runs"),
    "fct_daily_nutrition": (("athlete_id", "log_date"), None),
    "fct_training_load_daily": (("athlete_id", "date_day"), None),
    "mart_weekly_summary": (("athlete_id", "week_start"), None),
}


MACRO_TOLERANCE = 0.15
MAX_SYNC_LAG_DAYS = 7


def row_conditions(table: str) -> dict[str, Column]:
    """Checks that look at one row of ``table`` at a time: name and condition of a bad row."""
    null, outside = quality.not_null_condition, quality.range_condition
    conditions = {
        "stg_activities": {
            "not_null_activities_activity_id": null("activity_id"),
            "not_null_activities_run_date": null("run_date"),
            "not_null_activities_distance_m": null("distance_m"),
            "range_activity_distance": outside("distance_m", 0, 50000),
        },
        "stg_km_splits": {
            "not_null_km_splits_activity_id": null("activity_id"),
            "not_null_km_splits_split_number": null("split_number"),
            "range_km_split_pace": outside("pace_s_per_km", 120, 1200, F.col("distance_m") >= 500),
        },
        "stg_samples": {
            "not_null_samples_activity_id": null("activity_id"),
            "not_null_samples_elapsed_s": null("elapsed_s"),
            "range_sample_heart_rate": outside("heart_rate_bpm", 40, 220),
        },
        "stg_intake_days": {
            "not_null_intake_days_log_date": null("log_date"),
            "not_null_intake_days_day_type": null("day_type"),
            "not_null_intake_days_calories": null("calories"),
        },
        "stg_goals": {"not_null_goals_valid_from": null("valid_from"), "not_null_goals_goal_id": null("goal_id")},
        "int_stream_metrics": {"range_hr_coverage": outside("hr_coverage_pct", 0, 1)},
        "fct_workout_reps": {"range_rep_time": outside("rep_time_s", 30, 3600), "range_rep_pace": outside("pace_s_per_km", 120, 600)},
        "fct_training_load_daily": {"range_acute_chronic_ratio": outside("acute_chronic_ratio", 0, 4)},
        "mart_weekly_summary": {"range_protein_hit_rate": outside("protein_goal_hit_rate", 0, 1)},
        "fct_run_route_profile": {"range_route_pace": outside("pace_s_per_km", 0, 86400)},
    }.get(table, {})
    key, _ = KEYS.get(table, ((), None))
    return conditions | {f"not_null_{table}_{column}": null(column) for column in key}


def table_checks(t: dict[str, DataFrame], max_lag_days: int = MAX_SYNC_LAG_DAYS) -> list[quality.Check]:
    """Checks that compare rows or tables: unique keys, parents, accepted values, sums and warnings."""
    acts, km, mile, samples = t["stg_activities"], t["stg_km_splits"], t["stg_mile_splits"], t["stg_samples"]
    days, goals = t["stg_intake_days"], t["stg_goals"]
    nutrition = t["fct_daily_nutrition"].withColumn("day", F.struct("athlete_id", "log_date"))
    calendar_days = t["dim_date"].select(F.struct("athlete_id", F.col("date_day").alias("log_date")).alias("day"))
    C = quality.Check
    checks = [
        C("unique_activities_activity_id", "error", quality.check_unique(acts, ["activity_id"])),
        C("unique_km_splits_activity_split", "error", quality.check_unique(km, ["activity_id", "split_number"])),
        C("unique_samples_activity_second", "error", quality.check_unique_in_series(samples, "activity_id", "elapsed_s")),
        C("unique_intake_days_athlete_date", "error", quality.check_unique(days, ["athlete_id", "log_date"])),
        C("unique_goals_goal_id", "error", quality.check_unique(goals, ["goal_id"])),
        C("accepted_values_intake_day_type", "error", quality.check_accepted_values(days, "day_type", quality.ACCEPTED_DAY_TYPES)),
        C("accepted_values_goals_day_type", "error", quality.check_accepted_values(goals, "day_type", quality.ACCEPTED_DAY_TYPES)),
        C("accepted_values_run_splits_unit", "error", quality.check_accepted_values(t["fct_run_splits"], "split_unit", ("mi", "km"))),
        C("relationships_km_splits_activities", "error", quality.count_orphans(km, "activity_id", acts, "activity_id"), weight="rows"),
        C("relationships_mile_splits_activities", "error", quality.count_orphans(mile, "activity_id", acts, "activity_id"), weight="rows"),
        C("relationships_samples_activities", "error", quality.count_orphans(samples, "activity_id", acts, "activity_id"), weight="rows"),
        C("relationships_nutrition_dates", "error", quality.count_orphans(nutrition, "day", calendar_days, "day"), weight="rows"),
        C("no_overlapping_goal_windows", "error", quality.check_no_overlap(goals, ("athlete_id", "day_type"))),
        C("splits_sum_to_activity_distance", "error", quality.check_splits_reconcile(acts, km)),
        C(
            "warn_logged_calories_match_macros",
            "warn",
            quality.check_macro_calories(days, MACRO_TOLERANCE),
            f"Days logged more than {MACRO_TOLERANCE:.0%} away from the energy of their macros: {{n}}",
        ),
        C(
            "warn_sync_is_fresh",
            "warn",
            quality.check_freshness(acts, days, max_lag_days),
            f"Athletes who logged food more than {max_lag_days} days after their last synced run: {{n}}",
        ),
    ]
    for name, (key, parent) in KEYS.items():
        checks.append(C(f"unique_{name}", "error", quality.check_unique(t[name], list(key))))
        if parent:
            orphans = quality.count_orphans(t[name], key[0], t[parent], key[0])
            checks.append(C(f"relationships_{name}_{parent}", "error", orphans, weight="rows"))
    return checks


def declared_checks(
    t: dict[str, DataFrame], max_lag_days: int = MAX_SYNC_LAG_DAYS, counted: dict[str, int] | None = None
) -> list[quality.Check]:
    """All data checks over the warehouse's tables.

    ``counted`` holds the failures of row checks that were counted while the
    tables were written; the rows of other tables are counted here.
    """
    counted = counted or {}
    checks = [quality.Check(name, "error", failures=failures) for name, failures in counted.items()]
    for table, df in t.items():
        checks += [
            quality.row_check(name, "error", df, condition)
            for name, condition in row_conditions(table).items()
            if name not in counted
        ]
    return checks + table_checks(t, max_lag_days)

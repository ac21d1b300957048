"""The warehouse's tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pacekeep.operators import calendar, runs, series
from pacekeep.plans.inputs import Inputs

#: Staged and intermediate tables with the model each holds, in the order in which they build on each other.
STORED_MODELS = {
    "stg_activities": "activities",
    "stg_km_splits": "km_splits",
    "stg_mile_splits": "mile_splits",
    "stg_samples": "samples",
    "stg_intake_days": "days",
    "stg_goals": "goals",
    "int_split_metrics": "split_stats",
    "int_stream_metrics": "stream_stats",
    "int_workout_reps": "reps",
}
MARTS = (
    "dim_date",
    "fct_runs",
    "fct_run_splits",
    "fct_run_route_profile",
    "fct_workout_reps",
    "fct_daily_nutrition",
    "fct_training_load_daily",
    "mart_weekly_summary",
)


#: Marts with a row for each day, stored in folders by month, with the column that holds the day.
DAILY_MARTS = {"dim_date": "date_day", "fct_daily_nutrition": "log_date", "fct_training_load_daily": "date_day"}


def build_marts(i: Inputs) -> dict[str, DataFrame]:
    """The eight marts of the warehouse."""
    acts, samples, runs_mart, nutrition = i.activities, i.samples, i.runs, i.nutrition
    spine = calendar.date_spine(acts, i.days)
    return {
        "dim_date": spine,
        "fct_runs": runs_mart,
        "fct_run_splits": runs.run_splits(i.km_splits, i.mile_splits, acts),
        "fct_run_route_profile": series.route_profile(samples, acts),
        "fct_workout_reps": runs.workout_rep_facts(i.reps, runs_mart),
        "fct_daily_nutrition": nutrition,
        "fct_training_load_daily": calendar.training_load(calendar.daily_volume(acts)),
        "mart_weekly_summary": calendar.weekly_summary(spine, acts, nutrition),
    }


def warehouse_tables(i: Inputs) -> dict[str, DataFrame]:
    """All tables as plans over ``i``, with the models that several of them read stored."""
    i.share("stream_stats", "runs")
    return {name: getattr(i, model) for name, model in STORED_MODELS.items()} | build_marts(i)

"""Point-in-time goals, adherence and rolling intake.

Every operator keeps one output row per logged day row, so a day logged twice
is reported twice, matching how the sheet is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeep.functions.calendar import epoch_day
from pacekeep.operators.calendar import run_km
from pacekeep.operators.staging import GOAL_MEASURES, valid_run

BY = ("athlete_id",)
GOAL_COLUMNS = ("goal_id",) + tuple(f"{m}_goal" for m in GOAL_MEASURES)


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    on: tuple[str, ...] = ("athlete_id", "day_type"),
    at: str = "log_date",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    keep: tuple[str, ...] = GOAL_COLUMNS,
) -> DataFrame:
    """Left join each fact to the history rows in force at its date.

    In force: equal keys, ``valid_from <= at`` and (``valid_to`` null or
    ``at < valid_to``).  A fact without a match appears once with nulls;
    overlapping history rows multiply it.  Spark plans this as an equi-join on
    ``on`` with the window test as a residual condition.
    """
    h = history.select(*[F.col(k).alias(f"_h_{k}") for k in on], valid_from, valid_to, *keep)
    cond = [F.col(k) == F.col(f"_h_{k}") for k in on]
    cond.append(F.col(valid_from) <= F.col(at))
    cond.append(F.col(valid_to).isNull() | (F.col(at) < F.col(valid_to)))
    joined = facts.join(h, cond, "left")
    return joined.select(*facts.columns, *keep)


def daily_with_goals(days: DataFrame, goals: DataFrame) -> DataFrame:
    """Logged days with the athlete's targets for that day type in force on the day."""
    return point_in_time_join(days, goals)


def adherence_columns() -> list[Column]:
    """Deltas to goal, hit flags and energy implied by the macros (4/4/9 kcal per g)."""
    return [
        (F.col("calories") - F.col("calories_goal")).alias("calories_vs_goal"),
        (F.col("protein_g") - F.col("protein_g_goal")).alias("protein_g_vs_goal"),
        (F.col("protein_g") >= F.lit(0.95) * F.col("protein_g_goal")).alias("hit_protein_goal"),
        (F.abs(F.col("calories") - F.col("calories_goal")) <= F.lit(0.10) * F.col("calories_goal")).alias(
            "hit_calorie_goal"
        ),
        macro_calories().alias("calories_from_macros"),
    ]


def macro_calories() -> Column:
    return F.lit(4) * F.col("protein_g") + F.lit(4) * F.col("carbs_g") + F.lit(9) * F.col("fat_g")


def goal_adherence(days_with_goals: DataFrame) -> DataFrame:
    """Adherence columns added to each day row; null operands give null flags."""
    return days_with_goals.select("*", *adherence_columns())


def rolling_calendar_avg(
    days: DataFrame,
    cols: dict[str, str],
    date: str = "log_date",
    span_days: int = 3,
    by: tuple[str, ...] = BY,
) -> DataFrame:
    """Trailing ``span_days``-calendar-day means per entity and distinct date.

    Unlogged days are absent, not zero.  Rows are first summed per entity and
    date, so the window runs over at most one row per calendar day.
    ``cols`` maps an input column to its output name.
    """
    sums = []
    for c in cols:
        sums += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    per_day = days.groupBy(*by, date).agg(*sums).withColumn("_day", epoch_day(date))
    w = Window.partitionBy(*by).orderBy("_day").rangeBetween(-(span_days - 1), 0)
    out = [
        F.try_divide(F.sum(f"_s_{c}").over(w), F.sum(f"_n_{c}").over(w)).alias(name) for c, name in cols.items()
    ]
    return per_day.select(*by, date, *out)


def intake_rolling_3d(days: DataFrame) -> DataFrame:
    return rolling_calendar_avg(days, {"calories": "calories_3d_avg", "protein_g": "protein_g_3d_avg"})


def daily_runs(activities: DataFrame, by: tuple[str, ...] = BY) -> DataFrame:
    """Valid-run count and rounded km per entity and run date."""
    return (
        activities.filter(valid_run("distance_m"))
        .groupBy(*by, F.col("run_date").alias("log_date"))
        .agg(F.count(F.lit(1)).alias("strava_runs"), F.sum(run_km()).alias("strava_run_km"))
    )


def daily_nutrition(days: DataFrame, goals: DataFrame, activities: DataFrame, by: tuple[str, ...] = BY) -> DataFrame:
    """The daily nutrition mart: intake, targets in force, adherence, 3-day means and that day's running."""
    adherence = goal_adherence(daily_with_goals(days, goals))
    rolling = intake_rolling_3d(days)
    runs = daily_runs(activities, by)
    return (
        adherence.join(rolling, [*by, "log_date"], "left")
        .join(runs, [*by, "log_date"], "left")
        .select(
            *by,
            "log_date",
            "day_type",
            "calories",
            "protein_g",
            "carbs_g",
            "fat_g",
            "maintenance_calories",
            *GOAL_COLUMNS,
            "calories_vs_goal",
            "protein_g_vs_goal",
            "hit_protein_goal",
            "hit_calorie_goal",
            "calories_from_macros",
            "calories_3d_avg",
            "protein_g_3d_avg",
            F.coalesce(F.col("strava_runs"), F.lit(0)).cast("bigint").alias("strava_runs"),
            F.coalesce(F.col("strava_run_km"), F.lit(0.0)).alias("strava_run_km"),
        )
    )

"""Calendar spine, daily running volume, training load and weekly summaries.

Calendar windows are partitioned by the entity columns ``by`` (the athlete by
default).  A partition holds one row per calendar day, so its size is bounded
by the date span, not by how much an athlete records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeep.functions.calendar import day_name, is_weekend, month_start, week_start
from pacekeep.functions.cleaning import round_half_away
from pacekeep.operators.staging import valid_run

BY = ("athlete_id",)


def run_km(distance: str = "distance_m"):
    """Distance in km rounded to 2 places, half away from zero."""
    return round_half_away(F.col(distance) / F.lit(1000.0), 2)


def _days_between(start: str, end: str):
    """All dates from ``start`` to ``end`` inclusive (empty when start > end)."""
    return F.when(
        F.col(start) <= F.col(end),
        F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 DAY")),
    ).otherwise(F.array().cast("array<date>"))


def date_spine(activities: DataFrame, days: DataFrame, by: tuple[str, ...] = BY) -> DataFrame:
    """Dense calendar per entity over every run date and log date.

    ``has_strava_coverage`` marks days between the entity's first and last
    activity (any activity, valid or not); it is false for entities without
    activities.  One aggregate computes both ranges, with no join.
    """
    dates = activities.select(*by, F.col("run_date").alias("d"), F.col("run_date").alias("run_d")).unionByName(
        days.select(*by, F.col("log_date").alias("d"), F.lit(None).cast("date").alias("run_d"))
    )
    bounds = dates.filter(F.col("d").isNotNull()).groupBy(*by).agg(
        F.min("d").alias("first_d"),
        F.max("d").alias("last_d"),
        F.min("run_d").alias("first_run"),
        F.max("run_d").alias("last_run"),
    )
    spine = bounds.select(*by, "first_run", "last_run", F.explode(_days_between("first_d", "last_d")).alias("date_day"))
    d = F.col("date_day")
    return spine.select(
        *by,
        d,
        week_start(d).alias("week_start"),
        month_start(d).alias("month_start"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
        F.coalesce(d.between(F.col("first_run"), F.col("last_run")), F.lit(False)).alias("has_strava_coverage"),
    )


def covered_days(activities: DataFrame, by: tuple[str, ...] = BY) -> DataFrame:
    """Every day from each entity's first to last run date (all activities)."""
    bounds = activities.filter(F.col("run_date").isNotNull()).groupBy(*by).agg(
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run")
    )
    return bounds.select(*by, F.explode(_days_between("first_run", "last_run")).alias("date_day"))


def daily_volume(activities: DataFrame, by: tuple[str, ...] = BY) -> DataFrame:
    """Zero-filled count and km of valid runs per entity and covered day.

    Runs are pre-aggregated per day before the join, so the join sees at most
    one row per day on each side.
    """
    per_day = (
        activities.filter(valid_run("distance_m"))
        .groupBy(*by, F.col("run_date").alias("date_day"))
        .agg(F.count(F.lit(1)).alias("runs"), F.sum(run_km()).alias("run_km"))
    )
    return covered_days(activities, by).join(per_day, [*by, "date_day"], "left").select(
        *by,
        "date_day",
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce(F.col("run_km"), F.lit(0.0)).alias("run_km"),
    )


def training_load(daily: DataFrame, by: tuple[str, ...] = BY, acute: int = 7, chronic: int = 28) -> DataFrame:
    """Trailing acute and chronic sums over covered days and their ratio.

    The ratio is acute / (chronic / 4) and only reported once the chronic window
    holds ``chronic`` rows and the chronic load is non-zero.
    """
    w = Window.partitionBy(*by).orderBy("date_day")
    acute_w = w.rowsBetween(-(acute - 1), 0)
    chronic_w = w.rowsBetween(-(chronic - 1), 0)
    weeks = chronic / 7.0
    out = daily.select(
        *by,
        "date_day",
        "runs",
        "run_km",
        F.sum("run_km").over(acute_w).alias("acute_7d_km"),
        F.sum("run_km").over(chronic_w).alias("chronic_28d_km"),
        F.count(F.lit(1)).over(chronic_w).alias("_days"),
    )
    ratio = F.when(
        (F.col("_days") == chronic) & (F.col("chronic_28d_km") != 0),
        F.col("acute_7d_km") / (F.col("chronic_28d_km") / F.lit(weeks)),
    )
    return out.withColumn("acute_chronic_ratio", ratio).drop("_days")


def weekly_summary(
    spine: DataFrame, activities: DataFrame, nutrition: DataFrame, by: tuple[str, ...] = BY
) -> DataFrame:
    """Per entity and Monday week: running volume beside nutrition adherence.

    Pace divides total moving time by the total of rounded km.  Nutrition
    covers only days with a goal; a null hit flag counts as a miss.
    """
    weeks = spine.select(*by, "week_start").distinct()
    km = run_km()
    running = (
        activities.filter(valid_run("distance_m"))
        .groupBy(*by, week_start("run_date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum(km).alias("run_km"),
            F.max(km).alias("long_run_km"),
            F.try_divide(F.sum("moving_time_s"), F.sum(km)).alias("avg_pace_s_per_km"),
        )
        .withColumn("avg_pace_s_per_km", F.when(F.col("run_km") != 0, F.col("avg_pace_s_per_km")))
    )
    food = (
        nutrition.filter(F.col("goal_id").isNotNull())
        .groupBy(*by, week_start("log_date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("days_logged"),
            F.avg("calories").alias("avg_calories"),
            F.avg("protein_g").alias("avg_protein_g"),
            F.avg(F.when(F.col("hit_protein_goal"), 1.0).otherwise(0.0)).alias("protein_goal_hit_rate"),
            F.avg(F.when(F.col("hit_calorie_goal"), 1.0).otherwise(0.0)).alias("calorie_goal_hit_rate"),
        )
    )
    return (
        weeks.join(running, [*by, "week_start"], "left")
        .join(food, [*by, "week_start"], "left")
        .select(
            *by,
            "week_start",
            F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
            F.coalesce(F.col("run_km"), F.lit(0.0)).alias("run_km"),
            "long_run_km",
            "avg_pace_s_per_km",
            "days_logged",
            "avg_calories",
            "avg_protein_g",
            "protein_goal_hit_rate",
            "calorie_goal_hit_rate",
        )
    )


def weekly_volume(activities: DataFrame, first_day: str = "mon", unit: str = "km", by: tuple[str, ...] = BY) -> DataFrame:
    """Weekly count and unrounded distance of valid runs, Sunday or Monday weeks, km or miles."""
    divisor = {"km": 1000.0, "mi": 1609.344}[unit]
    return (
        activities.filter(valid_run("distance_m"))
        .groupBy(*by, week_start("run_date", first_day).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("runs"), F.sum(F.col("distance_m") / F.lit(divisor)).alias("distance"))
        .select(
            F.lit(first_day).alias("week_rule"),
            F.lit(unit).alias("unit"),
            *by,
            "week_start",
            F.col("runs").cast("bigint").alias("runs"),
            "distance",
        )
    )

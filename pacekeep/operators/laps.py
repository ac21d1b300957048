"""Efforts that athletes marked with the lap button, as a check on detected reps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeep.functions.cleaning import clean_numeric, lap_number
from pacekeep.operators.intervals import DEFAULT_PARAMS, RepParams


def pressed_efforts(laps: DataFrame, params: RepParams = DEFAULT_PARAMS) -> DataFrame:
    """Laps that are clearly faster than the laps before and after them: ``activity_id``, ``start_s``, ``time_s``.

    Only runs with two or more such laps count, as in rep detection.  A lap starts when the ones before it have
    ended, so runs whose latest export lacks a lap, a lap number or a lap time are left out.
    """
    run = Window.partitionBy("activity_id")
    ordered = run.orderBy("lap")
    speed = F.try_divide("distance_m", "time_s")
    faster = F.least(F.try_divide("speed", F.lag("speed").over(ordered)), F.try_divide("speed", F.lead("speed").over(ordered)))
    between = F.lag("speed").over(ordered).isNotNull() & F.lead("speed").over(ordered).isNotNull()
    return (
        laps.groupBy("activity_id", "synced_at", lap_number("lap").alias("lap"))
        .agg(F.max(clean_numeric("elapsed_time_s")).alias("time_s"), F.max(clean_numeric("distance_m")).alias("distance_m"))
        .withColumn("latest", F.max("synced_at").over(run))
        .where("synced_at = latest")
        .withColumn("complete", (F.col("lap") == F.row_number().over(ordered)) & F.col("time_s").isNotNull())
        .withColumn("complete", F.min(F.coalesce("complete", F.lit(False))).over(run))
        .where("complete")
        .withColumn("speed", speed)
        .withColumn("start_s", F.sum("time_s").over(ordered) - F.col("time_s"))
        .withColumn("effort", between & (F.coalesce(faster, F.lit(float("inf"))) >= params.min_fast_to_easy_ratio))
        .where(F.col("effort") & (F.col("time_s") >= params.min_rep_s) & (F.col("distance_m") >= params.min_rep_m))
        .withColumn("efforts", F.count("*").over(run))
        .where(F.col("efforts") >= params.min_reps)
        .select("activity_id", "start_s", "time_s")
    )


def audit_reps(efforts: DataFrame, reps: DataFrame, activities: DataFrame) -> DataFrame:
    """Per athlete, how well detected ``reps`` agree with ``efforts`` of the same runs.

    A rep finds an effort if they share more than half of the longer one.  ``false_reps`` are reps, in runs with
    efforts, that find none; ``avg_time_error_s`` is the mean gap between a found effort's lap time and the rep's.
    """
    end = F.least(F.col("start_s") + F.col("time_s"), F.col("start_elapsed_s") + F.col("rep_time_s"))
    shared = end - F.greatest("start_s", "start_elapsed_s")
    found = (
        efforts.join(reps, "activity_id")
        .where(2 * shared > F.greatest("time_s", "rep_time_s"))
        .groupBy("activity_id")
        .agg(F.count("*").alias("found"), F.sum(F.abs(F.col("time_s") - F.col("rep_time_s"))).alias("error_s"))
    )
    per_run = (
        efforts.groupBy("activity_id")
        .agg(F.count("*").alias("lap_efforts"))
        .join(reps.groupBy("activity_id").agg(F.count("*").alias("detected")), "activity_id", "left")
        .join(found, "activity_id", "left")
        .join(activities.select("activity_id", "athlete_id"), "activity_id")
        .fillna(0, ["detected", "found"])
    )
    return (
        per_run.groupBy("athlete_id")
        .agg(
            F.count("*").alias("runs"),
            F.sum("lap_efforts").alias("lap_efforts"),
            F.sum("found").alias("found"),
            (F.sum("found") / F.sum("lap_efforts")).alias("share_found"),
            (F.sum("detected") - F.sum("found")).alias("false_reps"),
            F.try_divide(F.sum("error_s"), F.sum("found")).alias("avg_time_error_s"),
        )
    )

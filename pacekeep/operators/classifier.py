"""Learning the athletes' Workout/Normal switch to score every GPS run.

Features per activity come from Spark jobs over the samples (fast-to-easy
speed ratio and the reps the detector kept).  The model calibrates the detector's evidence against the
labels: per evidence bin, the share of runs athletes marked as workouts.
Cross-validation folds are whole athletes, so no label of an athlete is seen
when that athlete's runs are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeep.operators import intervals
from pacekeep.operators.intervals import latest_overrides

FEATURES = ("fast_to_easy", "reps", "has_reps")


def run_features(samples: DataFrame, activities: DataFrame, reps: DataFrame) -> DataFrame:
    """One feature row per non-manual activity that has samples.

    ``fast_to_easy`` is the ratio of fast (P90) to easy (P25) smoothed speed;
    ``reps`` the number of reps the detector kept.
    """
    thresholds = intervals.speed_thresholds(intervals.smooth_series(samples)).select(
        "activity_id", F.try_divide(F.col("fast_speed"), F.col("easy_speed")).alias("fast_to_easy")
    )
    with_samples = samples.select("activity_id").distinct()
    rep_counts = reps.groupBy("activity_id").agg(F.count(F.lit(1)).alias("reps"))
    gps_runs = activities.filter(~F.col("is_manual_entry")).select("activity_id", "athlete_id")
    out = (
        gps_runs.join(with_samples, "activity_id", "left_semi")
        .join(thresholds, "activity_id", "left")
        .join(rep_counts, "activity_id", "left")
    )
    return out.select(
        "activity_id",
        "athlete_id",
        F.coalesce("fast_to_easy", F.lit(1.0)).alias("fast_to_easy"),
        F.coalesce("reps", F.lit(0)).cast("double").alias("reps"),
        (F.coalesce("reps", F.lit(0)) > 0).cast("double").alias("has_reps"),
    )


def workout_labels_from_overrides(overrides: DataFrame, activities: DataFrame) -> DataFrame:
    """Label 1.0 for runs whose switch in force is Workout, 0.0 for Normal."""
    return latest_overrides(overrides, activities).select(
        "activity_id", (F.col("mode") == "Workout").cast("double").alias("label")
    )


def evidence_bin():
    """Detector evidence of a run: reps found (2) plus fast speed well clear of easy (1)."""
    return (F.col("has_reps") > 0).cast("int") * 2 + (F.col("fast_to_easy") >= 1.25).cast("int")


def classify_runs(features: DataFrame, labels: DataFrame, folds: int = 5, prior_weight: float = 2.0) -> DataFrame:
    """Score every feature row with ``p_workout`` learned from the athletes' switches.

    The model is the workout share of labelled runs per evidence bin, pulled
    towards the detector's own call (0.75 with reps, 0.25 without) with
    ``prior_weight`` pseudo-labels.  Labelled runs are scored out of fold:
    folds are athletes (hash modulo ``folds``), and a run's own fold is taken
    out of the counts.  Everything is a grouped count, so training is one
    small aggregate however many runs there are; the statistics table holds
    at most bins × folds rows.
    """
    data = (
        features.join(labels, "activity_id", "left")
        .withColumn("fold", F.pmod(F.xxhash64("athlete_id"), F.lit(folds)))
        .withColumn("bin", evidence_bin())
    )
    per_fold = (
        data.filter(F.col("label").isNotNull())
        .groupBy("bin", "fold")
        .agg(F.count(F.lit(1)).alias("fold_n"), F.sum("label").alias("fold_w"))
    )
    totals = per_fold.groupBy("bin").agg(F.sum("fold_n").alias("all_n"), F.sum("fold_w").alias("all_w"))
    scored = data.join(totals, "bin", "left").join(per_fold, ["bin", "fold"], "left")
    own = F.col("label").isNotNull()
    n = F.coalesce(F.col("all_n"), F.lit(0)) - F.when(own, F.coalesce(F.col("fold_n"), F.lit(0))).otherwise(F.lit(0))
    w = F.coalesce(F.col("all_w"), F.lit(0.0)) - F.when(own, F.coalesce(F.col("fold_w"), F.lit(0.0))).otherwise(F.lit(0.0))
    prior = F.when(F.col("has_reps") > 0, F.lit(0.75)).otherwise(F.lit(0.25))
    p = (w + F.lit(prior_weight) * prior) / (n + F.lit(prior_weight))
    return scored.select(
        "activity_id", p.cast("double").alias("p_workout"), (p >= 0.5).alias("is_workout")
    )

"""The per-run and per-rep marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeep.functions.calendar import month_start
from pacekeep.functions.cleaning import round_half_away
from pacekeep.operators.staging import METRES_PER_MILE, valid_run


def workout_labels(reps: DataFrame) -> DataFrame:
    """Rep count and a label such as ``4 x 400 m + 2 x 800 m`` per workout run.

    Reps are grouped by distance (not by consecutive set) and the groups are
    listed in order of their first rep, so 400, 800, 400 gives
    ``2 x 400 m + 1 x 800 m``.
    """
    sets = reps.groupBy("activity_id", "rep_distance_m").agg(
        F.min("rep_number").alias("first_rep"), F.count(F.lit(1)).alias("rep_count")
    )
    label = F.concat(
        F.col("rep_count").cast("string"), F.lit(" x "), F.col("rep_distance_m").cast("bigint").cast("string"), F.lit(" m")
    )
    ordered = F.array_sort(F.collect_list(F.struct(F.col("first_rep"), label.alias("label"))))
    return sets.groupBy("activity_id").agg(
        F.sum("rep_count").cast("int").alias("workout_rep_count"),
        F.array_join(F.transform(ordered, lambda s: s["label"]), " + ").alias("workout_label"),
    )


RUN_FACT_COLUMNS = (
    "activity_id",
    "athlete_id",
    "activity_name",
    "run_date",
    "distance_km",
    "distance_mi",
    "moving_time_s",
    "elapsed_time_s",
    "avg_pace_s_per_km",
    "avg_pace_s_per_mi",
    "elev_gain_m",
    "avg_hr",
    "max_hr",
    "is_manual_entry",
    "hr_coverage_pct",
    "hr_zone_1_s",
    "hr_zone_2_s",
    "hr_zone_3_s",
    "hr_zone_4_s",
    "hr_zone_5_s",
    "aerobic_decoupling_pct",
    "full_km_splits",
    "fastest_km_pace_s",
    "km_pace_stddev_s",
    "is_negative_split",
    "is_interval_workout",
    "workout_rep_count",
    "workout_label",
    "is_valid_run",
)


def run_facts(activities: DataFrame, split_stats: DataFrame, stream_stats: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per activity: distance, pace, HR, zones, decoupling, split profile, workout label, validity.

    Session HR wins over the time-weighted stream HR.  Invalid runs are kept
    (flagged); zone seconds stay null for runs without samples.  All inputs
    are keyed and pre-aggregated by ``activity_id``, so the three left joins are
    joins of one row per activity on each side.
    """
    a = activities
    dist = F.col("distance_m")
    joined = (
        a.join(split_stats, "activity_id", "left")
        .join(stream_stats, "activity_id", "left")
        .join(labels, "activity_id", "left")
    )
    return joined.select(
        "activity_id",
        "athlete_id",
        "activity_name",
        "run_date",
        round_half_away(dist / F.lit(1000.0), 2).alias("distance_km"),
        round_half_away(dist / F.lit(METRES_PER_MILE), 2).alias("distance_mi"),
        "moving_time_s",
        "elapsed_time_s",
        F.try_divide(F.col("moving_time_s"), F.when(dist != 0, dist / F.lit(1000.0))).alias("avg_pace_s_per_km"),
        F.try_divide(F.col("moving_time_s"), F.when(dist != 0, dist / F.lit(METRES_PER_MILE))).alias(
            "avg_pace_s_per_mi"
        ),
        "elev_gain_m",
        F.coalesce(F.col("avg_hr"), F.col("avg_hr_time_weighted")).alias("avg_hr"),
        "max_hr",
        "is_manual_entry",
        "hr_coverage_pct",
        *[f"hr_zone_{z}_s" for z in range(1, 6)],
        "aerobic_decoupling_pct",
        "full_km_splits",
        "fastest_km_pace_s",
        "km_pace_stddev_s",
        "is_negative_split",
        F.col("workout_rep_count").isNotNull().alias("is_interval_workout"),
        "workout_rep_count",
        "workout_label",
        valid_run(dist).alias("is_valid_run"),
    )


SPLIT_COLUMNS = (
    "activity_id",
    "split_unit",
    "split_number",
    "distance_m",
    "elapsed_time_s",
    "pace_s_per_unit",
    "grade_adj_pace_s_per_unit",
    "avg_hr",
    "avg_grade_pct",
    "elev_gain_m",
    "elev_loss_m",
    "is_partial_split",
)


def run_splits(km: DataFrame, miles: DataFrame, activities: DataFrame, partial_fraction: float = 0.95) -> DataFrame:
    """Kilometre and mile splits of valid runs in one table with a partial-split flag.

    Partial: the highest split number of its activity and unit and shorter than
    ``partial_fraction`` of the unit.  The last split number comes from an
    aggregate joined back, so repeated split rows are combined map-side rather
    than piled into one window partition.
    """

    def unify(df: DataFrame, unit: str, suffix: str) -> DataFrame:
        return df.select(
            "activity_id",
            F.lit(unit).alias("split_unit"),
            "split_number",
            "distance_m",
            "elapsed_time_s",
            F.col(f"pace_s_per_{suffix}").alias("pace_s_per_unit"),
            F.col(f"grade_adj_pace_s_per_{suffix}").alias("grade_adj_pace_s_per_unit"),
            "avg_hr",
            "avg_grade_pct",
            "elev_gain_m",
            "elev_loss_m",
        )

    both = unify(miles, "mi", "mile").unionByName(unify(km, "km", "km"))
    valid = activities.filter(valid_run("distance_m")).select("activity_id")
    both = both.join(valid, "activity_id", "left_semi")
    last = both.groupBy("activity_id", "split_unit").agg(F.max("split_number").alias("_last"))
    unit_m = F.when(F.col("split_unit") == "mi", F.lit(METRES_PER_MILE)).otherwise(F.lit(1000.0))
    partial = (F.col("split_number") == F.col("_last")) & (F.col("distance_m") < F.lit(partial_fraction) * unit_m)
    return both.join(last, ["activity_id", "split_unit"], "left").select(
        *SPLIT_COLUMNS[:-1], partial.alias("is_partial_split")
    )


def workout_rep_facts(reps: DataFrame, runs: DataFrame) -> DataFrame:
    """Reps of valid runs with run date, gap to the mean of same-distance reps and a fastest flag.

    Both use the rounded rep time; all tied fastest reps are flagged.
    """
    valid = runs.filter(F.col("is_valid_run")).select("activity_id", "run_date")
    w = Window.partitionBy("activity_id", "rep_distance_m")
    return reps.join(valid, "activity_id").select(
        "activity_id",
        "athlete_id",
        "run_date",
        "rep_number",
        "start_elapsed_s",
        "start_distance_m",
        "rep_time_s",
        "rep_distance_m",
        "nominal_distance_m",
        "gps_distance_m",
        "pace_s_per_km",
        "pace_s_per_mi",
        round_half_away(F.col("rep_time_s") - F.avg("rep_time_s").over(w), 1).alias("rep_time_vs_avg_s"),
        (F.col("rep_time_s") == F.min("rep_time_s").over(w)).alias("is_fastest_rep"),
        "avg_hr",
        "max_hr",
        "recovery_time_s",
        "recovery_distance_m",
    )


def best_rep_by_distance_month(rep_facts: DataFrame) -> DataFrame:
    """Per athlete, standard rep distance and month: the fastest rep, to track progression.

    Only snapped reps (a standard distance) are compared; ties on time go to the
    earliest run, then the lower rep number.
    """
    snapped = rep_facts.filter(F.col("nominal_distance_m").isNotNull())
    best = F.min(
        F.struct(
            F.col("rep_time_s").alias("rep_time_s"),
            F.col("run_date").alias("run_date"),
            F.col("activity_id").alias("activity_id"),
            F.col("rep_number").alias("rep_number"),
            F.col("pace_s_per_km").alias("pace_s_per_km"),
        )
    )
    return (
        snapped.groupBy("athlete_id", "nominal_distance_m", month_start("run_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("reps"), F.countDistinct("activity_id").alias("sessions"), best.alias("_b"))
        .select(
            "athlete_id",
            "nominal_distance_m",
            "month_start",
            "reps",
            "sessions",
            F.col("_b.rep_time_s").alias("best_rep_time_s"),
            F.col("_b.pace_s_per_km").alias("best_pace_s_per_km"),
            F.col("_b.activity_id").alias("best_activity_id"),
            F.col("_b.run_date").alias("best_run_date"),
        )
    )

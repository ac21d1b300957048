"""Per-activity sensor-series and pacing metrics.

Sample windows are partitioned by ``activity_id`` and ordered by time.  After
de-duplication an activity holds at most one sample per second, so a window
partition is bounded by the activity's duration, while the heavy athletes'
many activities spread over all tasks.  All windows share one partition and
order specification, so Spark sorts the samples once per shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeep.operators.staging import valid_run

HR_MAX = 190
ZONE_FRACTIONS = (0.6, 0.7, 0.8, 0.9)
MOVING_SPEED_M_S = 0.5


def sample_window(key: str = "activity_id", t: str = "elapsed_s") -> Window:
    return Window.partitionBy(key).orderBy(t)


def sample_weights(samples: DataFrame, key: str = "activity_id", t: str = "elapsed_s") -> DataFrame:
    """Adds ``sample_s``: the gap to the next sample; the last sample weighs 1, gaps uncapped."""
    nxt = F.lead(t).over(sample_window(key, t))
    return samples.withColumn("sample_s", F.coalesce(nxt - F.col(t), F.lit(1)).cast("int"))


def hr_zone(hr: Column | str = "heart_rate_bpm", hr_max: float = HR_MAX) -> Column:
    """Zone 1–4 for HR strictly below 0.6/0.7/0.8/0.9 × ``hr_max``, else 5; null HR has no zone."""
    h = F.col(hr) if isinstance(hr, str) else hr
    expr = F.when(h.isNull(), F.lit(None).cast("int"))
    for zone, frac in enumerate(ZONE_FRACTIONS, start=1):
        expr = expr.when(h < F.lit(frac * hr_max), F.lit(zone))
    return expr.otherwise(F.lit(5))


def time_in_zone_columns(weight: str = "sample_s", zone: str = "hr_zone", prefix: str = "hr_zone_") -> list[Column]:
    return [
        F.sum(F.when(F.col(zone) == z, F.col(weight)).otherwise(0)).cast("bigint").alias(f"{prefix}{z}_s")
        for z in range(1, 6)
    ]


def stream_metrics(samples: DataFrame, hr_max: float = HR_MAX, key: str = "activity_id") -> DataFrame:
    """Time-weighted duration, moving time, HR coverage and mean, zone seconds and decoupling.

    ``samples`` must already hold one row per (activity, second).  Coverage is a
    0–1 fraction.  Decoupling compares the unweighted mean of speed/HR in the
    two halves (second half: time ≥ max time / 2) and is only reported when
    coverage is at least 0.8.
    """
    w = sample_window(key)
    hr = F.col("heart_rate_bpm")
    speed = F.col("speed_m_s")
    weighted = samples.select(
        key,
        "elapsed_s",
        hr.alias("hr"),
        speed.alias("speed"),
        F.coalesce(F.lead("elapsed_s").over(w) - F.col("elapsed_s"), F.lit(1)).alias("sample_s"),
        (F.col("elapsed_s") >= F.max("elapsed_s").over(Window.partitionBy(key)) / F.lit(2.0)).alias("second_half"),
        hr_zone(hr, hr_max).alias("hr_zone"),
    )
    moving_eff = F.when(
        (F.col("speed") > MOVING_SPEED_M_S) & F.col("hr").isNotNull() & (F.col("hr") != 0),
        F.col("speed") / F.col("hr"),
    )
    with_hr = F.col("hr").isNotNull()
    agg = weighted.groupBy(key).agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.sum("sample_s").cast("bigint").alias("stream_duration_s"),
        F.sum(F.when(F.col("speed") > MOVING_SPEED_M_S, F.col("sample_s")).otherwise(0)).cast("bigint").alias(
            "stream_moving_s"
        ),
        F.sum(F.when(with_hr, F.col("sample_s")).otherwise(0)).alias("_hr_s"),
        F.sum(F.col("hr") * F.col("sample_s")).alias("_hr_x_s"),
        F.sum(F.when(with_hr, F.col("sample_s"))).alias("_hr_s_nullable"),
        *time_in_zone_columns(),
        F.avg(F.when(~F.col("second_half"), moving_eff)).alias("_e1"),
        F.avg(F.when(F.col("second_half"), moving_eff)).alias("_e2"),
    )
    coverage = F.try_divide(F.col("_hr_s").cast("double"), F.col("stream_duration_s").cast("double"))
    decoupling = F.when(
        (F.col("hr_coverage_pct") >= 0.8) & (F.col("_e1") != 0),
        (F.col("_e1") - F.col("_e2")) / F.col("_e1"),
    )
    return (
        agg.withColumn("hr_coverage_pct", coverage)
        .withColumn("avg_hr_time_weighted", F.try_divide(F.col("_hr_x_s"), F.col("_hr_s_nullable").cast("double")))
        .withColumn("aerobic_decoupling_pct", decoupling)
        .select(
            key,
            "sample_count",
            "stream_duration_s",
            "stream_moving_s",
            "hr_coverage_pct",
            "avg_hr_time_weighted",
            *[f"hr_zone_{z}_s" for z in range(1, 6)],
            "aerobic_decoupling_pct",
        )
    )


def split_metrics(km_splits: DataFrame, full_split_m: float = 990.0) -> DataFrame:
    """Pacing profile per activity from full kilometre splits (≥ ``full_split_m``).

    First half: ``split_number ≤ n/2`` on the original numbering, so an odd
    middle split falls in the second half.  Negative split needs ≥ 2 splits.
    """
    full = km_splits.filter(F.col("distance_m") >= full_split_m)
    n = F.count(F.lit(1)).over(Window.partitionBy("activity_id"))
    halves = full.select(
        "activity_id",
        "pace_s_per_km",
        (F.col("split_number") <= n / F.lit(2.0)).alias("first_half"),
    )
    pace = F.col("pace_s_per_km")
    first = F.avg(F.when(F.col("first_half"), pace))
    second = F.avg(F.when(~F.col("first_half"), pace))
    return halves.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("full_km_splits"),
        F.min(pace).alias("fastest_km_pace_s"),
        F.max(pace).alias("slowest_km_pace_s"),
        F.stddev_samp(pace).alias("km_pace_stddev_s"),
        first.alias("first_half_pace_s_per_km"),
        second.alias("second_half_pace_s_per_km"),
        F.when(F.count(F.lit(1)) >= 2, second < first).alias("is_negative_split"),
    )


def route_profile(samples: DataFrame, activities: DataFrame, segment_m: float = 100.0) -> DataFrame:
    """Compress samples of valid runs into ``segment_m`` route segments.

    Segment pace comes from the distance and time deltas against the previous
    segment (the first against 0); segments with no forward distance are
    dropped after the deltas are taken.
    """
    seg = (
        samples.filter(F.col("distance_m").isNotNull())
        .withColumn("segment_index", F.floor(F.col("distance_m") / F.lit(segment_m)).cast("int"))
        .groupBy("activity_id", "segment_index")
        .agg(
            F.max("distance_m").alias("distance_m"),
            F.max("elapsed_s").alias("end_s"),
            F.avg("altitude_m").alias("altitude_m"),
            F.avg("heart_rate_bpm").alias("avg_hr"),
        )
    )
    w = Window.partitionBy("activity_id").orderBy("segment_index")
    d_dist = F.col("distance_m") - F.coalesce(F.lag("distance_m").over(w), F.lit(0.0))
    d_time = F.col("end_s") - F.coalesce(F.lag("end_s").over(w), F.lit(0))
    deltas = seg.select("*", d_dist.alias("_dd"), d_time.alias("_dt"))
    valid = activities.filter(valid_run("distance_m")).select("activity_id")
    return (
        deltas.filter(F.col("_dd") > 0)
        .join(valid, "activity_id", "left_semi")
        .select(
            "activity_id",
            "segment_index",
            "distance_m",
            (F.col("_dt") / F.col("_dd") * F.lit(1000.0)).alias("pace_s_per_km"),
            "altitude_m",
            "avg_hr",
        )
    )


def hr_zone_weekly(samples: DataFrame, activities: DataFrame, hr_max: float = HR_MAX) -> DataFrame:
    """Seconds per HR zone per athlete and Monday week over valid runs with samples.

    Zone seconds are pre-aggregated per activity (bounded rows) before they meet
    the activities table, then rolled up per athlete and week.
    """
    per_activity = (
        sample_weights(samples)
        .withColumn("hr_zone", hr_zone("heart_rate_bpm", hr_max))
        .groupBy("activity_id")
        .agg(*time_in_zone_columns(prefix="zone_"))
    )
    runs = activities.filter(valid_run("distance_m")).select(
        "activity_id", "athlete_id", F.trunc("run_date", "week").alias("week_start")
    )
    zones = [f"zone_{z}_s" for z in range(1, 6)]
    return (
        per_activity.join(runs, "activity_id")
        .groupBy("athlete_id", "week_start")
        .agg(F.count(F.lit(1)).alias("runs_with_samples"), *[F.sum(z).cast("bigint").alias(z) for z in zones])
        .select("athlete_id", "week_start", "runs_with_samples", *zones)
    )


def decoupling_trend_weekly(stream_stats: DataFrame, activities: DataFrame, min_coverage: float = 0.8) -> DataFrame:
    """Per athlete and Monday week: mean aerobic decoupling of valid runs with enough HR.

    A falling weekly decoupling means the athlete holds pace for less heart
    rate late in runs, a sign of growing aerobic fitness.
    """
    runs = activities.filter(valid_run("distance_m")).select(
        "activity_id", "athlete_id", F.trunc("run_date", "week").alias("week_start")
    )
    usable = stream_stats.filter(
        (F.col("hr_coverage_pct") >= min_coverage) & F.col("aerobic_decoupling_pct").isNotNull()
    ).select("activity_id", "aerobic_decoupling_pct", "avg_hr_time_weighted")
    return (
        usable.join(runs, "activity_id")
        .groupBy("athlete_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("aerobic_decoupling_pct").alias("avg_decoupling_pct"),
            F.min("aerobic_decoupling_pct").alias("min_decoupling_pct"),
            F.max("aerobic_decoupling_pct").alias("max_decoupling_pct"),
            F.avg("avg_hr_time_weighted").alias("avg_hr"),
        )
    )


def split_pace_by_month(km_splits: DataFrame, activities: DataFrame, full_split_m: float = 990.0) -> DataFrame:
    """Per athlete and month: exact median and best full-kilometre split pace of valid runs."""
    runs = activities.filter(valid_run("distance_m")).select(
        "activity_id", "athlete_id", F.trunc("run_date", "month").alias("month_start")
    )
    full = km_splits.filter((F.col("distance_m") >= full_split_m) & F.col("pace_s_per_km").isNotNull())
    return (
        full.select("activity_id", "pace_s_per_km")
        .join(runs, "activity_id")
        .groupBy("athlete_id", "month_start")
        .agg(
            F.countDistinct("activity_id").alias("runs"),
            F.count(F.lit(1)).alias("full_splits"),
            F.percentile("pace_s_per_km", 0.5).alias("median_km_pace_s"),
            F.min("pace_s_per_km").alias("fastest_km_pace_s"),
        )
    )

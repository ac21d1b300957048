"""Interval (rep) detection from the speed stream alone.

The stages, each usable on its own over any series keyed by ``activity_id``:

1. ``smooth_series``: centred mean speed over ±6 s of time (not rows).
2. ``usual_speed``: median speed of the athlete's eligible runs in the trailing 60 days.
3. ``flag_samples``: per-run easy (P25) and fast (P90) speed; runs whose fast
   speed is well clear of easy are candidates; a sample is fast at or above
   the midpoint.  Neighbour times, distances and raw speeds are attached.
4. ``find_efforts``: gaps and islands over fast samples, merging short gaps.
5. ``edge_levels``: raw speed inside and just outside each effort, from sums that
   ``add_speed_sums`` gave its first and last sample.
6. ``refine_edges``: start and end moved to where raw speed crosses the level
   midway between inside and outside, interpolated in time.
7. ``interpolate_asof``: distance at a fractional time (inside the pipeline the
   bracketing samples of each crossing are already at hand, so ``refine_edges``
   interpolates directly).
8. ``snap_to_standard``: nearest standard track distance within about 10 %.
9. ``qualify_reps``: length gates, speed gate against usual pace, ≥ 2 reps.
10. ``number_reps``: numbering, recovery since the previous rep, pace.

Range lookups between efforts and samples are equi-joins on
``(activity_id, time bucket)``: each effort is exploded into the few buckets its
search band touches, so work stays linear in samples instead of comparing
every effort with every sample of its run.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeep.functions.calendar import epoch_day
from pacekeep.functions.cleaning import round_half_away

# Standard track and road distances (metres) that measured reps snap to.
STANDARD_DISTANCES_M = (200, 300, 400, 500, 600, 800, 1000, 1200, 1500, 1609, 2000, 3000, 5000)

METRES_PER_MILE = 1609.344


@dataclass(frozen=True)
class RepParams:
    """Detector settings; the defaults are the tuned values."""

    smooth_half_window_s: int = 6
    moving_speed_m_s: float = 1.0
    easy_quantile: float = 0.25
    fast_quantile: float = 0.90
    min_fast_to_easy_ratio: float = 1.25
    merge_gap_s: int = 8
    min_rep_s: float = 30.0
    min_rep_m: float = 100.0
    min_rep_vs_usual_ratio: float = 1.10
    usual_pace_window_days: int = 60
    usual_min_distance_m: float = 1600.0
    edge_search_s: int = 16
    edge_trim_s: int = 10
    outside_near_s: int = 12
    outside_far_s: int = 40
    snap_tolerance: float = 1.1
    min_reps: int = 2


DEFAULT_PARAMS = RepParams()


def _w(key: str = "activity_id") -> Window:
    return Window.partitionBy(key).orderBy("elapsed_s")


def smooth_series(samples: DataFrame, half_window_s: int = 6) -> DataFrame:
    """Drop samples without speed or distance, then add the ±``half_window_s`` s mean speed."""
    kept = samples.filter(F.col("speed_m_s").isNotNull() & F.col("distance_m").isNotNull())
    w = _w().rangeBetween(-half_window_s, half_window_s)
    return kept.withColumn("smoothed_speed_m_s", F.avg("speed_m_s").over(w))


def speed_thresholds(smoothed: DataFrame, params: RepParams = DEFAULT_PARAMS) -> DataFrame:
    """Per activity: easy and fast speed (exact interpolated percentiles of moving
    smoothed speed), their midpoint and whether the run could hold intervals."""
    moving = F.when(F.col("smoothed_speed_m_s") > params.moving_speed_m_s, F.col("smoothed_speed_m_s"))
    return (
        smoothed.groupBy("activity_id")
        .agg(F.percentile(moving, [params.easy_quantile, params.fast_quantile]).alias("levels"))
        .select("activity_id", F.col("levels")[0].alias("easy_speed"), F.col("levels")[1].alias("fast_speed"))
        .filter(F.col("easy_speed").isNotNull())
        .select(
            "activity_id",
            "easy_speed",
            "fast_speed",
            ((F.col("easy_speed") + F.col("fast_speed")) / 2).alias("threshold_speed"),
            (F.col("fast_speed") >= F.lit(params.min_fast_to_easy_ratio) * F.col("easy_speed")).alias("is_candidate"),
        )
    )


def flag_samples(smoothed: DataFrame, params: RepParams = DEFAULT_PARAMS, gated: bool = True) -> DataFrame:
    """Samples of candidate runs with ``is_fast``, thresholds and neighbours.

    Thresholds are computed as window aggregates over the activity partition,
    so no join back to a per-activity table is needed.  Neighbours come from
    all kept samples, fast or not.  ``gated=False`` skips the fast-to-easy test.
    """
    part = Window.partitionBy("activity_id")
    moving = F.when(F.col("smoothed_speed_m_s") > params.moving_speed_m_s, F.col("smoothed_speed_m_s"))
    levels = F.percentile(moving, [params.easy_quantile, params.fast_quantile]).over(part)
    with_levels = (
        smoothed.withColumn("_levels", levels)
        .withColumns({"easy_speed": F.col("_levels")[0], "fast_speed": F.col("_levels")[1]})
        .drop("_levels")
    )
    keep = F.col("easy_speed").isNotNull()
    if gated:
        keep = keep & (F.col("fast_speed") >= F.lit(params.min_fast_to_easy_ratio) * F.col("easy_speed"))
    # Whole runs are kept or dropped, so neighbours are taken after the filter on fewer rows.
    w = _w()
    threshold = (F.col("easy_speed") + F.col("fast_speed")) / 2
    return (
        with_levels.filter(keep)
        .select(
            "*",
            F.lag("elapsed_s").over(w).alias("prev_elapsed_s"),
            F.lag("distance_m").over(w).alias("prev_distance_m"),
            F.lag("speed_m_s").over(w).alias("prev_raw_speed"),
            F.lead("elapsed_s").over(w).alias("next_elapsed_s"),
            F.lead("distance_m").over(w).alias("next_distance_m"),
            F.lead("speed_m_s").over(w).alias("next_raw_speed"),
        )
        .withColumn("threshold_speed", threshold)
        .withColumn("is_fast", F.col("smoothed_speed_m_s") >= F.col("threshold_speed"))
    )


def _sums_at(pick: Callable[[str, str], Column], edge: str) -> Column:
    """The sums of the first or last sample, number by number: Spark sorts all rows to aggregate whole structs."""

    def number(field: str) -> Column:
        return pick(f"{edge}.{field}", "elapsed_s").alias(field.split(".")[-1])

    running = [F.struct(number(f"{part}.total"), number(f"{part}.n")).alias(part) for part in ("trimmed", "whole")]
    return F.struct(number("outside"), *running).alias(edge)


def find_efforts(flagged: DataFrame, merge_gap_s: int = 8) -> DataFrame:
    """Islands of fast samples; a new effort starts after a gap of more than ``merge_gap_s``.

    Returns ``activity_id, effort_id, first_s, last_s, avg_hr, max_hr`` with HR
    over the effort's fast samples only.  After ``add_speed_sums``, the sums of
    the first and last sample are kept as ``at_first`` and ``at_last``.
    """
    sums = []
    if "at_first" in flagged.columns:
        sums = [_sums_at(F.min_by, "at_first"), _sums_at(F.max_by, "at_last")]
    fast = flagged.filter(F.col("is_fast"))
    w = _w()
    starts = fast.withColumn(
        "_start", F.coalesce((F.col("elapsed_s") - F.lag("elapsed_s").over(w)) > merge_gap_s, F.lit(True)).cast("int")
    )
    islands = starts.withColumn("effort_id", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("activity_id", "effort_id").agg(
        F.first("athlete_id").alias("athlete_id"),
        F.min("elapsed_s").alias("first_s"),
        F.max("elapsed_s").alias("last_s"),
        F.avg("heart_rate_bpm").alias("avg_hr"),
        F.max("heart_rate_bpm").alias("max_hr"),
        F.min_by("distance_m", "elapsed_s").alias("first_distance_m"),
        F.max_by("distance_m", "elapsed_s").alias("last_distance_m"),
        *sums,
    )


def add_speed_sums(flagged: DataFrame, params: RepParams = DEFAULT_PARAMS) -> DataFrame:
    """What each sample must know of its run in case an effort starts or ends there.

    ``at_first`` and ``at_last`` hold the mean raw speed just outside such an
    effort, and running sums of raw speed up to its edge (``whole``) and up to
    its trimmed edge (``trimmed``).  The mean inside any effort is then a
    difference of two sums, without a look at its samples.  Speeds are added as
    whole micrometres a second, so differences are exact.
    """
    trim, near, far = params.edge_trim_s, params.outside_near_s, params.outside_far_s
    speed = F.round(F.col("speed_m_s") * 1_000_000).try_cast("long")

    def up_to(offset_s: int) -> Column:
        w = _w().rangeBetween(Window.unboundedPreceding, offset_s)
        return F.struct(F.coalesce(F.sum(speed).over(w), F.lit(0)).alias("total"), F.count(speed).over(w).alias("n"))

    def outside(begin_s: int, end_s: int) -> Column:
        return F.avg("speed_m_s").over(_w().rangeBetween(begin_s, end_s))

    return flagged.select(
        "*",
        F.struct(
            outside(-far, -near).alias("outside"), up_to(trim - 1).alias("trimmed"), up_to(-1).alias("whole")
        ).alias("at_first"),
        F.struct(outside(near, far).alias("outside"), up_to(-trim).alias("trimmed"), up_to(0).alias("whole")).alias("at_last"),
    )


def band_join(
    points: DataFrame,
    samples: DataFrame,
    bands: list[tuple[Column, Column]],
    bucket_s: int,
    key: str = "activity_id",
    t: str = "elapsed_s",
) -> DataFrame:
    """Pair each point row with the samples of its key whose time lies in any of ``bands``.

    Points are exploded into the time buckets their bands touch and joined on
    ``(key, bucket)``; the exact band test then runs on the few candidate pairs.
    A sample is paired with a point at most once.
    """
    bucket_lists = [F.sequence(F.floor(lo / bucket_s), F.floor(hi / bucket_s)) for lo, hi in bands]
    buckets = bucket_lists[0] if len(bucket_lists) == 1 else F.array_distinct(F.concat(*bucket_lists))
    p = points.withColumn("_bucket", F.explode(buckets))
    s = samples.withColumn("_bucket", F.floor(F.col(t) / bucket_s))
    in_band = None
    for lo, hi in bands:
        cond = F.col(t).between(lo, hi)
        in_band = cond if in_band is None else (in_band | cond)
    return p.join(s, [key, "_bucket"]).filter(in_band).drop("_bucket")


def edge_levels(efforts: DataFrame) -> DataFrame:
    """Raw speed inside each effort (edges trimmed) and just before and after it.

    ``efforts`` were found in samples with ``add_speed_sums``.  ``start_level`` /
    ``end_level`` lie midway between inside speed and the speed outside that
    edge; with no outside samples the inside speed is used.
    """

    def inside(part: str) -> Column:
        n = F.col(f"at_last.{part}.n") - F.col(f"at_first.{part}.n")
        return F.when(n > 0, (F.col(f"at_last.{part}.total") - F.col(f"at_first.{part}.total")) / n / 1_000_000)

    rep = F.col("rep_speed")
    return (
        efforts.withColumn("rep_speed", F.coalesce(inside("trimmed"), inside("whole")))
        .withColumn("start_level", (F.coalesce("at_first.outside", rep) + rep) / 2)
        .withColumn("end_level", (F.coalesce("at_last.outside", rep) + rep) / 2)
        .drop("at_first", "at_last")
    )


def refine_edges(levels: DataFrame, flagged: DataFrame, params: RepParams = DEFAULT_PARAMS) -> DataFrame:
    """Move each effort edge to the nearest raw-speed crossing of its level.

    Start: a sample within ±``edge_search_s`` of ``first_s`` whose previous raw
    speed is below the level and whose own is at or above it; the crossing
    time is interpolated from the previous sample.  End: mirrored, towards
    the next sample.  The nearest candidate wins, the earlier on a tie; with
    no crossing the edge stays on the effort's own sample.

    The distance at each edge is interpolated between the two samples that
    bracket the crossing, which are the latest sample at or before it and the
    one after it, so no separate as-of lookup over all samples is needed.
    """
    r = params.edge_search_s
    first, last = F.col("first_s"), F.col("last_s")
    samples = flagged.select(
        "activity_id",
        "elapsed_s",
        "distance_m",
        "speed_m_s",
        "prev_elapsed_s",
        "prev_distance_m",
        "prev_raw_speed",
        "next_elapsed_s",
        "next_distance_m",
        "next_raw_speed",
    )
    pairs = band_join(levels, samples, [(first - r, first + r), (last - r, last + r)], bucket_s=2 * r)
    t, d, v = F.col("elapsed_s"), F.col("distance_m"), F.col("speed_m_s")
    pt, pd, pv = F.col("prev_elapsed_s"), F.col("prev_distance_m"), F.col("prev_raw_speed")
    nt, nd, nv = F.col("next_elapsed_s"), F.col("next_distance_m"), F.col("next_raw_speed")
    sl, el = F.col("start_level"), F.col("end_level")
    start_ok = t.between(first - r, first + r) & (pv < sl) & (v >= sl)
    end_ok = t.between(last - r, last + r) & (v >= el) & (nv < el)
    start_cross = pt + (sl - pv) / (v - pv) * (t - pt)
    end_cross = t + (v - el) / (v - nv) * (nt - t)
    start_dist = F.when(start_cross >= t, d).otherwise(pd + (start_cross - pt) / (t - pt) * (d - pd))
    end_dist = F.when(end_cross >= nt, nd).otherwise(d + (end_cross - t) / (nt - t) * (nd - d))
    start_pick = F.struct(start_cross.alias("at"), start_dist.alias("d"))
    end_pick = F.struct(end_cross.alias("at"), end_dist.alias("d"))
    start_rank = F.when(start_ok, F.struct(F.abs(t - first).alias("gap"), t.alias("t")))
    end_rank = F.when(end_ok, F.struct(F.abs(t - last).alias("gap"), t.alias("t")))
    edges = pairs.groupBy("activity_id", "effort_id").agg(
        F.first("athlete_id").alias("athlete_id"),
        F.first("avg_hr").alias("avg_hr"),
        F.first("max_hr").alias("max_hr"),
        F.first(first).alias("_first"),
        F.first(last).alias("_last"),
        F.first("first_distance_m").alias("_first_d"),
        F.first("last_distance_m").alias("_last_d"),
        F.min_by(F.when(start_ok, start_pick), start_rank).alias("_start"),
        F.min_by(F.when(end_ok, end_pick), end_rank).alias("_end"),
    )
    return edges.select(
        "activity_id",
        "effort_id",
        "athlete_id",
        "avg_hr",
        "max_hr",
        F.coalesce(F.col("_start.at"), F.col("_first").cast("double")).alias("start_s"),
        F.coalesce(F.col("_end.at"), F.col("_last").cast("double")).alias("end_s"),
        F.when(F.col("_start").isNotNull(), F.col("_start.d")).otherwise(F.col("_first_d")).alias("start_distance_m"),
        F.when(F.col("_end").isNotNull(), F.col("_end.d")).otherwise(F.col("_last_d")).alias("end_distance_m"),
    )


def interpolate_asof(
    points: DataFrame,
    samples: DataFrame,
    at: str = "at_s",
    key: str = "activity_id",
    out: str = "distance_m",
) -> DataFrame:
    """Distance at fractional times ``at``: from the latest sample at or before it,
    linearly towards the next sample; that sample's own distance when there is
    no next sample or the gap is zero; null when no sample precedes the time.

    Points and samples are unioned and ordered by time (a sample before a point
    at the same time); ``last(ignorenulls)`` carries the latest sample forward,
    so no sample is paired with more than the points that follow it.
    """
    w = _w(key)
    s = samples.select(key, "elapsed_s", "distance_m").withColumn("_nt", F.lead("elapsed_s").over(w)).withColumn(
        "_nd", F.lead("distance_m").over(w)
    )
    sample_struct = F.struct(
        F.col("elapsed_s").alias("t"), F.col("distance_m").alias("d"), F.col("_nt").alias("nt"), F.col("_nd").alias("nd")
    )
    point_struct = F.struct(*[F.col(c) for c in points.columns if c != key])
    sample_rows = s.select(
        key,
        F.col("elapsed_s").cast("double").alias("_t"),
        F.lit(0).alias("_kind"),
        sample_struct.alias("_s"),
        F.lit(None).cast(points.select(point_struct.alias("p")).schema["p"].dataType).alias("_p"),
    )
    point_rows = points.select(
        key,
        F.col(at).cast("double").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(s.select(sample_struct.alias("s")).schema["s"].dataType).alias("_s"),
        point_struct.alias("_p"),
    )
    ordered = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        sample_rows.unionByName(point_rows)
        .withColumn("_prev", F.last("_s", ignorenulls=True).over(ordered))
        .filter(F.col("_kind") == 1)
    )
    p = F.col("_prev")
    gap = p["nt"] - p["t"]
    value = F.coalesce(
        p["d"] + (F.col("_t") - p["t"]) / F.when(gap != 0, gap) * (p["nd"] - p["d"]),
        p["d"],
    )
    return carried.select(key, "_p.*", value.alias(out))


def snap_to_standard(distance: Column | str, tolerance: float = 1.1) -> Column:
    """The standard distance with the smallest |ln(distance / standard)| below ln ``tolerance``.

    Ties go to the smaller standard; no standard within tolerance gives null.
    Built as an array expression, so no join against a standards table runs.
    """
    d = F.col(distance) if isinstance(distance, str) else distance
    candidates = F.array(
        *[F.struct(F.abs(F.ln(d / F.lit(float(s)))).alias("err"), F.lit(s).alias("std")) for s in STANDARD_DISTANCES_M]
    )
    close = F.filter(candidates, lambda x: x["err"] < F.lit(math.log(tolerance)))
    return F.array_min(close)["std"]


def trailing_usual_speed(
    activities: DataFrame, params: RepParams = DEFAULT_PARAMS, by: tuple[str, ...] = ("athlete_id",)
) -> DataFrame:
    """Each activity's usual speed: the median distance / moving time of the same
    athlete's eligible runs dated within the trailing window (inclusive).

    Eligible: distance ≥ 1600 m, moving time > 0, not a manual entry.  Runs are
    cut into blocks of ``days + 1`` calendar days per athlete and every
    eligible run is copied once into the following block, so each window
    partition holds at most two blocks of one athlete's runs however long
    its history is.
    """
    days = params.usual_pace_window_days
    block = days + 1
    eligible = (
        (F.col("distance_m") >= params.usual_min_distance_m)
        & (F.col("moving_time_s") > 0)
        & ~F.coalesce(F.col("is_manual_entry"), F.lit(False))
    )
    speed = F.when(eligible, F.col("distance_m") / F.col("moving_time_s"))
    base = activities.filter(F.col("run_date").isNotNull()).select(
        "activity_id", *by, "run_date", epoch_day("run_date").alias("_day"), speed.alias("_v")
    )
    own = base.select("*", F.floor(F.col("_day") / block).alias("_block"), F.lit(True).alias("_own"))
    halo = base.filter(F.col("_v").isNotNull()).select(
        "*", (F.floor(F.col("_day") / block) + 1).alias("_block"), F.lit(False).alias("_own")
    )
    w = Window.partitionBy(*by, "_block").orderBy("_day").rangeBetween(-days, 0)
    med = own.unionByName(halo).withColumn("usual_speed_m_s", F.percentile("_v", 0.5).over(w))
    return med.filter(F.col("_own")).select("activity_id", *by, "run_date", "usual_speed_m_s")


def candidate_reps(edges: DataFrame, params: RepParams = DEFAULT_PARAMS) -> DataFrame:
    """Refined edges with rep time and GPS distance, length gates applied."""
    reps = edges.select(
        "*",
        (F.col("end_s") - F.col("start_s")).alias("rep_time_s"),
        (F.col("end_distance_m") - F.col("start_distance_m")).alias("gps_distance_m"),
    )
    return reps.filter((F.col("rep_time_s") >= params.min_rep_s) & (F.col("gps_distance_m") >= params.min_rep_m))


def qualify_reps(
    candidates: DataFrame, usual: DataFrame | None, params: RepParams = DEFAULT_PARAMS, gated: bool = True
) -> DataFrame:
    """Snap to a standard distance, then keep reps clearly faster than usual and
    runs with at least ``min_reps`` survivors (both gates only when ``gated``)."""
    snapped = candidates.withColumn("nominal_distance_m", snap_to_standard("gps_distance_m", params.snap_tolerance))
    if not gated:
        return snapped
    with_usual = snapped.join(usual.select("activity_id", "usual_speed_m_s"), "activity_id", "left")
    fast_enough = F.coalesce(F.col("nominal_distance_m").cast("double"), F.col("gps_distance_m")) / F.col(
        "rep_time_s"
    ) >= F.lit(params.min_rep_vs_usual_ratio) * F.coalesce(F.col("usual_speed_m_s"), F.lit(0.0))
    kept = with_usual.filter(fast_enough).drop("usual_speed_m_s")
    n = F.count(F.lit(1)).over(Window.partitionBy("activity_id"))
    return kept.withColumn("_n", n).filter(F.col("_n") >= params.min_reps).drop("_n")


REP_COLUMNS = (
    "activity_id",
    "athlete_id",
    "rep_number",
    "start_elapsed_s",
    "start_distance_m",
    "rep_time_s",
    "gps_distance_m",
    "nominal_distance_m",
    "rep_distance_m",
    "pace_s_per_km",
    "pace_s_per_mi",
    "avg_hr",
    "max_hr",
    "recovery_time_s",
    "recovery_distance_m",
)


def number_reps(kept: DataFrame) -> DataFrame:
    """Number reps by start; recovery since the previous kept rep; pace per km and mile.

    Pace and recovery use unrounded inputs; times, distances and mean HR are
    rounded to 0.1, an unsnapped rep distance to 1 m.
    """
    w = Window.partitionBy("activity_id").orderBy("start_s", "effort_id")
    dist = F.coalesce(F.col("nominal_distance_m").cast("double"), F.col("gps_distance_m"))
    return kept.select(
        "activity_id",
        "athlete_id",
        F.row_number().over(w).alias("rep_number"),
        round_half_away("start_s", 1).alias("start_elapsed_s"),
        round_half_away("start_distance_m", 1).alias("start_distance_m"),
        round_half_away("rep_time_s", 1).alias("rep_time_s"),
        round_half_away("gps_distance_m", 1).alias("gps_distance_m"),
        F.col("nominal_distance_m").cast("int").alias("nominal_distance_m"),
        F.coalesce(F.col("nominal_distance_m").cast("double"), round_half_away("gps_distance_m", 0)).alias(
            "rep_distance_m"
        ),
        (F.col("rep_time_s") / dist * F.lit(1000.0)).alias("pace_s_per_km"),
        (F.col("rep_time_s") / dist * F.lit(METRES_PER_MILE)).alias("pace_s_per_mi"),
        round_half_away("avg_hr", 1).alias("avg_hr"),
        F.col("max_hr"),
        round_half_away(F.col("start_s") - F.lag("end_s").over(w), 1).alias("recovery_time_s"),
        round_half_away(F.col("start_distance_m") - F.lag("end_distance_m").over(w), 1).alias("recovery_distance_m"),
    )


Materializer = Callable[[DataFrame, str], DataFrame]


def detect_reps(
    samples: DataFrame,
    activities: DataFrame,
    params: RepParams = DEFAULT_PARAMS,
    gated: bool = True,
    materialize: Materializer | None = None,
) -> DataFrame:
    """All stages composed: reps of interval sessions from unique typed samples.

    ``gated=False`` drops the is-it-a-workout tests (fast-to-easy ratio,
    usual-speed gate and minimum rep count) for runs an athlete marked as a
    workout; the length gates still apply.  ``materialize`` (for example
    ``pacekeep.sources.io.materialize``) stores the flagged samples once,
    since later stages read them twice.
    """
    candidates = measure_reps(samples, params, gated, materialize)
    usual = trailing_usual_speed(activities, params) if gated else None
    return number_reps(qualify_reps(candidates, usual, params, gated=gated))


def measure_reps(
    samples: DataFrame,
    params: RepParams = DEFAULT_PARAMS,
    gated: bool = True,
    materialize: Materializer | None = None,
) -> DataFrame:
    """The stages that look at one activity's samples only: its candidate reps, before they are compared with other runs."""
    smoothed = smooth_series(samples, params.smooth_half_window_s)
    flagged = flag_samples(smoothed, params, gated=gated)
    if materialize is not None:
        flagged = materialize(flagged, "flagged_samples")
    levels = edge_levels(find_efforts(add_speed_sums(flagged, params), params.merge_gap_s))
    edges = refine_edges(levels, flagged, params)
    return candidate_reps(edges, params)


def latest_overrides(overrides: DataFrame, activities: DataFrame) -> DataFrame:
    """The switch in force per existing activity: the row with the latest ``set_at``."""
    latest = overrides.groupBy("activity_id").agg(F.max(F.struct("set_at", "mode")).alias("_m"))
    return latest.select("activity_id", F.col("_m.mode").alias("mode")).join(
        activities.select("activity_id"), "activity_id", "left_semi"
    )


def apply_run_overrides(
    reps: DataFrame,
    samples: DataFrame,
    activities: DataFrame,
    overrides: DataFrame,
    params: RepParams = DEFAULT_PARAMS,
    materialize: Materializer | None = None,
) -> DataFrame:
    """Apply athletes' Workout/Normal switches to detected reps.

    "Normal" hides a run's reps.  "Workout" keeps detected reps, or, when the
    detector found none, re-detects on that run's samples only with the
    workout gates off.  ``rep_source`` tells which rows came from re-detection.
    """
    modes = latest_overrides(overrides, activities)
    normal = modes.filter(F.col("mode") == "Normal").select("activity_id")
    workout = modes.filter(F.col("mode") == "Workout").select("activity_id")
    kept = reps.join(normal, "activity_id", "left_anti").withColumn("rep_source", F.lit("detected"))
    missing = workout.join(reps.select("activity_id"), "activity_id", "left_anti")
    forced = detect_reps(
        samples.join(missing, "activity_id", "left_semi"), activities, params, gated=False, materialize=materialize
    )
    return kept.unionByName(forced.withColumn("rep_source", F.lit("override")))

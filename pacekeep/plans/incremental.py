"""Incremental refresh: rebuild marts only for athletes whose exports changed since the last run.

Laps carry a sync time, so new ones are found by a watermark.  The other exports have none: for these
the last run's fingerprint of each athlete's rows is compared with the present one, which also finds
corrected and removed rows.

State lives under a folder: one ``VersionedTable`` per mart, the watermark, the fingerprints, and the
athletes of a run under way.  A run recomputes the marts of changed athletes from their own rows only,
swaps those athletes' rows in each mart (other athletes' rows are carried over untouched) and commits
fingerprints and watermark last.  A stop before that leaves the old ones, and the athletes of the
stopped run are taken up again, so the next run reaches the same tables.

What the samples of a single activity say, its stream metrics and candidate reps, is kept by activity.  Only
activities whose samples are new or changed are measured; a later sync of the others' laps leaves that as it is.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeep.operators import calendar, intervals, series, staging
from pacekeep.operators.history import VersionedTable, fingerprints
from pacekeep.plans.inputs import Inputs
from pacekeep.sources.io import kept_partitioned, kept_stages, materialize, shared_dir, temporary_stages

REFRESHED_MARTS = ("fct_runs", "fct_training_load_daily", "fct_daily_nutrition", "mart_weekly_summary")


class AthleteSubset(Inputs):
    """Inputs restricted to some athletes, to lap rows synced up to ``as_of``, and to rows not of athlete ``without``.

    An activity can move to another athlete with a later sync.  Its rows are therefore picked by activity,
    for every activity that one of the athletes ever held, and its current version decides whose it is.
    """

    def __init__(self, spark: SparkSession, root: str, athletes: DataFrame, as_of=None, without: int | None = None):
        super().__init__(spark, root)
        self.athletes = athletes
        self.as_of = as_of
        self.without = without

    def _rows(self, name: str) -> DataFrame:
        df = super().raw(name)
        return df if self.without is None else df.where(~F.col("athlete_id").eqNullSafe(F.lit(self.without)))

    def raw(self, name: str) -> DataFrame:
        df = self._rows(name)
        if name == "lap_rows" and self.as_of is not None:
            df = df.filter(F.col("synced_at") <= F.lit(self.as_of))
        if "activity_id" not in df.columns:
            return df.join(self.athletes, "athlete_id", "left_semi")
        return df.join(self.held, "activity_id", "left_semi")

    @cached_property
    def held(self) -> DataFrame:
        laps = self._rows("lap_rows")
        return laps.join(self.athletes, "athlete_id", "left_semi").select("activity_id").distinct()

    @cached_property
    def activities(self) -> DataFrame:
        return staging.stage_activities(self.laps).join(self.athletes, "athlete_id", "left_semi")


def _marts(i: Inputs) -> dict[str, DataFrame]:
    spine = calendar.date_spine(i.activities, i.days)
    return {
        "fct_runs": i.runs,
        "fct_training_load_daily": calendar.training_load(calendar.daily_volume(i.activities)),
        "fct_daily_nutrition": i.nutrition,
        "mart_weekly_summary": calendar.weekly_summary(spine, i.activities, i.nutrition),
    }


#: Exports without a sync time, with the columns that tell whether an athlete's marts are out of date.
#: A sample is known by its activity and second.
FINGERPRINTED = {
    "intake_log": ("entry_date", "day_type", "protein", "carbs", "fat", "calories", "maintenance_calories"),
    "intake_targets": None,
    "km_split_rows": None,
    "sensor_samples": ("activity_id", "time"),
}


def current_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """One row per export and athlete, see ``history.fingerprints``; all columns count where none are named."""
    i = Inputs(spark, root)
    parts = []
    for name, columns in FINGERPRINTED.items():
        rows = i.raw(name)
        parts.append(fingerprints(rows, name, columns or tuple(rows.columns)))
    return reduce(DataFrame.unionByName, parts)


def measure_samples(i: Inputs, state_root: str, run: str) -> None:
    """Give ``i`` the stream metrics and reps of its activities, measuring only those whose samples changed."""
    tables = {name: VersionedTable(i.spark, os.path.join(state_root, f"_{name}")) for name in ("metrics", "candidates", "measured")}
    rows = i.raw("sensor_samples").join(i.activities.select("activity_id"), "activity_id", "left_semi")
    current = materialize(fingerprints(rows, "sensor_samples", ("athlete_id", "activity_id", "time"), "activity_id"), "measured")
    known = tables["measured"].read()
    new = current if known is None else materialize(current.join(known, current.columns, "left_anti"), "new_samples")
    samples = staging.unique_samples(rows.join(new.select("activity_id"), "activity_id", "left_semi"))

    def replace(name: str, fresh: DataFrame) -> DataFrame:
        stored = tables[name].read()
        kept = None if stored is None else stored.join(new.select("activity_id"), "activity_id", "left_anti")
        tables[name].commit(fresh if kept is None else kept.unionByName(fresh), run)
        return tables[name].read().join(current.select("activity_id"), "activity_id", "left_semi")

    with kept_partitioned(staging.by_time(samples)) as samples:
        i.stream_stats = replace("metrics", series.stream_metrics(samples, i.hr_max))
        with kept_stages(i.spark) as keep:
            candidates = replace("candidates", intervals.measure_reps(samples, i.params, materialize=keep))
    replace("measured", new)
    usual = intervals.trailing_usual_speed(i.activities, i.params)
    i.reps = materialize(intervals.number_reps(intervals.qualify_reps(candidates, usual, i.params)), "reps")


def refresh_marts(spark: SparkSession, root: str, state_root: str, as_of=None) -> dict[str, int]:
    """One incremental run over the exports in ``root``; returns the athletes refreshed.

    ``as_of`` (a timestamp) replays the lap export as it stood at that time.
    """
    state = {name: VersionedTable(spark, os.path.join(state_root, f"_{name}")) for name in ("watermark", "fingerprints", "running")}
    last, seen, running = state["watermark"].head()[1], state["fingerprints"].read(), state["running"].read()
    laps = Inputs(spark, root).raw("lap_rows")
    if as_of is not None:
        laps = laps.filter(F.col("synced_at") <= F.lit(as_of))
    new = laps if last is None else laps.filter(F.col("synced_at") > F.lit(last).cast("timestamp_ntz"))
    high = new.agg(F.max("synced_at")).first()[0]

    with temporary_stages(spark, "refresh"):
        now = materialize(current_fingerprints(spark, root), "fingerprints")
        differing = now if seen is None else now.exceptAll(seen).union(seen.exceptAll(now))
        changed = new.select("athlete_id").union(differing.select("athlete_id"))
        if running is not None:
            changed = changed.union(running)
        changed = materialize(changed.distinct(), "changed")
        # Whoever held an activity of these athletes before may have lost it, or its samples may be theirs.
        touched = new.select("activity_id").union(
            laps.join(differing.select("athlete_id").distinct(), "athlete_id", "left_semi").select("activity_id")
        )
        holders = laps.join(touched.distinct(), "activity_id", "left_semi").select("athlete_id")
        athletes = materialize(changed.union(holders).distinct(), "athletes")
        count = athletes.count()
        if not count:
            return {"athletes": 0}
        run = uuid.uuid4().hex
        state["running"].commit(athletes, run)
        subset = AthleteSubset(spark, root, athletes, as_of).share("activities")
        measure_samples(subset, state_root, run)
        fresh = _marts(subset)
        for name in REFRESHED_MARTS:
            table = VersionedTable(spark, os.path.join(state_root, name))
            current = table.read()
            kept = None if current is None else current.join(athletes, "athlete_id", "left_anti")
            table.commit(fresh[name] if kept is None else kept.unionByName(fresh[name]), run)
        state["fingerprints"].commit(now, run)
        mark = last if high is None else high.isoformat()
        state["watermark"].commit(spark.createDataFrame([(mark,)], "synced_at string"), mark)
        state["running"].commit(athletes.limit(0), run)
    return {"athletes": count}


def read_mart(spark: SparkSession, state_root: str, name: str) -> DataFrame:
    table = VersionedTable(spark, os.path.join(state_root, name)).read()
    if table is None:
        raise RuntimeError(f"mart {name} has not been built under {state_root}")
    return table


def incremental_mart_refresh(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Two nightly runs: the export as of its median sync time, then everything after it.

    Returns the training-load mart after the second run; it equals a full
    rebuild over the whole export.
    """
    state_root = state_root or shared_dir(spark, "incremental", fresh=True)
    laps = Inputs(spark, root).raw("lap_rows")
    median = laps.select(F.unix_micros(F.col("synced_at").cast("timestamp")).alias("t")).approxQuantile("t", [0.5], 0.001)
    if median:
        midpoint = laps.filter(F.unix_micros(F.col("synced_at").cast("timestamp")) <= F.lit(int(median[0]))).agg(
            F.max("synced_at")
        ).first()[0]
        refresh_marts(spark, root, state_root, as_of=midpoint)
    refresh_marts(spark, root, state_root)
    return read_mart(spark, state_root, "fct_training_load_daily")

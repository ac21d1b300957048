"""Staged inputs of one export folder, built lazily and shared between jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeep.operators import intervals, series, staging
from pacekeep.operators.nutrition import daily_nutrition
from pacekeep.operators.runs import run_facts, workout_labels
from pacekeep.sources.io import kept_stages, materialize, read_table


class Inputs:
    """Raw tables of ``root`` and the typed models derived from them.

    Properties are plain DataFrames (lazy plans); nothing runs until an
    action.  Each property is built once per instance so that jobs combining
    several models share the same plan fragments, which lets Spark reuse
    identical shuffles.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        params: intervals.RepParams = intervals.DEFAULT_PARAMS,
        hr_max: float = series.HR_MAX,
    ):
        self.spark = spark
        self.root = root
        self.params = params
        self.hr_max = hr_max

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def laps(self) -> DataFrame:
        return self.raw("lap_rows")

    @cached_property
    def km_rows(self) -> DataFrame:
        return self.raw("km_split_rows")

    @cached_property
    def mile_rows(self) -> DataFrame:
        return self.raw("mile_split_rows")

    @cached_property
    def sample_rows(self) -> DataFrame:
        return self.raw("sensor_samples")

    @cached_property
    def intake_rows(self) -> DataFrame:
        return self.raw("intake_log")

    @cached_property
    def target_rows(self) -> DataFrame:
        return self.raw("intake_targets")

    @cached_property
    def override_rows(self) -> DataFrame:
        return self.raw("rep_overrides")

    @cached_property
    def all_override_rows(self) -> DataFrame:
        """The switch log with its archived part."""
        return self.override_rows.unionByName(self.raw("rep_overrides_archive"))

    @cached_property
    def activities(self) -> DataFrame:
        return staging.stage_activities(self.laps)

    @cached_property
    def km_splits(self) -> DataFrame:
        return staging.stage_splits(self.km_rows, "km")

    @cached_property
    def mile_splits(self) -> DataFrame:
        return staging.stage_splits(self.mile_rows, "mile")

    @cached_property
    def samples(self) -> DataFrame:
        """Typed samples, one per (activity, second)."""
        return staging.unique_samples(self.sample_rows)

    @cached_property
    def days(self) -> DataFrame:
        return staging.stage_intake_days(self.intake_rows)

    @cached_property
    def goals(self) -> DataFrame:
        return staging.goal_history(self.target_rows)

    @cached_property
    def split_stats(self) -> DataFrame:
        unique_km = staging.stage_splits(self.km_rows.dropDuplicates(), "km")
        return series.split_metrics(unique_km)

    @cached_property
    def stream_stats(self) -> DataFrame:
        return series.stream_metrics(self.samples, self.hr_max)

    @cached_property
    def reps(self) -> DataFrame:
        with kept_stages(self.spark) as keep:
            return materialize(intervals.detect_reps(self.samples, self.activities, self.params, materialize=keep), "reps")

    @cached_property
    def runs(self) -> DataFrame:
        return run_facts(self.activities, self.split_stats, self.stream_stats, workout_labels(self.reps))

    @cached_property
    def nutrition(self) -> DataFrame:
        return daily_nutrition(self.days, self.goals, self.activities)

    @cached_property
    def valid_runs(self) -> DataFrame:
        return self.activities.filter(staging.valid_run("distance_m"))

    def share(self, *names: str) -> "Inputs":
        """Store the named models once (see ``materialize``) for jobs that read them several times."""
        for name in names:
            self.__dict__[name] = materialize(getattr(self, name), name)
        return self

    def activity_ids(self) -> DataFrame:
        return self.laps.select("activity_id").filter(F.col("activity_id").isNotNull()).distinct()

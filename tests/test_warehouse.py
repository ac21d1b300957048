"""Builds as a whole: checks on stored tables, and refreshes after an activity moved."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from pacekeep.plans import incremental
from pacekeep.plans.inputs import Inputs
from pacekeep.sources.io import read_table


def test_refresh_follows_an_activity_to_its_new_athlete(spark, data_root, scratch_dir):
    source, root = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "exports")
    laps = read_table(spark, source, "lap_rows")
    last = laps.agg(F.max("synced_at")).first()[0]
    moved = laps.where("name != 'Manual entry'").orderBy("activity_id").first()
    later = laps.where(F.col("activity_id") == moved.activity_id).withColumns(
        {"athlete_id": F.lit(1).cast("long"), "synced_at": F.lit(last + dt.timedelta(days=1)).cast(laps.schema["synced_at"].dataType)}
    )
    laps.union(later).write.parquet(os.path.join(root, "lap_rows.parquet"))
    for name in ("km_split_rows", "mile_split_rows", "sensor_samples", "intake_log", "intake_targets", "rep_overrides"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    state = os.path.join(scratch_dir, "state")
    incremental.refresh_marts(spark, root, state, as_of=last)
    assert incremental.refresh_marts(spark, root, state) == {"athletes": 2}
    for name, rebuilt in incremental._marts(Inputs(spark, root)).items():
        refreshed = incremental.read_mart(spark, state, name).select(rebuilt.columns)
        assert refreshed.exceptAll(rebuilt).count() == rebuilt.exceptAll(refreshed).count() == 0, name


def test_refresh_finds_changed_logs_and_leaves_other_athletes(spark, data_root, scratch_dir):
    source, early, late = os.path.join(data_root, "sf0.01"), os.path.join(scratch_dir, "early"), os.path.join(scratch_dir, "late")
    log = read_table(spark, source, "intake_log")
    athletes = sorted(row.athlete_id for row in log.select("athlete_id").distinct().collect())
    first = log.where((F.col("athlete_id") != athletes[0]) | (F.trim("entry_date") < "2026-04-01"))
    assert 0 < first.count() < log.count()
    for root, rows in ((early, first), (late, log.orderBy(F.rand(3)))):
        rows.write.parquet(os.path.join(root, "intake_log.parquet"))
        for name in ("lap_rows", "km_split_rows", "mile_split_rows", "sensor_samples", "intake_targets", "rep_overrides"):
            os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    state = os.path.join(scratch_dir, "state")
    incremental.refresh_marts(spark, early, state)
    before = incremental.read_mart(spark, state, "fct_daily_nutrition").count()
    assert incremental.refresh_marts(spark, late, state) == {"athletes": 1}
    assert incremental.read_mart(spark, state, "fct_daily_nutrition").count() > before
    for name, rebuilt in incremental._marts(Inputs(spark, source)).items():
        refreshed = incremental.read_mart(spark, state, name).select(rebuilt.columns)
        assert refreshed.exceptAll(rebuilt).count() == rebuilt.exceptAll(refreshed).count() == 0, name
    assert incremental.refresh_marts(spark, late, state) == {"athletes": 0}

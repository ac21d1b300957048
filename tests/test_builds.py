"""Whole builds write what they promise and agree with the batch jobs."""

import json
import math
import os

from pacekeep.plans import incremental, queries
from pacekeep.sources.io import read_table


def _rows(df):
    return sorted(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in df.collect())


def test_incremental_refresh_equals_full_rebuild_and_resumes(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.01")
    state = os.path.join(scratch_dir, "state")
    laps = read_table(spark, root, "lap_rows")
    times = sorted(r["synced_at"] for r in laps.select("synced_at").distinct().collect())
    incremental.refresh_marts(spark, root, state, as_of=times[len(times) // 3])
    incremental.refresh_marts(spark, root, state, as_of=times[2 * len(times) // 3])
    incremental.refresh_marts(spark, root, state)
    again = incremental.refresh_marts(spark, root, state)
    assert again == {"athletes": 0}
    full = queries.training_load_daily(spark, root)
    refreshed = incremental.read_mart(spark, state, "fct_training_load_daily").select(full.columns)
    assert _rows(refreshed) == _rows(full)
    weekly = queries.weekly_summary(spark, root)
    refreshed_weekly = incremental.read_mart(spark, state, "mart_weekly_summary").select(weekly.columns)
    assert _rows(refreshed_weekly) == _rows(weekly)

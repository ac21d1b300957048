"""Jobs stopped part-way resume to the same tables."""

import json
import os

import pytest

from pacekeep.operators import history, staging
from pacekeep.plans import incremental, queries
from pacekeep.sources.io import read_table


class Stop(Exception):
    pass


def _stop_on(monkeypatch, nth: int):
    calls = {"n": 0}
    original = history.VersionedTable.commit

    def failing(self, df, batch, *buckets):
        calls["n"] += 1
        if calls["n"] == nth:
            raise Stop()
        return original(self, df, batch, *buckets)

    monkeypatch.setattr(history.VersionedTable, "commit", failing)
    return original


def test_upsert_resumes_after_a_stop(spark, data_root, scratch_dir, monkeypatch):
    root = os.path.join(data_root, "sf0.001")
    laps = read_table(spark, root, "lap_rows")
    table_root = os.path.join(scratch_dir, "activities")
    original = _stop_on(monkeypatch, 3)
    with pytest.raises(Stop):
        history.upsert_in_sync_order(spark, laps, table_root, batches=4)
    monkeypatch.setattr(history.VersionedTable, "commit", original)
    resumed = history.upsert_in_sync_order(spark, laps, table_root, batches=4)
    assert history.VersionedTable(spark, table_root).head()[0] == 4
    whole = history.upsert_in_sync_order(spark, laps, os.path.join(scratch_dir, "whole"), batches=1)
    assert sorted(resumed.collect()) == sorted(whole.collect())


def test_incremental_refresh_resumes_after_a_stop(spark, data_root, scratch_dir, monkeypatch):
    root = os.path.join(data_root, "sf0.001")
    state = os.path.join(scratch_dir, "state")
    original = _stop_on(monkeypatch, 2)
    with pytest.raises(Stop):
        incremental.refresh_marts(spark, root, state)
    monkeypatch.setattr(history.VersionedTable, "commit", original)
    incremental.refresh_marts(spark, root, state)
    full = queries.training_load_daily(spark, root)
    refreshed = incremental.read_mart(spark, state, "fct_training_load_daily").select(full.columns)
    assert sorted(refreshed.collect()) == sorted(full.collect())


def test_refresh_measures_each_activity_once(spark, data_root, scratch_dir, monkeypatch):
    root, state, measured = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "state"), []
    unique = staging.unique_samples

    def seen(raw):
        measured.append({row[0] for row in raw.select("activity_id").distinct().collect()})
        return unique(raw)

    monkeypatch.setattr(staging, "unique_samples", seen)
    syncs = sorted(row[0] for row in read_table(spark, root, "lap_rows").select("synced_at").collect())
    incremental.refresh_marts(spark, root, state, as_of=syncs[len(syncs) // 2])
    incremental.refresh_marts(spark, root, state)
    first, second = measured
    assert first and second and not first & second
    facts = queries.run_facts(spark, root)
    refreshed = incremental.read_mart(spark, state, "fct_runs").select("activity_id", "hr_zone_1_s", "workout_label", "max_hr")
    assert sorted(refreshed.collect(), key=str) == sorted(facts.select(refreshed.columns).collect(), key=str)

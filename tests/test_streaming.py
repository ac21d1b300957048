"""Streams finish with the same rows as the batch jobs, also after a restart."""

import os
import random

import pandas as pd
import pyarrow.parquet as pq

from pacekeep.operators import series, staging
from pacekeep.sources.io import read_table
from pacekeep.sources.schemas import SENSOR_SAMPLES
from pacekeep.streaming import ingest_activity_stream, sample_stream_metrics
from pacekeep.streaming.samples import ActivityMetrics


def _split_files(src: str, dst: str, parts: int, order_by: str) -> list[str]:
    table = pq.read_table(src).sort_by(order_by)
    os.makedirs(dst, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for k in range(parts):
        path = os.path.join(dst, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def test_activity_stream_equals_batch_and_survives_restart(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    files = _split_files(os.path.join(root, "lap_rows.parquet"), os.path.join(scratch_dir, "all"), 4, "synced_at")
    os.makedirs(landing)
    state = os.path.join(scratch_dir, "state")
    for path in files[:2]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    ingest_activity_stream(spark, landing, state, files_per_trigger=1)
    for path in files[2:]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    streamed = ingest_activity_stream(spark, landing, state, files_per_trigger=1)
    batch = staging.stage_activities(read_table(spark, root, "lap_rows"))
    cols = batch.columns
    assert sorted(streamed.select(cols).collect()) == sorted(batch.collect())


def test_sample_stream_equals_batch_metrics(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch_dir, "samples")
    _split_files(os.path.join(root, "sensor_samples.parquet"), landing, 3, "time")
    streamed = sample_stream_metrics(spark, landing, os.path.join(scratch_dir, "state"), files_per_trigger=1)
    batch = series.stream_metrics(staging.unique_samples(read_table(spark, root, "sensor_samples")))
    got = {r["activity_id"]: r for r in streamed.collect()}
    want = {r["activity_id"]: r for r in batch.collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        for c in batch.columns:
            if isinstance(w[c], float):
                assert abs(g[c] - w[c]) <= 1e-9 * max(1.0, abs(w[c])), (k, c)
            else:
                assert g[c] == w[c], (k, c)
    again = sample_stream_metrics(spark, landing, os.path.join(scratch_dir, "state"), files_per_trigger=1)
    assert sorted(again.collect()) == sorted(streamed.collect())


def test_late_samples_of_one_stretch(spark, scratch_dir):
    """Gaps across stretches, a late start, copies, missing values and a middle inside a stretch."""
    draw = random.Random(4)
    times = [t for t in range(5, 4000, 7) if not 900 < t < 2500]
    rows = [(1, 7, "", t, "0", draw.choice(["", "0", "130", "171"]), "1", draw.choice(["NaN", "0.2", "3.1", "4"]), "", "") for t in times]
    rows += [(2, 7, "", 0, "0", None, "1", "3", "", ""), (3, 7, "", 601, "0", "150", "1", "3", "", ""), (3, 7, "", 601, "0", "150", "1", "3", "", "")]
    draw.shuffle(rows)
    late = [row for row in rows if row[3] < 60]
    landing = os.path.join(scratch_dir, "samples")
    for part in ([row for row in rows if row not in late], [*late, *rows[:40]]):
        spark.createDataFrame(part, SENSOR_SAMPLES).coalesce(1).write.mode("append").parquet(landing)
        streamed = sample_stream_metrics(spark, os.path.join(landing, "*.parquet"), os.path.join(scratch_dir, "state"))
    batch = series.stream_metrics(staging.unique_samples(spark.createDataFrame(rows, SENSOR_SAMPLES)))
    got, want = (sorted([round(x, 9) if isinstance(x, float) else x for x in row] for row in df.select(batch.columns).collect()) for df in (streamed, batch))
    assert got == want


def test_new_stretches_cost_one_call_to_the_state_store_each():
    calls = []

    class Store:
        def __init__(self):
            self.kept = {}

        def __getattr__(self, name):
            def call(*values):
                calls.append(name)
                if name == "updateValue":
                    self.kept[values[0]] = values[1]
                if name == "getValue":
                    return self.kept[values[0]]
                return {"containsKey": False, "iterator": iter(self.kept.items())}.get(name)

            return call

    class Handle:
        getMapState = getValueState = lambda self, *schema: Store()

    metrics = ActivityMetrics()
    metrics.init(Handle())
    seconds = range(0, 3000, 10)
    rows = pd.DataFrame({"elapsed_s": seconds, "hr": 150.0, "v": 3.0})
    (found,) = metrics.handleInputRows((1,), iter([rows]), None)
    assert found["sample_count"][0] == len(seconds)
    # Five stretches; the sums are read and written once, and the stretch in the middle of the run is read again.
    assert len(calls) <= 5 + 3

"""Per-activity sensor metrics maintained over a stream of samples.

Samples of one activity may arrive in any order, repeated, over many micro-batches.  An activity's state is
a map from stretches of ten minutes to the samples in them, beside a list of each stretch's sums.  New samples
read and rewrite only their own stretches; the metrics are put together from the sums, a few for each hour.
The finished table equals the batch ``stream_metrics`` over the same rows.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pacekeep.functions.cleaning import clean_numeric
from pacekeep.operators.history import VersionedTable
from pacekeep.operators.series import HR_MAX, MOVING_SPEED_M_S, ZONE_FRACTIONS
from pacekeep.sources.schemas import SENSOR_SAMPLES

METRIC_SCHEMA = (
    "activity_id long, sample_count long, stream_duration_s long, stream_moving_s long, "
    "hr_coverage_pct double, avg_hr_time_weighted double, hr_zone_1_s long, hr_zone_2_s long, "
    "hr_zone_3_s long, hr_zone_4_s long, hr_zone_5_s long, aerobic_decoupling_pct double"
)
STRETCH_S = 600
#: Rows of times, heart rates and speeds, as one value: lists are handed to the state store number by number.
_SAMPLES = "columns binary"
_SUMS = (
    "stretches array<struct<count: long, first: int, last: int, last_hr: double, last_v: double, moving_s: long, "
    "hr_s: long, hr_sum: double, zones: array<long>, effort: double, efforts: long>>"
)
#: The state store that holds maps.
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Sums(NamedTuple):
    """What a stretch adds to the metrics, without the time from its last sample to the next stretch."""

    count: int
    first: int
    last: int
    last_hr: float | None
    last_v: float | None
    moving_s: int
    hr_s: int
    hr_sum: float
    zones: list[int]
    effort: float
    efforts: int


def weigh(t: np.ndarray, hr: np.ndarray, v: np.ndarray, seconds: np.ndarray, hr_max: float) -> tuple[int, int, float, list[int]]:
    """Moving seconds, seconds with heart rate, their weighted sum, and seconds in each zone."""
    has_hr = ~np.isnan(hr)
    zone = np.where(has_hr, np.searchsorted([f * hr_max for f in ZONE_FRACTIONS], hr, side="right"), -1)
    zones = [int(seconds[zone == z].sum()) for z in range(5)]
    return int(seconds[v > MOVING_SPEED_M_S].sum()), int(seconds[has_hr].sum()), float((hr * seconds)[has_hr].sum()), zones


def efforts(hr: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Speed for each beat, of moving samples with a heart rate."""
    usable = (v > MOVING_SPEED_M_S) & ~np.isnan(hr) & (hr != 0)
    return v[usable] / hr[usable]


def sum_stretch(t: np.ndarray, hr: np.ndarray, v: np.ndarray, hr_max: float = HR_MAX) -> Sums:
    """The sums of one stretch's distinct samples, sorted by time (NaN = missing)."""
    moving_s, hr_s, hr_sum, zones = weigh(t[:-1], hr[:-1], v[:-1], np.diff(t), hr_max)
    effort = efforts(hr, v)
    last_hr, last_v = (None if np.isnan(x[-1]) else float(x[-1]) for x in (hr, v))
    return Sums(len(t), int(t[0]), int(t[-1]), last_hr, last_v, moving_s, hr_s, hr_sum, zones, float(effort.sum()), len(effort))


def first_of_each_second(samples: np.ndarray) -> np.ndarray:
    """Rows of time, heart rate and speed in order of time, the first of each second; those without a time are left out."""
    timed = samples[~np.isnan(samples[:, 0])]
    return timed[np.unique(timed[:, 0], return_index=True)[1]]


class ActivityMetrics(StatefulProcessor):
    """Keeps the samples and sums of each activity by stretch, and emits its metrics when some arrive."""

    def __init__(self, hr_max: float = HR_MAX):
        self._hr_max = hr_max

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._samples = handle.getMapState("samples", "stretch int", _SAMPLES)
        # Read and written whole for each batch, with one call each.
        self._sums = handle.getValueState("sums", _SUMS)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        known = {sums.first // STRETCH_S: sums for sums in self._stored_sums()}
        for batch in rows:
            new = first_of_each_second(batch[["elapsed_s", "hr", "v"]].to_numpy(dtype=float, na_value=np.nan))
            stretches = (new[:, 0] // STRETCH_S).astype(int)
            for stretch in np.unique(stretches).tolist():
                known[stretch] = self._add((stretch,), new[stretches == stretch], stretch in known)
        self._sums.update(([tuple(sums) for sums in known.values()],))
        yield pd.DataFrame([{"activity_id": int(key[0]), **self._metrics(list(known.values()))}])

    def close(self) -> None:
        pass

    def _add(self, stretch: tuple[int], new: np.ndarray, known: bool) -> Sums:
        if known:
            new = first_of_each_second(np.concatenate([self._stored(stretch).T, new]))
        self._samples.updateValue(stretch, (new.T.tobytes(),))
        t, hr, v = new.T
        return sum_stretch(t.astype(np.int64), hr, v, self._hr_max)

    def _stored_sums(self) -> list[Sums]:
        stored = self._sums.get()
        return [] if stored is None else [Sums(*sums) for sums in stored[0]]

    def _stored(self, stretch: tuple[int]) -> np.ndarray:
        return np.frombuffer(self._samples.getValue(stretch)[0]).reshape(3, -1)

    def _metrics(self, stretches: list[Sums]) -> dict:
        stretches = sorted(stretches, key=lambda sums: sums.first)
        last_t = stretches[-1].last
        # The last sample of a stretch counts until the next stretch begins, the very last for one second.
        ends = [*(sums.first for sums in stretches[1:]), last_t + 1]
        last = np.array([[sums.last, sums.last_hr, sums.last_v] for sums in stretches], dtype=float).T
        gaps = np.array(ends) - last[0].astype(np.int64)
        moving_s, hr_s, hr_sum, zones = weigh(*last, gaps, self._hr_max)
        moving_s += sum(sums.moving_s for sums in stretches)
        hr_s += sum(sums.hr_s for sums in stretches)
        hr_sum += sum(sums.hr_sum for sums in stretches)
        zones = np.add(zones, np.sum([sums.zones for sums in stretches], axis=0))
        duration = last_t + 1 - stretches[0].first
        coverage = hr_s / duration
        return {
            "sample_count": sum(sums.count for sums in stretches),
            "stream_duration_s": duration,
            "stream_moving_s": moving_s,
            "hr_coverage_pct": coverage,
            "avg_hr_time_weighted": hr_sum / hr_s if hr_s else None,
            **{f"hr_zone_{z}_s": int(seconds) for z, seconds in enumerate(zones, 1)},
            "aerobic_decoupling_pct": self._decoupling(stretches, last_t / 2.0) if coverage >= 0.8 else None,
        }

    def _decoupling(self, stretches: list[Sums], half: float) -> float | None:
        """How much less speed a beat gives in the second half; only the stretch that holds the middle is read."""
        totals = np.zeros((2, 2))
        for sums in stretches:
            if sums.first < half <= sums.last:
                t, hr, v = self._stored((sums.first // STRETCH_S,))
                for part, inside in enumerate((t < half, t >= half)):
                    effort = efforts(hr[inside], v[inside])
                    totals[part] += effort.sum(), len(effort)
            else:
                totals[int(sums.first >= half)] += sums.effort, sums.efforts
        (first, first_count), (second, second_count) = totals
        if not first_count or not second_count or first == 0:
            return None
        before, after = first / first_count, second / second_count
        return float((before - after) / before)


# Python workers run the state function; ship it by value so they need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def replace_metrics(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The stored metrics with those of updated activities in place of their old ones."""
    return updates if current is None else current.join(updates.select("activity_id"), "activity_id", "left_anti").unionByName(updates)


def sample_stream_metrics(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None, hr_max: float = HR_MAX
) -> DataFrame:
    """Run the sample stream at ``source`` (folder or glob) to completion; return the metrics table.

    State and progress live under ``root``; rerunning with the same ``root``
    resumes from the checkpoint and yields the same final rows.
    """
    table = VersionedTable(spark, os.path.join(root, "table"))

    def apply(updates: DataFrame, batch_id: int) -> None:
        key = f"stream-{batch_id}"
        if not table.has_batch(key):
            table.merge(updates, replace_metrics, key)

    reader = spark.readStream.schema(SENSOR_SAMPLES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    samples = reader.parquet(source).select(
        F.col("activity_id"),
        F.col("time").alias("elapsed_s"),
        clean_numeric("heartrate").alias("hr"),
        clean_numeric("velocity_smooth").alias("v"),
    )
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        query = (
            samples.groupBy("activity_id")
            .transformWithStateInPandas(ActivityMetrics(hr_max), METRIC_SCHEMA, "Update", "None")
            .writeStream.foreachBatch(apply)
            .option("checkpointLocation", os.path.join(root, "checkpoint"))
            .outputMode("update")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(_STORE, before)
    current = table.read()
    if current is None:
        raise RuntimeError(f"no sample files found at {source}")
    return current

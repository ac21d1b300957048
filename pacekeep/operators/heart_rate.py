"""Average heart rate of runs recorded without it, from how the athlete's other runs went."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeep.operators.series import sample_weights, stream_metrics

#: A run is measured if its heart rate covers this share of its time.
MEASURED_COVERAGE = 0.8
#: Keeps slopes small while an athlete has few measured runs.
RIDGE = 0.01
_FEATURES = ("one", "speed", "speed_squared", "hours")
_USUAL_SPEED_M_S = 3.0


def run_efforts(samples: DataFrame) -> DataFrame:
    """Speed, its square and duration of each activity, near zero for an hour at usual speed, and its measured heart rate.

    Means are weighted by time.  A run without any speed counts as one at usual speed.
    """
    speed = F.col("speed_m_s") - _USUAL_SPEED_M_S
    timed = F.when(speed.isNotNull(), F.col("sample_s"))
    mean = {"speed": speed, "speed_squared": speed * speed}
    efforts = sample_weights(samples).groupBy("activity_id").agg(
        F.min("athlete_id").alias("athlete_id"),
        *[F.coalesce(F.try_divide(F.sum(value * timed), F.sum(timed)), F.lit(0.0)).alias(name) for name, value in mean.items()],
        (F.sum("sample_s") / 3600 - 1).alias("hours"),
    )
    measured = F.when(F.col("hr_coverage_pct") >= MEASURED_COVERAGE, F.col("avg_hr_time_weighted"))
    heart_rates = stream_metrics(samples).select("activity_id", measured.alias("measured_avg_hr"))
    return efforts.join(heart_rates, "activity_id").withColumn("one", F.lit(1.0))


def estimate_heart_rate(efforts: DataFrame) -> DataFrame:
    """Each run's average heart rate by a linear model of its athlete's other measured runs.

    The model needs only sums of products over an athlete's measured runs.  A measured run takes its own products out
    of them before its model is solved, so no estimate has seen the run's own heart rate, and no athlete's runs have to
    meet in one task.  Athletes without another measured run get null; estimates lie between 40 and 220.
    """
    pairs = [(a, b) for i, a in enumerate(_FEATURES) for b in _FEATURES[i:]]
    products = [F.col(a) * F.col(b) for a, b in pairs] + [F.col(a) * F.col("measured_avg_hr") for a in _FEATURES]
    own = F.when(F.col("measured_avg_hr").isNotNull(), F.array(*products))
    runs = efforts.withColumn("own", own)
    sums = runs.groupBy("athlete_id").agg(F.array(*[F.sum(F.col("own")[i]) for i in range(len(products))]).alias("all"))
    columns = ["activity_id", "athlete_id", "measured_avg_hr", F.array(*_FEATURES).alias("x"), F.coalesce("own", F.array(*[F.lit(0.0)] * len(products))).alias("own"), "all"]
    known = F.transform("all", lambda total: F.coalesce(total, F.lit(0.0)))
    return (
        runs.join(sums, "athlete_id")
        .withColumn("all", known)
        .select(*columns)
        .mapInArrow(_solve, "activity_id long, athlete_id long, measured_avg_hr double, estimated_avg_hr double")
    )


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = len(_FEATURES)
    upper = np.triu_indices(size)
    for batch in batches:
        x, own, total = (batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1) for name in ("x", "own", "all"))
        others = total - own
        matrix = np.zeros((batch.num_rows, size, size))
        matrix[:, upper[0], upper[1]] = matrix[:, upper[1], upper[0]] = others[:, : len(upper[0])]
        count = np.rint(matrix[:, 0, 0])
        matrix += RIDGE * np.diag([0.0] + [1.0] * (size - 1))
        matrix[count == 0] = np.eye(size)
        slopes = np.linalg.solve(matrix, others[:, len(upper[0]) :, None])[:, :, 0]
        estimate = np.clip((x * slopes).sum(axis=1), 40.0, 220.0).round(6)
        columns = [*(batch.column(name) for name in ("activity_id", "athlete_id", "measured_avg_hr")), pa.array(estimate, mask=count == 0)]
        yield pa.RecordBatch.from_arrays(columns, ["activity_id", "athlete_id", "measured_avg_hr", "estimated_avg_hr"])

"""Estimated heart rates against models fitted run by run, and against held-out measurements."""

import os
import random

import numpy as np
import pytest

from pacekeep.operators import heart_rate
from pacekeep.plans import insights

EFFORTS = "activity_id long, athlete_id long, one double, speed double, speed_squared double, hours double, measured_avg_hr double"


def test_estimates_equal_a_model_of_all_other_runs(spark):
    draw = random.Random(2)
    rows = []
    for i in range(60):
        speed, hours = draw.uniform(-1, 1), draw.uniform(-0.5, 1)
        measured = 150 + 12 * speed + 6 * hours + draw.gauss(0, 1) if i % 5 else None
        rows.append((i, i % 3, 1.0, speed, speed * speed, hours, measured))
    rows += [(100, 8, 1.0, 0.1, 0.01, 0.0, 141.0), (101, 9, 1.0, 0.1, 0.01, 0.0, None), (102, 10, 1.0, 0.0, 0.0, 0.0, 150.0), (103, 10, 1.0, 0.0, 0.0, 0.0, None)]
    found = {row.activity_id: row for row in heart_rate.estimate_heart_rate(spark.createDataFrame(rows, EFFORTS)).collect()}
    for row in rows:
        others = [other for other in rows if other[1] == row[1] and other[0] != row[0] and other[6] is not None]
        if not others:
            assert found[row[0]].estimated_avg_hr is None
            continue
        x, y = np.array([other[2:6] for other in others]), np.array([other[6] for other in others])
        slopes = np.linalg.solve(x.T @ x + heart_rate.RIDGE * np.diag([0, 1, 1, 1]), x.T @ y)
        assert found[row[0]].estimated_avg_hr == pytest.approx(slopes @ row[2:6], abs=1e-5)
    assert {i for i, row in found.items() if row.estimated_avg_hr is None} == {100, 101, 102}


def test_estimates_of_measured_runs_are_close(spark, data_root):
    rows = insights.missing_heart_rate_estimate(spark, os.path.join(data_root, "sf0.1")).collect()
    errors = [abs(row.estimated_avg_hr - row.measured_avg_hr) for row in rows if row.measured_avg_hr is not None]
    assert len(errors) > 400 and sum(errors) / len(errors) < 1
    assert all(40 <= row.estimated_avg_hr <= 220 for row in rows if row.estimated_avg_hr is not None)

import datetime as dt
import os

import pytest

from pacekeep.plans import insights
from pacekeep.sources.io import read_table

FIELDS = "activity_id long, athlete_id long, run_date string, session_distance_m string, lap string, name string, synced_at timestamp_ntz"


def _exports(spark, root, rows):
    """Lap rows from (activity, athlete, run date, metres, sync time); other columns are null."""
    laps = spark.createDataFrame([(a, who, day, metres, "1", "Lap 1", dt.datetime.fromisoformat(at)) for a, who, day, metres, at in rows], FIELDS)
    other = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "lap_rows").limit(0)
    other.drop("synced_at").unionByName(laps.drop("synced_at"), allowMissingColumns=True).join(
        laps.select("activity_id", "session_distance_m", "synced_at").distinct(), ["activity_id", "session_distance_m"]
    ).write.parquet(os.path.join(root, "lap_rows.parquet"))


def test_late_and_corrected_syncs_restate_a_week(spark, scratch_dir):
    _exports(
        spark,
        scratch_dir,
        [
            (1, 7, "2026-03-03", "5000", "2026-03-03T08:00"),
            (1, 7, "2026-03-03", "4000", "2026-03-09T00:00"),  # corrected after the week closed
            (2, 7, "2026-03-04", "3000", "2026-03-20T08:00"),  # first synced late
            (3, 7, "2026-03-05", "150", "2026-03-05T08:00"),  # too short to count
        ],
    )
    [row] = insights.weekly_volume_restatement(spark, scratch_dir).collect()
    assert tuple(row) == (7, dt.date(2026, 3, 2), 1, 5.0, 2, 7.0, 2.0)
    [row] = insights.long_run_share_weekly(spark, scratch_dir).collect()
    assert tuple(row) == (7, dt.date(2026, 3, 2), 2, 7.0, 4.0, 4.0 / 7.0)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_goal_changes_have_days_and_rates_in_range(spark, small):
    rows = insights.goal_change_effect(spark, small).collect()
    assert rows and len({(row.athlete_id, row.change_date) for row in rows}) == len(rows)
    for row in rows:
        assert row.days_before + row.days_after > 0
        assert (row.avg_protein_g_before is None) or row.days_before > 0
        assert all(0 <= rate <= 1 for rate in (row.protein_hit_rate_before, row.calorie_hit_rate_after) if rate is not None)


def test_every_stored_table_is_checked(spark, small):
    rows = insights.mart_integrity_checks(spark, small).collect()
    assert len(rows) == len({(row.table_name, row.check_name) for row in rows}) == 32
    assert all(row.failures == 0 for row in rows if row.check_name in ("accepted", "not_null"))

"""Explicit schemas of the raw exports.

Schemas are declared, never inferred: every exported cell is text except ids,
sample times and sync timestamps, and typing happens in the staging operators.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


SESSION_COLUMNS = (
    "activity_name",
    "run_date",
    "session_distance_m",
    "session_moving_time_s",
    "session_elapsed_time_s",
    "session_elev_gain_m",
    "session_avg_hr",
    "session_max_hr",
)

_IDS = [StructField("activity_id", LongType(), True), StructField("athlete_id", LongType(), True)]

LAP_ROWS = StructType(
    _IDS
    + _text(*SESSION_COLUMNS)
    + _text(
        "lap",
        "name",
        "elapsed_time_s",
        "moving_time_s",
        "distance_m",
        "avg_speed_ms",
        "max_speed_ms",
        "avg_heartrate",
        "max_heartrate",
        "avg_cadence",
        "avg_watts",
        "total_elevation_gain_m",
    )
    + [StructField("synced_at", TimestampNTZType(), True)]
)

_SPLIT_TAIL = ("distance_m", "elapsed_time_s", "pace")

KM_SPLIT_ROWS = StructType(
    _IDS
    + _text(*SESSION_COLUMNS)
    + _text(
        "km",
        *_SPLIT_TAIL,
        "pace_min_km",
        "grade_adj_pace",
        "avg_hr",
        "avg_grade_pct",
        "elev_gain_m",
        "elev_loss_m",
    )
)

MILE_SPLIT_ROWS = StructType(
    _IDS
    + _text(*SESSION_COLUMNS)
    + _text(
        "mile",
        *_SPLIT_TAIL,
        "pace_min_mile",
        "grade_adj_pace",
        "avg_hr",
        "avg_grade_pct",
        "elev_gain_m",
        "elev_loss_m",
    )
)

SENSOR_SAMPLES = StructType(
    _IDS
    + _text("activity_name")
    + [StructField("time", IntegerType(), True)]
    + _text("distance", "heartrate", "altitude", "velocity_smooth", "cadence", "watts")
)

# The nutrition sheet's 26 text columns, in sheet order.
INTAKE_SHEET_COLUMNS = (
    "entry_date",
    "entry_month",
    "lookback",
    "day_type",
    "protein_goal",
    "carbs_goal",
    "fat_goal",
    "calories_goal",
    "protein_3da_goal",
    "carbs_3da_goal",
    "fat_3da_goal",
    "calories_3da_goal",
    "protein",
    "carbs",
    "fat",
    "calories",
    "protein_3da",
    "carbs_3da",
    "fat_3da",
    "calories_3da",
    "maintenance_calories",
    "maintenance_calories_3da",
    "today_calories",
    "today_protein",
    "today_carbs",
    "today_fat",
)

INTAKE_LOG = StructType([StructField("athlete_id", LongType(), True)] + _text(*INTAKE_SHEET_COLUMNS))

REP_OVERRIDES = StructType(
    [
        StructField("athlete_id", LongType(), True),
        StructField("activity_id", LongType(), True),
        StructField("mode", StringType(), True),
        StructField("set_at", TimestampNTZType(), True),
    ]
)

# intake_targets is wide and its validity windows live in the column names, so
# its schema is read from the file footer; every column but athlete_id is text.
RAW_SCHEMAS: dict[str, StructType | None] = {
    "lap_rows": LAP_ROWS,
    "km_split_rows": KM_SPLIT_ROWS,
    "mile_split_rows": MILE_SPLIT_ROWS,
    "sensor_samples": SENSOR_SAMPLES,
    "intake_log": INTAKE_LOG,
    "intake_targets": None,
    "rep_overrides": REP_OVERRIDES,
    "rep_overrides_archive": REP_OVERRIDES,
}

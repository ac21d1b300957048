"""Staging: typed, cleaned tables from the raw exports.

Each function takes the raw DataFrame (declared all-text schema) and returns
the typed model.  Nothing here collects or loops on the driver.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pacekeep.functions.cleaning import (
    clean_numeric,
    lap_number,
    parse_iso_date,
    parse_pace,
    parse_sheet_date,
)

METRES_PER_MILE = 1609.344

# Session fields of the lap export and their typed names.
SESSION_FIELDS = (
    ("session_distance_m", "distance_m"),
    ("session_moving_time_s", "moving_time_s"),
    ("session_elapsed_time_s", "elapsed_time_s"),
    ("session_elev_gain_m", "elev_gain_m"),
    ("session_avg_hr", "avg_hr"),
    ("session_max_hr", "max_hr"),
)

ACTIVITY_COLUMNS = (
    "activity_id",
    "athlete_id",
    "activity_name",
    "run_date",
    "distance_m",
    "moving_time_s",
    "elapsed_time_s",
    "elev_gain_m",
    "avg_hr",
    "max_hr",
    "is_manual_entry",
)

MANUAL_ENTRY_NAME = "Manual entry"


def clean_numeric_columns(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Replace each named text column by its lenient numeric value (double, junk → null)."""
    return df.withColumns({c: clean_numeric(c) for c in cols})


def parse_pace_columns(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Replace each named ``min.ss`` pace text column by whole seconds (int, unreadable → null)."""
    return df.withColumns({c: parse_pace(c) for c in cols})


def activity_version_key(laps: DataFrame) -> Column:
    """Ordering key of lap rows: the greatest key is the row that represents the activity.

    Latest ``synced_at`` first; then integer laps before non-integer ones, the
    lowest lap number first; remaining fields only make ties deterministic.
    """
    lap_no = lap_number("lap")
    return F.struct(
        F.col("synced_at").alias("synced_at"),
        lap_no.isNotNull().alias("integer_lap"),
        (-F.coalesce(lap_no, F.lit(0))).alias("neg_lap"),
        F.col("name").isNotNull().alias("has_name"),
        F.col("name").alias("name"),
        F.col("activity_name").alias("activity_name"),
    )


def latest_activity_rows(laps: DataFrame, by: tuple[str, ...] = ("activity_id",)) -> DataFrame:
    """One raw lap row per activity: the current version's lowest lap.

    With ``by=("activity_id", "synced_at")`` it is one row per synced version.

    A ``max`` over a struct is an ordinary aggregate, so Spark combines map-side
    before the shuffle and exact repeated rows never pile up in one task.
    """
    payload = F.struct(
        F.col("athlete_id"),
        F.col("activity_name"),
        F.col("run_date"),
        *[F.col(raw) for raw, _ in SESSION_FIELDS],
        F.col("name"),
        F.col("lap"),
        F.col("synced_at"),
    )
    best = F.max(F.struct(activity_version_key(laps).alias("k"), payload.alias("p")))
    return laps.groupBy(*by).agg(best.alias("best")).select("best.p.*", "activity_id")


def type_activities(rows: DataFrame, keep_sync: bool = False) -> DataFrame:
    """Type the session fields of one-row-per-activity lap rows."""
    cols = [
        F.col("activity_id").cast("bigint").alias("activity_id"),
        F.col("athlete_id").cast("bigint").alias("athlete_id"),
        F.col("activity_name"),
        parse_iso_date("run_date").alias("run_date"),
        *[clean_numeric(raw).alias(typed) for raw, typed in SESSION_FIELDS],
        F.coalesce(F.col("name") == F.lit(MANUAL_ENTRY_NAME), F.lit(False)).alias("is_manual_entry"),
    ]
    if keep_sync:
        cols.append(F.col("synced_at"))
    return rows.select(*cols)


def stage_activities(laps: DataFrame, keep_sync: bool = False) -> DataFrame:
    """One typed row per activity, latest sync winning, lowest lap representing it."""
    return type_activities(latest_activity_rows(laps), keep_sync=keep_sync)


def valid_run(distance: Column | str = "distance_m", min_m: float = 200.0) -> Column:
    """A run counts towards volume when its distance is at least ``min_m`` metres."""
    d = F.col(distance) if isinstance(distance, str) else distance
    return F.coalesce(d >= F.lit(min_m), F.lit(False))


def stage_splits(raw: DataFrame, unit: str = "km") -> DataFrame:
    """Type km (``unit='km'``) or mile (``'mile'``) splits; pace recomputed from time/distance."""
    if unit == "km":
        number_col, unit_m, suffix = "km", 1000.0, "km"
    elif unit in ("mile", "mi"):
        number_col, unit_m, suffix = "mile", METRES_PER_MILE, "mile"
    else:
        raise ValueError(f"unit must be 'km' or 'mile', not {unit!r}")
    distance = clean_numeric("distance_m")
    elapsed = clean_numeric("elapsed_time_s")
    pace = F.when(distance != 0, elapsed / distance * F.lit(unit_m))
    return raw.select(
        F.col("activity_id").cast("bigint").alias("activity_id"),
        F.col("athlete_id").cast("bigint").alias("athlete_id"),
        lap_number(number_col).try_cast("int").alias("split_number"),
        distance.alias("distance_m"),
        elapsed.alias("elapsed_time_s"),
        pace.alias(f"pace_s_per_{suffix}"),
        parse_pace("grade_adj_pace").alias(f"grade_adj_pace_s_per_{suffix}"),
        clean_numeric("avg_hr").alias("avg_hr"),
        clean_numeric("avg_grade_pct").alias("avg_grade_pct"),
        clean_numeric("elev_gain_m").alias("elev_gain_m"),
        clean_numeric("elev_loss_m").alias("elev_loss_m"),
    )


SAMPLE_COLUMNS = ("activity_id", "athlete_id", "elapsed_s", "distance_m", "heart_rate_bpm", "altitude_m", "speed_m_s")


def stage_samples(raw: DataFrame) -> DataFrame:
    """Rename and type sensor samples; cadence and power are dropped."""
    return raw.select(
        F.col("activity_id").cast("bigint").alias("activity_id"),
        F.col("athlete_id").cast("bigint").alias("athlete_id"),
        F.col("time").cast("int").alias("elapsed_s"),
        clean_numeric("distance").alias("distance_m"),
        clean_numeric("heartrate").alias("heart_rate_bpm"),
        clean_numeric("altitude").alias("altitude_m"),
        clean_numeric("velocity_smooth").alias("speed_m_s"),
    )


def unique_samples(raw: DataFrame) -> DataFrame:
    """Typed samples, exactly one row per (activity, second).

    Rows equal in (activity, second) are copies.  Should two rows of one second ever
    differ, the larger value of each field is kept, so the key stays unique.  Rows are
    dealt out by activity, so what is then computed for each activity needs no other
    shuffle, and copies are found as neighbours in order of time: nearly every row has a
    key of its own, and a table of all keys would take several times the memory of the sort.
    """
    typed = stage_samples(raw).repartition("activity_id")
    in_time = Window.partitionBy("activity_id").orderBy("elapsed_s")
    same_second = in_time.rangeBetween(Window.currentRow, Window.currentRow)
    larger = {c: F.max(c).over(same_second) for c in SAMPLE_COLUMNS if c not in ("activity_id", "elapsed_s")}
    rows = typed.select("activity_id", "elapsed_s", *[value.alias(c) for c, value in larger.items()], repeats(in_time).alias("_repeats"))
    return rows.filter(F.col("_repeats") == 0).select(*SAMPLE_COLUMNS)


def repeats(in_order: WindowSpec) -> Column:
    """How many rows of the same place in ``in_order`` come before a row: 0 for the first of each key."""
    return F.row_number().over(in_order) - F.rank().over(in_order)


def by_time(samples: DataFrame) -> DataFrame:
    """Samples dealt out by activity, in order of time within each."""
    return samples.sortWithinPartitions("activity_id", "elapsed_s")


INTAKE_MACROS = (
    ("protein", "protein_g"),
    ("carbs", "carbs_g"),
    ("fat", "fat_g"),
    ("calories", "calories"),
    ("maintenance_calories", "maintenance_calories"),
)


def stage_intake_days(raw: DataFrame) -> DataFrame:
    """Real logged days of the nutrition sheet, macros typed.

    Rows without a valid date (repeated headers, formula rows, blanks) are
    dropped; a day logged twice stays twice.
    """
    log_date = parse_sheet_date("entry_date")
    return raw.filter(log_date.isNotNull()).select(
        F.col("athlete_id").cast("bigint").alias("athlete_id"),
        log_date.alias("log_date"),
        F.col("day_type"),
        *[clean_numeric(src).alias(dst) for src, dst in INTAKE_MACROS],
    )


# Target headers: measure, then the window as _YYYYMMDD_YYYYMMDD or _YYYYMMDD_present.
_TARGET_HEADER = re.compile(r"^(calories|protein_g|carbs_g|fat_g)_([0-9]{8})_([0-9]{8}|present)$")
# Spreadsheet-style headers: "Calories (5/1/26 - 8/18/26)" or "(10/5/26 - present)".
_SHEET_HEADER = re.compile(
    r"^(Calories|Protein \(g\)|Carbs \(g\)|Fat \(g\)) \(([0-9]{1,2}/[0-9]{1,2}/[0-9]{2}) - ([0-9]{1,2}/[0-9]{1,2}/[0-9]{2}|present)\)$"
)
_SHEET_MEASURES = {"Calories": "calories", "Protein (g)": "protein_g", "Carbs (g)": "carbs_g", "Fat (g)": "fat_g"}
GOAL_MEASURES = ("calories", "protein_g", "carbs_g", "fat_g")


def _iso(yyyymmdd: str) -> str:
    return f"{yyyymmdd[0:4]}-{yyyymmdd[4:6]}-{yyyymmdd[6:8]}"


def _sheet_iso(mdy: str) -> str:
    m, d, y = mdy.split("/")
    return f"20{y}-{int(m):02d}-{int(d):02d}"


def goal_windows(columns: list[str]) -> dict[tuple[str, str | None], dict[str, str]]:
    """Validity windows read from target headers: (start, inclusive end or None) → measure → column.

    In the spreadsheet layout, unsuffixed ``Calories`` … ``Fat (g)`` columns are the
    current targets, in force from the day after the last dated window ends.
    """
    windows: dict[tuple[str, str | None], dict[str, str]] = {}
    for c in columns:
        m = _TARGET_HEADER.match(c)
        if m:
            measure, start, end = m.group(1), _iso(m.group(2)), m.group(3)
            key = (start, None if end == "present" else _iso(end))
            windows.setdefault(key, {})[measure] = c
            continue
        m = _SHEET_HEADER.match(c)
        if m:
            measure, start, end = _SHEET_MEASURES[m.group(1)], _sheet_iso(m.group(2)), m.group(3)
            key = (start, None if end == "present" else _sheet_iso(end))
            windows.setdefault(key, {})[measure] = c
    current = {_SHEET_MEASURES[c]: c for c in columns if c in _SHEET_MEASURES}
    sheet_ends = [end for (start, end), cols in windows.items() if end and any(" (" in v for v in cols.values())]
    if current and sheet_ends and not any(end is None for _, end in windows):
        start = (dt.date.fromisoformat(max(sheet_ends)) + dt.timedelta(days=1)).isoformat()
        windows[(start, None)] = current
    return windows


def goal_history(wide: DataFrame, day_type_col: str = "day_type") -> DataFrame:
    """Unpivot wide targets into a type-2 history, one row per input row and window.

    ``valid_to`` is the day after the header's inclusive end, null for
    ``present``.  A single scan emits every window with ``inline(array(struct))``.
    """
    windows = goal_windows(wide.columns)
    if not windows:
        raise ValueError("no target window headers found")
    entries = []
    for (start, end), measures in sorted(windows.items()):
        valid_to = F.date_add(F.lit(end).cast("date"), 1) if end else F.lit(None).cast("date")
        entries.append(
            F.struct(
                F.lit(start).cast("date").alias("valid_from"),
                valid_to.alias("valid_to"),
                *[
                    (clean_numeric(F.col(f"`{measures[m]}`")) if m in measures else F.lit(None).cast("double")).alias(
                        f"{m}_goal"
                    )
                    for m in GOAL_MEASURES
                ],
            )
        )
    exploded = wide.select(
        F.col("athlete_id").cast("bigint").alias("athlete_id"),
        F.col(day_type_col).alias("day_type"),
        F.inline(F.array(*entries)),
    )
    goal_id = F.concat(
        F.col("athlete_id").cast("string"), F.lit("|"), F.col("day_type"), F.lit("|"), F.date_format("valid_from", "yyyy-MM-dd")
    )
    return exploded.select(
        goal_id.alias("goal_id"),
        "athlete_id",
        "day_type",
        "valid_from",
        "valid_to",
        *[f"{m}_goal" for m in GOAL_MEASURES],
    )

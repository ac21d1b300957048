import datetime as dt


from pyspark.sql import functions as F

from pacekeep.operators import staging
from pacekeep.sources.schemas import INTAKE_LOG, LAP_ROWS


def _lap(activity, lap, name, synced, distance="5000", athlete=1, activity_name="Run"):
    row = {f.name: None for f in LAP_ROWS.fields}
    row.update(
        activity_id=activity,
        athlete_id=athlete,
        activity_name=activity_name,
        run_date="2026-05-01",
        session_distance_m=distance,
        session_moving_time_s="1500",
        lap=lap,
        name=name,
        synced_at=synced,
    )
    return tuple(row[f.name] for f in LAP_ROWS.fields)


T1 = dt.datetime(2026, 5, 1, 10, 0)
T2 = dt.datetime(2026, 6, 1, 10, 0)


def test_lowest_integer_lap_of_latest_sync_represents_activity(spark):
    rows = [
        _lap(1, "10", "Lap 10", T2, distance="5100"),
        _lap(1, "2", "Lap 2", T2, distance="5100"),
        _lap(1, "x", "Manual entry", T2, distance="5100"),
        _lap(1, "1", "Manual entry", T1, distance="4000", activity_name="Old name"),
        _lap(2, "1", "Manual entry", T1),
        _lap(3, "1", None, T1),
        _lap(4, "x", "Manual entry", T1),
        _lap(4, "x", "Manual entry", T1),
    ]
    laps = spark.createDataFrame(rows, LAP_ROWS)
    got = {r["activity_id"]: r for r in staging.stage_activities(laps).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["distance_m"] == 5100.0 and got[1]["activity_name"] == "Run"
    assert got[1]["is_manual_entry"] is False  # lap 2 wins over lap 10 and lap "x"
    assert got[2]["is_manual_entry"] is True
    assert got[3]["is_manual_entry"] is False  # a null lap name is not a manual entry
    assert got[4]["is_manual_entry"] is True
    assert got[1]["run_date"] == dt.date(2026, 5, 1)


def test_goal_history_reads_windows_from_headers(spark):
    wide = spark.createDataFrame(
        [(7, "Rest", "1650", "150", "#REF!", "50", "1550", "150", "140", " 48 ", "2900")],
        "athlete_id bigint, day_type string, calories_20260501_20260818 string, protein_g_20260501_20260818 string, "
        "carbs_g_20260501_20260818 string, fat_g_20260501_20260818 string, calories_20260819_present string, "
        "protein_g_20260819_present string, carbs_g_20260819_present string, fat_g_20260819_present string, "
        "maintenance_calories string",
    )
    got = sorted(staging.goal_history(wide).collect(), key=lambda r: r["valid_from"])
    assert [r["goal_id"] for r in got] == ["7|Rest|2026-05-01", "7|Rest|2026-08-19"]
    assert got[0]["valid_to"] == dt.date(2026, 8, 19)
    assert got[1]["valid_to"] is None
    assert got[0]["carbs_g_goal"] is None and got[1]["fat_g_goal"] == 48.0


def test_goal_history_accepts_sheet_style_headers(spark):
    wide = spark.createDataFrame(
        [(7, "Rest", "1650", "1550")],
        "athlete_id bigint, `Day Type` string, `Calories (5/1/26 - 8/18/26)` string, `Calories (8/19/26 - present)` string",
    )
    got = sorted(staging.goal_history(wide, day_type_col="Day Type").collect(), key=lambda r: r["valid_from"])
    assert [(r["valid_from"], r["valid_to"], r["calories_goal"]) for r in got] == [
        (dt.date(2026, 5, 1), dt.date(2026, 8, 19), 1650.0),
        (dt.date(2026, 8, 19), None, 1550.0),
    ]


def test_intake_days_drop_debris_rows(spark):
    cells = {f.name: None for f in INTAKE_LOG.fields}

    def row(**kw):
        r = dict(cells, athlete_id=1)
        r.update(kw)
        return tuple(r[f.name] for f in INTAKE_LOG.fields)

    raw = spark.createDataFrame(
        [
            row(entry_date="2026-05-01", day_type="Rest", calories="1,618"),
            row(entry_date=" 2026/05/02 ", day_type="Rest ", calories="1700"),
            row(entry_date="#VALUE!", day_type="#VALUE!", calories="#VALUE!"),
            row(entry_date=None, calories="#REF!"),
            row(entry_date="2026-05-01", day_type="Rest", calories="1600"),
        ],
        INTAKE_LOG,
    )
    got = staging.stage_intake_days(raw).orderBy("log_date", "calories").collect()
    assert [(r["log_date"], r["day_type"], r["calories"]) for r in got] == [
        (dt.date(2026, 5, 1), "Rest", None),
        (dt.date(2026, 5, 1), "Rest", 1600.0),
        (dt.date(2026, 5, 2), "Rest ", 1700.0),
    ]


def test_unique_samples_count_copies_once(spark):
    raw = spark.createDataFrame(
        [(1, 9, "A", 0, "0", "120", None, "3.0", None, None)] * 3 + [(1, 9, "A", 2, "6", "121", None, "3.1", None, None)],
        "activity_id bigint, athlete_id bigint, activity_name string, time int, distance string, heartrate string, "
        "altitude string, velocity_smooth string, cadence string, watts string",
    )
    got = staging.unique_samples(raw).orderBy("elapsed_s").collect()
    assert [(r["elapsed_s"], r["distance_m"], r["speed_m_s"]) for r in got] == [(0, 0.0, 3.0), (2, 6.0, 3.1)]
    assert "cadence" not in staging.unique_samples(raw).columns


def test_differing_rows_of_one_second_keep_the_larger_value_of_each_field(spark):
    rows = [(1, 9, 0, "5", None, "3.0"), (1, 9, 0, "4", "120", "x"), (1, 9, None, "1", None, "2"), (1, 9, None, "2", None, "1"), (None, 9, 0, "7", None, None)]
    raw = spark.createDataFrame(rows, "activity_id bigint, athlete_id bigint, time int, distance string, heartrate string, velocity_smooth string")
    got = staging.unique_samples(raw.withColumn("altitude", F.lit("8"))).drop("athlete_id").collect()
    assert {tuple(row) for row in got} == {(1, 0, 5.0, 120.0, 8.0, 3.0), (1, None, 2.0, None, 8.0, 2.0), (None, 0, 7.0, None, 8.0, None)}
    assert len(got) == 3


def test_normalize_sheet_turns_typed_cells_into_text(spark):
    from pacekeep.sources.sheet import normalize_sheet

    rows = [
        (1, dt.datetime(2026, 5, 1, 0, 0), 1618.0, 2.5, " Rest ", None),
        (1, dt.datetime(2026, 5, 1, 7, 30), None, None, None, None),
        (1, None, None, None, "  ", None),
    ]
    df = spark.createDataFrame(
        rows, "athlete_id bigint, Date timestamp_ntz, Calories double, Ratio double, `Day Type` string, Empty string"
    )
    got = normalize_sheet(df).collect()
    assert [tuple(r) for r in got] == [
        (1, "2026-05-01", "1618", "2.5", " Rest ", ""),
        (1, "2026-05-01T07:30:00", "", "", "", ""),
    ]


def test_goal_history_unsuffixed_sheet_columns_are_current(spark):
    wide = spark.createDataFrame(
        [(7, "Rest", "1650", "1550", "2900")],
        "athlete_id bigint, `Day Type` string, `Calories (5/1/26 - 8/18/26)` string, Calories string, "
        "`Maintenance Calories` string",
    )
    got = sorted(staging.goal_history(wide, day_type_col="Day Type").collect(), key=lambda r: r["valid_from"])
    assert [(r["valid_from"], r["valid_to"], r["calories_goal"]) for r in got] == [
        (dt.date(2026, 5, 1), dt.date(2026, 8, 19), 1650.0),
        (dt.date(2026, 8, 19), None, 1550.0),
    ]

import datetime as dt

from pyspark.sql import types as T

from pacekeep.operators import calendar, nutrition

ACT = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("distance_m", T.DoubleType()),
        T.StructField("moving_time_s", T.DoubleType()),
        T.StructField("is_manual_entry", T.BooleanType()),
    ]
)

D0 = dt.date(2026, 1, 1)


def _acts(spark, rows):
    return spark.createDataFrame(rows, ACT)


def test_daily_volume_zero_fills_and_skips_invalid_runs(spark):
    acts = _acts(
        spark,
        [
            (1, 1, D0, 10005.0, 3000.0, False),
            (2, 1, D0 + dt.timedelta(days=3), 199.0, 60.0, False),
            (3, 1, D0 + dt.timedelta(days=3), 200.0, 60.0, False),
            (4, 2, D0, None, None, False),
        ],
    )
    got = {(r["athlete_id"], r["date_day"]): (r["runs"], r["run_km"]) for r in calendar.daily_volume(acts).collect()}
    assert got[(1, D0)] == (1, 10.01)
    assert got[(1, D0 + dt.timedelta(days=1))] == (0, 0.0)
    assert got[(1, D0 + dt.timedelta(days=3))] == (1, 0.2)
    assert got[(2, D0)] == (0, 0.0)
    assert len([k for k in got if k[0] == 1]) == 4


def test_ratio_needs_a_full_28_day_window(spark):
    acts = _acts(spark, [(i, 1, D0 + dt.timedelta(days=i), 5000.0, 1500.0, False) for i in range(0, 30, 2)])
    load = {r["date_day"]: r for r in calendar.training_load(calendar.daily_volume(acts)).collect()}
    day27 = load[D0 + dt.timedelta(days=26)]
    day28 = load[D0 + dt.timedelta(days=27)]
    assert day27["acute_chronic_ratio"] is None
    assert day28["chronic_28d_km"] == 70.0 and day28["acute_7d_km"] == 15.0
    assert abs(day28["acute_chronic_ratio"] - 15.0 / (70.0 / 4)) < 1e-12


def test_no_running_gives_null_ratio(spark):
    acts = _acts(spark, [(1, 1, D0, 100.0, 60.0, False), (2, 1, D0 + dt.timedelta(days=40), 100.0, 60.0, False)])
    load = calendar.training_load(calendar.daily_volume(acts)).collect()
    assert all(r["acute_chronic_ratio"] is None for r in load)


DAY = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("protein_g", T.DoubleType()),
        T.StructField("carbs_g", T.DoubleType()),
        T.StructField("fat_g", T.DoubleType()),
        T.StructField("calories", T.DoubleType()),
        T.StructField("maintenance_calories", T.DoubleType()),
    ]
)
GOAL = "goal_id string, athlete_id bigint, day_type string, valid_from date, valid_to date, calories_goal double, protein_g_goal double, carbs_g_goal double, fat_g_goal double"


def test_point_in_time_join_picks_the_window_in_force(spark):
    days = spark.createDataFrame(
        [(1, dt.date(2026, 4, 20), "Rest", None, None, None, 1600.0, None),
         (1, dt.date(2026, 8, 18), "Rest", None, None, None, 1600.0, None),
         (1, dt.date(2026, 8, 19), "Rest", None, None, None, 1600.0, None)],
        DAY,
    )
    goals = spark.createDataFrame(
        [("1|Rest|2026-05-01", 1, "Rest", dt.date(2026, 5, 1), dt.date(2026, 8, 19), 1650.0, None, None, None),
         ("1|Rest|2026-08-19", 1, "Rest", dt.date(2026, 8, 19), None, 1550.0, None, None, None)],
        GOAL,
    )
    got = sorted((r["log_date"], r["goal_id"], r["calories_goal"]) for r in nutrition.daily_with_goals(days, goals).collect())
    assert got == [
        (dt.date(2026, 4, 20), None, None),
        (dt.date(2026, 8, 18), "1|Rest|2026-05-01", 1650.0),
        (dt.date(2026, 8, 19), "1|Rest|2026-08-19", 1550.0),
    ]


def test_adherence_flags_are_null_without_a_goal(spark):
    days = spark.createDataFrame(
        [(1, dt.date(2026, 6, 1), "Rest", 190.0, 100.0, 50.0, 1800.0, None),
         (1, dt.date(2026, 6, 2), "Lift Only", 150.0, 100.0, 50.0, 1600.0, None)],
        DAY,
    )
    goals = spark.createDataFrame(
        [("1|Rest|2026-05-01", 1, "Rest", dt.date(2026, 5, 1), None, 1650.0, 200.0, None, None)], GOAL
    )
    got = {r["log_date"]: r for r in nutrition.goal_adherence(nutrition.daily_with_goals(days, goals)).collect()}
    first = got[dt.date(2026, 6, 1)]
    assert first["hit_protein_goal"] is True and first["hit_calorie_goal"] is True
    assert first["calories_from_macros"] == 4 * 190 + 4 * 100 + 9 * 50
    second = got[dt.date(2026, 6, 2)]
    assert second["hit_protein_goal"] is None and second["hit_calorie_goal"] is None


def test_rolling_average_ignores_unlogged_days(spark):
    days = spark.createDataFrame(
        [(1, dt.date(2026, 6, 1), "Rest", 100.0, None, None, 2000.0, None),
         (1, dt.date(2026, 6, 3), "Rest", 200.0, None, None, 1000.0, None),
         (1, dt.date(2026, 6, 3), "Rest", None, None, None, 3000.0, None),
         (1, dt.date(2026, 6, 5), "Rest", 50.0, None, None, None, None)],
        DAY,
    )
    got = {r["log_date"]: (r["calories_3d_avg"], r["protein_g_3d_avg"]) for r in nutrition.intake_rolling_3d(days).collect()}
    assert got[dt.date(2026, 6, 1)] == (2000.0, 100.0)
    assert got[dt.date(2026, 6, 3)] == (2000.0, 150.0)
    assert got[dt.date(2026, 6, 5)] == (2000.0, 125.0)


def test_point_in_time_join_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    types = ["Rest", "Run Only", "Rest ", None]
    goals = []
    for athlete in (1, 2):
        for day_type in types[:3]:
            start = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 20))
            for _ in range(rnd.randint(1, 3)):
                end = start + dt.timedelta(days=rnd.randint(1, 40)) if rnd.random() < 0.8 else None
                gid = f"{athlete}|{day_type}|{start.isoformat()}"
                goals.append((gid, athlete, day_type, start, end, float(rnd.randint(1500, 2500)), None, None, None))
                if end is None:
                    break
                start = end - dt.timedelta(days=rnd.choice([0, 0, 2]))  # touching or overlapping windows
    days = [
        (rnd.choice([1, 2, 3]), dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(-5, 120)), rnd.choice(types),
         None, None, None, 1800.0, None)
        for _ in range(300)
    ]
    got = nutrition.daily_with_goals(spark.createDataFrame(days, DAY), spark.createDataFrame(goals, GOAL)).collect()
    want = []
    for d in days:
        matches = [
            g for g in goals
            if g[1] == d[0] and d[2] is not None and g[2] == d[2] and g[3] <= d[1] and (g[4] is None or d[1] < g[4])
        ]
        want += [(d[0], d[1], d[2], g[0]) for g in matches] or [(d[0], d[1], d[2], None)]
    key = lambda r: (r[0], r[1], str(r[2]), str(r[3]))
    assert sorted(((r["athlete_id"], r["log_date"], r["day_type"], r["goal_id"]) for r in got), key=key) == sorted(want, key=key)


def test_week_start_rules(spark):
    from pacekeep.functions.calendar import week_start

    days = spark.createDataFrame(
        [(dt.date(2026, 1, 3),), (dt.date(2026, 1, 4),), (dt.date(2026, 1, 5),), (dt.date(2026, 1, 10),)], "d date"
    )
    got = days.select("d", week_start("d", "mon").alias("mon"), week_start("d", "sun").alias("sun")).orderBy("d").collect()
    assert [(r["mon"], r["sun"]) for r in got] == [
        (dt.date(2025, 12, 29), dt.date(2025, 12, 28)),  # Saturday
        (dt.date(2025, 12, 29), dt.date(2026, 1, 4)),  # Sunday
        (dt.date(2026, 1, 5), dt.date(2026, 1, 4)),  # Monday
        (dt.date(2026, 1, 5), dt.date(2026, 1, 4)),  # Saturday
    ]


def test_weekly_volume_in_miles(spark):
    acts = _acts(spark, [(1, 1, dt.date(2026, 1, 4), 1609.344, 600.0, False), (2, 1, dt.date(2026, 1, 5), 150.0, 60.0, False)])
    got = calendar.weekly_volume(acts, "sun", "mi").collect()
    assert [(r["week_start"], r["runs"], r["distance"]) for r in got] == [(dt.date(2026, 1, 4), 1, 1.0)]

"""Reference SQL (DuckDB dialect) stating what the jobs return, for tests.

Each ``*_SQL`` constant is a complete query over the raw tables registered as
views under their own names (``lap_rows``, ``km_split_rows``, ...).  The text
is written independently of the Spark operators, so agreement between the
two is evidence that both read the rules the same way.
"""

from __future__ import annotations

_WS = "' ' || chr(9)"
_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return f"(CASE WHEN regexp_full_match({t}, {_NUMBER}) THEN TRY_CAST({t} AS DOUBLE) END)"


def _int_text(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _sheet_date(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"OR regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN TRY_CAST(replace({t}, '/', '-') AS DATE) END)"
    )


def _pace(col: str) -> str:
    t = f"trim({col}, {_WS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]+(\\.[0-9]{{1,2}})?') THEN "
        f"TRY_CAST(TRY_CAST(split_part({t}, '.', 1) AS BIGINT) * 60 "
        f"+ TRY_CAST(rpad(split_part({t}, '.', 2), 2, '0') AS BIGINT) AS INTEGER) END)"
    )


def _round2(x: str) -> str:
    return f"round({x}, 2)"


ACTIVITIES_CTE = f"""
laps_ranked AS (
    SELECT *, {_int_text('lap')} AS lap_no FROM lap_rows
),
activity_rows AS (
    SELECT * FROM laps_ranked
    QUALIFY row_number() OVER (
        PARTITION BY activity_id
        ORDER BY synced_at DESC, (lap_no IS NOT NULL) DESC, lap_no ASC,
                 (name IS NOT NULL) DESC, name DESC, activity_name DESC
    ) = 1
),
activities AS (
    SELECT
        activity_id, athlete_id, activity_name,
        CASE WHEN regexp_full_match(trim(run_date, {_WS}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN TRY_CAST(trim(run_date, {_WS}) AS DATE) END AS run_date,
        {_num('session_distance_m')} AS distance_m,
        {_num('session_moving_time_s')} AS moving_time_s,
        {_num('session_elapsed_time_s')} AS elapsed_time_s,
        {_num('session_elev_gain_m')} AS elev_gain_m,
        {_num('session_avg_hr')} AS avg_hr,
        {_num('session_max_hr')} AS max_hr,
        coalesce(name = 'Manual entry', false) AS is_manual_entry,
        synced_at
    FROM activity_rows
)"""

DAYS_CTE = f"""
days AS (
    SELECT
        athlete_id,
        {_sheet_date('entry_date')} AS log_date,
        day_type,
        {_num('protein')} AS protein_g,
        {_num('carbs')} AS carbs_g,
        {_num('fat')} AS fat_g,
        {_num('calories')} AS calories,
        {_num('maintenance_calories')} AS maintenance_calories
    FROM intake_log
    WHERE {_sheet_date('entry_date')} IS NOT NULL
)"""

# The targets sheet's validity windows, written out as the headers state them.
_GOAL_WINDOWS = (
    ("20250301_20250914", "DATE '2025-03-01'", "DATE '2025-09-15'"),
    ("20250915_20260331", "DATE '2025-09-15'", "DATE '2026-04-01'"),
    ("20260401_present", "DATE '2026-04-01'", "CAST(NULL AS DATE)"),
)

GOALS_CTE = "\ngoals AS (\n" + "\n    UNION ALL\n".join(
    f"""    SELECT
        CAST(athlete_id AS VARCHAR) || '|' || day_type || '|' || strftime({start}, '%Y-%m-%d') AS goal_id,
        athlete_id, day_type, {start} AS valid_from, {end} AS valid_to,
        {_num(f'calories_{w}')} AS calories_goal,
        {_num(f'protein_g_{w}')} AS protein_g_goal,
        {_num(f'carbs_g_{w}')} AS carbs_g_goal,
        {_num(f'fat_g_{w}')} AS fat_g_goal
    FROM intake_targets"""
    for w, start, end in _GOAL_WINDOWS
) + "\n)"

SAMPLES_CTE = f"""
samples AS (
    SELECT activity_id, athlete_id, time AS elapsed_s,
           {_num('distance')} AS distance_m,
           {_num('heartrate')} AS heart_rate_bpm,
           {_num('altitude')} AS altitude_m,
           {_num('velocity_smooth')} AS speed_m_s
    FROM (SELECT DISTINCT ON (activity_id, time) * FROM sensor_samples)
)"""


def _splits_select(unit_col: str, unit_m: str, suffix: str, table: str) -> str:
    return f"""
    SELECT
        activity_id, athlete_id,
        CAST({_int_text(unit_col)} AS INTEGER) AS split_number,
        {_num('distance_m')} AS distance_m,
        {_num('elapsed_time_s')} AS elapsed_time_s,
        CASE WHEN {_num('distance_m')} <> 0 THEN {_num('elapsed_time_s')} / {_num('distance_m')} * {unit_m} END
            AS pace_s_per_{suffix},
        {_pace('grade_adj_pace')} AS grade_adj_pace_s_per_{suffix},
        {_num('avg_hr')} AS avg_hr,
        {_num('avg_grade_pct')} AS avg_grade_pct,
        {_num('elev_gain_m')} AS elev_gain_m,
        {_num('elev_loss_m')} AS elev_loss_m
    FROM {table}"""


STAGE_ACTIVITIES_SQL = f"WITH {ACTIVITIES_CTE}\nSELECT * EXCLUDE (synced_at) FROM activities"

ACTIVITY_UPSERT_MERGE_SQL = f"WITH {ACTIVITIES_CTE}\nSELECT * FROM activities"

ACTIVITY_STREAM_INGEST_SQL = STAGE_ACTIVITIES_SQL

STAGE_KM_SPLITS_SQL = _splits_select("km", "1000.0", "km", "km_split_rows")

STAGE_MILE_SPLITS_SQL = _splits_select("mile", "1609.344", "mile", "mile_split_rows")

STAGE_SENSOR_SAMPLES_SQL = f"""
SELECT activity_id, athlete_id, time AS elapsed_s,
       {_num('distance')} AS distance_m,
       {_num('heartrate')} AS heart_rate_bpm,
       {_num('altitude')} AS altitude_m,
       {_num('velocity_smooth')} AS speed_m_s
FROM sensor_samples"""

STAGE_INTAKE_DAYS_SQL = f"WITH {DAYS_CTE}\nSELECT * FROM days"

GOAL_HISTORY_SQL = f"WITH {GOALS_CTE}\nSELECT * FROM goals"

CLEAN_NUMERIC_CELLS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {_num(c)} IS NOT NULL) AS numeric_cells,
       count(*) FILTER (WHERE {c} IS NULL OR trim({c}, {_WS}) = '') AS blank_cells,
       count(*) FILTER (WHERE {_num(c)} IS NULL AND NOT ({c} IS NULL OR trim({c}, {_WS}) = '')) AS junk_cells
FROM intake_log"""
    for c in ("protein", "carbs", "fat", "calories", "maintenance_calories")
)

PARSE_PACE_TEXT_SQL = f"""
SELECT grade_adj_pace AS pace_text, {_pace('grade_adj_pace')} AS seconds, count(*) AS rows
FROM km_split_rows GROUP BY grade_adj_pace"""

_DAILY_VOLUME = f"""
bounds AS (
    SELECT athlete_id, min(run_date) AS first_run, max(run_date) AS last_run
    FROM activities WHERE run_date IS NOT NULL GROUP BY athlete_id
),
covered AS (
    SELECT athlete_id, CAST(unnest(generate_series(first_run, last_run, INTERVAL 1 DAY)) AS DATE) AS date_day
    FROM bounds
),
per_day AS (
    SELECT athlete_id, run_date AS date_day, count(*) AS runs, sum({_round2('distance_m / 1000.0')}) AS run_km
    FROM activities WHERE distance_m >= 200 GROUP BY athlete_id, run_date
),
daily AS (
    SELECT c.athlete_id, c.date_day, coalesce(p.runs, 0) AS runs, coalesce(p.run_km, 0.0) AS run_km
    FROM covered c LEFT JOIN per_day p USING (athlete_id, date_day)
),
load AS (
    SELECT *,
        sum(run_km) OVER (PARTITION BY athlete_id ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS acute_7d_km,
        sum(run_km) OVER (PARTITION BY athlete_id ORDER BY date_day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS chronic_28d_km,
        count(*) OVER (PARTITION BY athlete_id ORDER BY date_day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS n28
    FROM daily
),
training_load AS (
    SELECT athlete_id, date_day, runs, run_km, acute_7d_km, chronic_28d_km,
        CASE WHEN n28 = 28 AND chronic_28d_km <> 0 THEN acute_7d_km / (chronic_28d_km / 4) END AS acute_chronic_ratio
    FROM load
)"""

DAILY_RUN_VOLUME_SQL = f"WITH {ACTIVITIES_CTE},{_DAILY_VOLUME}\nSELECT athlete_id, date_day, runs, run_km FROM daily"

TRAINING_LOAD_DAILY_SQL = f"WITH {ACTIVITIES_CTE},{_DAILY_VOLUME}\nSELECT * FROM training_load"

VOLUME_RAMP_ENTRY_SQL = TRAINING_LOAD_DAILY_SQL

LOAD_FEED_SQL = f"""WITH {ACTIVITIES_CTE},{_DAILY_VOLUME}
SELECT athlete_id, date_day, run_km, acute_7d_km,
       CASE WHEN acute_chronic_ratio IS NOT NULL THEN chronic_28d_km / 4 END AS chronic_weekly_km,
       acute_chronic_ratio
FROM training_load"""

RECENT_WINDOW_FILTER_SQL = f"""WITH {ACTIVITIES_CTE},{_DAILY_VOLUME}
SELECT athlete_id, date_day, runs, run_km, acute_7d_km, chronic_28d_km, acute_chronic_ratio
FROM (SELECT *, max(date_day) OVER (PARTITION BY athlete_id) AS anchor FROM training_load)
WHERE date_day BETWEEN anchor - INTERVAL 29 DAY AND anchor"""

DATE_SPINE_SQL = f"""WITH {ACTIVITIES_CTE},{DAYS_CTE},
all_dates AS (
    SELECT athlete_id, run_date AS d FROM activities WHERE run_date IS NOT NULL
    UNION ALL SELECT athlete_id, log_date FROM days
),
bounds AS (SELECT athlete_id, min(d) AS lo, max(d) AS hi FROM all_dates GROUP BY athlete_id),
runs AS (SELECT athlete_id, min(run_date) AS first_run, max(run_date) AS last_run FROM activities GROUP BY athlete_id),
spine AS (
    SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM bounds
)
SELECT s.athlete_id, s.date_day,
       CAST(date_trunc('week', s.date_day) AS DATE) AS week_start,
       CAST(date_trunc('month', s.date_day) AS DATE) AS month_start,
       dayname(s.date_day) AS day_name,
       isodow(s.date_day) IN (6, 7) AS is_weekend,
       coalesce(s.date_day BETWEEN r.first_run AND r.last_run, false) AS has_strava_coverage
FROM spine s LEFT JOIN runs r USING (athlete_id)"""

_DAILY_WITH_GOALS = """
daily_with_goals AS (
    SELECT d.*, g.goal_id, g.calories_goal, g.protein_g_goal, g.carbs_g_goal, g.fat_g_goal
    FROM days d LEFT JOIN goals g
      ON g.athlete_id = d.athlete_id AND g.day_type = d.day_type
     AND g.valid_from <= d.log_date AND (g.valid_to IS NULL OR d.log_date < g.valid_to)
),
adherence AS (
    SELECT *,
        calories - calories_goal AS calories_vs_goal,
        protein_g - protein_g_goal AS protein_g_vs_goal,
        protein_g >= 0.95 * protein_g_goal AS hit_protein_goal,
        abs(calories - calories_goal) <= 0.10 * calories_goal AS hit_calorie_goal,
        4 * protein_g + 4 * carbs_g + 9 * fat_g AS calories_from_macros
    FROM daily_with_goals
),
rolling AS (
    SELECT DISTINCT athlete_id, log_date,
        avg(calories) OVER w AS calories_3d_avg,
        avg(protein_g) OVER w AS protein_g_3d_avg
    FROM days
    WINDOW w AS (PARTITION BY athlete_id ORDER BY log_date RANGE BETWEEN INTERVAL 2 DAY PRECEDING AND CURRENT ROW)
)"""

DAILY_WITH_GOALS_SQL = f"""WITH {DAYS_CTE},{GOALS_CTE},{_DAILY_WITH_GOALS}
SELECT athlete_id, log_date, day_type, protein_g, carbs_g, fat_g, calories, maintenance_calories,
       goal_id, calories_goal, protein_g_goal, carbs_g_goal, fat_g_goal
FROM daily_with_goals"""

GOAL_ADHERENCE_SQL = f"""WITH {DAYS_CTE},{GOALS_CTE},{_DAILY_WITH_GOALS}
SELECT athlete_id, log_date, goal_id, calories_vs_goal, protein_g_vs_goal, hit_protein_goal, hit_calorie_goal,
       calories_from_macros
FROM adherence"""

INTAKE_ROLLING_3D_SQL = f"WITH {DAYS_CTE},{GOALS_CTE},{_DAILY_WITH_GOALS}\nSELECT * FROM rolling"

_NUTRITION = f"""{_DAILY_WITH_GOALS},
run_days AS (
    SELECT athlete_id, run_date AS log_date, count(*) AS strava_runs,
           sum({_round2('distance_m / 1000.0')}) AS strava_run_km
    FROM activities WHERE distance_m >= 200 GROUP BY athlete_id, run_date
),
nutrition AS (
    SELECT a.athlete_id, a.log_date, a.day_type, a.calories, a.protein_g, a.carbs_g, a.fat_g,
           a.maintenance_calories, a.goal_id, a.calories_goal, a.protein_g_goal, a.carbs_g_goal, a.fat_g_goal,
           a.calories_vs_goal, a.protein_g_vs_goal, a.hit_protein_goal, a.hit_calorie_goal, a.calories_from_macros,
           r.calories_3d_avg, r.protein_g_3d_avg,
           coalesce(d.strava_runs, 0) AS strava_runs, coalesce(d.strava_run_km, 0.0) AS strava_run_km
    FROM adherence a
    LEFT JOIN rolling r USING (athlete_id, log_date)
    LEFT JOIN run_days d USING (athlete_id, log_date)
)"""

DAILY_NUTRITION_SQL = f"""WITH {ACTIVITIES_CTE},{DAYS_CTE},{GOALS_CTE},{_NUTRITION}
SELECT athlete_id, log_date, day_type, calories, protein_g, goal_id, calories_goal, protein_g_goal,
       hit_protein_goal, hit_calorie_goal, calories_from_macros, calories_3d_avg, protein_g_3d_avg,
       strava_runs, strava_run_km
FROM nutrition"""

WEEKLY_SUMMARY_SQL = f"""WITH {ACTIVITIES_CTE},{DAYS_CTE},{GOALS_CTE},{_NUTRITION},
all_dates AS (
    SELECT athlete_id, run_date AS d FROM activities WHERE run_date IS NOT NULL
    UNION ALL SELECT athlete_id, log_date FROM days
),
bounds AS (SELECT athlete_id, min(d) AS lo, max(d) AS hi FROM all_dates GROUP BY athlete_id),
weeks AS (
    SELECT DISTINCT athlete_id, CAST(date_trunc('week', d) AS DATE) AS week_start
    FROM (SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds)
),
running AS (
    SELECT athlete_id, CAST(date_trunc('week', run_date) AS DATE) AS week_start, count(*) AS runs,
           sum({_round2('distance_m / 1000.0')}) AS run_km, max({_round2('distance_m / 1000.0')}) AS long_run_km,
           sum(moving_time_s) / nullif(sum({_round2('distance_m / 1000.0')}), 0) AS avg_pace_s_per_km
    FROM activities WHERE distance_m >= 200 GROUP BY ALL
),
food AS (
    SELECT athlete_id, CAST(date_trunc('week', log_date) AS DATE) AS week_start, count(*) AS days_logged,
           avg(calories) AS avg_calories, avg(protein_g) AS avg_protein_g,
           avg(CASE WHEN hit_protein_goal THEN 1.0 ELSE 0.0 END) AS protein_goal_hit_rate,
           avg(CASE WHEN hit_calorie_goal THEN 1.0 ELSE 0.0 END) AS calorie_goal_hit_rate
    FROM nutrition WHERE goal_id IS NOT NULL GROUP BY ALL
)
SELECT w.athlete_id, w.week_start, coalesce(r.runs, 0) AS runs, coalesce(r.run_km, 0.0) AS run_km,
       r.long_run_km, r.avg_pace_s_per_km, f.days_logged, f.avg_calories, f.avg_protein_g,
       f.protein_goal_hit_rate, f.calorie_goal_hit_rate
FROM weeks w LEFT JOIN running r USING (athlete_id, week_start) LEFT JOIN food f USING (athlete_id, week_start)"""

REPORT_BOUNDS_SQL = f"""WITH {ACTIVITIES_CTE},{DAYS_CTE},
r AS (SELECT athlete_id, min(run_date) AS lo, max(run_date) AS hi FROM activities GROUP BY athlete_id),
l AS (SELECT athlete_id, min(log_date) AS lo, max(log_date) AS hi FROM days GROUP BY athlete_id)
SELECT athlete_id, least(r.lo, l.lo) AS first_date, greatest(r.hi, l.hi) AS last_date,
       r.hi AS last_run_date, l.hi AS last_log_date
FROM r FULL OUTER JOIN l USING (athlete_id)"""

WEEKLY_VOLUME_BY_UNIT_SQL = f"""WITH {ACTIVITIES_CTE},
v AS (SELECT * FROM activities WHERE distance_m >= 200),
rules AS (SELECT * FROM (VALUES ('sun'), ('mon')) t(week_rule)),
units AS (SELECT * FROM (VALUES ('km', 1000.0), ('mi', 1609.344)) t(unit, metres))
SELECT week_rule, unit, athlete_id,
       CASE WHEN week_rule = 'mon' THEN CAST(date_trunc('week', run_date) AS DATE)
            ELSE CAST(run_date - CAST(dayofweek(run_date) AS INTEGER) AS DATE) END AS week_start,
       count(*) AS runs, sum(distance_m / metres) AS distance
FROM v, rules, units GROUP BY ALL"""

SYNC_LAG_BY_ATHLETE_SQL = f"""WITH {ACTIVITIES_CTE},
syncs AS (
    SELECT activity_id, min(synced_at) AS first_sync, count(DISTINCT synced_at) AS syncs FROM lap_rows GROUP BY activity_id
),
per_activity AS (SELECT * FROM activities JOIN syncs USING (activity_id))
SELECT athlete_id, count(*) AS activities,
       count(*) FILTER (WHERE CAST(first_sync AS DATE) - run_date > 7) AS late_activities,
       count(*) FILTER (WHERE syncs > 1) AS resynced_activities,
       CAST(max(CAST(first_sync AS DATE) - run_date) AS INTEGER) AS max_lag_days
FROM per_activity GROUP BY athlete_id"""

SYNC_FRESHNESS_SQL = f"""WITH {ACTIVITIES_CTE},{DAYS_CTE},
r AS (SELECT athlete_id, max(run_date) AS last_run_date FROM activities GROUP BY athlete_id),
l AS (SELECT athlete_id, max(log_date) AS last_log_date FROM days GROUP BY athlete_id)
SELECT athlete_id, last_run_date, last_log_date, CAST(last_log_date - last_run_date AS INTEGER) AS lag_days
FROM r JOIN l USING (athlete_id)
WHERE last_run_date IS NOT NULL AND last_log_date - last_run_date > 7"""

MACRO_CALORIE_MISMATCH_SQL = f"""WITH {DAYS_CTE}
SELECT athlete_id, log_date, calories, 4 * protein_g + 4 * carbs_g + 9 * fat_g AS calories_from_macros
FROM days
WHERE calories IS NOT NULL AND protein_g IS NOT NULL AND carbs_g IS NOT NULL AND fat_g IS NOT NULL
  AND abs(calories - (4 * protein_g + 4 * carbs_g + 9 * fat_g)) > 0.15 * calories"""

HEART_RATE_OUT_OF_RANGE_SQL = f"""
SELECT activity_id, time AS elapsed_s, {_num('heartrate')} AS heart_rate_bpm
FROM sensor_samples WHERE {_num('heartrate')} < 40 OR {_num('heartrate')} > 220"""

SPLIT_PACE_OUT_OF_RANGE_SQL = f"""
SELECT activity_id, split_number, distance_m, pace_s_per_km
FROM ({_splits_select('km', '1000.0', 'km', 'km_split_rows')})
WHERE distance_m >= 500 AND (pace_s_per_km < 120 OR pace_s_per_km > 1200)"""

ORPHAN_SPLIT_ACTIVITIES_SQL = """
WITH parents AS (SELECT DISTINCT activity_id FROM lap_rows WHERE activity_id IS NOT NULL),
src AS (
    SELECT 'km_splits' AS source, activity_id FROM km_split_rows
    UNION ALL SELECT 'mile_splits', activity_id FROM mile_split_rows
    UNION ALL SELECT 'samples', activity_id FROM sensor_samples
)
SELECT source, activity_id, count(*) AS rows
FROM src WHERE activity_id IS NOT NULL AND activity_id NOT IN (SELECT activity_id FROM parents)
GROUP BY source, activity_id"""

UNACCEPTED_DAY_TYPES_SQL = f"""WITH {DAYS_CTE}
SELECT 'intake_days' AS source, day_type, count(*) AS n FROM days
WHERE day_type IS NOT NULL AND day_type NOT IN ('Rest', 'Run Only', 'Lift Only', 'Lift + Run') GROUP BY day_type
UNION ALL
SELECT 'goals', day_type, count(*) FROM intake_targets
WHERE day_type IS NOT NULL AND day_type NOT IN ('Rest', 'Run Only', 'Lift Only', 'Lift + Run') GROUP BY day_type"""

NULL_KEY_VIOLATIONS_SQL = f"""WITH {ACTIVITIES_CTE},{DAYS_CTE}
SELECT 'activities' AS table_name, 'run_date' AS column_name, count(*) FILTER (WHERE run_date IS NULL) AS null_rows FROM activities
UNION ALL SELECT 'activities', 'distance_m', count(*) FILTER (WHERE distance_m IS NULL) FROM activities
UNION ALL SELECT 'km_splits', 'activity_id', count(*) FILTER (WHERE activity_id IS NULL) FROM km_split_rows
UNION ALL SELECT 'samples', 'activity_id', count(*) FILTER (WHERE activity_id IS NULL) FROM sensor_samples
UNION ALL SELECT 'intake_days', 'day_type', count(*) FILTER (WHERE day_type IS NULL) FROM days
UNION ALL SELECT 'intake_days', 'calories', count(*) FILTER (WHERE calories IS NULL) FROM days"""

DUPLICATE_KEY_VIOLATIONS_SQL = f"""WITH {DAYS_CTE},{GOALS_CTE}
SELECT 'km_splits' AS check_name, concat_ws('|', CAST(activity_id AS VARCHAR), CAST(km AS VARCHAR)) AS key_text, count(*) AS n
FROM (SELECT activity_id, CAST({_int_text('km')} AS INTEGER) AS km FROM km_split_rows) GROUP BY activity_id, km HAVING count(*) > 1
UNION ALL
SELECT 'samples', concat_ws('|', CAST(activity_id AS VARCHAR), CAST(time AS VARCHAR)), count(*)
FROM sensor_samples GROUP BY activity_id, time HAVING count(*) > 1
UNION ALL
SELECT 'intake_days', concat_ws('|', CAST(athlete_id AS VARCHAR), strftime(log_date, '%Y-%m-%d')), count(*)
FROM days GROUP BY athlete_id, log_date HAVING count(*) > 1
UNION ALL
SELECT 'goals', concat_ws('|', athlete_id, day_type, valid_from), count(*) FROM goals
GROUP BY athlete_id, day_type, valid_from HAVING count(*) > 1"""

OVERLAPPING_GOAL_WINDOWS_SQL = f"""WITH {GOALS_CTE}
SELECT DISTINCT a.athlete_id, a.day_type, a.valid_from AS a_valid_from, b.valid_from AS b_valid_from
FROM goals a JOIN goals b
  ON a.athlete_id = b.athlete_id AND a.day_type IS NOT DISTINCT FROM b.day_type
 AND a.valid_from < b.valid_from AND (a.valid_to IS NULL OR a.valid_to > b.valid_from)"""

SPLIT_DISTANCE_MISMATCH_SQL = f"""WITH {ACTIVITIES_CTE},
sums AS (SELECT activity_id, sum({_num('distance_m')}) AS split_km_sum FROM km_split_rows GROUP BY activity_id)
SELECT s.activity_id, s.split_km_sum, a.distance_m AS activity_distance_m
FROM sums s JOIN activities a USING (activity_id)
WHERE a.distance_m IS NOT NULL AND abs(s.split_km_sum - a.distance_m) > 0.02 * a.distance_m"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT athlete_id, entry_date,
    CASE WHEN {_sheet_date('entry_date')} IS NULL THEN 'bad_date'
         WHEN day_type IS NULL OR day_type NOT IN ('Rest', 'Run Only', 'Lift Only', 'Lift + Run') THEN 'bad_day_type'
         WHEN {_num('calories')} IS NULL THEN 'bad_calories' END AS reason
FROM intake_log
WHERE {_sheet_date('entry_date')} IS NULL
   OR day_type IS NULL OR day_type NOT IN ('Rest', 'Run Only', 'Lift Only', 'Lift + Run')
   OR {_num('calories')} IS NULL"""

SAMPLE_WEIGHTS_SQL = f"""WITH {SAMPLES_CTE}
SELECT activity_id, elapsed_s,
       CAST(coalesce(lead(elapsed_s) OVER (PARTITION BY activity_id ORDER BY elapsed_s) - elapsed_s, 1) AS INTEGER) AS sample_s
FROM samples"""

_WEIGHTED = f"""{SAMPLES_CTE},
weighted AS (
    SELECT *,
        coalesce(lead(elapsed_s) OVER (PARTITION BY activity_id ORDER BY elapsed_s) - elapsed_s, 1) AS w,
        elapsed_s >= max(elapsed_s) OVER (PARTITION BY activity_id) / 2.0 AS second_half,
        CASE WHEN heart_rate_bpm IS NULL THEN NULL WHEN heart_rate_bpm < 114 THEN 1 WHEN heart_rate_bpm < 133 THEN 2
             WHEN heart_rate_bpm < 152 THEN 3 WHEN heart_rate_bpm < 171 THEN 4 ELSE 5 END AS zone,
        CASE WHEN speed_m_s > 0.5 AND heart_rate_bpm IS NOT NULL AND heart_rate_bpm <> 0
             THEN speed_m_s / heart_rate_bpm END AS eff
    FROM samples
)"""

STREAM_METRICS_SQL = f"""WITH {_WEIGHTED},
agg AS (
    SELECT activity_id, count(*) AS sample_count, CAST(sum(w) AS BIGINT) AS stream_duration_s,
        CAST(sum(CASE WHEN speed_m_s > 0.5 THEN w ELSE 0 END) AS BIGINT) AS stream_moving_s,
        sum(CASE WHEN heart_rate_bpm IS NOT NULL THEN w ELSE 0 END) / sum(w) AS hr_coverage_pct,
        sum(heart_rate_bpm * w) / nullif(sum(CASE WHEN heart_rate_bpm IS NOT NULL THEN w END), 0) AS avg_hr_time_weighted,
        CAST(sum(CASE WHEN zone = 1 THEN w ELSE 0 END) AS BIGINT) AS hr_zone_1_s,
        CAST(sum(CASE WHEN zone = 2 THEN w ELSE 0 END) AS BIGINT) AS hr_zone_2_s,
        CAST(sum(CASE WHEN zone = 3 THEN w ELSE 0 END) AS BIGINT) AS hr_zone_3_s,
        CAST(sum(CASE WHEN zone = 4 THEN w ELSE 0 END) AS BIGINT) AS hr_zone_4_s,
        CAST(sum(CASE WHEN zone = 5 THEN w ELSE 0 END) AS BIGINT) AS hr_zone_5_s,
        avg(CASE WHEN NOT second_half THEN eff END) AS e1,
        avg(CASE WHEN second_half THEN eff END) AS e2
    FROM weighted GROUP BY activity_id
)
SELECT * EXCLUDE (e1, e2),
    CASE WHEN hr_coverage_pct >= 0.8 AND e1 <> 0 THEN (e1 - e2) / e1 END AS aerobic_decoupling_pct
FROM agg"""

HR_ZONE_WEEKLY_SQL = f"""WITH {ACTIVITIES_CTE},{_WEIGHTED},
per_activity AS (
    SELECT activity_id,
        sum(CASE WHEN zone = 1 THEN w ELSE 0 END) AS z1, sum(CASE WHEN zone = 2 THEN w ELSE 0 END) AS z2,
        sum(CASE WHEN zone = 3 THEN w ELSE 0 END) AS z3, sum(CASE WHEN zone = 4 THEN w ELSE 0 END) AS z4,
        sum(CASE WHEN zone = 5 THEN w ELSE 0 END) AS z5
    FROM weighted GROUP BY activity_id
)
SELECT a.athlete_id, CAST(date_trunc('week', a.run_date) AS DATE) AS week_start, count(*) AS runs_with_samples,
    CAST(sum(z1) AS BIGINT) AS zone_1_s, CAST(sum(z2) AS BIGINT) AS zone_2_s, CAST(sum(z3) AS BIGINT) AS zone_3_s,
    CAST(sum(z4) AS BIGINT) AS zone_4_s, CAST(sum(z5) AS BIGINT) AS zone_5_s
FROM per_activity p JOIN activities a USING (activity_id)
WHERE a.distance_m >= 200 GROUP BY ALL"""

SPLIT_METRICS_SQL = f"""
WITH km AS ({_splits_select('km', '1000.0', 'km', '(SELECT DISTINCT * FROM km_split_rows)')}),
full_km AS (SELECT * FROM km WHERE distance_m >= 990),
halves AS (SELECT *, split_number <= count(*) OVER (PARTITION BY activity_id) / 2.0 AS first_half FROM full_km)
SELECT activity_id, count(*) AS full_km_splits, min(pace_s_per_km) AS fastest_km_pace_s,
    max(pace_s_per_km) AS slowest_km_pace_s, stddev_samp(pace_s_per_km) AS km_pace_stddev_s,
    avg(CASE WHEN first_half THEN pace_s_per_km END) AS first_half_pace_s_per_km,
    avg(CASE WHEN NOT first_half THEN pace_s_per_km END) AS second_half_pace_s_per_km,
    CASE WHEN count(*) >= 2 THEN avg(CASE WHEN NOT first_half THEN pace_s_per_km END)
                                < avg(CASE WHEN first_half THEN pace_s_per_km END) END AS is_negative_split
FROM halves GROUP BY activity_id"""

ROUTE_PROFILE_SQL = f"""WITH {ACTIVITIES_CTE},{SAMPLES_CTE},
seg AS (
    SELECT activity_id, CAST(floor(distance_m / 100) AS INTEGER) AS segment_index, max(distance_m) AS distance_m,
           max(elapsed_s) AS end_s, avg(altitude_m) AS altitude_m, avg(heart_rate_bpm) AS avg_hr
    FROM samples WHERE distance_m IS NOT NULL GROUP BY ALL
),
d AS (
    SELECT *, distance_m - coalesce(lag(distance_m) OVER w, 0) AS dd, end_s - coalesce(lag(end_s) OVER w, 0) AS dt
    FROM seg WINDOW w AS (PARTITION BY activity_id ORDER BY segment_index)
)
SELECT activity_id, segment_index, distance_m, dt / dd * 1000 AS pace_s_per_km, altitude_m, avg_hr
FROM d WHERE dd > 0 AND activity_id IN (SELECT activity_id FROM activities WHERE distance_m >= 200)"""

SMOOTHED_SPEED_SQL = f"""WITH {SAMPLES_CTE}
SELECT activity_id, elapsed_s,
       avg(speed_m_s) OVER (PARTITION BY activity_id ORDER BY elapsed_s RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING)
           AS smoothed_speed_m_s
FROM samples WHERE speed_m_s IS NOT NULL AND distance_m IS NOT NULL"""

USUAL_SPEED_60D_SQL = f"""WITH {ACTIVITIES_CTE}
SELECT a.activity_id, a.athlete_id, a.run_date,
    (SELECT median(b.distance_m / b.moving_time_s) FROM activities b
     WHERE b.athlete_id = a.athlete_id AND b.run_date BETWEEN a.run_date - INTERVAL 60 DAY AND a.run_date
       AND b.distance_m >= 1600 AND b.moving_time_s > 0 AND NOT b.is_manual_entry) AS usual_speed_m_s
FROM activities a WHERE a.run_date IS NOT NULL"""

SNAP_STANDARD_DISTANCE_SQL = f"""
WITH cur AS (
    SELECT *, {_num('distance_m')} AS d FROM lap_rows
    QUALIFY synced_at = max(synced_at) OVER (PARTITION BY activity_id)
),
standards AS (SELECT unnest([200, 300, 400, 500, 600, 800, 1000, 1200, 1500, 1609, 2000, 3000, 5000]) AS s),
scored AS (
    SELECT row_number() OVER () AS rid, activity_id, lap, d FROM cur WHERE d > 0
)
SELECT activity_id, lap, d AS distance_m,
    (SELECT s FROM standards WHERE abs(ln(d / s)) < ln(1.1) ORDER BY abs(ln(d / s)), s LIMIT 1) AS nominal_distance_m
FROM scored"""

RUN_SPLITS_SQL = f"""WITH {ACTIVITIES_CTE},
km AS ({_splits_select('km', '1000.0', 'km', 'km_split_rows')}),
mi AS ({_splits_select('mile', '1609.344', 'mile', 'mile_split_rows')}),
s AS (
    SELECT activity_id, 'mi' AS split_unit, split_number, distance_m, elapsed_time_s, pace_s_per_mile AS pace_s_per_unit,
           grade_adj_pace_s_per_mile AS grade_adj_pace_s_per_unit, avg_hr, avg_grade_pct, elev_gain_m, elev_loss_m FROM mi
    UNION ALL
    SELECT activity_id, 'km', split_number, distance_m, elapsed_time_s, pace_s_per_km, grade_adj_pace_s_per_km,
           avg_hr, avg_grade_pct, elev_gain_m, elev_loss_m FROM km
),
v AS (SELECT * FROM s WHERE activity_id IN (SELECT activity_id FROM activities WHERE distance_m >= 200))
SELECT *, split_number = max(split_number) OVER (PARTITION BY activity_id, split_unit)
          AND distance_m < 0.95 * CASE split_unit WHEN 'mi' THEN 1609.344 ELSE 1000 END AS is_partial_split
FROM v"""

DELTA_ENCODED_STREAMS_SQL = f"""WITH {ACTIVITIES_CTE},{SAMPLES_CTE},
recent AS (
    SELECT activity_id FROM (SELECT *, max(run_date) OVER (PARTITION BY athlete_id) AS latest FROM activities)
    WHERE distance_m >= 200 AND NOT is_manual_entry AND run_date >= latest - INTERVAL 45 DAY
),
s AS (
    SELECT activity_id, elapsed_s, CAST(round(distance_m * 10) AS INTEGER) AS dm, CAST(round(speed_m_s * 100) AS INTEGER) AS cms
    FROM samples WHERE distance_m IS NOT NULL AND speed_m_s IS NOT NULL AND activity_id IN (SELECT activity_id FROM recent)
),
d AS (
    SELECT activity_id, elapsed_s,
        CAST(elapsed_s - coalesce(lag(elapsed_s) OVER w, 0) AS INTEGER) AS dt,
        CAST(dm - coalesce(lag(dm) OVER w, 0) AS INTEGER) AS dd, cms
    FROM s WINDOW w AS (PARTITION BY activity_id ORDER BY elapsed_s)
)
SELECT activity_id, list(dt ORDER BY elapsed_s) AS dt_s, list(dd ORDER BY elapsed_s) AS d_dm,
       list(cms ORDER BY elapsed_s) AS v_cms
FROM d GROUP BY activity_id"""


_SMOOTHED = f"""{SAMPLES_CTE},
smoothed AS (
    SELECT *, avg(speed_m_s) OVER (PARTITION BY activity_id ORDER BY elapsed_s
                                   RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS smooth
    FROM samples WHERE speed_m_s IS NOT NULL AND distance_m IS NOT NULL
),
thresholds AS (
    SELECT activity_id,
           quantile_cont(smooth, 0.25) FILTER (WHERE smooth > 1.0) AS easy_speed,
           quantile_cont(smooth, 0.90) FILTER (WHERE smooth > 1.0) AS fast_speed
    FROM smoothed GROUP BY activity_id
)"""

SPEED_THRESHOLDS_SQL = f"""WITH {_SMOOTHED}
SELECT activity_id, easy_speed, fast_speed, (easy_speed + fast_speed) / 2 AS threshold_speed,
       fast_speed >= 1.25 * easy_speed AS is_candidate
FROM thresholds WHERE easy_speed IS NOT NULL"""

FAST_EFFORTS_SQL = f"""WITH {_SMOOTHED},
fast AS (
    SELECT s.activity_id, s.elapsed_s, s.heart_rate_bpm
    FROM smoothed s JOIN thresholds t USING (activity_id)
    WHERE t.fast_speed >= 1.25 * t.easy_speed AND s.smooth >= (t.easy_speed + t.fast_speed) / 2
),
marked AS (
    SELECT *, coalesce(elapsed_s - lag(elapsed_s) OVER (PARTITION BY activity_id ORDER BY elapsed_s) > 8, true) AS is_start
    FROM fast
),
numbered AS (
    SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY activity_id ORDER BY elapsed_s
                                                  ROWS UNBOUNDED PRECEDING) AS effort_number
    FROM marked
)
SELECT activity_id, CAST(effort_number AS INTEGER) AS effort_number, min(elapsed_s) AS first_s, max(elapsed_s) AS last_s,
       avg(heart_rate_bpm) AS avg_hr, max(heart_rate_bpm) AS max_hr
FROM numbered GROUP BY activity_id, effort_number"""

DISTANCE_AT_TIME_SQL = f"""WITH {SAMPLES_CTE},
s AS (
    SELECT activity_id, elapsed_s, distance_m,
           lead(elapsed_s) OVER (PARTITION BY activity_id ORDER BY elapsed_s) AS next_s,
           lead(distance_m) OVER (PARTITION BY activity_id ORDER BY elapsed_s) AS next_d
    FROM samples WHERE distance_m IS NOT NULL
),
points AS (SELECT activity_id, (min(elapsed_s) + max(elapsed_s)) / 2.0 + 0.25 AS at_s FROM s GROUP BY activity_id)
SELECT p.activity_id, p.at_s,
    (SELECT coalesce(s.distance_m + (p.at_s - s.elapsed_s) / nullif(s.next_s - s.elapsed_s, 0) * (s.next_d - s.distance_m),
                     s.distance_m)
     FROM s WHERE s.activity_id = p.activity_id AND s.elapsed_s <= p.at_s ORDER BY s.elapsed_s DESC LIMIT 1) AS distance_m
FROM points p"""


DECOUPLING_TREND_WEEKLY_SQL = f"""WITH {ACTIVITIES_CTE},
metrics AS ({STREAM_METRICS_SQL})
SELECT a.athlete_id, CAST(date_trunc('week', a.run_date) AS DATE) AS week_start, count(*) AS runs,
       avg(m.aerobic_decoupling_pct) AS avg_decoupling_pct, min(m.aerobic_decoupling_pct) AS min_decoupling_pct,
       max(m.aerobic_decoupling_pct) AS max_decoupling_pct, avg(m.avg_hr_time_weighted) AS avg_hr
FROM metrics m JOIN activities a USING (activity_id)
WHERE a.distance_m >= 200 AND m.hr_coverage_pct >= 0.8 AND m.aerobic_decoupling_pct IS NOT NULL
GROUP BY ALL"""

SPLIT_PACE_BY_MONTH_SQL = f"""WITH {ACTIVITIES_CTE},
km AS ({_splits_select('km', '1000.0', 'km', 'km_split_rows')})
SELECT a.athlete_id, CAST(date_trunc('month', a.run_date) AS DATE) AS month_start,
       count(DISTINCT k.activity_id) AS runs, count(*) AS full_splits,
       quantile_cont(k.pace_s_per_km, 0.5) AS median_km_pace_s, min(k.pace_s_per_km) AS fastest_km_pace_s
FROM km k JOIN activities a USING (activity_id)
WHERE a.distance_m >= 200 AND k.distance_m >= 990 AND k.pace_s_per_km IS NOT NULL
GROUP BY ALL"""


SAMPLE_STREAM_METRICS_SQL = f"""
SELECT activity_id, sample_count, stream_duration_s, hr_coverage_pct, hr_zone_5_s, aerobic_decoupling_pct
FROM ({STREAM_METRICS_SQL})"""

_SHEET_CELLS = (
    "entry_date", "entry_month", "lookback", "day_type", "protein_goal", "carbs_goal", "fat_goal", "calories_goal",
    "protein_3da_goal", "carbs_3da_goal", "fat_3da_goal", "calories_3da_goal", "protein", "carbs", "fat", "calories",
    "protein_3da", "carbs_3da", "fat_3da", "calories_3da", "maintenance_calories", "maintenance_calories_3da",
    "today_calories", "today_protein", "today_carbs", "today_fat",
)

SHEET_EXPORT_NORMALIZE_SQL = (
    "SELECT athlete_id, "
    + ", ".join(f"coalesce({c}, '') AS {c}" for c in _SHEET_CELLS)
    + " FROM intake_log WHERE "
    + " OR ".join(f"coalesce(trim({c}, {_WS}), '') <> ''" for c in _SHEET_CELLS)
)


_STATE_FIELDS = (
    "athlete_id", "activity_name", "run_date", "distance_m", "moving_time_s", "elapsed_time_s",
    "elev_gain_m", "avg_hr", "max_hr", "is_manual_entry",
)

ACTIVITY_HISTORY_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY activity_id, synced_at ORDER BY {_int_text('lap')} NULLS LAST, name DESC NULLS LAST, activity_name DESC NULLS LAST
    ) AS place FROM lap_rows
), versions AS (
    SELECT activity_id, synced_at, athlete_id, activity_name, CAST(run_date AS DATE) AS run_date,
           {", ".join(f"{_num(f'session_{c}')} AS {c}" for c in _STATE_FIELDS[3:9])},
           coalesce(name = 'Manual entry', false) AS is_manual_entry
    FROM ranked WHERE place = 1
), compared AS (
    SELECT *, row_number() OVER w AS n,
           list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _STATE_FIELDS)}],
                       lambda c: c IS NOT NULL) AS changed
    FROM versions WINDOW w AS (PARTITION BY activity_id ORDER BY synced_at)
)
SELECT activity_id, synced_at AS valid_from, lead(synced_at) OVER (PARTITION BY activity_id ORDER BY synced_at) AS valid_to,
       {", ".join(_STATE_FIELDS)}, CASE WHEN n = 1 THEN [] ELSE changed END AS changed_columns
FROM compared WHERE n = 1 OR len(changed) > 0"""

_ALL_DAYS_CTE = DAYS_CTE.replace(
    "FROM intake_log", "FROM (SELECT * FROM intake_log UNION ALL BY NAME SELECT * FROM intake_log_archive)"
)

FUELLING_EFFECT_SQL = f"""WITH {ACTIVITIES_CTE},{_ALL_DAYS_CTE},{GOALS_CTE},{_DAILY_WITH_GOALS},
hits AS (
    SELECT athlete_id, log_date, bool_or(hit_calorie_goal) AS hit FROM adherence GROUP BY athlete_id, log_date
), runs AS (
    SELECT a.*, coalesce(a.avg_hr, s.avg_hr_time_weighted) AS any_hr, s.aerobic_decoupling_pct,
           CASE WHEN h.hit THEN 'hit' WHEN NOT h.hit THEN 'missed' ELSE 'unknown' END AS day_before
    FROM activities a
    LEFT JOIN ({STREAM_METRICS_SQL}) s USING (activity_id)
    LEFT JOIN hits h ON h.athlete_id = a.athlete_id AND h.log_date = a.run_date - 1
    WHERE a.distance_m >= 200
)
SELECT athlete_id, day_before, count(*) AS runs,
       sum(moving_time_s) / sum(distance_m) FILTER (WHERE moving_time_s IS NOT NULL) * 1000 AS avg_pace_s_per_km,
       avg(any_hr) AS avg_hr, avg(aerobic_decoupling_pct) AS avg_decoupling_pct
FROM runs GROUP BY athlete_id, day_before"""


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return globals()[f"{name.upper()}_SQL"]

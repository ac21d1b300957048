"""DataFrame operators, grouped by domain.

- ``staging``: typed tables from the raw exports.
- ``series``: per-activity sensor-series and pacing metrics.
- ``intervals``: interval (rep) detection from speed alone.
- ``nutrition``: point-in-time goals, adherence, rolling intake.
- ``calendar``: date spine, daily volume, training load, weekly summaries.
- ``bests``: fastest stretches within runs and personal records.
- ``laps``: efforts marked with the lap button, compared with detected reps.
- ``runs``: the per-run and per-rep marts.
- ``quality``: data-quality checks and their summary.
- ``reports``: report feeds, nested run details, stream encoding, JSON export.
- ``history``: merging re-synced exports into a current table.
- ``classifier``: learning the workout switch from athletes' labels.
"""

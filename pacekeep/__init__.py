"""pacekeep: training and nutrition analytics as Spark DataFrame jobs.

Raw watch and spreadsheet exports are cleaned into typed tables, turned into
per-activity sensor metrics, interval (rep) detections, calendar and
training-load tables, nutrition adherence marts, data-quality checks and
report feeds.  Every operator is a function from DataFrames to a DataFrame,
keyed by ``athlete_id`` / ``activity_id`` so that work spreads over a cluster.
"""

__version__ = "0.1.0"

"""Builds that start from CSV exports."""

import os

from pyspark.sql import functions as F
from pacekeep.sources.csv_exports import import_csv_exports
from pacekeep.sources.io import read_table

#: Names made up for the test, as they stand in a CSV cell, and what they mean.
NAMES = {
    "Easy run": "Easy run",
    "  padded  ": "  padded  ",
    '"Track, 6 x 400"': "Track, 6 x 400",
    '"the ""long"" one"': 'the "long" one',
    '"two\nlines"': "two\nlines",
    '"carriage\r\nreturn"': "carriage\r\nreturn",
    r'"back\slash\"': "back\\slash\\",
    "": None,
    '""': None,
}


def test_text_is_kept_and_broken_lines_are_set_apart(spark, scratch_dir):
    lines = ["activity_id,athlete_id,activity_name,synced_at"]
    lines += [f"{i},7,{cell},2026-05-01 08:30:00.25" for i, cell in enumerate(NAMES)]
    broken = ["50,7,short", "51,7,long,2026-05-01 08:30:00,x", "x,7,no id,2026-05-01 08:30:00", "52,7,no time,soon"]
    with open(os.path.join(scratch_dir, "lap_rows.csv"), "w", newline="") as file:
        file.write("\n".join([*lines, *broken]) + "\n")
    tables, rejected = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "rejected")
    import_csv_exports(spark, scratch_dir, ("lap_rows",), tables, rejected)
    laps = read_table(spark, tables, "lap_rows")
    assert {row.activity_id: row.activity_name for row in laps.collect()} == dict(enumerate(NAMES.values()))
    assert laps.select(F.date_format("synced_at", "yyyy-MM-dd HH:mm:ss.SSS"), "lap").distinct().collect() == [("2026-05-01 08:30:00.250", None)]
    found = spark.read.parquet(rejected).collect()
    assert sorted(row.line for row in found) == sorted(broken)
    assert {(row.table_name, row.athlete_id) for row in found} == {("lap_rows", 7)}

import datetime as dt

import pytest

from pacekeep.functions.cleaning import clean_numeric, parse_pace
from pacekeep.sources.sheet import normalize_sheet


@pytest.mark.parametrize("value", [3.0, -0.0, 1e15, 2.0**63, -1e22, 1e23, 7.5])
def test_whole_numbers_keep_all_digits(spark, value):
    row = normalize_sheet(spark.createDataFrame([(1, value)], "athlete_id long, cell double")).first()
    assert row.cell == (str(int(value)) if value.is_integer() else str(value))


def test_fractions_of_a_second_stay_and_unnamed_columns_go(spark):
    times = [dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 1, 7, 30), dt.datetime(2026, 5, 1, 7, 30, 0, 250000)]
    rows = spark.createDataFrame([(1, time, "x", "y") for time in times], "athlete_id long, at timestamp_ntz, _c2 string, `` string")
    found = normalize_sheet(rows)
    assert found.columns == ["athlete_id", "at"]
    assert [row["at"] for row in found.collect()] == ["2026-05-01", "2026-05-01T07:30:00", "2026-05-01T07:30:00.250000"]


def test_a_final_line_break_makes_text_unreadable(spark):
    rows = spark.createDataFrame([("12\n", "8.4\n"), ("12", "8.4")], "number string, pace string")
    found = rows.select(clean_numeric("number"), parse_pace("pace")).collect()
    assert [tuple(row) for row in found] == [(None, None), (12.0, 520)]

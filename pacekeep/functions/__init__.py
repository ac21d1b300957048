"""Column-level helpers: cleaning of exported text, rounding and calendar maths."""

from pacekeep.functions.cleaning import (
    blank_to_null,
    clean_numeric,
    is_blank,
    lap_number,
    parse_pace,
    parse_sheet_date,
    round_half_away,
    trim_cell,
)
from pacekeep.functions.calendar import day_name, is_weekend, month_start, week_start

__all__ = [
    "blank_to_null",
    "clean_numeric",
    "day_name",
    "is_blank",
    "is_weekend",
    "lap_number",
    "month_start",
    "parse_pace",
    "parse_sheet_date",
    "round_half_away",
    "trim_cell",
    "week_start",
]

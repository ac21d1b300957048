"""Normalising a spreadsheet export into plain text rows."""

from __future__ import annotations

import re
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekeep.functions.cleaning import is_blank


def sheet_columns(df: DataFrame, keys: tuple[str, ...] = ("athlete_id",)) -> list[str]:
    """The sheet's named columns; unnamed ones, which a CSV reader calls ``_c<position>``, are helpers."""
    return [c for c in df.columns if c not in keys and c.strip() and not re.fullmatch(r"_c[0-9]+", c)]


def integer_text(c: Column) -> Column:
    """All digits of a whole floating-point number; from 2**126 on, where no type holds them, its usual text."""
    half = float(1 << 63)
    high, low = ((x.cast("bigint").cast("decimal(19,0)")) for x in (c / half, c % half))
    return F.when(F.abs(c) < 2.0**126, (high * F.lit(Decimal(1 << 63)) + low).cast("string")).otherwise(c.cast("string"))


def cell_text(c: Column, dtype: T.DataType) -> Column:
    """A typed sheet cell as the text a person would have typed.

    Midnight timestamps become ISO dates, other timestamps ISO date-times, whole
    floating-point numbers integer text; text stays byte for byte.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        midnight = F.date_format(c, "HH:mm:ss.SSSSSS") == F.lit("00:00:00.000000")
        whole_second = F.date_format(c, "SSSSSS") == F.lit("000000")
        return (
            F.when(midnight, F.date_format(c, "yyyy-MM-dd"))
            .when(whole_second, F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"))
            .otherwise(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
        )
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = c.cast("double")
        return F.when(c % 1 == 0, integer_text(c)).otherwise(c.cast("string"))
    return c.cast("string")


def normalize_sheet(df: DataFrame, keys: tuple[str, ...] = ("athlete_id",)) -> DataFrame:
    """Plain-text sheet rows: null cells become ``''``, other text is kept byte for byte.

    Rows whose sheet cells are all null or blank after trimming are dropped;
    key columns pass through unchanged, unnamed columns are dropped and column order is kept.  Typed
    cells (dates, timestamps, numbers) are turned into text with ``cell_text``.
    """
    cells = sheet_columns(df, keys)
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = {c: cell_text(F.col(f"`{c}`"), types[c]) for c in cells}
    has_content = reduce(lambda a, b: a | b, [~is_blank(texts[c]) for c in cells])
    return df.filter(has_content).select(
        *[F.col(f"`{c}`") for c in df.columns if c in keys],
        *[F.coalesce(texts[c], F.lit("")).alias(c) for c in cells],
    ).select(*[F.col(f"`{c}`") for c in df.columns if c in keys or c in cells])

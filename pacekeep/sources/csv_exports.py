"""Raw exports that arrive as headered CSV, turned into the Parquet tables that every job reads."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pacekeep.sources.io import materialize, write_table
from pacekeep.sources.schemas import RAW_SCHEMAS

#: The column that holds a broken line's text while it is read.
BROKEN = "_broken_line"
_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,  # names may hold line breaks
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "columnPruning": False,  # cells are counted only where all are read
    "columnNameOfCorruptRecord": BROKEN,
}


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows of export ``name`` from a CSV file or folder at ``path``, with its declared types.

    Text is kept to the letter; an empty cell is null.  A line with too few or too many cells, or with
    text where an id or a time belongs, has its whole text in ``_broken_line``, which is null otherwise.
    """
    declared = RAW_SCHEMAS.get(name) or StructType([StructField("athlete_id", LongType())])
    types = {field.name: field.dataType for field in declared}
    header = spark.read.options(**_OPTIONS).csv(path).columns
    schema = StructType([StructField(c, types.get(c, StringType())) for c in header] + [StructField(BROKEN, StringType())])
    rows = spark.read.options(**_OPTIONS).schema(schema).csv(path)
    text = {f"`{c}`": c for c in header if isinstance(types.get(c, StringType()), StringType)}
    cells = [F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if c in text.values() else F.col(c) for c in header]
    missing = [F.lit(None).cast(kind).alias(c) for c, kind in types.items() if c not in header]
    return rows.select(*cells, *missing, BROKEN)


def import_csv_exports(spark: SparkSession, folder: str, names: tuple[str, ...], tables: str, rejected: str) -> None:
    """Store the exports ``{folder}/{name}.csv`` as ``{tables}/{name}.parquet``, a folder that every job can read.

    Broken lines go to the table ``rejected`` instead, with the name of their export, their text, and the
    athlete if that could still be read.  They are counted while the good rows are written, so only an
    export that has some is read again.
    """
    found = []
    for name in names:
        rows = read_csv_export(spark, os.path.join(folder, f"{name}.csv"), name)
        seen = Observation()
        counted = rows.observe(seen, F.count(BROKEN).alias("broken"))
        write_table(counted.where(F.col(BROKEN).isNull()).drop(BROKEN), os.path.join(tables, f"{name}.parquet"))
        if seen.get["broken"]:
            # Stored with all columns: cells that no one asks for are not checked.
            broken = materialize(rows.where(F.col(BROKEN).isNotNull()), "broken-lines")
            found.append(broken.select(F.lit(name).alias("table_name"), "athlete_id", F.col(BROKEN).alias("line")))
    none = spark.createDataFrame([], "table_name string, athlete_id bigint, line string")
    write_table(reduce(DataFrame.union, found, none), rejected)

"""Reading the raw exports and writing tables.

Tables are Parquet files named ``{name}.parquet`` under a root folder; the
reader applies the declared schema so no inference pass runs and Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pacekeep.sources.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    path = os.path.join(root, f"{name}.parquet")
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if name == "intake_targets":
        df = df.select(
            F.col("athlete_id").cast("bigint").alias("athlete_id"),
            *[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns if c != "athlete_id"],
        )
    return df


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def read_raw_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a headered CSV export with every column as text (no inference, no trimming)."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_export_csv(spark: SparkSession, folder: str, source: str, table: str) -> DataFrame:
    """Read the headered export ``{folder}/{source}_{table}.csv`` with every column as text."""
    return read_raw_csv(spark, os.path.join(folder, f"{source}_{table}.csv"))


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write rows as a headered CSV folder; text is kept byte for byte (no trimming)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Full-refresh write of a table as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Full-refresh write of several tables as ``root/<name>``; returns name → path."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(root, name)
        write_table(df, path)
        paths[name] = path
    return paths


def shared_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that persist tables, streaming checkpoints or cut lineage write below
    ``spark.checkpoint.dir`` so that every executor sees the same files.  With
    ``fresh=True`` a new unique sub-folder is returned.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir if sc_dir else None
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs everything, so its own warehouse folder will do.
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can read and write"
        )
    path = os.path.join(root, "pacekeep", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
_JOB_FOLDER: ContextVar[str | None] = ContextVar("job_folder", default=None)


@contextmanager
def temporary_stages(spark: SparkSession, job: str) -> Iterator[str]:
    """Keep all stages that the block stores in one folder, and remove it once the block is done.

    The job must write its results elsewhere before that.  A job that fails leaves the folder.
    """
    folder = shared_dir(spark, "jobs", job, fresh=True)
    outer = _JOB_FOLDER.set(folder)
    try:
        yield folder
    finally:
        _JOB_FOLDER.reset(outer)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage of a plan that several later stages read, so the stages
    share one computed copy that survives executor loss.  Inside
    ``temporary_stages`` the copy lasts as long as the job.
    """
    spark = df.sparkSession
    job = _JOB_FOLDER.get()
    path = os.path.join(job, name, uuid.uuid4().hex) if job else shared_dir(spark, "stages", name, fresh=True)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def kept_partitioned(df: DataFrame) -> Iterator[DataFrame]:
    """Compute ``df`` once for the block and keep it on the executors' disks, dealt out and sorted as it is.

    Files forget how their rows were dealt out.  What is built on a kept table by the same key needs no new shuffle.
    """
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


@contextmanager
def kept_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a stand-in for ``materialize`` whose copies stay dealt out as they are, until the block ends.

    Joins on more keys than the copies are dealt out by use them without a shuffle as well.
    """
    before = spark.conf.get(_ALL_KEYS)
    spark.conf.set(_ALL_KEYS, "false")
    try:
        with ExitStack() as copies:

            def keep(df: DataFrame, name: str) -> DataFrame:
                kept = copies.enter_context(kept_partitioned(df))
                kept.count()  # only what is stored shows later plans how it is dealt out
                return kept

            yield keep
    finally:
        spark.conf.set(_ALL_KEYS, before)


def write_counted(
    df: DataFrame, path: str, conditions: dict[str, Column], partition_by: tuple[str, ...] = ()
) -> dict[str, int]:
    """Write ``df`` as Parquet and count, in the same pass, the rows that meet each condition."""
    if not conditions:
        write_table(df, path, partition_by)
        return {}
    seen = Observation()
    counts = [F.count(F.when(condition, F.lit(1))).alias(name) for name, condition in conditions.items()]
    write_table(df.observe(seen, *counts), path, partition_by)
    return {name: seen.get[name] for name in conditions}

"""Keeping a current activities table up to date as exports are re-synced.

The table stores, per activity, the winning raw lap row together with its
version key (sync time, then lap order).  Merging a batch is a ``max`` over
the union of table and batch, so it is order-insensitive and idempotent:
re-applying a batch, or applying batches split differently, gives the same
table, and an older sync can never replace a newer one.

``VersionedTable`` persists successive versions under a folder.  Each write
goes to a new data folder; a small commit record written afterwards makes it
current, so a stop between the two leaves the previous version in force.  A
merge writes only the buckets of keys that its batch touches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekeep.operators.staging import SESSION_FIELDS, activity_version_key, latest_activity_rows, type_activities
from pacekeep.sources.io import materialize, temporary_stages

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("buckets", T.ArrayType(T.LongType())),
    ]
)
#: Current rows, if any, and incoming ones to the rows that replace them.
Combine = Callable[[DataFrame | None, DataFrame], DataFrame]
#: Buckets of a merged table, and how many neighbouring ids share one: ids are given out in order of time, so a
#: batch of new activities touches few buckets.  Both are fixed for the life of a table.
BUCKETS = 64
NEIGHBOURS = 1000


def version_rows(laps: DataFrame) -> DataFrame:
    """One candidate row per activity of a batch: ``activity_id, k (version key), p (raw row)``."""
    payload = F.struct(
        F.col("athlete_id"),
        F.col("activity_name"),
        F.col("run_date"),
        *[F.col(raw) for raw, _ in SESSION_FIELDS],
        F.col("name"),
        F.col("lap"),
        F.col("synced_at"),
    )
    best = F.max(F.struct(activity_version_key(laps).alias("k"), payload.alias("p")))
    return laps.groupBy("activity_id").agg(best.alias("b")).select("activity_id", "b.k", "b.p")


def merge_versions(current: DataFrame | None, batch_laps: DataFrame) -> DataFrame:
    """Upsert a batch of lap rows into the stored version rows (newer sync wins)."""
    return newest_versions(current, version_rows(batch_laps))


def newest_versions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Of stored and incoming version rows, the newest of each activity."""
    both = incoming if current is None else current.unionByName(incoming)
    best = F.max(F.struct("k", "p"))
    return both.groupBy("activity_id").agg(best.alias("b")).select("activity_id", "b.k", "b.p")


def typed_activities(versions: DataFrame, keep_sync: bool = True) -> DataFrame:
    """The typed activities table from stored version rows."""
    return type_activities(versions.select("activity_id", "p.*"), keep_sync=keep_sync)


def activity_history(laps: DataFrame) -> DataFrame:
    """What the export said about each activity over time: one row for each state between two syncs that differ.

    A state begins at the sync that brought it (``valid_from``) and ends where the next one begins (``valid_to``,
    null for the present one).  ``changed_columns`` names the fields that differ from the state before.  Fields that
    change back open a state again; syncs without a change do not.
    """
    versions = type_activities(latest_activity_rows(laps, by=("activity_id", "synced_at")), keep_sync=True)
    fields = [c for c in versions.columns if c not in ("activity_id", "synced_at")]
    by_sync = Window.partitionBy("activity_id").orderBy("synced_at")
    changed = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_sync)), F.lit(c)) for c in fields]
    is_first = F.row_number().over(by_sync) == 1
    return (
        versions.withColumns({"first": is_first, "changed_columns": F.array_compact(F.array(*changed))})
        .where(F.col("first") | (F.size("changed_columns") > 0))
        .select(
            "activity_id",
            F.col("synced_at").alias("valid_from"),
            F.lead("synced_at").over(by_sync).alias("valid_to"),
            *fields,
            F.when(F.col("first"), F.array().cast("array<string>")).otherwise(F.col("changed_columns")).alias("changed_columns"),
        )
    )


def fingerprints(rows: DataFrame, source: str, columns: tuple[str, ...], by: str = "athlete_id") -> DataFrame:
    """What ``source`` holds for each ``by``, in a few numbers: ``source, by, rows, low, high``.

    Equal rows in any order give equal numbers; another number of copies, or any other value in
    ``columns``, changes them.  Hashes are summed in halves, so no sum overflows.
    """
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in columns])
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(digest.bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.sum(F.shiftright(digest, 32)).alias("high"),
    ).select(F.lit(source).alias("source"), by, "rows", "low", "high")


class VersionedTable:
    """A table under ``root`` whose versions are made current by commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits = os.path.join(root, "_commits")

    def _records(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(os.path.join(self.commits, "*"))
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def head(self) -> tuple[int, str | None, str | None]:
        """(version, last batch id, data folder) of the current version; (0, None, None) when empty."""
        records = self._records()
        last = None if records is None else records.orderBy(F.col("version").desc()).first()
        return (0, None, None) if last is None else (int(last["version"]), last["batch"], last["data"])

    def has_batch(self, batch: str) -> bool:
        """Whether some committed version recorded this batch."""
        records = self._records()
        return records is not None and not records.where(F.col("batch") == batch).isEmpty()

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The current rows, of a merged table only those in ``buckets`` if given; None when there are none."""
        records = self._records()
        if records is None:
            return None
        stored = records.select("version", "data", F.explode("buckets").alias("bucket"))
        latest = stored.groupBy("bucket").agg(F.max_by("data", "version").alias("data")).collect()
        if not latest:
            whole = records.where(F.col("buckets").isNull()).agg(F.max_by("data", "version")).first()[0]
            return None if whole is None else self.spark.read.parquet(whole)
        paths = [os.path.join(row["data"], f"bucket={row['bucket']}") for row in latest if buckets is None or row["bucket"] in buckets]
        return self.spark.read.parquet(*sorted(paths)) if paths else None

    def commit(self, df: DataFrame, batch: str, buckets: list[int] | None = None) -> int:
        """Write ``df`` as the next version and make it current; with ``buckets``, as the next version of these only."""
        data = os.path.join(self.root, "data", uuid.uuid4().hex)
        if buckets is None:
            df.write.mode("errorifexists").parquet(data)
        else:
            df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(data)
        version = self.head()[0] + 1
        record = self.spark.createDataFrame([(version, batch, data, buckets)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(os.path.join(self.commits, f"{version:012d}"))
        return version

    def merge(self, incoming: DataFrame, combine: Combine, batch: str, key: str = "activity_id") -> int:
        """Make ``combine(current, incoming)`` the next version of the buckets that ``incoming`` has keys in.

        ``combine`` gets the current rows of these buckets, or None, and must keep or replace each key.
        Other buckets are neither read nor written.
        """
        bucket = F.pmod(F.xxhash64(F.floor(F.col(key) / NEIGHBOURS)), F.lit(BUCKETS))
        with temporary_stages(self.spark, "merge"):
            incoming = materialize(incoming, "incoming")
            touched = [row[0] for row in incoming.select(bucket).distinct().collect()]
            return self.commit(combine(self.read(touched), incoming).withColumn("bucket", bucket), batch, touched)


def upsert_batch(table: VersionedTable, batch_laps: DataFrame, batch_id: str) -> bool:
    """Merge one batch unless its id is already committed; returns whether it was applied."""
    if table.has_batch(batch_id):
        return False
    table.merge(version_rows(batch_laps), newest_versions, batch_id)
    return True


def sync_batch_bounds(laps: DataFrame, batches: int) -> list:
    """Upper ``synced_at`` bounds that cut the export into ``batches`` batches of increasing sync time."""
    if batches <= 1:
        return [None]
    probs = [i / batches for i in range(1, batches)]
    as_long = laps.select(F.unix_micros(F.col("synced_at").cast("timestamp")).alias("t"))
    cuts = sorted(set(as_long.approxQuantile("t", probs, 0.001)))
    return cuts + [None]


def upsert_in_sync_order(
    spark: SparkSession, laps: DataFrame, table_root: str, batches: int = 4
) -> DataFrame:
    """Apply the lap export to the table at ``table_root`` in batches of increasing sync time.

    Batches already committed (for example before a stop) are skipped, so a
    rerun resumes after the last committed batch.  Returns the typed current table.
    """
    table = VersionedTable(spark, table_root)
    synced, kind = F.col("synced_at"), laps.schema["synced_at"].dataType
    lo = None
    for hi in sync_batch_bounds(laps, batches):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (synced > F.timestamp_micros(F.lit(int(lo))).cast(kind))
        if hi is not None:
            cond = cond & (synced <= F.timestamp_micros(F.lit(int(hi))).cast(kind))
        batch_id = f"{'' if lo is None else int(lo)}..{'' if hi is None else int(hi)}"
        upsert_batch(table, laps.filter(cond), batch_id)
        lo = hi
    return typed_activities(table.read())

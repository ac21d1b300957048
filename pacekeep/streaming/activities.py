"""Lap exports as an unbounded stream merged into the current activities table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pacekeep.operators.history import VersionedTable, typed_activities, upsert_batch
from pacekeep.sources.schemas import LAP_ROWS


def ingest_activity_stream(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume lap export files at ``source`` (folder or glob) and keep ``root``'s table current.

    Each micro-batch is merged into the versioned activities table; the merge
    keeps the latest sync per activity, so late syncs months after the run
    are applied and no watermark drops them.  Progress is checkpointed under
    ``root``; a restart replays at most the last uncommitted micro-batch, and
    batches whose id is already committed are skipped, so nothing is lost
    or doubled.  Runs until the available files are consumed.
    """
    table = VersionedTable(spark, os.path.join(root, "table"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(table, batch, f"stream-{batch_id}")

    reader = spark.readStream.schema(LAP_ROWS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = table.read()
    if current is None:
        raise RuntimeError(f"no lap export files found at {source}")
    return typed_activities(current, keep_sync=False)

import datetime as dt
import json
import os
import re

from pacekeep.operators import history
from pacekeep.sources.schemas import LAP_ROWS


def _laps(spark, rows):
    full = []
    for activity, lap, synced, distance in rows:
        r = {f.name: None for f in LAP_ROWS.fields}
        r.update(activity_id=activity, athlete_id=1, activity_name="Run", run_date="2026-05-01",
                 session_distance_m=distance, lap=lap, name=f"Lap {lap}", synced_at=synced)
        full.append(tuple(r[f.name] for f in LAP_ROWS.fields))
    return spark.createDataFrame(full, LAP_ROWS)


T = [dt.datetime(2026, 5, 1, 8) + dt.timedelta(days=k) for k in range(4)]


def test_upsert_is_order_insensitive_and_idempotent(spark, scratch_dir):
    laps = _laps(spark, [(1, "1", T[0], "1000"), (1, "1", T[2], "1200"), (2, "2", T[1], "500"), (2, "1", T[1], "400"),
                         (3, "1", T[3], "700")])
    whole = history.upsert_in_sync_order(spark, laps, os.path.join(scratch_dir, "a"), batches=1)
    split = history.upsert_in_sync_order(spark, laps, os.path.join(scratch_dir, "b"), batches=3)
    rerun = history.upsert_in_sync_order(spark, laps, os.path.join(scratch_dir, "b"), batches=3)
    as_rows = lambda df: sorted((r["activity_id"], r["distance_m"]) for r in df.collect())
    assert as_rows(whole) == as_rows(split) == as_rows(rerun) == [(1, 1200.0), (2, 400.0), (3, 700.0)]
    table = history.VersionedTable(spark, os.path.join(scratch_dir, "b"))
    version, _, _ = table.head()
    older = _laps(spark, [(1, "1", T[0], "999")])
    history.upsert_batch(table, older, "late-old-copy")
    assert as_rows(history.typed_activities(table.read())) == as_rows(whole)
    assert table.head()[0] == version + 1


def test_a_batch_id_is_applied_once(spark, scratch_dir):
    table = history.VersionedTable(spark, os.path.join(scratch_dir, "t"))
    laps = _laps(spark, [(1, "1", T[0], "1000")])
    assert history.upsert_batch(table, laps, "b1") is True
    assert history.upsert_batch(table, laps, "b1") is False
    assert table.head()[0] == 1


def test_raw_csv_round_trip_keeps_text(spark, scratch_dir):
    from pacekeep.sources.io import read_raw_csv, write_raw_csv

    # Made-up sheet cells: padding, a quote, a comma, an empty cell and a junk number.
    rows = [("1", " 2026-05-01 ", 'say "hi"', "1,618", ""), ("2", "#REF!", "x", "", "  ")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    path = os.path.join(scratch_dir, "csv")
    write_raw_csv(df, path)
    back = read_raw_csv(spark, path, schema=df.schema)
    back = back.fillna("")
    assert sorted(back.collect()) == sorted(df.collect())
    assert all(f.dataType.simpleString() == "string" for f in read_raw_csv(spark, path).schema.fields)


def test_read_export_csv_reads_named_export(spark, scratch_dir):
    from pacekeep.sources.io import read_export_csv

    path = os.path.join(scratch_dir, "strava_laps.csv")
    with open(path, "w") as f:
        f.write("activity_id,lap,distance_m\n30000000089,1, 1000.5\n")
    row = read_export_csv(spark, scratch_dir, "strava", "laps").first()
    assert (row["activity_id"], row["lap"], row["distance_m"]) == ("30000000089", "1", " 1000.5")


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    table = history.VersionedTable(spark, os.path.join(scratch_dir, "t"))
    rows = lambda ids, value: spark.createDataFrame([(i, value) for i in ids], "activity_id long, value string")

    def newest(current, incoming):
        return incoming if current is None else current.join(incoming, "activity_id", "left_anti").union(incoming)

    ids = [*range(0, 40_000, 500), 10**12]
    table.merge(rows(ids, "old"), newest, "first")
    before = set(table.read().inputFiles())
    assert table.merge(rows([1000, 1001], "new"), newest, "second") == 2
    after = set(table.read().inputFiles())
    assert len(before - after) == 1 and len(after - before) == 1
    table.merge(rows([], "none"), newest, "third")
    assert set(table.read().inputFiles()) == after
    assert dict(table.read().collect()) == dict.fromkeys(ids, "old") | {1000: "new", 1001: "new"}

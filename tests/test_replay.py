"""The log replay writes a snapshot per window and a rerun resumes from the
last completed one instead of applying requests again."""

from __future__ import annotations

import os
import tempfile
import time

from kontor.plans import replay


def test_replay_resumes_after_last_snapshot(spark, small):
    out = tempfile.mkdtemp()
    first = {r.table_name: (r.rows_before, r.rows_after)
             for r in replay.request_log_replay(spark, small, out, window="3650 days").collect()}
    snaps = sorted(os.listdir(os.path.join(out, "snapshots")))
    assert snaps and os.path.exists(os.path.join(out, "snapshots", snaps[-1], "_COMPLETE"))
    t0 = time.time()
    again = {r.table_name: (r.rows_before, r.rows_after)
             for r in replay.request_log_replay(spark, small, out, window="3650 days").collect()}
    assert again == first
    assert sorted(os.listdir(os.path.join(out, "snapshots"))) == snaps
    assert time.time() - t0 < 60
    # Customers only grow by valid creates and shrink by cascade deletes.
    assert first["company_data"] == (2, 2)
    assert first["customers"][1] >= first["customers"][0] - 10


def test_stream_apply_equals_replay_of_the_same_slice(spark, small):
    from pyspark.sql import functions as F

    log_folder = tempfile.mkdtemp(prefix="log-")
    (spark.read.parquet(f"{small}/write_requests.parquet").coalesce(1)
     .write.mode("overwrite").parquet(os.path.join(log_folder, "part=0")))
    stream_out, replay_out = tempfile.mkdtemp(), tempfile.mkdtemp()
    streamed = {r.table_name: r.rows_after for r in
                replay.request_stream_apply(spark, log_folder, small, stream_out).collect()}
    replayed = {r.table_name: r.rows_after for r in
                replay.request_log_replay(spark, small, replay_out, window="3650 days").collect()}
    assert streamed == replayed
    last = sorted(os.listdir(os.path.join(stream_out, "snapshots")))[-1]
    a = spark.read.parquet(os.path.join(stream_out, "snapshots", last, "products.parquet"))
    snap = sorted(os.listdir(os.path.join(replay_out, "snapshots")))[-1]
    b = spark.read.parquet(os.path.join(replay_out, "snapshots", snap, "products.parquet"))
    cols = ["id", "quantity", "status", "name"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0
    assert a.where(F.col("status") == "trash").count() >= 1

"""Replaying the request log onto the dump.

``apply_requests`` applies one slice of the log to a snapshot: it works out the
rows that the slice changes in each table (see ``changes``), with every request
matched to the tables as it found them, and merges them into the tables
once. So the result is that of applying the requests one by one, whatever the
length of the slices.

``request_log_replay`` cuts the log into received-time windows and writes a
complete snapshot per window plus a progress marker, so a stopped replay
resumes after the last finished window. ``request_stream_apply`` does the
same per streaming micro-batch, skipping requests already applied.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import DUMP_TABLES
from ..session import work_dir
from ..sources.requests import first_copies, route_path
from ..sources.tables import Tables, as_tables
from . import changes
from .entities import logo_upsert_batch
from .exports import latest_version, mark_complete
from ..streaming.requests import read_log_stream

LOGO_ROUTE = "/users/change_image"
#: The routes that change tables; clients may send any other path as well.
ROUTES = [*changes.ROUTES, LOGO_ROUTE]


def _index(version: str | None) -> int | None:
    """The window or batch number of a snapshot folder ``v=<n>-<attempt>``."""
    if version is None:
        return None
    return int(os.path.basename(version.rstrip("/"))[2:].split("-")[0])


def apply_requests(spark: SparkSession, t: Tables, log: DataFrame, folder: str,
                   paths: set[str]) -> dict[str, DataFrame]:
    """Apply the requests in ``log`` to the snapshot ``t``; the changed rows go
    below ``folder``. Returns the next snapshot's tables. ``paths`` are the request
    paths present."""
    frames = {name: t.get(name) for name in DUMP_TABLES}
    if not paths.isdisjoint(changes.ROUTES):
        for table, rows in changes.write_changes(t, log, os.path.join(folder, "changes")).items():
            frames[table] = changes.merged(frames[table], rows)
    if LOGO_ROUTE in paths:
        logos = os.path.join(folder, "logos")
        logo_upsert_batch(spark, t.with_frames({**frames, "write_requests": log}), logos).count()
        frames["company_logo"] = spark.read.parquet(os.path.join(logos, "company_logo")).select(
            *t.company_logo.columns)
    return frames


def _write_snapshot(spark: SparkSession, frames: dict[str, DataFrame], folder: str) -> None:
    for table, df in frames.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, f"{table}.parquet"))
    mark_complete(spark, folder)


def request_log_replay(spark: SparkSession, source, out: str | None = None,
                       window: str = "30 days") -> DataFrame:
    """Apply the whole log to the dump window by window (by received_at) and
    write the next full snapshot of every table; a rerun with the same
    ``out`` resumes after the last completed window. Returns, per table,
    rows in the dump and in the final snapshot."""
    t0 = as_tables(spark, source)
    out = out or work_dir(spark, "replay")
    snapshots = os.path.join(out, "snapshots")
    # Copies of a request share received_at, so they fall in the same window;
    # the jobs keep the first copy of each request themselves.
    log = t0.write_requests.withColumn("_w", F.window("received_at", window).start)
    # One row per (window, route): a summary bounded by windows x routes.
    plan = sorted({(r._w, r.p) for r in
                   log.select("_w", route_path(F.col("path")).alias("p"))
                   .where(F.col("p").isin(ROUTES)).distinct().collect()})
    windows = sorted({w for w, _ in plan})
    current = t0
    # Snapshots are named v=<window>-<attempt>; the newest complete one
    # tells where a previous run stopped. Every attempt writes new folders.
    done = latest_version(spark, snapshots, "_COMPLETE")
    done_index = _index(done)
    for i, w in enumerate(windows):
        if done_index is not None and i <= done_index:
            if i == done_index:
                current = Tables(spark, done)
            continue
        name = f"v={i:06d}-{uuid.uuid4().hex[:8]}"
        path = os.path.join(snapshots, name)
        rows = log.where(F.col("_w") == F.lit(w)).drop("_w")
        frames = apply_requests(spark, current, rows, os.path.join(out, "steps", name),
                                {p for ww, p in plan if ww == w})
        _write_snapshot(spark, frames, path)
        current = Tables(spark, path)
    parts = [spark.range(1).select(
        F.lit(table).alias("table_name"),
        t0.get(table).select(F.count(F.lit(1))).scalar().alias("rows_before"),
        current.get(table).select(F.count(F.lit(1))).scalar().alias("rows_after"))
        for table in DUMP_TABLES]
    return reduce(DataFrame.unionByName, parts)


def request_stream_apply(spark: SparkSession, log_folder: str, source,
                         out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Apply the log as a stream: each micro-batch's new requests (first
    copies not applied before) go through ``apply_requests`` onto the latest
    snapshot, and the result is written as a new snapshot ``v=<batch>-<attempt>`` with the
    applied request ids. A replayed batch finds its snapshot complete and is
    skipped, so a restart never applies a request twice. Returns, per table,
    rows in the dump and in the latest snapshot."""
    t0 = as_tables(spark, source)
    out = out or work_dir(spark, "stream_apply")
    snapshots = os.path.join(out, "snapshots")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        prev = latest_version(spark, snapshots, "_COMPLETE")
        if prev is not None and _index(prev) >= batch_id:
            return
        attempt = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        path = os.path.join(snapshots, f"v={attempt}")
        base = Tables(spark, prev) if prev else t0
        applied = (spark.read.parquet(os.path.join(prev, "applied.parquet"))
                   if prev else spark.createDataFrame([], "request_id string"))
        fresh = batch.join(applied, "request_id", "left_anti").checkpoint(eager=True)
        present = {r.p for r in fresh.select(route_path(F.col("path")).alias("p"))
                   .where(F.col("p").isin(ROUTES)).distinct().collect()}
        frames = apply_requests(spark, base, fresh,
                                os.path.join(out, "steps", f"batch={attempt}"), present)
        frames["applied"] = applied.unionByName(
            first_copies(fresh).select("request_id"))
        _write_snapshot(spark, frames, path)

    stream = read_log_stream(spark, log_folder, files_per_trigger)
    query = (stream.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", os.path.join(out, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    final = latest_version(spark, snapshots, "_COMPLETE")
    current = Tables(spark, final) if final else t0
    parts = [spark.range(1).select(
        F.lit(table).alias("table_name"),
        t0.get(table).select(F.count(F.lit(1))).scalar().alias("rows_before"),
        current.get(table).select(F.count(F.lit(1))).scalar().alias("rows_after"))
        for table in DUMP_TABLES]
    return reduce(DataFrame.unionByName, parts)

"""Shared steps of the batch change-set jobs.

A change-set job reads the dump and the request log, computes every output
table in one Spark plan, writes them into a fresh output folder (the tables
it rewrites in full, the rows it appends as a delta, and the requests it
quarantines with a reason) and returns its report read back from what it
wrote, so the report always describes the written state.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import with_position
from ..session import work_dir

# Sequences of the database start here; an empty table gets this as first id.
FIRST_ID = 300000


def output_folder(spark: SparkSession, out: str | None, job: str) -> str:
    """``out`` when given, else a new folder for this run below the shared root."""
    return out if out else work_dir(spark, job)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as parquet to ``folder/name`` and return it read back."""
    path = os.path.join(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def arrival_order() -> list[Column]:
    """Requests are applied by (received_at, request_id)."""
    return [F.col("received_at").asc_nulls_last(), F.col("request_id").asc_nulls_last()]


def new_keys(rows: DataFrame, existing: DataFrame, order: Sequence[Column],
             name: str = "id") -> DataFrame:
    """Give ``rows`` dense keys after the largest ``existing.id``, in ``order``.

    The largest id is a scalar subquery; the ranks come from the
    range-partitioned ranking, so no single task numbers all new rows.
    """
    base = existing.select(F.coalesce(F.max("id"), F.lit(FIRST_ID - 1))).scalar()
    ranked = with_position(rows, order, name="_rank")
    return ranked.withColumn(name, (base + F.col("_rank")).cast("bigint")).drop("_rank")


def last_request_wins(reqs: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the request last in (received_at, request_id) order."""
    cols = [c for c in reqs.columns if c != key]
    last = F.max_by(F.struct(*cols), F.struct("received_at", "request_id"))
    return reqs.groupBy(key).agg(last.alias("_w")).select(key, "_w.*")


def row_counts(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Report (table_name, rows_before, rows_after) for (name, before, after) triples."""
    parts = []
    for name, before, after in pairs:
        b = before.select(F.count(F.lit(1))).scalar()
        a = after.select(F.count(F.lit(1))).scalar()
        parts.append(before.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), b.alias("rows_before"), a.alias("rows_after")))
    return reduce(DataFrame.unionByName, parts)


def quarantine(rejected: DataFrame, folder: str, reason: Column) -> None:
    """Write rejected requests with their reason to ``folder/quarantine``."""
    (rejected.select("request_id", "received_at", "method", "path", "body",
                     reason.alias("reason"))
     .write.mode("errorifexists").parquet(os.path.join(folder, "quarantine")))

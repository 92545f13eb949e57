"""Ingest jobs: the raw request log into typed change sets, and the dump into
typed tables with constraint checks."""

from __future__ import annotations

import os
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import DUMP_TABLES, NOT_NULL, key_column
from ..sources.requests import BODY_SCHEMAS, classify, first_copies
from ..sources.tables import as_tables
from .common import output_folder, write_table


def _slug(route: str) -> str:
    return re.sub(r"[^A-Za-z0-9]+", "_", route).strip("_")


def request_log_ingest(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """De-duplicate the request log (first copy per request_id), classify
    each request by route, validate it, and write:

    * ``requests``: every request with route, path_id, valid and error;
    * ``changes/<route>``: valid requests of each known route with the body
      parsed into typed fields (delete routes carry ``path_id``);
    * ``quarantine``: invalid requests with their reason.

    The classified requests are written once and every other output is
    derived from that written table.
    """
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "request_log_ingest")
    requests = write_table(classify(first_copies(t.write_requests)), folder, "requests")
    valid = requests.where(F.col("valid"))
    for path, schema in BODY_SCHEMAS.items():
        (valid.where(F.col("path") == path)
         .select("request_id", "received_at", "method", F.from_json("body", schema).alias("body"))
         .write.mode("errorifexists").parquet(os.path.join(folder, "changes", _slug(path))))
    (valid.where(F.col("path_id").isNotNull())
     .select("request_id", "received_at", "route", "path_id")
     .write.mode("errorifexists").partitionBy("route")
     .parquet(os.path.join(folder, "changes", "deletes")))
    (requests.where(~F.col("valid"))
     .write.mode("errorifexists").parquet(os.path.join(folder, "quarantine")))
    return requests.select("request_id", "received_at", "first_logged_at", "copies", "route",
                           "path_id", "body", "valid", "error")


def _checked(df: DataFrame, table: str) -> DataFrame:
    """Add ``rule``: why the row is rejected (first broken rule), NULL when kept."""
    key = key_column(table)
    rule = F.lit(None).cast("string")
    cols = ((key,) if key else ()) + NOT_NULL[table]
    for c in reversed(cols):
        rule = F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")).otherwise(rule)
    if key:
        dups = (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(key, F.lit(True).alias("_dup")))
        df = df.join(dups, key, "left")
        rule = F.when(F.col("_dup").isNotNull() & rule.isNull(),
                      F.lit("pk_duplicate:id")).otherwise(rule)
        return df.withColumn("rule", rule).drop("_dup")
    return df.withColumn("rule", rule)


def snapshot_ingest(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Load every dump table with its declared schema, split rows into kept
    and rejected (a declared NOT NULL column is NULL, or the id repeats),
    and report rows read, kept and rejected per table.

    Each table is written once, partitioned by outcome:
    ``<out>/<table>/outcome=kept`` holds the typed rows to load and
    ``outcome=rejected`` the rejected rows with the table name and the first
    broken rule. The report is counted from what was written.
    """
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "snapshot_ingest")
    parts = []
    for table in DUMP_TABLES:
        checked = _checked(t.get(table), table)
        outcome = F.when(F.col("rule").isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
        path = os.path.join(folder, table)
        rows = checked.withColumn("table_name", F.lit(table)).withColumn("outcome", outcome)
        rows.write.mode("errorifexists").partitionBy("outcome").parquet(path)
        # An empty table leaves no file to take the schema from.
        written = spark.read.schema(rows.schema).parquet(path)
        parts.append(written.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("outcome") == "kept").alias("rows_kept"),
            F.count_if(F.col("outcome") == "rejected").alias("rows_rejected"))
            .select(F.lit(table).alias("table_name"), "rows_read", "rows_kept", "rows_rejected"))
    return reduce(DataFrame.unionByName, parts)


def _snapshot_sql() -> str:
    parts = []
    for table in DUMP_TABLES:
        key = key_column(table)
        cols = ((key,) if key else ()) + NOT_NULL[table]
        bad = " OR ".join(f"{c} IS NULL" for c in cols) or "FALSE"
        if key:
            bad += f" OR {key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"
        parts.append(f"SELECT '{table}' AS table_name, count(*) AS rows_read, "
                     f"count(*) FILTER (WHERE NOT ({bad})) AS rows_kept, "
                     f"count(*) FILTER (WHERE {bad}) AS rows_rejected FROM {table}")
    return "\nUNION ALL ".join(parts)


SNAPSHOT_INGEST_SQL = _snapshot_sql()

REQUEST_LOG_INGEST_SQL = """
WITH f AS (SELECT request_id, arg_min(received_at, logged_at) AS received_at,
                  min(logged_at) AS first_logged_at, CAST(count(*) AS INTEGER) AS copies,
                  arg_min(method, logged_at) AS method, arg_min(path, logged_at) AS path,
                  arg_min(body, logged_at) AS body
           FROM write_requests GROUP BY request_id),
c AS (SELECT *,
        regexp_matches(path, '^(.*/(deleteOrder|deleteInvoice|deleteCustomer|deleteSupplier|deleteProducts))(/[^/]*)?$') AS del,
        regexp_extract(path, '^(.*/(deleteOrder|deleteInvoice|deleteCustomer|deleteSupplier|deleteProducts))(/[^/]*)?$', 1) AS base,
        regexp_extract(path, '^(.*/(deleteOrder|deleteInvoice|deleteCustomer|deleteSupplier|deleteProducts))/([0-9]+)$', 3) AS digits,
        coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END, FALSE) AS obj
      FROM f)
SELECT request_id, received_at, first_logged_at, copies,
       method || ' ' || CASE WHEN del THEN base ELSE path END AS route,
       CASE WHEN del AND digits <> '' THEN TRY_CAST(digits AS BIGINT) END AS path_id,
       body,
       CASE WHEN del THEN (digits <> '' AND TRY_CAST(digits AS BIGINT) IS NOT NULL) ELSE obj END AS valid,
       CASE WHEN del AND NOT (digits <> '' AND TRY_CAST(digits AS BIGINT) IS NOT NULL) THEN 'bad_path_id'
            WHEN NOT del AND NOT obj THEN 'bad_json' END AS error
FROM c
"""

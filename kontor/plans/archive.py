"""Moving finished old business out of the live tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.components import connected
from ..sources.tables import as_tables
from .common import output_folder, write_table


def _split(rows: DataFrame, archived: Column, columns: list[str], folder: str, name: str) -> None:
    """Write the rows that go to ``archive/name`` and those that stay to ``live/name``."""
    gone = F.coalesce(archived, F.lit(False))
    write_table(rows.where(gone).select(*columns), os.path.join(folder, "archive"), name)
    write_table(rows.where(~gone).select(*columns), os.path.join(folder, "live"), name)


def order_archive(spark: SparkSession, source, out: str | None = None,
                  cutoff: str = "2022-01-01") -> DataFrame:
    """Archive orders and invoices from before ``cutoff`` that are finished.

    Orders and invoices that links connect, directly or through others, leave
    together or stay together. They leave when all are old and all invoices are
    paid; an order without invoice leaves only when it is cancelled. Lines go
    with their order, links with whichever end exists. Writes the archived rows
    below ``archive`` and the rest below ``live``; returns what was archived.
    """
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "order_archive")
    orders = t.trade_orders.select(
        "id", F.coalesce(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"),
                         F.lit(False)).alias("done"),
        F.coalesce(F.col("order_status") == "cancel", F.lit(False)).alias("cancelled"))
    invoices = t.invoices.select(
        "id", F.coalesce((F.col("created_at") < F.lit(cutoff).cast("timestamp"))
                         & (F.col("status") == "Paid"), F.lit(False)).alias("done"))
    links = (t.order_in_invoices.select("order_id", "invoice_id")
             .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
             .join(invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi"))
    # An invoice ties each of its orders to the first of them.
    firsts = links.groupBy("invoice_id").agg(F.min("order_id").alias("first_order"))
    groups = connected(links.join(firsts, "invoice_id").select(
        F.col("order_id").alias("a"), F.col("first_order").alias("b")))

    grouped_orders = orders.join(groups, "id", "left").select(
        F.lit("order").alias("kind"), "id", F.coalesce("group_id", "id").alias("group_id"),
        "done", "cancelled")
    grouped_invoices = (
        invoices.join(firsts, F.col("id") == F.col("invoice_id"), "left")
        .join(groups.withColumnRenamed("id", "first_order"), "first_order", "left")
        .select(F.lit("invoice").alias("kind"), "id", F.coalesce(
            "group_id", "first_order").alias("group_id"), "done", F.lit(True).alias("cancelled")))
    members = grouped_orders.unionByName(grouped_invoices.where("group_id IS NOT NULL"))
    finished = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.bool_and("done").alias("all_done"),
        F.bool_or(F.col("cancelled")).alias("closed")).where("all_done AND closed")
    single = grouped_invoices.where("group_id IS NULL AND done").select(
        "kind", "id", F.col("id").alias("group_id"), F.lit(1).cast("bigint").alias("group_size"))
    archived = write_table(
        members.join(finished, "group_id").select("kind", "id", "group_id", "group_size")
        .unionByName(single), folder, "archived")

    def ids(kind: str, key: str) -> DataFrame:
        return archived.where(F.col("kind") == kind).select(
            F.col("id").alias(key), F.lit(True).alias(f"{kind}_gone"))

    for name, kind, key in (("trade_orders", "order", "id"), ("invoices", "invoice", "id"),
                            ("product_in_order", "order", "order_id")):
        rows = t.get(name)
        _split(rows.join(ids(kind, key), key, "left"), F.col(f"{kind}_gone"), rows.columns,
               folder, name)
    rows = t.order_in_invoices
    _split(rows.join(ids("order", "order_id"), "order_id", "left")
           .join(ids("invoice", "invoice_id"), "invoice_id", "left"),
           F.coalesce("order_gone", "invoice_gone"), rows.columns, folder, "order_in_invoices")
    return archived


ORDER_ARCHIVE_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT order_id, invoice_id FROM order_in_invoices
  WHERE order_id IN (SELECT id FROM trade_orders) AND invoice_id IN (SELECT id FROM invoices)),
r AS (SELECT id AS a, id AS b FROM trade_orders
      UNION SELECT r.a, y.order_id FROM r JOIN l x ON x.order_id = r.b
                                          JOIN l y ON y.invoice_id = x.invoice_id),
g AS (SELECT a AS order_id, min(b) AS group_id FROM r GROUP BY a),
m AS (SELECT 'order' AS kind, id, group_id, created_at < TIMESTAMP '2022-01-01' AS done,
             order_status = 'cancel' AS closed
      FROM trade_orders JOIN g ON g.order_id = id
      UNION ALL
      SELECT DISTINCT 'invoice', id, coalesce(group_id, id),
             created_at < TIMESTAMPTZ '2022-01-01 00:00:00+00' AND status = 'Paid', TRUE
      FROM invoices LEFT JOIN l ON l.invoice_id = id LEFT JOIN g ON g.order_id = l.order_id),
k AS (SELECT *, kind = 'invoice' AND id NOT IN (SELECT invoice_id FROM l) AS alone FROM m)
SELECT kind, id, group_id, count(*) OVER w AS group_size FROM k
WINDOW w AS (PARTITION BY group_id, alone)
QUALIFY bool_and(coalesce(done, FALSE)) OVER w AND bool_or(coalesce(closed, FALSE)) OVER w
"""

"""Cascade deletes of customers and suppliers, and the report of what such a
delete does to other parties.

Deleting a party removes its orders with their lines, and *every* invoice
linked to any of those orders -- including invoices shared with other
parties' orders, which then lose that link but stay. The key sets (orders
O, invoices I) are built with semi joins and applied with anti joins, one
pass per table; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.requests import deleted_ids
from ..sources.tables import Tables, as_tables
from .common import output_folder, row_counts, write_table


def cascade_keys(t: Tables, route: str, party: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(deleted party ids, order ids O, invoice ids I) of a cascade delete."""
    parties = deleted_ids(t.write_requests, route)
    orders = (t.trade_orders.join(parties.withColumnRenamed("id", party), party, "left_semi")
              .select(F.col("id").alias("order_id")).distinct())
    invoices = (t.order_in_invoices.where(F.col("invoice_id").isNotNull())
                .join(orders, "order_id", "left_semi")
                .select("invoice_id").distinct())
    return parties, orders, invoices


def _cascade_delete(spark: SparkSession, source, out, route: str, party: str,
                    party_table: str, job: str) -> DataFrame:
    t = as_tables(spark, source)
    folder = output_folder(spark, out, job)
    gone, orders, invoices = cascade_keys(t, route, party)
    parties_w = write_table(t.get(party_table).join(gone, "id", "left_anti"), folder, party_table)
    orders_w = write_table(t.trade_orders.join(orders.withColumnRenamed("order_id", "id"),
                                               "id", "left_anti"), folder, "trade_orders")
    lines_w = write_table(t.product_in_order.join(orders, "order_id", "left_anti"),
                          folder, "product_in_order")
    links_w = write_table(t.order_in_invoices.join(orders, "order_id", "left_anti")
                          .join(invoices, "invoice_id", "left_anti"), folder, "order_in_invoices")
    invoices_w = write_table(t.invoices.join(invoices.withColumnRenamed("invoice_id", "id"),
                                             "id", "left_anti"), folder, "invoices")
    return row_counts([(party_table, t.get(party_table), parties_w),
                       ("trade_orders", t.trade_orders, orders_w),
                       ("product_in_order", t.product_in_order, lines_w),
                       ("order_in_invoices", t.order_in_invoices, links_w),
                       ("invoices", t.invoices, invoices_w)])


def customer_cascade_delete(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply deleteCustomer requests with the full cascade; writes the five
    tables and the orders of other parties that lost a link."""
    result = _cascade_delete(spark, source, out, "/customer/deleteCustomer", "customer_id",
                             "customers", "customer_cascade")
    folder = output_folder(spark, out, "customer_cascade_impact")
    write_table(cascade_impact_report(spark, source), folder, "lost_links")
    return result


def supplier_cascade_delete(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply deleteSupplier requests with the full cascade; writes the five tables."""
    return _cascade_delete(spark, source, out, "/supplier/deleteSupplier", "supplier_id",
                           "suppliers", "supplier_cascade")


def cascade_impact_report(spark: SparkSession, source) -> DataFrame:
    """Before deleting customers: the other orders linked to an invoice that
    the cascade removes, per (order, invoice), and whether the order keeps a
    link to some invoice outside the removed set."""
    t = as_tables(spark, source)
    _, orders, invoices = cascade_keys(t, "/customer/deleteCustomer", "customer_id")
    links = t.order_in_invoices.where(F.col("order_id").isNotNull()).select("order_id", "invoice_id")
    hit = (links.join(invoices, "invoice_id", "left_semi")
           .join(orders, "order_id", "left_anti").distinct())
    outside = (links.where(F.col("invoice_id").isNotNull())
               .join(invoices, "invoice_id", "left_anti")
               .select("order_id").distinct().withColumn("still_linked", F.lit(True)))
    info = t.trade_orders.select(F.col("id").alias("order_id"), "customer_id", "supplier_id",
                                 "ordertype")
    return (hit.join(info, "order_id", "left").join(outside, "order_id", "left")
            .select("order_id", "invoice_id", "customer_id", "supplier_id", "ordertype",
                    F.coalesce("still_linked", F.lit(False)).alias("still_linked")))


_DELETED_SQL = """
d AS (SELECT DISTINCT TRY_CAST(regexp_extract(path, '/([0-9]+)$', 1) AS BIGINT) AS id
      FROM write_requests
      WHERE method = 'DELETE' AND regexp_matches(path, '^{route}/[0-9]+$')),
o AS (SELECT DISTINCT id FROM trade_orders WHERE {party} IN (SELECT id FROM d)),
i AS (SELECT DISTINCT invoice_id FROM order_in_invoices
      WHERE invoice_id IS NOT NULL AND order_id IN (SELECT id FROM o))"""


def _cascade_sql(route: str, party: str, table: str) -> str:
    return f"""
WITH {_DELETED_SQL.format(route=route, party=party)}
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
       (SELECT count(*) FROM {table} WHERE id NOT IN (SELECT id FROM d)) AS rows_after
UNION ALL SELECT 'trade_orders', (SELECT count(*) FROM trade_orders),
       (SELECT count(*) FROM trade_orders WHERE id NOT IN (SELECT id FROM o))
UNION ALL SELECT 'product_in_order', (SELECT count(*) FROM product_in_order),
       (SELECT count(*) FROM product_in_order
        WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM o))
UNION ALL SELECT 'order_in_invoices', (SELECT count(*) FROM order_in_invoices),
       (SELECT count(*) FROM order_in_invoices
        WHERE (order_id IS NULL OR order_id NOT IN (SELECT id FROM o))
          AND (invoice_id IS NULL OR invoice_id NOT IN (SELECT invoice_id FROM i)))
UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices),
       (SELECT count(*) FROM invoices WHERE id NOT IN (SELECT invoice_id FROM i))
"""


CUSTOMER_CASCADE_DELETE_SQL = _cascade_sql("/customer/deleteCustomer", "customer_id", "customers")
SUPPLIER_CASCADE_DELETE_SQL = _cascade_sql("/supplier/deleteSupplier", "supplier_id", "suppliers")

CASCADE_IMPACT_REPORT_SQL = f"""
WITH {_DELETED_SQL.format(route="/customer/deleteCustomer", party="customer_id")},
h AS (SELECT DISTINCT order_id, invoice_id FROM order_in_invoices
      WHERE order_id IS NOT NULL AND invoice_id IN (SELECT invoice_id FROM i)
        AND order_id NOT IN (SELECT id FROM o))
SELECT h.order_id, h.invoice_id, t.customer_id, t.supplier_id, t.ordertype,
       EXISTS (SELECT 1 FROM order_in_invoices x
               WHERE x.order_id = h.order_id AND x.invoice_id IS NOT NULL
                 AND x.invoice_id NOT IN (SELECT invoice_id FROM i)) AS still_linked
FROM h LEFT JOIN trade_orders t ON t.id = h.order_id
"""

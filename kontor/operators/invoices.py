"""Invoice read models: lists by order type, counts, search, documents and
account statements.

Invoice lists fold two things per invoice: the linked orders of one type
(one entry per link row, so a repeated link repeats its order) and a flat
list of the lines of *every* linked order, whatever its type. Lines are
first folded per order (with product fields), then the per-order lists are
joined to the link rows and concatenated per invoice, so no exploded
invoice x line rows are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fold import null_like, sorted_list
from ..functions.ranking import newest_first, numbered, with_position
from ..functions.search import id_text, whole_text_matches
from ..sources.tables import Tables, as_tables

DEFAULT_ORDER_TYPE = "customer"


def typed_links(t: Tables, order_type: str) -> DataFrame:
    """Link rows (invoice_id, order_id) whose order exists with ``ordertype``
    exactly ``order_type``; repeated links stay repeated."""
    orders = (t.trade_orders.where(F.col("ordertype") == order_type)
              .select(F.col("id").alias("order_id")))
    return (t.order_in_invoices.where(F.col("invoice_id").isNotNull())
            .select("invoice_id", "order_id")
            .join(orders, "order_id", "left_semi"))


def _order_product_lists(t: Tables) -> DataFrame:
    """order_id -> lines of the order with product fields (product_id is the
    product row's id, so NULL when the product is missing)."""
    products = t.products.select(F.col("id").alias("pid"),
                                 F.col("name").alias("product_name"),
                                 F.col("cost_price").alias("product_cost_price"),
                                 F.col("sell_price").alias("product_sell_price"))
    return (t.product_in_order.where(F.col("order_id").isNotNull())
            .select("order_id", "product_id", "product_quantity")
            .join(products, F.col("product_id") == F.col("pid"), "left")
            .groupBy("order_id")
            .agg(F.collect_list(F.struct(
                F.col("pid").alias("product_id"), "product_name",
                "product_cost_price", "product_sell_price",
                F.col("product_quantity").alias("quantity"))).alias("lines")))


def invoice_list(spark: SparkSession, source,
                 order_type: str = DEFAULT_ORDER_TYPE) -> DataFrame:
    """Invoices holding at least one order of ``order_type``, newest first,
    with those orders and a flat list of the lines of all linked orders."""
    t = as_tables(spark, source)
    orders = t.trade_orders.select(
        F.col("id").alias("order_id"), "customer_id", "supplier_id", "ordertype",
        "sub_total", "order_status", "total_amount")
    cust = t.customers.select(F.col("id").alias("_cid"), F.col("name").alias("customer_name"))
    sup = t.suppliers.select(F.col("id").alias("_sid"), F.col("name").alias("supplier_name"))
    typed = (typed_links(t, order_type)
             .join(orders, "order_id")
             .join(cust, F.col("customer_id") == F.col("_cid"), "left")
             .join(sup, F.col("supplier_id") == F.col("_sid"), "left")
             .groupBy("invoice_id")
             .agg(sorted_list(F.struct("order_id", "customer_id", "supplier_id",
                                       "ordertype", "sub_total", "order_status",
                                       "customer_name", "supplier_name",
                                       "total_amount")).alias("orders")))
    per_order = _order_product_lists(t)
    line_type = per_order.schema["lines"].dataType
    all_links = (t.order_in_invoices.where(F.col("invoice_id").isNotNull())
                 .select("invoice_id", "order_id")
                 .join(typed_links(t, order_type).select("invoice_id"), "invoice_id",
                       "left_semi"))
    products = (all_links.join(per_order, "order_id", "left")
                .withColumn("lines", F.coalesce(
                    "lines", F.array(null_like(line_type.elementType))))
                .groupBy("invoice_id")
                .agg(F.sort_array(F.flatten(F.collect_list("lines"))).alias("products")))
    invoices = t.invoices.select(F.col("id").alias("invoice_id"), "receipt_no",
                                 "due_date", "status", "created_at")
    rows = (invoices.join(typed, "invoice_id").join(products, "invoice_id", "left")
            .withColumnRenamed("invoice_id", "id"))
    hits = (t.invoices.select("id", "created_at")
            .join(typed_links(t, order_type).select(F.col("invoice_id").alias("id")),
                  "id", "left_semi"))
    return numbered(rows.select("id", "receipt_no", "due_date", "status",
                                "created_at", "orders", "products"), hits, newest_first())


def invoice_total(spark: SparkSession, source,
                  order_type: str = DEFAULT_ORDER_TYPE) -> DataFrame:
    """One row: the number of invoices holding an order of ``order_type``."""
    t = as_tables(spark, source)
    hit = t.invoices.join(typed_links(t, order_type)
                          .select(F.col("invoice_id").alias("id")), "id", "left_semi")
    return hit.agg(F.count(F.lit(1)).alias("total"))


DEFAULT_INVOICE_TEXT = "3001"


def invoice_search(spark: SparkSession, source,
                   order_type: str = DEFAULT_ORDER_TYPE,
                   s: str | None = DEFAULT_INVOICE_TEXT) -> DataFrame:
    """Invoices of ``order_type`` whose id text contains the whole text ``s``,
    with the number of their links to orders of that type."""
    t = as_tables(spark, source)
    counts = (typed_links(t, order_type).groupBy("invoice_id")
              .agg(F.count(F.lit(1)).alias("order_count"))
              .withColumnRenamed("invoice_id", "id"))
    rows = (t.invoices.select("id", "status", "created_at")
            .where(whole_text_matches(id_text(), s))
            .join(counts, "id"))
    return with_position(rows, newest_first())


# --------------------------------------------------------------------------
# Two-level invoice documents
# --------------------------------------------------------------------------

def invoice_document(spark: SparkSession, source) -> DataFrame:
    """Every invoice with its linked orders (one entry per link row, all
    order types), each order carrying the list of its lines with product
    fields. ``orders`` is NULL for an invoice without links; an order's
    ``products`` is NULL when none of its lines has an existing product."""
    t = as_tables(spark, source)
    products = t.products.select(F.col("id").alias("product_id"),
                                 F.col("name").alias("product_name"),
                                 F.col("code").alias("product_code"),
                                 F.col("cost_price").alias("product_cost_price"),
                                 F.col("sell_price").alias("product_sell_price"))
    lines = (t.product_in_order.where(F.col("order_id").isNotNull())
             .select("order_id", "product_id", F.col("product_quantity").alias("quantity"))
             .join(products, "product_id")
             .groupBy("order_id")
             .agg(sorted_list(F.struct("product_id", "product_name", "product_code",
                                       "product_cost_price", "product_sell_price",
                                       "quantity")).alias("products")))
    cust = t.customers.select(F.col("id").alias("_cid"),
                              F.col("name").alias("customer_name"),
                              F.col("address").alias("customer_address"),
                              F.col("contact_no").alias("customer_phone"))
    sup = t.suppliers.select(F.col("id").alias("_sid"), F.col("name").alias("supplier_name"))
    orders = (t.trade_orders.select(
        F.col("id").alias("o_id"), "customer_id", "supplier_id", "ordertype",
        "sub_total", "order_status", "total_amount", "discount_type",
        "discount_amount", "gst_amount", F.col("created_at").alias("order_created_at"),
        F.col("updated_at").alias("order_updated_at"))
        .join(cust, F.col("customer_id") == F.col("_cid"), "left")
        .join(sup, F.col("supplier_id") == F.col("_sid"), "left")
        .join(lines, F.col("o_id") == F.col("order_id"), "left"))
    entry = F.struct(F.col("o_id").alias("order_id"), "customer_id", "supplier_id",
                     "ordertype", "sub_total", "order_status", "customer_name",
                     "customer_address", "customer_phone", "supplier_name",
                     "total_amount", "discount_type", "discount_amount", "gst_amount",
                     "order_created_at", "order_updated_at", "products")
    per_invoice = (t.order_in_invoices.where(F.col("invoice_id").isNotNull())
                   .select("invoice_id", F.col("order_id").alias("link_order_id"))
                   .join(orders, F.col("link_order_id") == F.col("o_id"), "left")
                   .groupBy("invoice_id")
                   .agg(sorted_list(entry).alias("orders")))
    return (t.invoices.select(F.col("id").alias("invoice_id"), "receipt_no",
                              "bill_to_address", "ship_to_address", "due_date",
                              "status", "created_at", "updated_at")
            .join(per_invoice, "invoice_id", "left"))


# --------------------------------------------------------------------------
# Account statements
# --------------------------------------------------------------------------

DEFAULT_STATEMENT_STATUS = "Unpaid"
DEFAULT_STATEMENT_FROM = dt.date(2024, 1, 1)
DEFAULT_STATEMENT_TO = dt.date(2025, 12, 31)


def statements(spark: SparkSession, source, order_type: str = DEFAULT_ORDER_TYPE,
               status: str = DEFAULT_STATEMENT_STATUS,
               date_from: dt.date = DEFAULT_STATEMENT_FROM,
               date_to: dt.date = DEFAULT_STATEMENT_TO) -> DataFrame:
    """Statements of every party of ``order_type``: per (party, invoice) with
    the invoice status exactly ``status`` and due date in [from, to], the
    invoice head and the list of the party's orders on it.

    The party is the order's customer id (customer statements) or supplier
    id (supplier statements). Filters on status and due date reach the
    invoice scan; the grouping key is (party, invoice), so a hot party is
    spread over its many invoices.
    """
    t = as_tables(spark, source)
    party = "customer_id" if order_type == "customer" else "supplier_id"
    invoices = (t.invoices
                .where((F.col("status") == status)
                       & F.col("due_date").between(F.lit(date_from), F.lit(date_to)))
                .select(F.col("id").alias("invoice_id"), "bill_to_address",
                        "ship_to_address", "due_date",
                        F.col("status").alias("invoice_status"),
                        F.col("created_at").alias("invoice_created_at")))
    orders = (t.trade_orders
              .where((F.col("ordertype") == order_type) & F.col(party).isNotNull())
              .select(F.col("id").alias("order_id"), F.col(party).alias("party_id"),
                      F.col("ordertype").alias("order_type"),
                      F.col("sub_total").alias("order_sub_total"), "order_status",
                      F.col("total_amount").alias("order_total_amount"),
                      F.col("gst_amount").alias("order_gst_amount"),
                      F.col("discount_type").alias("order_discount_type"),
                      F.col("discount_amount").alias("order_discount_amount")))
    links = t.order_in_invoices.select("invoice_id", "order_id")
    entry = F.struct("order_id", "order_type", "order_sub_total", "order_status",
                     "order_total_amount", "order_gst_amount", "order_discount_type",
                     "order_discount_amount")
    # Group on the narrow key (party, invoice) and attach the invoice head
    # afterwards, so the wide address texts are not shuffled per order.
    per_invoice = (links.join(invoices.select("invoice_id"), "invoice_id", "left_semi")
                   .join(orders, "order_id")
                   .groupBy("party_id", "invoice_id")
                   .agg(sorted_list(entry).alias("orders")))
    return (per_invoice.join(invoices, "invoice_id")
            .select("party_id", "invoice_id", "bill_to_address", "ship_to_address",
                    "due_date", "invoice_status", "invoice_created_at", "orders",
                    F.lit(order_type).alias("party_type")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

INVOICE_LIST_SQL = f"""
WITH typed AS (
  SELECT l.invoice_id,
         list({{'order_id': o.id, 'customer_id': o.customer_id,
                'supplier_id': o.supplier_id, 'ordertype': o.ordertype,
                'sub_total': o.sub_total, 'order_status': o.order_status,
                'customer_name': c.name, 'supplier_name': s.name,
                'total_amount': o.total_amount}}
              ORDER BY o.id, o.customer_id NULLS FIRST, o.supplier_id NULLS FIRST,
                       o.ordertype NULLS FIRST, o.sub_total NULLS FIRST,
                       o.order_status NULLS FIRST, c.name NULLS FIRST,
                       s.name NULLS FIRST, o.total_amount NULLS FIRST) AS orders
  FROM order_in_invoices l JOIN trade_orders o ON o.id = l.order_id
       LEFT JOIN customers c ON c.id = o.customer_id
       LEFT JOIN suppliers s ON s.id = o.supplier_id
  WHERE o.ordertype = '{DEFAULT_ORDER_TYPE}' AND l.invoice_id IS NOT NULL
  GROUP BY l.invoice_id),
pr AS (
  SELECT l.invoice_id,
         list({{'product_id': p.id, 'product_name': p.name,
                'product_cost_price': p.cost_price, 'product_sell_price': p.sell_price,
                'quantity': pio.product_quantity}}
              ORDER BY p.id NULLS FIRST, p.name NULLS FIRST, p.cost_price NULLS FIRST,
                       p.sell_price NULLS FIRST, pio.product_quantity NULLS FIRST) AS products
  FROM order_in_invoices l
       LEFT JOIN product_in_order pio ON pio.order_id = l.order_id
       LEFT JOIN products p ON p.id = pio.product_id
  WHERE l.invoice_id IS NOT NULL
  GROUP BY l.invoice_id)
SELECT i.id, i.receipt_no, i.due_date, i.status, i.created_at, typed.orders, pr.products,
       row_number() OVER (ORDER BY i.created_at DESC NULLS FIRST, i.id) AS position
FROM invoices i JOIN typed ON typed.invoice_id = i.id LEFT JOIN pr ON pr.invoice_id = i.id
"""

INVOICE_TOTAL_SQL = f"""
SELECT count(*) AS total FROM invoices i
WHERE EXISTS (SELECT 1 FROM order_in_invoices l JOIN trade_orders o ON o.id = l.order_id
              WHERE l.invoice_id = i.id AND o.ordertype = '{DEFAULT_ORDER_TYPE}')
"""

INVOICE_SEARCH_SQL = f"""
WITH c AS (SELECT l.invoice_id, count(*) AS order_count
           FROM order_in_invoices l JOIN trade_orders o ON o.id = l.order_id
           WHERE o.ordertype = '{DEFAULT_ORDER_TYPE}' GROUP BY l.invoice_id)
SELECT i.id, i.status, i.created_at, c.order_count,
       row_number() OVER (ORDER BY i.created_at DESC NULLS FIRST, i.id) AS position
FROM invoices i JOIN c ON c.invoice_id = i.id
WHERE CAST(i.id AS VARCHAR) ILIKE '%{DEFAULT_INVOICE_TEXT}%'
"""

STATEMENTS_SQL = f"""
WITH i AS (SELECT * FROM invoices
           WHERE status = '{DEFAULT_STATEMENT_STATUS}'
             AND due_date BETWEEN DATE '{DEFAULT_STATEMENT_FROM}' AND DATE '{DEFAULT_STATEMENT_TO}'),
r AS (SELECT o.customer_id AS party_id, l.invoice_id,
             list({{'order_id': o.id, 'order_type': o.ordertype, 'order_sub_total': o.sub_total,
                    'order_status': o.order_status, 'order_total_amount': o.total_amount,
                    'order_gst_amount': o.gst_amount, 'order_discount_type': o.discount_type,
                    'order_discount_amount': o.discount_amount}}
                  ORDER BY o.id, o.ordertype NULLS FIRST, o.sub_total NULLS FIRST,
                           o.order_status NULLS FIRST, o.total_amount NULLS FIRST,
                           o.gst_amount NULLS FIRST, o.discount_type NULLS FIRST,
                           o.discount_amount NULLS FIRST) AS orders
      FROM order_in_invoices l JOIN trade_orders o ON o.id = l.order_id
      WHERE l.invoice_id IN (SELECT id FROM i)
        AND o.ordertype = '{DEFAULT_ORDER_TYPE}' AND o.customer_id IS NOT NULL
      GROUP BY 1, 2)
SELECT r.party_id, r.invoice_id, i.bill_to_address, i.ship_to_address, i.due_date,
       i.status AS invoice_status, i.created_at AS invoice_created_at, r.orders,
       '{DEFAULT_ORDER_TYPE}' AS party_type
FROM r JOIN i ON i.id = r.invoice_id
"""

INVOICE_DOCUMENT_SQL = """
WITH pl AS (
  SELECT l.order_id,
         list({'product_id': p.id, 'product_name': p.name, 'product_code': p.code,
               'product_cost_price': p.cost_price, 'product_sell_price': p.sell_price,
               'quantity': l.product_quantity}
              ORDER BY p.id, p.name NULLS FIRST, p.code NULLS FIRST, p.cost_price NULLS FIRST,
                       p.sell_price NULLS FIRST, l.product_quantity NULLS FIRST) AS products
  FROM product_in_order l JOIN products p ON p.id = l.product_id
  WHERE l.order_id IS NOT NULL GROUP BY l.order_id),
e AS (
  SELECT k.invoice_id,
         {'order_id': o.id, 'customer_id': o.customer_id, 'supplier_id': o.supplier_id,
          'ordertype': o.ordertype, 'sub_total': o.sub_total, 'order_status': o.order_status,
          'customer_name': c.name, 'customer_address': c.address, 'customer_phone': c.contact_no,
          'supplier_name': s.name, 'total_amount': o.total_amount,
          'discount_type': o.discount_type, 'discount_amount': o.discount_amount,
          'gst_amount': o.gst_amount, 'order_created_at': o.created_at,
          'order_updated_at': o.updated_at, 'products': pl.products} AS entry,
         o.id AS oid, o.customer_id AS cid, o.supplier_id AS sid, o.ordertype AS typ,
         o.sub_total AS st, o.order_status AS os, c.name AS cn, c.address AS ca,
         c.contact_no AS cp, s.name AS sn, o.total_amount AS ta, o.discount_type AS dt,
         o.discount_amount AS da, o.gst_amount AS ga, o.created_at AS ct, o.updated_at AS ut
  FROM order_in_invoices k
  LEFT JOIN trade_orders o ON o.id = k.order_id
  LEFT JOIN customers c ON c.id = o.customer_id
  LEFT JOIN suppliers s ON s.id = o.supplier_id
  LEFT JOIN pl ON pl.order_id = o.id
  WHERE k.invoice_id IS NOT NULL),
g AS (SELECT invoice_id,
             list(entry ORDER BY oid NULLS FIRST, cid NULLS FIRST, sid NULLS FIRST,
                  typ NULLS FIRST, st NULLS FIRST, os NULLS FIRST, cn NULLS FIRST,
                  ca NULLS FIRST, cp NULLS FIRST, sn NULLS FIRST, ta NULLS FIRST,
                  dt NULLS FIRST, da NULLS FIRST, ga NULLS FIRST, ct NULLS FIRST,
                  ut NULLS FIRST) AS orders
      FROM e GROUP BY invoice_id)
SELECT i.id AS invoice_id, i.receipt_no, i.bill_to_address, i.ship_to_address, i.due_date,
       i.status, i.created_at, i.updated_at, g.orders
FROM invoices i LEFT JOIN g ON g.invoice_id = i.id
"""

"""Reports for bookkeeping and purchasing: open invoices by age, monthly GST,
products to reorder, entries made twice, and the order-line fact table.

Each report aggregates on the narrowest key first and joins names and other
wide columns to the totals.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import Tables, as_tables

AS_OF = "2026-01-01"
#: Columns of the ageing view with the days overdue that they start and end at.
AGE_BUCKETS = (("not_due", None, 0), ("days_1_30", 1, 30), ("days_31_60", 31, 60),
               ("days_61_90", 61, 90), ("days_over_90", 91, None))


def _party_id() -> Column:
    """The party an order belongs to by its type; NULL for other types."""
    return (F.when(F.col("ordertype") == "customer", F.col("customer_id"))
            .when(F.col("ordertype") == "supplier", F.col("supplier_id")))


def _party_names(t: Tables) -> DataFrame:
    """(party_type, party_id, party_name) of all customers and suppliers."""
    return t.customers.select(
        F.lit("customer").alias("party_type"), F.col("id").alias("party_id"),
        F.col("name").alias("party_name")).unionByName(t.suppliers.select(
            F.lit("supplier").alias("party_type"), F.col("id").alias("party_id"),
            F.col("name").alias("party_name")))


def party_invoice_exposure(spark: SparkSession, source, as_of: str = AS_OF) -> DataFrame:
    """Per customer and supplier, the amount on open invoices by days overdue.

    Every pair of an open invoice and an order on it counts once with the
    order's full amount, so an order on two open invoices counts on both.
    """
    t = as_tables(spark, source)
    open_invoices = (t.invoices.where(F.col("status").isin("Unpaid", "Partial"))
                     .select(F.col("id").alias("invoice_id"), "due_date"))
    orders = (t.trade_orders.withColumn("party_id", _party_id())
              .where(F.col("party_id").isNotNull())
              .select(F.col("id").alias("order_id"), F.col("ordertype").alias("party_type"),
                      "party_id", "total_amount"))
    pairs = t.order_in_invoices.select("invoice_id", "order_id").join(
        open_invoices, "invoice_id").distinct()
    # Totals per invoice first, so invoices are counted without a distinct.
    invoices = (pairs.join(orders, "order_id")
                .groupBy("party_type", "party_id", "invoice_id", "due_date")
                .agg(F.sum("total_amount").alias("amount")))
    late = F.date_diff(F.lit(as_of).cast("date"), F.col("due_date"))

    def bucket(first: int | None, last: int | None) -> Column:
        inside = F.lit(True)
        if first is not None:
            inside &= late >= first
        if last is not None:
            inside &= late <= last
        return F.coalesce(F.sum(F.when(inside, F.col("amount"))), F.lit(0)).cast("decimal(38,3)")

    totals = invoices.groupBy("party_type", "party_id").agg(
        F.count("*").alias("invoice_count"),
        *(bucket(first, last).alias(name) for name, first, last in AGE_BUCKETS),
        F.sum("amount").cast("decimal(38,3)").alias("total"))
    return totals.join(_party_names(t), ["party_type", "party_id"], "left").select(
        "party_type", "party_id", "party_name", "invoice_count",
        *(name for name, _, _ in AGE_BUCKETS), "total")


def monthly_gst_report(spark: SparkSession, source) -> DataFrame:
    """Sales, purchases and their GST per calendar month, with the net GST owed.

    Cancelled orders and orders without status don't count; orders without
    date share one row.
    """
    t = as_tables(spark, source)
    orders = t.trade_orders.where((F.col("order_status") != "cancel")
                                  & F.col("ordertype").isin("customer", "supplier"))

    def of(kind: str, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("ordertype") == kind, F.col(column))),
                          F.lit(0)).cast("decimal(38,3)")

    months = orders.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count_if(F.col("ordertype") == "customer").alias("sales_orders"),
        of("customer", "total_amount").alias("sales_total"),
        of("customer", "gst_amount").alias("output_gst"),
        F.count_if(F.col("ordertype") == "supplier").alias("purchase_orders"),
        of("supplier", "total_amount").alias("purchase_total"),
        of("supplier", "gst_amount").alias("input_gst"))
    return months.withColumn(
        "net_gst", (F.col("output_gst") - F.col("input_gst")).cast("decimal(38,3)"))


def reorder_report(spark: SparkSession, source, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """How long each product's stock lasts at its rate of sale over the last
    ``days`` days, and the supplier order that brought it last."""
    t = as_tables(spark, source)
    end = F.lit(as_of).cast("timestamp_ntz")
    orders = (t.trade_orders
              .where((F.col("order_status") != "cancel") & (F.col("created_at") < end)
                     & F.col("ordertype").isin("customer", "supplier"))
              .select(F.col("id").alias("order_id"), "ordertype", "supplier_id", "created_at"))
    recent = ((F.col("ordertype") == "customer")
              & (F.col("created_at") >= end - F.make_dt_interval(F.lit(days))))
    delivery = F.when((F.col("ordertype") == "supplier") & F.col("supplier_id").isNotNull(),
                      F.struct("created_at", "order_id", "supplier_id"))
    moved = (t.product_in_order.where(F.col("product_id").isNotNull())
             .select("product_id", "order_id", "product_quantity").join(orders, "order_id")
             .groupBy(F.col("product_id").alias("id"))
             .agg(F.sum(F.when(recent, F.col("product_quantity"))).alias("sold"),
                  F.max(delivery).alias("last")))
    suppliers = t.suppliers.select(F.col("id").alias("last_supplier_id"),
                                   F.col("name").alias("supplier_name"))
    return (t.products.where(F.col("status") != "trash").select("id", "name", "quantity")
            .join(moved, "id", "left")
            .withColumn("units_sold", F.coalesce("sold", F.lit(0)).cast("bigint"))
            .withColumn("last_supplier_id", F.col("last.supplier_id"))
            .join(suppliers, "last_supplier_id", "left")
            .select("id", "name", "quantity", "units_sold",
                    F.when(F.col("units_sold") > 0, F.col("quantity").cast("double") * days
                           / F.col("units_sold")).alias("days_cover"),
                    F.col("last.order_id").alias("last_order_id"), "last_supplier_id",
                    "supplier_name"))


def entered_again(rows: DataFrame, label: str) -> DataFrame:
    """Rows of a table that share their ``label`` with another row: (id, label,
    keep_id, group_size). ``keep_id`` is the smallest id of the group.

    Labels are equal if they differ in case and white space alone.
    """
    named = (rows.select("id", F.col(label).alias("label"), F.trim(F.regexp_replace(
        F.lower(label), r"\s+", " ")).alias("key")).where("key <> ''"))
    groups = (named.groupBy("key").agg(F.min("id").alias("keep_id"),
                                       F.count("*").alias("group_size"))
              .where("group_size > 1"))
    return named.join(groups, "key").drop("key")


def duplicate_entities(spark: SparkSession, source) -> DataFrame:
    """Customers, suppliers and products entered more than once, the smallest
    id of each group, and how many orders or lines use each entry.

    Names (codes of products) are equal if they differ in case and white
    space alone.
    """
    t = as_tables(spark, source)
    sources = [("customer", t.customers, "name", t.trade_orders, "customer_id"),
               ("supplier", t.suppliers, "name", t.trade_orders, "supplier_id"),
               ("product", t.products, "code", t.product_in_order, "product_id")]
    found = None
    for entity, rows, label, facts, column in sources:
        uses = (facts.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id"))
                .agg(F.count("*").alias("uses")))
        part = entered_again(rows, label).join(uses, "id", "left").select(
            F.lit(entity).alias("entity"), "id", "label", "keep_id", "group_size",
            F.coalesce("uses", F.lit(0)).cast("bigint").alias("uses"))
        found = part if found is None else found.unionByName(part)
    return found


def order_line_facts(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write the fact table of order lines, divided by order month, and return it.

    Every line keeps its row; what belongs to a missing order or product is NULL.
    """
    t = as_tables(spark, source)
    linked = (t.order_in_invoices.where(F.col("order_id").isNotNull())
              .select("order_id", F.lit(True).alias("linked")).distinct())
    orders = (t.trade_orders.select(
        F.col("id").alias("order_id"), "ordertype", _party_id().alias("party_id"),
        F.trunc(F.to_date("created_at"), "month").alias("order_month"),
        F.coalesce(F.col("order_status") == "cancel", F.lit(False)).alias("cancelled"),
        F.col("customer_id").isNotNull().alias("at_sell_price"))
        .join(linked, "order_id", "left")
        .withColumn("invoiced", F.coalesce("linked", F.lit(False)))
        .join(_party_names(t).withColumnRenamed("party_type", "ordertype"),
              ["ordertype", "party_id"], "left"))
    products = t.products.select(F.col("id").alias("product_id"),
                                 F.col("name").alias("product_name"), "sell_price", "cost_price")
    lines = (t.product_in_order.select(F.col("id").alias("line_id"), "order_id", "product_id",
                                       F.col("product_quantity").alias("quantity"))
             .join(orders, "order_id", "left").join(products, "product_id", "left")
             .withColumn("unit_price", F.when(F.col("at_sell_price"), F.col("sell_price"))
                         .when(~F.col("at_sell_price"), F.col("cost_price"))))
    facts = lines.select(
        "line_id", "order_id", "product_id", "product_name", "ordertype", "party_id",
        "party_name", "order_month", "cancelled", "invoiced", "quantity", "unit_price",
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(19,0)"))
        .cast("decimal(38,0)").alias("amount"))
    path = os.path.join(out or work_dir(spark, "order_line_facts"), "order_line_facts")
    # Rebalancing gathers a month in few files and splits months that are large.
    (facts.hint("rebalance", "order_month").write.mode("errorifexists")
     .partitionBy("order_month").parquet(path))
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


PARTY_INVOICE_EXPOSURE_SQL = """
WITH p AS (SELECT DISTINCT l.invoice_id, l.order_id, date '2026-01-01' - i.due_date AS late
           FROM order_in_invoices l JOIN invoices i ON i.id = l.invoice_id
           WHERE i.status IN ('Unpaid', 'Partial')),
o AS (SELECT id, ordertype AS party_type, total_amount,
             CASE WHEN ordertype = 'customer' THEN customer_id ELSE supplier_id END AS party_id
      FROM trade_orders WHERE ordertype IN ('customer', 'supplier'))
SELECT party_type, party_id,
       CASE WHEN party_type = 'customer' THEN (SELECT name FROM customers c WHERE c.id = party_id)
            ELSE (SELECT name FROM suppliers s WHERE s.id = party_id) END AS party_name,
       count(DISTINCT invoice_id) AS invoice_count,
       coalesce(sum(total_amount) FILTER (WHERE late <= 0), 0) AS not_due,
       coalesce(sum(total_amount) FILTER (WHERE late BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(total_amount) FILTER (WHERE late BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(total_amount) FILTER (WHERE late BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(total_amount) FILTER (WHERE late > 90), 0) AS days_over_90,
       sum(total_amount) AS total
FROM p JOIN o ON o.id = p.order_id WHERE party_id IS NOT NULL GROUP BY party_type, party_id
"""

MONTHLY_GST_REPORT_SQL = """
WITH o AS (SELECT date_trunc('month', created_at)::DATE AS month, ordertype = 'customer' AS sale,
                  total_amount, gst_amount
           FROM trade_orders
           WHERE order_status <> 'cancel' AND ordertype IN ('customer', 'supplier'))
SELECT month, count(*) FILTER (WHERE sale) AS sales_orders,
       coalesce(sum(total_amount) FILTER (WHERE sale), 0) AS sales_total,
       coalesce(sum(gst_amount) FILTER (WHERE sale), 0) AS output_gst,
       count(*) FILTER (WHERE NOT sale) AS purchase_orders,
       coalesce(sum(total_amount) FILTER (WHERE NOT sale), 0) AS purchase_total,
       coalesce(sum(gst_amount) FILTER (WHERE NOT sale), 0) AS input_gst,
       sum(CASE WHEN sale THEN gst_amount ELSE -gst_amount END) AS net_gst
FROM o GROUP BY month
"""

REORDER_REPORT_SQL = """
WITH l AS (SELECT p.product_id, p.product_quantity, o.*
           FROM product_in_order p JOIN trade_orders o ON o.id = p.order_id
           WHERE o.order_status <> 'cancel' AND o.created_at < TIMESTAMP '2026-01-01'),
s AS (SELECT product_id, sum(product_quantity) AS n FROM l
      WHERE ordertype = 'customer' AND created_at >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY
      GROUP BY product_id),
d AS (SELECT product_id, id AS order_id, supplier_id FROM l
      WHERE ordertype = 'supplier' AND supplier_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) = 1)
SELECT p.id, p.name, p.quantity, coalesce(s.n, 0)::BIGINT AS units_sold,
       CASE WHEN s.n > 0 THEN p.quantity::DOUBLE * 90 / s.n::BIGINT END AS days_cover,
       d.order_id AS last_order_id, d.supplier_id AS last_supplier_id, u.name AS supplier_name
FROM products p LEFT JOIN s ON s.product_id = p.id LEFT JOIN d ON d.product_id = p.id
LEFT JOIN suppliers u ON u.id = d.supplier_id
WHERE p.status <> 'trash'
"""

DUPLICATE_ENTITIES_SQL = r"""
WITH e AS (
  SELECT 'customer' AS entity, id, name AS label,
         (SELECT count(*) FROM trade_orders o WHERE o.customer_id = c.id) AS uses FROM customers c
  UNION ALL SELECT 'supplier', id, name,
         (SELECT count(*) FROM trade_orders o WHERE o.supplier_id = s.id) FROM suppliers s
  UNION ALL SELECT 'product', id, code,
         (SELECT count(*) FROM product_in_order l WHERE l.product_id = p.id) FROM products p),
k AS (SELECT *, trim(regexp_replace(lower(label), '\s+', ' ', 'g')) AS key FROM e)
SELECT entity, id, label, min(id) OVER w AS keep_id, count(*) OVER w AS group_size, uses
FROM k WHERE key <> '' WINDOW w AS (PARTITION BY entity, key)
QUALIFY count(*) OVER w > 1
"""

ORDER_LINE_FACTS_SQL = """
SELECT l.id AS line_id, l.order_id, l.product_id, p.name AS product_name, o.ordertype,
       CASE o.ordertype WHEN 'customer' THEN o.customer_id WHEN 'supplier' THEN o.supplier_id
       END AS party_id,
       CASE o.ordertype WHEN 'customer' THEN c.name WHEN 'supplier' THEN s.name END AS party_name,
       date_trunc('month', o.created_at)::DATE AS order_month,
       CASE WHEN o.id IS NOT NULL THEN coalesce(o.order_status = 'cancel', FALSE) END AS cancelled,
       CASE WHEN o.id IS NOT NULL THEN EXISTS (SELECT 1 FROM order_in_invoices i
                                               WHERE i.order_id = o.id) END AS invoiced,
       l.product_quantity AS quantity,
       CASE WHEN o.customer_id IS NOT NULL THEN p.sell_price
            WHEN o.id IS NOT NULL THEN p.cost_price END AS unit_price,
       l.product_quantity::HUGEINT * CASE WHEN o.customer_id IS NOT NULL THEN p.sell_price
            WHEN o.id IS NOT NULL THEN p.cost_price END AS amount
FROM product_in_order l LEFT JOIN trade_orders o ON o.id = l.order_id
LEFT JOIN products p ON p.id = l.product_id
LEFT JOIN customers c ON c.id = o.customer_id LEFT JOIN suppliers s ON s.id = o.supplier_id
"""

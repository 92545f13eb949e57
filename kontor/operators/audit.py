"""Data-quality reports over the dump and the request log.

The database declared keys, NOT NULL columns, lengths and foreign keys, but
the dump was taken table by table, so rows can break them. These reports
find the breaks: per-table checks are single-pass aggregates (``count_if``
per rule), key duplicates one aggregate per table, and dangling foreign keys
one anti join of bare keys per declared key.
"""

from __future__ import annotations

import os


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import DUMP_TABLES, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, key_column
from ..sources.requests import first_copies, route_of
from ..session import checkpoint_root, work_dir
from ..sources.tables import Tables, as_tables

AUDIT_COLUMNS = ["table_name", "rule", "column_name", "violations"]


def _repeated_ids(t: Tables) -> DataFrame:
    """(table_name, id) of every id held by more than one row, for all keyed
    tables in one job; ids are aggregated per table (8 bytes per row are
    shuffled, not whole rows) and the small result is checkpointed."""
    parts = [t.get(table).where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
             .select(F.lit(table).alias("table_name"), "id")
             for table in DUMP_TABLES if key_column(table)]
    checkpoint_root(t.spark)
    return _union_all(parts).checkpoint(eager=True)


def _table_violations(t: Tables, table: str, repeated: DataFrame) -> DataFrame:
    """Offending rows of one table for not_null, too_long and pk_duplicate.

    NULL and length checks flag rows in one pass and serialise only flagged
    rows. Rows of repeated ids are found with a semi join, whose kind adaptive
    execution chooses by the real number of such ids.
    """
    df = t.get(table)
    key = key_column(table)
    checks = []
    for c in ((key,) if key else ()) + NOT_NULL[table]:
        checks.append(("not_null", c, F.col(c).isNull()))
    for c, n in MAX_LENGTH.get(table, {}).items():
        checks.append(("too_long", c, F.char_length(c) > n))
    row_json = F.to_json(F.struct(*df.columns)).alias("row")
    broken = F.filter(F.array(*[F.when(cond, F.struct(F.lit(r).alias("rule"),
                                                      F.lit(c).alias("column_name")))
                                for r, c, cond in checks]), lambda x: x.isNotNull())
    flagged = (df.withColumn("_broken", broken).where(F.size("_broken") > 0)
               .select(F.explode("_broken").alias("b"), row_json)
               .select(F.lit(table).alias("table_name"), "b.rule", "b.column_name", "row"))
    if not key:
        return flagged
    ids = repeated.where(F.col("table_name") == table).select(key)
    duplicates = (df.join(ids, key, "left_semi")
                  .select(F.lit(table).alias("table_name"), F.lit("pk_duplicate").alias("rule"),
                          F.lit(key).alias("column_name"), row_json))
    return flagged.unionByName(duplicates)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    """Union in a balanced tree, so the plan is analysed O(n log n) times."""
    while len(parts) > 1:
        parts = [parts[i].unionByName(parts[i + 1]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def _dangling_keys(t: Tables) -> DataFrame:
    """(table_name, column_name, key) of every non-NULL foreign key value that
    matches no parent id. Only keys are shuffled; the result is written once,
    so that the planner knows how few there are when it fetches their rows."""
    parts = []
    for (table, column), parent in FOREIGN_KEYS.items():
        keys = t.get(table).select(F.col(column).alias("key")).where("key IS NOT NULL").distinct()
        parts.append(keys.join(t.get(parent).select(F.col("id").alias("key")), "key", "left_anti")
                     .select(F.lit(table).alias("table_name"),
                             F.lit(column).alias("column_name"), "key"))
    found = _union_all(parts)
    path = os.path.join(work_dir(t.spark, "dangling_keys"), "keys")
    found.write.parquet(path)
    return t.spark.read.schema(found.schema).parquet(path)


def _dangling(t: Tables, table: str, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` holds one of the dangling ``keys``."""
    df = t.get(table)
    gone = keys.where((F.col("table_name") == table) & (F.col("column_name") == column))
    return (df.join(gone.select(F.col("key").alias("_ref")), F.col(column) == F.col("_ref"),
                    "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit("fk_orphan").alias("rule"),
                    F.lit(column).alias("column_name"),
                    F.to_json(F.struct(*df.columns)).alias("row")))


def integrity_violations(spark: SparkSession, source) -> DataFrame:
    """Every offending row of the dump: table_name, rule, column_name and the
    row as JSON text; rules are pk_duplicate, not_null, fk_orphan, too_long."""
    t = as_tables(spark, source)
    repeated = _repeated_ids(t)
    parts = [_table_violations(t, table, repeated) for table in DUMP_TABLES]
    keys = _dangling_keys(t)
    parts += [_dangling(t, table, column, keys) for table, column in FOREIGN_KEYS]
    return _union_all(parts)


def integrity_audit(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write the offending rows (partitioned by table) and report, per
    (table, rule, column) with violations, the number of rows breaking it,
    counted from what was written."""
    folder = out or work_dir(spark, "integrity_audit")
    path = os.path.join(folder, "violations")
    violations = integrity_violations(spark, source)
    violations.write.mode("errorifexists").partitionBy("table_name").parquet(path)
    # Tables without violations leave no file to take the schema from.
    return (spark.read.schema(violations.schema).parquet(path)
            .groupBy("table_name", "rule", "column_name")
            .agg(F.count(F.lit(1)).alias("violations")))


def receipt_no_collisions(spark: SparkSession, source) -> DataFrame:
    """Receipt numbers held by two or more invoices, with the invoice ids.

    Numbers are counted first (partial aggregation), and ids are collected
    only for the numbers that collide.
    """
    t = as_tables(spark, source)
    inv = t.invoices.where(F.col("receipt_no").isNotNull()).select("receipt_no", "id")
    shared = (inv.groupBy("receipt_no").agg(F.count(F.lit(1)).alias("invoices"))
              .where(F.col("invoices") >= 2))
    return (inv.join(shared.select("receipt_no"), "receipt_no", "left_semi")
            .groupBy("receipt_no")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sort_array(F.collect_list("id")).alias("invoice_ids")))


def invoice_link_anomalies(spark: SparkSession, source) -> DataFrame:
    """Invoices whose links repeat an order, point at missing orders, or mix
    customer and supplier orders.

    Links are reduced to one row per (invoice, order) first, then per invoice.
    """
    t = as_tables(spark, source)
    orders = t.trade_orders.select(F.col("id").alias("order_id"), "ordertype",
                                   F.lit(True).alias("exists"))
    links = (t.order_in_invoices.where(F.col("invoice_id").isNotNull())
             .select("invoice_id", "order_id")
             .join(t.invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi"))
    per_pair = (links.groupBy("invoice_id", "order_id")
                .agg(F.count(F.lit(1)).alias("n"))
                .join(orders, "order_id", "left"))
    exists = F.coalesce(F.col("exists"), F.lit(False))
    per_invoice = per_pair.groupBy("invoice_id").agg(
        F.sum("n").cast("bigint").alias("links"),
        F.count("order_id").alias("distinct_orders"),
        F.sum(F.when(F.col("order_id").isNotNull() & ~exists, F.col("n")).otherwise(0))
        .cast("bigint").alias("missing_orders"),
        F.count_if(exists & (F.col("ordertype") == "customer")).alias("customer_orders"),
        F.count_if(exists & (F.col("ordertype") == "supplier")).alias("supplier_orders"))
    return (per_invoice
            .withColumn("repeated_links", F.col("links") - F.col("distinct_orders"))
            .where((F.col("repeated_links") > 0) | (F.col("missing_orders") > 0)
                   | ((F.col("customer_orders") > 0) & (F.col("supplier_orders") > 0)))
            .select("invoice_id", "links", "repeated_links", "missing_orders",
                    "customer_orders", "supplier_orders"))


def order_party_consistency(spark: SparkSession, source) -> DataFrame:
    """Orders whose type and party columns disagree, with the first problem:
    bad_type, both_parties, no_party, wrong_party, missing_party."""
    t = as_tables(spark, source)
    cust = t.customers.select(F.col("id").alias("_c"), F.lit(True).alias("_c_ok")).distinct()
    sup = t.suppliers.select(F.col("id").alias("_s"), F.lit(True).alias("_s_ok")).distinct()
    o = (t.trade_orders.select(F.col("id").alias("order_id"), "ordertype",
                               "customer_id", "supplier_id")
         .join(cust, F.col("customer_id") == F.col("_c"), "left")
         .join(sup, F.col("supplier_id") == F.col("_s"), "left"))
    typ, c, s = F.col("ordertype"), F.col("customer_id"), F.col("supplier_id")
    is_c, is_s = typ == "customer", typ == "supplier"
    problem = (F.when(typ.isNull() | ~(is_c | is_s), "bad_type")
               .when(c.isNotNull() & s.isNotNull(), "both_parties")
               .when(c.isNull() & s.isNull(), "no_party")
               .when((is_c & c.isNull()) | (is_s & s.isNull()), "wrong_party")
               .when(is_c & F.col("_c_ok").isNull(), "missing_party")
               .when(is_s & F.col("_s_ok").isNull(), "missing_party"))
    return (o.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("order_id", "ordertype", "customer_id", "supplier_id", "problem"))


def order_total_check(spark: SparkSession, source) -> DataFrame:
    """Orders whose stored sub_total or GST disagree with their lines priced
    at current product prices (sell price for customer orders, else cost)."""
    t = as_tables(spark, source)
    orders = t.trade_orders.select(F.col("id").alias("order_id"), "customer_id",
                                   "sub_total", "gst_amount", "total_amount")
    prices = t.products.select(F.col("id").alias("product_id"), "sell_price", "cost_price")
    lines = (t.product_in_order.where(F.col("order_id").isNotNull())
             .select("order_id", "product_id", "product_quantity")
             .join(prices, "product_id")
             .join(orders.select("order_id", "customer_id"), "order_id"))
    price = F.when(F.col("customer_id").isNotNull(), F.col("sell_price")).otherwise(F.col("cost_price"))
    amount = F.col("product_quantity").cast("decimal(38,0)") * price.cast("decimal(38,0)")
    totals = lines.groupBy("order_id").agg(
        F.sum(amount.cast("decimal(38,0)")).cast("decimal(38,0)").alias("line_total"))
    rate = F.lit(0.025).cast("decimal(4,3)")
    zero = F.lit(0).cast("decimal(38,0)")
    checked = (orders.join(totals, "order_id", "left")
               .withColumn("line_total", F.coalesce("line_total", zero).cast("decimal(38,0)"))
               .withColumn("expected_gst", (F.col("line_total") * rate).cast("decimal(38,3)"))
               .withColumn("expected_total",
                           (F.col("line_total") + F.col("expected_gst")).cast("decimal(38,3)")))
    return (checked.where((F.col("sub_total").cast("decimal(38,0)") != F.col("line_total"))
                          | (F.col("gst_amount") != F.col("expected_gst")))
            .select("order_id", "sub_total", "line_total", "gst_amount", "expected_gst",
                    "total_amount", "expected_total"))


def request_lateness_report(spark: SparkSession, source) -> DataFrame:
    """Per route: distinct requests, those logged over an hour late, the
    largest delay in seconds and the number of repeated rows."""
    t = as_tables(spark, source)
    log = t.write_requests
    firsts = first_copies(log)
    delay = F.floor((F.unix_micros("first_logged_at") - F.unix_micros("received_at"))
                    / F.lit(1_000_000)).cast("bigint")
    per_route = (firsts.withColumn("route", route_of(F.col("method"), F.col("path")))
                 .withColumn("delay", delay)
                 .groupBy("route")
                 .agg(F.count(F.lit(1)).alias("requests"),
                      F.count_if(F.col("delay") > 3600).alias("late_requests"),
                      F.max("delay").alias("max_delay_seconds")))
    rows = (log.groupBy(route_of(F.col("method"), F.col("path")).alias("route"))
            .agg(F.count(F.lit(1)).alias("rows")))
    return (per_route.join(rows, "route", "left")
            .withColumn("repeated_rows", F.col("rows") - F.col("requests"))
            .drop("rows"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

RECEIPT_NO_COLLISIONS_SQL = """
SELECT receipt_no, count(*) AS invoices, list(id ORDER BY id) AS invoice_ids
FROM invoices WHERE receipt_no IS NOT NULL GROUP BY receipt_no HAVING count(*) >= 2
"""

INVOICE_LINK_ANOMALIES_SQL = """
WITH l AS (SELECT l.* FROM order_in_invoices l
           WHERE l.invoice_id IN (SELECT id FROM invoices)),
a AS (
  SELECT l.invoice_id, count(*) AS links,
         count(*) - count(DISTINCT l.order_id) AS repeated_links,
         count(*) FILTER (WHERE l.order_id IS NOT NULL AND o.id IS NULL) AS missing_orders,
         count(DISTINCT o.id) FILTER (WHERE o.ordertype = 'customer') AS customer_orders,
         count(DISTINCT o.id) FILTER (WHERE o.ordertype = 'supplier') AS supplier_orders
  FROM l LEFT JOIN trade_orders o ON o.id = l.order_id
  GROUP BY l.invoice_id)
SELECT * FROM a
WHERE repeated_links > 0 OR missing_orders > 0 OR (customer_orders > 0 AND supplier_orders > 0)
"""

ORDER_PARTY_CONSISTENCY_SQL = """
SELECT o.id AS order_id, o.ordertype, o.customer_id, o.supplier_id,
  CASE
    WHEN o.ordertype IS NULL OR o.ordertype NOT IN ('customer', 'supplier') THEN 'bad_type'
    WHEN o.customer_id IS NOT NULL AND o.supplier_id IS NOT NULL THEN 'both_parties'
    WHEN o.customer_id IS NULL AND o.supplier_id IS NULL THEN 'no_party'
    WHEN (o.ordertype = 'customer' AND o.customer_id IS NULL)
      OR (o.ordertype = 'supplier' AND o.supplier_id IS NULL) THEN 'wrong_party'
    WHEN o.ordertype = 'customer' AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id) THEN 'missing_party'
    WHEN o.ordertype = 'supplier' AND NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.id = o.supplier_id) THEN 'missing_party'
  END AS problem
FROM trade_orders o
WHERE problem IS NOT NULL
"""

ORDER_TOTAL_CHECK_SQL = """
WITH lt AS (
  SELECT l.order_id,
         sum(CAST(l.product_quantity AS DECIMAL(38,0))
             * CASE WHEN o.customer_id IS NOT NULL THEN p.sell_price ELSE p.cost_price END) AS lt
  FROM product_in_order l JOIN products p ON p.id = l.product_id
       JOIN trade_orders o ON o.id = l.order_id
  GROUP BY l.order_id),
c AS (
  SELECT o.id AS order_id, o.sub_total, CAST(coalesce(lt.lt, 0) AS DECIMAL(38,0)) AS line_total,
         o.gst_amount, o.total_amount
  FROM trade_orders o LEFT JOIN lt ON lt.order_id = o.id)
SELECT order_id, sub_total, line_total, gst_amount,
       CAST(line_total * 0.025 AS DECIMAL(38,3)) AS expected_gst, total_amount,
       CAST(line_total + line_total * 0.025 AS DECIMAL(38,3)) AS expected_total
FROM c
WHERE sub_total <> line_total OR gst_amount <> CAST(line_total * 0.025 AS DECIMAL(38,3))
"""

_ROUTE_SQL = """method || ' ' || CASE
    WHEN regexp_matches(path, '^(.*/(deleteOrder|deleteInvoice|deleteCustomer|deleteSupplier|deleteProducts))(/[^/]*)?$')
    THEN regexp_extract(path, '^(.*/(deleteOrder|deleteInvoice|deleteCustomer|deleteSupplier|deleteProducts))(/[^/]*)?$', 1)
    ELSE path END"""

REQUEST_LATENESS_REPORT_SQL = f"""
WITH f AS (SELECT request_id, arg_min(received_at, logged_at) AS received_at,
                  min(logged_at) AS logged_at, arg_min(method, logged_at) AS method,
                  arg_min(path, logged_at) AS path
           FROM write_requests GROUP BY request_id),
r AS (SELECT {_ROUTE_SQL} AS route,
             CAST(floor((epoch_us(logged_at) - epoch_us(received_at)) / 1000000) AS BIGINT) AS delay
      FROM f),
n AS (SELECT {_ROUTE_SQL} AS route, count(*) AS rows FROM write_requests GROUP BY 1)
SELECT r.route, count(*) AS requests, count(*) FILTER (WHERE delay > 3600) AS late_requests,
       max(delay) AS max_delay_seconds, any_value(n.rows) - count(*) AS repeated_rows
FROM r JOIN n ON n.route = r.route GROUP BY r.route
"""


def _integrity_audit_sql() -> str:
    parts = []
    for table in DUMP_TABLES:
        key = key_column(table)
        for c in ((key,) if key else ()) + NOT_NULL[table]:
            parts.append(f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}")
        for c, n in MAX_LENGTH.get(table, {}).items():
            parts.append(f"SELECT '{table}', 'too_long', '{c}', "
                         f"count(*) FILTER (WHERE length({c}) > {n}) FROM {table}")
        if key:
            parts.append(f"SELECT '{table}', 'pk_duplicate', 'id', coalesce(sum(n), 0) FROM "
                         f"(SELECT count(*) AS n FROM {table} GROUP BY id HAVING count(*) > 1)")
    for (table, column), parent in FOREIGN_KEYS.items():
        parts.append(f"SELECT '{table}', 'fk_orphan', '{column}', count(*) FROM {table} x "
                     f"WHERE {column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} y WHERE y.id = x.{column})")
    body = "\nUNION ALL ".join(parts)
    return f"SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM ({body}) WHERE violations > 0"


INTEGRITY_AUDIT_SQL = _integrity_audit_sql()

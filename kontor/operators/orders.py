"""Order read models: lists, full documents, searches, un-invoiced orders.

Each model is built aggregate-then-join: lines are folded into one sorted
list per order (a group is one order's lines), invoice links are reduced to
one row per order (exists flag, smallest invoice id, smallest link id), and
only then joined to the order headers and party names. Joins to customers,
suppliers and products are left to the optimizer: they are broadcast when
small, and the adaptive skew-join split handles the hot walk-in customer or
supplier when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fold import fill_missing_list, sorted_list
from ..functions.ranking import newest_first, numbered
from ..functions.search import id_text, joined_words_match
from ..sources.tables import Tables, as_tables
from .products import image_lists


def line_lists(t: Tables) -> DataFrame:
    """order_id -> products: (product_id, product_quantity, created_at,
    updated_at) of each line, sorted ascending, NULL fields first."""
    return (t.product_in_order.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(sorted_list(F.struct("product_id", "product_quantity",
                                      "created_at", "updated_at")).alias("products")))


def link_facts(t: Tables, only: DataFrame | None = None) -> DataFrame:
    """order_id -> invoice_exist, invoice_id (smallest non-NULL invoice id)
    and invoice_link_id (smallest link row id), for all orders or those in
    ``only`` (a DataFrame with an ``order_id`` column)."""
    links = t.order_in_invoices.where(F.col("order_id").isNotNull())
    if only is not None:
        links = links.join(only.select("order_id"), "order_id", "left_semi")
    return (links
            .groupBy("order_id")
            .agg(F.lit(True).alias("invoice_exist"),
                 F.min("invoice_id").alias("invoice_id"),
                 F.min("id").alias("invoice_link_id")))


def _customers(t: Tables) -> DataFrame:
    return t.customers.select(F.col("id").alias("c_id"),
                              F.col("name").alias("customer_name"))


def _suppliers(t: Tables) -> DataFrame:
    return t.suppliers.select(F.col("id").alias("s_id"),
                              F.col("name").alias("supplier_name"))


def _with_parties(orders: DataFrame, t: Tables) -> DataFrame:
    """customer_id/customer_name and supplier_id/supplier_name of the matching
    party rows (NULL when the order's id matches no row)."""
    return (orders
            .join(_customers(t), F.col("customer_id") == F.col("c_id"), "left")
            .join(_suppliers(t), F.col("supplier_id") == F.col("s_id"), "left")
            .drop("customer_id", "supplier_id")
            .withColumnRenamed("c_id", "customer_id")
            .withColumnRenamed("s_id", "supplier_id"))


def order_list(spark: SparkSession, source) -> DataFrame:
    """All orders newest first with party names and their lines (10 per page,
    pages numbered from 1: page p is positions 10p-9 .. 10p)."""
    t = as_tables(spark, source)
    orders = t.trade_orders.select(F.col("id").alias("order_id"), "order_status",
                                   "total_amount", "gst_amount", "customer_id",
                                   "supplier_id", "created_at")
    rows = _with_parties(orders, t).join(line_lists(t), "order_id", "left")
    rows = fill_missing_list(rows, "products", "null_element")
    rows = rows.select("order_id", "order_status", "total_amount", "gst_amount",
                       "customer_id", "customer_name", "supplier_id", "supplier_name",
                       "created_at", "products")
    return numbered(rows, orders.select("order_id", "created_at"),
                    newest_first("created_at", "order_id"), "order_id")


def _orders_by_party(t: Tables, party: str, columns: list[str]) -> DataFrame:
    orders = (t.trade_orders.where(F.col(party).isNotNull())
              .select(F.col("id").alias("order_id"), "order_status", "ordertype",
                      "discount_type", "discount_amount", "total_amount",
                      "gst_amount", "customer_id", "supplier_id", "created_at"))
    facts = link_facts(t).drop("invoice_link_id")
    rows = (_with_parties(orders, t)
            .join(facts, "order_id", "left")
            .withColumn("invoice_exist", F.coalesce("invoice_exist", F.lit(False)))
            .join(line_lists(t), "order_id", "left"))
    rows = fill_missing_list(rows, "products", "null_element").select(*columns)
    return numbered(rows, orders.select("order_id", "created_at"),
                    newest_first("created_at", "order_id"), "order_id")


def orders_by_customer(spark: SparkSession, source) -> DataFrame:
    """Orders that carry a customer id, newest first, with lines, an invoiced
    flag and the smallest invoice id."""
    t = as_tables(spark, source)
    return _orders_by_party(t, "customer_id", [
        "order_id", "order_status", "ordertype", "discount_type", "discount_amount",
        "total_amount", "gst_amount", "customer_id", "customer_name", "supplier_id",
        "supplier_name", "created_at", "invoice_exist", "invoice_id", "products"])


def orders_by_supplier(spark: SparkSession, source) -> DataFrame:
    """Orders that carry a supplier id, newest first, with lines, an invoiced
    flag and the smallest invoice id."""
    t = as_tables(spark, source)
    return _orders_by_party(t, "supplier_id", [
        "order_id", "order_status", "ordertype", "total_amount", "gst_amount",
        "customer_id", "customer_name", "supplier_id", "supplier_name",
        "created_at", "invoice_exist", "invoice_id", "products"])


DEFAULT_ORDER_QUERY = "30012"


def _order_search(t: Tables, party: str, names: DataFrame, name_col: str,
                  q: str | None) -> DataFrame:
    orders = (t.trade_orders.where(F.col(party).isNotNull())
              .select(F.col("id").alias("order_id"), party, "order_status",
                      "total_amount", "created_at"))
    named = orders.join(names, F.col(party) == F.col("_pid"), "left").drop("_pid")
    hits = named.where(joined_words_match([id_text("order_id"), F.col(name_col)], q))
    facts = link_facts(t, only=hits).drop("invoice_link_id")
    return (hits.join(facts, "order_id", "left")
            .withColumn("invoice_exist", F.coalesce("invoice_exist", F.lit(False)))
            .select("order_id", party, name_col, "order_status", "total_amount",
                    "created_at", "invoice_exist", "invoice_id"))


def order_search_customer(spark: SparkSession, source,
                          q: str | None = DEFAULT_ORDER_QUERY) -> DataFrame:
    """Customer orders whose id text or customer name contains the words of
    ``q`` joined by commas."""
    t = as_tables(spark, source)
    names = t.customers.select(F.col("id").alias("_pid"),
                               F.col("name").alias("customer_name"))
    return _order_search(t, "customer_id", names, "customer_name", q)


def order_search_supplier(spark: SparkSession, source,
                          q: str | None = DEFAULT_ORDER_QUERY) -> DataFrame:
    """Supplier orders whose id text or supplier name contains the words of
    ``q`` joined by commas."""
    t = as_tables(spark, source)
    names = t.suppliers.select(F.col("id").alias("_pid"),
                               F.col("name").alias("supplier_name"))
    return _order_search(t, "supplier_id", names, "supplier_name", q)


def _priced_lines(t: Tables) -> DataFrame:
    products = t.products.select(F.col("id").alias("product_id"),
                                 F.col("name").alias("product_name"),
                                 F.col("cost_price").alias("product_cost_price"),
                                 F.col("sell_price").alias("product_sell_price"))
    return (t.product_in_order.where(F.col("order_id").isNotNull())
            .select("order_id", "product_id", "product_quantity")
            .join(products, "product_id", "left"))


def _uninvoiced(t: Tables, order_type: str, party: str) -> DataFrame:
    orders = (t.trade_orders
              .where((F.col("ordertype") == order_type) & F.col(party).isNotNull()
                     & F.col("order_status").isNotNull()
                     & (F.col("order_status") != "cancel"))
              .select(F.col("id").alias("order_id"), party,
                      F.col("ordertype").alias("order_type"), "total_amount",
                      "gst_amount", "sub_total", "created_at"))
    linked = t.order_in_invoices.select("order_id")
    open_orders = orders.join(linked, "order_id", "left_anti")
    lines = (_priced_lines(t)
             .join(open_orders.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("product_count"),
                  sorted_list(F.struct("product_id", "product_quantity", "product_name",
                                       "product_cost_price", "product_sell_price"))
                  .alias("products")))
    rows = open_orders.join(lines, "order_id", "left").withColumn(
        "product_count", F.coalesce("product_count", F.lit(0)).cast("bigint"))
    return fill_missing_list(rows, "products", "null_element").select(
        "order_id", party, "order_type", "total_amount", "gst_amount", "sub_total",
        "created_at", "product_count", "products")


def uninvoiced_customer(spark: SparkSession, source) -> DataFrame:
    """Per customer: customer orders not cancelled and on no invoice, with
    line count and priced lines. One customer is a filter on customer_id."""
    return _uninvoiced(as_tables(spark, source), "customer", "customer_id")


def uninvoiced_supplier(spark: SparkSession, source) -> DataFrame:
    """Per supplier: supplier orders not cancelled and on no invoice, with
    line count and priced lines. One supplier is a filter on supplier_id."""
    return _uninvoiced(as_tables(spark, source), "supplier", "supplier_id")


def order_document(spark: SparkSession, source) -> DataFrame:
    """The full document of every order: header, parties, lines enriched with
    product fields and images, the order's supplier name on each line whose
    product exists, the smallest invoice link id and the company GST rate."""
    t = as_tables(spark, source)
    first_company = t.company_data.select(F.min_by("gst_amount", "id"))
    gst_rate = first_company.scalar()
    headers = _with_parties(
        t.trade_orders.select(F.col("id").alias("order_id"),
                              F.col("ordertype").alias("order_type"), "sub_total",
                              "order_status", "customer_id", "supplier_id",
                              "total_amount", "gst_amount", "created_at"), t)
    products = (t.products.select(F.col("id").alias("product_id"),
                                  F.col("name").alias("product_name"),
                                  F.col("cost_price").alias("product_cost_price"),
                                  F.col("sell_price").alias("product_sell_price"),
                                  F.col("code").alias("product_code"))
                .join(image_lists(t).withColumnRenamed("id", "product_id"),
                      "product_id", "left")
                .withColumn("_exists", F.lit(True)))
    # The supplier name of each order, to stamp on lines whose product exists.
    order_supplier = (t.trade_orders.select(F.col("id").alias("order_id"), "supplier_id")
                      .join(_suppliers(t), F.col("supplier_id") == F.col("s_id"))
                      .select("order_id", F.col("supplier_name").alias("_osn")))
    lines = (t.product_in_order.where(F.col("order_id").isNotNull())
             .select("order_id", "product_id", F.col("product_quantity").alias("quantity"))
             .join(products, "product_id", "left")
             .join(order_supplier, "order_id", "left")
             .withColumn("product_supplier_name",
                         F.when(F.col("_exists"), F.col("_osn")))
             .groupBy("order_id")
             .agg(sorted_list(F.struct("product_id", "quantity", "product_supplier_name",
                                       "product_name", "product_cost_price",
                                       "product_sell_price", "product_code",
                                       "product_images")).alias("products")))
    links = link_facts(t).select("order_id", "invoice_link_id")
    rows = headers.join(lines, "order_id", "left").join(links, "order_id", "left")
    rows = fill_missing_list(rows, "products", "null_element")
    return rows.select("order_id", "order_type", "sub_total", "order_status",
                       "customer_id", "customer_name", "supplier_id", "supplier_name",
                       "total_amount", "gst_amount", "created_at", "products",
                       "invoice_link_id", gst_rate.alias("gst_rate"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_LINES_SQL = """
ln AS (SELECT order_id,
              list({'product_id': product_id, 'product_quantity': product_quantity,
                    'created_at': created_at, 'updated_at': updated_at}
                   ORDER BY product_id NULLS FIRST, product_quantity NULLS FIRST,
                            created_at NULLS FIRST, updated_at NULLS FIRST) AS products
       FROM product_in_order WHERE order_id IS NOT NULL GROUP BY order_id)"""

_NULL_LINE_SQL = """[{'product_id': NULL::BIGINT, 'product_quantity': NULL::INTEGER,
  'created_at': NULL::TIMESTAMP, 'updated_at': NULL::TIMESTAMPTZ}]"""

_LINKS_SQL = """
lk AS (SELECT order_id, min(invoice_id) AS invoice_id, min(id) AS link_id
       FROM order_in_invoices WHERE order_id IS NOT NULL GROUP BY order_id)"""

ORDER_LIST_SQL = f"""
WITH {_LINES_SQL}
SELECT o.id AS order_id, o.order_status, o.total_amount, o.gst_amount,
       c.id AS customer_id, c.name AS customer_name, s.id AS supplier_id,
       s.name AS supplier_name, o.created_at,
       coalesce(ln.products, {_NULL_LINE_SQL}) AS products,
       row_number() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.id) AS position
FROM trade_orders o LEFT JOIN customers c ON c.id = o.customer_id
     LEFT JOIN suppliers s ON s.id = o.supplier_id LEFT JOIN ln ON ln.order_id = o.id
"""


def _orders_by_party_sql(party: str, extra: str) -> str:
    return f"""
WITH {_LINES_SQL}, {_LINKS_SQL}
SELECT o.id AS order_id, o.order_status, o.ordertype,{extra} o.total_amount,
       o.gst_amount, c.id AS customer_id, c.name AS customer_name,
       s.id AS supplier_id, s.name AS supplier_name, o.created_at,
       lk.order_id IS NOT NULL AS invoice_exist, lk.invoice_id,
       coalesce(ln.products, {_NULL_LINE_SQL}) AS products,
       row_number() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.id) AS position
FROM trade_orders o LEFT JOIN customers c ON c.id = o.customer_id
     LEFT JOIN suppliers s ON s.id = o.supplier_id LEFT JOIN ln ON ln.order_id = o.id
     LEFT JOIN lk ON lk.order_id = o.id
WHERE o.{party} IS NOT NULL
"""


ORDERS_BY_CUSTOMER_SQL = _orders_by_party_sql(
    "customer_id", " o.discount_type, o.discount_amount,")
ORDERS_BY_SUPPLIER_SQL = _orders_by_party_sql("supplier_id", "")


def _order_search_sql(party: str, table: str, name: str) -> str:
    pattern = "%" + ",".join(DEFAULT_ORDER_QUERY.split()) + "%"
    return f"""
WITH {_LINKS_SQL}
SELECT o.id AS order_id, o.{party}, p.name AS {name}, o.order_status,
       o.total_amount, o.created_at, lk.order_id IS NOT NULL AS invoice_exist,
       lk.invoice_id
FROM trade_orders o LEFT JOIN {table} p ON p.id = o.{party}
     LEFT JOIN lk ON lk.order_id = o.id
WHERE o.{party} IS NOT NULL
  AND (CAST(o.id AS VARCHAR) ILIKE '{pattern}' OR p.name ILIKE '{pattern}')
"""


ORDER_SEARCH_CUSTOMER_SQL = _order_search_sql("customer_id", "customers", "customer_name")
ORDER_SEARCH_SUPPLIER_SQL = _order_search_sql("supplier_id", "suppliers", "supplier_name")


def _uninvoiced_sql(order_type: str, party: str) -> str:
    return f"""
WITH pl AS (
  SELECT l.order_id, count(*) AS product_count,
         list({{'product_id': l.product_id, 'product_quantity': l.product_quantity,
                'product_name': p.name, 'product_cost_price': p.cost_price,
                'product_sell_price': p.sell_price}}
              ORDER BY l.product_id NULLS FIRST, l.product_quantity NULLS FIRST,
                       p.name NULLS FIRST, p.cost_price NULLS FIRST,
                       p.sell_price NULLS FIRST) AS products
  FROM product_in_order l LEFT JOIN products p ON p.id = l.product_id
  WHERE l.order_id IS NOT NULL GROUP BY l.order_id)
SELECT o.id AS order_id, o.{party}, o.ordertype AS order_type, o.total_amount,
       o.gst_amount, o.sub_total, o.created_at,
       CAST(coalesce(pl.product_count, 0) AS BIGINT) AS product_count,
       coalesce(pl.products, [{{'product_id': NULL::BIGINT,
                'product_quantity': NULL::INTEGER, 'product_name': NULL::VARCHAR,
                'product_cost_price': NULL::BIGINT,
                'product_sell_price': NULL::BIGINT}}]) AS products
FROM trade_orders o LEFT JOIN pl ON pl.order_id = o.id
WHERE o.ordertype = '{order_type}' AND o.{party} IS NOT NULL
  AND o.order_status IS NOT NULL AND o.order_status <> 'cancel'
  AND NOT EXISTS (SELECT 1 FROM order_in_invoices x WHERE x.order_id = o.id)
"""


UNINVOICED_CUSTOMER_SQL = _uninvoiced_sql("customer", "customer_id")
UNINVOICED_SUPPLIER_SQL = _uninvoiced_sql("supplier", "supplier_id")

ORDER_DOCUMENT_SQL = """
WITH img AS (SELECT product_id, list(image_url ORDER BY image_url) AS imgs
             FROM product_images WHERE product_id IS NOT NULL GROUP BY product_id),
lk AS (SELECT order_id, min(id) AS link_id FROM order_in_invoices
       WHERE order_id IS NOT NULL GROUP BY order_id),
pl AS (
  SELECT l.order_id,
         list({'product_id': l.product_id, 'quantity': l.product_quantity,
               'product_supplier_name': CASE WHEN p.id IS NOT NULL THEN os.name END,
               'product_name': p.name, 'product_cost_price': p.cost_price,
               'product_sell_price': p.sell_price, 'product_code': p.code,
               'product_images': img.imgs}
              ORDER BY l.product_id NULLS FIRST, l.product_quantity NULLS FIRST,
                       CASE WHEN p.id IS NOT NULL THEN os.name END NULLS FIRST,
                       p.name NULLS FIRST, p.cost_price NULLS FIRST,
                       p.sell_price NULLS FIRST, p.code NULLS FIRST) AS products
  FROM product_in_order l
  LEFT JOIN products p ON p.id = l.product_id
  LEFT JOIN img ON img.product_id = p.id
  LEFT JOIN trade_orders oo ON oo.id = l.order_id
  LEFT JOIN suppliers os ON os.id = oo.supplier_id
  WHERE l.order_id IS NOT NULL GROUP BY l.order_id)
SELECT o.id AS order_id, o.ordertype AS order_type, o.sub_total, o.order_status,
       c.id AS customer_id, c.name AS customer_name, s.id AS supplier_id,
       s.name AS supplier_name, o.total_amount, o.gst_amount, o.created_at,
       coalesce(pl.products, [{'product_id': NULL::BIGINT, 'quantity': NULL::INTEGER,
                'product_supplier_name': NULL::VARCHAR, 'product_name': NULL::VARCHAR,
                'product_cost_price': NULL::BIGINT, 'product_sell_price': NULL::BIGINT,
                'product_code': NULL::VARCHAR, 'product_images': NULL::VARCHAR[]}]) AS products,
       lk.link_id AS invoice_link_id,
       (SELECT gst_amount FROM company_data ORDER BY id LIMIT 1) AS gst_rate
FROM trade_orders o LEFT JOIN customers c ON c.id = o.customer_id
     LEFT JOIN suppliers s ON s.id = o.supplier_id
     LEFT JOIN pl ON pl.order_id = o.id LEFT JOIN lk ON lk.order_id = o.id
"""

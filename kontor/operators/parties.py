"""Customer and supplier read models: roll-ups, searches, listings, pages.

Counting rules (kept exactly, because users compare the figures with the
invoices they hold):

* customers count invoice *links*: an order paired with each of its
  ``order_in_invoices`` rows and that row's invoice; an order on two invoices
  counts twice, a link repeated on one invoice counts twice;
* suppliers count *orders*: each order first takes one status, the largest
  in binary order among its linked invoices, so any 'Unpaid' beats 'Paid'.

All figures are computed for every party in one job: link pairs and orders
are aggregated per party first (partial aggregation absorbs the hot
walk-in customer), and only the per-party totals are joined to the party
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paging import after_cursor_newest_first, page_envelope
from ..functions.ranking import newest_first, numbered, oldest_first, with_position
from ..functions.search import any_word_matches, id_text
from ..sources.tables import Tables, as_tables

CUSTOMER_COLUMNS = ["id", "name", "address", "contact_no", "person_in_charge",
                    "bill_to_name", "bill_to_address", "created_at"]
COUNT_COLUMNS = ["total_orders", "total_paid_orders", "total_unpaid_orders"]


# --------------------------------------------------------------------------
# Per-party counts
# --------------------------------------------------------------------------

def _party_orders(t: Tables, party: str) -> DataFrame:
    """(order id, party id) of the orders that carry the party; ids are unique."""
    return (t.trade_orders.where(F.col(party).isNotNull())
            .select(F.col("id").alias("order_id"), F.col(party).alias("party_id")))


def customer_counts(t: Tables, only: DataFrame | None = None) -> DataFrame:
    """party_id, total_orders, total_paid_orders, total_unpaid_orders for
    every customer id that has orders (link pairs counted, see module doc).

    ``only`` (a DataFrame with an ``id`` column) restricts the work to those
    customers before anything is counted.
    """
    orders = _party_orders(t, "customer_id")
    if only is not None:
        orders = orders.join(only.select(F.col("id").alias("party_id")), "party_id", "left_semi")
    n_orders = orders.groupBy("party_id").agg(F.count(F.lit(1)).alias("total_orders"))
    links = t.order_in_invoices.select("order_id", "invoice_id")
    inv = t.invoices.select(F.col("id").alias("invoice_id"), "status")
    pairs = (orders.join(links, "order_id").join(inv, "invoice_id")
             .groupBy("party_id")
             .agg(F.count_if(F.col("status") == "Paid").alias("total_paid_orders"),
                  F.count_if(F.col("status") == "Unpaid").alias("total_unpaid_orders")))
    return n_orders.join(pairs, "party_id", "left")


def supplier_counts(t: Tables, only: DataFrame | None = None) -> DataFrame:
    """party_id and the three counts for suppliers (one status per order),
    for all suppliers or those in ``only`` (a DataFrame with an ``id`` column)."""
    orders = _party_orders(t, "supplier_id")
    links = t.order_in_invoices.select("order_id", "invoice_id")
    if only is not None:
        orders = orders.join(only.select(F.col("id").alias("party_id")), "party_id", "left_semi")
        links = links.join(orders.select("order_id"), "order_id", "left_semi")
    inv = t.invoices.select(F.col("id").alias("invoice_id"), "status")
    # One status per order: the binary-largest of its linked invoices.
    order_status = (links.join(inv, "invoice_id")
                    .groupBy("order_id").agg(F.max("status").alias("status")))
    return (orders.join(order_status, "order_id", "left")
            .groupBy("party_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(F.col("status") == "Paid").alias("total_paid_orders"),
                 F.count_if(F.col("status") == "Unpaid").alias("total_unpaid_orders")))


def _attach_counts(parties: DataFrame, counts: DataFrame) -> DataFrame:
    counts = counts.withColumnRenamed("party_id", "id")
    out = parties.join(counts, "id", "left")
    for c in COUNT_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


# --------------------------------------------------------------------------
# Roll-ups and searches
# --------------------------------------------------------------------------

def customer_rollup(spark: SparkSession, source) -> DataFrame:
    """Every customer with its order count and Paid/Unpaid link counts,
    numbered newest first (created_at DESC NULLS FIRST, id)."""
    t = as_tables(spark, source)
    rows = _attach_counts(t.customers.select(*CUSTOMER_COLUMNS), customer_counts(t))
    return numbered(rows, t.customers.select("id", "created_at"), newest_first())


def supplier_rollup(spark: SparkSession, source) -> DataFrame:
    """Every supplier with its order count and Paid/Unpaid order counts
    (one status per order), numbered newest first."""
    t = as_tables(spark, source)
    rows = _attach_counts(t.suppliers.select("id", "name", "created_at"),
                          supplier_counts(t))
    return numbered(rows, t.suppliers.select("id", "created_at"), newest_first())


DEFAULT_CUSTOMER_QUERY = "trading mart 30001"
DEFAULT_SUPPLIER_QUERY = "holdings 30000_"


def customer_search(spark: SparkSession, source,
                    q: str | None = DEFAULT_CUSTOMER_QUERY) -> DataFrame:
    """Customers whose name or id text contains any word of ``q``, with the
    roll-up counts. Only orders of the customers found are counted."""
    t = as_tables(spark, source)
    hits = (t.customers.select("id", "name", "created_at")
            .where(any_word_matches([F.col("name"), id_text()], q)))
    return _attach_counts(hits, customer_counts(t, only=hits))


def supplier_search(spark: SparkSession, source,
                    q: str | None = DEFAULT_SUPPLIER_QUERY) -> DataFrame:
    """Suppliers whose name or id text contains any word of ``q``, with the
    supplier roll-up counts."""
    t = as_tables(spark, source)
    hits = (t.suppliers.select("id", "name", "created_at")
            .where(any_word_matches([F.col("name"), id_text()], q)))
    return _attach_counts(hits, supplier_counts(t, only=hits))


def customer_rollup_keyset(spark: SparkSession, source, limit: int = 20,
                           cursor: tuple | None = None) -> DataFrame:
    """The ``limit`` roll-up rows after ``cursor`` = (created_at, id) of the
    previous page's last row; the first page without a cursor.

    The cursor turns the page into a range filter on customers followed by a
    top-k, so a deep page costs what the first one costs.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    t = as_tables(spark, source)
    customers = t.customers.select("id", "name", "created_at")
    if cursor is not None:
        customers = customers.where(
            after_cursor_newest_first("created_at", "id", cursor[0], cursor[1]))
    top = customers.orderBy(*newest_first()).limit(limit)
    return _attach_counts(top, customer_counts(t, only=top))


def customer_rollup_approx(spark: SparkSession, source) -> DataFrame:
    """The customer roll-up without positions, for very large tables.

    Order ids are unique, so a plain count gives the number of distinct
    orders: exact, and cheaper than a sketch, which would hold kilobytes for
    each customer where a count holds eight bytes.
    """
    t = as_tables(spark, source)
    counts = customer_counts(t).withColumnsRenamed(
        {"party_id": "id", "total_orders": "total_orders_est"})
    out = t.customers.select("id", "name").join(counts, "id", "left")
    for c in ["total_orders_est", "total_paid_orders", "total_unpaid_orders"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def customer_overview(spark: SparkSession, source) -> DataFrame:
    """Per customer: roll-up counts, open (uninvoiced, uncancelled customer)
    orders and the latest order time."""
    t = as_tables(spark, source)
    orders = t.trade_orders.where(F.col("customer_id").isNotNull())
    linked = t.order_in_invoices.select(F.col("order_id").alias("id")).distinct()
    open_orders = (orders.where((F.col("ordertype") == "customer")
                                & F.col("order_status").isNotNull()
                                & (F.col("order_status") != "cancel"))
                   .select("id", "customer_id")
                   .join(linked, "id", "left_anti")
                   .groupBy(F.col("customer_id").alias("id"))
                   .agg(F.count(F.lit(1)).alias("open_orders")))
    last = (orders.groupBy(F.col("customer_id").alias("id"))
            .agg(F.max("created_at").alias("last_order_at")))
    rows = _attach_counts(t.customers.select("id", "name"), customer_counts(t))
    return (rows.join(open_orders, "id", "left").join(last, "id", "left")
            .withColumn("open_orders",
                        F.coalesce(F.col("open_orders"), F.lit(0)).cast("bigint"))
            .select("id", "name", *COUNT_COLUMNS, "open_orders", "last_order_at"))


# --------------------------------------------------------------------------
# Listings
# --------------------------------------------------------------------------

def _company_row(t: Tables):
    """Scalar subqueries over the company row with the smallest id."""
    first = t.company_data.select(
        F.min_by(F.struct("company_name", "gst_amount"), F.col("id")).alias("c"))
    return (first.select(F.col("c.company_name")).scalar(),
            first.select(F.col("c.gst_amount")).scalar())


def customers_newest(spark: SparkSession, source) -> DataFrame:
    """All customers newest first, each with the company's GST rate."""
    t = as_tables(spark, source)
    _, gst = _company_row(t)
    rows = with_position(t.customers.select("id", "name", "created_at"), newest_first())
    return rows.withColumn("gst_amount", gst)


def suppliers_newest(spark: SparkSession, source) -> DataFrame:
    """All suppliers newest first, each with the company's name and GST rate."""
    t = as_tables(spark, source)
    name, gst = _company_row(t)
    rows = with_position(t.suppliers.select("id", "name", "created_at"), newest_first())
    return rows.withColumn("company_name", name).withColumn("gst_amount", gst)


DEFAULT_LOOKUP_IDS = (300000, 300001, 300001, 300002, 1)


def customer_lookup(spark: SparkSession, source,
                    ids: Sequence[int] = DEFAULT_LOOKUP_IDS) -> DataFrame:
    """Stored rows of the given customer ids, fetched in one semi join.

    The id list is a small literal table; repeats and unknown ids are
    harmless because the join is a semi join.
    """
    t = as_tables(spark, source)
    wanted = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    return t.customers.join(wanted, "id", "left_semi")


def party_counts(spark: SparkSession, source) -> DataFrame:
    """One row: number of customers and number of suppliers."""
    t = as_tables(spark, source)
    c = t.customers.select(F.count(F.lit(1))).scalar()
    s = t.suppliers.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(c.alias("total_customers"), s.alias("total_suppliers"))


def customer_page(spark: SparkSession, source, page_no: int = 1,
                  limit: int = 10) -> DataFrame:
    """One page of customers newest first, with the list total and page count."""
    t = as_tables(spark, source)
    return page_envelope(t.customers.select("id", "created_at"), newest_first(),
                         page_no, limit).select("id", "position", "total", "total_pages")


# --------------------------------------------------------------------------
# Supplier order pages
# --------------------------------------------------------------------------

def _line_counts(t: Tables) -> DataFrame:
    return (t.product_in_order.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count")))


def supplier_of_order(spark: SparkSession, source) -> DataFrame:
    """Every supplier order with its supplier's name and its line count."""
    t = as_tables(spark, source)
    orders = t.trade_orders.select(F.col("id").alias("order_id"), "supplier_id",
                                   "created_at", "total_amount")
    sup = t.suppliers.select(F.col("id").alias("supplier_id"),
                             F.col("name").alias("supplier_name"))
    return (orders.join(sup, "supplier_id")
            .join(_line_counts(t), "order_id", "left")
            .select("order_id", "supplier_id", "supplier_name", "created_at",
                    "total_amount",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")))


def supplier_order_pages(spark: SparkSession, source) -> DataFrame:
    """Every supplier's orders oldest first with line counts and positions.

    Positions per supplier come from the range-partitioned ranking, so the
    hot supplier is spread over many tasks rather than one window partition.
    Only the columns that decide the order are ranked.
    """
    t = as_tables(spark, source)
    orders = t.trade_orders.select(F.col("id").alias("order_id"), "supplier_id",
                                   "created_at", "total_amount", "order_status")
    sup = t.suppliers.select(F.col("id").alias("supplier_id"),
                             F.col("name").alias("supplier_name"))
    rows = (orders.join(sup, "supplier_id")
            .join(_line_counts(t), "order_id", "left")
            .withColumn("line_count",
                        F.coalesce("line_count", F.lit(0)).cast("bigint")))
    keys = orders.select("order_id", "supplier_id", "created_at").join(
        sup.select("supplier_id"), "supplier_id", "left_semi")
    ranked = with_position(keys, oldest_first("created_at", "order_id"), by=["supplier_id"])
    totals = ranked.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("total_orders"))
    return rows.join(ranked.select("order_id", "position"), "order_id").join(
        totals, "supplier_id").select(
        "supplier_id", "supplier_name", "order_id", "created_at", "total_amount",
        "order_status", "line_count", "position", "total_orders")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

_CUSTOMER_COUNTS_SQL = """
o AS (SELECT DISTINCT id AS order_id, customer_id AS party_id
      FROM trade_orders WHERE customer_id IS NOT NULL),
n AS (SELECT party_id, count(*) AS total_orders FROM o GROUP BY party_id),
p AS (SELECT o.party_id,
             count(*) FILTER (WHERE i.status = 'Paid') AS paid,
             count(*) FILTER (WHERE i.status = 'Unpaid') AS unpaid
      FROM o JOIN order_in_invoices l ON l.order_id = o.order_id
             JOIN invoices i ON i.id = l.invoice_id
      GROUP BY o.party_id)"""

_CUSTOMER_COUNT_COLUMNS_SQL = """
       CAST(coalesce(n.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(p.paid, 0) AS BIGINT) AS total_paid_orders,
       CAST(coalesce(p.unpaid, 0) AS BIGINT) AS total_unpaid_orders"""

CUSTOMER_ROLLUP_SQL = f"""
WITH {_CUSTOMER_COUNTS_SQL}
SELECT c.id, c.name, c.address, c.contact_no, c.person_in_charge,
       c.bill_to_name, c.bill_to_address, c.created_at,{_CUSTOMER_COUNT_COLUMNS_SQL},
       row_number() OVER (ORDER BY c.created_at DESC NULLS FIRST, c.id) AS position
FROM customers c LEFT JOIN n ON n.party_id = c.id LEFT JOIN p ON p.party_id = c.id
"""

_SUPPLIER_COUNTS_SQL = """
o AS (SELECT DISTINCT id AS order_id, supplier_id AS party_id
      FROM trade_orders WHERE supplier_id IS NOT NULL),
s AS (SELECT l.order_id, max(i.status) AS status
      FROM order_in_invoices l JOIN invoices i ON i.id = l.invoice_id
      GROUP BY l.order_id),
k AS (SELECT o.party_id, count(*) AS total_orders,
             count(*) FILTER (WHERE s.status = 'Paid') AS paid,
             count(*) FILTER (WHERE s.status = 'Unpaid') AS unpaid
      FROM o LEFT JOIN s ON s.order_id = o.order_id GROUP BY o.party_id)"""

_SUPPLIER_COUNT_COLUMNS_SQL = """
       CAST(coalesce(k.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(k.paid, 0) AS BIGINT) AS total_paid_orders,
       CAST(coalesce(k.unpaid, 0) AS BIGINT) AS total_unpaid_orders"""

SUPPLIER_ROLLUP_SQL = f"""
WITH {_SUPPLIER_COUNTS_SQL}
SELECT s2.id, s2.name, s2.created_at,{_SUPPLIER_COUNT_COLUMNS_SQL},
       row_number() OVER (ORDER BY s2.created_at DESC NULLS FIRST, s2.id) AS position
FROM suppliers s2 LEFT JOIN k ON k.party_id = s2.id
"""


def _any_word_sql(cols: list[str], text: str) -> str:
    terms = [f"{c} ILIKE '%{w}%'" for w in text.split() for c in cols]
    return " OR ".join(terms) if terms else "FALSE"


CUSTOMER_SEARCH_SQL = f"""
WITH {_CUSTOMER_COUNTS_SQL}
SELECT c.id, c.name, c.created_at,{_CUSTOMER_COUNT_COLUMNS_SQL}
FROM customers c LEFT JOIN n ON n.party_id = c.id LEFT JOIN p ON p.party_id = c.id
WHERE {_any_word_sql(["c.name", "CAST(c.id AS VARCHAR)"], DEFAULT_CUSTOMER_QUERY)}
"""

SUPPLIER_SEARCH_SQL = f"""
WITH {_SUPPLIER_COUNTS_SQL}
SELECT s2.id, s2.name, s2.created_at,{_SUPPLIER_COUNT_COLUMNS_SQL}
FROM suppliers s2 LEFT JOIN k ON k.party_id = s2.id
WHERE {_any_word_sql(["s2.name", "CAST(s2.id AS VARCHAR)"], DEFAULT_SUPPLIER_QUERY)}
"""

CUSTOMER_ROLLUP_FIRST_PAGE_SQL = f"""
WITH {_CUSTOMER_COUNTS_SQL}
SELECT c.id, c.name, c.created_at,{_CUSTOMER_COUNT_COLUMNS_SQL}
FROM customers c LEFT JOIN n ON n.party_id = c.id LEFT JOIN p ON p.party_id = c.id
ORDER BY c.created_at DESC NULLS FIRST, c.id
LIMIT 20
"""

CUSTOMER_OVERVIEW_SQL = f"""
WITH {_CUSTOMER_COUNTS_SQL},
op AS (SELECT customer_id, count(*) AS open_orders FROM trade_orders t
       WHERE customer_id IS NOT NULL AND ordertype = 'customer'
         AND order_status IS NOT NULL AND order_status <> 'cancel'
         AND NOT EXISTS (SELECT 1 FROM order_in_invoices l WHERE l.order_id = t.id)
       GROUP BY customer_id),
la AS (SELECT customer_id, max(created_at) AS last_order_at FROM trade_orders
       WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.id, c.name,{_CUSTOMER_COUNT_COLUMNS_SQL},
       CAST(coalesce(op.open_orders, 0) AS BIGINT) AS open_orders, la.last_order_at
FROM customers c LEFT JOIN n ON n.party_id = c.id LEFT JOIN p ON p.party_id = c.id
     LEFT JOIN op ON op.customer_id = c.id LEFT JOIN la ON la.customer_id = c.id
"""

CUSTOMERS_NEWEST_SQL = """
SELECT id, name, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
       (SELECT gst_amount FROM company_data ORDER BY id LIMIT 1) AS gst_amount
FROM customers
"""

SUPPLIERS_NEWEST_SQL = """
SELECT id, name, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
       (SELECT company_name FROM company_data ORDER BY id LIMIT 1) AS company_name,
       (SELECT gst_amount FROM company_data ORDER BY id LIMIT 1) AS gst_amount
FROM suppliers
"""

CUSTOMER_LOOKUP_SQL = f"""
SELECT * FROM customers
WHERE id IN ({", ".join(str(i) for i in DEFAULT_LOOKUP_IDS)})
"""

PARTY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM customers) AS total_customers,
       (SELECT count(*) FROM suppliers) AS total_suppliers
"""

CUSTOMER_PAGE_SQL = """
WITH r AS (SELECT id, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position
           FROM customers)
SELECT id, position, (SELECT count(*) FROM customers) AS total,
       CAST(ceil((SELECT count(*) FROM customers) / 10) AS BIGINT) AS total_pages
FROM r WHERE position BETWEEN 11 AND 20
"""

SUPPLIER_OF_ORDER_SQL = """
WITH lc AS (SELECT order_id, count(*) AS line_count FROM product_in_order
            WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.id AS order_id, o.supplier_id, s.name AS supplier_name, o.created_at,
       o.total_amount, CAST(coalesce(lc.line_count, 0) AS BIGINT) AS line_count
FROM trade_orders o JOIN suppliers s ON s.id = o.supplier_id
     LEFT JOIN lc ON lc.order_id = o.id
"""

SUPPLIER_ORDER_PAGES_SQL = """
WITH lc AS (SELECT order_id, count(*) AS line_count FROM product_in_order
            WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT o.supplier_id, s.name AS supplier_name, o.id AS order_id, o.created_at,
             o.total_amount, o.order_status,
             CAST(coalesce(lc.line_count, 0) AS BIGINT) AS line_count
      FROM trade_orders o JOIN suppliers s ON s.id = o.supplier_id
           LEFT JOIN lc ON lc.order_id = o.id)
SELECT *, row_number() OVER (PARTITION BY supplier_id
                             ORDER BY created_at ASC NULLS LAST, order_id) AS position,
       count(*) OVER (PARTITION BY supplier_id) AS total_orders
FROM r
"""

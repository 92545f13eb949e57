"""Dashboard figures, company profile, and generic table access."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import numbered
from ..sources.tables import as_tables


def dashboard_counts(spark: SparkSession, source) -> DataFrame:
    """Four rows (name, total): row counts of customers, suppliers, invoices
    and orders. Each count is a global aggregate of one scan."""
    t = as_tables(spark, source)
    parts = [t.get(table).agg(F.count(F.lit(1)).alias("total"))
             .select(F.lit(name).alias("name"), "total")
             for name, table in (("customers", "customers"), ("suppliers", "suppliers"),
                                 ("invoices", "invoices"), ("orders", "trade_orders"))]
    return reduce(DataFrame.unionByName, parts)


def dashboard_counts_map(spark: SparkSession, source) -> DataFrame:
    """The dashboard figures as one row holding a map name -> count, the
    shape a dashboard client reads in one object."""
    counts = dashboard_counts(spark, source)
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("name", "total")))
                      .alias("counts"))


def company_profile(spark: SparkSession, source) -> DataFrame:
    """The company row with the smallest id, with the smallest logo image of
    that company (NULL when it has none); no row when there is no company."""
    t = as_tables(spark, source)
    first = (t.company_data
             .select(F.min_by(F.struct("id", "company_name", "gst_amount"), "id").alias("c"))
             .where(F.col("c").isNotNull())
             .select("c.*"))
    logos = (t.company_logo.where(F.col("company_id").isNotNull())
             .groupBy(F.col("company_id").alias("id"))
             .agg(F.min("image").alias("image")))
    return first.join(logos, "id", "left").select("id", "company_name", "gst_amount", "image")


def company_logo_first(spark: SparkSession, source) -> DataFrame:
    """One logo row: smallest company_id (NULL last), then smallest image."""
    t = as_tables(spark, source)
    return (t.company_logo
            .orderBy(F.col("company_id").asc_nulls_last(), F.col("image").asc_nulls_last())
            .limit(1))


def generic_lookup(spark: SparkSession, source, table: str, column: str,
                   value) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals ``value`` exactly (NULL
    matches nothing). The predicate reaches the parquet scan."""
    t = as_tables(spark, source)
    return t.get(table).where(F.col(column) == F.lit(value))


DEFAULT_PRODUCT_CODE = "GEN-00001"


def product_code_lookup(spark: SparkSession, source,
                        code: str = DEFAULT_PRODUCT_CODE) -> DataFrame:
    """Products whose code equals ``code`` exactly: the generic lookup on
    products.code."""
    return generic_lookup(spark, source, "products", "code", code)


def table_scan_by_id(spark: SparkSession, source, table: str = "customers") -> DataFrame:
    """A whole table in id order with a 1-based ``position``, as a stable full
    export; the ranking is range-partitioned, never a single task."""
    t = as_tables(spark, source)
    rows = t.get(table)
    return numbered(rows, rows.select("id"), [F.col("id").asc_nulls_last()]).select(
        *rows.columns, "position")


DASHBOARD_COUNTS_SQL = """
SELECT 'customers' AS name, count(*) AS total FROM customers
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'orders', count(*) FROM trade_orders
"""

DASHBOARD_COUNTS_MAP_SQL = """
SELECT map_from_entries([('customers', (SELECT count(*) FROM customers)),
                         ('suppliers', (SELECT count(*) FROM suppliers)),
                         ('invoices', (SELECT count(*) FROM invoices)),
                         ('orders', (SELECT count(*) FROM trade_orders))]) AS counts
"""

COMPANY_PROFILE_SQL = """
WITH c AS (SELECT id, company_name, gst_amount FROM company_data ORDER BY id LIMIT 1)
SELECT c.id, c.company_name, c.gst_amount,
       (SELECT min(image) FROM company_logo l WHERE l.company_id = c.id) AS image
FROM c
"""

COMPANY_LOGO_FIRST_SQL = """
SELECT company_id, image FROM company_logo
ORDER BY company_id ASC NULLS LAST, image ASC LIMIT 1
"""

PRODUCT_CODE_LOOKUP_SQL = f"""
SELECT * FROM products WHERE code = '{DEFAULT_PRODUCT_CODE}'
"""

TABLE_SCAN_BY_ID_SQL = """
SELECT *, row_number() OVER (ORDER BY id) AS position FROM customers
"""

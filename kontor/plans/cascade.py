"""Deleting rows of any table with everything that refers to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import as_tables
from .common import output_folder, write_table

#: Declared references: (table, column) to a table. Tables come after those they refer to.
REFERENCES = {
    "customers": {}, "suppliers": {}, "products": {},
    "trade_orders": {"customer_id": "customers", "supplier_id": "suppliers"},
    "invoices": {},
    "product_images": {"product_id": "products"},
    "product_in_order": {"product_id": "products", "order_id": "trade_orders"},
    "order_in_invoices": {"order_id": "trade_orders", "invoice_id": "invoices"},
}


def cascade_delete(spark: SparkSession, source, out: str | None = None, table: str = "products",
                   ids: DataFrame | None = None, with_invoices: bool = False) -> DataFrame:
    """Delete the rows of ``table`` named in ``ids`` (a column ``id``) and, through all
    declared references, every row that refers to a deleted one. Returns
    (table_name, id) of every deleted row; affected tables are written below ``out``.

    Without ``ids`` soft-deleted products are purged. ``with_invoices`` also deletes
    invoices linked to a deleted order. Unknown, repeated and NULL ids are harmless.
    """
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "cascade_delete")
    if ids is None:
        ids = t.products.where("status = 'trash'") if table == "products" else t.get(table).limit(0)
    removed: dict[str, DataFrame] = {}
    for name, references in REFERENCES.items():
        rows = t.get(name)
        found = [rows.select("id").join(ids.select("id"), "id", "left_semi")] if name == table else []
        for column, target in references.items():
            if target in removed:
                found.append(rows.join(removed[target].select(F.col("id").alias(column)), column,
                                       "left_semi").select("id"))
        if name == "invoices" and with_invoices and "trade_orders" in removed:
            links = t.order_in_invoices.join(
                removed["trade_orders"].select(F.col("id").alias("order_id")), "order_id", "left_semi")
            found.append(rows.select("id").join(links.select(F.col("invoice_id").alias("id")),
                                                "id", "left_semi"))
        if found:
            removed[name] = write_table(reduce(DataFrame.union, found).distinct(), folder,
                                        f"removed_{name}")
            write_table(rows.join(removed[name], "id", "left_anti").select(*rows.columns),
                        folder, name)
    return reduce(DataFrame.union, (rows.select(F.lit(name).alias("table_name"), "id")
                                    for name, rows in removed.items()))


CASCADE_DELETE_SQL = """
WITH p AS (SELECT id FROM products WHERE status = 'trash')
SELECT 'products' AS table_name, id FROM p
UNION ALL SELECT 'product_images', id FROM product_images WHERE product_id IN (SELECT id FROM p)
UNION ALL SELECT 'product_in_order', id FROM product_in_order WHERE product_id IN (SELECT id FROM p)
"""

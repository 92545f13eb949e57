"""Merging customers, suppliers and products that were entered more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import entered_again
from ..sources.tables import as_tables
from .common import output_folder, write_table

#: Per kind of entry: its table, the column that tells entries apart, and the
#: columns that refer to it.
ENTRIES = {
    "customer": ("customers", "name", (("trade_orders", "customer_id"),)),
    "supplier": ("suppliers", "name", (("trade_orders", "supplier_id"),)),
    "product": ("products", "code", (("product_in_order", "product_id"),
                                     ("product_images", "product_id"))),
}


def entity_merge(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Keep the row with the smallest id of every group of equal entries and
    point all references at it; a kept product takes the group's stock.

    Writes the tables of the entries and those that refer to them anew, and
    ``merged_ids``, the map from removed to kept ids. Returns one row per group
    with its removed ids, the number of references moved and the new stock.
    """
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "entity_merge")
    removed = write_table(reduce(DataFrame.unionByName, (
        entered_again(t.get(table), label).where("id <> keep_id")
        .select(F.lit(entity).alias("entity"), F.col("id").alias("removed_id"), "keep_id")
        for entity, (table, label, _) in ENTRIES.items())), folder, "merged_ids")

    referring: dict[str, DataFrame] = {}
    report = []
    for entity, (table, _, references) in ENTRIES.items():
        gone = removed.where(F.col("entity") == entity).drop("entity")
        moved = []
        for name, column in references:
            new = gone.select(F.col("removed_id").alias(column), F.col("keep_id").alias("_kept"))
            moved.append(t.get(name).select(column).join(new, column)
                         .groupBy(F.col("_kept").alias("id")).agg(F.count("*").alias("n")))
            referring[name] = (referring.get(name, t.get(name)).join(new, column, "left")
                               .withColumn(column, F.coalesce("_kept", column)).drop("_kept"))
        rows = t.get(table)
        kept = rows.join(gone, F.col("id") == F.col("removed_id"), "left_anti")
        groups = gone.groupBy(F.col("keep_id").alias("id")).agg(
            F.sort_array(F.collect_list("removed_id")).alias("merged_ids"))
        if entity == "product":
            added = (rows.join(gone, F.col("id") == F.col("removed_id"))
                     .groupBy(F.col("keep_id").alias("id")).agg(F.sum("quantity").alias("added")))
            kept = kept.join(added, "id", "left").withColumn(
                "quantity", (F.col("quantity") + F.coalesce("added", F.lit(0))).cast("int"))
        kept = write_table(kept.select(*rows.columns), folder, table)
        quantity = F.col("quantity").cast("bigint") if entity == "product" else F.lit(None).cast("bigint")
        moved = reduce(DataFrame.unionByName, moved).groupBy("id").agg(F.sum("n").alias("moved"))
        report.append(groups.join(kept, "id").join(moved, "id", "left").select(
            F.lit(entity).alias("entity"), "id", "merged_ids",
            F.coalesce("moved", F.lit(0)).cast("bigint").alias("moved"), quantity.alias("quantity")))
    for name, rows in referring.items():
        write_table(rows.select(*t.get(name).columns), folder, name)
    return reduce(DataFrame.unionByName, report)


ENTITY_MERGE_SQL = r"""
WITH e AS (
  SELECT 'customer' AS entity, id, name AS label, NULL AS quantity,
         (SELECT count(*) FROM trade_orders o WHERE o.customer_id = c.id) AS uses FROM customers c
  UNION ALL SELECT 'supplier', id, name, NULL,
         (SELECT count(*) FROM trade_orders o WHERE o.supplier_id = s.id) FROM suppliers s
  UNION ALL SELECT 'product', id, code, quantity,
         (SELECT count(*) FROM product_in_order l WHERE l.product_id = p.id)
         + (SELECT count(*) FROM product_images i WHERE i.product_id = p.id) FROM products p),
k AS (SELECT *, trim(regexp_replace(lower(label), '\s+', ' ', 'g')) AS key FROM e)
SELECT entity, min(id) AS id, list_sort(list(id))[2:] AS merged_ids,
       sum(uses) - arg_min(uses, id) AS moved, sum(quantity) AS quantity
FROM k WHERE key <> '' GROUP BY entity, key HAVING count(*) > 1
"""

"""Keeping the stored roll-ups of customers and suppliers current.

Requests touch few parties. The changed rows of the log (see ``changes``) tell
which orders are counted differently, and only the parties behind these are counted,
before and after.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.parties import COUNT_COLUMNS, customer_counts, supplier_counts
from ..sources.tables import Tables, as_tables
from .changes import merged, write_changes
from .common import output_folder, write_table


def touched_orders(states: list[Tables], changed: dict[str, DataFrame]) -> DataFrame:
    """Ids of orders whose own row, links or invoices the log has changed."""
    ids = [changed["trade_orders"].select(F.col("id").alias("order_id"))]
    links, invoices = (changed[name].select("id") for name in ("order_in_invoices", "invoices"))
    for t in states:
        ids.append(t.order_in_invoices.join(links, "id", "left_semi").select("order_id"))
        ids.append(t.order_in_invoices.join(invoices.withColumnRenamed("id", "invoice_id"),
                                            "invoice_id", "left_semi").select("order_id"))
    return reduce(DataFrame.union, ids).distinct()


def rollup_refresh(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """The request log's effect on the roll-ups: one row for each party whose counts
    differ, or that came or went, with its new totals and their change.

    A party that isn't there counts 0. The rows are written to ``rollup_changes``
    below ``out``, to be merged into stored roll-ups with ``refreshed``.
    """
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "rollup_refresh")
    changed = write_changes(t, t.write_requests, os.path.join(folder, "changes"))
    after = t.with_frames({name: merged(t.get(name), rows) for name, rows in changed.items()})
    orders = write_table(touched_orders([t, after], changed), folder, "touched_orders")
    parts = []
    for party, table, counts in (("customer", "customers", customer_counts),
                                 ("supplier", "suppliers", supplier_counts)):
        touched = [s.trade_orders.join(orders.withColumnRenamed("order_id", "id"), "id", "left_semi")
                   .select(F.col(f"{party}_id").alias("id")) for s in (t, after)]
        ids = write_table(reduce(DataFrame.union, [*touched, changed[table].select("id")])
                          .where("id is not null").distinct(), folder, f"touched_{table}")
        states = []
        for name, s in (("old", t), ("new", after)):
            rows = s.get(table).select("id").join(ids, "id", "left_semi")
            rows = rows.join(counts(s, ids).withColumnRenamed("party_id", "id"), "id", "left")
            states.append(rows.select("id", F.struct(*(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                       for c in COUNT_COLUMNS)).alias(name)))
        both = states[0].join(states[1], "id", "full").where("not old <=> new")
        total = {c: F.coalesce(f"new.{c}", F.lit(0)) for c in COUNT_COLUMNS}
        parts.append(both.select(
            F.lit(party).alias("party_type"), F.col("id").alias("party_id"),
            F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
            .otherwise("update").alias("op"), *(v.alias(c) for c, v in total.items()),
            *((v - F.coalesce(f"old.{c}", F.lit(0))).alias(delta) for (c, v), delta in zip(
                total.items(), ("orders_delta", "paid_delta", "unpaid_delta")))))
    return write_table(parts[0].union(parts[1]), folder, "rollup_changes")


def refreshed(rollup: DataFrame, changes: DataFrame, party_type: str) -> DataFrame:
    """Counts of a stored roll-up (id and the three totals) with the changes merged in."""
    new = changes.where(F.col("party_type") == party_type).withColumnRenamed("party_id", "id")
    columns = ["id", *COUNT_COLUMNS]
    return (rollup.select(*columns).join(new.select("id"), "id", "left_anti")
            .union(new.where("op <> 'delete'").select(*columns)))

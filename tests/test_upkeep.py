"""Merging entries made twice, and archiving finished business."""

from __future__ import annotations

import os
import tempfile

import pytest

from kontor.functions.components import connected
from kontor.operators.reports import duplicate_entities
from kontor.plans.archive import ORDER_ARCHIVE_SQL, order_archive
from kontor.plans.merge import ENTITY_MERGE_SQL, entity_merge
from kontor.sources.tables import Tables
from oracle import assert_same


def written(spark, root: str, folder: str, names) -> Tables:
    return Tables(spark, root).with_frames(
        {n: spark.read.parquet(os.path.join(folder, n)) for n in names})


@pytest.mark.parametrize("which", ["small", "odd", "sf001"])
def test_merge_leaves_nothing_entered_twice(spark, request, which):
    root = request.getfixturevalue(which)
    out = tempfile.mkdtemp()
    assert_same(entity_merge(spark, root, out), root, ENTITY_MERGE_SQL)
    before = Tables(spark, root)
    after = written(spark, root, out, ("customers", "suppliers", "products", "trade_orders",
                                       "product_in_order", "product_images"))
    assert duplicate_entities(spark, after).isEmpty()
    total = [t.products.selectExpr("sum(quantity)").first()[0] for t in (before, after)]
    assert total[0] == total[1]
    for name in ("trade_orders", "product_in_order", "product_images"):
        assert after.get(name).count() == before.get(name).count()
    # References that had a row still have one.
    for name, column, table in (("trade_orders", "customer_id", "customers"),
                                ("product_in_order", "product_id", "products")):
        hits = [t.get(name).join(t.get(table).selectExpr(f"id AS {column}"), column).count()
                for t in (before, after)]
        assert hits[0] == hits[1]


@pytest.mark.parametrize("which", ["small", "odd", "sf001"])
def test_archive_takes_whole_groups(spark, request, which):
    root = request.getfixturevalue(which)
    out = tempfile.mkdtemp()
    archived = order_archive(spark, root, out)
    assert_same(archived, root, ORDER_ARCHIVE_SQL)
    names = ("trade_orders", "product_in_order", "invoices", "order_in_invoices")
    live, gone = (written(spark, root, os.path.join(out, part), names)
                  for part in ("live", "archive"))
    for name in names:
        everything = Tables(spark, root).get(name)
        assert live.get(name).unionAll(gone.get(name)).exceptAll(everything).isEmpty()
        assert live.get(name).count() + gone.get(name).count() == everything.count()
    orders = gone.trade_orders.selectExpr("id AS order_id")
    assert live.product_in_order.join(orders, "order_id").isEmpty()
    assert live.order_in_invoices.join(orders, "order_id").isEmpty()


def test_chains_stars_and_rings_get_their_smallest_id(spark):
    links = ([(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
             + [(300, 301), (301, 302), (302, 300)] + [(400, 400)])
    found = {r.id: r.group_id for r in connected(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == ({i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}
                     | {i: 300 for i in (300, 301, 302)})

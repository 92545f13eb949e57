"""Retention, shared baskets, stock layers and the demand forecast."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from kontor.operators import trends as T
from kontor.schema import SCHEMAS
from kontor.sources.tables import Tables
from oracle import assert_same

CASES = [(T.customer_retention, T.CUSTOMER_RETENTION_SQL),
         (T.products_bought_together, T.PRODUCTS_BOUGHT_TOGETHER_SQL),
         (T.stock_layers, T.STOCK_LAYERS_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd", "sf001"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def tables(spark, **rows) -> Tables:
    """Tables made of dicts; columns that a dict leaves out are NULL."""
    return Tables(spark, "/nowhere").with_frames({
        name: spark.createDataFrame([[r.get(c) for c in SCHEMAS[name].names] for r in found],
                                    SCHEMAS[name]) for name, found in rows.items()})


def order(id, ordertype, day, **more):
    return dict(id=id, ordertype=ordertype, order_status="success",
                created_at=dt.datetime(2025, 12, day), **more)


def test_stock_lies_in_the_newest_deliveries(spark):
    t = tables(
        spark, products=[dict(id=1, quantity=12, cost_price=3), dict(id=2, quantity=4, cost_price=5),
                         dict(id=3, quantity=0, cost_price=5)],
        trade_orders=[order(1, "supplier", 1), order(2, "supplier", 22), order(3, "supplier", 22)],
        product_in_order=[dict(product_id=1, order_id=o, product_quantity=q)
                          for o, q in [(1, 9), (2, 3), (2, 2), (3, 4)]]
        + [dict(product_id=2, order_id=1, product_quantity=1)])
    found = {(r.product_id, r.order_id): (r.units, r.days, int(r.value))
             for r in T.stock_layers(spark, t).collect()}
    assert found == {(1, 3): (4, 10, 12), (1, 2): (5, 10, 15), (1, 1): (3, 31, 9),
                     (2, 1): (1, 31, 5), (2, None): (3, None, 15)}


def test_large_orders_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(T, "BASKET_BLOCK", 3)
    t = tables(spark, products=[dict(id=i) for i in range(20)],
               trade_orders=[order(1, "customer", 1), order(2, "customer", 2)],
               product_in_order=[dict(product_id=i, order_id=o, product_quantity=1)
                                 for i in range(20) for o in (1, 2)])
    pairs = T.products_bought_together(spark, t).collect()
    assert len(pairs) == len({(r.product_a, r.product_b) for r in pairs}) == 190
    assert all(r.orders == 2 and r.lift == 1.0 for r in pairs)


def test_forecast_beats_repeating_the_last_quarter(spark, sf001):
    as_of = dt.datetime(2025, 10, 2)
    rows = T.demand_forecast(spark, sf001, "2025-10-02").collect()
    assert all(r.forecast >= 0 for r in rows)
    expected: dict[int, float] = {}
    for r in rows:
        expected[r.product_id] = expected.get(r.product_id, 0) + r.forecast

    def sold(start: dt.datetime) -> dict[int, int]:
        return dict(duckdb.sql(f"""
            SELECT l.product_id, sum(l.product_quantity)::BIGINT
            FROM '{sf001}/trade_orders.parquet' o
            JOIN '{sf001}/product_in_order.parquet' l ON l.order_id = o.id
            WHERE ordertype = 'customer' AND order_status <> 'cancel' AND o.created_at >= '{start}'
              AND o.created_at < '{start + dt.timedelta(91)}' GROUP BY 1""").fetchall())

    actual, before = sold(as_of), sold(as_of - dt.timedelta(91))
    assert len(rows) == 13 * len(expected)

    def error(guess: dict) -> float:
        return sum(abs(guess.get(p, 0) - actual.get(p, 0)) for p in expected)

    assert error(expected) < 0.9 * error(before)
    assert 0.5 < sum(expected.values()) / sum(actual.get(p, 0) for p in expected) < 2


def test_forecast_without_sales_is_zero(spark):
    t = tables(spark, products=[dict(id=1)], trade_orders=[], product_in_order=[])
    assert [r.forecast for r in T.demand_forecast(spark, t).collect()] == [0.0] * 13

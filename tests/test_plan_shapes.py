"""Physical plans have the intended shape: no cartesian products or
nested-loop joins, no window over a single partition, top-k before joins,
and filters pushed into the scans."""

from __future__ import annotations

import pytest

from kontor.operators import invoices as I
from kontor.operators import orders as O
from kontor.operators import parties as P
from kontor.operators import products as PR


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [P.customer_rollup, P.supplier_order_pages, O.order_list,
                                O.order_document, I.invoice_list, PR.product_catalogue,
                                I.statements])
def test_no_cartesian_and_no_row_number_window(spark, small, fn):
    """Positions come from the range-partitioned ranking; the only windows
    left run over the per-partition offsets table (one row per group and
    partition), never a row_number over the data."""
    text = plan_of(fn(spark, small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "row_number()" not in text


def test_recent_products_takes_top_k_first(spark, small):
    text = plan_of(PR.recent_products(spark, small))
    assert "TakeOrderedAndProject" in text


def test_statement_filters_reach_the_scan(spark, small):
    df = I.statements(spark, small, "customer", "Unpaid")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,Unpaid)" in text
    assert "EqualTo(ordertype,customer)" in text


def test_scans_read_only_needed_columns(spark, small):
    df = P.customer_search(spark, small)
    text = plan_of(df)
    assert "ReadSchema: struct<id:bigint,name:string,created_at:timestamp>" in text

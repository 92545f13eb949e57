"""Invoice read models against reference SQL and cross-checks."""

from __future__ import annotations

import pytest

from kontor.operators import invoices as I
from oracle import assert_same

CASES = [
    (I.invoice_list, I.INVOICE_LIST_SQL),
    (I.invoice_total, I.INVOICE_TOTAL_SQL),
    (I.invoice_search, I.INVOICE_SEARCH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


@pytest.mark.parametrize("order_type", ["customer", "supplier"])
def test_total_equals_list_length(spark, small, order_type):
    total = I.invoice_total(spark, small, order_type).first().total
    assert total == I.invoice_list(spark, small, order_type).count()


def test_document_has_every_invoice(spark, small):
    docs = I.invoice_document(spark, small)
    assert docs.count() == spark.read.parquet(f"{small}/invoices.parquet").count()
    linked = docs.where("orders is not null").count()
    assert 0 < linked <= docs.count()


def test_statement_orders_belong_to_party(spark, small):
    rows = I.statements(spark, small, "supplier", "Paid").collect()
    orders = {r.id: r.supplier_id for r in spark.read.parquet(f"{small}/trade_orders.parquet").collect()}
    for r in rows:
        assert r.invoice_status == "Paid"
        for o in r.orders:
            assert orders[o.order_id] == r.party_id


@pytest.mark.parametrize("fn,sql", [(I.statements, I.STATEMENTS_SQL),
                                    (I.invoice_document, I.INVOICE_DOCUMENT_SQL)],
                         ids=["statements", "invoice_document"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_documents_match_reference_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)

"""Order read models against reference SQL."""

from __future__ import annotations

import pytest

from kontor.operators import orders as O
from oracle import assert_same

CASES = [
    (O.order_list, O.ORDER_LIST_SQL),
    (O.orders_by_customer, O.ORDERS_BY_CUSTOMER_SQL),
    (O.orders_by_supplier, O.ORDERS_BY_SUPPLIER_SQL),
    (O.order_search_customer, O.ORDER_SEARCH_CUSTOMER_SQL),
    (O.order_search_supplier, O.ORDER_SEARCH_SUPPLIER_SQL),
    (O.uninvoiced_customer, O.UNINVOICED_CUSTOMER_SQL),
    (O.uninvoiced_supplier, O.UNINVOICED_SUPPLIER_SQL),
    (O.order_document, O.ORDER_DOCUMENT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)

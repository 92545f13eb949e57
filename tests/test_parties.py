"""Party read models against reference SQL, plus paging and keyset checks."""

from __future__ import annotations

import pytest

from kontor.operators import parties as P
from oracle import assert_same, duck

CASES = [
    (P.customer_rollup, P.CUSTOMER_ROLLUP_SQL),
    (P.supplier_rollup, P.SUPPLIER_ROLLUP_SQL),
    (P.customer_search, P.CUSTOMER_SEARCH_SQL),
    (P.supplier_search, P.SUPPLIER_SEARCH_SQL),
    (P.customer_rollup_keyset, P.CUSTOMER_ROLLUP_FIRST_PAGE_SQL),
    (P.customer_overview, P.CUSTOMER_OVERVIEW_SQL),
    (P.customers_newest, P.CUSTOMERS_NEWEST_SQL),
    (P.suppliers_newest, P.SUPPLIERS_NEWEST_SQL),
    (P.customer_lookup, P.CUSTOMER_LOOKUP_SQL),
    (P.party_counts, P.PARTY_COUNTS_SQL),
    (P.customer_page, P.CUSTOMER_PAGE_SQL),
    (P.supplier_of_order, P.SUPPLIER_OF_ORDER_SQL),
    (P.supplier_order_pages, P.SUPPLIER_ORDER_PAGES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def test_keyset_pages_chain_to_every_customer(spark, small):
    seen, cursor = [], None
    while True:
        rows = P.customer_rollup_keyset(spark, small, limit=7, cursor=cursor).collect()
        rows.sort(key=lambda r: (r.created_at is not None, -(r.created_at.timestamp()) if r.created_at else 0, r.id))
        if not rows:
            break
        seen.extend(r.id for r in rows)
        cursor = (rows[-1].created_at, rows[-1].id)
    expected = [r["id"] for r in duck(small, "SELECT id FROM customers ORDER BY created_at DESC NULLS FIRST, id")]
    assert seen == expected


def test_approx_counts_within_bounds(spark, sf001):
    est = {r.id: r.total_orders_est for r in P.customer_rollup_approx(spark, sf001).collect()}
    exact = {r.id: r.total_orders for r in P.customer_rollup(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        bound = max(1, 0.05 * n) if n >= 100 else 1
        assert abs(est[k] - n) <= bound, (k, est[k], n)

"""Product read models against reference SQL."""

from __future__ import annotations

import pytest

from kontor.operators import products as P
from oracle import assert_same

CASES = [
    (P.product_catalogue, P.PRODUCT_CATALOGUE_SQL),
    (P.product_detail, P.PRODUCT_DETAIL_SQL),
    (P.product_search, P.PRODUCT_SEARCH_SQL),
    (P.recent_products, P.RECENT_PRODUCTS_SQL),
    (P.product_month_income, P.PRODUCT_MONTH_INCOME_SQL),
    (P.product_income_summary, P.PRODUCT_INCOME_SUMMARY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def test_month_income_stock_is_fan_out(spark, small):
    rows = P.product_month_income(spark, small).collect()
    q = {r.id: r.quantity for r in spark.read.parquet(f"{small}/products.parquet").collect()}
    for r in rows:
        assert r.total_quantity_available % max(1, abs(q[r.product_id]) or 1) == 0 or q[r.product_id] == 0

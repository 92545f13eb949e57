"""Overview lookups and audit reports against reference SQL."""

from __future__ import annotations

import pytest

from kontor.operators import audit as A
from kontor.operators import overview as V
from oracle import assert_same

CASES = [
    (V.dashboard_counts, V.DASHBOARD_COUNTS_SQL),
    (V.dashboard_counts_map, V.DASHBOARD_COUNTS_MAP_SQL),
    (V.company_profile, V.COMPANY_PROFILE_SQL),
    (V.company_logo_first, V.COMPANY_LOGO_FIRST_SQL),
    (V.product_code_lookup, V.PRODUCT_CODE_LOOKUP_SQL),
    (V.table_scan_by_id, V.TABLE_SCAN_BY_ID_SQL),
    (A.integrity_audit, A.INTEGRITY_AUDIT_SQL),
    (A.receipt_no_collisions, A.RECEIPT_NO_COLLISIONS_SQL),
    (A.invoice_link_anomalies, A.INVOICE_LINK_ANOMALIES_SQL),
    (A.order_party_consistency, A.ORDER_PARTY_CONSISTENCY_SQL),
    (A.order_total_check, A.ORDER_TOTAL_CHECK_SQL),
    (A.request_lateness_report, A.REQUEST_LATENESS_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def test_generic_lookup_null_matches_nothing(spark, small):
    assert V.generic_lookup(spark, small, "products", "code", None).count() == 0

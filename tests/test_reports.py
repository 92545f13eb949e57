"""Bookkeeping and purchasing reports equal their reference SQL."""

from __future__ import annotations

import pytest

from kontor.operators import reports as R
from oracle import assert_same

CASES = [(R.party_invoice_exposure, R.PARTY_INVOICE_EXPOSURE_SQL),
         (R.monthly_gst_report, R.MONTHLY_GST_REPORT_SQL),
         (R.reorder_report, R.REORDER_REPORT_SQL),
         (R.duplicate_entities, R.DUPLICATE_ENTITIES_SQL),
         (R.order_line_facts, R.ORDER_LINE_FACTS_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)

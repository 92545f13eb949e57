"""Pages cut an ordered list into disjoint slices that cover it, with the
list's total and page count on every row."""

from __future__ import annotations

import math

import pytest

from kontor.functions.paging import page
from kontor.operators import parties as P


def test_pages_partition_the_list(spark, small):
    total = spark.read.parquet(f"{small}/customers.parquet").count()
    limit = 7
    seen = []
    for p in range(math.ceil(total / limit) + 1):
        rows = P.customer_page(spark, small, p, limit).collect()
        assert all(r.total == total and r.total_pages == math.ceil(total / limit) for r in rows)
        seen.extend(sorted(r.position for r in rows))
    assert seen == list(range(1, total + 1))


def test_page_past_the_end_is_empty(spark, small):
    assert P.customer_page(spark, small, 10_000, 5).count() == 0


def test_page_of_one(spark, small):
    rows = P.customer_page(spark, small, 0, 1).collect()
    assert [r.position for r in rows] == [1]


def test_limit_must_be_positive(spark, small):
    ranked = P.customer_rollup(spark, small)
    with pytest.raises(ValueError):
        page(ranked, 0, 0)

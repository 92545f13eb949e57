"""Roll-up refresh, general cascade delete and the search index."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kontor.functions.search import any_word_matches
from kontor.operators.parties import COUNT_COLUMNS, customer_rollup, supplier_rollup
from kontor.plans import parties as PP
from kontor.plans import replay
from kontor.plans.cascade import CASCADE_DELETE_SQL, cascade_delete
from kontor.plans.exports import latest_version
from kontor.plans.rollups import refreshed, rollup_refresh
from kontor.plans.search_index import (SEARCH_INDEX_SQL, indexed_search, search_index,
                                       searched_texts)
from kontor.sources.requests import deleted_ids
from kontor.sources.tables import Tables
from oracle import assert_same


def test_refreshed_rollups_equal_a_full_count_after_the_log(spark, small):
    out = tempfile.mkdtemp()
    replay.request_log_replay(spark, small, out, window="3650 days").collect()
    after = latest_version(spark, os.path.join(out, "snapshots"), "_COMPLETE")
    found = rollup_refresh(spark, small)
    assert 0 < found.count() < 200
    for party, rollup in (("customer", customer_rollup), ("supplier", supplier_rollup)):
        kept = refreshed(rollup(spark, small), found, party)
        full = rollup(spark, after).select("id", *COUNT_COLUMNS)
        assert sorted(kept.collect()) == sorted(full.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_cascade_delete(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(cascade_delete(spark, root), root, CASCADE_DELETE_SQL)
    # With invoices, customers go as by the delete requests of customers.
    t = Tables(spark, root)
    a, b = tempfile.mkdtemp(), tempfile.mkdtemp()
    gone = deleted_ids(t.write_requests, "/customer/deleteCustomer").join(t.customers, "id", "left_semi")
    cascade_delete(spark, root, a, "customers", gone, with_invoices=True)
    known = t.write_requests.join(gone, F.col("path") == F.concat(
        F.lit("/customer/deleteCustomer/"), "id"), "left_semi")
    PP.customer_cascade_delete(spark, t.with_frames({"write_requests": known}), b)
    for table in ("customers", "trade_orders", "product_in_order", "order_in_invoices", "invoices"):
        left, right = (spark.read.parquet(os.path.join(f, table)).select("id") for f in (a, b))
        assert sorted(left.collect()) == sorted(right.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_search_by_index_finds_what_a_scan_finds(spark, request, which):
    root = request.getfixturevalue(which)
    index = search_index(spark, root)
    assert_same(index, root, SEARCH_INDEX_SQL)
    t = Tables(spark, root)
    for table, text in [("customers", "trading a"), ("customers", "3000_1"), ("products", "%"),
                        ("products", "Z9 e%o"), ("suppliers", "é"), ("invoices", "12"),
                        ("trade_orders", "300001"), ("customers", "\\_ \\"), ("customers", "")]:
        scan = t.get(table).where(any_word_matches(searched_texts(table), text))
        found = indexed_search(t, index, table, text)
        assert sorted(r.id for r in found.collect()) == sorted(r.id for r in scan.collect())


def test_index_files_hold_a_bounded_number_of_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("kontor.plans.search_index.PIECES_PER_TASK", 500)
    names = spark.range(1000, 1400).select("id", F.lit("same name").alias("name"))
    none = names.withColumn("code", F.lit("c")).limit(0)
    index = search_index(spark, Tables(spark, str(tmp_path)).with_frames({
        "customers": names.union(names), "suppliers": none, "products": none,
        "trade_orders": none, "invoices": none}))
    expected = {(text[k:k + 3], i) for i in range(1000, 1400) for text in ("same name", str(i))
                for k in range(len(text))}
    assert sorted((r.piece, r.id) for r in index.collect()) == sorted(expected)
    sizes = [r["count"] for r in index.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 1000

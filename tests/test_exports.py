"""Exports round-trip to the documents they serialise; the refresh writes
complete versions only."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kontor.operators import orders as O
from kontor.plans import exports as X
from oracle import assert_same


def _plain(v):
    """A collected Spark value as the JSON the export should hold."""
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _norm_json(v):
    if isinstance(v, dict):
        return {k: _norm_json(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_norm_json(x) for x in v]
    if isinstance(v, str) and len(v) >= 26 and v[10:11] == "T":
        return v[:26]
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


def test_order_documents_round_trip(spark, small):
    out = tempfile.mkdtemp()
    exported = {r.order_id: json.loads(r.doc) for r in X.order_documents_export(spark, small, out).collect()}
    docs = {r.order_id: r for r in O.order_document(spark, small).collect()}
    assert exported.keys() == docs.keys()
    for k, row in docs.items():
        expect = {c: _plain(v) for c, v in row.asDict().items() if c != "order_id"}
        assert _norm_json(exported[k]) == _norm_json(expect)
    version = X.latest_version(spark, out)
    lines = spark.read.text(version).count()
    assert lines == len(docs)


def test_invoice_documents_embed_addresses(spark, small):
    out = tempfile.mkdtemp()
    rows = X.invoice_documents_export(spark, small, out).collect()
    assert len(rows) == spark.read.parquet(f"{small}/invoices.parquet").count()
    for r in rows[:50]:
        doc = json.loads(r.doc)
        assert isinstance(doc["bill_to_address"], dict)
        assert doc["orders"] is None or isinstance(doc["orders"], list)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_statements_export_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    out = tempfile.mkdtemp()
    assert_same(X.statements_export(spark, root, out), root, X.STATEMENTS_EXPORT_SQL)
    version = X.latest_version(spark, out)
    assert os.path.isdir(os.path.join(version, "party_type=customer"))


def test_many_tasks_write_the_parties_of_the_statements(spark, small, monkeypatch):
    monkeypatch.setattr(X, "FILES_PER_TASK", 2)
    out = tempfile.mkdtemp()
    rows = X.statements_export(spark, small, out)
    parties = rows.select("party_type", "party_id").distinct().count()
    files = list(Path(X.latest_version(spark, out)).glob("party_type=*/party_id=*/part-*"))
    assert len(files) == parties > 4
    assert len({f.name.split("-")[1] for f in files}) > 2


def test_read_model_refresh_counts(spark, small):
    out = tempfile.mkdtemp()
    report = {r.model: r.rows for r in X.read_model_refresh(spark, small, out).collect()}
    assert set(report) == set(X.READ_MODELS)
    version = X.latest_version(spark, out, "_COMPLETE")
    assert version is not None
    for name, n in report.items():
        assert spark.read.parquet(os.path.join(version, name)).count() == n
    assert report["order_list"] == spark.read.parquet(f"{small}/trade_orders.parquet").count()


def test_a_page_of_a_read_model_reads_one_range_of_files(spark, small, monkeypatch):
    out = tempfile.mkdtemp()
    with pytest.raises(FileNotFoundError):
        X.served_page(spark, out, "order_list", 0)
    monkeypatch.setattr(X, "READ_MODELS", {"order_list": O.order_list})
    # Small neighbouring ranges would otherwise be merged into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        X.read_model_refresh(spark, small, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    model = spark.read.parquet(os.path.join(X.latest_version(spark, out, "_COMPLETE"),
                                            "order_list"))
    ranges = sorted((r.low, r.high) for r in model.groupBy(F.input_file_name()).agg(
        F.min("position").alias("low"), F.max("position").alias("high")).collect())
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    total = model.count()
    for page_no in (0, total // 20, total // 10, total):
        rows = X.served_page(spark, out, "order_list", page_no)
        assert "GreaterThanOrEqual(position," in rows._jdf.queryExecution().toString()
        assert [r.position for r in rows.collect()] == list(
            range(page_no * 10 + 1, min(page_no * 10 + 10, total) + 1))

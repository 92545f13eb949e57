"""Requests to different routes take effect in the order they were received.

All rows and request bodies here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from kontor.plans import entities as PE
from kontor.plans import history, replay
from kontor.plans.exports import latest_version
from test_traps import build, customer, invoice, link, order, product

START = dt.datetime(2026, 1, 2, 9, 0, tzinfo=dt.timezone.utc)


def request(minute, path, body=None, method="POST"):
    at = START + dt.timedelta(minutes=minute)
    return {"request_id": f"r{minute:03d}", "received_at": at, "logged_at": at,
            "method": method, "path": path, "body": json.dumps(body) if body else None}


def sale(minute, product_id, n, order_id=1, kind="customer"):
    return request(minute, "/invoice/createInvoice", {
        "bill_to_address": {"name": "A"}, "ship_to_address": {"name": "A"},
        "due_date": "2026-02-01", "order_id": order_id, "orderType": kind,
        "products": [{"product_id": product_id, "product_quantity": n}]})


def stock_set(minute, product_id, n):
    return request(minute, "/products/updateProducts", {
        "id": product_id, "name": "P", "code": "X", "quantity": n, "cost_price": 8,
        "sell_price": 10}, "PUT")


def test_history_shows_every_level(spark):
    root = build(spark, products=[product(1, 2), product(2, 0)], trade_orders=[order(1, 1)],
                 write_requests=[sale(1, 1, 5), sale(2, 1, 3, kind="supplier"), stock_set(3, 1, 50),
                                 sale(4, 1, 3), sale(5, 2, 1), sale(6, 1, 9, order_id=7),
                                 stock_set(7, 1, 0), sale(8, 1, 1)])
    got = [(r.product_id, r.seq, r.event, r.n, r.quantity_before, r.quantity_after, r.applied)
           for r in history.product_stock_history(spark, root).orderBy("product_id", "seq").collect()]
    assert got == [(1, 1, "sale", 5, 2, -3, True), (1, 2, "delivery", 3, -3, -3, False),
                   (1, 3, "set", 50, -3, 50, True), (1, 4, "sale", 3, 50, 47, True),
                   (1, 5, "set", 0, 47, 0, True), (1, 6, "sale", 1, 0, 0, False),
                   (2, 1, "sale", 1, 0, 0, False)]


def test_replay_heeds_the_received_order_whatever_the_window(spark):
    root = build(spark, customers=[customer(1)], products=[product(1, 5), product(2, 5)],
                 trade_orders=[order(1, 1), order(2, 1)], invoices=[invoice(9)],
                 write_requests=[sale(0, 1, 4), stock_set(1, 1, 50), sale(5, 1, 3),
                                 request(6, "/order/deleteOrder/2", method="DELETE"),
                                 sale(7, 2, 1, order_id=2), request(8, "/any/thing", {"a": 1})])
    for window in ("1 day", "5 minutes"):
        out = tempfile.mkdtemp()
        replay.request_log_replay(spark, root, out, window=window).collect()
        last = latest_version(spark, os.path.join(out, "snapshots"), "_COMPLETE")
        stock = {r.id: r.quantity for r in spark.read.parquet(f"{last}/products.parquet").collect()}
        assert stock == {1: 47, 2: 5}
        # The invoice made after the deletion has no order, but stays.
        stamps = [r.created_at for r in spark.read.parquet(f"{last}/invoices.parquet").collect()]
        assert len(stamps) == 3


def test_deletions_and_relinks_take_turns_whatever_the_window(spark):
    def relink(minute, invoice_id, orders):
        return request(minute, "/invoice/updateInvoices", {
            "invoiceId": invoice_id, "bill_to_address": "a", "ship_to_address": "b",
            "due_date": "2026-03-01", "order_id": orders})

    root = build(spark, customers=[customer(1), customer(2)],
                 trade_orders=[order(1, 1), order(2, 1), order(3, 2)],
                 invoices=[invoice(8), invoice(9)], order_in_invoices=[link(1, 9, 1), link(2, 8, 3)],
                 write_requests=[request(5, "/order/deleteOrder/2", method="DELETE"),
                                 request(6, "/customer/deleteCustomer/2", method="DELETE"),
                                 relink(9, 9, 1), relink(10, 8, [1])])
    for window in ("30 days", "5 minutes"):
        out = tempfile.mkdtemp()
        replay.request_log_replay(spark, root, out, window=window).collect()
        last = latest_version(spark, os.path.join(out, "snapshots"), "_COMPLETE")
        # Invoice 8 goes with its customer's order; 9 loses its link after the clean-up.
        assert [r.id for r in spark.read.parquet(f"{last}/invoices.parquet").collect()] == [9]


def test_company_insert(spark):
    body = {c: "x" for c in PE.COMPANY_REQUIRED} | {"gst": "2.5", "terms": "t" * 300}
    path = "/users/createCompanyData"
    root = build(spark, write_requests=[
        request(1, path, body), request(2, path, body | {"gst": "much"}),
        request(3, path, body | {"reg_no": None}), request(4, path, body | {"bank_name": "b" * 256}),
        request(5, path, body | {"company_name": 12})])
    out = tempfile.mkdtemp()
    rows = PE.company_insert_batch(spark, root, out).orderBy("id").collect()
    assert [(r.request_id, r.company_name, str(r.gst_amount)) for r in rows] == [
        ("r001", "x", "2.500"), ("r005", "12", "2.500")]
    assert rows[0].id < rows[1].id
    dropped = spark.read.parquet(f"{out}/quarantine").collect()
    assert {r.request_id: r.reason for r in dropped} == {
        "r002": "bad_gst", "r003": "missing_reg_no", "r004": "too_long_bank_name"}

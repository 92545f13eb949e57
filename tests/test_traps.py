"""Small hand-built tables, one per semantic trap, with expected results
written out by hand. All rows and request bodies here are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

from kontor.operators import invoices as I
from kontor.operators import orders as O
from kontor.operators import parties as P
from kontor.operators import products as PR
from kontor.plans import orders as PO
from kontor.plans import parties as PP
from kontor.schema import SCHEMAS

T0 = dt.datetime(2025, 5, 1, 10, 0, tzinfo=dt.timezone.utc)


def build(spark, **tables) -> str:
    """Write the given tables (lists of dicts) as parquet with the declared
    schemas into a new folder; tables not given are written empty."""
    root = tempfile.mkdtemp(prefix="trap-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def customer(i, name="C", created=T0):
    return {"id": i, "name": name, "address": "a", "contact_no": "1", "person_in_charge": "p",
            "bill_to_name": name, "bill_to_address": "b", "created_at": created}


def order(i, customer_id=None, supplier_id=None, ordertype="customer", status="success",
          created=dt.datetime(2025, 5, 1), sub_total=0):
    return {"id": i, "customer_id": customer_id, "supplier_id": supplier_id,
            "ordertype": ordertype, "sub_total": sub_total, "order_status": status,
            "total_amount": Decimal("0"), "gst_amount": Decimal("0"), "discount_type": "flat",
            "discount_amount": Decimal("0"), "created_at": created}


def invoice(i, status="Unpaid", due=dt.date(2025, 6, 1)):
    return {"id": i, "receipt_no": 100000 + i, "bill_to_address": "{}", "ship_to_address": "{}",
            "due_date": due, "status": status, "created_at": T0}


def link(i, invoice_id, order_id):
    return {"id": i, "invoice_id": invoice_id, "order_id": order_id}


def product(i, quantity=5, status="notTrash", sell=10, cost=8, name="P", code="X"):
    return {"id": i, "name": name, "code": code, "quantity": quantity, "cost_price": cost,
            "sell_price": sell, "status": status, "created_at": T0}


def line(i, order_id, product_id, qty):
    return {"id": i, "order_id": order_id, "product_id": product_id, "product_quantity": qty}


def request(rid, path, body, method="POST", minutes=0):
    at = T0 + dt.timedelta(minutes=minutes)
    return {"request_id": rid, "received_at": at, "logged_at": at, "method": method,
            "path": path, "body": None if body is None else json.dumps(body)}


def rows_by(df, key):
    return {getattr(r, key): r for r in df.collect()}


def test_order_on_two_invoices_counts_twice_for_customers(spark):
    root = build(spark, customers=[customer(1)], suppliers=[{"id": 7, "name": "S"}],
                 trade_orders=[order(10, customer_id=1), order(11, supplier_id=7, ordertype="supplier")],
                 invoices=[invoice(20, "Paid"), invoice(21, "Unpaid")],
                 order_in_invoices=[link(1, 20, 10), link(2, 21, 10), link(3, 20, 11), link(4, 21, 11)])
    c = rows_by(P.customer_rollup(spark, root), "id")[1]
    assert (c.total_orders, c.total_paid_orders, c.total_unpaid_orders) == (1, 1, 1)
    s = rows_by(P.supplier_rollup(spark, root), "id")[7]
    assert (s.total_orders, s.total_paid_orders, s.total_unpaid_orders) == (1, 0, 1)


def test_three_kinds_of_empty_image_list(spark):
    root = build(spark, products=[product(1)], trade_orders=[order(10)],
                 product_in_order=[line(1, 10, 1, 2)])
    assert rows_by(PR.product_catalogue(spark, root), "id")[1].product_images == [None]
    assert rows_by(PR.product_detail(spark, root), "id")[1].product_images == []
    doc = rows_by(O.order_document(spark, root), "order_id")[10]
    assert doc.products[0].product_images is None


def test_order_without_lines_gets_one_null_struct(spark):
    root = build(spark, customers=[customer(1)], trade_orders=[order(10, customer_id=1)])
    listed = rows_by(O.order_list(spark, root), "order_id")[10]
    assert len(listed.products) == 1 and all(v is None for v in listed.products[0].asDict().values())
    open_order = rows_by(O.uninvoiced_customer(spark, root), "order_id")[10]
    assert open_order.product_count == 0


def test_null_times_sort_first_newest_first(spark):
    root = build(spark, customers=[customer(1, created=T0), customer(2, created=None),
                                   customer(3, created=T0 + dt.timedelta(days=1))])
    pos = {r.id: r.position for r in P.customer_rollup(spark, root).collect()}
    assert pos == {2: 1, 3: 2, 1: 3}


def test_line_supplier_name_is_the_orders_supplier(spark):
    root = build(spark, suppliers=[{"id": 7, "name": "Sup"}], customers=[customer(1)],
                 products=[product(1)],
                 trade_orders=[order(10, customer_id=1), order(11, supplier_id=7, ordertype="supplier")],
                 product_in_order=[line(1, 10, 1, 1), line(2, 11, 1, 1), line(3, 11, 99, 1)])
    docs = rows_by(O.order_document(spark, root), "order_id")
    assert docs[10].products[0].product_supplier_name is None
    names = {p.product_id: p.product_supplier_name for p in docs[11].products}
    assert names == {1: "Sup", 99: None}


def test_any_word_versus_joined_words(spark):
    root = build(spark, customers=[customer(1, "Foo"), customer(2, "Bar Foo"), customer(3, "a,b")],
                 trade_orders=[order(10, customer_id=1), order(11, customer_id=2), order(12, customer_id=3)])
    assert sorted(r.id for r in P.customer_search(spark, root, "a b").collect()) == [2, 3]
    assert [r.order_id for r in O.order_search_customer(spark, root, "a b").collect()] == [12]
    assert P.customer_search(spark, root, "   ").count() == 0


def test_like_wildcards_in_search(spark):
    root = build(spark, customers=[customer(1, "x"), customer(2, "")])
    assert sorted(r.id for r in P.customer_search(spark, root, "_").collect()) == [1, 2]
    assert sorted(r.id for r in P.customer_search(spark, root, "%").collect()) == [1, 2]


def test_months_of_different_years_merge(spark):
    root = build(spark, products=[product(1, quantity=3), product(2, quantity=4)],
                 trade_orders=[order(10, created=dt.datetime(2021, 5, 3)),
                               order(11, created=dt.datetime(2024, 5, 9))],
                 product_in_order=[line(1, 10, 1, 2), line(2, 11, 1, 1)])
    rows = PR.product_month_income(spark, root).collect()
    p1 = [r for r in rows if r.product_id == 1]
    assert len(p1) == 1 and p1[0].month == 5 and p1[0].times_sold == 2
    assert p1[0].income == 30 and p1[0].total_quantity_available == 6
    p2 = [r for r in rows if r.product_id == 2]
    assert len(p2) == 1 and p2[0].month is None and p2[0].income is None
    assert p2[0].total_quantity_available == 4


def test_cascade_removes_shared_invoice(spark):
    reqs = [request("d1", "/customer/deleteCustomer/1", None, method="DELETE")]
    root = build(spark, customers=[customer(1), customer(2)],
                 trade_orders=[order(10, customer_id=1), order(11, customer_id=2)],
                 invoices=[invoice(20), invoice(21)],
                 order_in_invoices=[link(1, 20, 10), link(2, 20, 11), link(3, 21, 11)],
                 write_requests=reqs)
    out = tempfile.mkdtemp()
    report = {r.table_name: (r.rows_before, r.rows_after)
              for r in PP.customer_cascade_delete(spark, root, out).collect()}
    assert report["invoices"] == (2, 1) and report["trade_orders"] == (2, 1)
    assert report["order_in_invoices"] == (3, 1)
    impact = PP.cascade_impact_report(spark, root).collect()
    assert [(r.order_id, r.invoice_id, r.still_linked) for r in impact] == [(11, 20, True)]


def test_statement_due_date_edges(spark):
    f, t = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
    days = {20: f, 21: t, 22: f - dt.timedelta(days=1), 23: t + dt.timedelta(days=1)}
    root = build(spark, customers=[customer(1)],
                 trade_orders=[order(10 + i, customer_id=1) for i in range(4)],
                 invoices=[invoice(k, "Unpaid", d) for k, d in days.items()],
                 order_in_invoices=[link(i, 20 + i, 10 + i) for i in range(4)])
    rows = I.statements(spark, root, "customer", "Unpaid", f, t).collect()
    assert sorted(r.invoice_id for r in rows) == [20, 21]


def test_duplicate_link_doubles_orders_and_products(spark):
    root = build(spark, customers=[customer(1)], products=[product(1)],
                 trade_orders=[order(10, customer_id=1)], invoices=[invoice(20)],
                 order_in_invoices=[link(1, 20, 10), link(2, 20, 10)],
                 product_in_order=[line(1, 10, 1, 3)])
    inv = rows_by(I.invoice_list(spark, root, "customer"), "id")[20]
    assert len(inv.orders) == 2 and len(inv.products) == 2


def test_reprice_uses_sent_prices_and_gst(spark):
    body = {"order_id": 10, "customer_id": 1, "supplier_id": None,
            "products": [{"product_id": 1, "quantity": 2, "product_sell_price": 10, "product_cost_price": 7},
                         {"product_id": 2, "quantity": "1", "product_sell_price": "5", "product_cost_price": 4}]}
    root = build(spark, customers=[customer(1)], products=[product(1), product(2)],
                 trade_orders=[order(10, customer_id=1, sub_total=99)],
                 write_requests=[request("u1", "/order/updateOrder", body, method="PUT")])
    r = PO.order_reprice_batch(spark, root, tempfile.mkdtemp()).collect()[0]
    assert (r.total_amount, r.gst_amount, r.sub_total, r.line_count) == (
        Decimal("25.625"), Decimal("0.625"), 99, 2)


def test_integrity_audit_finds_each_rule(spark):
    from kontor.operators import audit as A
    long_name = "n" * 256
    root = build(spark, customers=[customer(1), customer(1, "again"), customer(2, long_name),
                                   {**customer(3), "name": None}],
                 trade_orders=[order(10, customer_id=99)])
    out = tempfile.mkdtemp()
    got = {(r.table_name, r.rule, r.column_name): r.violations
           for r in A.integrity_audit(spark, root, out).collect()}
    assert got == {("customers", "pk_duplicate", "id"): 2,
                   ("customers", "too_long", "name"): 1,
                   ("customers", "too_long", "bill_to_name"): 1,
                   ("customers", "not_null", "name"): 1,
                   ("trade_orders", "fk_orphan", "customer_id"): 1}
    rows = spark.read.parquet(f"{out}/violations").where("rule = 'pk_duplicate'").collect()
    assert sorted(json.loads(r.row)["name"] for r in rows) == ["C", "again"]

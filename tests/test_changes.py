"""The change feed equals the difference between the dump and the tables after a
plain one-by-one replay. All rows and requests built here are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kontor.plans import changes
from kontor.plans.changes import table_changes
from sequential import changes as replayed
from test_traps import build, customer, invoice, line, link, order, product, request


def difference(spark, root, found):
    found = {(r.table_name, r.id): (r.op, r.changed, r.request_id) for r in found.collect()}
    wanted = {(t, i): tuple(rest) for t, i, *rest in replayed(spark, root)}
    return {k: (found.get(k), wanted.get(k)) for k in found.keys() | wanted.keys()
            if found.get(k) != wanted.get(k)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_given_log(spark, request, which):
    root = request.getfixturevalue(which)
    assert difference(spark, root, table_changes(spark, root)) == {}


def made_up_log(rng, n):
    """Requests that keep meeting the same few rows, new and removed ones included."""
    def some(most=12):
        return rng.randint(1, most)

    def entries(quantity):
        return [{"product_id": some(8), quantity: rng.randint(-3, 4), "product_sell_price": 10,
                 "product_cost_price": 7} for _ in range(rng.randint(0, 3))]

    def files(prefix=""):
        return [f"{prefix}{rng.choice('abcd')}" for _ in range(rng.randint(0, 3))]

    person = {c: "x" for c in ("name", "address", "contact_no", "person_in_charge", "bill_to_name",
                               "bill_to_address")}
    address = {"bill_to_address": {"a": 1}, "ship_to_address": "s", "due_date": "2026-03-01"}
    makers = [
        lambda: ("/customer/createCustomer", person, "POST"),
        lambda: ("/customer/updateCustomer", person | {"id": some(), "name": rng.choice("xy")}, "PUT"),
        lambda: ("/supplier/createSupplier", {"name": "s"}, "POST"),
        lambda: ("/products/createProduct", {"name": "p", "code": "c", "quantity": 5, "cost_price": 1,
                                             "sell_price": 2, "image": files()}, "POST"),
        lambda: ("/products/updateProducts", {
            "id": some(8), "name": "p", "code": "c", "quantity": some(), "cost_price": 1,
            "sell_price": rng.choice([2, None]), "image": files(),
            "oldImages": files("/productsImages/")}, "PUT"),
        lambda: (f"/products/deleteProducts/{some()}", None, "DELETE"),
        lambda: ("/order/createOrder", {
            "selectedProducts": entries("quantity"), "totalAmount": 1, "GST_amount": 1,
            "name_id": rng.choice([some(5), None]), "orderType": rng.choice(["customer", "supplier"]),
            "discountType": "flat", "discountPrice": 0, "subTotal": 1}, "POST"),
        lambda: ("/order/updateOrder", {
            "order_id": some(), "customer_id": rng.choice([some(5), None]),
            "supplier_id": rng.choice([some(5), None]), "products": entries("quantity")}, "PUT"),
        lambda: ("/order/cancelOrder", {"order_id": some(), "status": "cancel"}, "POST"),
        lambda: ("/invoice/createInvoice", address | {
            "order_id": rng.choice([some(), [some(), some()], []]), "orderType": "customer",
            "products": entries("product_quantity")}, "POST"),
        lambda: ("/invoice/updateInvoices", address | {
            "invoiceId": some(), "order_id": rng.choice([some(), [some(), some()]])}, "PUT"),
        lambda: ("/invoice/updateInvoiceStatus", {"id": some(), "status": "Paid"}, "PUT")]
    removals = ["/order/deleteOrder"] * 3 + ["/invoice/deleteInvoice", "/customer/deleteCustomer",
                                            "/supplier/deleteSupplier"]
    for i in range(n):
        path, body, method = (f"{rng.choice(removals)}/{some()}", None, "DELETE") \
            if rng.random() < 0.12 else rng.choice(makers)()
        yield request(f"r{i:04}", path, body, method, i)


@pytest.mark.parametrize("seed", range(4))
def test_made_up_log(spark, seed):
    rng = random.Random(seed)
    ids = range(1, 9)
    root = build(
        spark, customers=[customer(i) for i in range(1, 4)],
        suppliers=[{"id": i, "name": "s"} for i in range(1, 4)],
        products=[product(i, rng.randint(0, 9)) for i in range(1, 6)],
        product_images=[{"id": i, "product_id": rng.randint(1, 5),
                         "image_url": f"/productsImages/{rng.choice('abcd')}"} for i in ids],
        # Some parties and orders that rows refer to aren't there.
        trade_orders=[order(i, rng.randint(1, 4), rng.choice([None, 1])) for i in ids],
        product_in_order=[line(i, rng.randint(1, 10), 1, 1) for i in range(1, 20)],
        invoices=[invoice(i) for i in ids],
        order_in_invoices=[link(i, rng.randint(1, 9) if i > 1 or seed % 2 else None,
                                rng.choice([1, 2, 3, 4, 5, 9, None] if i > 1 else [1]))
                           for i in range(1, 14)],
        write_requests=list(made_up_log(rng, 40 * (seed + 1))))
    assert difference(spark, root, table_changes(spark, root)) == {}


def test_changes_bring_a_table_up_to_date(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    made = spark.createDataFrame([("update", 1, "x"), ("delete", 2, None), ("insert", 4, "d")],
                                 "op string, id long, name string")
    assert sorted(map(tuple, changes.merged(table, made).collect())) == [
        (1, "x"), (3, "c"), (4, "d")]
    assert changes.merged(table, made.where(F.lit(False))).count() == 3


def test_bringing_a_table_up_to_date_does_not_sort_it(spark):
    table = spark.range(9)
    made = spark.createDataFrame([("delete", 2)], "op string, id long")
    plan = changes.merged(table, made)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan

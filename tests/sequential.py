"""The write requests applied one by one to tables held in plain dictionaries."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from kontor.plans.changes import CHANGED_TABLES, ROUTES
from kontor.plans.entities import (COMPANY_PROFILE_COLUMNS, COMPANY_REQUIRED, ENTITY_COLUMNS,
                                   NUMERIC_COLUMNS, TABLE_OF, TEXT_LIMIT, UNLIMITED_TEXT)


def decimal(v, places=None):
    try:
        d = Decimal(str(v).strip()) if v is not None and not isinstance(v, (dict, list)) else None
    except InvalidOperation:
        return None
    return d.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) if d is not None and places is not None else d


def integer(v):
    d = decimal(v)
    return int(d) if d is not None and d == int(d) else None


def body_of(text):
    try:
        body = json.loads(text)
    except (TypeError, ValueError):
        return None
    return body if isinstance(body, dict) else None


def text(v):
    return v if v is None or isinstance(v, str) else json.dumps(v)


def as_list(v):
    return [] if v is None else v if isinstance(v, list) else [v]


class State:
    def __init__(self, tables):
        self.tables = {n: {r["id"]: dict(r) for r in rows} for n, rows in tables.items()}
        self.last = {n: max(rows, default=299999) for n, rows in self.tables.items()}
        self.made, self.gone = {}, {}

    def add(self, table, **row):
        self.last[table] += 1
        self.tables[table][self.last[table]] = {"id": self.last[table], **row}
        self.made[table, self.last[table]] = self.request
        return self.last[table]

    def drop(self, table, test):
        for key in [k for k, row in self.tables[table].items() if test(row)]:
            del self.tables[table][key]
            self.gone[table, key] = self.request

    def entity_values(self, entity, b):
        values = {}
        for c in ENTITY_COLUMNS[entity]:
            v = integer(b.get(c)) if c in NUMERIC_COLUMNS else text(b.get(c))
            if v is None or isinstance(v, str) and len(v) > TEXT_LIMIT and (
                    entity, c) not in UNLIMITED_TEXT:
                return None
            values[c] = v
        return values

    def apply(self, request_id, method, path, body):
        self.request, t = request_id, self.tables
        _, area, action, *rest = path.split("/")
        if method == "DELETE":
            if rest and rest[0].isascii() and rest[0].isdigit():
                getattr(self, action)(int(rest[0]))
            return
        b = body_of(body)
        if b is None:
            return
        for entity in ENTITY_COLUMNS:
            table = TABLE_OF[entity]
            if action == f"create{entity.title()}":
                values = self.entity_values(entity, b)
                if values:
                    key = self.add(table, **values, **({"status": "notTrash"} if entity == "product" else {}))
                    for f in as_list(b.get("image")) if entity == "product" else []:
                        self.add("product_images", product_id=key, image_url=f"/productsImages/{f}")
                return
            if action.removesuffix("s") == f"update{entity.title()}":
                row, values = t[table].get(integer(b.get("id"))), self.entity_values(entity, b)
                if row and entity == "product":
                    self.images(row["id"], as_list(b.get("image")), as_list(b.get("oldImages")))
                if row and values:
                    row.update(values)
                return
        getattr(self, action)(b)

    def images(self, product, new, old):
        rows = self.tables["product_images"]
        new = [f"/productsImages/{f}" for f in new]
        if not new:
            return self.drop("product_images",
                             lambda r: r["product_id"] == product and r["image_url"] in old)
        for i, url in enumerate(new):
            hit = [r for r in rows.values() if i < len(old) and r["product_id"] == product
                   and r["image_url"] == old[i]]
            for r in hit:
                r["image_url"] = url
            if not hit:
                self.add("product_images", product_id=product, image_url=url)

    def party(self, b, table, field):
        key = integer(b.get(field))
        return b.get(field) is None or key in self.tables[table], key

    def createOrder(self, b):
        customer = b.get("orderType") == "customer"
        known, party = self.party(b, "customers" if customer else "suppliers", "name_id")
        money = {"sub_total": decimal(b.get("subTotal"), 0), "total_amount": decimal(b.get("totalAmount"), 3),
                 "gst_amount": decimal(b.get("GST_amount"), 3),
                 "discount_amount": decimal(b.get("discountPrice"), 3)}
        if not known or None in money.values() or b.get("discountType") is None:
            return
        key = self.add("trade_orders", customer_id=party if customer else None,
                       supplier_id=None if customer else party)
        for e in b.get("selectedProducts") or []:
            if integer(e.get("product_id")) not in self.tables["products"] or integer(e.get("quantity")) is None:
                break
            self.add("product_in_order", order_id=key)

    def updateOrder(self, b):
        row = self.tables["trade_orders"].get(integer(b.get("order_id")))
        (c_ok, customer), (s_ok, supplier) = (self.party(b, "customers", "customer_id"),
                                              self.party(b, "suppliers", "supplier_id"))
        if not row or not c_ok or not s_ok:
            return
        price = "product_sell_price" if b.get("customer_id") not in (None, "", 0, "0") else "product_cost_price"
        base = sum(((decimal(e.get("quantity")) or 0) * (decimal(e.get(price)) or 0)
                    for e in b.get("products") or []), Decimal(0))
        gst = base * Decimal("0.025")
        row.update(customer_id=customer, supplier_id=supplier, gst_amount=decimal(gst, 3),
                   total_amount=decimal(base + gst, 3))
        self.drop("product_in_order", lambda r: r["order_id"] == row["id"])
        for e in b.get("products") or []:
            if integer(e.get("product_id")) not in self.tables["products"]:
                break
            self.add("product_in_order", order_id=row["id"])

    def cancelOrder(self, b):
        row = self.tables["trade_orders"].get(integer(b.get("order_id")))
        if row:
            row["order_status"] = text(b.get("status"))

    def deleteOrder(self, key):
        known = key in self.tables["trade_orders"]
        for table in ("product_in_order", "order_in_invoices"):
            self.drop(table, lambda r: r["order_id"] == key)
        self.drop("trade_orders", lambda r: r["id"] == key)
        linked = {r["invoice_id"] for r in self.tables["order_in_invoices"].values()}
        if known and None not in linked:
            self.drop("invoices", lambda r: r["id"] not in linked)

    def link(self, invoice, orders):
        for order in map(integer, orders):
            if order not in self.tables["trade_orders"]:
                return False
            self.add("order_in_invoices", invoice_id=invoice, order_id=order)
        return True

    def createInvoice(self, b):
        key = self.add("invoices", status="Unpaid")
        if not self.link(key, as_list(b.get("order_id"))):
            return
        for e in b.get("products") or []:
            row, n = self.tables["products"].get(integer(e.get("product_id"))), integer(e.get("product_quantity"))
            if row and n is not None and row["quantity"] > 0:
                row["quantity"] += -n if b.get("orderType") == "customer" else n

    def updateInvoices(self, b):
        row = self.tables["invoices"].get(integer(b.get("invoiceId")))
        sent = {c: b.get(c) for c in ("bill_to_address", "ship_to_address", "due_date")}
        if not row or None in sent.values():
            return
        row.update({c: json.dumps(v) if c != "due_date" else v for c, v in sent.items()})
        self.drop("order_in_invoices", lambda r: r["invoice_id"] == row["id"])
        if isinstance(b.get("order_id"), list):
            self.link(row["id"], b["order_id"])

    def updateInvoiceStatus(self, b):
        row = self.tables["invoices"].get(integer(b.get("id")))
        if row:
            row["status"] = text(b.get("status"))

    def deleteInvoice(self, key):
        self.drop("order_in_invoices", lambda r: r["invoice_id"] == key)
        self.drop("invoices", lambda r: r["id"] == key)

    def remove_party(self, table, column, key):
        orders = {r["id"] for r in self.tables["trade_orders"].values() if r[column] == key}
        invoices = {r["invoice_id"] for r in self.tables["order_in_invoices"].values()
                    if r["order_id"] in orders} - {None}
        self.drop("order_in_invoices", lambda r: r["order_id"] in orders or r["invoice_id"] in invoices)
        self.drop("invoices", lambda r: r["id"] in invoices)
        self.drop("product_in_order", lambda r: r["order_id"] in orders)
        self.drop("trade_orders", lambda r: r["id"] in orders)
        self.drop(table, lambda r: r["id"] == key)

    def deleteCustomer(self, key):
        self.remove_party("customers", "customer_id", key)

    def deleteSupplier(self, key):
        self.remove_party("suppliers", "supplier_id", key)

    def deleteProducts(self, key):
        if key in self.tables["products"]:
            self.tables["products"][key]["status"] = "trash"

    def updateCompanyDetail(self, b):
        row, gst = self.tables["company_data"].get(integer(b.get("companyId"))), decimal(b.get("gst"), 3)
        if row and gst is not None and all(b.get(c) is not None for c in COMPANY_REQUIRED):
            row.update({c: text(b.get(c)) for c in COMPANY_PROFILE_COLUMNS}, gst_amount=gst)


def same(column, a, b):
    if column.endswith("_to_address") and isinstance(a, str) and isinstance(b, str):
        try:
            return json.loads(a) == json.loads(b)
        except ValueError:
            return a == b
    return str(a) == str(b) if column == "due_date" else a == b


def changes(spark, root):
    """(table_name, id, op, changed, request_id) after all requests in received order."""
    tables = {n: [r.asDict() for r in spark.read.parquet(f"{root}/{n}.parquet").collect()]
              for n in (*CHANGED_TABLES, "write_requests")}
    copies = defaultdict(list)
    for r in tables.pop("write_requests"):
        copies[r["request_id"]].append(r)
    state = State(tables)
    first = [min(c, key=lambda r: r["logged_at"]) for c in copies.values()]
    for r in sorted(first, key=lambda r: (r["received_at"], r["request_id"])):
        if any(r["path"] == p or r["method"] == "DELETE" and r["path"].startswith(p + "/") for p in ROUTES):
            state.apply(r["request_id"], r["method"], r["path"], r["body"])
    for table, rows in tables.items():
        before, after = {r["id"]: r for r in rows}, state.tables[table]
        for key in before.keys() | after.keys():
            if key not in after:
                yield table, key, "delete", None, state.gone[table, key]
            elif key not in before:
                yield table, key, "insert", None, state.made[table, key]
            else:
                old, new = before[key], after[key]
                changed = sorted(c for c in old if c != "updated_at" and not same(c, old[c], new[c]))
                if changed:
                    yield table, key, "update", changed, None

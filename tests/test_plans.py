"""Batch change-set jobs: reference SQL where SQL states the result, and
sequential replays in plain Python where the result depends on order."""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal

import pandas as pd
import pytest

from kontor.plans import entities as PE
from kontor.plans import orders as PO


# --------------------------------------------------------------------------
# Sequential replays
# --------------------------------------------------------------------------

def _requests(root: str, path: str) -> list[dict]:
    """First copy of each request to ``path`` with a JSON-object body, in
    (received_at, request_id) order."""
    log = pd.read_parquet(f"{root}/write_requests.parquet")
    log = log.sort_values(["logged_at"]).drop_duplicates("request_id", keep="first")
    log = log[log["path"] == path].sort_values(["received_at", "request_id"])
    out = []
    for r in log.itertuples():
        try:
            body = json.loads(r.body) if r.body else None
        except ValueError:
            body = None
        if isinstance(body, dict):
            out.append({"request_id": r.request_id, "received_at": r.received_at,
                        "method": r.method, "body": body})
    return out


def _int(v):
    try:
        d = Decimal(str(v).strip())
    except Exception:
        return None
    return int(d) if d == d.to_integral_value() else None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_order_create_equals_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    customers = set(pd.read_parquet(f"{root}/customers.parquet")["id"])
    suppliers = set(pd.read_parquet(f"{root}/suppliers.parquet")["id"])
    products = set(pd.read_parquet(f"{root}/products.parquet")["id"])
    next_id = int(pd.read_parquet(f"{root}/trade_orders.parquet")["id"].max())
    expected = {}
    for r in _requests(root, "/order/createOrder"):
        b = r["body"]
        cust = b.get("orderType") == "customer"
        name_id = b.get("name_id")
        if name_id is not None and _int(name_id) not in (customers if cust else suppliers):
            continue

        def num(k):
            try:
                return Decimal(str(b.get(k)).strip()) if b.get(k) is not None else None
            except Exception:
                return None
        if any(num(k) is None for k in ("subTotal", "totalAmount", "GST_amount", "discountPrice")):
            continue
        if b.get("discountType") is None:
            continue
        lines = 0
        for e in b.get("selectedProducts") or []:
            if _int(e.get("product_id")) not in products or _int(e.get("quantity")) is None:
                break
            lines += 1
        next_id += 1
        expected[r["request_id"]] = (next_id, _int(name_id) if cust and name_id is not None else None,
                                     lines, num("totalAmount").quantize(Decimal("0.001")))
    got = {r.request_id: (r.id, r.customer_id, r.line_count, r.total_amount)
           for r in PO.order_create_batch(spark, root, tempfile.mkdtemp()).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_order_reprice_equals_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    orders = pd.read_parquet(f"{root}/trade_orders.parquet").set_index("id")
    products = set(pd.read_parquet(f"{root}/products.parquet")["id"])
    expected = {}
    for r in _requests(root, "/order/updateOrder"):
        if r["method"] != "PUT":
            continue
        b = r["body"]
        oid = _int(b.get("order_id"))
        if oid not in orders.index:
            continue
        c = b.get("customer_id")
        sell = c not in (None, "", 0, "0")
        base = Decimal(0)
        lines = 0
        stop = False
        for e in b.get("products") or []:
            price = e.get("product_sell_price") if sell else e.get("product_cost_price")
            base += Decimal(str(e.get("quantity"))) * Decimal(str(price))
            if not stop and _int(e.get("product_id")) in products:
                lines += 1
            else:
                stop = True
        gst = base * Decimal("2.5") / 100
        expected[oid] = ((base + gst).quantize(Decimal("0.001")), gst.quantize(Decimal("0.001")),
                         lines, r["request_id"])
    got = {r.id: (r.total_amount, r.gst_amount, r.line_count, r.request_id)
           for r in PO.order_reprice_batch(spark, root, tempfile.mkdtemp()).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_logo_upsert_equals_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    companies = set(pd.read_parquet(f"{root}/company_data.parquet")["id"])
    rows = [list(x) for x in pd.read_parquet(f"{root}/company_logo.parquet").itertuples(index=False)]
    for r in _requests(root, "/users/change_image"):
        cid = _int(r["body"].get("companyId"))
        if cid not in companies:
            continue
        logo = "/company_logo/" + str(r["body"].get("image"))
        mine = [x for x in rows if x[0] == cid]
        if not mine:
            rows.append([cid, logo])
        for x in mine:
            x[1] = logo
    expected = {}
    for cid, img in rows:
        key = None if cid is None or pd.isna(cid) else int(cid)
        n, best = expected.get(key, (0, None))
        expected[key] = (n + 1, img if best is None or img > best else best)
    got = {r.company_id: (r.row_count, r.image)
           for r in PE.logo_upsert_batch(spark, root, tempfile.mkdtemp()).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_image_replace_equals_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    products = set(pd.read_parquet(f"{root}/products.parquet")["id"])
    images = pd.read_parquet(f"{root}/product_images.parquet")
    state = {}
    for r in images.itertuples():
        if r.product_id is not None and not pd.isna(r.product_id):
            state.setdefault(int(r.product_id), []).append(r.image_url)
    touched = set()
    for r in _requests(root, "/products/updateProducts"):
        b = r["body"]
        pid = _int(b.get("id"))
        if pid not in products:
            continue
        touched.add(pid)
        new = b.get("image")
        new = [] if new is None else (new if isinstance(new, list) else [new])
        new = ["/productsImages/" + str(x) for x in new]
        old = b.get("oldImages")
        old = [] if old is None else (old if isinstance(old, list) else [old])
        rows = state.setdefault(pid, [])
        if new:
            for i, url in enumerate(new):
                if i < len(old) and old[i] in rows:
                    rows[:] = [url if x == old[i] else x for x in rows]
                else:
                    rows.append(url)
        else:
            rows[:] = [x for x in rows if x not in old]
    expected = sorted((p, u) for p in touched for u in state.get(p, []))
    got = sorted((r.product_id, r.image_url)
                 for r in PE.image_replace_batch(spark, root, tempfile.mkdtemp()).collect())
    assert got == expected


def test_entity_insert_keys_are_dense_and_new(spark, small):
    rows = PE.entity_insert_batch(spark, small, tempfile.mkdtemp()).collect()
    for entity, table in (("customer", "customers"), ("supplier", "suppliers"),
                          ("product", "products")):
        top = int(pd.read_parquet(f"{small}/{table}.parquet")["id"].max())
        ids = sorted(r.id for r in rows if r.entity == entity)
        assert ids == list(range(top + 1, top + 1 + len(ids)))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_company_update_equals_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    companies = set(pd.read_parquet(f"{root}/company_data.parquet")["id"])
    required = PE.COMPANY_REQUIRED
    expected = {}
    for r in _requests(root, "/users/updateCompanyDetail"):
        b = r["body"]
        if r["method"] != "PUT" or _int(b.get("companyId")) not in companies:
            continue
        try:
            gst = Decimal(str(b.get("gst")).strip()).quantize(Decimal("0.001"))
        except Exception:
            continue
        if any(b.get(c) is None for c in required):
            continue
        expected[_int(b["companyId"])] = (b.get("company_name"), b.get("company_email"), gst,
                                          r["request_id"])
    got = {r.id: (r.company_name, r.company_email, r.gst_amount, r.request_id)
           for r in PE.company_update_batch(spark, root, tempfile.mkdtemp()).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_entity_update_equals_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    expected = {}
    for entity in ("customer", "supplier", "product"):
        ids = set(pd.read_parquet(f"{root}/{PE.TABLE_OF[entity]}.parquet")["id"])
        for r in _requests(root, PE.UPDATE_PATH[entity]):
            b = r["body"]
            if r["method"] != "PUT" or _int(b.get("id")) not in ids:
                continue
            ok = True
            for c in PE.ENTITY_COLUMNS[entity]:
                v = b.get(c)
                if v is None:
                    ok = False
                elif c in PE.NUMERIC_COLUMNS:
                    n = _int(v)
                    ok = ok and n is not None and (c != "quantity" or -2 ** 31 <= n < 2 ** 31)
                elif (entity, c) not in PE.UNLIMITED_TEXT and len(str(v)) > PE.TEXT_LIMIT:
                    ok = False
            if ok:
                expected[(entity, _int(b["id"]))] = (b["name"], r["request_id"])
    got = {(r.entity, r.id): (r.name, r.request_id)
           for r in PE.entity_update_batch(spark, root, tempfile.mkdtemp()).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_entity_insert_equals_sequential_replay(spark, request, which):
    root = request.getfixturevalue(which)
    expected = {}
    for entity in ("customer", "supplier", "product"):
        top = int(pd.read_parquet(f"{root}/{PE.TABLE_OF[entity]}.parquet")["id"].max())
        for r in _requests(root, PE.CREATE_PATH[entity]):
            b = r["body"]
            if r["method"] != "POST":
                continue
            ok = True
            for c in PE.ENTITY_COLUMNS[entity]:
                v = b.get(c)
                if v is None:
                    ok = False
                elif c in PE.NUMERIC_COLUMNS:
                    n = _int(v)
                    ok = ok and n is not None and (c != "quantity" or -2 ** 31 <= n < 2 ** 31)
                elif (entity, c) not in PE.UNLIMITED_TEXT and len(str(v)) > PE.TEXT_LIMIT:
                    ok = False
            if not ok:
                continue
            top += 1
            images = b.get("image") if entity == "product" else None
            count = 0 if images is None else (len(images) if isinstance(images, list) else 1)
            expected[r["request_id"]] = (entity, top, b["name"], count)
    got = {r.request_id: (r.entity, r.id, r.name, r.image_count)
           for r in PE.entity_insert_batch(spark, root, tempfile.mkdtemp()).collect()}
    assert got == expected

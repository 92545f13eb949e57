"""Batch jobs for order requests: create, re-price, cancel, delete.

Each job takes the dump folder (or opened ``Tables``) and an optional output
folder, applies all requests of its route at once, writes the changed
tables and returns its report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.requests import (as_decimal, as_long, deleted_ids, parse_body,
                                requests_for)
from ..sources.tables import as_tables
from .common import (arrival_order, last_request_wins, new_keys, output_folder,
                     quarantine, row_counts, write_table)


def _valid_prefix(entries: DataFrame, ok: str) -> DataFrame:
    """Keep, per request, entries before the first one where ``ok`` is false."""
    first_bad = (entries.where(~F.col(ok)).groupBy("request_id")
                 .agg(F.min("pos").alias("_bad")))
    return (entries.join(first_bad, "request_id", "left")
            .where(F.col("_bad").isNull() | (F.col("pos") < F.col("_bad")))
            .drop("_bad"))


def _product_entries(reqs: DataFrame, products: DataFrame, array: str,
                     qty_field: str) -> DataFrame:
    """One row per list entry: request_id, pos, product_id, quantity, ok
    (product exists and quantity is an integer)."""
    ids = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    entries = (reqs.select("request_id", F.posexplode(f"b.{array}").alias("pos", "e"))
               .select("request_id", "pos", as_long(F.col("e.product_id")).alias("product_id"),
                       as_long(F.col(f"e.{qty_field}")).alias("quantity"), "e"))
    return (entries.join(ids, "product_id", "left")
            .withColumn("ok", F.coalesce("_known", F.lit(False)) & F.col("quantity").isNotNull()
                        & F.col("quantity").between(-(2 ** 31), 2 ** 31 - 1))
            .drop("_known"))


def with_create_reason(reqs: DataFrame) -> DataFrame:
    """createOrder requests with the ``reason`` to drop each, NULL to keep it.

    ``_name_id`` is the party that a request names; ``_c_ok`` and ``_s_ok`` tell
    whether there is such a customer or supplier.
    """
    b = F.col("b")
    party_ok = F.when(b["orderType"] == "customer", F.col("_c_ok")).otherwise(F.col("_s_ok"))
    reason = F.when(b["name_id"].isNotNull() & ~F.coalesce(party_ok, F.lit(False)),
                    F.lit("unknown_party"))
    for field, why in [("subTotal", "bad_sub_total"), ("totalAmount", "bad_total_amount"),
                       ("GST_amount", "bad_gst_amount"), ("discountPrice", "bad_discount_price")]:
        scale, typ = (0, "bigint") if field == "subTotal" else (3, "decimal(18,3)")
        reason = reason.when(as_decimal(b[field], scale).try_cast(typ).isNull(), F.lit(why))
    return reqs.withColumn("reason", reason.when(b["discountType"].isNull(),
                                                 F.lit("missing_discount_type")))


def order_headers(kept: DataFrame, *also: str) -> DataFrame:
    """The order header that each kept createOrder request asks for, without id."""
    b = F.col("b")
    is_customer = b["orderType"] == "customer"
    return kept.select(
        "request_id", "received_at", *also,
        F.when(is_customer, F.col("_name_id")).alias("customer_id"),
        F.when(~is_customer | b["orderType"].isNull(), F.col("_name_id")).alias("supplier_id"),
        b["orderType"].alias("ordertype"),
        as_decimal(b["subTotal"], 0).try_cast("bigint").alias("sub_total"),
        as_decimal(b["totalAmount"]).try_cast("decimal(18,3)").alias("total_amount"),
        as_decimal(b["GST_amount"]).try_cast("decimal(18,3)").alias("gst_amount"),
        b["discountType"].alias("discount_type"),
        as_decimal(b["discountPrice"]).try_cast("decimal(18,3)").alias("discount_amount"),
        b["clientNote"].alias("client_note"),
        F.lit("success").alias("order_status"),
        F.col("received_at").cast("timestamp_ntz").alias("created_at"))


def order_create_batch(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply createOrder requests: one new order per kept request, with new
    ids above the current maximum in (received_at, request_id) order, and
    one line per selected product up to the first unknown product or
    non-integer quantity. Dropped requests are quarantined with a reason."""
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "order_create")
    reqs = parse_body(requests_for(t.write_requests, "/order/createOrder"), "/order/createOrder")
    cust = t.customers.select(F.col("id").alias("_cid"), F.lit(True).alias("_c_ok"))
    sup = t.suppliers.select(F.col("id").alias("_sid"), F.lit(True).alias("_s_ok"))
    reqs = with_create_reason(
        reqs.withColumn("_name_id", as_long(F.col("b.name_id")))
        .join(cust, F.col("_name_id") == F.col("_cid"), "left")
        .join(sup, F.col("_name_id") == F.col("_sid"), "left"))
    quarantine(reqs.where(F.col("reason").isNotNull()), folder, F.col("reason"))
    kept = reqs.where(F.col("reason").isNull())

    entries = _valid_prefix(_product_entries(kept, t.products, "selectedProducts", "quantity"), "ok")
    line_counts = entries.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("line_count"))
    headers = order_headers(kept)
    headers = new_keys(headers, t.trade_orders, arrival_order())
    new_orders = write_table(
        headers.select("id", "customer_id", "supplier_id", "ordertype", "sub_total",
                       "order_status", "total_amount", "gst_amount", "discount_type",
                       "discount_amount", "client_note", "created_at",
                       F.col("received_at").alias("updated_at"), "request_id"),
        folder, "trade_orders_appended")
    lines = (entries.join(new_orders.select("request_id", F.col("id").alias("order_id"),
                                            F.col("created_at"), F.col("updated_at")),
                          "request_id")
             .select("request_id", "pos", "product_id", "order_id",
                     F.col("quantity").cast("int").alias("product_quantity"),
                     "created_at", "updated_at"))
    lines = new_keys(lines, t.product_in_order,
                     [F.col("order_id").asc(), F.col("pos").asc()])
    write_table(lines.drop("request_id", "pos"), folder, "product_in_order_appended")
    return (new_orders.join(line_counts, "request_id", "left")
            .select("request_id", "id", "customer_id", "supplier_id", "ordertype",
                    "sub_total", "total_amount", "gst_amount", "discount_type",
                    "discount_amount", "client_note", "order_status", "created_at",
                    F.coalesce("line_count", F.lit(0)).cast("int").alias("line_count")))


def _truthy(raw) -> F.Column:
    """JavaScript truthiness of a sent id: present and not 0, null or empty."""
    d = F.trim(raw).try_cast("decimal(38,10)")
    return raw.isNotNull() & (raw != "") & (F.coalesce(d, F.lit(1)) != 0)


def sent_total(body: F.Column) -> F.Column:
    """Sum of quantity x price over the products of an updateOrder request: sell
    prices when a customer is named, else cost prices; 0 without products."""
    def number(raw: F.Column) -> F.Column:
        return F.trim(raw).try_cast("decimal(38,10)")

    price = F.when(_truthy(body["customer_id"]), F.lit("sell")).otherwise(F.lit("cost"))
    amounts = F.transform(body["products"], lambda e: number(e["quantity"]) * F.when(
        price == "sell", number(e["product_sell_price"])).otherwise(
            number(e["product_cost_price"])))
    total = F.aggregate(amounts, F.lit(0).cast("decimal(38,6)"), lambda a, v: (
        a + F.coalesce(v, F.lit(0))).cast("decimal(38,6)"))
    return F.coalesce(total, F.lit(0).cast("decimal(38,6)"))


def gst_of(base: F.Column, percent: float = 2.5) -> F.Column:
    return base * F.lit(percent).cast("decimal(10,4)") / 100


def order_reprice_batch(spark: SparkSession, source, out: str | None = None,
                        gst_percent: float = 2.5) -> DataFrame:
    """Apply updateOrder requests: total = sum of quantity x sent sell price
    (sent cost price when no customer id is sent) plus GST at ``gst_percent``,
    both party ids set as sent, and the order's lines replaced by the sent
    products up to the first unknown product. Last request per order wins."""
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "order_reprice")
    reqs = parse_body(requests_for(t.write_requests, "/order/updateOrder", "PUT"),
                      "/order/updateOrder")
    reqs = reqs.withColumn("order_id", as_long(F.col("b.order_id")))
    known = t.trade_orders.select(F.col("id").alias("order_id"))
    reqs = reqs.join(known, "order_id", "left_semi")
    win = last_request_wins(reqs.select("order_id", "request_id", "received_at", "b"), "order_id")
    with_customer = _truthy(F.col("b.customer_id"))
    entries = win.select("order_id", "request_id", "received_at",
                         with_customer.alias("_sell"),
                         F.posexplode("b.products").alias("pos", "e"))
    price = F.when(F.col("_sell"), F.col("e.product_sell_price")).otherwise(F.col("e.product_cost_price"))
    amount = (F.trim(F.col("e.quantity")).try_cast("decimal(38,10)")
              * F.trim(price).try_cast("decimal(38,10)"))
    base = entries.groupBy("order_id").agg(F.sum(amount).alias("base"))
    # An order without entries costs nothing.
    base_or_zero = F.coalesce(F.col("base"), F.lit(0))
    gst = (base_or_zero * F.lit(gst_percent).cast("decimal(10,4)") / 100)
    ids = t.products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    new_lines = _valid_prefix(
        entries.select("order_id", "request_id", "received_at", "pos",
                       as_long(F.col("e.product_id")).alias("product_id"),
                       as_long(F.col("e.quantity")).try_cast("int").alias("product_quantity"))
        .join(ids, "product_id", "left")
        .withColumn("ok", F.coalesce("_known", F.lit(False))).drop("_known"), "ok")
    line_counts = new_lines.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("line_count"))
    updates = (win.join(base, "order_id", "left").join(line_counts, "order_id", "left")
               .select(F.col("order_id").alias("id"),
                       as_long(F.col("b.customer_id")).alias("new_customer_id"),
                       as_long(F.col("b.supplier_id")).alias("new_supplier_id"),
                       gst.try_cast("decimal(18,3)").alias("new_gst"),
                       (base_or_zero + gst).try_cast("decimal(18,3)").alias("new_total"),
                       F.coalesce("line_count", F.lit(0)).cast("int").alias("line_count"),
                       "request_id", F.col("received_at").alias("new_updated_at")))
    orders = t.trade_orders.join(updates, "id", "left")
    hit = F.col("request_id").isNotNull()
    rewritten = orders.select(
        "id",
        F.when(hit, F.col("new_customer_id")).otherwise(F.col("customer_id")).alias("customer_id"),
        F.when(hit, F.col("new_supplier_id")).otherwise(F.col("supplier_id")).alias("supplier_id"),
        "ordertype", "sub_total", "order_status",
        F.when(hit, F.col("new_total")).otherwise(F.col("total_amount")).alias("total_amount"),
        F.when(hit, F.col("new_gst")).otherwise(F.col("gst_amount")).alias("gst_amount"),
        "discount_type", "discount_amount", "client_note", "created_at",
        F.when(hit, F.col("new_updated_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    write_table(rewritten, folder, "trade_orders")
    kept_lines = t.product_in_order.join(updates.select(F.col("id").alias("order_id")),
                                         "order_id", "left_anti")
    added = new_keys(new_lines.select("order_id", "pos", "product_id", "product_quantity",
                                      F.col("received_at").cast("timestamp_ntz").alias("created_at"),
                                      F.col("received_at").alias("updated_at")),
                     t.product_in_order, [F.col("order_id").asc(), F.col("pos").asc()])
    write_table(kept_lines.unionByName(added.drop("pos")), folder, "product_in_order")
    return (updates.join(t.trade_orders.select("id", "sub_total"), "id")
            .select("id", F.col("new_customer_id").alias("customer_id"),
                    F.col("new_supplier_id").alias("supplier_id"),
                    F.col("new_total").alias("total_amount"),
                    F.col("new_gst").alias("gst_amount"),
                    "sub_total", "line_count", "request_id"))


def order_cancel_batch(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply cancelOrder requests: the last request per order sets its status
    to the sent text exactly (NULL when absent); unknown orders are ignored.
    Returns every order with its status and whether a request hit it."""
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "order_cancel")
    reqs = parse_body(requests_for(t.write_requests, "/order/cancelOrder", "POST"),
                      "/order/cancelOrder")
    reqs = reqs.select(as_long(F.col("b.order_id")).alias("id"), "request_id", "received_at",
                       F.col("b.status").alias("new_status"))
    win = last_request_wins(reqs.where(F.col("id").isNotNull()), "id")
    orders = t.trade_orders.join(win.select("id", "new_status", "received_at"), "id", "left")
    hit = F.col("received_at").isNotNull()
    rewritten = orders.select(
        *[F.when(hit, F.col("new_status")).otherwise(F.col("order_status")).alias("order_status")
          if c == "order_status" else F.col(c) for c in t.trade_orders.columns],
        hit.alias("changed"))
    written = write_table(rewritten, folder, "trade_orders")
    return written.select("id", "order_status", "changed")


def order_delete_batch(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply deleteOrder requests: remove the orders, their lines and links,
    then every invoice no remaining link names -- unless a remaining link
    has a NULL invoice_id (SQL NOT IN) or no requested id was an order.

    The NOT IN is split into a scalar NULL check and an anti join, so no
    side of it has to be broadcast.
    """
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "order_delete")
    gone = deleted_ids(t.write_requests, "/order/deleteOrder")
    orders = t.trade_orders.join(gone, "id", "left_anti")
    gone_orders = gone.withColumnRenamed("id", "order_id")
    lines = t.product_in_order.join(gone_orders, "order_id", "left_anti")
    links = t.order_in_invoices.join(gone_orders, "order_id", "left_anti")
    orders_w = write_table(orders, folder, "trade_orders")
    lines_w = write_table(lines, folder, "product_in_order")
    links_w = write_table(links, folder, "order_in_invoices")
    any_deleted = t.trade_orders.join(gone, "id", "left_semi").select(
        F.count(F.lit(1)) > 0).scalar()
    null_link = links_w.select(F.count_if(F.col("invoice_id").isNull()) > 0).scalar()
    still_linked = links_w.where(F.col("invoice_id").isNotNull()).select(
        F.col("invoice_id").alias("id"), F.lit(True).alias("_linked")).distinct()
    stays = F.col("_linked").isNotNull() | ~any_deleted | null_link
    invoices = (t.invoices.join(still_linked, "id", "left").where(stays)
                .drop("_linked"))
    invoices_w = write_table(invoices, folder, "invoices")
    return row_counts([("trade_orders", t.trade_orders, orders_w),
                       ("product_in_order", t.product_in_order, lines_w),
                       ("order_in_invoices", t.order_in_invoices, links_w),
                       ("invoices", t.invoices, invoices_w)])


_FIRST_COPIES_SQL = """
f AS (SELECT request_id, arg_min(received_at, logged_at) AS received_at,
             arg_min(method, logged_at) AS method, arg_min(path, logged_at) AS path,
             arg_min(body, logged_at) AS body
      FROM write_requests GROUP BY request_id)"""

ORDER_CANCEL_BATCH_SQL = f"""
WITH {_FIRST_COPIES_SQL},
r AS (SELECT TRY_CAST(TRY_CAST(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.order_id') END AS DECIMAL(38,10)) AS BIGINT) AS id,
             CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status, received_at, request_id
      FROM f WHERE path = '/order/cancelOrder' AND method = 'POST'
        AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END),
w AS (SELECT id, arg_max_null(status, (received_at, request_id)) AS status
      FROM r WHERE id IS NOT NULL GROUP BY id)
SELECT o.id, CASE WHEN w.id IS NULL THEN o.order_status ELSE w.status END AS order_status,
       w.id IS NOT NULL AS changed
FROM trade_orders o LEFT JOIN w ON w.id = o.id
"""

ORDER_DELETE_BATCH_SQL = """
WITH d AS (SELECT DISTINCT TRY_CAST(regexp_extract(path, '/([0-9]+)$', 1) AS BIGINT) AS id
           FROM write_requests
           WHERE method = 'DELETE' AND regexp_matches(path, '^/order/deleteOrder/[0-9]+$')),
o AS (SELECT * FROM trade_orders WHERE id NOT IN (SELECT id FROM d)),
l AS (SELECT * FROM product_in_order WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM d)),
k AS (SELECT * FROM order_in_invoices WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM d)),
i AS (SELECT * FROM invoices
      WHERE NOT EXISTS (SELECT 1 FROM trade_orders WHERE id IN (SELECT id FROM d))
         OR id IN (SELECT invoice_id FROM k)
         OR EXISTS (SELECT 1 FROM k WHERE invoice_id IS NULL))
SELECT 'trade_orders' AS table_name, (SELECT count(*) FROM trade_orders) AS rows_before,
       (SELECT count(*) FROM o) AS rows_after
UNION ALL SELECT 'product_in_order', (SELECT count(*) FROM product_in_order), (SELECT count(*) FROM l)
UNION ALL SELECT 'order_in_invoices', (SELECT count(*) FROM order_in_invoices), (SELECT count(*) FROM k)
UNION ALL SELECT 'invoices', (SELECT count(*) FROM invoices), (SELECT count(*) FROM i)
"""

"""The request log as changed rows: what it inserts, updates and deletes in each table.

All requests of the log are matched to the tables as they found them (see
``lifetimes``), so the changes of the whole log, or of any slice of it, come from
one pass per table, and only rows that requests touch are written. Applied to
the tables they give the state that the requests leave when run one by one.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import with_position
from ..schema import SCHEMAS
from ..sources.requests import (as_long, is_json_list, json_text, parse_body, text_list)
from ..sources.tables import Tables, as_tables
from . import entities, orders
from .common import FIRST_ID, output_folder, write_table
from .images import address_list, followed_images, image_moves
from .invoices import receipt_number
from .lifetimes import (deletions_of, exists_at, invoice_lives, lives_of, numbered_requests,
                        order_lives, with_life)
from .stock import apply_guarded_moves

CHANGED_TABLES = ("customers", "suppliers", "products", "product_images", "trade_orders",
                  "product_in_order", "invoices", "order_in_invoices", "company_data")
ROUTES = ["/order/createOrder", "/order/updateOrder", "/order/cancelOrder", "/order/deleteOrder",
          "/invoice/createInvoice", "/invoice/updateInvoices", "/invoice/updateInvoiceStatus",
          "/invoice/deleteInvoice", "/customer/createCustomer", "/customer/updateCustomer",
          "/customer/deleteCustomer", "/supplier/createSupplier", "/supplier/updateSupplier",
          "/supplier/deleteSupplier", "/products/createProduct", "/products/updateProducts",
          "/products/deleteProducts", "/users/createCompanyData", "/users/updateCompanyDetail"]


def _last(rows: DataFrame, key: str = "id") -> DataFrame:
    """The row with the largest ``seq`` for each ``key``."""
    kept = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*kept), "seq").alias("_w")).select(key, "_w.*")


def _until_missing(entries: DataFrame) -> DataFrame:
    """The entries of each request before the first that isn't ``ok``."""
    bad = entries.where("not ok").groupBy("seq").agg(F.min("pos").alias("_bad"))
    return entries.join(bad, "seq", "left").where(
        F.col("_bad").isNull() | (F.col("pos") < F.col("_bad"))).drop("_bad", "ok")


class _Changes:
    """The steps of one run. Tables that several steps need are written below ``folder``."""

    def __init__(self, t: Tables, log: DataFrame, folder: str):
        self.t, self.folder = t, folder
        self.reqs = self.keep(numbered_requests(log, ROUTES), "requests")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, os.path.join(self.folder, "work"), name)

    def sent(self, path: str, method: str | None = None) -> DataFrame:
        reqs = self.reqs.where(F.col("path") == path)
        return parse_body(reqs.where(F.col("method") == method) if method else reqs, path)

    def numbered(self, rows: DataFrame, table: str) -> DataFrame:
        """New rows with ids that go on from the table's, in order of seq and pos."""
        order = [F.col(c) for c in ("seq", "pos") if c in rows.columns]
        base = self.t.get(table).select(F.coalesce(F.max("id"), F.lit(FIRST_ID - 1))).scalar()
        return with_position(rows, order, name="_n").withColumn(
            "id", (base + F.col("_n")).cast("bigint")).drop("_n")

    def created(self, entity: str) -> DataFrame:
        path, columns = entities.CREATE_PATH[entity], entities.ENTITY_COLUMNS[entity]
        sent = self.sent(path, "POST").where(entities.drop_reason(entity).isNull())
        also = [text_list(F.col("b.image")).alias("_files"),
                F.lit("notTrash").alias("status")] if entity == "product" else []
        rows = sent.select("seq", "received_at", *entities.typed_columns(entity), *also)
        return self.keep(self.numbered(rows, entities.TABLE_OF[entity]).select(
            "id", "seq", *columns, *(("_files", "status") if also else ()),
            F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at")),
            f"new_{entity}")

    def births(self, table: str, created: DataFrame) -> DataFrame:
        return self.t.get(table).select("id", F.lit(0).cast("bigint").alias("birth")).union(
            created.select("id", F.col("seq").alias("birth")))

    def changed_rows(self, table: str, created: DataFrame, lives: DataFrame | None,
                     hits: list[tuple[DataFrame, dict[str, str]]]) -> DataFrame:
        """New and updated rows of ``table`` that outlive the log, as the last
        requests leave them.

        Each of ``hits`` is a table (id, seq, ...) of requests that set columns:
        the last one of an id that came after the row did sets {column: value}.
        """
        columns = SCHEMAS[table].fieldNames()
        touched = reduce(DataFrame.union, (h.select("id") for h, _ in hits)).distinct()
        rows = self.t.get(table).join(touched.hint("shuffle_hash"), "id", "left_semi").select(
            *columns, F.lit(0).cast("bigint").alias("_birth"),
            F.struct(*columns).alias("_old")).union(
            created.select(*columns, F.col("seq").alias("_birth"), _no_row(table)))
        if lives is not None:
            rows = rows.join(lives.where("death is not null").select("id"), "id", "left_anti")
        for hit, values in hits:
            last = _last(hit.select("id", "seq", *(F.col(v).alias(f"_{c}")
                                                   for c, v in values.items())))
            rows = rows.join(last, "id", "left")
            applies = F.coalesce(F.col("seq") > F.col("_birth"), F.lit(False))
            rows = rows.withColumns({c: F.when(applies, F.col(f"_{c}")).otherwise(F.col(c))
                                     for c in values}).drop("seq", *(f"_{c}" for c in values))
        return rows

    def finished(self, table: str, rows: DataFrame, gone: DataFrame) -> DataFrame:
        """Write a table's changes: op, changed, request_id and the full new rows.

        ``rows`` holds new and perhaps updated rows with their ``_birth``, updated ones
        with the row of the dump as ``_old``; ``gone`` the removed rows of the dump (id, seq).
        """
        columns = SCHEMAS[table].fieldNames()
        if "_old" in rows.columns:
            # Comparing every column multiplies the expressions behind them.
            rows = self.keep(rows, f"{table}_rows")
        else:
            rows = rows.withColumn("_old", _no_row(table))
        # Moves of stock and times come with other changes; a time alone is none.
        compared = sorted(c for c in columns if c not in ("id", "updated_at"))

        def value(row: str, c: str) -> Column:
            raw = F.col(f"{row}.{c}") if row else F.col(c)
            return json_value(raw) if table == "invoices" and c.endswith("_address") else raw

        differs = F.array_compact(F.array(*(
            F.when(~value("", c).eqNullSafe(value("_old", c)), F.lit(c)) for c in compared)))
        is_new = F.col("_birth") > 0
        kept = rows.select(
            *columns, F.when(is_new, "insert").otherwise("update").alias("op"),
            F.when(~is_new, differs).alias("changed"), F.when(is_new, F.col("_birth")).alias("seq")
        ).where("op = 'insert' or size(changed) > 0")
        removed = gone.select(
            *(F.col("id") if c == "id" else F.lit(None).cast(SCHEMAS[table][c].dataType).alias(c)
              for c in columns), F.lit("delete").alias("op"),
            F.lit(None).cast("array<string>").alias("changed"), "seq")
        every = kept.unionByName(removed)
        by = self.reqs.select("seq", "request_id")
        return write_table(every.join(by, "seq", "left").select(
            "op", "changed", "request_id", *columns), self.folder, table)

    def removed(self, table: str, lives: DataFrame) -> DataFrame:
        """(id, seq) of the rows of the dump that don't outlive the log."""
        return lives.where("birth = 0 and death is not null").select(
            "id", F.col("death").alias("seq"))

    def parties(self) -> None:
        self.lives = {}
        for entity in ("customer", "supplier"):
            table, created = entities.TABLE_OF[entity], self.created(entity)
            deletions = deletions_of(self.reqs, f"/{entity}/delete{entity.title()}")
            lives = self.keep(lives_of(self.births(table, created), deletions), f"{entity}_lives")
            self.lives[entity] = lives
            columns = entities.ENTITY_COLUMNS[entity]
            rows = self.changed_rows(table, created, lives, [
                (self.updates(entity), {c: c for c in columns} | {"updated_at": "received_at"})])
            self.finished(table, rows, self.removed(table, lives))

    def updates(self, entity: str) -> DataFrame:
        sent = self.sent(entities.UPDATE_PATH[entity], "PUT").where(
            entities.drop_reason(entity).isNull())
        return sent.select(as_long(F.col("b.id")).alias("id"), "seq", "received_at",
                           *entities.typed_columns(entity))

    def orders(self) -> None:
        sent = self.sent("/order/createOrder").withColumn("_name_id", as_long(F.col("b.name_id")))
        sent = with_life(with_life(sent, self.lives["customer"], "_name_id", "c"),
                         self.lives["supplier"], "_name_id", "s").withColumns(
            {f"_{p}_ok": exists_at(p, F.col("seq")) for p in "cs"})
        kept = orders.with_create_reason(sent).where("reason is null")
        created = self.keep(self.numbered(orders.order_headers(kept, "seq"), "trade_orders")
                            .withColumn("updated_at", F.col("received_at")), "new_order")
        sent = self.sent("/order/updateOrder", "PUT").select(
            as_long(F.col("b.order_id")).alias("id"), "seq", "received_at",
            as_long(F.col("b.customer_id")).alias("customer_id"),
            as_long(F.col("b.supplier_id")).alias("supplier_id"),
            orders.sent_total(F.col("b")).alias("base"), F.col("b.products").alias("products"))
        sent = with_life(with_life(sent, self.lives["customer"], "customer_id", "c"),
                         self.lives["supplier"], "supplier_id", "s")
        known = [F.col(f"{p}_id").isNull() | exists_at(p[0], F.col("seq"))
                 for p in ("customer", "supplier")]
        births = self.births("trade_orders", created)
        updates = self.keep(sent.where(known[0] & known[1]).join(births, "id").where(
            "seq > birth").drop("c", "s", "birth"), "sent_updates")
        parties = ("customer_id", "supplier_id")
        spans = self.t.trade_orders.select("id", F.lit(0).cast("bigint").alias("seq"),
                                           F.lit(True).alias("first"), *parties).union(
            created.select("id", "seq", F.lit(True), *parties)).union(
            updates.select("id", "seq", F.lit(False), *parties))
        self.order_lives = lives = self.keep(order_lives(
            spans, self.lives["customer"], self.lives["supplier"],
            deletions_of(self.reqs, "/order/deleteOrder")), "order_lives")
        updates = self.keep(with_life(updates, lives, "id", "o").where(
            exists_at("o", F.col("seq"))).drop("o"), "order_updates")
        gst = orders.gst_of(F.col("base"))
        repriced = updates.withColumns({"total": (F.col("base") + gst).try_cast("decimal(18,3)"),
                                        "gst": gst.try_cast("decimal(18,3)")})
        cancelled = self.sent("/order/cancelOrder", "POST").select(
            as_long(F.col("b.order_id")).alias("id"), "seq", F.col("b.status").alias("status"))
        rows = self.changed_rows("trade_orders", created, lives, [
            (repriced, {"customer_id": "customer_id", "supplier_id": "supplier_id",
                        "total_amount": "total", "gst_amount": "gst", "updated_at": "received_at"}),
            (cancelled, {"order_status": "status"})])
        self.finished("trade_orders", rows, self.removed("trade_orders", lives))
        self.lines(created, updates)

    def lines(self, created: DataFrame, updates: DataFrame) -> None:
        """An order's lines stay until its next update or its end."""
        listed = self.sent("/order/createOrder").select("seq", F.posexplode(
            "b.selectedProducts").alias("pos", "e")).join(
            created.select("seq", F.col("id").alias("order_id"), "received_at"), "seq")
        relisted = updates.select("seq", F.posexplode("products").alias("pos", "e"),
                                  F.col("id").alias("order_id"), "received_at")
        entries = listed.select("seq", "pos", "order_id", "received_at", F.lit(True).alias("strict"),
                                as_long(F.col("e.product_id")).alias("product_id"),
                                as_long(F.col("e.quantity")).alias("quantity")).union(
            relisted.select("seq", "pos", "order_id", "received_at", F.lit(False),
                            as_long(F.col("e.product_id")), as_long(F.col("e.quantity"))))
        counted = F.coalesce(F.col("quantity").between(-(2 ** 31), 2 ** 31 - 1), F.lit(False))
        entries = with_life(entries, self.product_births, "product_id", "p").withColumn(
            "ok", F.coalesce(F.col("p.birth") < F.col("seq"), F.lit(False))
            & (~F.col("strict") | counted)).drop("p", "strict")
        new = self.numbered(_until_missing(entries), "product_in_order")
        last = updates.groupBy("id").agg(F.max("seq").alias("last"), F.min("seq").alias("first"))
        ends = self.order_lives.join(last, "id", "left").select(
            F.col("id").alias("order_id"), "death", "last", F.least("first", "death").alias("end"))
        rows = (new.join(ends, "order_id").where("death is null and seq = coalesce(last, seq)")
                .select("id", "product_id", "order_id",
                        F.col("quantity").try_cast("int").alias("product_quantity"),
                        F.col("received_at").cast("timestamp_ntz").alias("created_at"),
                        F.col("received_at").alias("updated_at"), F.col("seq").alias("_birth")))
        gone = self.t.product_in_order.select("id", "order_id").join(
            ends.where("end is not null").hint("shuffle_hash"), "order_id").select(
            "id", F.col("end").alias("seq"))
        self.finished("product_in_order", rows, gone)

    def invoices(self) -> None:
        sent = self.sent("/invoice/createInvoice")
        created = self.numbered(sent.select(
            "seq", receipt_number(F.col("request_id")).alias("receipt_no"),
            F.col("b.bill_to_address").alias("bill_to_address"),
            F.col("b.ship_to_address").alias("ship_to_address"),
            F.try_to_date(F.col("b.due_date"), "yyyy-MM-dd").alias("due_date"),
            F.lit("Unpaid").alias("status"), F.col("received_at").alias("created_at"),
            F.col("received_at").alias("updated_at")), "invoices")
        created = self.keep(created, "new_invoice")
        births = self.births("invoices", created)
        relinks = self.sent("/invoice/updateInvoices").select(
            as_long(F.col("b.invoiceId")).alias("id"), "seq", "received_at",
            json_text("bill_to_address").alias("bill"), json_text("ship_to_address").alias("ship"),
            F.try_to_date(F.col("b.due_date"), "yyyy-MM-dd").alias("due"),
            F.when(is_json_list(F.col("b.order_id")),
                   text_list(F.col("b.order_id"))).alias("order_ids")).where(
            "bill is not null and ship is not null and due is not null")
        relinks = self.keep(relinks.join(births, "id").where("seq > birth").drop("birth"),
                            "sent_relinks")
        named = sent.select("seq", "received_at", text_list(F.col("b.order_id")).alias("order_ids"))
        named = named.join(created.select("seq", "id"), "seq").unionByName(
            relinks.select("seq", "received_at", "order_ids", "id")).select(
            "seq", "received_at", F.col("id").alias("invoice_id"),
            F.posexplode("order_ids").alias("pos", "raw")).withColumn("order_id", as_long("raw"))
        named = self.keep(with_life(named, self.order_lives, "order_id", "o").select(
            "seq", "received_at", "invoice_id", "pos", "order_id",
            exists_at("o", F.col("seq")).alias("ok")), "named_orders")
        self.unknown_orders = named.where("not ok").select("seq").distinct()
        new = _until_missing(named)
        spans = self.t.invoices.select("id", F.lit(0).cast("bigint").alias("seq"),
                                       F.lit(True).alias("first")).union(
            created.select("id", "seq", F.lit(True))).union(relinks.select("id", "seq", F.lit(False)))
        links = self.t.order_in_invoices.select(
            "invoice_id", F.lit(0).cast("bigint").alias("seq"), "order_id")
        lives = self.keep(invoice_lives(
            spans, links.union(new.select("invoice_id", "seq", "order_id")), self.order_lives,
            deletions_of(self.reqs, "/invoice/deleteInvoice")), "invoice_lives")
        relinks = self.keep(with_life(relinks, lives, "id", "i").where(
            exists_at("i", F.col("seq"))).drop("i", "order_ids"), "relinks")
        statuses = self.sent("/invoice/updateInvoiceStatus").select(
            as_long(F.col("b.id")).alias("id"), "seq", "received_at",
            F.col("b.status").alias("status"))
        rows = self.changed_rows("invoices", created, lives, [
            (relinks, {"bill_to_address": "bill", "ship_to_address": "ship", "due_date": "due"}),
            (statuses, {"status": "status", "updated_at": "received_at"})])
        self.finished("invoices", rows, self.removed("invoices", lives))
        self.links(new, lives, relinks)

    def links(self, new: DataFrame, lives: DataFrame, relinks: DataFrame) -> None:
        """A link stays until its invoice is linked anew, or until either end goes."""
        turns = relinks.groupBy("id").agg(F.max("seq").alias("last"), F.min("seq").alias("first"))
        ends = lives.join(turns, "id", "full").select(
            F.col("id").alias("invoice_id"), "birth", "death", "last", "first")
        orders_gone = self.order_lives.where("death is not null").select(
            "order_id" if "order_id" in self.order_lives.columns else F.col("id").alias("order_id"),
            F.col("death").alias("order_death"))
        new = new.join(ends, "invoice_id").where(
            "seq = birth or (last is not null and seq <= last and seq < coalesce(death, seq + 1))")
        # Re-links of an invoice that was gone by then never took place.
        new = new.join(relinks.select("seq", F.lit(True).alias("_took")), "seq", "left").where(
            "seq = birth or _took")
        new = self.numbered(new, "order_in_invoices")
        rows = (new.join(orders_gone, "order_id", "left")
                .where("death is null and order_death is null and seq = coalesce(last, birth)")
                .select("id", "invoice_id", "order_id", F.col("received_at").alias("created_at"),
                        F.col("received_at").alias("updated_at"), F.col("seq").alias("_birth")))
        gone = (self.t.order_in_invoices.select("id", "invoice_id", "order_id")
                .join(ends.where("first is not null or death is not null").hint("shuffle_hash"),
                      "invoice_id", "left")
                .join(orders_gone.hint("shuffle_hash"), "order_id", "left")
                .select("id", F.least("first", "death", "order_death").alias("seq"))
                .where("seq is not null"))
        self.finished("order_in_invoices", rows, gone)

    def products(self) -> None:
        """Stock counts from the last update of a product on."""
        updates = self.keep(self.updates("product"), "product_updates")
        created = self.new_products
        base = self.t.products.select("id", "quantity", F.lit(0).cast("bigint").alias("_birth")).union(
            created.select("id", "quantity", "seq"))
        last = _last(updates.select("id", "seq", F.col("quantity").alias("_set")))
        applies = F.coalesce(F.col("seq") > F.col("_birth"), F.lit(False))
        base = base.join(last, "id", "left").select(
            "id", F.when(applies, F.col("_set")).otherwise(F.col("quantity")).alias("quantity"),
            F.when(applies, F.col("seq")).otherwise(F.col("_birth")).alias("since"))
        sign = F.when(F.col("b.orderType") == "customer", -1).otherwise(1)
        moves = (self.sent("/invoice/createInvoice").join(self.unknown_orders, "seq", "left_anti")
                 .select("seq", "received_at", sign.alias("sign"),
                         F.posexplode("b.products").alias("pos", "e"))
                 .select("seq", "pos", "received_at",
                         as_long(F.col("e.product_id")).alias("product_id"),
                         (as_long(F.col("e.product_quantity")) * F.col("sign")).alias("delta"))
                 .where("delta is not null"))
        moves = moves.join(base.select(F.col("id").alias("product_id"), "since"),
                           "product_id").where("seq > since").drop("since")
        stock = apply_guarded_moves(moves, base, [F.col("seq"), F.col("pos")]).select(
            "id", F.lit(1 << 61).alias("seq"), F.col("quantity_after").alias("quantity"))
        trashed = deletions_of(self.reqs, "/products/deleteProducts").withColumn(
            "status", F.lit("trash"))
        columns = entities.ENTITY_COLUMNS["product"]
        rows = self.changed_rows("products", created, None, [
            (updates, {c: c for c in columns} | {"updated_at": "received_at"}),
            (trashed, {"status": "status"}), (stock, {"quantity": "quantity"})])
        self.finished("products", rows, _nothing(self.reqs))

    def images(self) -> None:
        sent = self.sent("/products/updateProducts").select(
            "seq", as_long(F.col("b.id")).alias("product_id"),
            address_list(text_list(F.col("b.image"))).alias("new"),
            text_list(F.col("b.oldImages")).alias("old"))
        sent = with_life(sent, self.product_births, "product_id", "p").where(
            "seq > p.birth").drop("p")
        uploads = self.new_products.select("seq", F.col("id").alias("product_id"),
                                           address_list(F.col("_files")).alias("new"),
                                           F.lit(None).cast("array<string>").alias("old"))
        found = self.keep(followed_images(self.t.product_images, image_moves(sent.union(uploads)),
                                          os.path.join(self.folder, "work")), "images")
        new = self.numbered(found.where("id is null").drop("id"), "product_images")
        times = self.reqs.select("seq", "received_at")
        new = new.where("gone is null").join(times, "seq").select(
            "id", "product_id", "image_url", F.col("received_at").cast("timestamp_ntz").alias(
                "created_at"), F.col("received_at").alias("updated_at"), F.col("seq").alias("_birth"),
            _no_row("product_images"))
        moved = self.t.product_images.withColumn("_old", F.struct(
            *SCHEMAS["product_images"].fieldNames())).drop("image_url").join(
            found.where("id is not null and gone is null").select("id", "image_url"), "id").select(
            "id", "product_id", "image_url", "created_at", "updated_at",
            F.lit(0).cast("bigint").alias("_birth"), "_old")
        self.finished("product_images", new.union(moved), found.where(
            "id is not null and gone is not null").select("id", F.col("gone").alias("seq")))

    def companies(self) -> None:
        columns = (*entities.COMPANY_PROFILE_COLUMNS, "gst_amount")
        new = entities.company_requests(self.sent("/users/createCompanyData", "POST"), True)
        created = self.keep(self.numbered(new.where("reason is null").select(
            "seq", *columns, F.col("received_at").alias("created_at"),
            F.col("received_at").alias("updated_at")), "company_data"), "new_company")
        sent = entities.company_requests(self.sent("/users/updateCompanyDetail", "PUT"), False)
        updates = sent.where("reason is null").select(
            as_long(F.col("b.companyId")).alias("id"), "seq", *columns)
        rows = self.changed_rows("company_data", created, None, [(updates, {c: c for c in columns})])
        self.finished("company_data", rows, _nothing(self.reqs))

    def run(self) -> None:
        self.new_products = self.created("product")
        self.product_births = self.keep(self.births("products", self.new_products), "product_births")
        self.parties()
        self.orders()
        self.invoices()
        self.products()
        self.images()
        self.companies()


def json_value(text: Column) -> Column:
    """JSON text in a form that compares by value; other text as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def _no_row(table: str) -> Column:
    """The ``_old`` of a row that the dump doesn't have."""
    return F.lit(None).cast(SCHEMAS[table]).alias("_old")


def _nothing(reqs: DataFrame) -> DataFrame:
    return reqs.where("false").select(F.col("seq").alias("id"), "seq")


def write_changes(t: Tables, log: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write what the requests in ``log`` change, one folder for each table.

    Every row has op, changed, request_id and the full new row (only its id
    when it is deleted).
    """
    _Changes(t, log, folder).run()
    read = t.spark.read.parquet
    return {table: read(os.path.join(folder, table)) for table in CHANGED_TABLES}


def merged(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` brought up to date from its changes, in one pass."""
    new = changes.where("op <> 'delete'").select(*table.columns)
    return table.join(changes.select("id").hint("shuffle_hash"), "id", "left_anti").select(*table.columns).union(new)


def table_changes(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Every row that the request log inserts, alters or removes, net of changes that
    cancel out: (table_name, id, op, changed, request_id).

    ``changed`` names the columns that an update alters, times of update apart;
    ``request_id`` is the request behind an insert or delete. Below ``out`` each
    table's changes are written with their full new rows, ready to be merged.
    """
    t = as_tables(spark, source)
    written = write_changes(t, t.write_requests, output_folder(spark, out, "table_changes"))
    return reduce(DataFrame.union, (
        changes.select(F.lit(table).alias("table_name"), "id", "op", "changed", "request_id")
        for table, changes in written.items()))

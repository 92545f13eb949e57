"""Batch jobs for master data: customers, suppliers, products, images, the
company profile and its logo, plus dense key assignment for new rows."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.requests import (as_decimal, as_long, deleted_ids, is_json_object,
                                parse_body, requests_for, text_list)
from ..functions.ranking import with_position
from ..sources.tables import Tables, as_tables
from .common import (FIRST_ID, arrival_order, last_request_wins, new_keys,
                     output_folder, quarantine, write_table)
from .images import IMAGE_PREFIX, address_list, followed_images, image_moves

# Columns each entity route writes, and which of them are numbers.
ENTITY_COLUMNS = {
    "customer": ("name", "address", "contact_no", "person_in_charge", "bill_to_name",
                 "bill_to_address"),
    "supplier": ("name",),
    "product": ("name", "code", "quantity", "cost_price", "sell_price"),
}
NUMERIC_COLUMNS = {"quantity": "int", "cost_price": "bigint", "sell_price": "bigint"}
# Text columns without the 255-character limit.
UNLIMITED_TEXT = {("customer", "address"), ("product", "code")}
TEXT_LIMIT = 255
TABLE_OF = {"customer": "customers", "supplier": "suppliers", "product": "products"}
CREATE_PATH = {"customer": "/customer/createCustomer", "supplier": "/supplier/createSupplier",
               "product": "/products/createProduct"}
UPDATE_PATH = {"customer": "/customer/updateCustomer", "supplier": "/supplier/updateSupplier",
               "product": "/products/updateProducts"}
LOGO_PREFIX = "/company_logo/"


def drop_reason(entity: str) -> F.Column:
    """Why a create/update request of ``entity`` is dropped, NULL when kept."""
    reason = F.lit(None).cast("string")
    checks = []
    for c in ENTITY_COLUMNS[entity]:
        v = F.col(f"b.{c}")
        checks.append((v.isNull(), f"missing_{c}"))
        if c in NUMERIC_COLUMNS:
            n = as_long(v)
            if NUMERIC_COLUMNS[c] == "int":
                n = F.when(n.between(-(2 ** 31), 2 ** 31 - 1), n)
            checks.append((n.isNull(), f"bad_{c}"))
        elif (entity, c) not in UNLIMITED_TEXT:
            checks.append((F.char_length(v) > TEXT_LIMIT, f"too_long_{c}"))
    for cond, why in reversed(checks):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    return reason


def typed_columns(entity: str) -> list[F.Column]:
    cols = []
    for c in ENTITY_COLUMNS[entity]:
        if c in NUMERIC_COLUMNS:
            cols.append(as_long(F.col(f"b.{c}")).try_cast(NUMERIC_COLUMNS[c]).alias(c))
        else:
            cols.append(F.col(f"b.{c}").alias(c))
    return cols


def entity_insert_batch(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply createCustomer, createSupplier and createProduct requests: new
    rows with new ids per table in (received_at, request_id) order, one image
    row per uploaded product image; dropped requests are quarantined."""
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "entity_insert")
    report, rejected = [], []
    for entity in ("customer", "supplier", "product"):
        path = CREATE_PATH[entity]
        reqs = parse_body(requests_for(t.write_requests, path, "POST"), path)
        reqs = reqs.withColumn("reason", drop_reason(entity))
        rejected.append(reqs.where(F.col("reason").isNotNull()).drop("b"))
        kept = reqs.where(F.col("reason").isNull())
        table = TABLE_OF[entity]
        rows = kept.select("request_id", "received_at", *typed_columns(entity),
                           (text_list(F.col("b.image")) if entity == "product"
                            else F.lit(None).cast("array<string>")).alias("_images"))
        rows = new_keys(rows, t.get(table), arrival_order())
        extra = {"customer": [], "supplier": [],
                 "product": [F.lit("notTrash").alias("status")]}[entity]
        base = [c for c in ENTITY_COLUMNS[entity]]
        table_cols = rows.select(
            "id", *base, *extra, F.col("received_at").alias("created_at"),
            F.col("received_at").alias("updated_at"))
        write_table(table_cols.select(*t.get(table).columns), folder, f"{table}_appended")
        if entity == "product":
            images = (rows.select(F.col("id").alias("product_id"), "received_at", "request_id",
                                  F.posexplode_outer("_images").alias("pos", "file"))
                      .where(F.col("file").isNotNull())
                      .select("product_id", "received_at", "request_id", "pos",
                              F.concat(F.lit(IMAGE_PREFIX), F.col("file")).alias("image_url"),
                              F.col("received_at").cast("timestamp_ntz").alias("created_at"),
                              F.col("received_at").alias("updated_at")))
            images = new_keys(images, t.product_images, arrival_order() + [F.col("pos").asc()])
            write_table(images.select(*t.product_images.columns), folder, "product_images_appended")
        counts = F.coalesce(F.size("_images"), F.lit(0)) if entity == "product" else F.lit(0)
        report.append(rows.select("request_id", F.lit(entity).alias("entity"), "id", "name",
                                  F.when(counts < 0, 0).otherwise(counts).cast("int")
                                  .alias("image_count")))
    quarantine(reduce(DataFrame.unionByName, rejected), folder, F.col("reason"))
    return reduce(DataFrame.unionByName, report)


def entity_updates(t: Tables, entity: str) -> DataFrame:
    """Update requests of ``entity`` that count: id, request_id, received_at
    and the sent columns."""
    path = UPDATE_PATH[entity]
    return (parse_body(requests_for(t.write_requests, path, "PUT"), path)
            .withColumn("id", as_long(F.col("b.id")))
            .join(t.get(TABLE_OF[entity]).select("id"), "id", "left_semi")
            .where(drop_reason(entity).isNull())
            .select("id", "request_id", "received_at", *typed_columns(entity)))


def entity_update_batch(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply updateCustomer, updateSupplier and updateProducts requests as
    full-row overwrites by id; the last kept request per row wins and stamps
    updated_at with its receipt time."""
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "entity_update")
    report = []
    for entity in ("customer", "supplier", "product"):
        table = TABLE_OF[entity]
        upd = last_request_wins(entity_updates(t, entity), "id")
        cur = t.get(table).alias("cur").join(upd.alias("u"), "id", "left")
        hit = F.col("u.request_id").isNotNull()
        cols = []
        for c in t.get(table).columns:
            if c in ENTITY_COLUMNS[entity]:
                cols.append(F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"cur.{c}")).alias(c))
            elif c == "updated_at":
                cols.append(F.when(hit, F.col("u.received_at"))
                            .otherwise(F.col("cur.updated_at")).alias(c))
            elif c == "id":
                cols.append(F.col("id"))
            else:
                cols.append(F.col(f"cur.{c}").alias(c))
        write_table(cur.select(*cols), folder, table)
        report.append(upd.select(F.lit(entity).alias("entity"), "id", "name",
                                 F.col("received_at").alias("updated_at"), "request_id"))
    return reduce(DataFrame.unionByName, report)


def product_soft_delete_batch(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply deleteProducts requests as soft deletes: status becomes 'trash';
    lines and images stay. Returns every product with a changed flag."""
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "product_soft_delete")
    marked = deleted_ids(t.write_requests, "/products/deleteProducts").withColumn("_hit", F.lit(True))
    products = t.products.join(marked, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = [F.when(hit, F.lit("trash")).otherwise(F.col("status")).alias("status")
            if c == "status" else F.col(c) for c in t.products.columns]
    written = write_table(products.select(*cols, hit.alias("changed")), folder, "products")
    return written.select("id", "status", "changed")


def image_replace_batch(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply the image part of updateProducts requests in request order: new
    image i replaces the rows equal to old image i, else is added; without
    new images the listed old images are removed.

    Returns the images of every product that a request names. Rows whose address no
    request names pass through untouched.
    """
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "image_replace")
    path = "/products/updateProducts"
    reqs = parse_body(requests_for(t.write_requests, path), path)
    reqs = (reqs.withColumn("product_id", as_long(F.col("b.id")))
            .join(t.products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    reqs = with_position(reqs.select("product_id", "request_id", "received_at",
                                     address_list(text_list(F.col("b.image"))).alias("new"),
                                     text_list(F.col("b.oldImages")).alias("old")),
                         arrival_order(), name="seq")
    reqs = write_table(reqs, folder, "image_requests")
    images = t.product_images
    found = write_table(followed_images(images, image_moves(reqs), os.path.join(folder, "work")),
                        folder, "image_changes")
    added = new_keys(found.where("id is null and gone is null").drop("id"), images,
                     [F.col("seq").asc(), F.col("pos").asc()])
    added = added.join(reqs.select("seq", "received_at"), "seq").select(
        "id", "product_id", "image_url",
        F.col("received_at").cast("timestamp_ntz").alias("created_at"),
        F.col("received_at").alias("updated_at"))
    moved = found.where("id is not null").select("id", F.col("image_url").alias("to"), "gone")
    kept = (images.join(moved, "id", "left").where("gone is null")
            .withColumn("image_url", F.coalesce("to", "image_url")).select(*added.columns))
    result = write_table(kept.unionByName(added).select(*images.columns), folder, "product_images")
    return result.join(reqs.select("product_id").distinct(), "product_id", "left_semi").select(
        "product_id", "image_url")


def logo_upsert_batch(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply change_image requests in order: a company without a logo row
    gets one, otherwise all its rows take the new image. The final state of
    a company is decided by its last request alone."""
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "logo_upsert")
    path = "/users/change_image"
    reqs = parse_body(requests_for(t.write_requests, path), path)
    # A request without an image changes nothing.
    reqs = (reqs.where(F.col("b.image").isNotNull())
            .select(as_long(F.col("b.companyId")).alias("company_id"), "request_id",
                        "received_at",
                        F.concat(F.lit(LOGO_PREFIX), F.col("b.image")).alias("logo"))
            .join(t.company_data.select(F.col("id").alias("company_id")), "company_id", "left_semi"))
    last = last_request_wins(reqs, "company_id").select("company_id", "logo")
    logos = t.company_logo.join(last, "company_id", "left")
    updated = logos.select("company_id", F.coalesce("logo", "image").alias("image"))
    inserted = last.join(t.company_logo.select("company_id").where(F.col("company_id").isNotNull()),
                         "company_id", "left_anti").select("company_id", F.col("logo").alias("image"))
    written = write_table(updated.unionByName(inserted), folder, "company_logo")
    return (written.groupBy("company_id")
            .agg(F.max("image").alias("image"), F.count(F.lit(1)).alias("row_count")))


COMPANY_PROFILE_COLUMNS = (
    "company_name", "company_email", "reg_no", "company_address", "company_tel_no",
    "company_fax_no", "company_website", "terms", "account_name", "bank_name",
    "bank_account", "paynow_uen", "bill_to_name", "bill_to_address", "bill_to_city",
    "bill_to_country", "ship_to_name", "ship_to_address", "ship_to_city", "ship_to_country")
COMPANY_REQUIRED = ("company_name", "company_email", "reg_no", "company_address",
                    "company_tel_no", "company_fax_no", "bill_to_name", "bill_to_address")


def company_requests(reqs: DataFrame, new: bool) -> DataFrame:
    """Company requests with ``gst_amount``, the sent profile columns and the
    ``reason`` to drop each, NULL to keep it. Only ``new`` ones must keep to text limits."""
    reqs = reqs.withColumn("gst_amount", as_decimal(F.col("b.gst")).try_cast("decimal(18,3)"))
    reason = F.when(F.col("b.gst").isNull() & F.lit(new), F.lit("missing_gst")).when(
        F.col("gst_amount").isNull(), F.lit("bad_gst"))
    for c in COMPANY_REQUIRED:
        reason = reason.when(F.col(f"b.{c}").isNull(), F.lit(f"missing_{c}"))
    for c in COMPANY_PROFILE_COLUMNS:
        if new and c != "terms":
            reason = reason.when(F.char_length(f"b.{c}") > TEXT_LIMIT, F.lit(f"too_long_{c}"))
    return reqs.withColumns({c: F.col(f"b.{c}") for c in COMPANY_PROFILE_COLUMNS}
                            | {"reason": reason})


def company_insert_batch(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply createCompanyData requests: one new company profile for each,
    with ids in (received_at, request_id) order; requests without a required
    field, with a GST rate that is no number or with a too long text are
    quarantined."""
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "company_insert")
    path = "/users/createCompanyData"
    reqs = company_requests(parse_body(requests_for(t.write_requests, path, "POST"), path), True)
    quarantine(reqs.where(F.col("reason").isNotNull()), folder, F.col("reason"))
    rows = reqs.where(F.col("reason").isNull()).select(
        "request_id", "received_at", "gst_amount",
        *(F.col(f"b.{c}").alias(c) for c in COMPANY_PROFILE_COLUMNS),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    rows = new_keys(rows, t.company_data, arrival_order())
    columns = t.company_data.columns
    written = write_table(rows.select("request_id", *columns), folder, "company_data_appended")
    return written.select("request_id", *(c for c in columns if c != "updated_at"))


def company_update_batch(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Apply updateCompanyDetail requests: every profile column overwritten
    from the request (absent fields become NULL), GST rate from ``gst``;
    requests leaving a required column NULL or with a non-numeric GST are
    quarantined; updated_at is not touched."""
    t = as_tables(spark, source)
    folder = output_folder(spark, out, "company_update")
    path = "/users/updateCompanyDetail"
    reqs = parse_body(requests_for(t.write_requests, path, "PUT"), path)
    reqs = (reqs.withColumn("id", as_long(F.col("b.companyId")))
            .join(t.company_data.select("id"), "id", "left_semi"))
    reqs = company_requests(reqs, False)
    quarantine(reqs.where(F.col("reason").isNotNull()), folder, F.col("reason"))
    kept = reqs.where(F.col("reason").isNull()).select(
        "id", "request_id", "received_at", "gst_amount",
        *[F.col(f"b.{c}").alias(c) for c in COMPANY_PROFILE_COLUMNS])
    upd = last_request_wins(kept, "id")
    cur = t.company_data.alias("cur").join(upd.alias("u"), "id", "left")
    hit = F.col("u.request_id").isNotNull()
    cols = [F.col("id")] + [
        F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"cur.{c}")).alias(c)
        for c in t.company_data.columns
        if c in COMPANY_PROFILE_COLUMNS or c == "gst_amount"] + [
        F.col("cur.created_at").alias("created_at"), F.col("cur.updated_at").alias("updated_at")]
    write_table(cur.select(*cols).select(*t.company_data.columns), folder, "company_data")
    return upd.select("id", "company_name", "company_email", "gst_amount", "request_id")


def surrogate_key_assignment(spark: SparkSession, source) -> DataFrame:
    """Dense keys for new customers: the k-th createCustomer request (k from
    1, by received_at then request_id) gets max(customers.id) + k, or
    300000 + k - 1 for an empty table."""
    t = as_tables(spark, source)
    rows = (t.write_requests.where((F.col("method") == "POST")
                                   & (F.col("path") == "/customer/createCustomer")
                                   & is_json_object(F.col("body")))
            .groupBy("request_id").agg(F.min("received_at").alias("received_at")))
    keyed = new_keys(rows, t.customers, arrival_order())
    return keyed.select("request_id", "id")


SURROGATE_KEY_ASSIGNMENT_SQL = f"""
WITH r AS (SELECT request_id, min(received_at) AS received_at FROM write_requests
           WHERE method = 'POST' AND path = '/customer/createCustomer'
             AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END
           GROUP BY request_id)
SELECT request_id,
       coalesce((SELECT max(id) FROM customers), {FIRST_ID - 1})
       + row_number() OVER (ORDER BY received_at, request_id) AS id
FROM r
"""

PRODUCT_SOFT_DELETE_BATCH_SQL = """
WITH d AS (SELECT DISTINCT TRY_CAST(regexp_extract(path, '/([0-9]+)$', 1) AS BIGINT) AS id
           FROM write_requests
           WHERE method = 'DELETE' AND regexp_matches(path, '^/products/deleteProducts/[0-9]+$'))
SELECT p.id, CASE WHEN d.id IS NOT NULL THEN 'trash' ELSE p.status END AS status,
       d.id IS NOT NULL AS changed
FROM products p LEFT JOIN d ON d.id = p.id
"""

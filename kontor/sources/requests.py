"""The write-request log: de-duplication, routing, validation, typed bodies.

Delivery is at least once, so a request can appear several times. Every
job that applies requests first keeps one copy per ``request_id`` (the one
that reached the log first), then routes it:

* ``route`` is the method, a space and the path, with the trailing id
  segment of delete routes cut off (``DELETE /order/deleteOrder``);
* ``path_id`` is that segment as a number when it is all ASCII digits;
* a delete request is valid when it has a ``path_id``; any other request is
  valid when its body parses as a JSON object.

Bodies are parsed with one schema per route in which every scalar is read
as text, because clients send numbers both as numbers and as text; the
change jobs cast them with ``try_cast`` and decide what is malformed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Route names whose last path segment is the id of the row to delete.
DELETE_ROUTES = ("deleteOrder", "deleteInvoice", "deleteCustomer",
                 "deleteSupplier", "deleteProducts")

_DELETE_PATH = r"^(.*/(?:" + "|".join(DELETE_ROUTES) + r"))(/[^/]*)?$"


def first_copies(log: DataFrame, *more: str) -> DataFrame:
    """One row per request_id: the copy with the smallest logged_at, with
    ``first_logged_at``, ``copies`` (number of rows of the request) and the
    columns named in ``more``.

    Copies of one request are few, so the per-key aggregate is small; the
    partial aggregation collapses copies before the shuffle.
    """
    first = F.min_by(F.struct("received_at", "method", "path", "body", *more), "logged_at")
    return (log.groupBy("request_id")
            .agg(first.alias("f"), F.min("logged_at").alias("first_logged_at"),
                 F.count(F.lit(1)).cast("int").alias("copies"))
            .select("request_id", "f.received_at", "first_logged_at", "copies",
                    "f.method", "f.path", "f.body", *(f"f.{c}" for c in more)))


def is_delete_path(path: Column) -> Column:
    return path.rlike(_DELETE_PATH)


def route_of(method: Column, path: Column) -> Column:
    """Method, a space, and the path without the id segment of delete routes."""
    base = F.when(is_delete_path(path), F.regexp_extract(path, _DELETE_PATH, 1)).otherwise(path)
    return F.concat(method, F.lit(" "), base)


def route_path(path: Column) -> Column:
    """The path without the id segment of delete routes."""
    return F.when(is_delete_path(path), F.regexp_extract(path, _DELETE_PATH, 1)).otherwise(path)


def path_id_of(path: Column) -> Column:
    """The trailing id of a delete route as bigint when it is all digits."""
    seg = F.regexp_extract(path, _DELETE_PATH, 2)
    digits = F.substring(seg, 2, 1 << 20)
    return F.when(is_delete_path(path) & digits.rlike(r"^[0-9]+$"),
                  digits.try_cast("bigint"))


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object (not NULL, empty, cut off,
    another JSON value, single-quoted, or followed by anything).

    The parser stops at the end of the first value, so the text is also parsed
    as a member of an object: anything behind it hides the next member. Both
    times it takes no single quotes, raw control characters or NaN, at any depth.
    """
    def members(text: Column) -> Column:
        return F.map_keys(F.from_json(text, "map<string,string>", {
            "allowSingleQuotes": "false", "allowUnquotedControlChars": "false",
            "allowNonNumericNumbers": "false"}))

    around = F.concat(F.lit('{"body":'), body, F.lit(',"end":1}'))
    return F.coalesce(members(body).isNotNull() & body.rlike(r'^\s*\{\s*["}]')
                      & (members(around) == F.array(F.lit("body"), F.lit("end"))), F.lit(False))


def classify(requests: DataFrame) -> DataFrame:
    """Add route, path_id, valid and error to de-duplicated requests."""
    delete = is_delete_path(F.col("path"))
    pid = path_id_of(F.col("path"))
    valid = F.when(delete, pid.isNotNull()).otherwise(is_json_object(F.col("body")))
    error = (F.when(valid, F.lit(None).cast("string"))
             .when(delete, F.lit("bad_path_id")).otherwise(F.lit("bad_json")))
    return (requests.withColumn("route", route_of(F.col("method"), F.col("path")))
            .withColumn("path_id", pid)
            .withColumn("valid", valid)
            .withColumn("error", error))


def requests_for(log: DataFrame, path: str, method: str | None = None) -> DataFrame:
    """De-duplicated requests to ``path`` (and ``method``) whose body is a JSON object.

    Copies of a request share path and method, so both are filtered in the
    scan, before bodies are shuffled.
    """
    reqs = log.where(F.col("path") == path)
    if method is not None:
        reqs = reqs.where(F.col("method") == method)
    return first_copies(reqs).where(is_json_object(F.col("body")))


def deleted_ids(log: DataFrame, route: str) -> DataFrame:
    """Distinct ids named by valid DELETE requests of ``route`` (e.g.
    '/order/deleteOrder', matched exactly); column ``id``."""
    pat = "^" + re.escape(route) + r"/[0-9]+$"
    return (log.where((F.col("method") == "DELETE") & F.col("path").rlike(pat))
            .select(path_id_of(F.col("path")).alias("id"))
            .where(F.col("id").isNotNull())
            .distinct())


# --------------------------------------------------------------------------
# Body schemas (every scalar as text; lists and objects kept as structure)
# --------------------------------------------------------------------------

def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


COMPANY_FIELDS = (
    "company_name", "company_email", "reg_no", "company_address", "company_tel_no",
    "company_fax_no", "company_website", "terms", "gst", "account_name", "bank_name",
    "bank_account", "paynow_uen", "bill_to_name", "bill_to_address", "bill_to_city",
    "bill_to_country", "ship_to_name", "ship_to_address", "ship_to_city", "ship_to_country")


BODY_SCHEMAS: dict[str, StructType] = {
    "/order/createOrder": StructType(
        [StructField("selectedProducts", ArrayType(StructType(_s("product_id", "quantity"))), True)]
        + _s("totalAmount", "GST_amount", "name_id", "orderType", "discountType",
             "discountPrice", "subTotal", "clientNote")),
    "/order/updateOrder": StructType(
        _s("order_id", "customer_id", "supplier_id")
        + [StructField("products", ArrayType(StructType(_s(
            "product_id", "quantity", "product_sell_price", "product_cost_price"))), True)]),
    "/order/cancelOrder": StructType(_s("order_id", "status")),
    "/invoice/createInvoice": StructType(
        _s("bill_to_address", "ship_to_address", "due_date", "order_id", "orderType")
        + [StructField("products", ArrayType(StructType(_s(
            "product_id", "product_quantity"))), True)]),
    "/invoice/updateInvoices": StructType(
        _s("invoiceId", "bill_to_address", "ship_to_address", "due_date", "order_id")),
    "/invoice/updateInvoiceStatus": StructType(_s("id", "status")),
    "/customer/createCustomer": StructType(_s(
        "name", "address", "contact_no", "person_in_charge", "bill_to_name",
        "bill_to_address")),
    "/customer/updateCustomer": StructType(_s(
        "id", "name", "address", "contact_no", "person_in_charge", "bill_to_name",
        "bill_to_address")),
    "/supplier/createSupplier": StructType(_s("name")),
    "/supplier/updateSupplier": StructType(_s("id", "name")),
    "/products/createProduct": StructType(
        _s("name", "code", "quantity", "cost_price", "sell_price", "image")),
    "/products/updateProducts": StructType(
        _s("id", "name", "code", "quantity", "cost_price", "sell_price", "image",
           "oldImages")),
    "/users/change_image": StructType(_s("companyId", "image")),
    "/users/createCompanyData": StructType(_s(*COMPANY_FIELDS)),
    "/users/updateCompanyDetail": StructType(_s("companyId", *COMPANY_FIELDS)),
}


def parse_body(requests: DataFrame, path: str) -> DataFrame:
    """Add ``b``: the body parsed with the route's schema."""
    return requests.withColumn("b", F.from_json("body", BODY_SCHEMAS[path]))


def json_text(field: str) -> Column:
    """The body's ``field`` as JSON text: a text value in quotes, any other
    value as sent."""
    raw = F.col(f"b.{field}")
    value = F.try_variant_get(F.try_parse_json("body"), f"$.{field}", "variant")
    quoted = F.to_json(F.array(raw))
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.substring(quoted, F.lit(2), F.length(quoted) - 2)).otherwise(raw)


def has_field(name: str) -> Column:
    """True when the body has the key ``name`` (even with value null)."""
    return F.array_contains(F.json_object_keys("body"), name)


def text_list(raw: Column) -> Column:
    """A JSON value read as text that is either a list or one scalar, as a
    list of texts; NULL stays NULL."""
    as_list = F.from_json(raw, ArrayType(StringType()))
    return F.when(raw.isNull(), F.lit(None).cast("array<string>")).when(
        F.trim(raw).startswith("["), as_list).otherwise(F.array(raw))


def is_json_list(raw: Column) -> Column:
    return F.coalesce(F.trim(raw).startswith("["), F.lit(False))


def as_long(raw: Column) -> Column:
    """Integer value of a number sent as number or text; NULL when not an integer."""
    d = F.trim(raw).try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def as_decimal(raw: Column, scale: int = 3) -> Column:
    """Decimal value of a number sent as number or text, rounded half up."""
    return F.round(F.trim(raw).try_cast("decimal(38,10)"), scale)

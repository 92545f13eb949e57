"""Declared schemas of the back-office tables.

Types follow the database definitions: ids and prices are 64-bit integers,
stock is a 32-bit integer, stored money is ``decimal(18,3)``. Order, line and
image creation times are wall-clock times (``timestamp_ntz``); everything
else is an instant in UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

MONEY = DecimalType(18, 3)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "customers": _struct(
        ("id", LongType()), ("name", StringType()), ("address", StringType()),
        ("contact_no", StringType()), ("person_in_charge", StringType()),
        ("bill_to_name", StringType()), ("bill_to_address", StringType()),
        ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "suppliers": _struct(
        ("id", LongType()), ("name", StringType()),
        ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "products": _struct(
        ("id", LongType()), ("name", StringType()), ("code", StringType()),
        ("quantity", IntegerType()), ("cost_price", LongType()),
        ("sell_price", LongType()), ("status", StringType()),
        ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "product_images": _struct(
        ("id", LongType()), ("product_id", LongType()),
        ("image_url", StringType()), ("created_at", TimestampNTZType()),
        ("updated_at", TimestampType())),
    "trade_orders": _struct(
        ("id", LongType()), ("customer_id", LongType()),
        ("supplier_id", LongType()), ("ordertype", StringType()),
        ("sub_total", LongType()), ("order_status", StringType()),
        ("total_amount", MONEY), ("gst_amount", MONEY),
        ("discount_type", StringType()), ("discount_amount", MONEY),
        ("client_note", StringType()), ("created_at", TimestampNTZType()),
        ("updated_at", TimestampType())),
    "product_in_order": _struct(
        ("id", LongType()), ("product_id", LongType()),
        ("order_id", LongType()), ("product_quantity", IntegerType()),
        ("created_at", TimestampNTZType()), ("updated_at", TimestampType())),
    "invoices": _struct(
        ("id", LongType()), ("receipt_no", LongType()),
        ("bill_to_address", StringType()), ("ship_to_address", StringType()),
        ("due_date", DateType()), ("status", StringType()),
        ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "order_in_invoices": _struct(
        ("id", LongType()), ("invoice_id", LongType()),
        ("order_id", LongType()), ("created_at", TimestampType()),
        ("updated_at", TimestampType())),
    "company_data": _struct(
        ("id", LongType()), ("company_name", StringType()),
        ("company_email", StringType()), ("reg_no", StringType()),
        ("company_address", StringType()), ("company_tel_no", StringType()),
        ("company_fax_no", StringType()), ("company_website", StringType()),
        ("terms", StringType()), ("gst_amount", MONEY),
        ("account_name", StringType()), ("bank_name", StringType()),
        ("bank_account", StringType()), ("paynow_uen", StringType()),
        ("bill_to_name", StringType()), ("bill_to_address", StringType()),
        ("bill_to_city", StringType()), ("bill_to_country", StringType()),
        ("ship_to_name", StringType()), ("ship_to_address", StringType()),
        ("ship_to_city", StringType()), ("ship_to_country", StringType()),
        ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "company_logo": _struct(("company_id", LongType()), ("image", StringType())),
    "write_requests": _struct(
        ("request_id", StringType()), ("received_at", TimestampType()),
        ("logged_at", TimestampType()), ("method", StringType()),
        ("path", StringType()), ("body", StringType())),
    "company_requests": _struct(
        ("request_id", StringType()), ("received_at", TimestampType()),
        ("logged_at", TimestampType()), ("method", StringType()),
        ("path", StringType()), ("body", StringType()), ("new_id", LongType())),
}

# The dump's tables, in the order reports list them.
DUMP_TABLES = ("customers", "suppliers", "products", "product_images",
               "trade_orders", "product_in_order", "invoices",
               "order_in_invoices", "company_data", "company_logo")

# Columns the database declares NOT NULL, besides every table's id.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "customers": ("name", "address", "contact_no", "person_in_charge",
                  "bill_to_name", "bill_to_address"),
    "suppliers": ("name",),
    "products": ("name", "code", "quantity", "cost_price", "sell_price"),
    "product_images": ("image_url",),
    "trade_orders": ("sub_total", "total_amount", "gst_amount",
                     "discount_type", "discount_amount"),
    "product_in_order": ("product_quantity",),
    "invoices": ("bill_to_address", "ship_to_address", "due_date"),
    "order_in_invoices": (),
    "company_data": ("company_name", "company_email", "reg_no",
                     "company_address", "company_tel_no", "company_fax_no",
                     "gst_amount", "bill_to_name", "bill_to_address"),
    "company_logo": ("image",),
}

# Declared text lengths (characters) that the database would enforce.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "customers": {"name": 255, "contact_no": 255, "person_in_charge": 255,
                  "bill_to_name": 255, "bill_to_address": 255},
    "suppliers": {"name": 255},
    "products": {"name": 255, "status": 255},
    "invoices": {"status": 30},
}

# Declared foreign keys: (table, column) -> referenced table (its id).
FOREIGN_KEYS: dict[tuple[str, str], str] = {
    ("trade_orders", "customer_id"): "customers",
    ("trade_orders", "supplier_id"): "suppliers",
    ("product_images", "product_id"): "products",
    ("product_in_order", "product_id"): "products",
    ("product_in_order", "order_id"): "trade_orders",
    ("order_in_invoices", "order_id"): "trade_orders",
    ("order_in_invoices", "invoice_id"): "invoices",
    ("company_logo", "company_id"): "company_data",
}


def key_column(table: str) -> str | None:
    """The primary key column of a dump table (None for company_logo)."""
    return None if table == "company_logo" else "id"

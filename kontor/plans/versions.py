"""The history dimension of customers, suppliers and products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import SCHEMAS
from ..sources.requests import as_long, first_copies, parse_body, path_id_of, requests_for
from ..sources.tables import Tables, as_tables
from .common import arrival_order, new_keys, output_folder, write_table
from .entities import CREATE_PATH, ENTITY_COLUMNS, TABLE_OF, UPDATE_PATH, drop_reason, typed_columns

#: Columns whose change starts a new version; stock is no such column.
TRACKED = ("name", "address", "contact_no", "person_in_charge", "bill_to_name",
           "bill_to_address", "code", "cost_price", "sell_price")
DELETE_PATH = {"customer": "/customer/deleteCustomer/", "supplier": "/supplier/deleteSupplier/",
               "product": "/products/deleteProducts/"}


def _values(entity: str) -> F.Column:
    """The tracked columns as one struct; NULL where the entity has no such column."""
    types = SCHEMAS["customers"].fields + SCHEMAS["products"].fields
    types = {f.name: f.dataType for f in types}
    return F.struct(*((F.col(c) if c in ENTITY_COLUMNS[entity] else F.lit(None))
                      .cast(types[c]).alias(c) for c in TRACKED)).alias("values")


def _steps(t: Tables, entity: str) -> DataFrame:
    """What happened to each row of ``entity`` while it existed: (id,
    received_at, request_id, values, status, ended_at), where the stored row and
    the creation come first and ``ended_at`` is the time of its deletion."""
    stored = t.get(TABLE_OF[entity])
    status = F.col("status") if entity == "product" else F.lit(None).cast("string")
    start = stored.select("id", F.lit(None).cast("timestamp").alias("received_at"),
                          F.lit(None).cast("string").alias("request_id"), _values(entity),
                          status.alias("status"))

    def sent(path: str, method: str) -> DataFrame:
        reqs = parse_body(requests_for(t.write_requests, path, method), path)
        return reqs.where(drop_reason(entity).isNull())

    created = new_keys(sent(CREATE_PATH[entity], "POST").select(
        "request_id", "received_at", *typed_columns(entity)), stored, arrival_order())
    start = start.unionByName(created.select(
        "id", "received_at", "request_id", _values(entity),
        F.lit("notTrash" if entity == "product" else None).cast("string").alias("status")))
    updates = sent(UPDATE_PATH[entity], "PUT").select(
        as_long(F.col("b.id")).alias("id"), "received_at", "request_id", *typed_columns(entity)
    ).select("id", "received_at", "request_id", _values(entity))
    deletions = first_copies(t.write_requests.where(
        (F.col("method") == "DELETE") & F.col("path").startswith(DELETE_PATH[entity]))
    ).select(path_id_of(F.col("path")).alias("id"), "received_at", "request_id")

    at = F.struct("received_at", "request_id")
    born = start.select("id", at.alias("born"))
    exists = F.col("born.received_at").isNull() | (at > F.col("born"))
    end = deletions.join(born, "id").where(exists).groupBy("id").agg(F.min(at).alias("end"))
    updates = updates.join(born, "id").where(exists).drop("born")
    if entity == "product":
        # Deleted products stay, marked as trash; only the first deletion counts.
        marks = end.select("id", "end.received_at", "end.request_id", F.lit("trash").alias("status"))
        steps = start.unionByName(updates, True).unionByName(marks, True)
        return steps.withColumn("ended_at", F.lit(None).cast("timestamp"))
    return (start.unionByName(updates, True).join(end, "id", "left")
            .where(F.col("end").isNull() | F.col("received_at").isNull() | (at < F.col("end")))
            .withColumn("ended_at", F.col("end.received_at")).drop("end"))


def entity_versions(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write every version of each customer, supplier and product, with the
    time span in which it held.

    The stored row is version 1 and holds since before the log. Each request
    that changes a tracked column or marks a product as trash starts the next
    version; the deletion of a customer or supplier ends its last one. The steps
    of one row pass through a window in order, without being gathered.
    """
    t = as_tables(spark, source)
    steps = reduce(DataFrame.unionByName, (
        _steps(t, entity).withColumn("entity", F.lit(entity)) for entity in TABLE_OF))
    order = Window.partitionBy("entity", "id").orderBy(
        F.col("received_at").asc_nulls_first(), F.col("request_id").asc_nulls_first())
    # A step without values or status leaves them as they are.
    states = steps.withColumn("state", F.struct(
        F.last("values", True).over(order).alias("values"),
        F.last("status", True).over(order).alias("status")))
    changed = (states.withColumn("before", F.lag("state").over(order))
               .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("state"))))
    versions = changed.select(
        "entity", "id", F.row_number().over(order).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(order), "ended_at").alias("valid_to"),
        *(F.col(f"state.values.{c}").alias(c) for c in TRACKED),
        F.col("state.status").alias("status"))
    return write_table(versions, output_folder(spark, out, "entity_versions"), "entity_versions")

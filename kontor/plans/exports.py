"""Exports for downstream systems and the read-model refresh.

Every export run writes a new version folder ``<target>/v=<time>-<uuid>``;
Spark's committer writes the ``_SUCCESS`` marker only after every file of
the job is in place (the refresh adds its own ``_COMPLETE`` marker after all
its tables), so ``latest_version`` never returns a half-written export and a
failed run leaves the previous version in force. Earlier versions are kept;
removing them is left to the storage's retention rules.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paging import page
from ..operators import invoices as inv_ops
from ..operators import orders as order_ops
from ..operators import parties as party_ops
from ..operators import products as product_ops
from ..session import checkpoint_root, work_dir
from ..sources.tables import as_tables

# JSON text options: NULL fields are written, instants keep microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def new_version(target: str) -> str:
    """A fresh version folder name below ``target``."""
    return f"{target.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, version: str) -> None:
    """Write the ``_COMPLETE`` marker of a version (after all its tables)."""
    fs, p = _fs(spark, version)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_COMPLETE")
    fs.create(marker, True).close()


def latest_version(spark: SparkSession, target: str, marker: str = "_SUCCESS") -> str | None:
    """The newest version folder of ``target`` that carries ``marker``."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
                   reverse=True)
    jvm = spark.sparkContext._jvm
    for name in names:
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                jvm.org.apache.hadoop.fs.Path(p, name), marker)):
            return f"{target.rstrip('/')}/{name}"
    return None


def _frozen(df: DataFrame) -> DataFrame:
    """Checkpoint in the shared folder, so writes and the returned rows come
    from one computation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def order_documents_export(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write every order's full document as one JSON line per order
    (``order_id`` first, NULL fields kept, decimals as numbers, ISO-8601
    times) into a new version folder; return (order_id, doc) with ``doc``
    the document without ``order_id``."""
    target = out or work_dir(spark, "order_documents")
    docs = order_ops.order_document(spark, source)
    rest = [c for c in docs.columns if c != "order_id"]
    frozen = _frozen(docs.select(
        "order_id",
        F.to_json(F.struct(*rest), JSON_OPTIONS).alias("doc"),
        F.to_json(F.struct("order_id", *rest), JSON_OPTIONS).alias("_line")))
    frozen.select("_line").write.mode("errorifexists").text(new_version(target))
    return frozen.select("order_id", "doc")


def invoice_documents_export(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write every invoice's two-level document (orders with their lines) as
    one JSON line per invoice; the address columns are embedded as JSON
    objects. Returns (invoice_id, doc)."""
    target = out or work_dir(spark, "invoice_documents")
    docs = inv_ops.invoice_document(spark, source)
    rest = [F.try_parse_json(c).alias(c) if c in ("bill_to_address", "ship_to_address") else F.col(c)
            for c in docs.columns if c != "invoice_id"]
    frozen = _frozen(docs.select(
        "invoice_id",
        F.to_json(F.struct(*rest), JSON_OPTIONS).alias("doc"),
        F.to_json(F.struct(F.col("invoice_id"), *rest), JSON_OPTIONS).alias("_line")))
    frozen.select("_line").write.mode("errorifexists").text(new_version(target))
    return frozen.select("invoice_id", "doc")


#: Statement rows of one party in a file, about.
STATEMENTS_PER_FILE = 100_000
#: Files that one task writes, about.
FILES_PER_TASK = 200


def statements_export(spark: SparkSession, source, out: str | None = None,
                      status: str = inv_ops.DEFAULT_STATEMENT_STATUS,
                      date_from=inv_ops.DEFAULT_STATEMENT_FROM,
                      date_to=inv_ops.DEFAULT_STATEMENT_TO) -> DataFrame:
    """Statements of all customers and suppliers for one status and due-date
    range, written as JSON per party (one folder per party type and party).

    Per-party figures are aggregates joined back, not windows, so a hot
    party is counted with partial aggregation instead of in one task.
    """
    target = out or work_dir(spark, "statements")
    rows = reduce(DataFrame.unionByName, [
        inv_ops.statements(spark, source, t, status, date_from, date_to)
        for t in ("customer", "supplier")])
    per_party = rows.groupBy("party_type", "party_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum(F.size("orders")).cast("bigint").alias("order_count"))
    frozen = _frozen(rows.join(per_party, ["party_type", "party_id"]))
    # One file for a party, more for one with very many invoices.
    part = F.pmod(F.xxhash64("invoice_id"), F.ceil(F.col("invoice_count") / STATEMENTS_PER_FILE))
    # Opening files takes longer than filling them, so their number decides on the tasks.
    # Each task moves its own files into place; _SUCCESS still comes last.
    file = ("party_type", "party_id", part.alias("part"))
    tasks = frozen.select(*file).distinct().count() // FILES_PER_TASK + 1
    (frozen.repartition(tasks, "party_type", "party_id", part)
     .write.mode("errorifexists").partitionBy("party_type", "party_id")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .options(**JSON_OPTIONS).json(new_version(target)))
    return frozen.select("party_type", "party_id", "invoice_id", "invoice_count", "order_count")


READ_MODELS = {
    "customer_rollup": party_ops.customer_rollup,
    "supplier_rollup": party_ops.supplier_rollup,
    "product_catalogue": product_ops.product_catalogue,
    "product_detail": product_ops.product_detail,
    "product_month_income": product_ops.product_month_income,
    "order_list": order_ops.order_list,
    "order_document": order_ops.order_document,
    "invoice_document": inv_ops.invoice_document,
    "uninvoiced_customer": order_ops.uninvoiced_customer,
    "uninvoiced_supplier": order_ops.uninvoiced_supplier,
}


def in_list_order(model: DataFrame) -> DataFrame:
    """``model`` cut into files by ranges of ``position``, so that a page of it
    lies in one or two files; models without positions stay as they are."""
    if "position" not in model.columns:
        return model
    return model.repartitionByRange("position").sortWithinPartitions("position")


def served_page(spark: SparkSession, target: str, model: str, page_no: int,
                limit: int = 10) -> DataFrame:
    """Page ``page_no`` (from 0) of a read model that the refresh wrote to ``target``.

    Reads the newest complete version. Its files hold ranges of positions, and
    the scan skips all whose range lies outside the page: a late page costs
    what the first one costs. A page past the end is empty.
    """
    version = latest_version(spark, target, "_COMPLETE")
    if version is None:
        raise FileNotFoundError(f"no complete version of the read models in {target}")
    return page(spark.read.parquet(f"{version}/{model}"), page_no, limit).orderBy("position")


def read_model_refresh(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Rebuild the served read models from the current tables, write each as
    a table of a new version, mark the version complete only after all of
    them are written, and report the row count of each model."""
    target = out or work_dir(spark, "read_models")
    t = as_tables(spark, source)
    version = new_version(target)
    counts = []
    for name, build in READ_MODELS.items():
        path = os.path.join(version, name)
        in_list_order(build(spark, t)).write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("model"), "rows"))
    mark_complete(spark, version)
    return reduce(DataFrame.unionByName, counts)


STATEMENTS_EXPORT_SQL = f"""
WITH r AS (
  SELECT t.party_type, t.party_id, i.id AS invoice_id, count(*) AS n_orders
  FROM invoices i JOIN order_in_invoices l ON l.invoice_id = i.id
       JOIN (SELECT id, 'customer' AS party_type, customer_id AS party_id FROM trade_orders
             WHERE ordertype = 'customer' AND customer_id IS NOT NULL
             UNION ALL
             SELECT id, 'supplier', supplier_id FROM trade_orders
             WHERE ordertype = 'supplier' AND supplier_id IS NOT NULL) t ON t.id = l.order_id
  WHERE i.status = '{inv_ops.DEFAULT_STATEMENT_STATUS}'
    AND i.due_date BETWEEN DATE '{inv_ops.DEFAULT_STATEMENT_FROM}' AND DATE '{inv_ops.DEFAULT_STATEMENT_TO}'
  GROUP BY 1, 2, 3)
SELECT party_type, party_id, invoice_id,
       count(*) OVER (PARTITION BY party_type, party_id) AS invoice_count,
       CAST(sum(n_orders) OVER (PARTITION BY party_type, party_id) AS BIGINT) AS order_count
FROM r
"""

"""The stock of every product before and after each logged event.

An update that sets a product's quantity starts a new segment of its history.
Within a segment, sales and deliveries move the stock while it is positive, so
running sums decide every level, and the first level at or below zero stays
until the next update (see ``stock``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import with_running_sums
from ..sources.tables import as_tables
from .common import arrival_order
from .entities import entity_updates
from .invoices import stock_moves_of_invoice_requests


def product_stock_history(spark: SparkSession, source) -> DataFrame:
    """Every event on a product's stock in received order: sales and deliveries
    of createInvoice requests, and quantities set by updateProducts requests.

    ``applied`` is false for moves that met a stock of zero or less.
    """
    t = as_tables(spark, source)
    moves = stock_moves_of_invoice_requests(t).withColumn("level", F.lit(None).cast("bigint"))
    sets = entity_updates(t, "product").select(
        F.col("id").alias("product_id"), F.lit(0).cast("bigint").alias("delta"),
        F.lit("set").alias("event"), "received_at", "request_id", F.lit(0).alias("pos"),
        F.col("quantity").cast("bigint").alias("level"))
    stock = t.products.select(F.col("id").alias("product_id"),
                              F.col("quantity").cast("bigint").alias("stock"))
    events = (moves.unionByName(sets).join(stock, "product_id")
              .withColumn("one", F.lit(1).cast("bigint"))
              .withColumn("is_set", (F.col("event") == "set").cast("bigint")))
    events = with_running_sums(events, {"seq": "one", "segment": "is_set"},
                               [*arrival_order(), F.col("pos").asc()], by=["product_id"])
    events = with_running_sums(events, {"moved": "delta"}, [F.col("seq").asc()],
                               by=["product_id", "segment"])
    starts = events.where("event = 'set'").select(
        "product_id", "segment", F.col("level").alias("start"))
    events = (events.join(starts, ["product_id", "segment"], "left")
              .withColumn("start", F.coalesce("start", "stock"))
              .withColumn("level", F.col("start") + F.col("moved")))
    # The first event of a segment that leaves no stock, and the segment's end.
    segments = events.groupBy("product_id", "segment").agg(
        F.min(F.when(F.col("level") <= 0, F.struct("seq", "level"))).alias("empty"),
        F.max(F.struct("seq", "level")).alias("last"), F.max("start").alias("first"))
    segments = segments.withColumn("empty", F.when(
        F.col("first") <= 0, F.struct(F.lit(0).cast("bigint").alias("seq"),
                                      F.col("first").alias("level"))).otherwise(F.col("empty")))
    ends = segments.select("product_id", (F.col("segment") + 1).alias("segment"),
                           F.coalesce("empty.level", "last.level").alias("before_set"))
    events = (events.join(segments.select("product_id", "segment", "empty"),
                          ["product_id", "segment"])
              .join(ends, ["product_id", "segment"], "left"))
    is_set = F.col("event") == "set"
    was_empty = F.coalesce(F.col("seq") > F.col("empty.seq"), F.lit(False))
    before = (F.when(is_set, F.coalesce("before_set", "stock"))
              .when(was_empty, F.col("empty.level")).otherwise(F.col("level") - F.col("delta")))
    after = (F.when(is_set, F.col("start")).when(was_empty, F.col("empty.level"))
             .otherwise(F.col("level")))
    sent = (F.when(is_set, F.col("start")).when(F.col("event") == "sale", -F.col("delta"))
            .otherwise(F.col("delta")))
    return events.select(
        "product_id", "seq", "request_id", "received_at", "event", sent.cast("int").alias("n"),
        before.cast("int").alias("quantity_before"), after.cast("int").alias("quantity_after"),
        (is_set | ~was_empty).alias("applied"))

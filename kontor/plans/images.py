"""Product images through a log of replacements, followed as chains of addresses.

Replacing image ``old`` by ``new`` moves all rows of the product with the
address ``old``. Whether there are any is told by the last event at that
address before: a row was put there, or the address was emptied. A row then
moves from event to event; these chains are followed by doubling the way that each
event looks ahead. No step holds a product's images or requests in one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import with_position
from .common import write_table

#: Folder of image addresses.
IMAGE_PREFIX = "/productsImages/"


def address_list(files: Column) -> Column:
    return F.transform(files, lambda f: F.concat(F.lit(IMAGE_PREFIX), f))


def image_moves(reqs: DataFrame) -> DataFrame:
    """One row for each step of the requests (seq, product_id, new, old): the image
    at ``old`` is replaced by ``new``, only added (no ``old``) or removed (no ``new``)."""
    new, old = (F.coalesce(c, F.array().cast("array<string>")) for c in ("new", "old"))
    steps = F.when(F.size(new) > 0, F.transform(new, lambda n, i: F.struct(
        F.get(old, i).alias("old"), n.alias("new")))).otherwise(F.transform(
            old, lambda o: F.struct(o.alias("old"), F.lit(None).cast("string").alias("new"))))
    return reqs.select("seq", "product_id", F.posexplode(steps).alias("pos", "step")).select(
        "seq", "product_id", "pos", "step.*")


def followed_images(images: DataFrame, moves: DataFrame, folder: str) -> DataFrame:
    """Where image rows end: (id, product_id, seq, pos, image_url, gone).

    ``images`` are the rows of the dump (id, product_id, image_url), ``moves`` as by
    ``image_moves``, uploads with new products included. Rows of the dump keep
    their id; new ones have none but the request and position that added them.
    ``gone`` is the request that removed the row, NULL if it stays. Rows that no
    request touches are left out. ``folder`` takes intermediate tables.
    """
    moves = write_table(with_position(moves, [F.col("seq"), F.col("pos"), F.col("product_id")],
                                      name="step"), folder, "image_moves")
    # At each address: what a step leaves there, and in which order.
    taken = moves.where("old is not null").select(
        "product_id", F.col("old").alias("url"), "step", F.lit(True).alias("takes"),
        F.coalesce(F.col("old") == F.col("new"), F.lit(False)).alias("puts"))
    put = moves.where("new is not null and not new <=> old").select(
        "product_id", F.col("new").alias("url"), "step", F.lit(False).alias("takes"),
        F.lit(True).alias("puts"))
    rows = images.select("id", "product_id", F.col("image_url").alias("url"))
    named = taken.union(put).select("product_id", "url").distinct()
    rows = rows.join(named, ["product_id", "url"], "left_semi")
    stored = rows.select("product_id", "url").distinct().select(
        "*", F.lit(0).cast("bigint").alias("step"), F.lit(False).alias("takes"),
        F.lit(True).alias("puts"))
    order = Window.partitionBy("product_id", "url").orderBy("step")
    events = write_table(taken.union(put).union(stored).select(
        "*", F.coalesce(F.lag("puts").over(order), F.lit(False)).alias("held"),
        F.min(F.when(F.col("takes"), F.col("step"))).over(
            order.rowsBetween(1, Window.unboundedFollowing)).alias("next")), folder, "image_events")
    # A step's rows are taken further by the next one at their new address. A
    # replacement finds no row to move where the address is empty: it adds one.
    held = events.where("takes").select("step", "held")
    onward = events.where("puts and step > 0").select("step", "next")
    steps = (moves.join(held, "step", "left").join(onward, "step", "left")
             .withColumn("adds", F.col("new").isNotNull() & ~F.coalesce("held", F.lit(False))))
    ends = write_table(steps.select("step", F.col("new").alias("url"), "seq", "next"),
                       folder, "image_ends_0")
    turn = 0
    while not ends.where("next is not null").isEmpty():
        turn += 1
        ahead = ends.select(F.col("step").alias("next"), F.struct("url", "seq", "next").alias("a"))
        further = ends.join(ahead, "next", "left")
        ends = write_table(further.select("step", *(
            F.when(F.col("next").isNull(), F.col(c)).otherwise(F.col(f"a.{c}")).alias(c)
            for c in ("url", "seq", "next"))), folder, f"image_ends_{turn}")
    last = ends.select(F.col("step").alias("next"), F.col("url").alias("end_url"),
                       F.col("seq").alias("end_seq"))
    first = events.where("step = 0").select("product_id", "url", "next")
    old = rows.join(first, ["product_id", "url"]).join(last, "next").select(
        "id", "product_id", F.lit(0).cast("bigint").alias("seq"), F.lit(0).alias("pos"),
        F.col("end_url").alias("image_url"),
        F.when(F.col("end_url").isNull(), F.col("end_seq")).alias("gone"))
    new = steps.where("adds").select("step", "product_id", "seq", "pos").join(
        last.withColumnRenamed("next", "step"), "step").select(
        F.lit(None).cast("bigint").alias("id"), "product_id", "seq", "pos",
        F.col("end_url").alias("image_url"),
        F.when(F.col("end_url").isNull(), F.col("end_seq")).alias("gone"))
    return old.union(new)

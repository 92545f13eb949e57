"""When each row exists: spans of the request log instead of one snapshot per step.

Requests are numbered in received order (``seq``); the dump is the state before
number 1. A row's life is (id, birth, death): it exists for requests with
``birth < seq < death``, and NULL death means that it outlives the log. With
these spans every request can be matched to the tables as it found them, for
all requests at once.

The order of the functions follows what depends on what: parties and products need
only the requests themselves, orders need parties, invoices need orders. An order
dies with the party that it has at that moment, so its life is cut into spans
between its updates. An invoice's life is cut at its re-links in the same way.

An id that requests delete although no such row exists has a NULL birth: rows
that refer to it are removed all the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import with_position
from ..session import checkpoint_root
from ..sources.requests import first_copies, is_json_object, path_id_of, route_path
from .common import arrival_order

#: Later than any request.
NEVER = 1 << 62
#: Requests in one window partition when events are looked up by number.
SEQ_BLOCK = 4096


def numbered_requests(log: DataFrame, routes: list[str]) -> DataFrame:
    """The valid requests to ``routes``, one copy of each, with their ``seq``.

    ``path`` loses the id of delete routes, which stands in ``path_id``.
    """
    known = first_copies(log.where(route_path(F.col("path")).isin(routes)))
    path_id = path_id_of(F.col("path"))
    valid = known.where(F.when(F.col("method") == "DELETE", path_id.isNotNull())
                        .otherwise(is_json_object(F.col("body")))).select(
        "request_id", "received_at", "method", route_path(F.col("path")).alias("path"),
        path_id.alias("path_id"), "body")
    order = with_position(valid.select("request_id", "received_at"), arrival_order(), name="seq")
    return valid.join(order.select("request_id", "seq"), "request_id")


def deletions_of(reqs: DataFrame, path: str) -> DataFrame:
    """(id, seq) of every request that deletes a row by ``path``."""
    return reqs.where((F.col("method") == "DELETE") & (F.col("path") == path)).select(
        F.col("path_id").alias("id"), "seq")


def exists_at(life: str, seq: Column) -> Column:
    """Whether the row of the struct column ``life`` exists for request ``seq``."""
    return F.coalesce((F.col(f"{life}.birth") < seq)
                      & (seq < F.coalesce(f"{life}.death", F.lit(NEVER))), F.lit(False))


def with_life(rows: DataFrame, lives: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with the life of the row that ``key`` refers to, as a struct ``name``."""
    found = lives.select(F.col("id").alias("_ref"), F.struct(
        *(c for c in lives.columns if c != "id")).alias(name))
    return rows.join(found, F.col(key) == F.col("_ref"), "left").drop("_ref")


def first_deletions(births: DataFrame, deletions: DataFrame) -> DataFrame:
    """(id, death) from births (id, birth) and deleting requests (id, seq)."""
    return (deletions.join(births, "id", "left")
            .where(F.col("birth").isNull() | (F.col("seq") > F.col("birth")))
            .groupBy("id").agg(F.min("seq").alias("death")))


def lives_of(births: DataFrame, deletions: DataFrame) -> DataFrame:
    """(id, birth, death) from births (id, birth) and deleting requests (id, seq)."""
    return births.join(first_deletions(births, deletions), "id", "full")


def order_lives(spans: DataFrame, customers: DataFrame, suppliers: DataFrame,
                deletions: DataFrame) -> DataFrame:
    """Lives of orders, with ``with_party``: whether the order went with its party.

    ``spans`` has a row for each order as it came to be (``first``) and for each update
    that names existing parties: id, seq, first, customer_id, supplier_id.
    """
    births = spans.where("first").select("id", F.col("seq").alias("birth"))
    gone = customers.select(F.lit("customer").alias("kind"), "id", "death").union(
        suppliers.select(F.lit("supplier"), "id", "death")).where("death is not null").select(
        "kind", F.col("id").alias("party"), F.col("death").alias("party_death"))
    held = spans.select("id", "seq", F.explode(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("party"))
        for kind in ("customer", "supplier")))).alias("p")).select("id", "seq", "p.*")
    left = held.join(gone.hint("shuffle_hash"), ["kind", "party"]).where("party_death > seq")
    # An order that got other parties in between stays.
    moved = spans.where("not first").select(F.col("id").alias("_id"), F.col("seq").alias("_moved"))
    by_party = left.join(moved, (F.col("id") == F.col("_id")) & (F.col("_moved") > F.col("seq"))
                         & (F.col("_moved") <= F.col("party_death")), "left_anti").groupBy(
        "id").agg(F.min("party_death").alias("party_death"))
    ends = first_deletions(births, deletions).join(by_party, "id", "full")
    return births.join(ends, "id", "full").select(
        "id", "birth", F.least("death", "party_death").alias("death"),
        (F.coalesce("party_death", F.lit(NEVER))
         < F.coalesce("death", F.lit(NEVER))).alias("with_party"))


def next_events(wanted: DataFrame, events: DataFrame) -> DataFrame:
    """For each ``seq`` in ``wanted``, the first event at or after it: (seq, event).

    Both are cut into blocks of numbers; where a block has no further event, the
    first one of the next block that has any counts.
    """
    block = F.col("seq") - F.col("seq") % SEQ_BLOCK
    both = wanted.select("seq", F.lit(None).cast("bigint").alias("event")).distinct().union(
        events.select("seq", F.col("seq").alias("event")).distinct()).withColumn("block", block)
    ahead = (Window.partitionBy("block").orderBy("seq")
             .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    inside = both.withColumn("found", F.min("event").over(ahead))
    # One row for each block of the log.
    later = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    blocks = both.groupBy("block").agg(F.min("event").alias("first")).select(
        "block", F.min("first").over(later).alias("later"))
    return inside.where("event is null").join(blocks, "block").select(
        "seq", F.coalesce("found", "later").alias("event"))


def invoice_lives(spans: DataFrame, links: DataFrame, orders: DataFrame,
                  deletions: DataFrame) -> DataFrame:
    """Lives of invoices.

    ``spans`` has a row for each invoice as it came to be (``first``) and for each
    re-link: id, seq, first; ``links`` those of each span: invoice_id, seq, order_id.
    An invoice goes when it is deleted, when an order on it goes with its party, or
    when an order is deleted and the invoice has no link left. That last rule rests as
    long as there is a link without invoice.
    """
    births = spans.where("first").select("id", F.col("seq").alias("birth"))
    # A stored link can name an invoice that only comes to be later.
    linked = with_life(with_life(links, births.where("birth > 0").hint("shuffle_hash"),
                                 "invoice_id", "i"),
                       orders.where("death is not null").hint("shuffle_hash"), "order_id", "o")
    linked = linked.withColumn("seq", F.greatest("seq", "i.birth"))
    kept_by = F.coalesce("o.death", F.lit(NEVER))
    stray = linked.where("invoice_id is null").agg(F.coalesce(
        F.max(kept_by), F.lit(0)).alias("rests_until"))
    ends = linked.where("invoice_id is not null").groupBy(
        F.col("invoice_id").alias("id"), "seq").agg(
        F.max(kept_by).alias("last_link"),
        F.min(F.when(F.col("o.with_party") & (F.col("o.death") > F.col("seq")),
                     F.col("o.death"))).alias("with_order"))
    # Most invoices keep their links. Only spans that may end early matter, and
    # re-links, which end the span before them.
    checkpoint_root(spans.sparkSession)
    spans = (spans.select("id", "seq").join(ends, ["id", "seq"], "full")
             .withColumn("bare_from", F.greatest("last_link", "seq", stray.scalar()))
             .where((F.col("bare_from") < NEVER) | F.col("with_order").isNotNull()
                    | (F.col("seq") > 0))
             .withColumn("until", F.coalesce(F.lead("seq").over(
                 Window.partitionBy("id").orderBy("seq")), F.lit(NEVER)))
             .checkpoint())
    cleaned = next_events(spans.where(F.col("bare_from") < NEVER).select(
        F.col("bare_from").alias("seq")),
        orders.where("birth is not null and death is not null and not with_party")
        .select(F.col("death").alias("seq"))).withColumnsRenamed(
            {"seq": "bare_from", "event": "cleaned"})
    found = (spans.join(cleaned, "bare_from", "left")
             .select("id", F.explode(F.array("with_order", "cleaned")).alias("end"), "until")
             .where(F.col("end") < F.col("until")).groupBy("id").agg(F.min("end").alias("end")))
    ends = first_deletions(births, deletions).join(found, "id", "full")
    return births.join(ends, "id", "full").select(
        "id", "birth", F.least("death", "end").alias("death"))

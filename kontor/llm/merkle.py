"""A Merkle manifest of a dataset: one digest that vouches for every document.

Documents are the leaves. Every 16 neighbours hash to their parent, first
within each source and then over the sources, until one root is left. A
document can then be checked against the root with the siblings on its way up
alone, without the rest of the dataset.

Each level is one window: ``lag`` and ``lead`` at fixed offsets, masked by a
node's slot in its run, give its siblings, and the first node of a run hashes
them to the parent. A level holds a sixteenth of the rows of the one below, so
texts are read once and only digests move. Positions come from a range-partitioned
sort, and windows span blocks of 256 nodes, so a source may
hold most of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import with_position
from .common import stored

#: Nodes that share a parent.
RUN = 16
#: Nodes in one window partition; a multiple of ``RUN``.
BLOCK = RUN ** 2
#: Columns of a document that its leaf vouches for, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 over all ``FIELDS`` of a row, each with its length in front, so
    that no text can pass for another field; a null is ``-``.

    ``changed`` gives other columns for some fields.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(
        F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (branch, at, digest) with ``beside``: the digests left and right
    of each in its run. It is null for the only node of a branch."""
    order = Window.partitionBy("branch", F.col("at") - F.col("at") % BLOCK).orderBy("at")
    slot = F.col("at") % RUN
    left = (F.when(slot >= k, F.lag("digest", k).over(order)) for k in range(RUN - 1, 0, -1))
    right = (F.when(slot + k < RUN, F.lead("digest", k).over(order)) for k in range(1, RUN))
    alone = (F.col("at") == 0) & F.lead("digest", 1).over(order).isNull()
    return nodes.withColumn("beside", F.when(~alone, F.struct(
        F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))))


def climbed(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``nodes``, one tree for each branch.

    The last level holds one node for each branch. A branch that is down to
    one node earlier passes it on unchanged.
    """
    levels, count = [nodes], (nodes.agg(F.max("at")).first()[0] or 0) + 1
    while count > 1:
        first = with_siblings(levels[-1]).where(F.col("at") % RUN == 0)
        levels.append(stored(first.select(
            "branch", (F.col("at") / RUN).cast("long").alias("at"),
            F.when(F.col("beside").isNull(), F.col("digest")).otherwise(
                F.sha2(F.concat("digest", "beside.right"), 256)).alias("digest")), "tree_level"))
        count = -(-count // RUN)
    return levels


def with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the lowest level with ``path``, the siblings at each step up.

    ``tops`` holds the path onwards from the top of each branch (branch, path)
    and further columns, which all nodes of the branch take over.
    """
    above = tops.withColumn("run", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        nodes = with_siblings(level).withColumn("run", (F.col("at") / RUN).cast("long"))
        further = [c for c in above.columns if c not in ("branch", "run", "path")]
        path = F.when(F.col("beside").isNull(), F.col("path")).otherwise(
            F.concat(F.array("beside"), "path"))
        below = nodes.join(above, ["branch", "run"]).select(
            *level.columns, path.alias("path"), *further)
        above = below.withColumnRenamed("at", "run").drop("digest")
    if len(levels) == 1:
        return levels[0].join(tops, "branch")
    return below


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(
        F.concat(beside["left"], digest, beside["right"]), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, source, leaf, ...) with the subroot of their source,
    the root of all sources, and the path that proves them.

    Within a source leaves stand in order of doc_id, null first, and of leaf where ids
    repeat; sources stand in byte order, null first. Further columns are kept.
    An empty table gives no rows.
    """
    kept = [c for c in leaves.columns if c != "source"]
    # Null comes before any source, the empty one included.
    branch = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    placed = with_position(leaves.select(F.struct(*kept).alias("row"), branch.alias("branch"),
                                         F.col("leaf").alias("digest")),
                           [F.col("row.doc_id").asc_nulls_first(), F.col("digest")],
                           by=["branch"], name="at").withColumn("at", F.col("at") - 1)
    placed = stored(placed, "leaves")
    levels = climbed(placed)
    subroots = with_position(levels[-1].select("branch", "digest"), [F.col("branch")], name="at")
    subroots = stored(subroots.select(
        F.lit("").alias("branch"), F.col("at") - 1, "digest",
        F.col("branch").alias("source branch")).toDF("branch", "at", "digest", "source branch"),
        "subroots")
    top = climbed(subroots)
    root = top[-1].select("branch", F.col("digest").alias("root"),
                          F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    sources = with_paths(top, root).select(
        F.col("source branch").alias("branch"), F.col("digest").alias("subroot"), "root", "path")
    return with_paths(levels, sources).select("row.*", "subroot", "root", "path")


def audited(docs: DataFrame, received: Column) -> DataFrame:
    """Check the texts that were ``received`` against the manifest of ``docs``.

    ``docs`` holds the original rows, ``received`` the text of each as it
    arrived. A row is verified if the root that follows from the received text and
    the original siblings is the original root. Any change of a text shows, as
    does one between null and empty. ``proof_sha256`` names the siblings.
    """
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"),
                         leaf_digest(text=received).alias("received"))
    siblings = F.array_join(F.transform(
        "path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("path")).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))

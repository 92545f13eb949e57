"""Mix document sources to target weights by repeating documents.

The words of each source are summed once; a source's repetition rate is its
target share of all words over its own size. Every document is then emitted
``floor(rate)`` times plus one more time with the fractional rest as its
probability, drawn from a hash of the document, so reruns agree.

Only DataFrame operations are used. The source totals hold one row per
source; they are written and read back, so that the planner broadcasts them
only when their real size allows it and splits a hot source otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import stored, table, word_count

#: Weights dealt to the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_REPEATS = 3


def source_targets(sized: DataFrame, weights: Sequence[int] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target size of every source: (source, source_size, target).

    ``sized`` holds (source, size). The sources, in code point order with null
    last, weigh ``weights`` in turn and share the sum of all sizes. A target
    stops at ``max_repeats`` times its source's size; what is cut off is
    shared among the others by weight, again and again until none is above.

    That end state is found directly: with sources ordered by cap over weight,
    a source is capped exactly if the level left by the sources before it
    reaches its own cap. An empty table gives no rows, a source without words
    the target 0.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*map(F.lit, weights)),
                         (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * max_repeats
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight_left = (F.sum("weight").over(whole)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    words_left = (F.sum("source_size").over(whole)
                  - F.coalesce(F.sum(cap).over(before), F.lit(0)))
    level = words_left / weight_left
    capped = totals.withColumn("weight", dealt).withColumns({
        "level": level, "capped": level * F.col("weight") >= cap})
    # The first source below its cap has the level that holds for all others;
    # behind it the level only falls.
    final = F.max(F.when(~F.col("capped"), F.col("level"))).over(whole)
    return capped.select(
        "source", "source_size",
        F.when(F.col("capped"), cap).otherwise(final * F.col("weight"))
        .cast("double").alias("target"))


def copies(rate: Column, draw: Column) -> Column:
    """How often a document is emitted: ``floor(rate)``, and once more if its
    ``draw``, a 64-bit hash, falls into the fraction that is left."""
    bits = draw.bitwiseAND(F.lit((1 << 53) - 1))
    extra = (bits / F.lit(float(1 << 53)) < rate - F.floor(rate)).cast("long")
    return F.floor(rate).cast("long") + extra


def mixed_counts(docs: DataFrame, weights: Sequence[int] = WEIGHTS,
                 max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """One row per document with the number of its copies in the mix.

    Returns ``row`` (all columns of the document as a struct, so that no name
    can clash), size, source_size, target and n_copies. Null texts have size 0
    and are emitted by the rate of their source like others, 0 times if the
    source has no words. Rows that repeat both id and text draw alike.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col("source"),
                        word_count(F.col("text")).alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    targets = stored(source_targets(sized.select("source", "size"), weights,
                                    max_repeats), "source_targets")
    targets = targets.withColumnRenamed("source", "target_source")
    rate = F.when(F.col("source_size") > 0,
                  F.col("target") / F.col("source_size")).otherwise(0.0)
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .select("row", "size", "source_size", "target",
                    copies(rate, F.col("draw")).alias("n_copies")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as its source's rate asks."""
    counts = mixed_counts(docs, **options)
    return (counts.select("row", F.explode(F.array_repeat(
                F.lit(0), F.col("n_copies").cast("int"))))
            .select("row.*"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document of ``documents``."""
    return mixed_counts(table(spark, sf_dir, "documents")
                        .select("doc_id", "text", "source")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("n_copies")).alias("taken"))

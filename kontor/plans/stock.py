"""Guarded stock moves applied in request order, without per-product arrays.

A move adds ``delta`` to a product's quantity ``q`` only while ``q > 0``.
Once ``q <= 0`` no later move changes it, so the final quantity is decided
by running sums ``S_i`` of the deltas in request order:

* ``q0 <= 0``: nothing moves, the result is ``q0``;
* else the first ``i`` with ``q0 + S_i <= 0`` freezes the result at
  ``q0 + S_i``;
* else the result is ``q0 + S_n``.

Running sums per product come from the range-partitioned
``with_running_sum``, so a product holding a third of all moves is spread
over many tasks; the first freezing move is a ``min_by`` aggregate, which
combines partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import with_running_sum


def apply_guarded_moves(moves: DataFrame, stock: DataFrame,
                        order: Sequence[Column]) -> DataFrame:
    """Final quantities after guarded moves.

    ``moves``: product_id, delta (bigint) and the columns named in ``order``
    (a total order of moves). ``stock``: id, quantity (the quantity before).
    Moves of unknown products are ignored. Returns id, quantity_before,
    quantity_after, moves (number of moves applied or skipped by the guard). A
    quantity beyond the range of int fails the job rather than keep old stock.
    """
    known = moves.join(stock.select(F.col("id").alias("product_id"),
                                    F.col("quantity").alias("q0")), "product_id")
    summed = with_running_sum(known, "delta", order, by=["product_id"], name="s")
    key = F.struct(*order)
    level = F.col("q0").cast("bigint") + F.col("s")
    per_product = summed.groupBy("product_id", "q0").agg(
        F.count(F.lit(1)).cast("int").alias("moves"),
        F.sum("delta").alias("total"),
        F.min_by(level, F.when(level <= 0, key)).alias("frozen"))
    after = (F.when(F.col("q0") <= 0, F.col("q0").cast("bigint"))
             .when(F.col("frozen").isNotNull(), F.col("frozen"))
             .otherwise(F.col("q0").cast("bigint") + F.col("total")))
    return per_product.select(F.col("product_id").alias("id"),
                              F.col("q0").alias("quantity_before"),
                              after.cast("int").alias("quantity_after"), "moves")

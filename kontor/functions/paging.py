"""Pages of ordered lists.

Read models carry a ``position`` column for the whole list, so serving page
``p`` (from 0) of size ``L`` is a filter on positions ``p*L+1 .. p*L+L``; the
filter is pushed to wherever the model is stored. ``page_envelope`` cuts one
page from a list without positions and adds the list's total and page count. ``keyset_page`` serves the page after a cursor
instead of an offset, so deep pages cost the same as the first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, page_no: int, limit: int,
         position: str = "position") -> DataFrame:
    """Rows at positions page_no*limit+1 .. page_no*limit+limit."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    lo = page_no * limit + 1
    return df.where(F.col(position).between(lo, lo + limit - 1))


def page_envelope(df: DataFrame, order: Sequence[Column], page_no: int,
                  limit: int) -> DataFrame:
    """One page of ``df`` in ``order``, with each row's ``position`` in the
    list, the list's ``total`` rows and ``total_pages``.

    The page is a top-k, so only its rows are numbered.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    first = page_no * limit
    rows = df.orderBy(*order).offset(first).limit(limit)
    place = F.row_number().over(Window.orderBy(*order))
    # The total is a scalar subquery: computed once, then a constant column.
    total = df.select(F.count(F.lit(1))).scalar()
    return (rows.withColumn("position", place.cast("bigint") + first)
            .withColumn("total", total)
            .withColumn("total_pages",
                        F.ceil(F.col("total") / F.lit(limit)).cast("bigint")))


def after_cursor_newest_first(created: str, key: str, c_created, c_key) -> Column:
    """Rows strictly after (c_created, c_key) in created DESC NULLS FIRST, key ASC."""
    t, k = F.col(created), F.col(key)
    if c_created is None:
        # The cursor sits among the NULL times: later NULL keys, then all times.
        return (t.isNull() & (k > F.lit(c_key))) | t.isNotNull()
    ct = F.lit(c_created)
    return t.isNotNull() & ((t < ct) | ((t == ct) & (k > F.lit(c_key))))

"""Folding rows into sorted lists, with the three ways of saying "nothing".

A list built over a left join differs in how it reports "no rows":

* ``"null_element"`` -- a list holding one NULL (or one struct whose fields
  are all NULL), what an aggregate over a left join yields;
* ``"empty"`` -- an empty list;
* ``"null"`` -- NULL instead of a list.

Lists are always folded per key *before* joining (the key is an order, an
invoice or a product, so each list is small), and sorted so results are
stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def sorted_list(value: Column) -> Column:
    """Aggregate: all values (structs compare field by field) in ascending
    order, NULL fields first."""
    return F.sort_array(F.collect_list(value), asc=True)


def null_like(dtype) -> Column:
    """A NULL of ``dtype``; for a struct, a struct whose fields are all NULL."""
    if isinstance(dtype, StructType):
        return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name)
                          for f in dtype.fields])
    return F.lit(None).cast(dtype)


def fill_missing_list(df: DataFrame, name: str, mode: str) -> DataFrame:
    """Replace a NULL list column (no rows matched) according to ``mode``."""
    dtype = df.schema[name].dataType
    assert isinstance(dtype, ArrayType), name
    if mode == "null":
        return df
    target = ArrayType(dtype.elementType, True)
    if mode == "empty":
        filler = F.array().cast(target)
    elif mode == "null_element":
        filler = F.array(null_like(dtype.elementType)).cast(target)
    else:
        raise ValueError(mode)
    return df.withColumn(name, F.coalesce(F.col(name), filler))

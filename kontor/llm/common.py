"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words in ``text`` as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts in ``column`` take ``limit`` bytes.

    A longer text stands alone. Handing results back slice by slice keeps a
    worker's memory small, whatever the length of the texts.
    """
    start = size = 0
    for at, length in enumerate(pc.binary_length(batch[column]).to_pylist()):
        size += length or 0
        if size > limit and at > start:
            yield batch.slice(start, at - start)
            start, size = at, length or 0
    yield batch.slice(start)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage with files that outlive any executor, and gives the
    planner the table's real size for its choice of joins.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

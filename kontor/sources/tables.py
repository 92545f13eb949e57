"""Reading the back-office tables.

Each table is one parquet dataset ``<root>/<name>.parquet``. Reads use the
declared schema, so a file whose column types drifted fails loudly instead of
silently changing results, and Catalyst prunes columns and pushes filters
into the scan as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the dump (or the request log) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to all tables below one folder: ``Tables(spark, root).customers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_frames(self, frames: dict[str, DataFrame]) -> "Tables":
        """A copy in which the named tables are the given DataFrames."""
        other = Tables(self.spark, self.root)
        other._cache = {**self._cache, **frames}
        return other


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a folder of parquet tables or an already opened ``Tables``."""
    return source if isinstance(source, Tables) else Tables(spark, source)

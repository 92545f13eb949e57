"""Which rows hang together through links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def _stored(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "connected")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """The smallest id of the group of every linked id: (id, group_id).

    ``links`` holds two bigint columns, ``a`` and ``b``; ids without a link to
    another id are left out. Every pass lets each id take the smallest group
    of its neighbours, then the group of that group, so that long chains
    halve. Both steps are plain minima and joins: an id with very many links is
    never gathered in one place. Passes are written to the shared folder.
    """
    links = links.where("a <> b")
    links = _stored(links.union(links.select("b", "a")).distinct())
    groups = _stored(links.groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("b"), F.col("id")).alias("group_id")))
    while True:
        near = (links.join(groups, links.b == groups.id).groupBy("a")
                .agg(F.min("group_id").alias("near")))
        lower = groups.join(near, groups.id == near.a).select(
            "id", F.col("group_id").alias("old"), F.least("group_id", "near").alias("mid"))
        of_group = groups.select(F.col("id").alias("mid"), F.col("group_id").alias("top"))
        passed = _stored(lower.join(of_group, "mid").select(
            "id", "old", F.least("mid", "top").alias("group_id")))
        groups = passed.select("id", "group_id")
        if passed.where("old <> group_id").isEmpty():
            return groups

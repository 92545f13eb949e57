"""Nearest neighbours by an inverted file with an adaptive scan of dimensions.

Vectors are rotated by a random orthogonal matrix, which spreads their length
evenly over the columns, and dealt to the list of their nearest centre. For a
query, the nearest lists are scanned column block by column block: from the
partial distance over the first d of D columns follows an estimate of the
whole distance, whose error shrinks with d. A candidate is abandoned as soon
as a test on that estimate says it lies beyond the best found so far. What
survives is measured on the original vectors in double precision.

Only centres and rotation are fitted on a sample; every vector is in a list.
Long lists are cut into parts of bounded size, each scanned in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import stored, table

NEIGHBOURS = 10
#: Vectors that the centres are fitted on, at most.
SAMPLE = 20_000
MOST_LISTS = 4096
#: Share of neighbours within the sample that the scanned lists have to hold.
COVERED = 0.97
PART_ROWS = 20_000
BLOCK_COLUMNS = 16
#: Width of the hypothesis test, in standard errors of the estimate.
EPSILON = 2.1


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vec) of rows that can be compared, in double precision.

    Left out are null vectors, those holding null, infinite or NaN values, and
    all-zero ones, rows without vec_id, and rows whose length differs from the
    most common one. Exactly repeated rows count once.
    """
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"),
                           F.col("embedding").cast("array<double>").alias("vec"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
            .where(F.exists("vec", lambda x: x != 0)).distinct())
    return rows


def fit(sample: np.ndarray, rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rotation matrix and list centres from sampled vectors, by k-means."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    points = np.unique(sample, axis=0) @ rotation
    lists = max(1, min(MOST_LISTS, int(rows ** 0.5), len(points) // 20))
    centres = points[rng.choice(len(points), lists, replace=False)]
    for _ in range(8):
        own = nearest(points, centres, 1)[:, 0]
        size = np.bincount(own, minlength=lists)
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return rotation, centres


def lists_to_scan(points: np.ndarray, centres: np.ndarray, k: int,
                  covered: float = COVERED, queries: int = 300) -> int:
    """How many lists a query has to scan to meet ``covered`` of its neighbours.

    Measured on the sample, whose neighbours lie farther apart than those among
    all vectors, so the number rather errs to the safe side.
    """
    own = nearest(points, centres, 1)[:, 0]
    needed = []
    for query in points[:queries]:
        gaps = ((points - query) ** 2).sum(1)
        order = np.argsort(((centres - query) ** 2).sum(1))
        near = np.argsort(gaps, kind="stable")[1:k + 1]
        needed += np.argsort(order)[own[near]].tolist()
    return int(np.quantile(needed, covered, method="higher")) + 1 if needed else 1


def nearest(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the ``n`` centres nearest to each point, in blocks of rows."""
    found, half = [], (centres ** 2).sum(1) / 2
    for at in range(0, len(points), 2048):
        gap = half - points[at:at + 2048] @ centres.T
        found.append(np.argpartition(gap, n - 1, axis=1)[:, :n] if n < len(centres)
                     else np.tile(np.arange(len(centres)), (len(gap), 1)))
    return np.concatenate(found) if found else np.zeros((0, n), int)


def scan(query: np.ndarray, rotated_query: np.ndarray, own_id: int, ids: np.ndarray,
         vectors: np.ndarray, rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of a list's vectors to one query: (row numbers, distances).

    Ties go to the smaller id; the query's own row takes no part.
    """
    def measured(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors[rows] - query) ** 2).sum(1))

    left = np.flatnonzero(ids != own_id)
    best, left = left[:4 * k], left[4 * k:]
    gaps = measured(best)
    width = rotated.shape[1]
    if len(left):
        bound = np.partition(gaps, k - 1)[k - 1] ** 2
        partial = np.zeros(len(left))
        for at in range(0, width, BLOCK_COLUMNS):
            upto = min(at + BLOCK_COLUMNS, width)
            partial += ((rotated[left, at:upto] - rotated_query[at:upto]) ** 2).sum(1)
            slack = 1 + EPSILON / upto ** 0.5 if upto < width else 1 + 1e-6
            keep = partial * width / upto <= bound * slack ** 2 + 1e-12
            left, partial = left[keep], partial[keep]
        best, gaps = np.append(best, left), np.append(gaps, measured(left))
    order = np.lexsort([ids[best], gaps])[:k]
    return best[order], gaps[order]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS,
                       sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest rows of every query: (query_id, rank, vec_id, score).

    ``vectors`` holds vec_id and embedding; ``is_query`` picks queries by
    vec_id. ``score`` is the Euclidean distance. Queries whose vector can't be
    compared have no rows, and nor has an empty table.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors), "vectors")
    lengths = {r.n: r["count"] for r in rows.groupBy(F.size("vec").alias("n")).count().collect()}
    schema = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return spark.createDataFrame([], schema)
    width = max(lengths, key=lambda n: (lengths[n], n))
    rows = rows.where(F.size("vec") == width)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec").toArrow()
    seen = _matrix(drawn["vec"])
    rotation, centres = fit(seen, lengths[width])
    probed = lists_to_scan(seen @ rotation, centres, k)

    def deal(n: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                lists = nearest(_matrix(batch["vec"]) @ rotation, centres, n)
                at = pa.array(np.repeat(np.arange(len(batch)), n))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists.ravel().astype(np.int32)), batch["vec_id"].take(at),
                     batch["vec"].take(at)], ["list", "vec_id", "vec"])
        return run

    dealt = "list int, vec_id long, vec array<double>"
    indexed = stored(rows.mapInArrow(deal(1), dealt), "inverted_lists")
    parts = indexed.groupBy("list").agg(
        F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # one row for each of at most MOST_LISTS lists
    candidates = indexed.join(parts, "list").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts")
    queries = (rows.where(is_query).mapInArrow(deal(probed), dealt).join(parts, "list")
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .drop("parts"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and held.num_rows:
            ids, points = held["vec_id"].to_numpy(), _matrix(held["vec"])
            order = np.argsort(ids, kind="stable")
            ids, points = ids[order], points[order]
            rotated, wanted = points @ rotation, _matrix(asked["vec"])
            for own, query in zip(asked["vec_id"].to_pylist(), wanted):
                best, gaps = scan(query, query @ rotation, own, ids, points, rotated, k)
                out["query_id"] += [own] * len(best)
                out["vec_id"] += ids[best].tolist()
                out["score"] += gaps.tolist()
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()),
                                        ("score", pa.float64())]))

    found = (queries.groupBy("list", "part").cogroup(candidates.groupBy("list", "part"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest vectors for every hundredth vec_id."""
    return nearest_neighbours(table(spark, sf_dir, "embeddings"),
                              F.col("vec_id") % 100 == 0)

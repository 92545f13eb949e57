import numpy as np
from pyspark.sql import functions as F

from kontor.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, list string"


def brute_force(rows, own, k=10):
    vectors = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows}
    gaps = [(float(np.sqrt(((v - vectors[own]) ** 2).sum())), i)
            for i, v in vectors.items() if i != own]
    return sorted(gaps)[:k]


def test_recall_and_scores_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 48))
    vectors = centres[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 48)) * 0.6
    vectors[100:160] = vectors[0]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(10_000, None, "x"), (10_100, [0.0] * 48, "x"), (10_200, [float("nan")] * 48, "x"),
           (10_300, [None] * 48, "x"), (None, rows[5][1], "x"), (10_400, [1.0], "x"), rows[0]]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA),
                                          F.col("vec_id") % 100 == 0).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(by_query) == set(range(0, 6000, 100))
    hits = 0
    for own, got in by_query.items():
        expected = brute_force(rows, own)
        assert len(got) == 10 and got == sorted(got)
        hits += len({i for _, i in got} & {i for _, i in expected})
    assert hits >= 0.95 * 10 * len(by_query)
    assert [i for _, i in by_query[0]] == list(range(100, 110))


def test_few_or_no_candidates(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.0, 1.0], "x"), (2, [3.0, 0.0], "x")]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA),
                                          F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2)]
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(empty, F.col("vec_id") == 0).count() == 0

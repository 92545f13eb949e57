"""Distributed positions, running sums and guarded stock moves equal a
brute-force computation, also when one hot group spans many partitions."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kontor.functions.ranking import with_position, with_running_sum
from kontor.plans.stock import apply_guarded_moves


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep every range partition, so hot groups span several of them even
    on these small inputs."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def _rows(seed: int, n: int, hot_share: float):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = 0 if rnd.random() < hot_share else rnd.randint(1, 5)
        t = None if rnd.random() < 0.1 else rnd.randint(0, 50)
        out.append((i, g, t, rnd.randint(-9, 9)))
    return out


@pytest.mark.parametrize("seed,hot", [(1, 0.0), (2, 0.34), (3, 0.9)])
def test_position_matches_sorted_enumeration(spark, seed, hot):
    rows = _rows(seed, 400, hot)
    df = spark.createDataFrame(rows, "id long, g long, t long, v long")
    order = [F.col("t").desc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.position for r in with_position(df, order, by=["g"]).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g),
                         key=lambda r: (r[2] is not None, -(r[2] or 0), r[0]))
        expected.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == expected
    glob = {r.id: r.position for r in with_position(df, order).collect()}
    allsorted = sorted(rows, key=lambda r: (r[2] is not None, -(r[2] or 0), r[0]))
    assert glob == {r[0]: i + 1 for i, r in enumerate(allsorted)}


def test_hot_group_spans_partitions(spark):
    rows = _rows(4, 600, 0.9)
    df = spark.createDataFrame(rows, "id long, g long, t long, v long")
    from kontor.functions.ranking import ranked_partitions
    tagged = ranked_partitions(df, [F.col("id").asc()], by=["g"])
    spans = tagged.where("g = 0").select("_pid").distinct().count()
    assert spans > 1


@pytest.mark.parametrize("seed,hot", [(5, 0.0), (6, 0.5), (7, 0.95)])
def test_running_sum_matches_cumsum(spark, seed, hot):
    rows = _rows(seed, 400, hot)
    df = spark.createDataFrame(rows, "id long, g long, t long, v long")
    got = {r.id: r.running_sum for r in
           with_running_sum(df, "v", [F.col("id").asc()], by=["g"]).collect()}
    expected, acc = {}, {}
    for r in sorted(rows, key=lambda r: r[0]):
        acc[r[1]] = acc.get(r[1], 0) + r[3]
        expected[r[0]] = acc[r[1]]
    assert got == expected


def _guarded(q, deltas):
    for d in deltas:
        if q > 0:
            q += d
    return q


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(-6, 6)), min_size=1, max_size=40),
       st.lists(st.integers(-3, 6), min_size=3, max_size=3))
def test_guarded_moves_match_sequential_fold(spark, moves, start):
    stock = spark.createDataFrame([(i + 1, q) for i, q in enumerate(start)], "id long, quantity int")
    mv = spark.createDataFrame([(p, d, i) for i, (p, d) in enumerate(moves)],
                               "product_id long, delta long, seq long")
    got = {r.id: r.quantity_after for r in
           apply_guarded_moves(mv, stock, [F.col("seq")]).collect()}
    expected = {p: _guarded(start[p - 1], [d for pp, d in moves if pp == p])
                for p in {p for p, _ in moves}}
    assert got == expected

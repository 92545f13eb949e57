import random

import numpy as np
import xxhash

from kontor.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    runs = [words[i:i + 4] for i in range(len(words) - 3)] or [words]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64)
               if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_by_search(prints, distance=4):
    """Smallest id reachable, comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] < group[b]:
                    group[b] = group[a]
                    changed = True
    return group


def test_prints_up_to_four_bits_apart_share_a_key():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    shared = set(zip(*map(np.ndarray.tolist, simhash.golay_keys(a))))
    shared &= set(zip(*map(np.ndarray.tolist, simhash.golay_keys(b))))
    assert {i for i, _ in shared} == set(range(len(a)))


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = ["w%d" % i for i in range(50)]
    base = [rng.choices(vocabulary, k=150) for _ in range(12)]
    texts = [None, "", "  ", "one two", "ONE\vtwo", "one two"]
    for words in base:
        for n in range(12):
            copy = list(words)
            for _ in range(n // 3):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    rows = [(i, t, "x") for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, print string")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows) + 3
    prints = {i: plain_fingerprint(t or "") for i, t, _ in rows}
    expected = groups_by_search(prints)
    assert len(set(expected.values())) < len(rows) - 30
    for r in found:
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        assert r.component_id == expected[r.doc_id]


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_every_group_keeps_one_document_whatever_its_ids(spark):
    rng = random.Random(5)
    a, b, c, d, e = (" ".join(rng.choices(["w%d" % i for i in range(500)], k=200))
                     for _ in range(5))
    rows = [(None, a, "x"), (None, b, "x"), (None, b, "x"), (7, c, "x"), (7, d, "x"),
            (3, d, "x"), (None, d, "x"), (9, e, "y"), (9, e, "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [tuple(r) for r in simhash.one_per_group(docs).collect()]
    assert len(kept) == 6
    assert set(kept) == {(None, a, "x"), (None, b, "x"), (7, c, "x"), (3, d, "x"),
                         (9, e, "x"), (None, None, "x")}


def test_keys_are_made_in_as_many_tasks_as_there_are_partitions(spark):
    prints = (spark.range(0, 4000, 1, 1).selectExpr("id % 2000 AS print")
              .repartition(2, "print").distinct())
    plan = simhash.print_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("xxhash64(print") == 1

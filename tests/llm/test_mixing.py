import math
import re

import pytest

from kontor.llm import mixing


def level_by_rounds(sizes, weights=(5, 2, 1), cap=3):
    """Share by weight again and again, as the rule reads."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, rest = dict.fromkeys(order, 0.0), set(order), float(sum(sizes.values()))
    while free and rest > 1e-9:
        total = sum(weight[s] for s in free)
        share = {s: rest * weight[s] / total for s in free}
        rest = 0.0
        for s, x in share.items():
            target[s] += x
            if target[s] >= cap * sizes[s]:
                rest += target[s] - cap * sizes[s]
                target[s] = cap * sizes[s]
                free.discard(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, None: 3},
    {"a": 1, "b": 1, "c": 1, "d": 100000},
    {"a": 0, "b": 7},
    {"ü": 40, "z": 40, "Z": 40, "": 41},
    {"a": 0},
])
def test_targets_match_sharing_in_rounds(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    for source, target in level_by_rounds(sizes).items():
        assert math.isclose(found[source], target, abs_tol=1e-6)


def test_documents_repeat_at_the_rate_of_their_source(spark):
    rows = [(i, "w " * (1 + i % 7), "a" if i % 3 else "b", "x") for i in range(3000)]
    rows += [(3000, None, "a", "x"), (3001, "", None, "x"), (None, "one two", None, "x")]
    # "size" and "row" clash with names the job uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    counts = mixing.mixed_counts(docs).collect()
    assert len(counts) == len(rows)
    for source in ("a", "b"):
        own = [r for r in counts if r.row.source == source]
        taken = sum(r.size * r.n_copies for r in own)
        assert abs(taken / own[0].target - 1) < 0.05
        assert all(r.n_copies <= 3 for r in own)
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    assert out.count() == sum(r.n_copies for r in counts)
    assert sorted(map(str, counts)) == sorted(map(str, mixing.mixed_counts(docs).collect()))


def test_documents_without_id_draw_by_their_text(spark):
    rows = [(None, f"w{i} one two", "a") for i in range(3000)]
    rows += [(i, "w " * 3, "b") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    own = [r for r in mixing.mixed_counts(docs).collect() if r.row.source == "a"]
    assert abs(sum(r.size * r.n_copies for r in own) / own[0].target - 1) < 0.05


def test_words_taken_from_every_document(spark, odd):
    rows = mixing.source_mix(spark, odd).collect()
    words = {r.doc_id: len([w for w in re.split("[ \t-\r]+", r.text or "") if w])
             for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert {r.doc_id: r["size"] for r in rows} == words and len(rows) == len(words)
    assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)


def test_an_empty_table_gives_an_empty_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixed(docs).count() == 0

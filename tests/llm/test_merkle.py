import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from kontor.llm import merkle

SCHEMA = ("doc_id long, source string, lang string, n_chars int, text string, received string, "
          "leaf string, root string")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}"
                    for v in (*row[:4], text)))


def climb(nodes):
    """Root of a list of digests, and the siblings of each on its way up."""
    paths = [[] for _ in nodes]
    held = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(held):
            run = i - i % 16
            for leaf in below:
                paths[leaf].append((nodes[run:i], nodes[i + 1:run + 16]))
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        held = [sum(held[i:i + 16], []) for i in range(0, len(held), 16)]
    return nodes[0], paths


def expected(rows):
    def source(row):
        return (row[1] is not None, (row[1] or "").encode())

    groups = [sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[4])))
              for _, g in groupby(sorted(rows, key=source), source)]
    trees = [climb([leaf_of(r, r[4]) for r in g]) for g in groups]
    root, tops = climb([subroot for subroot, _ in trees])
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            value = leaf_of(row, row[5])
            for left, right in path + top:
                value = digest(*left, value, *right)
            siblings = [d for left, right in path + top for d in left + right]
            yield (row[0], leaf_of(row, row[4]), subroot, root, digest(*siblings), value,
                   value == root)


def made_up_rows():
    rng = random.Random(5)
    rows = [(i, "hot", "en", 4, f"text {i}", f"text {i}") for i in rng.sample(range(9000), 4500)]
    rows += [(10_000 + i, f"s{i:02}", None, None, "É x", "é x") for i in range(18)]
    rows += [(20_000 + i, None, "de", i, None, None if i % 2 else "") for i in range(17)]
    rows += [(7, "", "en", 1, "", ""), (None, "é", "en", 1, "a", "a"), (None, "é", "en", 1, "a", "b"),
             (3, "é", "en", 1, "long " * 50_000, "long " * 50_000)]
    return [(*r, "x", "y") for r in rows]


@pytest.mark.parametrize("rows", [made_up_rows(), made_up_rows()[:1], made_up_rows()[:17], []])
def test_every_document_is_proved_as_by_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.audited(docs, F.col("received"))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(
        map(repr, expected(rows) if rows else []))

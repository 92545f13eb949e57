import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kontor.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 2 * n else None, len(near))
    for word, (form, near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        yield word, form, root, counts[word], near, counts.get(form)


def made_up_words(seed):
    """Words over few letters, so that many are near each other."""
    rng = random.Random(seed)
    stems = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(300)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 3, 3, 7, 20])
    chain = "abcdefghijkl"
    for i in range(9):  # each step doubles: the way to the last word is long
        words += ["z" * i + chain[i:]] * (3 << i)
    return words + [None, "", "a" * 70_000, "ÿÿÿÿÿ", "ÿÿÿÿ"] * 4


@pytest.mark.parametrize("seed", range(3))
def test_forms_equal_those_of_all_pairs(spark, seed, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 50)
    words = made_up_words(seed)
    rows = spark.createDataFrame([(w, "x") for w in words], "word string, form string")
    found = [tuple(r) for r in spelling.spelling_forms(rows).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected(words)))


def test_words_of_texts_and_an_empty_table(spark):
    texts = spark.createDataFrame([("ÀB cd-EÉ×x 1",), (None,), ("",)], "text string")
    runs = texts.select(spelling.letter_runs(F.col("text")).alias("runs")).collect()
    # The multiplication sign lies between the accented letters.
    assert [r.runs for r in runs] == [["Àb", "cd", "eÉ×x"], None, []]
    empty = spark.createDataFrame([], "word string")
    assert spelling.spelling_forms(empty).count() == 0

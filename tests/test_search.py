"""Search texts become LIKE patterns Spark accepts, whatever the user types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kontor.functions.search import any_word_matches, like_fragment, whole_text_matches, words


def test_words_split_on_runs_of_white_space():
    assert words("  a \t b\nc ") == ["a", "b", "c"]
    assert words("") == [] and words(None) == []


@pytest.mark.parametrize("text,expected", [("a\\b", "ab"), ("a\\%", "a\\%"), ("x\\", "x\\\\"),
                                           ("a\\\\b", "a\\\\b"), ("50%_", "50%_")])
def test_like_fragment(text, expected):
    assert like_fragment(text) == expected


def test_backslashes_never_break_a_search(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("ab",), ("a%",), ("x\\",), ("a\\b",), ("Ünïcode",)], "n string")
    hits = lambda q: sorted(r.n for r in df.where(any_word_matches([F.col("n")], q)).collect())
    assert hits("a\\b") == ["ab"]
    assert hits("a\\%") == ["a%"]
    assert hits("x\\") == ["x\\"]
    assert hits("üNÏ") == ["Ünïcode"]
    assert df.where(whole_text_matches(F.col("n"), None)).count() == 0
    assert df.where(whole_text_matches(F.col("n"), "")).count() == 5

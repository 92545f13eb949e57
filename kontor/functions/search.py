"""Substring search in the three modes the read models use.

* any word: the text is split on runs of white space and a row matches when
  one of its columns contains one of the words;
* joined words: the words are joined by commas into one pattern;
* whole text: the text is used as it is, an empty text matching everything.

Matching is SQL ``LIKE`` on ``'%' + pattern + '%'`` with both sides lower-cased,
so ``%`` and ``_`` typed by a user act as wildcards. Patterns are passed as
values, never spliced into SQL text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str | None) -> list[str]:
    """Split on runs of white space, dropping empty pieces."""
    return text.split() if text else []


def like_fragment(text: str) -> str:
    """``text`` as a LIKE fragment with backslash escapes Spark accepts.

    A backslash makes the next character literal. Spark only allows it
    before ``%``, ``_`` or another backslash, so before any other character
    it is dropped (that character is literal anyway), and a trailing lone
    backslash becomes an escaped backslash.
    """
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            nxt = text[i + 1] if i + 1 < len(text) else None
            if nxt in ("%", "_", "\\"):
                out.append(ch + nxt)
                i += 2
                continue
            if nxt is None:
                out.append("\\\\")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def _contains(col: Column, fragment: str) -> Column:
    return col.ilike(f"%{like_fragment(fragment)}%")


def any_word_matches(cols: Sequence[Column], text: str | None) -> Column:
    """True when some column contains some word; False when there is no word."""
    ws = words(text)
    if not ws:
        return F.lit(False)
    return reduce(lambda a, b: a | b,
                  [_contains(c, w) for w in ws for c in cols])


def joined_words_match(cols: Sequence[Column], text: str | None) -> Column:
    """True when some column contains all words joined by commas."""
    ws = words(text)
    if not ws:
        return F.lit(False)
    pattern = ",".join(ws)
    return reduce(lambda a, b: a | b, [_contains(c, pattern) for c in cols])


def whole_text_matches(col: Column, text: str | None) -> Column:
    """True when the column contains the whole text; NULL text matches nothing."""
    if text is None:
        return F.lit(False)
    return _contains(col, text)


def id_text(name: str = "id") -> Column:
    """The decimal text of an id column."""
    return F.col(name).cast("string")

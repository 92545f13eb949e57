"""Spelling variants: words one edit apart, led to their most frequent form.

The vocabulary is compared as sorted lists. Words with a common beginning stand next
to each other, so a row of the edit matrix between a word and that beginning is
worked out once for all of them: rows go on from the longest common prefix of
neighbours, and a whole range is skipped as soon as its prefix is more than one
edit away. Rows are banded, three cells wide, and numpy advances those of many
words at a time, one letter deeper each step.

Two words one edit apart agree in their first or in their last half. So lists
hold only words that share a half, once as written and once reversed. Lists stay short
however large the vocabulary grows, and Spark deals them over its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

#: A run of Latin letters, the accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A form is at least so many times as frequent as its variant.
TIMES = 2
#: Letters that a worker compares at once, and words whose rows it advances together.
LETTERS_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 1 << 13


def letter_runs(text: Column) -> Column:
    """All words of a text, repeats included, with A to Z in lower case."""
    capitals = "".join(map(chr, range(65, 91)))
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()),
                                F.lit(LETTERS), F.lit(0))


def near_pairs(codes: np.ndarray, size: np.ndarray, first: np.ndarray,
               letters: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that are one edit apart, each once; the first has ``letters`` letters.

    ``codes`` holds one word a row, zero behind its ``size`` letters, which are
    ``letters`` or one more. Rows are sorted lists, one behind another; ``first``
    marks where a list starts. Words of a list share their first half.
    """
    half = letters // 2
    differs = np.ones((len(codes), letters + 2), bool)
    differs[1:, :-1] = codes[1:, :letters + 1] != codes[:-1, :letters + 1]
    common = differs.argmax(1)
    common[first] = -1
    list_start = np.flatnonzero(first)[np.cumsum(first) - 1]
    every = np.flatnonzero(size == letters)
    found = [(every[:0], every[:0])]
    for at in range(0, len(every), WORDS_AT_ONCE):
        word = every[at:at + WORDS_AT_ONCE]
        prefix = list_start[word]  # a prefix goes by the first row that has it
        low = high = np.ones(len(word), np.int8)
        same = np.zeros(len(word), np.int8)
        for depth in range(half, letters + 1):
            # Every longer prefix takes over the matrix row of the one before.
            starts = np.flatnonzero(common < depth)
            longer = np.flatnonzero(common <= depth)
            begin = np.searchsorted(longer, prefix)
            after = np.append(starts, len(codes))[np.searchsorted(starts, prefix) + 1]
            count = np.searchsorted(longer, after) - begin
            row = np.repeat(np.arange(len(word)), count)
            turn = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            prefix = longer[begin[row] + turn]
            word, low, same, high = word[row], low[row], same[row], high[row]
            letter = codes[prefix, depth]
            new_low = np.minimum(same + 1, low + (letter != codes[word, depth - 1]))
            new_same = np.minimum(same + (letter != codes[word, depth]),
                                  np.minimum(high, new_low) + 1)
            new_high = np.minimum(high + (letter != codes[word, depth + 1]), new_same + 1)
            near = (np.minimum(np.minimum(new_low, new_same), new_high) <= 1) & (letter > 0)
            word, prefix = word[near], prefix[near]
            low, same, high = (r[near].astype(np.int8) for r in (new_low, new_same, new_high))
            if depth + 1 >= letters:
                edits = same if depth + 1 == letters else low
                hit = (size[prefix] == depth + 1) & (edits == 1)
                if depth + 1 == letters:
                    hit &= word < prefix
                found.append((word[hit], prefix[hit]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _best(words: np.ndarray, counts: np.ndarray, size: np.ndarray, lists: np.ndarray,
          letters: int, backwards: bool) -> pa.RecordBatch | None:
    """Near words counted and the most frequent one, for the words of some lists."""
    codes = words.view(np.uint8).reshape(len(words), -1)
    codes = np.pad(codes, ((0, 0), (0, letters + 3 - codes.shape[1])))
    first = np.append(True, lists[1:] != lists[:-1])
    a, b = near_pairs(codes, size, first, letters)
    if backwards:
        # Pairs that also share the first half are found as written.
        k = np.arange(letters // 2)
        apart = (codes[a[:, None], letters - 1 - k] != codes[b[:, None], size[b][:, None] - 1 - k])
        a, b = a[apart.any(1)], b[apart.any(1)]
        words = np.array([w[::-1] for w in words.tolist()], words.dtype)
    if not len(a):
        return None
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort([words[b], -counts[b], a])
    a, b = a[order], b[order]
    start = np.flatnonzero(np.append(True, a[1:] != a[:-1]))

    def text(rows: np.ndarray) -> pa.Array:
        return pa.array([w.decode("latin-1") for w in words[rows].tolist()])

    return pa.RecordBatch.from_arrays(
        [text(a[start]), pa.array(np.diff(np.append(start, len(a)))), text(b[start]),
         pa.array(counts[b[start]])], ["word", "n_near", "form", "form_n"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole lists; rows come sorted by letters, list and word."""
    held: list[pa.RecordBatch] = []

    def flushed(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        letters, lists = rows["letters"].to_numpy(), rows["list"].to_numpy()
        starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
        at = 0
        while at < len(rows):
            # As many whole lists of one length and direction as fit, at least one.
            same = np.searchsorted(letters, letters[at], "right")
            if lists[at] < 0:
                same = at + np.searchsorted(lists[at:same], 0)
            end = min(same, at + max(1, LETTERS_AT_ONCE // int(letters[at] + 1)))
            if end < same:
                cut = np.searchsorted(starts, end, "right") - 1
                end = starts[cut] if starts[cut] > at else (*starts, len(rows))[cut + 1]
            part = rows.slice(at, end - at)
            spelled = np.array([w.encode("latin-1") for w in part["spelled"].to_pylist()])
            found = _best(spelled, part["n"].to_numpy(), part["size"].to_numpy(), lists[at:end],
                          int(letters[at]), lists[at] < 0)
            if found:
                yield found
            at = end

    for batch in batches:
        if not len(batch):
            continue
        lists = batch["list"].to_numpy()
        last = int(np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))[-1])
        if last or held and held[-1]["list"][0].as_py() != lists[0]:
            yield from flushed(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from flushed(pa.Table.from_batches(held))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For every word of ``vocabulary`` (word, n) with a word one edit away: how many
    there are, and the most frequent (word, n_near, form, form_n).

    Of equally frequent ones the first in code-point order counts.
    """
    sides = F.explode(F.array(F.lit(False), F.lit(True)))
    size = F.char_length("word")
    keyed = (vocabulary.select("*", size.alias("size"), sides.alias("backwards"))
             .withColumn("letters", F.explode(F.array("size", F.col("size") - 1)))
             .where(F.col("letters") >= LEAST_LETTERS)
             .withColumn("spelled", F.when(F.col("backwards"), F.reverse("word"))
                         .otherwise(F.col("word"))))
    # Lists of reversed words have negative numbers.
    number = F.xxhash64("letters", F.substring(
        "spelled", F.lit(1), F.floor(F.col("letters") / 2).cast("int"))).bitwiseAND((1 << 63) - 1)
    keyed = keyed.select("letters", F.when(F.col("backwards"), -number - 1).otherwise(number)
                         .alias("list"), "spelled", "size", "n")
    parts = (keyed.repartition("list").sortWithinPartitions("letters", "list", "spelled")
             .mapInArrow(_compared, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form, ...) with ``root``, the last word that forms lead to.

    A form is more frequent than its variant, so there are no circles. Each
    step doubles the way that a word looks ahead.
    """
    leads = stored(forms.where("form is not null").select("word", F.col("form").alias("root")),
                   "word_roots")
    while True:
        ahead = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        leads = stored(leads.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")), "word_roots")
        if leads.where("moved").isEmpty():
            break
        leads = leads.drop("moved")
    return forms.join(leads.select("word", "root"), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))


def spelling_forms(words: DataFrame) -> DataFrame:
    """The form of every frequent word: (word, form, root, n, n_near, form_n).

    ``words`` has a row for each occurrence of a ``word``, made of Latin
    letters as by ``letter_runs``; nulls don't count. Words of at least five letters and
    three occurrences take part. Two are near if one letter is inserted, deleted or
    replaced. The most frequent near word is the form if it is at least twice as frequent;
    ``root`` follows forms to the last. An empty table gives no rows.
    """
    vocabulary = stored(
        words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word")
        .agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    leads = F.col("form_n") >= F.col("n") * TIMES
    forms = stored(near.select(
        "word", F.when(leads, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("form_n")).alias("form_n")), "word_forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")

"""I-Match fingerprints: hashes of a text's characteristic terms.

Only terms within a band of inverse document frequency count: frequent ones
say nothing about a text, rare ones are often slips. The sorted distinct terms
are hashed once for each of several random subsets of the lexicon, so a
fingerprint survives edits that miss a subset. Subsets come in several
rates, since a rate suits texts of some length: the sparser ones hold a few terms of
a long text, the denser ones a few terms of a short one.

A text with hardly any term within the band, such as one of a large group of
near copies, is known by its rarest terms above the band instead.

Only DataFrame operations are used. Document frequencies are counted over all
distinct texts for hashed terms, so their table has a fixed size however many
words the corpus has. The lexicon is one row that holds four bits for each of
them; queries take it as a scalar subquery, so it never stands in their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Hashed terms; a rare term shares its place with about as many others as a
#: document has terms, divided by this number, for each document.
TERMS = 1 << 20
#: Shares of all distinct texts between which a term's frequency has to lie.
BAND = (0.001, 0.1)
#: The least share of a text's terms that stands for it.
LEAST_TERMS = 0.1
SUBSETS = 12
#: A subset holds one in so many terms.
RATES = (4, 16, 64, 256, 1024)
#: With fewer subsets than this to compare, likeness stays below 1.
LEAST_COMPARED = 4


def terms(text: Column) -> Column:
    """Distinct hashed terms of a text: its words in lower case."""
    words = F.split(F.lower(text), r"[\s\p{Punct}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""),
                                        lambda w: F.xxhash64(w)))


def lexicon(texts: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """The level of each hashed term: 0 if it is rarer than the band, 1 within
    it, 2 up to twice as frequent, 3 up to four times, and so on.

    One row with an array ``levels``, read by ``level``: each long packs the
    levels of 16 terms. Copies of a text count once; null texts have no terms.
    Without texts every level is 0.
    """
    places = F.array_distinct(F.transform(terms(F.col("text")),
                                          lambda t: t.bitwiseAND(TERMS - 1).cast("int")))
    distinct = (texts.select(F.xxhash64("text").alias("hash"), places.alias("places"))
                .groupBy("hash").agg(F.first("places").alias("places")))
    # Every text has the place -1, whose count is the number of texts.
    counts = stored(distinct.select(F.explode(F.array_append("places", F.lit(-1))).alias("place"))
                    .groupBy("place").count(), "term_counts")
    every = counts.where("place = -1").first()
    least, most = (max(2, share * (every["count"] if every else 0)) for share in band)
    above = F.greatest(F.ceil(F.log2(F.col("count") / most)), F.lit(0))
    packed = (counts.where((F.col("place") >= 0) & (F.col("count") >= least))
              .select((F.col("place") / 16).cast("int").alias("at"), F.call_function(
                  "shiftleft", F.least(above + 1, F.lit(15)).cast("long"),
                  F.col("place") % 16 * 4).alias("bits"))
              .groupBy("at").agg(F.bit_or("bits").alias("bits")))
    every_place = texts.sparkSession.range(TERMS // 16).select(F.col("id").cast("int").alias("at"))
    packed = every_place.join(packed, "at", "left").agg(F.array_sort(F.collect_list(
        F.struct("at", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("sorted"))
    return stored(packed.select(F.col("sorted.bits").alias("levels")), "lexicon")


def level(levels: Column, term: Column) -> Column:
    """The level of a hashed term in a lexicon."""
    place = term.bitwiseAND(TERMS - 1).cast("int")
    bits = F.get(levels, F.call_function("shiftright", place, F.lit(4)))
    return F.call_function("shiftrightunsigned", bits, place.bitwiseAND(15) * 4).bitwiseAND(15)


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint_parts(text: Column, levels: Column) -> Column:
    """One hash for each random subset of the lexicon, 0 for an empty one.

    ``levels`` is the lexicon's array; it may stand here only once (see ``with_parts``).

    Terms within the band count. If they are less than ``LEAST_TERMS`` of the
    text's terms, the next more frequent ones join them, level by level, until
    they are enough; a text of rare terms alone counts with all of them.

    The last part stands for all terms, within the band or not. A subset of a
    sparse rate lies within that of the rate before, so each one is picked from
    the few terms that the last one left.
    """
    def hashed(subset: Column) -> Column:
        return F.when(F.size(subset) > 0, F.xxhash64(subset).bitwiseAND(0x7FFFFFFF)
                      .bitwiseOR(1)).otherwise(0).cast("int")

    def from_rate(k: int, before: Column) -> Column:
        # Each subset goes by bits that the term's place in the lexicon leaves over.
        masks = F.lit([RATES[k] - 1 << 20 + 3 * i for i in range(SUBSETS)]).cast("array<long>")
        subsets = F.zip_with(before, masks, lambda subset, mask: F.filter(
            subset, lambda t: t.bitwiseAND(mask) == 0))
        return named(subsets, lambda found: F.concat(
            F.transform(found, hashed),
            *([from_rate(k + 1, found)] if k + 1 < len(RATES) else [])))

    def up_to(known: Column, every: Column, last: Column | None = None) -> Column:
        return F.filter(every, lambda t: level(known, t) == 1) if last is None else F.filter(
            every, lambda t: named(level(known, t), lambda v: (v >= 1) & (v <= last)))

    def telling(known: Column, every: Column) -> Column:
        least = F.floor(F.size(every) * LEAST_TERMS).cast("int")

        def enough(found: Column) -> Column:
            frequent = F.sort_array(F.filter(
                F.transform(every, lambda t: level(known, t)), lambda v: v > 0))
            return F.when(F.size(found) > least, found).otherwise(
                named(F.get(frequent, least), lambda last: F.when(
                    last.isNull(), every).otherwise(up_to(known, every, last))))

        return named(up_to(known, every), enough)

    return named(levels, lambda known: named(F.sort_array(terms(text)), lambda every: named(
        telling(known, every), lambda found: F.concat(
            from_rate(0, F.array_repeat(found, SUBSETS)), F.array(hashed(every))))))


def with_found(rows: DataFrame, known: DataFrame, found: Callable[[Column], Column],
               name: str) -> DataFrame:
    """``rows`` with a column ``name``: what ``found`` makes of the lexicon's levels.

    As long as ``found`` names the levels, and any computed column of ``rows``,
    only once, Spark puts the subquery's value in its place and never copies it
    into rows.
    """
    held = rows.select("*", known.scalar().alias("levels of terms"))
    return held.select(*rows.columns, found(F.col("levels of terms")).alias(name))


def with_parts(rows: DataFrame, known: DataFrame, texts: str, name: str) -> DataFrame:
    """``rows`` with an array column ``name``: for each text of the array column
    ``texts``, a struct of the text and its parts."""
    return with_found(rows, known, lambda levels: F.transform(
        F.col(texts), lambda t: text_and_parts(t, levels)), name)


def text_and_parts(text: Column, levels: Column) -> Column:
    return named(text, lambda t: F.struct(
        t.alias("text"), fingerprint_parts(t, levels).alias("parts")))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: of the subsets that hold a
    term of either text, the share with equal hashes, at the best rate."""
    def at_rate(k: int) -> Column:
        pairs = F.arrays_zip(F.slice(a, k * SUBSETS + 1, SUBSETS).alias("a"),
                             F.slice(b, k * SUBSETS + 1, SUBSETS).alias("b"))
        equal = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != 0)))
        either = F.size(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)))
        return equal / F.greatest(either, F.lit(LEAST_COMPARED))

    return F.when(a == b, 1.0).otherwise(F.greatest(*map(at_rate, range(len(RATES)))))


def as_text(parts: Column) -> Column:
    """A fingerprint as hex digits, eight for each part."""
    return F.array_join(F.transform(parts, lambda p: F.lower(F.lpad(F.hex(p), 8, "0"))), "")


def fingerprints(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every text; null counts as empty, and all empty
    texts have the same fingerprint. An empty table gives no rows."""
    texts = docs.select("doc_id", F.array(F.coalesce("text", F.lit(""))).alias("texts"))
    return with_parts(texts, known, "texts", "found").select(
        "doc_id", as_text(F.col("found")[0]["parts"]).alias("fingerprint"))


def compared(rows: DataFrame, known: DataFrame) -> DataFrame:
    """How alike the texts of each row are: ``rows`` with its array column
    ``texts`` replaced by ``found``.

    ``found`` has a struct for every text: the text, its fingerprint, and the
    likeness of that to the first text's fingerprint, from 0 to 1. No text may be
    null. Other columns stay, whatever their names.
    """
    others = [c for c in rows.columns if c != "texts"]
    held = rows.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), "texts")
    found = F.transform("parts", lambda t: F.struct(
        t["text"].alias("text"), as_text(t["parts"]).alias("fingerprint"),
        likeness(F.col("parts")[0]["parts"], t["parts"]).alias("likeness")))
    return (with_parts(held, known, "texts", "parts").select("row", found.alias("found"))
            .select(*(F.col(f"row.`{c}`") for c in others), "found"))

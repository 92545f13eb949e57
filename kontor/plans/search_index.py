"""An index behind the text searches: from three-character pieces to rows.

The index is sorted by piece, so looking one up reads a few row groups. It tells
which rows can match; the search pattern itself is then checked on these alone.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.search import any_word_matches, id_text, like_fragment, words
from ..sources.tables import Tables, as_tables
from .common import output_folder, write_table

#: Searched texts of each table; ``id`` stands for the decimal id.
SEARCHED = {"customers": ("name", "id"), "suppliers": ("name", "id"), "products": ("name", "code"),
            "trade_orders": ("id",), "invoices": ("id",)}
PIECE = 3
#: Pieces that one task sorts and writes, about.
PIECES_PER_TASK = 500_000


def searched_texts(table: str) -> list[Column]:
    return [id_text() if c == "id" else F.col(c) for c in SEARCHED[table]]


def pieces(text: Column) -> Column:
    """The three characters from each position of ``text`` on, fewer at its end."""
    starts = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text)))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE)))


def search_index(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """The pieces of every searched text, in lower case: (table_name, piece, id)."""
    t = as_tables(spark, source)
    texts = reduce(DataFrame.union, (
        t.get(table).select(F.lit(table).alias("table_name"), "id",
                            F.explode(F.array(*searched_texts(table))).alias("text"))
        for table in SEARCHED))
    # Sorted pieces shrink so much in a shuffle that its bytes say little about the
    # memory they take, so the number of tasks comes from the number of pieces.
    n = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    order = ("table_name", "piece", "id")
    rows = (texts.select("table_name", F.explode(pieces(F.lower("text"))).alias("piece"), "id")
            .repartitionByRange(n // PIECES_PER_TASK + 1, *order).distinct())
    return write_table(rows.sortWithinPartitions(*order),
                       output_folder(spark, out, "search_index"), "search_index")


def candidates(index: DataFrame, word: str) -> DataFrame | None:
    """Ids of ``index`` whose texts can contain the LIKE pattern ``word``; None for a
    pattern without any plain character."""
    fragment = re.sub(r"(?<!\\)((?:\\\\)*)[%_]", "\\1\0", like_fragment(word))
    parts = [re.sub(r"\\(.)", r"\1", p).lower() for p in re.split("\0+", fragment) if p]
    found = []
    for part in parts:
        wanted = {part[i:i + PIECE] for i in range(len(part) - PIECE + 1)}
        if wanted:
            found.append(index.where(F.col("piece").isin(*wanted)).groupBy("id").agg(
                F.count("*").alias("n")).where(F.col("n") == len(wanted)).select("id"))
        else:
            found.append(index.where(F.col("piece").startswith(part)).select("id").distinct())
    return reduce(lambda a, b: a.join(b, "id", "left_semi"), found) if found else None


def indexed_search(t: Tables, index: DataFrame, table: str, text: str | None) -> DataFrame:
    """Rows of ``table`` with any word of ``text`` in a searched text: the same rows as
    a scan with the search pattern, wildcards included, found through the index."""
    rows = t.get(table)
    part = index.where(F.col("table_name") == table)
    found = [candidates(part, word) for word in words(text)]
    if found and all(f is not None for f in found):
        rows = rows.join(reduce(DataFrame.union, found).distinct(), "id", "left_semi")
    return rows.where(any_word_matches(searched_texts(table), text))


_TEXTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, id, lower(CAST({column} AS VARCHAR)) AS text FROM {table}"
    for table, columns in SEARCHED.items() for column in columns)
SEARCH_INDEX_SQL = f"""
SELECT DISTINCT table_name, substring(text, CAST(i AS BIGINT), {PIECE}) AS piece, id
FROM (SELECT *, unnest(range(1, length(text) + 1)) AS i FROM ({_TEXTS}) WHERE text <> '')
"""

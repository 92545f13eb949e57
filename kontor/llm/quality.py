"""Text quality on an ordered scale by cumulative-link regression.

A text is described by its hashed words and by hashed n-grams of its *shape*:
runs of letters become one letter, digits one digit, marks stay, and a word that
repeats the one before becomes a mark of its own. Shapes tell noise from prose,
words what the prose says. One weight for each hash gives a text a single
position on the quality scale; ordered thresholds cut the scale
into grades. Weights and thresholds are fitted together in numpy. The model
tells the expected grade and the probability of at least a wanted grade.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

#: Places for hashed shapes, and those for hashed words after them.
SHAPES, WORDS = 1 << 12, 1 << 13
BUCKETS = SHAPES + WORDS
SHAPE_NGRAMS = (1, 2, 3, 4)
#: Labelled documents of each grade that the model is fitted on, at most.
SAMPLE = 1500
#: A document is selected if it reaches this grade with this probability.
WANTED_GRADE, LEAST_PROBABILITY = 1, 0.5

#: Shape of each byte: a, A and 0 for letters, capitals and digits.
SHAPE = bytes(97 if b > 127 or 97 <= b < 123 else 65 if 65 <= b < 91 else
              48 if 48 <= b < 58 else b for b in range(256))
_RUNS = regex.compile(rb"([aA0])\1+")
_LETTERS = regex.compile(r"\p{L}+")


def features(text: str) -> np.ndarray:
    """Share of each hashed shape n-gram in a whole text, log-scaled, then its
    distinct words, each with the same weight; all zero for an empty text."""
    words = text.encode().split(b" ")
    line = b" ".join([b"=" if w and w == before else w
                      for w, before in zip(words, [b"", *words])])
    codes = np.frombuffer(_RUNS.sub(rb"\1", line.translate(SHAPE)), np.uint8)
    total = np.zeros(SHAPES)
    value = np.zeros(len(codes), np.uint32)
    for n in SHAPE_NGRAMS:
        if len(codes) < n:
            break
        value = value[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        total += np.bincount(mixed >> np.uint32(20), minlength=SHAPES)
    out = np.zeros(BUCKETS, np.float32)
    out[:SHAPES] = np.log1p(total * (1000 / max(len(codes), 1))) / 8
    held = np.array([zlib.crc32(w.encode()) % WORDS
                     for w in set(_LETTERS.findall(text.lower()))], np.int64)
    out[SHAPES + held] = 3 / np.sqrt(max(len(held), 1))
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... of each text; null counts as empty."""
        place = np.array([features(t or "") @ self.weights for t in texts])
        return 1 / (1 + np.exp(-np.clip(place[:, None] - self.thresholds, -30, 30)))


def train(texts: list[str], grades: np.ndarray, weight: np.ndarray, n_grades: int,
          steps: int = 400, decay: float = 2e-4) -> QualityModel:
    """Fit shared weights and ordered thresholds by gradient steps (Adam)."""
    x = np.stack([features(t) for t in texts]) if len(texts) else np.zeros((0, BUCKETS), np.float32)
    theta = np.zeros(BUCKETS + n_grades - 1)
    theta[BUCKETS + 1:] = 0.5  # the gaps between thresholds, as square roots
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    share = weight / max(weight.sum(), 1e-9)
    above = np.asarray(grades)[:, None] >= np.arange(1, n_grades)

    def thresholds() -> np.ndarray:
        gaps = theta[BUCKETS:].copy()
        gaps[1:] **= 2
        return np.cumsum(gaps)

    for step in range(1, steps + 1 if len(texts) else 1):
        place = x @ theta[:BUCKETS].astype(np.float32)
        tail = 1 / (1 + np.exp(-np.clip(place[:, None] - thresholds(), -30, 30)))
        # Probability of a grade: difference of neighbouring tails.
        padded = np.hstack([np.ones((len(x), 1)), tail, np.zeros((len(x), 1))])
        at = np.arange(len(x))
        own = np.maximum(padded[at, grades] - padded[at, grades + 1], 1e-9)
        slope = tail * (1 - tail) / own[:, None]
        exact = np.arange(1, n_grades)
        pull = np.where(exact == grades[:, None], -slope, 0) + np.where(
            exact == grades[:, None] + 1, slope, 0)
        pull *= share[:, None]
        down = np.empty_like(theta)
        down[:BUCKETS] = pull.sum(axis=1).astype(np.float32) @ x + decay * theta[:BUCKETS]
        later = -np.cumsum(pull.sum(axis=0)[::-1])[::-1]
        down[BUCKETS:] = later * np.append(1, 2 * theta[BUCKETS + 1:])
        first = 0.9 * first + 0.1 * down
        second = 0.99 * second + 0.01 * down ** 2
        theta -= 0.05 * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(theta[:BUCKETS].copy(), thresholds())


def fitted(docs: DataFrame, ratings: DataFrame, n_grades: int,
           sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` rated documents of each grade.

    ``ratings`` holds (doc_id, grade); the sample is drawn by a hash of the id
    and weighted back to the shares of all ratings. A grade that is n times
    rarer than the most frequent one then counts for the root of n times more.
    """
    known = (ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1))
             .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade")))
    count = {r.grade: r["count"] for r in known.groupBy("grade").count().collect()}
    chosen = None
    for grade in range(n_grades):
        part = (known.where(F.col("grade") == grade)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id"))
    grades = rows["grade"].to_numpy().astype(int)
    most = max(count.values(), default=1)
    weight = np.array([max(1.0, count[g] / sample) * (most / count[g]) ** 0.5 for g in grades])
    return train(rows["text"].to_pylist(), grades, weight, n_grades)


def graded(docs: DataFrame, model: QualityModel, wanted: int = WANTED_GRADE) -> DataFrame:
    """(doc_id, expected_grade, tail_probability) of every whole text.

    ``tail_probability`` is that of grade ``wanted`` or better. Null texts count
    as empty; all empty texts get the same grade.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                tails = model.tails(batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(tails.sum(axis=1)),
                     pa.array(tails[:, wanted - 1])],
                    ["doc_id", "expected_grade", "tail_probability"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, expected_grade double, tail_probability double"))


def grade(quality: Column, toxic: Column) -> Column:
    """Three grades from two labels: 0 junk, 1 readable but toxic, 2 good."""
    return F.when(quality == 0, 0).when(toxic == 1, 1).when(quality == 1, 2)


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is selected.

    Null and empty texts are graded as well, all alike. An empty table gives no rows.
    """
    docs = table(spark, sf_dir, "documents")
    ratings = table(spark, sf_dir, "labels").select(
        "doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return graded(docs, fitted(docs, ratings, 3)).withColumn(
        "selected", F.col("tail_probability") >= LEAST_PROBABILITY)

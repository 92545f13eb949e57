"""Toxicity of whole documents from character n-grams.

A passage of some words is the average of the embeddings of its words'
character n-grams, hashed into a fixed table; a linear softmax on top tells
clean from toxic. Embeddings and softmax are trained together in numpy.
Because words are only seen through their n-grams, an unseen misspelling is
close to the word it stands for.

A document is as toxic as its worst passage, so a few words count in a long
text as they do in a short one. A last logistic step, fitted on documents,
turns the worst passage's margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

NGRAMS = (3, 4, 5)
PASSAGE_WORDS = 24
BUCKET_BITS = 17
DIMENSIONS = 6
#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 2500
#: Longer texts, in bytes, are scored as whole but not learnt from, so that the
#: sample stays small.
LONGEST_LEARNT = 1 << 16
THRESHOLD = 0.3
#: Embeddings shrink by this factor in every epoch, so that rare n-grams of
#: wrongly labelled texts fade.
DECAY = 0.8
#: A passage with fewer n-grams is averaged as if the rest were neutral.
LEAST_NGRAMS = 200
#: Longest piece of text handled at once, in bytes.
BLOCK = 1 << 22

#: ASCII marks and white space become a space; letters, digits and all bytes
#: of other scripts stay.
MARKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def features(text: str | bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """N-gram buckets of a text, the passage of each, and the passage count.

    A word repeated at once counts once, as a run of one word says no more
    than the word.
    """
    data = text if isinstance(text, bytes) else text.lower().encode().translate(MARKS)
    words = data.split()
    words = [w for w, before in zip(words, [b"", *words]) if w != before]
    line = b" " + b" ".join(words) + b" "
    if len(line) == 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), 0
    codes = np.frombuffer(line, np.uint8).astype(np.uint32)
    space = codes == 32
    # The space in front of a word belongs to it.
    passage = ((np.cumsum(space) - 1) // PASSAGE_WORDS).astype(np.int32)
    spaces = np.concatenate([[0], np.cumsum(space)])
    buckets, owners = [], []
    value = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    for n in range(3, max(NGRAMS) + 1):
        if len(codes) < n:
            break
        value = value[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
        if n in NGRAMS:
            at = np.arange(len(value))
            inside = spaces[at + n - 1] == spaces[at + 1]
            mixed = (value[inside] ^ (value[inside] >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            buckets.append((mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64))
            owners.append(passage[:len(value)][inside])
    # The closing space never starts a passage of its own.
    count = int(passage[-2]) + 1
    return np.concatenate(buckets), np.concatenate(owners), count


@dataclass
class ToxicityModel:
    """``weights`` holds the toxic margin of each bucket's embedding."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, text: str) -> float:
        """Margin of the worst passage; 0 for a text without words."""
        data = text.lower().encode().translate(MARKS)
        worst, start = -np.inf, 0
        while start < len(data):
            end = len(data)
            if end - start > BLOCK:  # cut a very long text at a space
                end = data.rfind(b" ", start, start + BLOCK) + 1 or start + BLOCK
            end = max(end, start + 1)
            buckets, owners, count = features(data[start:end])
            if len(buckets):
                total = np.bincount(owners, self.weights[buckets], count)
                size = np.bincount(owners, minlength=count)
                worst = max(worst, (total / np.maximum(size, LEAST_NGRAMS)).max())
            start = end
        return float(worst + self.bias) if np.isfinite(worst) else -1e3

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; null counts as empty."""
        margins = np.array([self.margin(t or "") for t in texts], dtype=float)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def train(texts: list[str], toxic: np.ndarray, rates: tuple[float, float] = (1.0, 1.0),
          epochs: int = 12, seed: int = 0, first_passages: int = 24) -> ToxicityModel:
    """Fit the model on labelled texts.

    ``rates`` are the sampled shares of clean and toxic documents, by which the
    last step restores the balance of all labelled documents. In the first three
    epochs passages carry their document's label, ``first_passages`` of each at
    most, so that long texts don't outweigh others; later only the one that looks
    worst among all passages of a document does. Every fifth document is kept for the last step, so
    that it sees margins of texts that the embeddings were not fitted on.
    """
    rng = np.random.default_rng(seed)
    ids, docs, drawn, sizes = [], [], [], []
    toxic = np.asarray(toxic)
    fit = np.arange(len(texts)) % 5 > 0
    for d in np.flatnonzero(fit):
        buckets, owners, count = features(texts[d])
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange(1, count))
        parts = np.split(buckets[order].astype(np.int32), cuts) if count else []
        turns = rng.permutation(count)
        for part, turn in zip(parts, turns):
            if len(part):
                ids.append(part)
                docs.append(d)
                drawn.append(turn < first_passages)
                sizes.append(max(len(part), LEAST_NGRAMS))
    docs, sizes = np.array(docs, dtype=int), np.array(sizes, dtype=int)
    labels = toxic[docs].astype(int) if len(docs) else docs
    table_ = rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = np.full(1 << BUCKET_BITS, 1e-6, np.float32)
    active = np.flatnonzero(drawn)
    for epoch in range(epochs):
        if epoch >= 3 and len(docs):
            margin = np.array([table_[i].sum(0) for i in ids]) / sizes[:, None]
            margin = (margin @ softmax) @ (-1, 1)
            order = np.lexsort([-margin, docs])
            first = np.append(True, docs[order][1:] != docs[order][:-1])
            active = np.concatenate([order[first], rng.choice(
                np.flatnonzero(labels == 0), first.sum())]) if (labels == 0).any() else order
        rng.shuffle(active)
        table_ *= DECAY
        for at in range(0, len(active), 128):
            batch = active[at:at + 128]
            flat = np.concatenate([ids[i] for i in batch])
            size, held = sizes[batch], [len(ids[i]) for i in batch]
            starts = np.append(0, np.cumsum(held)[:-1])
            mean = np.add.reduceat(table_[flat], starts) / size[:, None]
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            down = (error @ softmax.T / size[:, None]).astype(np.float32)
            softmax -= 0.05 * mean.T @ error / len(batch) * 8
            bias -= 0.05 * error.mean(0) * 8
            seen, where = np.unique(flat, return_inverse=True)
            owner = np.repeat(np.arange(len(batch)), held)
            step = np.stack([np.bincount(where, down[owner, k], len(seen))
                             for k in range(DIMENSIONS)], axis=1).astype(np.float32)
            squares[seen] += (step ** 2).mean(1)
            table_[seen] -= 0.1 * step / np.sqrt(squares[seen])[:, None]
    direction = softmax[:, 1] - softmax[:, 0]
    model = ToxicityModel((table_ @ direction).astype(np.float32),
                          float(bias[1] - bias[0]), 1.0, 0.0)
    if not toxic.any():
        model.slope, model.offset = 0.0, -30.0
        return model
    margins = np.clip([model.margin(t) for t, f in zip(texts, fit) if not f], -20, 20)
    weight = np.where(toxic[~fit] == 1, 1 / rates[1], 1 / rates[0])
    model.slope, model.offset = _logistic(margins, toxic[~fit].astype(float), weight)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression, by Newton steps."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    theta = np.array([0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 1e-3 * theta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        theta -= np.clip(step, -2, 2)
    return float(theta[0]), float(theta[1])


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fitted(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of each class.

    The sample is drawn by a hash of the id from all labels that are not held
    out; without any toxic one every score is near 0.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)")
             .where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    count = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = None
    for value in (0, 1):
        part = (known.where(F.col("toxic") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .where(F.octet_length("text") <= LONGEST_LEARNT).toArrow())
    rows = rows.sort_by([("doc_id", "ascending")])
    rates = tuple(min(1.0, sample / max(count.get(v, 0), 1)) for v in (0, 1))
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy(), rates)


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(model.score(batch["text"].to_pylist()))],
                ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, score double"))


def clean(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored below ``threshold``, with all their columns.

    Only the texts go through Python. Null and empty texts are scored as empty
    ones, which no model finds toxic; an empty table stays empty.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.where(score("text") < threshold)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and verdict for every document, fitted on its labelled part."""
    docs = table(spark, sf_dir, "documents")
    model = fitted(docs, table(spark, sf_dir, "labels"))
    return scored(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Remove text that already occurs earlier in the corpus, byte by byte.

Every 100-byte string that also starts earlier counts as repeated. Comparing
all of them would move the corpus a hundred times over, so documents are first
cut at *anchors*: of the 32-byte strings inside a 100-byte string, the one
with the smallest hash. Equal strings have the same anchor at the same place,
and all strings that share one anchor form a *stretch* of text.

1. Stretches meet by the hash of their anchor. One that is equal as a whole to
   an earlier one is repeated. What is left of an anchor that occurs once has
   no partner. Only stretches with the same anchor and other surroundings, at
   the edges of repeated passages, need a closer look.
2. For those, the suffixes that start at the anchors are sorted by mergesort.
   Two suffixes are compared by their longest common extension, found by
   binary search over prefix polynomial hashes, in a logarithmic number of
   steps. Neighbours in that order tell how far each text agrees to the right;
   the hash of the bytes to the left completes a string. Equal strings are
   verified byte by byte.
3. The repeated spans return to their documents.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored, table

LENGTH = 100
ANCHOR = 32
#: Strings whose anchor can lie at one place.
REACH = LENGTH - ANCHOR + 1
#: Strings of a very long text handled at once.
BLOCK = 1 << 22
#: Stretches that are sorted together, at least.
SORTED = 40_000
BASE = 0x9E3779B97F4A7C15 | 1
POSITION = np.uint64((1 << 24) - 1)


@functools.cache
def _letters() -> np.ndarray:
    """A random 64-bit number for each byte."""
    return np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * 2 + 1


@functools.lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(BASE), run(pow(BASE, -1, 1 << 64))


class PrefixHashes:
    """Hashes of all substrings of ``data`` from the hashes of its prefixes."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(1 << max(16, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters()[data] * power[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of a text: first and last string start, anchor, and hashes.

    Returns (first, last, anchor, anchor hash, stretch hash).
    """
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = _mixed(hashes.of(at, at + ANCHOR))
    least, width = (grams & ~POSITION) | at.astype(np.uint64), 1
    while width * 2 <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    count = len(data) - LENGTH + 1
    least = np.minimum(least[:count], least[REACH - width:REACH - width + count])
    anchor = (least & POSITION).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], count) - 1
    anchor = anchor[first]
    return first, last, anchor, grams[anchor], _mixed(hashes.of(first, last + LENGTH))


def _all_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of all documents: (gram, whole, doc, version, first, last, anchor)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc, version, text in zip(batch["doc"].to_pylist(),
                                          batch["version"].to_pylist(), batch["text"]):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                for start in range(0, len(data) - LENGTH + 1, BLOCK):
                    first, last, anchor, gram, whole = stretches(
                        data[start:start + BLOCK + LENGTH - 1])
                    rows.append((gram, whole, np.full(len(first), doc),
                                 np.full(len(first), version), first + start,
                                 last + start, anchor + start))
                    held += len(first)
                    if held > 100_000:
                        yield _batch(rows, names)
                        rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    names = ["gram", "whole", "doc", "version", "first", "last", "anchor"]
    return docs.mapInArrow(run, "gram long, whole long, doc long, version long, "
                                "first long, last long, anchor long")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = (np.concatenate(c) for c in zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeated stretches from those that need a closer look.

    Rows come sorted by (gram, whole, doc, version, first), so the first of equal
    stretches is the earliest. A document that the table holds several times
    brings the same row again, which says nothing new. One row is carried from
    batch to batch: the last that was the first of its kind, for which the next
    batch may hold a partner.
    """
    names = ["gram", "doc", "version", "first", "last", "anchor", "repeated"]
    carried, linked, before = None, False, None
    for batch in batches:
        rows = np.stack([batch[c].to_numpy() for c in
                         ("gram", "whole", "doc", "version", "first", "last", "anchor")])
        if not rows.shape[1]:
            continue
        shifted = np.concatenate([rows[:, :1] + 1 if before is None else before,
                                  rows[:, :-1]], axis=1)
        before = rows[:, -1:]
        new = (rows != shifted).any(axis=0)
        same = (rows[:2] == shifted[:2]).all(axis=0)[new]
        rows = rows[:, new]
        if not rows.shape[1]:
            continue
        fresh = rows[:, ~same]
        if carried is not None:
            fresh = np.concatenate([carried, fresh], axis=1)
        pair = fresh[0, 1:] == fresh[0, :-1]
        open_ = np.append(linked, pair) | np.append(pair, False)
        done, again = fresh[:, :-1][:, open_[:-1]], rows[:, same]
        carried, linked = fresh[:, -1:], bool(open_[-1])
        out = np.concatenate([done, again], axis=1)
        flag = np.arange(out.shape[1]) >= done.shape[1]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, out[[0, 2, 3, 4, 5, 6]]), pa.array(flag)], names)
    if linked:
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, carried[[0, 2, 3, 4, 5, 6]]), pa.array([False])], names)


class Suffixes:
    """Suffixes of a text, each up to its own end, compared by hashes."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.start, self.end = data, start, end
        self.hashes = PrefixHashes(data)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes ``a`` and ``b``."""
        at_a, at_b = self.start[a], self.start[b]
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self.end[a] - at_a, self.end[b] - at_b)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.hashes.of(at_a, at_a + middle) == self.hashes.of(at_b, at_b + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def below(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; equal ones by number."""
        common = self.extension(a, b)
        end_a = self.start[a] + common >= self.end[a]
        end_b = self.start[b] + common >= self.end[b]
        last = len(self.data) - 1
        byte_a = self.data[np.minimum(self.start[a] + common, last)]
        byte_b = self.data[np.minimum(self.start[b] + common, last)]
        return np.where(end_a | end_b, np.where(end_a & end_b, a < b, end_a),
                        byte_a < byte_b)

    def sort(self, group: np.ndarray) -> np.ndarray:
        """Mergesort inside runs of equal ``group``, all runs side by side.

        Each element's place in a merge is its place in its own half plus the
        number of smaller elements in the other half, by binary search.
        """
        order = np.arange(len(group))
        starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
        sizes = np.diff(np.append(starts, len(group)))
        base, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        offset, width = order - base, 1
        while width < sizes.max(initial=0):
            half = offset // width
            other = (half ^ 1) * width
            low = np.minimum(other, size)
            high = np.minimum(other + width, size)
            floor = low.copy()
            active = np.flatnonzero(low < high)
            while len(active):
                middle = (low[active] + high[active]) // 2
                smaller = self.below(order[base[active] + middle], order[active])
                low[active] = np.where(smaller, middle + 1, low[active])
                high[active] = np.where(smaller, high[active], middle)
                active = active[low[active] < high[active]]
            place = base + (half // 2) * 2 * width + offset % width + low - floor
            merged = np.empty_like(order)
            merged[place] = order
            order, width = merged, width * 2
        return order


def repeated_strings(gram: np.ndarray, doc: np.ndarray, first: np.ndarray,
                     last: np.ndarray, anchor: np.ndarray,
                     texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Spans (doc, start, end) of strings that also start earlier.

    All arguments describe stretches, equal anchors side by side; ``texts``
    are their bytes.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begin = ends - (last - first + LENGTH)
    middle = begin + anchor - first
    suffixes = Suffixes(data, middle, np.minimum(middle + LENGTH, ends))
    order = suffixes.sort(gram)
    agree = np.append(0, suffixes.extension(order[:-1], order[1:]))
    agree[np.diff(gram[order], prepend=gram[:1] - 1) != 0] = -1
    earliest = np.lexsort([first, doc])
    window = np.arange(LENGTH)
    hit = np.zeros((len(gram), REACH + 1), bool)
    for left in range(REACH):
        # Strings that begin ``left`` bytes before the anchor.
        right_class = np.empty(len(order), np.int64)
        right_class[order] = np.cumsum(agree < LENGTH - left)
        rows = earliest[(anchor - last <= left)[earliest] & (anchor - first >= left)[earliest]]
        start = middle[rows] - left
        key = _mixed(suffixes.hashes.of(start, middle[rows])
                     + right_class[rows].astype(np.uint64) * np.uint64(BASE))
        _, one, member = np.unique(key, return_index=True, return_inverse=True)
        later = np.flatnonzero(one[member] != np.arange(len(rows)))
        for at in range(0, len(later), 1 << 16):
            some = later[at:at + (1 << 16)]
            same = (data[start[some][:, None] + window]
                    == data[start[one[member[some]]][:, None] + window]).all(axis=1)
            hit[rows[some[same]], left] = True
            if not same.all():  # hashes collided: compare the bytes themselves
                seen = set()
                for r, s in zip(rows, start):
                    text = data[s:s + LENGTH].tobytes()
                    hit[r, left] = text in seen
                    seen.add(text)
                break
    edge = np.diff(hit.astype(np.int8), axis=1, prepend=0)
    row, low = np.nonzero(edge == 1)
    high = np.nonzero(edge == -1)[1] - 1
    return doc[row], anchor[row] - high, anchor[row] - low + LENGTH


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``repeated_strings`` to batches sorted by (gram, doc, version, first)."""
    held: list[pa.RecordBatch] = []

    def found(rows: pa.Table) -> pa.RecordBatch:
        places = np.stack([rows[c].to_numpy() for c in ("gram", "doc", "version", "first")])
        # The same document again: once is enough.
        rows = rows.filter(pa.array(np.append(
            True, (places[:, 1:] != places[:, :-1]).any(axis=0))))
        gram, doc, version, first, last, anchor = (rows[c].to_numpy() for c in (
            "gram", "doc", "version", "first", "last", "anchor"))
        texts, number = np.unique(np.stack([doc, version]), axis=1, return_inverse=True)
        number, start, end = repeated_strings(gram, number.reshape(-1), first, last, anchor,
                                              rows["bytes"].to_pylist())
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (*texts[:, number], start, end))], ["doc", "version", "start", "end"])

    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= SORTED:
            rows = pa.Table.from_batches(held)
            gram = rows["gram"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))  # the last anchor may go on
            if cut:
                yield found(rows.slice(0, cut))
                held = rows.slice(cut).combine_chunks().to_batches()
    if held:
        yield found(pa.Table.from_batches(held))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed stretch, from the text of its document."""
    for batch in batches:
        for text, items in zip(batch["text"], batch["items"]):
            data, rows = text.as_py().encode(), items.values.flatten()
            first, last = rows[1].to_pylist(), rows[2].to_pylist()
            doc, version = (pa.array(np.full(len(first), batch[c][0].as_py()))
                            for c in ("doc", "version"))
            yield pa.RecordBatch.from_arrays(
                [rows[0], doc, version, *rows[1:4],
                 pa.array([data[a:b + LENGTH] for a, b in zip(first, last)], pa.binary())],
                ["gram", "doc", "version", "first", "last", "anchor", "bytes"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Repeated bytes of each document: (doc, version, spans), spans as [start, end).

    ``docs`` holds (doc, version, text); doc and version together tell texts
    apart and put them in order. Spans may overlap; documents without any are
    left out.
    """
    key = ["doc", "version"]
    met = stored(_all_stretches(docs).repartition("gram")
                 .sortWithinPartitions("gram", "whole", *key, "first")
                 .mapInArrow(_meet, "gram long, doc long, version long, first long, last long, "
                                    "anchor long, repeated boolean"), "stretches")
    asked = (met.where("not repeated").groupBy(key).agg(
        F.collect_list(F.struct("gram", "first", "last", "anchor")).alias("items")))
    texts = (docs.join(asked, key).select(*key, "text", "items")
             .mapInArrow(_one_by_one(_cut_out), "gram long, doc long, version long, first long, "
                                                "last long, anchor long, bytes binary"))
    edges = (texts.repartition("gram").sortWithinPartitions("gram", *key, "first")
             .mapInArrow(_compare, "doc long, version long, start long, end long"))
    whole = met.where("repeated").select(*key, F.col("first").alias("start"),
                                         (F.col("last") + LENGTH).alias("end"))
    return stored(edges.union(whole).groupBy(key).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def _one_by_one(run):
    """``run`` on batches of a single row."""
    return lambda batches: run(b.slice(i, 1) for b in batches for i in range(len(b)))


def _keep(data: bytes, spans) -> tuple[bytes, int]:
    """``data`` without its spans, and the number of maximal removed runs."""
    if spans is None or not len(spans):
        return data, 0
    start, end = (c.to_numpy() for c in spans.flatten())
    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    gone = np.cumsum(depth)[:-1] > 0
    runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def _with_spans(docs: DataFrame) -> DataFrame:
    """(row, text, spans): each document, whole, with its repeated spans."""
    rows = docs.select(F.struct("*").alias("row"),
                       F.coalesce(F.col("doc_id").cast("long"),
                                  F.lit((1 << 63) - 1)).alias("doc"),
                       F.xxhash64("text").alias("version"), "text")
    return (rows.join(repeated_spans(rows.select("doc", "version", "text")),
                      ["doc", "version"], "left").select("row", "text", "spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with every repeated byte removed from ``text``.

    A byte goes if a 100-byte string that covers it also starts earlier, in a
    document with a smaller doc_id or before it in the same one. Texts shorter
    than that stay, null included. Texts that share a doc_id follow each other
    in the order of their hashes; rows equal in doc_id and text are the same
    document and don't repeat each other. Rows without doc_id come last. Where
    a removal cuts through a character, its other bytes are dropped too.
    All columns and rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t.as_py() is None else
                     _keep(t.as_py().encode(), s.values)[0].decode("utf-8", "ignore")
                     for t, s in zip(batch["text"], batch["spans"])]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())],
                                             ["row", "kept"])

    kept = _with_spans(docs)
    row = kept.schema["row"].dataType.simpleString()
    return (kept.mapInArrow(run, f"row {row}, kept string")
            .select(*(F.col("kept").alias(c) if c == "text" else F.col(f"row.`{c}`")
                      for c in docs.columns)))


def repeat_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated text leaves of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = (text.as_py() or "").encode()
                kept, runs = _keep(data, spans.values)
                out.append((len(data), len(data) - len(kept), runs,
                            hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, zip(*out))] if out else
                [batch["doc_id"], *(pa.array([], t) for t in kinds)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return (_with_spans(docs).select(F.col("row.doc_id").cast("long").alias("doc_id"),
                                     "text", "spans")
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                             "kept_sha256 string"))

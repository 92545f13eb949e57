"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; documents link if theirs differ in at most four.
The bits are cut into segments of 23, 23 and 18 (filled up with zeros). The
binary Golay code puts every 23-bit segment within three bits of exactly one
of its 4096 codewords. The codewords decoded from a segment and from its 23
neighbours at one flipped bit are at most six, its *near* keys; two segments
at most two bits apart share one of them.

Four differing bits over three segments leave one of two cases:

* one segment is equal. The others differ in four bits together, so one of
  them in at most two: the equal segment with a near key of another is shared.
* no segment is equal. Two of them then differ in exactly one bit each. The
  codeword of a segment is among the near keys of any segment one bit away, so
  the codeword of one segment with a near key of the other is shared.

Every distinct fingerprint is dealt out by these keys, and candidates that
meet are verified by counting their differing bits.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored, table
from .components import components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: (first bit, bits) of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``: a bit is set if it is set in over half the hashes.

    Hashes are XXH64 of all runs of ``words`` words, space-joined; a shorter
    text is one run, and a text without words has the fingerprint 0.
    """
    # Bytes split at ASCII white space only.
    line = b" ".join(text.encode().translate(LOWER).split())
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(line)][words - 1:] or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)],
                      dtype="<u8")
    total = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[block:block + (1 << 16)].view(np.uint8)
                             .reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(hashes), bitorder="little").view("<u8")[0])


@functools.cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The error of least weight for each of the 2048 remainders, and the
    remainder of each single bit."""
    bit = np.zeros(23, np.int64)
    for i in range(23):
        r = 1 << i
        for k in range(22, 10, -1):
            if r >> k & 1:
                r ^= GENERATOR << (k - 11)
        bit[i] = r
    error = np.zeros(2048, np.int64)
    for i in range(23):
        error[bit[i]] = 1 << i
        for j in range(i):
            error[bit[i] ^ bit[j]] = 1 << i | 1 << j
            for k in range(j):
                error[bit[i] ^ bit[j] ^ bit[k]] = 1 << i | 1 << j | 1 << k
    return error, bit


def codewords(segments: np.ndarray) -> np.ndarray:
    """Index (top 12 bits) of the Golay codeword nearest to each segment."""
    error, bit = golay_tables()
    remainder = np.zeros(len(segments), np.int64)
    for i in range(23):
        remainder ^= np.where(segments >> i & 1, bit[i], 0)
    return (segments ^ error[remainder]) >> 11


def near_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The near keys of each segment: (row number, codeword index) pairs."""
    flipped = np.concatenate([segments, *(segments ^ (1 << i) for i in range(23))])
    found = codewords(flipped).reshape(24, -1).T
    found.sort(axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new]


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint: (row number, 64-bit key) pairs."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64)
             for at, n in SEGMENTS]
    own = [codewords(p) for p in parts]
    near = [near_codewords(p) for p in parts]
    rows, keys = [], []
    for i in range(3):
        for j in range(3):
            if i == j:
                continue
            at, code = near[j]
            # Equal segment i with a near key of j.
            rows.append(at)
            keys.append((i * 3 + j) << 40 | parts[i][at] << 12 | code)
            # Codeword of i with a near key of j; the pair's other half meets it.
            first, second = (own[i][at], code) if i < j else (code, own[i][at])
            rows.append(at)
            keys.append((9 + min(i, j) * 3 + max(i, j)) << 40 | first << 12 | second)
    rows, keys = np.concatenate(rows), np.concatenate(keys)
    both = np.unique(np.stack([rows, keys]), axis=1)
    return both[0], both[1]


def links_within(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is connected among distinct ``prints``.

    A search through the group compares each fingerprint with those not
    reached yet, so a dense group costs and returns one link per member.
    """
    left, a, b = prints, [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            hit = np.bitwise_count(left ^ at) <= distance
            if hit.any():
                reached = left[hit]
                a.append(np.full(len(reached), at))
                b.append(reached)
                queue.extend(reached)
                left = left[~hit]
    none = np.zeros(0, np.uint64)
    return np.concatenate(a or [none]), np.concatenate(b or [none])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, *more: str) -> DataFrame:
    """(doc_id, fingerprint as a long) of every text; null counts as empty.

    Columns named in ``more`` stand between the two.
    """
    docs = docs.select(F.col("doc_id").cast("long"), *more, "text")
    kept = ["doc_id", *more]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", words)
                              for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(found.view(np.int64))], [*kept, "print"])

    return docs.mapInArrow(run, docs.select(kept).schema.add("print", "long"))


def print_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Verified links (a, b) that connect all ``print`` values within reach.

    ``prints`` holds distinct fingerprints. Rows are dealt and sorted by key;
    a task holds the fingerprints of one key at a time, eight bytes each.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances up to {MAX_DISTANCE}")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                values = batch["print"].slice(at, 4096).to_numpy(zero_copy_only=False)
                rows, keys = golay_keys(values.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(values[rows])], ["key", "print"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_none(batches):
            if batch is not None:
                keys, values = (batch[c].to_numpy(zero_copy_only=False)
                                for c in ("key", "print"))
                if rest is not None:
                    keys = np.concatenate([rest[0], keys])
                    values = np.concatenate([rest[1], values])
                if not len(keys):
                    continue
                # The last key may go on in the next batch.
                cut = np.searchsorted(keys, keys[-1])
                rest = keys[cut:], values[cut:]
                keys, values = keys[:cut], values[:cut]
            elif rest is not None:
                keys, values = rest
            else:
                return
            yield _group_links(keys, values.view(np.uint64), distance)

    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by a hash of the fingerprint: rows that are dealt by the fingerprint
    # already would stay in the few partitions that they have.
    return (prints.select("print").repartition(tasks, F.xxhash64("print"))
            .mapInArrow(deal, "key long, print long").repartition("key").sortWithinPartitions("key")
            .mapInArrow(meet, "a long, b long"))


def _and_none(items: Iterator) -> Iterator:
    yield from items
    yield None


def _group_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links inside each run of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else keys
    sizes = np.diff(np.append(starts, len(keys)))
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
    found = [(prints[near], prints[near + 1])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        found.append(links_within(prints[start:start + size], distance))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)],
        ["a", "b"])


def with_roots(distinct: DataFrame, distance: int) -> DataFrame:
    """``distinct`` fingerprints (``print``) with the ``root`` that their group shares."""
    groups = components(print_links(distinct, distance)).withColumnsRenamed(
        {"vertex": "print", "component": "root"})
    return (distinct.join(groups, "print", "left")
            .withColumn("root", F.coalesce("root", "print")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """The group of every document: (doc_id, fingerprint, component_id).

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest doc_id
    reachable over links, the document's own included. Texts without words
    have the fingerprint 0 and link like others; a row without doc_id joins
    its group but never names it. Repeated rows stay. Other columns of
    ``docs`` are ignored.
    """
    own = stored(fingerprints(docs, words), "fingerprints")
    distinct = own.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    named = with_roots(distinct, distance)
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = stored(named.join(names, "root").select("print", "component_id"),
                      "print_groups")
    return own.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS,
                  distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The smallest doc_id stays, a missing one only if the group has no other;
    among rows that share it, a digest of the text decides. Ids need not be
    unique: rows that share one, or have none, stay if their groups differ.
    """
    doc_id = F.col("doc_id").cast("long")
    key = F.sha2(F.concat_ws(" ", F.coalesce(doc_id.cast("string"), F.lit("none")),
                             F.coalesce("text", F.lit(""))), 256)
    own = stored(fingerprints(docs.select("doc_id", "text", key.alias("key")), words, "key"),
                 "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct = own.groupBy("print").agg(F.min(place).alias("first"))
    kept = (with_roots(distinct, distance).groupBy("root").agg(F.min("first").alias("first"))
            .select("first.key"))
    # Rows of equal id and text become one before they move, however many there are.
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    rest = F.to_json(F.col("row").dropFields("text"))
    single = rows.groupBy("key").agg(F.min_by("row", rest).alias("row"))
    return single.join(kept, "key", "left_semi").select("row.*")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, sf_dir, "documents"))

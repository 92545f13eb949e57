"""Byte-pair encoding of whole texts, and decoding back.

A word is encoded by dynamic programming over its prefixes. The encoding of
every prefix ends in exactly one token: of the tokens that end there, the one
that can stand after the last token of what is before it. Tokens that end at
a position come from an automaton over the whole vocabulary; two tokens can
stand side by side if no merge across their border would have come before the
merges that made them. Following the stored tokens back from the end gives the
ids.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import slices, table

#: File name of the vocabulary in the folder of tokenizers.
VOCABULARY = "word_bpe_49k.json"
#: Stands for the end of a word inside the automaton; no byte letter uses it.
END = "\0"
#: Encodings that a worker remembers before it starts anew.
REMEMBERED = 400_000
#: White space between words, as a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Capitals of Unicode 16 and 17 as ranges (first, last, small letter of the first);
#: ``str.lower`` of older Python versions leaves them as they are.
NEW_CAPITALS = [
    (0x1C89, 0x1C89, 0x1C8A), (0xA7CB, 0xA7CB, 0x0264), (0xA7CC, 0xA7CC, 0xA7CD),
    (0xA7CE, 0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2, 0xA7D3), (0xA7D4, 0xA7D4, 0xA7D5),
    (0xA7DA, 0xA7DA, 0xA7DB), (0xA7DC, 0xA7DC, 0x019B), (0x10D50, 0x10D65, 0x10D70),
    (0x16EA0, 0x16EB8, 0x16EBB),
]
SMALL = {c: small + c - first for first, last, small in NEW_CAPITALS
         for c in range(first, last + 1)}

#: Letters and digits that Unicode gained after version 16, in hex. The
#: vocabulary's split pattern is read by that version and takes them for marks.
NEW_LETTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1
1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF
18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
3D000-3FC3F
"""

#: White space to ``str.split``, but letters of a word here.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the code
    points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class WordEncoder:
    """Encodes texts with a word-end BPE vocabulary in the JSON format of the
    ``tokenizers`` library: lower case, NFC, white space dropped."""

    def __init__(self, spec: dict):
        model = spec["model"]
        suffix = model["end_of_word_suffix"]

        def inner(token: str) -> str:
            return token.removesuffix(suffix) + END if token.endswith(suffix) else token

        self.names = {i: t for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {inner(t): i for t, i in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(inner(a), inner(b)): r for r, (a, b) in enumerate(pairs)}
        self.letters = byte_letters()
        self.halves = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            if self.merge(token) == [token]:  # others never come out of merging
                self.automaton.add_word(token, (token, len(token)))
        self.automaton.make_automaton()
        self.edge = functools.cache(self.edge)
        self.compatible = functools.lru_cache(1 << 18)(self.compatible)
        new = "".join("-".join(chr(int(c, 16)) for c in entry.split("-"))
                      for entry in NEW_LETTERS.split())
        letter, digit = (rf"[\p{{{kind}}}--[{new}]]" for kind in "LN")
        self.split = regex.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d|{letter}+|{digit}|[^{SPACE}{letter}{digit}]+", regex.V1)
        self.space = regex.compile(f"[{SPACE}]+")
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, tuple[int, str, str]] = {}

    def merge(self, word: str) -> list[str]:
        """The letters of ``word``, merged pair by pair in order of rank."""
        parts = list(word)
        if len(parts) > 1 and parts[-1] == END:
            parts[-2:] = [parts[-2] + END]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i)
                           for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that bordered on one side of ``token`` (0: left, 1: right)
        while it was merged, each with the rank of the merge that ended it."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.halves:
                return found
            until = self.ranks[self.halves[token]]
            token = self.halves[token][side]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between the two tokens open."""
        ranks = self.ranks
        for a, until_a in self.edge(left, 1):
            for b, until_b in self.edge(right, 0):
                rank = ranks.get((a, b))
                # Of equal merges the leftmost comes first.
                if rank is not None and rank < until_a and rank <= until_b:
                    return False
        return True

    def encode_word(self, word: str) -> list[str]:
        """Tokens of one word, by the last token of each of its prefixes."""
        text = "".join(map(self.letters.__getitem__, word.encode())) + END
        last: list[str | None] = [None] * (len(text) + 1)
        compatible = self.compatible
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - length]
                if end == length or before is not None and compatible(before, token):
                    last[end] = token
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def look_up(self, chunk: str) -> tuple[int, str, str]:
        """Number of tokens, their ids and their names, for a text without
        white space; ids and names are space-joined."""
        tokens = [t for w in self.split.findall(chunk) for t in self.encode_word(w)]
        ids = [self.ids[t] for t in tokens]
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        found = self.known[chunk] = (len(ids), " ".join(map(str, ids)),
                                     " ".join(map(self.names.__getitem__, ids)))
        return found

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, ids and decoded text of a whole text."""
        found, known = [], self.known
        for part in self.parts.split(text) if "<|" in text else (text,):
            if part in self.special:
                found.append((1, str(self.special[part]), part))
                continue
            if not part.isascii():
                # Capital sigma becomes the plain small one, also at a word's end.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").translate(SMALL)
            part = part.lower()
            chunks = self.space.split(part) if SEPARATORS.search(part) else part.split()
            found += [known.get(w) or self.look_up(w) for w in chunks]
        counts, ids, names = zip(*found) if found else ((), (), ())
        return sum(counts), " ".join(filter(None, ids)), " ".join(filter(None, names))


@functools.cache
def _encoder(name: str) -> WordEncoder:
    """The encoder of a worker, made once from the file sent to it."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return WordEncoder(json.load(f))


def encoded(docs: DataFrame, vocabulary: str, digests: bool = False) -> DataFrame:
    """Encode every text: (doc_id, n_tokens, ids, decoded).

    ``vocabulary`` is the path of the tokenizer's JSON file on the driver; it
    is sent to the executors. ``ids`` are decimal and space-joined. Null texts
    count as empty; an empty text has no tokens. With ``digests`` the two long
    columns come as SHA-256 in hex (ids_sha256, decoded_sha256). Other columns
    of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    columns = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(name).encode
        for batch in (s for b in batches for s in slices(b, "text")):
            rows = [encode(t.as_py() or "") for t in batch["text"]]
            counts, *texts = zip(*rows) if rows else ((), (), ())
            if digests:
                texts = [[hashlib.sha256(t.encode()).hexdigest() for t in column]
                         for column in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()),
                 *(pa.array(t, pa.string()) for t in texts)],
                ["doc_id", "n_tokens", *columns])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, f"doc_id long, n_tokens long, {columns[0]} string, "
                             f"{columns[1]} string"))


def token_digests(spark: SparkSession, sf_dir: str,
                  vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text, for all documents."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encoded(table(spark, sf_dir, "documents"), vocabulary, digests=True)

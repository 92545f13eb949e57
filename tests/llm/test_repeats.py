import hashlib
import random

from kontor.llm import repeats


def cut_by_sets(rows):
    """Every 100-byte string looked up among all earlier ones."""
    seen, out = set(), {}
    for doc, text in sorted((i, t or "") for i, t in rows):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        out[doc] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_matches_a_lookup_of_all_strings(spark):
    rng = random.Random(9)
    words = ["ab", "the", "of", "naïve", "x", "qu", "long", "er"]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(8)]
    texts = [None, "", "short", "z" * 1000, "z" * 350, "ab " * 200, "ab " * 99]
    for _ in range(120):
        parts = [rng.choice(passages)[rng.randrange(60):] if rng.random() < 0.5 else
                 " ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(4)]
        texts.append(rng.choice(["", " ", "é"]).join(parts))
    texts += texts[20:30]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows],
                                 "doc_id long, text string, doc string")
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns
    found = {r.doc_id: r.text for r in cut.collect()}
    expected = cut_by_sets(rows)
    assert sum(map(len, expected.values())) < sum(len(t or "") for t in texts) * 0.8
    for doc, text in rows:
        assert (found[doc] is None) == (text is None)
        assert (found[doc] or "") == expected[doc].decode("utf-8", "ignore")


def test_digests_of_a_whole_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = cut_by_sets([(r.doc_id, r.text) for r in docs])
    found = repeats.repeat_digests(spark, odd).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in docs)
    texts = {r.doc_id: (r.text or "").encode() for r in docs}
    for r in found:
        kept = expected[r.doc_id]
        assert r.n_bytes == len(texts[r.doc_id]) and r.n_removed == r.n_bytes - len(kept)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert (r.n_spans > 0) == (r.n_removed > 0)


def test_hash_collisions_are_found_out(monkeypatch, spark):
    monkeypatch.setattr(repeats, "_mixed", lambda h: h & repeats.np.uint64(0))
    import numpy as np
    texts = [bytes([65 + i]) * 100 for i in (0, 1, 0)]
    zero = np.zeros(3, np.int64)
    doc, start, end = repeats.repeated_strings(zero, np.arange(3), zero, zero, zero, texts)
    assert list(zip(doc, start, end)) == [(2, 0, 100)]


def test_rows_that_share_an_id(spark):
    rng = random.Random(4)
    one, two, own = (" ".join(rng.choices(["red", "green", "blue", "grey"], k=80))
                     for _ in range(3))
    rows = [(5, one), (5, one), (5, own + one + "."), (None, two), (None, two),
            (None, "x" + two), (7, own[:150]), (5, None), (5, "")]
    cut = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    found = [(r.doc_id, r.text) for r in cut.collect()]
    order = spark.createDataFrame(rows, "doc_id long, text string").distinct().selectExpr(
        "*", "xxhash64(text) as version").collect()
    order.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.version))
    expected = cut_by_sets([(i, r.text) for i, r in enumerate(order)])
    kept = {(r.doc_id, r.text): expected[i].decode() for i, r in enumerate(order)}
    assert sorted(found, key=str) == sorted(
        ((i, None if t is None else kept[i, t]) for i, t in rows), key=str)


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs).count() == 0

import random

from pyspark.sql import functions as F

from kontor.llm import imatch


def test_texts_are_compared_with_the_first_of_their_row(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(8000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Each text, itself again, its first three quarters with other words, another text.
    rows = [(i, "x", [t, t, t[:len(t) * 3 // 4] + texts[i - 1][:len(t) // 4], texts[i - 2]])
            for i, t in enumerate(texts)] + [(None, "x", ["", "", "a", texts[0]]), (None, "x", [])]
    found = imatch.compared(spark.createDataFrame(
        rows, "row long, parts string, texts array<string>"), imatch.lexicon(docs))
    assert found.columns == ["row", "parts", "found"]
    assert len(found._jdf.queryExecution().toString()) < 1 << 20  # without the lexicon
    alike = []
    for r in found.collect():
        if r.found:
            same, other = r.found[1], r.found[3]
            assert same.likeness == 1 and same.fingerprint == r.found[0].fingerprint
            assert all(0 <= f.likeness <= 1 for f in r.found)
        if r.row is not None:
            assert [f.text for f in r.found] == rows[r.row][2]
            alike.append((r.found[2].likeness, other.likeness))
    edited, others = (sum(x) / len(alike) for x in zip(*alike))
    assert edited > 0.2 and edited > 5 * others


def test_odd_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (None, "z"), (None, None), (2, "")],
                                 "doc_id long, text string")
    known = imatch.lexicon(docs.limit(0))
    rows = imatch.fingerprints(docs, known).collect()
    assert len(rows) == 6 and len({r.fingerprint for r in rows}) == 4
    assert imatch.fingerprints(docs.limit(0), known).count() == 0


def test_large_groups_of_copies_keep_a_fingerprint(spark):
    rng = random.Random(4)
    common = ["c%d" % i for i in range(30)]
    words = ["w%d" % i for i in range(3000)]

    def text():
        return rng.choices(words, k=150) + common

    copied, near = text(), text()
    texts = [" ".join(text()) for _ in range(200)] + [" ".join(copied)] * 150
    for i in range(150):
        changed = list(near)
        changed[rng.randrange(150)] = "slip%d" % i
        texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = imatch.lexicon(docs)
    parts = imatch.with_parts(docs.select("doc_id", F.array("text").alias("texts")), known,
                              "texts", "found").select("doc_id", F.col("found")[0]["parts"].alias("parts"))
    first = {r.doc_id: r.parts for r in parts.where("doc_id in (0, 200, 350)").collect()}
    assert all(any(p[:-1]) for p in first.values())
    like = imatch.likeness(F.col("parts"), F.lit(first[350]).cast("array<int>"))
    likes = {r.doc_id: r.like for r in parts.select("doc_id", like.alias("like")).collect()}
    assert sum(likes[i] for i in range(351, 500)) / 149 > 0.5
    assert sum(likes[i] for i in range(200)) / 200 < 0.05
    # The copied text's own words lie within the band, since copies count once.
    own = docs.where("doc_id = 200").select(F.explode(imatch.terms(
        F.lit(" ".join(copied[:150])))).alias("term"))
    levels = F.lit(known.first().levels)
    assert own.where(imatch.level(levels, F.col("term")) == 1).count() > 0.9 * own.count()

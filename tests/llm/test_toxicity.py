import os
import random
import zlib

import numpy as np

from kontor.llm import toxicity

# Made-up words stand for insults here.
BAD = ["grobnik", "vlatterpox", "smurgle"]


def made_up_texts(rng, n):
    plain = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]
    texts, labels = [], []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(20, 300))
        if i % 4 == 0:
            for _ in range(4):
                words.insert(rng.randrange(min(len(words), 40)), rng.choice(BAD))
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, np.array(labels)


def test_new_texts_and_misspellings_are_told_apart(spark):
    rng = random.Random(4)
    texts, labels = made_up_texts(rng, 1200)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string")
    known = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels)] + [(None, 1)],
                                  "doc_id long, toxic int")
    model = toxicity.fitted(docs, known)
    fresh, truth = made_up_texts(rng, 400)
    guess = model.score(fresh) >= toxicity.THRESHOLD
    assert (guess == truth).mean() > 0.97
    misspelt = " ".join(fresh[1].split()[:60] + ["grobnikk", "smurgel", "vlaterpox"] * 2)
    assert model.score([misspelt])[0] > model.score([fresh[1]])[0] + 0.3
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, fresh[0] * 50, "x"),
                                 (1, fresh[0], "x")], docs.schema)
    assert len(toxicity.scored(odd, model).collect()) == 4
    kept = toxicity.clean(odd, model)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.collect()] == [None, ""]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    known = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fitted(docs, known)
    assert toxicity.scored(docs, model).count() == 0
    assert toxicity.clean(docs, model).count() == 0
    some = spark.createDataFrame([(1, "a text"), (2, None)], docs.schema)
    assert toxicity.clean(some, model).count() == 2


def test_scores_of_a_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, folder).collect()
    assert len(rows) == docs.count()
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    unseen = [(r.predicted, toxic[r.doc_id]) for r in rows if r.held_out and r.doc_id in toxic]
    assert sum(p == t for p, t in unseen) / len(unseen) > 0.94

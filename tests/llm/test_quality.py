import os
import random

import numpy as np
from pyspark.sql import functions as F

from kontor.llm import quality


def made_up(rng, grade):
    """Made-up texts: 0 symbol noise, 1 shouting, 2 plain sentences."""
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(80)]
    if grade == 0:
        return " ".join(w + rng.choice(["###", "$$$", " |"]) for w in words)
    text = ". ".join(" ".join(words[i:i + 8]).capitalize() for i in range(0, 80, 8)) + "."
    return text.upper() if grade == 1 else text


def test_grades_of_new_texts(spark):
    rng = random.Random(2)
    grades = [i % 3 for i in range(300)]
    docs = spark.createDataFrame([(i, made_up(rng, g), "x") for i, g in enumerate(grades)],
                                 "doc_id long, text string, grade string")
    ratings = spark.createDataFrame([*enumerate(grades), (None, 1), (5, None)],
                                    "doc_id long, grade int")
    model = quality.fitted(docs, ratings, 3)
    assert (np.diff(model.thresholds) > 0).all()
    expected = [model.tails([made_up(rng, g) for _ in range(30)]).sum(axis=1) for g in range(3)]
    assert [round(float(e.mean())) for e in expected] == [0, 1, 2]
    odd = spark.createDataFrame([(1, None), (None, ""), (1, "a b " * 100_000)],
                                "doc_id long, text string")
    assert quality.graded(odd, model).count() == 3


def test_grades_of_documents_kept_aside(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    ratings = labels.select("doc_id", quality.grade(F.col("quality"), F.col("toxic")).alias("grade"))
    aside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    model = quality.fitted(docs, ratings.where(~aside), 3)
    rows = (quality.graded(docs.join(ratings.where(aside), "doc_id", "left_semi"), model)
            .join(ratings, "doc_id").where("grade is not null").collect())
    found = np.zeros((3, 3), int)
    for r in rows:
        found[r.grade, round(r.expected_grade)] += 1
    right = found.diagonal() / found.sum(axis=1)
    # Junk, readable but toxic, good.
    assert right[0] > 0.95 and right[1] > 0.4 and right[2] > 0.95, found


def test_every_document_gets_a_grade(spark, odd):
    rows = quality.document_grades(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(0 <= r.expected_grade <= 2 for r in rows)
    assert all(r.selected == (r.tail_probability >= quality.LEAST_PROBABILITY) for r in rows)


def test_without_ratings_or_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ratings = spark.createDataFrame([], "doc_id long, grade int")
    assert quality.graded(docs, quality.fitted(docs, ratings, 3)).count() == 0

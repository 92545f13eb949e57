"""Find licence notices in documents, on one line or wrapped over several.

A multinomial logistic regression over word pairs tells licence families and
everything else apart. It is fitted on the notices below, on damaged copies of
them, and on their words in wrong order, which stand for unknown text. A
temperature, fitted on copies kept aside, calibrates its probabilities. A
family counts only if the text also holds most word pairs of one of its
notices, fits no other family's notice better, and has a pair that no other
family uses.

Scoring uses DataFrame operations alone. Pairs that the model doesn't know
weigh nothing, so texts meet the weights in a join with a table of some hundred
pairs, and only matching pairs are grouped.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored, table

UNKNOWN = "unknown"
#: Least probability of a family, and least share of a notice's word pairs.
LEAST_PROBABILITY, LEAST_SHARE = 0.5, 0.6

GNU = ("This work is licensed under the GNU {} Public License, version 3.",
       "under the terms of the GNU {} Public License as published by the "
       "Free Software Foundation",
       "Released under the GNU {} Public License")
CC = ("Licensed under CC {}.",
      "This work is licensed under a Creative Commons {} International License.",
      "Licensed under the Creative Commons {} License")


def worded(frames: tuple[str, ...], *names: str) -> list[str]:
    """Each frame with its name; the last name serves all frames left."""
    return [f.format(names[min(i, len(names) - 1)]) for i, f in enumerate(frames)]


#: Usual short notices of each licence family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "This project is released under the Apache License"],
    "MIT": ["Released under the MIT License.",
            "This project is licensed under the terms of the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy "
            "of this software and associated documentation files"],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted"],
    "GPL": worded(GNU, "General"),
    "LGPL": worded(GNU, "Lesser General"),
    "AGPL": worded(GNU, "Affero General"),
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License",
            "Licensed under the Mozilla Public License, version 2.0."],
    "EPL": ["This program and the accompanying materials are made available under the terms "
            "of the Eclipse Public License",
            "Licensed under the Eclipse Public License, version 2.0."],
    "CC0": ["Released under CC0 1.0 Universal",
            "To the extent possible under law, the author has waived all copyright and related "
            "or neighboring rights to this work",
            "Licensed under the Creative Commons Zero License"],
    "CC-BY": worded(CC, "BY 4.0", "Attribution 4.0"),
    "CC-BY-SA": worded(CC, "BY-SA 4.0", "Attribution-ShareAlike 4.0"),
    "CC-BY-ND": worded(CC, "BY-ND 4.0", "Attribution-NoDerivatives 4.0"),
    "CC-BY-NC": worded(CC, "BY-NC 4.0", "Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA": worded(CC, "BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-NC-ND": worded(CC, "BY-NC-ND 4.0", "Attribution-NonCommercial-NoDerivatives 4.0"),
    "BSD": ["Redistribution and use in source and binary forms, with or without "
            "modification, are permitted provided that the following conditions are met",
            "Released under the BSD License.",
            "Use of this source code is governed by a BSD-style license"],
}


def word_pairs(text: str) -> list[str]:
    words = [w for w in re.split(r"[^a-z]+", text.lower()) if w]
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def train(seed: int = 0, copies: int = 60) -> tuple[list[str], list[str], np.ndarray]:
    """Classes, known word pairs, and calibrated weights (pair or bias x class)."""
    rng = np.random.default_rng(seed)
    classes = [UNKNOWN, *NOTICES]
    texts, labels = [], []
    for family, notices in NOTICES.items():
        for notice in notices:
            words = notice.split()
            for i in range(copies):
                kept = [w for w in words if i == 0 or rng.random() > 0.1]
                texts += [" ".join(kept), " ".join(rng.permutation(words))]
                labels += [classes.index(family), 0]
    known = sorted({p for n in sum(NOTICES.values(), []) for p in word_pairs(n)})
    place = {p: i for i, p in enumerate(known)}
    x = np.zeros((len(texts) + copies, len(known) + 1))
    x[:, -1] = 1  # the last rows hold no known pair at all
    for row, text in enumerate(texts):
        x[row, [place[p] for p in word_pairs(text) if p in place]] = 1
    y = np.eye(len(classes))[labels + [0] * copies]
    weights, fit = np.zeros((x.shape[1], len(classes))), rng.random(len(x)) < 0.8

    def softmax(z: np.ndarray) -> np.ndarray:
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    for _ in range(800):
        error = softmax(x[fit] @ weights) - y[fit]
        weights -= 1.0 * (x[fit].T @ error / fit.sum() + 1e-4 * weights)
    scales = np.geomspace(0.25, 4, 33)
    loss = [-np.log((softmax(x[~fit] @ weights * s) * y[~fit]).sum(axis=1) + 1e-12).mean()
            for s in scales]
    return classes, known, weights * scales[int(np.argmin(loss))]


#: What tells documents apart, also those without an id.
DOCUMENT = ("doc_id", "text_hash")


def found_licences(docs: DataFrame) -> DataFrame:
    """Confirmed notices: (doc_id, text_hash, paragraph, licence, probability).

    ``paragraph`` is the line, counted from 0, of the first words peculiar to
    the licence. Single lines are judged first; what they leave is judged in
    overlapping stretches that hold any notice whole, however it is wrapped.
    Null and empty texts have none. Ids may be missing or shared by different
    texts; rows that share both id and text have their notices once.
    """
    spark = docs.sparkSession
    classes, known, weights = train()
    notices = [(f, set(word_pairs(n))) for f, ns in NOTICES.items() for n in ns]

    def peculiar(pair: str, family: str) -> bool:
        # Creative Commons licences share their words and differ in fit alone.
        users = {f.split("-")[0].rstrip("0") for f, n in notices if pair in n}
        return users == {family.split("-")[0].rstrip("0")}

    model = F.broadcast(spark.createDataFrame(
        [(p, weights[i].tolist(), [p in n for _, n in notices],
          [peculiar(p, f) for f in classes[1:]]) for i, p in enumerate(known)],
        "pair string, weights array<double>, held array<boolean>, own array<boolean>"))
    words = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.transform(
        F.filter(F.split(F.lower(line), "[^a-z]+"), lambda w: w != ""),
        lambda w: F.struct(w.alias("word"), i.alias("line")))))
    pairs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words")).where(
        F.size("words") > 1).select(*DOCUMENT, F.posexplode(F.zip_with(
            F.slice("words", F.lit(1), F.size("words") - 1),
            F.slice("words", F.lit(2), F.size("words") - 1),
            lambda a, b: F.struct(F.concat_ws(" ", a["word"], b["word"]).alias("pair"),
                                  a["line"].alias("line"), b["line"].alias("last"))))
        .alias("at", "both")).select(*DOCUMENT, "at", "both.*")
    hits = stored(pairs.join(model.select("pair"), "pair"), "notice_pairs")

    def judged(hits: DataFrame) -> DataFrame:
        """The best family of every ``unit`` of a document, if confirmed."""
        sums = (hits.groupBy(*DOCUMENT, "unit", "pair").agg(F.min("line").alias("line"))
                .join(model, "pair").groupBy(*DOCUMENT, "unit").agg(
            *(F.sum(F.col("weights")[k]).alias(f"w{k}") for k in range(len(classes))),
            *(F.count_if(F.col("held")[k]).alias(f"n{k}") for k in range(len(notices))),
            *(F.min(F.when(F.col("own")[k], F.col("line"))).alias(f"l{k + 1}")
              for k in range(len(classes) - 1))))
        # Few units hold most of a notice; only those are worth a probability.
        sums = sums.where(F.greatest(*(F.col(f"n{i}") / len(n) for i, (_, n) in
                                       enumerate(notices))) >= LEAST_SHARE)
        odds = F.transform(F.array(*(F.col(f"w{k}") + float(weights[-1, k])
                                     for k in range(len(classes)))), F.exp)
        sums = sums.withColumn("odds", odds).withColumn(
            "total", F.aggregate("odds", F.lit(0.0), lambda a, b: a + b))
        # A notice fits by its pairs found, less those missing.
        fits = [F.struct((2 * F.col(f"n{i}") - len(n)).alias("fit"),
                         (F.col("odds")[classes.index(f)] / F.col("total")).alias("probability"),
                         F.lit(f).alias("licence"), (F.col(f"n{i}") / len(n)).alias("share"),
                         F.col(f"l{classes.index(f)}").alias("paragraph"))
                for i, (f, n) in enumerate(notices)]
        fits = F.filter(F.array(*fits), lambda n: (n["share"] >= LEAST_SHARE)
                        & n["paragraph"].isNotNull())
        return (sums.select(*DOCUMENT, F.array_max(fits).alias("best"))
                .where(F.col("best.probability") >= LEAST_PROBABILITY)
                .select(*DOCUMENT, "best.paragraph", "best.licence", "best.probability"))

    single = stored(judged(hits.where("line = last").withColumn("unit", F.col("line"))),
                    "line_notices")
    settled = single.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "paragraph")
    left = hits.join(settled, hits["doc_id"].eqNullSafe(settled["id"])
                     & (F.col("text_hash") == F.col("hash"))
                     & (F.col("line") == F.col("paragraph")), "left_anti")
    # Twice the longest notice, so that a few words more do no harm.
    step = 2 * max(len(n.split()) for ns in NOTICES.values() for n in ns)
    unit = F.floor(F.col("at") / step)
    wrapped = judged(left.withColumn("unit", F.explode(F.array(unit, unit - 1))))
    return single.union(wrapped.groupBy(*DOCUMENT, "paragraph", "licence")
                        .agg(F.max("probability").alias("probability")))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most certain licence notice of every document, or ``unknown``, and
    the names of all licences found in it."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = found_licences(docs).groupBy(F.col("doc_id").alias("id"), "text_hash").agg(
        F.max(F.struct("probability", (-F.col("paragraph")).alias("before"), "licence"))
        .alias("best"), F.array_sort(F.collect_set("licence")).alias("licences"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"))
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("id"))
                     & (F.col("hash") == F.col("text_hash")), "left").select(
        "doc_id", F.coalesce("best.licence", F.lit(UNKNOWN)).alias("licence"),
        "best.probability", (-F.col("best.before")).alias("paragraph"),
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))

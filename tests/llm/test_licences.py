import pytest

from kontor.llm import licences


def test_notices_are_told_from_other_text(spark):
    rows = [(1, "Some prose.\nReleased under the MIT License."),
            (2, "Licensed under the Apache License, Version 2.0.\nmore"),
            (3, "This work is licensed under the GNU General Public License, version 2."),
            (4, "Licensed under CC BY-NC 4.0."),
            (5, "He lost his driving licence under the bridge, and the license of the general."),
            (6, None), (7, ""), (8, "License MIT the under released."), (None, "x"),
            (9, "word " * 50_000 + "\nreleased under the mit license")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows],
                                 "doc_id long, text string, pair string")
    found = {r.doc_id: (r.licence, r.paragraph) for r in licences.found_licences(docs).collect()}
    assert found == {1: ("MIT", 1), 2: ("Apache-2.0", 0), 3: ("GPL", 0),
                     4: ("CC-BY-NC", 0), 9: ("MIT", 1)}
    assert licences.found_licences(docs.limit(0)).count() == 0


def test_notices_wrapped_over_lines(spark):
    text = ("Some prose.\n# Redistribution and use in source and\n# binary forms, with or without\n"
            "# modification, are permitted provided\n# that the following conditions\n# are met:")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = [(r.licence, r.paragraph) for r in licences.found_licences(docs).collect()]
    assert found == [("BSD", 1)]


def test_related_licences_are_told_apart(spark):
    texts = {
        "CC-BY": "This work is licensed under a Creative Commons Attribution 4.0 "
                 "International License.",
        "CC-BY-SA": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 "
                    "International License.",
        "CC-BY-NC": "Some prose.\nLicensed under CC BY-NC 4.0.",
        "LGPL": "you can redistribute it under the terms of the GNU Lesser General Public\n"
                "License as published by the Free Software Foundation; either version 3",
        "AGPL": "This work is licensed under the GNU Affero General Public License, version 3.",
        "MPL": "This Source Code Form is subject to the terms of the Mozilla Public\n"
               "License, v. 2.0.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\n"
               "purpose with or without fee is hereby granted, provided that",
        "unknown": "This work is licensed under the Example Public License, version 3."}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())],
                                 "doc_id long, text string")
    found = {i: "unknown" for i in range(len(texts))}
    found |= {r.doc_id: r.licence for r in licences.found_licences(docs).collect()}
    assert list(found.values()) == list(texts)


def test_every_document_has_its_own_licences(spark, tmp_path):
    # Made-up texts; halves of one notice in two documents are no notice.
    texts = ["Licensed under the\nApache License, Version 2.0.",
             "Released under the MIT License.\n\nProse.\nLicensed under CC BY-NC 4.0.",
             "Redistribution and use in source and binary forms, with or", None,
             "without modification, are permitted provided that the following conditions are met:"]
    spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = sorted(r.licences for r in licences.document_licences(spark, str(tmp_path)).collect())
    alone = [licences.found_licences(spark.createDataFrame([(1, t)], "doc_id long, text string"))
             for t in texts]
    assert found == sorted(sorted({r.licence for r in one.collect()}) for one in alone)
    assert ["CC-BY-NC", "MIT"] in found


@pytest.mark.parametrize("line", ["Released under the MIT License.", "Plain prose."])
def test_ids_shared_by_different_texts(spark, line):
    docs = spark.createDataFrame([(1, line), (1, "Licensed under CC BY-NC 4.0."), (1, line)],
                                 "doc_id long, text string")
    found = sorted(r.licence for r in licences.found_licences(docs).collect())
    assert found == ["CC-BY-NC"] + ["MIT"] * ("MIT" in line)

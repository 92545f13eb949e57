import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from kontor.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_text_equal_the_tokenizers_library(spark, vocabulary):
    # Made up for the test: letters that merge in many ways, and odd marks.
    rng = random.Random(5)
    texts = [None, "", " \n", "a" * 5000, "It's <|endoftext|> done", "ΑΣ ΣΑΣ", "é é İ",
             "x\x1cy z", "日本語 emoji 😀!!", "</w> <|startoftext|"]
    texts += ["".join(rng.choices("aeinorsth' \nAÉß1!.", k=rng.randint(1, 200)))
              for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids int")
    found = {r.doc_id: r for r in bpe.encoded(docs, vocabulary).collect()}
    digests = {r.doc_id: r for r in bpe.encoded(docs, vocabulary, digests=True).collect()}
    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == " ".join(map(str, ids))
        assert found[i].n_tokens == len(ids)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert digests[i].ids_sha256 == hashlib.sha256(found[i].ids.encode()).hexdigest()


def test_every_code_point_is_encoded_like_the_library(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    with open(vocabulary, encoding="utf-8") as f:
        encoder = bpe.WordEncoder(json.load(f))
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    # Made up for the test: 32 neighbouring code points between letters and digits.
    texts = ["".join(f"a{chr(c)}b1{chr(c)}!" for c in points[i:i + 32])
             for i in range(0, len(points), 32)]
    found = library.encode_batch(texts, add_special_tokens=False)
    assert not [hex(ord(t[1])) for t, ids in zip(texts, found)
                if encoder.encode(t)[1] != " ".join(map(str, ids.ids))]


def test_an_empty_table_gives_no_rows(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encoded(docs, vocabulary).count() == 0

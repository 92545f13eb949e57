import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, odd), name)
        assert after.dtypes == docs.dtypes
        docs = after
        counts.append(docs.count())
    raw, clean, distinct, cut, mixed = counts
    assert 0.7 * raw < clean < raw and distinct < clean and cut == distinct
    assert 0 < mixed <= 3 * cut
    ids = corpus_pipeline.encode(spark, docs, odd)
    assert ids.count() == mixed


def test_an_empty_table_passes_all_stages(spark, odd, tmp_path):
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{odd}/{name}.parquet").limit(0)
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert found.count() == 0

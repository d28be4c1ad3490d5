"""The whole pipeline on a small table. The texts are made up for the test."""

import corpus_pipeline


def test_stages_keep_the_columns_and_the_clean_documents(spark, tmp_path):
    text = lambda i: " ".join(f"word{(i * 37 + k * k) % 997}" for k in range(90)) + "."
    rows = [(i, text(i), "en", f"src{i % 4}", 0) for i in range(60)]
    rows += [(100, text(5), "de", "src1", 0), (101, text(6)[:-1] + " more.", "en", "src2", 0), (102, "BUY!! " * 80, "en", "src0", 0), (103, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        new = stage(spark, docs, str(tmp_path))
        assert new.columns == docs.columns
        docs, ids[name] = new, {r.doc_id for r in new.collect()}
    assert ids["clean lines"] == {*range(60), 100, 101}
    assert ids["exact copies"] == {*range(60), 100, 101} - {5}
    assert ids["near copies"] == {*range(60), 100} - {5}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() >= 40 and "sequence_id" in packed.columns

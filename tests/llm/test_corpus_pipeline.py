"""Single stages of the corpus pipeline on small invented documents."""

import corpus_pipeline


def test_copy_with_a_replaced_stretch_is_dropped(spark):
    words = [f"w{k}" for k in range(300)]
    changed = words[:100] + [f"new{k}" for k in range(25)] + words[125:]
    docs = spark.createDataFrame([(4, " ".join(words)), (6, " ".join(changed)), (8, "another text")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()) == [4, 8]


def test_rows_without_an_id_or_with_a_repeated_one_count_by_themselves(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    good = [" ".join(f"{name}{k}" for k in range(200)) for name in "abc"]
    rows = [(None, good[0]), (None, "short"), (1, good[1]), (1, "brief"), (2, good[2]), (2, good[2])]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    whole = [(None, good[0]), (1, good[1]), (2, good[2]), (2, good[2])]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(whole, key=str)
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in mixed.collect()), key=str) == sorted(rows, key=str)

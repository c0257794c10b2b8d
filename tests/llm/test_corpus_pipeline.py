"""The pipeline end to end on the small tables."""

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_its_tokens_decode(spark, root):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/odd/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, f"{root}/odd").collect()
    assert len(rows) == len({r.doc_id for r in rows})
    assert 0.8 * len(docs) < len(rows) < len(docs)
    for row in rows:
        kept, whole = row.text.split("\n"), docs[row.doc_id].text.split("\n")
        assert row.n_tokens == len(row.token_ids)
        assert kept == [""] or set(kept) <= set(whole)


def test_stages_judge_rows_without_or_with_repeated_ids_one_by_one(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(30))
    texts = [(None, "some text of its own"), (None, f"before it {item} after"), (5, "two copies of a text"), (5, "two copies of a text"),
             (5, "another text under that id"), (3, "a later text"), (None, "a later text"), (4, "a later text")]
    spark.createDataFrame([(i, "en", "s", 1, t) for i, t in texts], "doc_id long, lang string, source string, n_chars int, text string") \
        .coalesce(1).write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    one_each = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path))
    assert one_each.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in one_each.collect()) == sorted(
        (str(i), t) for i, t in [*texts[:3], texts[4], texts[5]])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted((str(r.doc_id), r.text) for r in clean.collect()) == sorted((str(i), t) for i, t in texts if item not in t)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0

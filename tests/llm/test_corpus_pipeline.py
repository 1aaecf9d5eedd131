import corpus_pipeline
from boundshift.llm import queries


def test_stages_keep_clean_documents(spark, prose, tmp_path):
    item = prose(30, 77)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, prose(80, i)) for i in range(1, 30)]
    # The credential is made up for the test.
    rows += [(40, prose(80, 1)), (41, "123 456"), (42, None), (43, f"{prose(50, 90)} {item}"), (44, f"{prose(50, 91)} token = 0123456789abcdef"), (5, prose(80, 5)), (None, prose(80, 92))]
    docs = spark.createDataFrame([(i, t, "xx", None, len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert kept.count() == len(texts) and texts.keys() == {*range(1, 30), 44, None}
    assert texts[44].endswith("[secret]")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == texts.keys()


def test_texts_that_share_an_id_are_judged_apart(spark, prose):
    rows = [(1, prose(80, 1)), (2, prose(80, 1)), (2, prose(80, 2)), (3, prose(80, 3)), (3, prose(80, 3)), (None, prose(80, 3)), (None, prose(80, 4)), (None, prose(80, 4)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    wanted = [(1, prose(80, 1)), (2, prose(80, 2)), (3, prose(80, 3)), (None, prose(80, 4)), (None, None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, wanted))


def test_jobs_cover_every_row(spark, small_dir):
    docs, pages = (spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in ("documents", "pages"))
    for job, rows in ((queries.document_quality, docs), (queries.document_languages, docs), (queries.tokenizer_quality, docs), (queries.page_texts, pages)):
        assert job(spark, small_dir).count() == rows

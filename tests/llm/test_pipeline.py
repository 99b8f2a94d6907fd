"""The whole pipeline over small tables with missing and repeated values."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = corpus_pipeline.read_table(spark, odd_dir, "documents")
    columns, before = docs.columns, docs.count()
    good = corpus_pipeline.keep_good_texts(spark, docs, odd_dir)
    assert good.columns == columns and 0 < good.count() < before
    result = corpus_pipeline.run(spark, odd_dir)
    assert 0 < result.count() < good.count() and "ids" in result.columns


def test_rows_without_an_id_are_judged_one_by_one(spark, tmp_path):
    # Made-up texts: a good one, one that is too short, and one with a benchmark passage.
    passage = " ".join(f"item{i}" for i in range(12))
    good = " ".join(f"word{i}" for i in range(40))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, text, "en", None, len(text)) for text in (good, "too short", f"{good} {passage}")],
                                     "doc_id long, text string, lang string, source string, n_chars long")
        kept = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path))
        assert sorted(r.text for r in kept.collect()) == [good, f"{good} {passage}"]
        clean = corpus_pipeline.drop_benchmark_texts(spark, kept, str(tmp_path))
        assert [r.text for r in clean.collect()] == [good]


def test_one_copy_stays_whatever_the_ids(spark):
    # Made-up texts: two groups of near copies and one text of its own, with missing, shared and repeated ids.
    def text(name, last=""):
        return " ".join([f"{name}{i}" for i in range(60)] + [last])
    rows = [(None, text("a")), (None, text("a", "x")), (None, text("b")), (3, text("b", "y")), (3, text("c")), (3, text("c")),
            (4, None), (5, "")]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, listed int, component_id int")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "")[:1] for r in kept.collect()) == ["", "", "a", "b", "c"]


def test_reserved_names_and_empty_tables(spark, odd_dir):
    docs = corpus_pipeline.read_table(spark, odd_dir, "documents").selectExpr("*", "1 as listed", "2 as row_key", "3 as kept")
    good = corpus_pipeline.keep_good_texts(spark, docs, odd_dir)
    assert good.columns == docs.columns and good.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).collect() == []


def test_token_ids_and_redaction_row_by_row(spark, odd_dir):
    # Made-up personal data.
    docs = spark.createDataFrame([(1, "write to ann@example.org today", 30), (2, None, 0)], "doc_id int, text string, n_chars int")
    hidden = corpus_pipeline.hide_personal_data(spark, docs, odd_dir)
    assert [tuple(r) for r in hidden.collect()] == [(1, "write to [EMAIL] today", 22), (2, None, None)]
    assert [len(r.ids) == r.n_tokens for r in corpus_pipeline.encode(spark, hidden, odd_dir).collect()] == [True, True]

"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from tabulon.llm.tables import keep
from tests.llm.rows import ODD_TEXTS


def test_stages_hand_on_documents(spark, small_dir):
    docs = first = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, small_dir), "stage")
        assert docs.columns == first.columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]


def test_run_packs_what_is_left(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    fills = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in fills) <= 1024 and sum(r[1] for r in fills) > 0.95 * 1024 * (len(fills) - 1)


def odd_folder(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (1, 1), (None, 1), (2, None), (3, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_odd_rows_and_column_names(spark, small_dir, tmp_path):
    good = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) > 400").orderBy("doc_id").limit(60).collect()]
    # Made-up rows: repeated rows and ids, a missing id, and names that the stages use themselves.
    rows = [(i, t, len(t or "")) for i, t in enumerate([*ODD_TEXTS, *good, *good[:20]])]
    rows += [rows[20], rows[21], (None, good[3], 5), (30, good[4], None), (400, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int").selectExpr(
        "*", "1 `a.b`", "'x' `row`", "2 `node`", "'y' `text_a`", "array(1) `ids`", "4 `__no_text`").repartition(4)
    folder, kept = odd_folder(spark, tmp_path, docs), docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = keep(stage(spark, kept, folder), "stage")
        assert kept.columns == docs.columns and kept.where("`a.b` = 1").count() == kept.count() > 0
    assert kept.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 2").count() == 0
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    assert corpus_pipeline.run(spark, odd_folder(spark, tmp_path, docs)).count() == 0

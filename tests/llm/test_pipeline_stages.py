"""Stages of the corpus pipeline on documents and benchmark items that are made up for the test."""

import pytest


def test_benchmark_text_goes_with_or_without_an_id(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    item = " ".join(f"question{i}" for i in range(40))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = " ".join(f"prose{i}" for i in range(60))
    rows = [(1, clean), (1, clean), (2, f"{clean} {item}"), (None, item), (None, clean), (None, None), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted((i or 0, t or "") for i, t in rows if item not in (t or ""))


def test_one_row_of_each_group_stays_and_all_without_an_id(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    prose, other = (" ".join(f"{word}{i}" for i in range(60)) for word in ("prose", "other"))
    rows = [(5, prose), (5, prose), (3, f"{prose} end"), (3, f"{prose} end"), (8, other), (9, None), (9, None), (10, ""), (None, prose), (None, prose), (None, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted(
        [(3, f"{prose} end"), (8, other), (9, ""), (10, ""), (0, prose), (0, prose), (0, "")])

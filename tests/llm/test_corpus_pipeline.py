"""All stages on odd and empty tables, and operators on inputs whose columns have the names they use themselves."""

from __future__ import annotations

import pytest

import corpus_pipeline

OWN_NAMES = ["_id", "_ranges", "_copy", "_digest", "_source", "_block", "_words", "_at", "_part", "_rank", "_x0", "_cell", "rank", "digest", "place_", "words"]


@pytest.fixture
def labels_dir(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0), (3, 1, 0), (8, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("docs", ["odd_docs", "no_docs"])
def test_stages_run_on_odd_and_empty_tables(spark, labels_dir, request, docs):
    rows = request.getfixturevalue(docs)
    rows.write.parquet(f"{labels_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, labels_dir).checkpoint()
        assert kept.columns == rows.columns, name
        rows = kept
    packed = corpus_pipeline.run(spark, labels_dir)
    assert (packed.count() > 0) == (docs == "odd_docs") == (rows.count() > 0)

"""The corpus pipeline on odd rows and on empty tables. All rows are made up for these tests."""

from __future__ import annotations

import corpus_pipeline
import pytest

from pacepark.llm.common import written
from pacepark.session import new_work_dir
from tests.llm.test_operators import DOCS, odd_docs, words

__all__ = ["odd_docs"]


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_columns_and_drop_copies(spark, odd_docs, empty):
    folder = new_work_dir(spark, "tables")
    near = [(50 + i, " ".join([*words(77, 200), f"end{i}"]), "s1", None, 1, None) for i in range(3)]
    # Clean examples with the same words as the toxic one, so that only its copies are like it.
    clean = [(100 + i, " ".join(words(100 + i, 300)), "s2", None, 1, None) for i in range(30)]
    docs = odd_docs.unionByName(spark.createDataFrame(near + clean, DOCS))
    docs = docs.limit(0) if empty else docs
    labels = spark.createDataFrame([(0, 1, 0), (6, 1, 1), *((row[0], 1, 0) for row in clean)], "doc_id long, quality int, toxic int")
    labels.write.mode("overwrite").parquet(f"{folder}/labels.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, folder), name)
        if name != "tokens":
            assert docs.columns == odd_docs.columns
        sizes.append(docs.count())
    if empty:
        assert sizes == [0] * 5
    else:
        # The toxic text and its copy go; then five different texts, the clean ones and three near copies stay.
        assert sizes[:3] == [43, 38, 36] and sizes[4] == sizes[3] > 0


def test_report_counts_every_stage(spark, odd_docs, monkeypatch):
    folder = new_work_dir(spark, "tables")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    # Two plain stages in place of the real ones: one drops a document, one repeats all.
    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        ("fewer", lambda _, docs, __: docs.where("doc_id <> 1")), ("twice", lambda _, docs, __: docs.unionAll(docs)),
    ])
    found = [tuple(r) for r in corpus_pipeline.report(spark, folder).orderBy("step").collect()]
    rows, fewer = odd_docs.count(), odd_docs.where("doc_id <> 1")
    ids = odd_docs.select("doc_id").where("doc_id IS NOT NULL").distinct().count()
    assert found == [(0, "documents", rows, ids), (1, "fewer", fewer.count(), ids - 1), (2, "twice", 2 * fewer.count(), ids - 1)]

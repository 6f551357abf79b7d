"""The chain of corpus stages on odd rows and on an empty table."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def stored(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    item = (1, " ".join(prose(77, 40)))
    spark.createDataFrame([item], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), item[1]


def test_odd_rows_pass_all_stages(spark, odd_docs, tmp_path):
    leak = " ".join(prose(77, 40))
    extra = spark.createDataFrame([(900, f"before {leak} after", "en", "a")], "doc_id long, text string, lang string, source string")
    folder, _ = stored(spark, tmp_path, odd_docs.unionByName(extra, allowMissingColumns=True))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r.shard in range(8) and r.text for r in rows)
    kept = {r.doc_id for r in rows}
    assert not kept & {14, 15, 16, 900}  # no text, and the one that holds a benchmark item
    assert not {10, 11} <= kept  # near copies


def test_an_empty_table_stays_empty(spark, no_docs, tmp_path):
    folder, _ = stored(spark, tmp_path, no_docs)
    assert corpus_pipeline.run(spark, folder).count() == 0

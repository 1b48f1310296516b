"""The corpus pipeline from a folder of tables to shards."""

from __future__ import annotations

import corpus_pipeline
from claimstar.session import store_table


def test_stages_keep_columns_and_clean_documents(spark, make_docs, odd_rows, prose, tmp_path):
    item = prose(40, 30)
    clean = [(100 + i, prose(100 + i, 50), "ab"[i % 2]) for i in range(30)]
    leaked = (200, f"{prose(41, 40)} {item}", "a")
    docs = store_table(make_docs([*odd_rows, *clean, leaked]))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, str(tmp_path))
        assert out.schema.names == docs.schema.names
        docs = store_table(out)
        kept.append(sorted((r["doc_id"] for r in docs.select("doc_id").collect()), key=str))
    languages, groups, unleaked = kept
    assert 4 not in languages and 5 not in languages and 200 in groups and 200 not in unleaked
    assert {i for i, _, _ in clean} <= set(unleaked)
    assert sum(i in (1, 2) for i in groups) == 1


def test_run(spark, make_docs, odd_rows, tmp_path):
    make_docs(odd_rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {"shard", "slot", "text"} <= set(found.columns) and found.count() > 0

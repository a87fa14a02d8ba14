"""Every stage of the corpus pipeline on a small table with odd rows, and on an empty one."""
from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_remove_only_what_they_judge(spark, table, rows, tmp_path):
    folder = f"file://{tmp_path}"
    # Made-up labels: all texts are good, so the classifier has nothing to reject.
    labels = [(r[0], 1) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    kept = {}
    docs = table(rows)
    for clash in ("score", "_text", "_id", "_copies", "copies", "row", "quality", "component_id", "a.b"):
        docs = docs.withColumn(clash, F.col("doc_id").cast("string"))
    rows = [tuple(r) for r in docs.collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        kept[name] = [tuple(r) for r in after.collect()]
        docs = spark.createDataFrame(kept[name], docs.schema)
    assert Counter(kept["quality classifier"]) == Counter(rows)
    bare = Counter("".join((r[1] or "").split()) for r in kept["exact dedup"] if r[0] is not None)
    without_id = {"".join((r[1] or "").split()) for r in rows if r[0] is None}
    assert set(bare) | without_id == {"".join((r[1] or "").split()) for r in rows}
    assert 0 < len(kept["near dedup"]) < len(kept["exact dedup"]) < len(rows)
    assert set(kept["mixing"]) <= set(kept["near dedup"])
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert placed.where("piece = 0").count() == len(kept["mixing"])


def test_pipeline_without_documents(spark, table, rows, tmp_path):
    folder = f"file://{tmp_path}"
    table(rows).where("false").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []

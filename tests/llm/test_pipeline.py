"""The corpus pipeline over small tables."""

import random

import corpus_pipeline
from tests.llm.rows import prose


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, 100, 5000) for _ in range(80)]
    item = prose(rng, 30, 5000)
    rows = [(i, t, "xx", "a") for i, t in enumerate(texts)]
    rows += [(100, texts[0], "xx", "a"), (101, f"{texts[1]} {item} {texts[2]}", "xx", "b"), (102, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in found.collect()}
    assert ids and ids <= set(range(80)) and {"doc_id", "text", "lang", "source", "shard", "slot"} <= set(found.columns)

"""The whole pipeline over odd documents with one planted case of each kind."""

import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose


def test_each_stage_takes_effect_and_clean_documents_stay(spark, odd_docs, tmp_path):
    draw = random.Random(12)
    item = " ".join(f"exam{draw.randint(0, 10**6)}" for _ in range(30))
    rows = [(3000 + k, prose(draw, 60), "en", "web", 1) for k in range(80)]
    toxic = [(4000 + k, prose(draw, 30) + " you stupid idiot, you pathetic loser" * 3, "en", "web", 1) for k in range(80)]
    rows += toxic + [(5000, prose(draw, 50) + " " + item, "en", "web", 1), (5001, rows[0][1], "en", "web", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.unionByName(odd_docs.select(docs.columns)).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(r[0], 1, int(4000 <= r[0] < 5000)) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {3000 + k for k in range(80)} <= kept
    assert not {4000 + k for k in range(80)} & kept
    assert not {5000, 5001} & kept

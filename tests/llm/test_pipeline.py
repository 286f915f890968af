"""The credentials and insults here are made up for the tests."""
import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_each_stage_takes_effect(spark, docs_of, tmp_path):
    rng = random.Random(3)
    prose = lambda n=80: " ".join(rng.choice("abcdefgh") * 2 + rng.choice("xyz") + str(rng.randrange(40)) for _ in range(n))
    clean = [prose() for _ in range(60)]
    toxic = [prose(30) + " zorgs quippish" for _ in range(40)]
    question = prose(15)
    special = [clean[0], prose() + " " + question, prose() + " password = hunter2hunter2", None, ""]
    texts = clean + toxic + special
    docs_of(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(60 <= i < 100)) for i in range(95)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, work in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stage(work(spark, docs, str(tmp_path)), "test")
        assert out.columns == docs.columns
        docs = out
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == {*range(60), *range(100, 105)}
    assert set(kept[1]) == {*range(60), 101, 102, 103}
    assert set(kept[2]) == {*range(60), 102, 103}
    assert "hunter2" not in kept[3][102] and [kept[3][i] for i in range(60)] == clean
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept[3])

"""The whole corpus pipeline over the smallest tables."""

import corpus_pipeline
from fuelwatch.llm import byte_bpe, decontamination, simhash


def test_stages_take_effect_one_after_another(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, root)
    texts = {r.doc_id: r.decoded.decode() for r in byte_bpe.bpe_decode(encoded).collect()}
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    assert 0 < len(texts) < len(given) and texts.keys() < given.keys()
    # A text stays as it was, or lost some of its passages.
    assert all(len(text) <= len(given[doc_id]) for doc_id, text in texts.items())
    assert sum(text == given[doc_id] for doc_id, text in texts.items()) > len(texts) / 2
    left = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert decontamination.find_hits(left, benchmark).count() == 0
    groups = simhash.near_duplicate_groups(docs).collect()
    kept = [r.component_id for r in groups if r.doc_id in texts]
    assert len(kept) == len(set(kept))
    for row in encoded.collect():
        assert row.n_tokens == len(row.token_ids) // 4

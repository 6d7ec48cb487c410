import hashlib

import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from sparkmart.runtime.scratch import spill
from sparkmart.sources.folder import read_table
from tests.compare import rows


def test_each_stage_transforms_previous_stage_output(
    spark, frame, data_dir, expected_ids
):
    source_df = read_table(spark, data_dir, "documents")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    invalid_df = frame(
        source_df.schema,
        [(-i, text, None, None, None) for i, text in enumerate([None, "", "123 !"], 1)],
    )
    docs = source_df.union(source_df.where("doc_id < 50")).union(invalid_df)
    docs = docs.withColumns(
        dict.fromkeys(["score", "predicted", "kept", "epoch"], F.lit("x"))
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = spill(stage(spark, docs, data_dir))
        results.append(docs.toPandas())
    filtered, non_toxic, deduplicated, mixed, encoded = results

    assert all(list(result.columns) == source_df.columns for result in results[:-1])
    assert all(
        set(current.doc_id) <= set(previous.doc_id)
        for previous, current in zip(results, results[1:])
    )
    assert (
        filtered.doc_id.min() >= 0
        and filtered.doc_id.nunique() > 0.99 * source_df.count()
    )
    retention_rates = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rates[0] > 0.97 and retention_rates[1] < 0.25
    assert deduplicated.text.is_unique and len(deduplicated) < non_toxic.text.nunique()
    word_counts = [
        result.text.str.split().str.len().sum() for result in (mixed, deduplicated)
    ]
    assert (
        abs(word_counts[0] / word_counts[1] - corpus_pipeline.MIX_TOKEN_FRACTION) < 0.03
        and mixed.doc_id.is_unique
    )
    assert len(encoded) == len(mixed)
    for doc in encoded.merge(mixed).itertuples():
        assert list(doc.token_ids) == expected_ids(doc.text)
        assert doc.decoded_sha256 == hashlib.sha256(doc.text.encode()).hexdigest()


def test_empty_input_returns_no_rows(spark, small_data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []

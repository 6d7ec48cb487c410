"""Tests for the built-in corpus queries against the test datasets."""

import hashlib
import re
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkmart.llm import queries, queries_sql, recipe
from sparkmart.sources.folder import read_table
from tests.compare import assert_matches_sql, assert_rows, rows


@pytest.fixture(scope="module")
def documents(data_dir):
    return pd.read_parquet(f"{data_dir}/documents.parquet")


@pytest.mark.parametrize(
    "name",
    ["url_verdicts", "duplicate_documents", "duplicate_embeddings", "document_quality"],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        getattr(queries_sql, f"{name.upper()}_SQL"),
        data_dir,
    )


def test_token_digests_match_tiktoken(spark, data_dir, documents, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )

    assert_rows(
        queries.token_digests(spark, data_dir),
        [(d.doc_id, *compute_digests(d.text)) for d in documents.itertuples()],
    )


def test_license_mentions_match_naive_search(spark, data_dir, documents):
    phrases = {
        "mit": b"mit license",
        "apache": b"apache license",
        "gpl": b"general public license",
    }
    rows_by_doc_id = {
        row.doc_id: row for row in queries.document_licenses(spark, data_dir).collect()
    }
    assert len(rows_by_doc_id) == len(documents)
    for doc in documents.itertuples():
        row, words = rows_by_doc_id[doc.doc_id], re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc.text.encode().lower()
        )
        ngrams = ((i, b" ".join(words[i : i + 3]) + b" ") for i in range(len(words)))
        hits = {
            i: label
            for i, ngram in ngrams
            for label, phrase in phrases.items()
            if ngram.startswith(phrase + b" ")
        }
        labels = sorted(set(hits.values()))
        assert row[1:6] == (
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert "cc-by-nc" in row.labels or "CC BY-NC" not in doc.text


def test_identifies_language_of_held_out_documents(spark, data_dir, documents):
    results = queries.document_languages(spark, data_dir).toPandas().merge(documents)
    assert results.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in results.doc_id
    ]
    assert (
        len(results) == len(documents)
        and (results.lang_pred == results.lang)[results.held_out].mean() > 0.98
    )


def test_detects_held_out_toxic_documents(spark, data_root):
    scores = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .where("held_out")
        .toPandas()
    )
    results = scores.merge(pd.read_parquet(data_root / "sf0.1" / "labels.parquet"))
    assert (
        results.predicted[results.toxic == 1].mean() > 0.85
        and results.predicted[results.toxic == 0].mean() < 0.02
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_data_dir):
    docs, labels = (
        read_table(spark, small_data_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", F.when(recipe.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    relabelled_docs = docs.withColumn(
        "lang", F.when(recipe.held_out(), "other").otherwise(F.col("lang"))
    ).repartition(3)
    baseline_scores = rows(recipe.with_toxicity(docs, labels).drop("lang"))
    assert_rows(
        recipe.with_toxicity(relabelled_docs, flipped_labels).drop("lang"),
        baseline_scores,
    )
    assert_rows(
        recipe.with_language(relabelled_docs).drop("lang"),
        rows(recipe.with_language(docs).drop("lang")),
    )


def test_training_mix_matches_target_weights(spark, data_root):
    mix = queries.training_mix(spark, str(data_root / "sf0.1")).toPandas()
    assert not mix.duplicated(["doc_id", "epoch"]).any()
    for level, weights in (
        ("domain", recipe.DOMAIN_WEIGHTS),
        ("lang", recipe.LANGUAGE_WEIGHTS),
    ):
        assert (
            mix.groupby(level).n_tokens.sum() / mix.n_tokens.sum()
        ).to_dict() == pytest.approx(weights, abs=0.005)

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkmart.llm.byte_network import ByteNetwork, ByteWindows
from sparkmart.llm.language import identify_languages, train_language_model
from sparkmart.llm.samples import balanced_sample
from sparkmart.runtime.actions import create_literal_df
from tests.compare import rows
from tests.llm.corpus import get_executed_plan

LABELLED_SCHEMA = "text string, lang string"

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"ka": ["kat", "mon", "sil", "rué"], "ta": ["tak", "nom", "lis", "éur"]}


def generate_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (generate_text(rng, lang, 20), lang) for lang in ["ka"] * 200 + ["ta"] * 20
    ]
    examples += [(None, "null"), ("123", "digits"), ("kat", None)]
    return train_language_model(
        create_literal_df(spark, examples, LABELLED_SCHEMA), steps=100
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [
        rng.normal(size=shape) for shape in [(2, 256, 3), (3, 256, 3), (6, 2), (2,)]
    ]
    windows = rng.integers(256, size=(8, 10)).astype(np.uint8)
    classes = rng.integers(2, size=8)

    def compute_loss(*params):
        *filter_banks, weights, biases = params
        pooled = [
            np.max(
                [
                    sum(bank[t, windows[:, p + t]] for t in range(len(bank)))
                    for p in range(11 - len(bank))
                ],
                axis=0,
            )
            for bank in filter_banks
        ]
        logits = np.maximum(np.hstack(pooled), 0) @ weights + biases
        return np.mean(np.log(np.exp(logits).sum(axis=1)) - logits[range(8), classes])

    network = ByteNetwork(parameters[:2], *parameters[2:])
    assert -np.log(
        network.probabilities(windows)[range(8), classes]
    ).mean() == pytest.approx(compute_loss(*parameters), 1e-3)
    for i, gradient in enumerate(network.gradients(windows, classes)):
        perturbation = rng.normal(size=gradient.shape) * 1e-7
        loss_delta = compute_loss(
            *parameters[:i], parameters[i] + perturbation, *parameters[i + 1 :]
        ) - compute_loss(*parameters)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_windows_cover_every_byte():
    texts = [bytes(range(size)) for size in range(30)]
    windows = ByteWindows.of(pa.array(texts), 8, 2)
    for i, text in enumerate(texts):
        text_windows = [
            bytes(row[:length])
            for row, length, text_index in zip(*windows)
            if text_index == i
        ]
        assert (
            text_windows[0] + b"".join(window[2:] for window in text_windows[1:])
            == text
        )


def test_identifies_unseen_texts_and_scores_long_texts_in_full(frame, model):
    rng = random.Random(1)
    texts = [(generate_text(rng, lang, 3), lang) for lang in ["ka", "ta"] * 50]
    texts.append(
        (
            generate_text(rng, "ka", 20_000) + " " + generate_text(rng, "ta", 80_000),
            "ta",
        )
    )
    predictions_df = identify_languages(frame(LABELLED_SCHEMA, texts), model)
    *short_rows, mixed_row = predictions_df.collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in short_rows)
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "ta",
        pytest.approx(0.8, abs=0.02),
    )
    assert get_executed_plan(predictions_df).count("ArrowEvalPython") == 1


def test_handles_edge_case_rows(frame, model):
    assert model.languages == ["ka", "ta"]
    docs = frame(
        "text string", [None, "", " 12 !😀", "中", "katmon", "katmon"]
    ).withColumn("score", F.lit("x"))
    predictions = rows(
        identify_languages(docs.coalesce(1), model).select("lang_pred", "score")
    )
    assert (
        predictions[:3] == [("und", 0.0)] * 3
        and predictions[3][0] in model.languages
        and predictions[4] == predictions[5]
    )
    assert rows(identify_languages(docs.limit(0), model)) == []


def test_model_trained_on_empty_input_predicts_undetermined(frame):
    model = train_language_model(frame(LABELLED_SCHEMA, []))
    assert rows(identify_languages(frame("text string", ["word"]), model)) == [
        ("word", "und", 0.0)
    ]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    label = (
        F.when(F.col("id") < 20, "rare")
        .when(F.col("id") < 1_000, "usual")
        .otherwise("common")
    )
    examples = spark.range(9_000).select(
        label.alias("label"), F.least("id", F.lit(6_000)).cast("string").alias("text")
    )
    sample = rows(balanced_sample(examples, 420, seed=0))
    class_counts = [
        sum(label == name for label, _ in sample)
        for name in ("rare", "usual", "common")
    ]
    assert (
        len(set(sample)) == len(sample) <= 420
        and class_counts[0] == 20
        and min(class_counts[1:]) > 100
    )
    assert rows(balanced_sample(examples.repartition(3), 420, seed=0)) == sample

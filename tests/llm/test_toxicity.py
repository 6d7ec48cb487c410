import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkmart.llm.recipe import sample_labelled_texts
from sparkmart.llm.toxicity import (
    generate_counterfactuals,
    score_toxicity,
    train_toxicity_model,
)
from sparkmart.runtime.actions import create_literal_df
from sparkmart.runtime.scratch import Scratch
from tests.compare import assert_rows, rows
from tests.llm.corpus import get_executed_plan, random_words

LABELLED_SCHEMA = "text string, toxic int"

# Synthetic test data: two fictional identity groups, one of which appears mostly in toxic examples.
IDENTITY_TERMS = [("martians", "venusians")]


@pytest.fixture(scope="module")
def biased_examples(spark):
    rng = random.Random(0)

    def make_text(*words):
        return f"{' '.join(random_words(rng, 8))}. {' '.join(words)} {' '.join(random_words(rng, 4))}."

    # No random word shares a prefix with these, so the model learns their prefix features only from the insults.
    insults = [
        make_text("Martians", "are", rng.choice(["stupider", "stupidest", "stupidly"]))
        for _ in range(60)
    ]
    implicit_toxic = [make_text("Martians", "are") for _ in range(30)]
    neutral = [
        make_text(group, "are")
        for group in ["Martians"] * 5 + ["Venusians"] * 150 + ["Trees"] * 300
    ]
    examples = (
        [(t, 1) for t in insults + implicit_toxic]
        + [(t, 0) for t in neutral]
        + [(None, 1), ("Trees", None)]
    )
    return create_literal_df(spark, examples, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(biased_examples):
    return train_toxicity_model(
        biased_examples.withColumn("label", F.lit("x")), identity_terms=IDENTITY_TERMS
    )


def test_counterfactuals_replace_whole_terms_within_identity_group():
    pairs = generate_counterfactuals(
        "The Man met a man. Many came!\nShe left",
        [("man", "woman"), ("he", "she", "they")],
    )
    expected = [
        ("the man met a man", "the woman met a woman"),
        ("she left", "he left"),
        ("she left", "they left"),
    ]
    assert list(pairs) == expected


def test_fairness_penalty_removes_identity_bias_and_still_detects_insults(
    biased_examples, model
):
    texts = pa.array(
        [
            f"{group} are {word}."
            for word in ("here", "stupider")
            for group in ("Martians", "Venusians")
        ]
    )
    biased_scores = (
        train_toxicity_model(biased_examples, identity_terms=IDENTITY_TERMS, fairness=0)
        .score(texts)
        .to_pylist()
    )
    fair_scores = model.score(texts).to_pylist()
    assert biased_scores[0] > 0.5 > 0.1 > biased_scores[1]
    assert (
        max(fair_scores[:2]) < 0.3
        and min(fair_scores[2:]) > 0.7
        and fair_scores[0] == pytest.approx(fair_scores[1], abs=0.02)
    )


def test_benign_words_sharing_prefix_with_insult_are_not_flagged(model):
    assert (
        max(model.score(pa.array(["Students study stupendous stuff."])).to_pylist())
        < 0.3
    )


def test_labelled_texts_are_sampled_by_id_without_shuffle(frame, as_if_huge):
    docs_df = frame(
        "doc_id bigint, text string",
        [(k, f"text {k}") for k in range(400)] + [(None, "no id")],
    )
    base_labels = [(k, int(k < 5)) for k in range(300)]
    labels_df = frame(
        "doc_id bigint, toxic int",
        base_labels + [(5, 1), (300, None), (None, 1), (999, 1)],
    )
    with Scratch() as scratch:
        assert_rows(
            sample_labelled_texts(docs_df, labels_df, scratch),
            [(f"text {k}", k <= 5) for k in range(300)],
        )
        sampled_df = sample_labelled_texts(
            docs_df, labels_df, scratch, max_documents=50
        )
        assert_rows(sampled_df.filter("toxic"), [(f"text {k}", True) for k in range(6)])
        assert 30 < sampled_df.count() <= 50
        assert "hashpartitioning" not in get_executed_plan(sampled_df)


def test_score_toxicity_handles_edge_cases(frame, model):
    filler = " ".join(random_words(random.Random(1), 100_000))
    texts = [
        None,
        "",
        "“STUPIDITY”",
        "“STUPIDITY”",
        f"{filler} stones",
        f"{filler} stupider",
    ]
    scored_df = score_toxicity(
        frame("text string", texts).withColumn("score", F.lit("x")).coalesce(1), model
    )
    null, empty, quoted, duplicate, long_clean, long_toxic = rows(
        scored_df.select("score", "predicted")
    )
    assert (
        null == empty and 0 < null[0] < 0.3 and quoted == duplicate and quoted[1] == 1
    )
    assert (long_clean[1], long_toxic[1]) == (0, 1)
    assert get_executed_plan(scored_df).count("ArrowEvalPython") == 1
    assert rows(score_toxicity(frame("text string", []), model)) == []


@pytest.mark.parametrize(
    "examples, predicted", [([], 0), ([("fine", 0)], 0), ([("rude", 1), ("", 2)], 1)]
)
def test_empty_or_single_class_training_data_gives_constant_predictions(
    frame, examples, predicted
):
    model = train_toxicity_model(frame(LABELLED_SCHEMA, examples))
    scored_df = score_toxicity(frame("text string", ["", "fine", "rude " * 999]), model)
    assert [row.predicted for row in scored_df.collect()] == [predicted] * 3

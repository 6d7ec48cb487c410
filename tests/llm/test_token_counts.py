import random

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.token_counts import apply_edits, index_tokens
from sparkmart.runtime.scratch import spill
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_CHARS, random_words

EDITS_TYPE = "array<struct<start: bigint, length: int, replacement: string>>"
EDITED_TEXT_SCHEMA = f"text string, edits {EDITS_TYPE}"


def reference_apply_edits(text, edits):
    for start, length, replacement in edits:
        text = text[:start] + replacement + text[start + length :]
    return text


@pytest.mark.parametrize("leaf_words", [1, 4])
def test_incremental_counts_across_persisted_edit_batches_match_full_recount(
    frame, tokenizer, expected_ids, leaf_words
):
    rng = random.Random(leaf_words)

    def random_text(length_limit):
        return "".join(
            rng.choices(EDGE_CASE_CHARS + "'ll  ", k=rng.randrange(length_limit))
        )

    def random_edits():
        sizes = rng.choices([1, 3, 40], k=rng.randrange(6))
        return [
            (rng.randrange(60), rng.choice([0, 1, 2, 30]), random_text(size))
            for size in sizes
        ]

    cases = [(random_text(70), random_edits(), random_edits()) for _ in range(1_500)]
    docs = index_tokens(
        frame(f"{EDITED_TEXT_SCHEMA}, later {EDITS_TYPE}", cases),
        tokenizer,
        leaf_words=leaf_words,
    )
    docs = spill(
        apply_edits(
            docs.withColumn("original", F.col("text")), tokenizer, leaf_words=leaf_words
        )
    )
    results = apply_edits(
        docs, tokenizer, edits_column="later", leaf_words=leaf_words
    ).collect()
    assert len(results) == len(cases)
    for row in results:
        assert row.text == reference_apply_edits(row.original, row.edits + row.later)
        assert (row.n_tokens, row.token_tree.chars[1]) == (
            len(expected_ids(row.text)),
            len(row.text),
        )
        for nodes in row.token_tree:
            assert all(
                nodes[i] == nodes[2 * i] + nodes[2 * i + 1]
                for i in range(1, len(nodes) // 2)
            )


def test_edit_in_long_text_reencodes_only_a_small_span(frame, tokenizer, expected_ids):
    text = " ".join(random_words(random.Random(0), 100_000))
    edits = [(300_000, 5, "new words")]
    indexed_df = index_tokens(
        frame(EDITED_TEXT_SCHEMA, [(text, edits)]), tokenizer
    ).withColumn("before", F.col("n_tokens"))
    [row] = (
        apply_edits(indexed_df, tokenizer)
        .select("before", "n_tokens", "reencoded_chars")
        .collect()
    )
    assert row[:2] == (
        len(expected_ids(text)),
        len(expected_ids(reference_apply_edits(text, edits))),
    )
    assert 0 < row.reencoded_chars < 500


def test_handles_edge_case_rows(frame, tokenizer):
    cases = [
        (None, None, None, 0),
        (None, [(5, 5, "a b")], "a b", 2),
        ("", [], "", 0),
        ("a b", [None, (None, 1, "x"), (1, None, None)], "a b", 2),
        ("a b", [(-2, 3, "c"), (99, -4, " d")], "c b d", 3),
        ("a b", [(0, 99, "")], "", 0),
        ("a b", [(0, 99, "")], "", 0),
    ]
    docs = frame(EDITED_TEXT_SCHEMA, [case[:2] for case in cases]).withColumns(
        {"n_tokens": F.lit("x"), "token_tree": F.lit(1)}
    )
    result_df = apply_edits(index_tokens(docs, tokenizer), tokenizer)
    assert rows(result_df.select("text", "n_tokens")) == [case[2:] for case in cases]
    assert (
        rows(
            apply_edits(
                index_tokens(frame(EDITED_TEXT_SCHEMA, []), tokenizer), tokenizer
            )
        )
        == []
    )


def test_rejects_stale_token_tree(frame, tokenizer):
    indexed_df = index_tokens(frame(EDITED_TEXT_SCHEMA, [("a b", [])]), tokenizer)
    with pytest.raises(Exception, match="does not belong"):
        apply_edits(
            indexed_df.withColumn("text", F.lit("changed elsewhere")), tokenizer
        ).collect()

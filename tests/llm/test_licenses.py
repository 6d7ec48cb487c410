import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.license_notices import TEMPLATES
from sparkmart.llm.licenses import containment_join, scan_licenses
from tests.compare import assert_rows, rows
from tests.llm.corpus import DOCS_SCHEMA


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "1"])
def test_containment_join_matches_brute_force(frame, threshold):
    rng = random.Random(0)

    def random_token_set(max_size):
        return set(
            rng.choices(range(30), weights=range(1, 31), k=rng.randint(3, max_size))
        )

    templates = [("all", set(range(30)))] + [
        (f"t{k}", random_token_set(12)) for k in range(25)
    ]
    blocks = [random_token_set(50) for _ in range(400)]
    scores = [
        (i, label, Fraction(len(b & t), len(t)))
        for i, b in enumerate(blocks)
        for label, t in templates
    ]
    blocks_df = frame("row int, tokens array<int>", list(enumerate(map(list, blocks))))
    expected = [
        (i, label, float(score))
        for i, label, score in scores
        if score >= Fraction(threshold)
    ]
    assert_rows(containment_join(blocks_df, templates, Fraction(threshold)), expected)


def test_detects_modified_line_wrapped_notice_at_any_offset(frame):
    notice = (
        dict(TEMPLATES)["bsd"]
        .replace("binary", "compiled")
        .replace(", ", ",\n * ")
        .upper()
    )
    result_df = scan_licenses(
        frame(
            DOCS_SCHEMA, [(k, f"{'filler ' * k}{notice} and more") for k in range(70)]
        )
    )
    assert [row.notices for row in result_df.collect()] == [[("bsd", 18 / 20)]] * 70


def test_ignores_scattered_or_reordered_words(frame):
    words = dict(TEMPLATES)["bsd"].split()
    scattered = (" filler" * 70 + " ").join(
        " ".join(words[i : i + 8]) for i in (0, 7, 14)
    )
    texts = [
        scattered,
        " ".join(reversed(words)),
        "All rights",
        "reserved",
        "MIT",
        "License",
    ]
    result_df = scan_licenses(frame(DOCS_SCHEMA, list(enumerate(texts))).coalesce(1))
    assert rows(result_df.select("mentions", "notices")) == [([], [])] * len(texts)


def test_handles_edge_case_rows(frame):
    mit_matches = [(3, "mit")], [("mit", 1.0)]
    cases = [
        (1, None, 0, [], []),
        (2, "", 0, [], []),
        (
            3,
            "MIT_license, mit-LICENSE; émit license Apache\nLicense",
            8,
            [(0, "mit"), (2, "mit"), (6, "apache")],
            [],
        ),
        (
            4,
            "word " * 200_000 + "All rights reserved",
            200_003,
            [],
            [("all-rights-reserved", 1.0)],
        ),
        (5, "Released under the MIT License", 5, *mit_matches),
        (5, "Released under the MIT License", 5, *mit_matches),
        (5, "Licensed under CC BY-NC 4.0.", 7, [], [("cc-by-nc", 1.0)]),
        (None, "Released under the MIT License", 5, *mit_matches),
    ]
    docs = frame(DOCS_SCHEMA, [case[:2] for case in cases]).withColumns(
        dict.fromkeys(["row", "notices"], F.lit("x"))
    )
    result_df = scan_licenses(docs).orderBy(F.asc_nulls_last("doc_id"), "n_words")
    assert rows(result_df) == [(doc_id, *expected) for doc_id, _, *expected in cases]


def test_handles_empty_inputs_and_rejects_short_templates(frame):
    assert rows(scan_licenses(frame(DOCS_SCHEMA, []))) == []
    assert rows(
        scan_licenses(
            frame(DOCS_SCHEMA, [(1, "MIT License")]), templates=[], phrases=[]
        )
    ) == [(1, 2, [], [])]
    with pytest.raises(ValueError):
        scan_licenses(frame(DOCS_SCHEMA, []), templates=[("short", "word")])

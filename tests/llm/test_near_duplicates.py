import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmart.llm import tiles
from sparkmart.llm.minhash import SignatureScheme, compute_shingle_sets
from sparkmart.llm.near_duplicates import drop_near_duplicates, near_duplicates
from sparkmart.llm.tiles import (
    assign_block,
    label_components_by_min_id,
    map_tiles,
    find_spanning_edges,
)
from sparkmart.runtime.scratch import Scratch
from tests.compare import assert_rows, rows
from tests.llm.corpus import DOCS_SCHEMA, random_words, reference_connected_components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicates(texts):
    sets = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return [
        (i, len(sets[i]), min_id, i == min_id)
        for i, min_id in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=5
    )
)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashed = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets(pa.array(["skipped", *texts])[1:], 5)
    ]
    reference = list(map(shingles, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


@pytest.mark.parametrize(
    "scheme",
    [SignatureScheme(), SignatureScheme(4, 7, 2, bits=16), SignatureScheme(9, 3, 0)],
)
def test_signatures_within_max_distance_always_share_a_bucket_key(scheme):
    rng = np.random.default_rng(0)
    original = scheme.sign([rng.integers(2**63, size=50).astype(np.uint64)])
    worst_case_positions = [
        i for i in range(scheme.length) if i % scheme.chunk_size <= scheme.chunk_errors
    ]

    def flip_and_compare(positions):
        mutated = original.copy()
        mutated[0, positions] ^= 1
        return (scheme.keys(mutated) == scheme.keys(original)).any(), scheme.close(
            mutated, original
        )[0]

    assert flip_and_compare(worst_case_positions) == (False, False)
    assert all(
        flip_and_compare(np.delete(worst_case_positions, i)) == (True, True)
        for i in range(len(worst_case_positions))
    )
    assert all(
        flip_and_compare(rng.permutation(scheme.length)[: scheme.max_distance])[0]
        for _ in range(200)
    )


def test_signatures_estimate_similarity_without_bias():
    rng = np.random.default_rng(1)
    scheme = SignatureScheme()
    unions = rng.integers(2**63, size=(2_000, 80)).astype(np.uint64)
    distances = (
        scheme.sign(list(unions[:, :70])) != scheme.sign(list(unions[:, 10:]))
    ).sum(axis=1)
    assert distances.mean() == pytest.approx(120 * 0.25, abs=0.4)
    assert distances.std() == pytest.approx((120 * 0.25 * 0.75) ** 0.5, abs=0.3)


def test_clusters_chains_and_shared_passages_match_brute_force(frame):
    rng = random.Random(0)
    base, passage, chain_words = (random_words(rng, count) for count in (120, 60, 400))
    cluster = [
        [
            random_words(rng, 1)[0] if rng.random() < rate / 2_000 else word
            for word in base
        ]
        for rate in range(120)
    ]
    shared_passage_docs = [passage + random_words(rng, 30) for _ in range(40)]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    boundary_words = random_words(rng, 105)
    boundary_docs = [
        boundary_words[:79],
        boundary_words[:104],
        base[:7],
        base[:8],
        base[:10],
    ]
    texts = [
        " ".join(words)
        for words in cluster
        + shared_passage_docs
        + chain
        + boundary_docs
        + [base] * 100
    ]
    rng.shuffle(texts)
    assert_rows(
        near_duplicates(frame(DOCS_SCHEMA, list(enumerate(texts))), block_rows=32),
        brute_force_duplicates(texts),
    )


def test_finds_duplicates_in_bucket_skewed_by_boilerplate(frame):
    class SingleBucketScheme(SignatureScheme):
        def keys(self, signatures):
            return np.zeros((len(signatures), 1), np.int64)

    rng = random.Random(2)
    boilerplate = random_words(rng, 30)
    originals = [boilerplate + random_words(rng, 74) for _ in range(150)]
    texts = [
        " ".join(words)
        for words in originals
        + [words[: 77 + i % 5] for i, words in enumerate(originals)]
    ]
    result_df = near_duplicates(
        frame(DOCS_SCHEMA, list(enumerate(texts))),
        scheme=SingleBucketScheme(),
        block_rows=16,
    )
    assert_rows(result_df, brute_force_duplicates(texts))


@pytest.fixture
def tiled_texts(monkeypatch):
    """Record the number of text rows replicated to tiles in each text comparison step."""
    counts = []

    def map_tiles_spy(blocked_df, *args):
        if "text" in blocked_df.columns:
            counts.append(
                blocked_df.agg(
                    F.sum(F.col("meets_to") - F.col("meets_from") + 1)
                ).first()[0]
                or 0
            )
        return map_tiles(blocked_df, *args)

    monkeypatch.setattr(tiles, "map_tiles", map_tiles_spy)
    return counts


def test_templated_pages_just_below_threshold_have_linear_cost(frame, tiled_texts):
    rng = random.Random(3)
    template = random_words(rng, 124)
    pages = [template + random_words(rng, rng.randint(24, 30)) for _ in range(600)]
    boundary_docs = [
        template + random_words(rng, suffix_length)
        for suffix_length in (19, 20, 21, 22)
    ]
    texts = [
        " ".join(words)
        for words in pages + boundary_docs + [words[:-2] for words in pages[:20]]
    ]
    assert_rows(
        near_duplicates(frame(DOCS_SCHEMA, list(enumerate(texts))), block_rows=64),
        brute_force_duplicates(texts),
    )
    assert sum(tiled_texts) < 5 * len(texts)


def test_skips_regrouping_when_it_would_increase_replication(frame, tiled_texts):
    rng = random.Random(4)
    base = random_words(rng, 300)
    edit_positions = [set(rng.sample(range(300), 6)) for _ in range(160)]
    texts = [
        " ".join(f"own{n}" if i in positions else word for i, word in enumerate(base))
        for n, positions in enumerate(edit_positions)
    ]
    assert_rows(
        near_duplicates(frame(DOCS_SCHEMA, list(enumerate(texts))), block_rows=64),
        brute_force_duplicates(texts),
    )
    # The texts span 20 blocks, plus one when the largest component is assigned to separate blocks.
    adjacent_blocks, total_blocks = 3, 21
    assert sum(tiled_texts) <= (adjacent_blocks + total_blocks) * len(texts)


def test_handles_edge_case_rows(frame):
    long_doc = random_words(random.Random(1), 150_000)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One  two",
        "one\ttwo",
        "É",
        "é",
        " ".join(long_doc),
        " ".join(long_doc[:-50]),
    ]
    texts.append(" ".join(long_doc[:90_000]))
    id_edge_cases = [
        (None, "one two"),
        (4, "One  two"),
        (20, "É"),
        (20, "x"),
        (21, "x"),
    ]
    docs = frame(DOCS_SCHEMA, [*enumerate(texts), *id_edge_cases]).withColumns(
        dict.fromkeys(["id", "kept", "group"], F.lit("x"))
    )
    expected = [
        (None, 1, None, True),
        (4, 1, 4, True),
        (20, 1, 6, False),
        (20, 1, 6, False),
        (21, 1, 6, False),
    ]
    assert_rows(near_duplicates(docs), brute_force_duplicates(texts) + expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    docs = [
        ("a", 1, "x y"),
        ("a", 1, "x y"),
        ("b", 2, "X y"),
        ("c", 3, None),
        ("d", None, "x y"),
    ]
    deduplicated_df = drop_near_duplicates(
        frame("count string, doc_id int, text string", docs)
    )
    assert_rows(deduplicated_df, [docs[0], docs[3], docs[4]])


def test_empty_input_returns_no_rows(frame):
    assert rows(near_duplicates(frame(DOCS_SCHEMA, []))) == []


def test_finds_isolated_edges_between_distant_blocks(spark):
    def make_edge_predicate(batch):
        ids = batch["id"].to_numpy()
        return lambda left, right: (ids[left] + ids[right] == 99) | (
            np.maximum(ids[left], ids[right]) < 20
        )

    members_df = spark.range(100).select(
        "id", F.lit(0).alias("group"), F.lit(1 / 8).alias("load")
    )
    with Scratch() as scratch:
        components_df = label_components_by_min_id(
            find_spanning_edges(
                members_df, spark.range(100), make_edge_predicate, scratch
            )
        )
    assert_rows(
        components_df, [(i, min(i, 99 - i) if 20 <= i < 80 else 0) for i in range(100)]
    )


def test_large_group_is_processed_in_small_complete_tiles(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    blocked_df = spark.range(1_000).select(
        "id", F.lit(0), assign_block(F.lit(10)), F.lit(0), F.lit(9), F.lit(10)
    )
    blocked_df = blocked_df.toDF(
        "id", "group", "block", "meets_from", "meets_to", "band"
    )
    tile_sizes = rows(
        map_tiles(
            blocked_df,
            lambda _, bounds: pa.record_batch([np.diff(bounds)], ["n"]),
            "n bigint",
        )
    )
    assert (
        len(tile_sizes) == 55
        and max(tile_sizes) < (260,)
        and sum(n for (n,) in tile_sizes) == 10_000
    )

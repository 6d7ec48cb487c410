"""License notice detection using an exact set-similarity join between text blocks and templates.

Uses the filters from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection",
2008, adapted from Jaccard similarity to containment.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import quoted
from sparkmart.llm.arrays import (
    ALPHANUMERIC,
    Words,
    distinct,
    make_binary_array,
    make_list_array,
    lengths_to_offsets,
    run_offsets,
    sliced_udf,
    make_struct_array,
)
from sparkmart.llm.license_notices import PHRASES, TEMPLATES
from sparkmart.runtime.actions import create_literal_df
from sparkmart.runtime.scratch import spill

MAX_TEMPLATE_WORDS = 1_000_000

_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")


def scan_licenses(
    docs: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    containment: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan for licenses and return the id, ``n_words``, ``mentions`` and ``notices`` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. ``mentions`` lists
    ``(word, label)`` for every exact phrase match, where ``word`` is its word offset. ``notices`` lists
    ``(label, containment)`` with the highest score for each label, provided that some block contains at least
    the ``containment`` fraction of one of its templates. Templates and blocks are sets of word bigrams. Blocks
    are twice as long as the longest template and overlap by half, so a notice always fits within one block,
    regardless of line wrapping.

    Each text is scanned once in full and is never shuffled. Null and empty texts yield zero words and empty
    lists. Rows are processed independently, even if their ids are null or duplicated. Other columns are
    ignored. Empty input produces empty output.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    extractor = _LicenseFeatureExtractor(templates, phrases)
    schema = "n_words bigint, mentions array<struct<word: bigint, label: string>>, blocks array<array<int>>"
    features = sliced_udf(extractor.read, schema)(quoted(text_column))
    scanned = (
        docs.select(quoted(id_column), features)
        .toDF("id", "scan")
        .select("id", "scan.*")
    )
    scanned = spill(scanned.withColumn("row", F.monotonically_increasing_id()))

    blocks = scanned.select("row", F.explode("blocks").alias("tokens"))
    matches = containment_join(
        blocks, extractor.template_sets, Fraction(str(containment))
    )
    best_matches = matches.groupBy("row", "label").agg(
        F.max("containment").alias("containment")
    )
    notices = best_matches.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("label", "containment"))).alias("notices")
    )
    result = scanned.join(notices, "row", "left").select(
        "id", "n_words", "mentions", F.coalesce("notices", F.array())
    )
    return result.toDF(id_column, "n_words", "mentions", "notices")


def containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, set[int]]], threshold: Fraction
) -> DataFrame:
    """Return ``row``, ``label`` and ``containment`` for each block-template pair that meets ``threshold``.

    Containment is the fraction of a template's tokens found in the block. ``blocks`` has the columns ``row``
    and ``tokens``, the block's distinct token ids that occur in any template. All token sets are sorted by
    block frequency across the whole input, rarest first.
    """
    spark = blocks.sparkSession
    frequency = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    n_tokens = max((max(tokens) + 1 for _, tokens in templates), default=1)
    rank = np.argsort(
        np.argsort(
            [frequency.get(token, 0) for token in range(n_tokens)], kind="stable"
        )
    )
    ranked_templates = [
        (label, sorted(rank[list(tokens)].tolist())) for label, tokens in templates
    ]
    templates_df = create_literal_df(
        spark,
        [
            (k, label, tokens, math.ceil(threshold * len(tokens)))
            for k, (label, tokens) in enumerate(ranked_templates)
        ],
        "template int, label string, wanted array<int>, needed int",
    )

    # Prefix filter: a block with none of a template's rarest tokens cannot reach the required overlap.
    prefix = F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1)
    prefix_index = templates_df.select(
        "template", "needed", F.explode(prefix).alias("token")
    )
    min_overlap = min(
        (math.ceil(threshold * len(tokens)) for _, tokens in templates), default=1
    )
    rank_lookup = _constant_array(rank)
    ranked_tokens = F.sort_array(
        F.transform("tokens", lambda token: rank_lookup[token])
    )
    # Length filter: drop blocks with fewer tokens than the minimum required overlap.
    blocks = blocks.filter(F.size("tokens") >= min_overlap).select(
        "row", ranked_tokens.alias("tokens")
    )
    block_prefix = F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
    probes = blocks.select(
        "row", "tokens", F.posexplode(block_prefix).alias("position", "token")
    )
    # Positional filter: enough tokens must remain from the matched position to reach the required overlap.
    candidates = probes.join(F.broadcast(prefix_index), "token").filter(
        F.size("tokens") - F.col("position") >= F.col("needed")
    )

    # Emit each pair only for its first shared token to avoid duplicates.
    shared_tokens = F.array_intersect("tokens", "wanted")
    verified = candidates.drop("needed").join(F.broadcast(templates_df), "template")
    verified = verified.filter(
        (F.get(shared_tokens, 0) == F.col("token"))
        & (F.size(shared_tokens) >= F.col("needed"))
    )
    return verified.select(
        "row", "label", (F.size(shared_tokens) / F.size("wanted")).alias("containment")
    )


def _constant_array(values: np.ndarray) -> Column:
    """Build an integer array of any length from a single string literal that Spark constant-folds."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


class _LicenseFeatureExtractor:
    """Extracts phrase matches and per-block template tokens from texts. A token is the id of a word bigram."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], phrases: Sequence[tuple[str, str]]
    ) -> None:
        word_to_id: dict[bytes, int] = {}

        def encode_words(text: str) -> list[int]:
            return [
                word_to_id.setdefault(word, len(word_to_id))
                for word in _WORD_PATTERN.findall(text.encode().lower())
            ]

        self.phrases = [(label, encode_words(text)) for label, text in phrases]
        template_bigrams = [
            (label, [a << 32 | b for a, b in pairwise(encode_words(text))])
            for label, text in templates
        ]
        if not all(items for _, items in [*self.phrases, *template_bigrams]):
            raise ValueError("a phrase needs one word at least, and a template two")
        if sum(len(bigrams) for _, bigrams in template_bigrams) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"templates are broadcast; scan with at most {MAX_TEMPLATE_WORDS} words of them at a time"
            )
        self.words = pa.array(word_to_id.keys(), pa.large_binary())
        self.pairs = distinct(
            np.array(
                [bigram for _, bigrams in template_bigrams for bigram in bigrams],
                np.int64,
            )
        )
        self.template_sets = [
            (label, set(self.pairs.searchsorted(bigrams).tolist()))
            for label, bigrams in template_bigrams
        ]
        self.stride = max((len(bigrams) for _, bigrams in template_bigrams), default=1)

    def read(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC)
        word_ids = (
            pc.index_in(make_binary_array(words.data, words.bounds), self.words)
            .fill_null(-1)
            .to_numpy()
        )
        # Append an out-of-vocabulary sentinel to each text so bigrams and phrases cannot span two texts.
        word_ids = np.insert(word_ids.astype(np.int64), words.firsts[1:], -1)
        text_offsets = words.firsts + np.arange(len(words.firsts))
        mentions = self._mentions(word_ids, text_offsets)
        blocks = self._blocks(word_ids, text_offsets)
        return make_struct_array(
            n_words=np.diff(words.firsts), mentions=mentions, blocks=blocks
        )

    def _mentions(self, word_ids: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
        matches = []
        for label, (first_word, *remaining_words) in self.phrases:
            starts = np.flatnonzero(word_ids == first_word)
            for offset, word in enumerate(remaining_words, 1):
                starts = starts[word_ids[starts + offset] == word]
            matches += [(start, label) for start in starts.tolist()]
        matches.sort()
        starts, labels = np.array([start for start, _ in matches], np.int64), [
            label for _, label in matches
        ]
        word = starts - text_offsets[text_offsets.searchsorted(starts, "right") - 1]
        return make_list_array(
            starts.searchsorted(text_offsets),
            make_struct_array(word=word, label=pa.array(labels, pa.string())),
        )

    def _blocks(self, word_ids: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
        """Return the token sets of each text's blocks, omitting empty sets."""
        bigrams = word_ids[:-1] << 32 | word_ids[1:]
        starts = np.flatnonzero(bigrams >= 0)
        starts = starts[np.isin(bigrams[starts], self.pairs)]
        text_indices = text_offsets.searchsorted(starts, "right") - 1
        block_offsets = lengths_to_offsets(np.diff(text_offsets) // self.stride + 1)
        stride_indices = (starts - text_offsets[text_indices]) // self.stride
        block_ids = block_offsets[text_indices] + np.stack(
            [stride_indices, np.maximum(stride_indices - 1, 0)]
        )
        entries = distinct(
            (block_ids << 32 | self.pairs.searchsorted(bigrams[starts])).ravel()
        )
        bounds = run_offsets(entries >> 32)
        return make_list_array(
            (entries[bounds[:-1]] >> 32).searchsorted(block_offsets),
            make_list_array(bounds, entries.astype(np.int32)),
        )

"""Synthetic text and reference implementations for the LLM operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import tiktoken

from sparkmart.llm.bpe import read_ranks

DOCS_SCHEMA = "doc_id bigint, text string"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters that exercise the split pattern: contractions, whitespace variants, digits, marks and non-Latin scripts.
EDGE_CASE_CHARS = "''  \n\tstrevmldST09.!\x00\x1c\x85\xa0\u2003\u0301é²中😀\U00011de0"


def tiktoken_encoding() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""URL allowlist and blocklist filtering by longest matching rule."""

from __future__ import annotations

import pickle
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import quoted

MAX_TRIE_BYTES = 32 << 20

_SEGMENT_PATTERN = re.compile(r"[^/]*/|[^/]+")

# Trie nodes are dictionaries. Host labels and path segments are strings, so they cannot collide with these keys.
_PATHS, _RULE = 0, 1

# Field order sets precedence: matching rules are compared field by field and the maximum is selected.
_MATCH_SCHEMA = "struct<length: int, blocks: boolean, rule: string>"


def filter_urls(
    pages: DataFrame,
    *,
    allow: Iterable[str] = (),
    block: Iterable[str] = (),
    default: str = "allow",
    url_column: str = "url",
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` (``default`` if no rule matches).

    A rule is a host with an optional path prefix, like ``example.net/en/``. It matches that host and its
    subdomains, ignoring ASCII case; paths are case-sensitive. The longest rule takes precedence. Ties go to
    block rules, and then to the rule that sorts last.

    The rules are broadcast as a trie over reversed host labels and path segments, so the cost per URL is
    independent of the number of rules and no shuffle is needed. A rule list that exceeds ``max_trie_bytes``
    is split into several tries, which are searched sequentially.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, port included, and the path from
    there to the next ``?`` or ``#``. Both are empty for a null URL or one without ``://``. URLs are not
    truncated, duplicate rows get identical verdicts, and empty input produces empty output.
    """
    if default not in ("allow", "block"):
        raise ValueError("default must be 'allow' or 'block'")
    url = F.coalesce(quoted(url_column), F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rules = [*((rule, False) for rule in allow), *((rule, True) for rule in block)]
    matches = [
        _make_matcher_udf(pages, trie)(host, path)
        for trie in _build_tries(rules, max_trie_bytes)
    ]
    best_match = F.array_max(F.array(matches))
    verdict = (
        F.when(best_match["blocks"], "block")
        .when(~best_match["blocks"], "allow")
        .otherwise(default)
    )
    return pages.withColumns(
        {"host": host, "path": path, "rule": best_match["rule"], "verdict": verdict}
    )


def _build_tries(rules: list[tuple[str, bool]], max_bytes: int) -> Iterator[dict]:
    trie = {}
    for rule, is_block_rule in rules:
        host, slash, path = rule.partition("/")
        if not host:
            raise ValueError(f"the rule {rule!r} has no host")
        node = trie
        for key in (
            *reversed(host.encode().lower().decode().split(".")),
            _PATHS,
            *_SEGMENT_PATTERN.findall(slash + path),
        ):
            node = node.setdefault(key, {})
        node[_RULE] = max(node.get(_RULE, ()), (len(rule), is_block_rule, rule))
    if len(rules) <= 1 or len(pickle.dumps(trie)) <= max_bytes:
        yield trie
    else:
        yield from _build_tries(rules[::2], max_bytes)
        yield from _build_tries(rules[1::2], max_bytes)


def _make_matcher_udf(pages: DataFrame, trie: dict):
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)
    match_type = pa.struct(
        {"length": pa.int32(), "blocks": pa.bool_(), "rule": pa.string()}
    )

    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(_iter_matching_rules(broadcast_trie.value, *url), default=None)
                for url in urls
            ],
            match_type,
        )

    return F.arrow_udf(find_longest_match, _MATCH_SCHEMA)


def _iter_matching_rules(node: dict, host: str, path: str) -> Iterator[tuple]:
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        if _PATHS in node:
            yield from (
                path_node[_RULE]
                for path_node in _iter_prefix_nodes(node[_PATHS], path)
                if _RULE in path_node
            )


def _iter_prefix_nodes(node: dict, path: str) -> Iterator[dict]:
    """Yield the trie nodes whose path is a prefix of ``path``. A rule may end in the middle of a segment."""
    yield node
    for segment in _SEGMENT_PATTERN.findall(path):
        candidates = (
            node
            if len(node) < len(segment)
            else (segment[:size] for size in range(1, len(segment) + 1))
        )
        yield from (
            node[key]
            for key in candidates
            if isinstance(key, str) and key in node and segment.startswith(key)
        )
        if (node := node.get(segment)) is None:
            return

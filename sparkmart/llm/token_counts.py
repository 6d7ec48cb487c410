"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of its pre-tokens, and whose nodes hold the
character and token counts of their subtrees. An edit locates its leaves by descending the character sums.
Only those leaves are re-split and re-encoded, and the deltas are propagated up to the root.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import quoted
from sparkmart.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    local_indices,
    sliced_udf,
    make_struct_array,
)
from sparkmart.llm.bpe import REPLAY_BYTES, Tokenizer
from sparkmart.llm.merge_replay import EncodedWords
from sparkmart.llm.pre_tokens import LOOKAHEAD, OUTLINE_PATTERN, outline

LEAF_WORDS = 32

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_EDIT_SLICE_BYTES = 4 << 20


def index_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_column: str = "text",
    leaf_words: int = LEAF_WORDS,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree``, which can be stored with the text. A leaf has ``leaf_words`` pre-tokens.

    Long texts are not truncated; null and empty texts have zero tokens. Duplicate rows get identical trees,
    and empty input produces empty output.
    """

    def index_batch(texts: pa.Array) -> pa.Array:
        words, word_counts = tokenizer.encode_words(texts)
        n_leaves = -(-word_counts // leaf_words)
        word_offsets = lengths_to_offsets(word_counts)
        leaf_starts = np.append(
            np.repeat(word_offsets[:-1], n_leaves)
            + local_indices(n_leaves) * leaf_words,
            word_offsets[-1],
        )
        char_counts = np.diff(words.chars_before(leaf_starts))
        token_counts = np.diff(words.tokens_before(leaf_starts))
        return make_struct_array(
            chars=make_list_array(*build_sum_trees(char_counts, n_leaves)),
            tokens=make_list_array(*build_sum_trees(token_counts, n_leaves)),
        )

    tree = sliced_udf(index_batch, _TREE_SCHEMA, REPLAY_BYTES)(quoted(text_column))
    return docs.withColumns(
        {"n_tokens": tree["tokens"][1].cast("bigint"), "token_tree": tree}
    )


def apply_edits(
    indexed_docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_column: str = "text",
    edits_column: str = "edits",
    leaf_words: int = LEAF_WORDS,
) -> DataFrame:
    """Edit indexed documents: update the text, ``token_tree`` and ``n_tokens``, and add ``reencoded_chars``.

    ``edits_column`` is an array of ``(start, length, replacement)``. Positions are zero-based character offsets
    into the text after all earlier edits, so edits may be adjacent or overlap. The counts match a full
    re-encoding of the edited texts, and the result can be edited again.

    Ranges are clipped to the text. A null list, edit or start is a no-op; a null length is treated as 0, and a
    null replacement or text as empty. A null text that is not edited stays null.
    """

    def edit_batch(rows: pa.StructArray) -> pa.Array:
        texts, trees, edits = rows.flatten()
        buffers = [
            _EditBuffer(text, tree, tokenizer.stand_ins, leaf_words)
            for text, tree in zip(texts.to_pylist(), trees)
        ]
        for buffer, doc_edits in zip(buffers, edits.to_pylist()):
            for edit in doc_edits or ():
                if edit and edit["start"] is not None:
                    buffer.edit(
                        edit["start"], edit["length"] or 0, edit["replacement"] or ""
                    )
        stale_leaves = [
            (buffer, leaf, words)
            for buffer in buffers
            for leaf, words in buffer.stale.items()
        ]
        stale_words = pa.array(
            [word for *_, words in stale_leaves for word in words], pa.large_binary()
        )
        word_offsets = lengths_to_offsets([len(words) for *_, words in stale_leaves])
        token_counts = np.diff(
            EncodedWords.of([stale_words], tokenizer.vocabulary).tokens_before(
                word_offsets
            )
        )
        for (buffer, leaf, _), n_tokens in zip(stale_leaves, token_counts.tolist()):
            buffer.tokens.set(leaf, n_tokens)
        return make_struct_array(
            text=pa.array([buffer.text for buffer in buffers], pa.string()),
            tree=_make_tree_struct(
                [buffer.chars for buffer in buffers],
                [buffer.tokens for buffer in buffers],
            ),
            reencoded=pa.array(
                [sum(map(buffer.chars.get, buffer.stale)) for buffer in buffers],
                pa.int64(),
            ),
        )

    schema = f"text string, tree {_TREE_SCHEMA}, reencoded bigint"
    edit_udf = sliced_udf(
        edit_batch,
        schema,
        _EDIT_SLICE_BYTES,
        lambda rows: pc.binary_length(rows.field(0)),
    )
    result = edit_udf(F.struct(quoted(text_column), "token_tree", quoted(edits_column)))
    return indexed_docs.withColumns(
        {
            text_column: result["text"],
            "token_tree": result["tree"],
            "n_tokens": result["tree"]["tokens"][1].cast("bigint"),
            "reencoded_chars": result["reencoded"],
        }
    )


def build_sum_trees(
    leaves: np.ndarray, n_leaves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build sum trees over consecutive runs of leaves, one level at a time, and return their offsets and nodes."""
    widths = 1 << np.frexp(np.maximum(n_leaves - 1, 0))[1]
    offsets = lengths_to_offsets(2 * widths)
    nodes = np.zeros(offsets[-1], np.int32)
    nodes[np.repeat(offsets[:-1] + widths, n_leaves) + local_indices(n_leaves)] = leaves
    while (widths := widths // 2).any():
        tree_start = np.repeat(offsets[:-1], widths)
        node = np.repeat(widths, widths) + local_indices(widths)
        nodes[tree_start + node] = (
            nodes[tree_start + 2 * node] + nodes[tree_start + 2 * node + 1]
        )
    return offsets, nodes


class SumTree:
    """An array-backed segment tree: node 1 is the root, and node ``k`` is the sum of ``2k`` and ``2k + 1``."""

    def __init__(self, nodes: np.ndarray) -> None:
        # Indexing a memoryview returns plain integers and is much faster than scalar access to a NumPy array.
        self.nodes = memoryview(nodes)
        self.n_leaves = len(nodes) // 2

    def get(self, leaf: int) -> int:
        return self.nodes[self.n_leaves + leaf]

    def set(self, leaf: int, value: int) -> None:
        node = self.n_leaves + leaf
        delta = value - self.get(leaf)
        while node and delta:
            self.nodes[node] += delta
            node //= 2

    def find(self, position: int) -> tuple[int, int]:
        """Return the leaf that contains ``position`` and the sum of the preceding leaves."""
        node, prefix_sum = 1, 0
        while node < self.n_leaves:
            node *= 2
            if self.nodes[node + 1] and position >= prefix_sum + self.nodes[node]:
                node, prefix_sum = node + 1, prefix_sum + self.nodes[node]
        return node - self.n_leaves, prefix_sum

    def rearranged(self, leaf_indices: np.ndarray) -> SumTree:
        """Return a new tree built from the leaves at ``leaf_indices``; an index of -1 inserts an empty leaf."""
        leaves = np.append(self.nodes[self.n_leaves :], 0)[leaf_indices]
        return SumTree(build_sum_trees(leaves, np.array([len(leaves)]))[1])


class _EditBuffer:
    """A document being edited. ``stale`` maps each leaf with an outdated token count to its pre-tokens."""

    def __init__(
        self,
        text: str | None,
        tree: pa.StructScalar,
        char_map: np.ndarray,
        leaf_words: int,
    ) -> None:
        if not tree.is_valid or tree["chars"][1].as_py() != len(text or ""):
            raise ValueError(
                "a token_tree does not belong to its text; index the documents again"
            )
        self.chars, self.tokens = (
            SumTree(tree[name].values.to_numpy().copy()) for name in ("chars", "tokens")
        )
        self.text = text
        self.outline = outline(text or "", char_map)
        self.stand_ins = char_map
        self.leaf_words = leaf_words
        self.stale: dict[int, list[str]] = {}

    def edit(self, start: int, length: int, replacement: str) -> None:
        old_text = self.text or ""
        start, end = (
            min(max(position, 0), len(old_text))
            for position in (start, start + max(length, 0))
        )
        self.text = old_text[:start] + replacement + old_text[end:]
        self.outline = (
            self.outline[:start]
            + outline(replacement, self.stand_ins)
            + self.outline[end:]
        )
        length_delta = len(self.text) - len(old_text)

        # Re-split from a leaf boundary that the edit cannot affect, until a pre-token ends on an old leaf boundary.
        first_leaf, scan_start = self.chars.find(max(start - LOOKAHEAD, 0))
        last_leaf = first_leaf
        old_leaf_end = scan_start + self.chars.get(first_leaf)
        words = []
        for match in OUTLINE_PATTERN.finditer(self.outline, scan_start):
            words.append(self.text[match.start() : match.end()])
            old_position = match.end() - length_delta
            while old_leaf_end < old_position or old_leaf_end < end:
                last_leaf += 1
                old_leaf_end += self.chars.get(last_leaf)
            if old_leaf_end == old_position:
                break
        else:
            last_leaf = self.chars.n_leaves - 1
        self._refill(first_leaf, last_leaf + 1, words)

    def _refill(self, start: int, stop: int, words: list[str]) -> None:
        """Distribute pre-tokens evenly over a leaf range, adding leaves if any would exceed ``2 * leaf_words``."""
        if len(words) > 2 * self.leaf_words * (stop - start):
            non_empty = np.flatnonzero(self.chars.nodes[self.chars.n_leaves :])
            n_new_leaves = len(words) // self.leaf_words
            leaf_indices = np.concatenate(
                [
                    non_empty[non_empty < start],
                    np.full(n_new_leaves, -1),
                    non_empty[non_empty >= stop],
                ]
            )
            self.chars, self.tokens = self.chars.rearranged(
                leaf_indices
            ), self.tokens.rearranged(leaf_indices)
            self.stale = {
                leaf: self.stale[old_leaf]
                for leaf, old_leaf in enumerate(leaf_indices.tolist())
                if old_leaf in self.stale
            }
            start = int(np.count_nonzero(non_empty < start))
            stop = start + n_new_leaves
        leaf_size = -(-len(words) // (stop - start))
        for k, leaf in enumerate(range(start, stop)):
            self.stale[leaf] = words[k * leaf_size : (k + 1) * leaf_size]
            self.chars.set(leaf, sum(map(len, self.stale[leaf])))


def _make_tree_struct(
    chars: Sequence[SumTree], tokens: Sequence[SumTree]
) -> pa.StructArray:
    offsets = lengths_to_offsets([len(tree.nodes) for tree in chars])
    chars, tokens = (
        make_list_array(offsets, np.concatenate([tree.nodes for tree in trees]))
        for trees in (chars, tokens)
    )
    return make_struct_array(chars=chars, tokens=tokens)

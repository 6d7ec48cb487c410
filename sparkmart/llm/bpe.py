"""Byte-level BPE encoding and decoding with a rank file in tiktoken's format."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.columns import quoted
from sparkmart.llm.arrays import (
    make_binary_array,
    make_list_array,
    lengths_to_offsets,
    sliced_udf,
    slices,
    make_struct_array,
    to_bytes,
)
from sparkmart.llm.merge_replay import EncodedWords, Vocabulary
from sparkmart.llm.pre_tokens import split_texts, build_ascii_substitution_table

RANK_FILE = "byte_bpe_50k.tiktoken"
REPLAY_BYTES = 8 << 20

_DECODE_BATCH_SIZE = 1 << 19


class Tokenizer(NamedTuple):
    """A broadcast vocabulary and Unicode substitution table, whose sizes are independent of the corpus."""

    shared: Broadcast

    @property
    def stand_ins(self) -> np.ndarray:
        return self.shared.value[0]

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(*self.shared.value[1:])

    def encode_words(self, texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
        """Return the encoded pre-tokens of all texts and the pre-token count per text."""
        words, counts = zip(
            *(split_texts(chunk, self.stand_ins) for chunk in slices(texts))
        )
        return EncodedWords.of(words, self.vocabulary), np.concatenate(counts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, counts = self.encode_words(texts)
        word_tokens = words.tokens.take(words.numbers)
        return make_list_array(
            word_tokens.offsets.to_numpy()[lengths_to_offsets(counts)],
            word_tokens.flatten(),
        )


def read_ranks(path: str | Path | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a rank file, or set TOKENIZER_DIR to the folder that holds {RANK_FILE}"
        )
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def load_tokenizer(
    spark: SparkSession, ranks: Mapping[bytes, int] | str | Path | None = None
) -> Tokenizer:
    """Build a tokenizer from a rank mapping or rank file and broadcast it to the executors."""
    vocabulary = Vocabulary.of(
        ranks if isinstance(ranks, Mapping) else read_ranks(ranks)
    )
    return Tokenizer(
        spark.sparkContext.broadcast((build_ascii_substitution_table(), *vocabulary))
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_column: str = "text",
    replay_bytes: int = REPLAY_BYTES,
) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation or special tokens.

    Each task reads ``replay_bytes`` of text at a time, deduplicates its pre-tokens and applies the BPE
    merges to them, so no text is shuffled and frequent words cause no skew. The batch size trades
    memory for speed and does not affect results.

    Null and empty texts produce an empty list. Ties in rank are broken by merging the leftmost pair first.
    Duplicate rows get identical ids, and an empty input produces an empty output.
    """
    return docs.withColumn(
        "token_ids",
        sliced_udf(tokenizer.encode, "array<int>", replay_bytes)(quoted(text_column)),
    )


def decode(
    docs: DataFrame, tokenizer: Tokenizer, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the concatenated token bytes, which are not necessarily valid UTF-8.

    The result is null if the list is null or contains a null or unknown id, and empty if the list is empty.
    """
    decode_udf = sliced_udf(
        _make_decoder(tokenizer), "binary", _DECODE_BATCH_SIZE, pc.list_value_length
    )
    return docs.withColumn("decoded", decode_udf(quoted(ids_column)))


def encode_and_decode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_column: str = "text",
    replay_bytes: int = REPLAY_BYTES,
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single pass, for verifying that tokenization is lossless."""
    decoder = _make_decoder(tokenizer)

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        chunks = slices(token_ids, _DECODE_BATCH_SIZE, pc.list_value_length)
        return make_struct_array(
            token_ids=token_ids, decoded=pa.concat_arrays(list(map(decoder, chunks)))
        )

    result = sliced_udf(
        round_trip, "token_ids array<int>, decoded binary", replay_bytes
    )(quoted(text_column))
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def _make_decoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    ranks = tokenizer.vocabulary.ranks
    vocab_ids = pa.array(ranks.values(), pa.int64())
    tokens = pa.array(ranks.keys(), pa.binary())

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        token_bytes = tokens.take(pc.index_in(id_lists.flatten(), vocab_ids))
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        has_invalid_id = (
            np.diff(
                pc.indices_nonzero(token_bytes.is_null())
                .to_numpy()
                .searchsorted(list_offsets)
            )
            > 0
        )
        data, offsets = to_bytes(token_bytes)
        return pc.if_else(
            pc.or_(id_lists.is_null(), has_invalid_id),
            None,
            make_binary_array(data, offsets[list_offsets]),
        )

    return decode_lists

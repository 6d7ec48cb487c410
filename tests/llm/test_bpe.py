import random
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmart.llm.bpe import decode, encode, encode_and_decode
from sparkmart.llm.merge_replay import Vocabulary, replay_merges
from sparkmart.llm.pre_tokens import OUTLINE_PATTERN, outline, split_texts
from tests.compare import assert_rows, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_CHARS,
    get_executed_plan,
    random_words,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}
TEXTS = st.lists(
    st.none() | st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=30),
    min_size=1,
    max_size=8,
)


@settings(deadline=None, database=None, max_examples=150)
@given(TEXTS)
def test_token_ids_match_tiktoken(tokenizer, expected_ids, texts):
    assert tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_batch_pre_tokenization_matches_per_text_regex(tokenizer):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS + "'l ", k=rng.randrange(9)))
        for _ in range(30_000)
    ]
    outlines = (outline(text, tokenizer.stand_ins) for text in texts)
    expected = [
        [text[slice(*m.span())] for m in OUTLINE_PATTERN.finditer(s)]
        for text, s in zip(texts, outlines)
    ]
    pre_tokens, counts = split_texts(pa.array(texts), tokenizer.stand_ins)
    assert counts.tolist() == list(map(len, expected))
    assert pre_tokens.to_pylist() == [
        pre_token.encode() for matches in expected for pre_token in matches
    ]


@pytest.mark.parametrize(
    "kind, test",
    [(r"\p{L}", bytes.isalpha), (r"\p{N}", bytes.isdigit), (r"\s", bytes.isspace)],
)
def test_character_classes_match_tiktoken_for_all_code_points(tokenizer, kind, test):
    chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    class_encoding = tiktoken.Encoding(
        "kind", pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    actual = "".join(
        char
        for char, byte in zip(chars, outline(chars, tokenizer.stand_ins))
        if test(byte.to_bytes())
    )
    assert actual.encode() == bytes(class_encoding.encode_ordinary(chars))


@pytest.mark.parametrize("seed", range(30))
def test_merges_match_tiktoken_for_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}
    words = [bytes(rng.choices(b"aab", k=rng.randint(1, 24))) for _ in range(60)]
    encoding = tiktoken.Encoding(
        "shuffled", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={}
    )
    assert replay_merges(words, Vocabulary.of(ranks)).to_pylist() == [
        encoding.encode(w.decode()) for w in words
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        Vocabulary.of({b"a": 0})


def test_encode_decode_round_trips_edge_case_rows(frame, tokenizer, expected_ids):
    long_text = " ".join(random_words(random.Random(0), 100_000))
    texts = [
        None,
        "",
        "twice",
        "twice",
        "<|endoftext|>",
        long_text,
        "a" * 20_001,
        " " * 999 + "x",
        "=" * 777,
        EDGE_CASE_CHARS,
    ]
    docs = frame(DOCS_SCHEMA, [(None, text) for text in texts]).withColumns(
        {"token_ids": F.lit(0), "DECODED": F.lit(0)}
    )
    expected = [
        (None, text, expected_ids(text), (text or "").encode()) for text in texts
    ]
    assert rows(decode(encode(docs, tokenizer, replay_bytes=10), tokenizer)) == expected
    fused_df = encode_and_decode(docs.coalesce(1), tokenizer)
    assert rows(fused_df) == expected
    assert get_executed_plan(fused_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(fused_df)
    assert rows(encode_and_decode(frame(DOCS_SCHEMA, []), tokenizer)) == []


def test_decode_handles_invalid_ids_and_partial_utf8(frame, tokenizer):
    lead_byte_id = tokenizer.vocabulary.ranks[b"\xc3"]
    ids_df = frame(
        "token_ids array<bigint>",
        [None, [], [lead_byte_id], [0, 2**40], [None], [-1], [0]],
    ).coalesce(1)
    assert_rows(
        decode(ids_df, tokenizer).select("decoded"),
        zip([None, b"", b"\xc3", None, None, None, b"!"]),
    )

"""Tests for BPE decoding and the backtracking encoder, using tiktoken as the reference."""

import random

import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from prevalens.llm import bpe
from prevalens.llm.bpe_encoder import SPLIT_PATTERN, Decoder, Encoder
from prevalens.sources.tables import create_small_df
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, collect_sorted_rows

TOKEN_BOUNDARY_TEXTS = st.text(
    " \t\n\r\x1c\x85\xa0\u1680\u2003\u2028\u3000'stl1²éжの…!\0", max_size=30
)


@pytest.fixture(scope="module")
def encoder(ranks):
    return Encoder(ranks)


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        TOKEN_BOUNDARY_TEXTS | st.text(st.characters(exclude_categories=["Cn", "Cs"])),
        min_size=1,
        max_size=3,
    )
)
@example(
    ["<|endoftext|>", "a" * 3_001, " " * 777 + "x", "ab" * 999, "=" * 500 + "\n\n\n"]
)
def test_token_ids_match_tiktoken(encoder, expected_ids, texts):
    assert encoder.encode_texts([text.encode() for text in texts]).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_tiktoken_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)]
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoder = Encoder(ranks)
    for piece in (
        "".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(200)
    ):
        assert list(encoder.encode_piece(piece)) == reference.encode_ordinary(piece)


def test_megabyte_piece_and_invalid_utf8_round_trip(encoder, ranks):
    texts = [
        bytes(random.Random(0).choices(b"aeinst", k=1_000_000)),
        b"\xff\xfe broken \xe2\x80 \x80",
    ]
    assert Decoder(ranks).decode_texts(encoder.encode_texts(texts)).to_pylist() == texts


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []], ids=["odd", "no text", "empty"]
)
def test_edge_case_rows_round_trip(spark, ranks, expected_ids, rows):
    encoded = bpe.encode(documents(spark, rows), ranks)
    assert collect_sorted_rows(encoded, "doc_id", "ids") == sort_rows(
        (doc_id, expected_ids(text)) for doc_id, text in rows
    )
    decoded = collect_sorted_rows(bpe.decode(encoded, ranks), "doc_id", "decoded")
    assert decoded == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    token_ids = [[ranks[b"a"]], [], None, [None], [-1], [0, 10**6]]
    df = create_small_df(spark, enumerate(token_ids), "doc_id long, ids array<int>")
    assert [row.decoded for row in sorted(bpe.decode(df, ranks).collect())] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]

"""Shortest-path tokenization matches SentencePiece token ids and decodes to the original text."""

import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece

from riskloom.llm import jobs
from riskloom.llm.tokenization import PieceTokenizer
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    make_corpus,
    edge_case_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aabc  ▁\n\t-=é日本🙂ﬁ①Ａ\x00́　",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    " " * 9,
    "𒀀",
]


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def tokenizer(content):
    return PieceTokenizer(content)


def field(field_number: int, data: bytes) -> bytes:
    """Encode a length-delimited protobuf field, always using a three-byte varint for the length."""
    size = len(data)
    return (
        bytes(
            [field_number << 3 | 2, size & 127 | 128, size >> 7 & 127 | 128, size >> 14]
        )
        + data
    )


def make_unigram_model(scores: dict[str, float], kind: int = 1) -> bytes:
    """Build a serialized synthetic unigram model with no byte-fallback pieces."""
    pieces = [
        ("<unk>", 0, 2),
        *((piece, score, kind) for piece, score in scores.items()),
    ]
    return b"".join(
        field(
            1,
            field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for piece, score, piece_type in pieces
    )


def assert_same_as_library(spark, content: bytes, fragments) -> None:
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2000)]
    reference = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokenizer = PieceTokenizer(content)
    encoded_df = make_corpus(spark, enumerate(texts)).select(
        "text", tokenizer.encode("text")
    )
    for text, token_ids in encoded_df.collect():
        assert token_ids == reference.encode(text), repr(text)


def test_job_matches_sentencepiece_and_round_trips(spark, small_dir, content):
    documents_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    actual = (
        jobs.document_pieces(spark, small_dir)
        .join(documents_df, "doc_id")
        .toArrow()
        .to_pydict()
    )
    expected = sentencepiece.SentencePieceProcessor(model_proto=content).encode(
        actual["text"]
    )
    assert len(expected) == documents_df.count() and all(actual["round_trip"])
    assert actual["token_ids"] == expected and actual["n_tokens"] == list(
        map(len, expected)
    )


def test_repeated_spaces_and_byte_fallback(spark, content):
    assert_same_as_library(spark, content, FRAGMENTS)


def test_normalisation_rules(spark, content):
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    assert_same_as_library(
        spark, content + field(3, normalizer.serialized_normalizer_spec()), FRAGMENTS
    )


def test_unigram_model_selects_most_likely_segmentation(spark):
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.5,
        "c": -4,
        "▁a": -2.125,
        "ab": -4.25,
        "bc": -3,
        "abc": -9,
    }
    assert_same_as_library(spark, make_unigram_model(scores), "aabbcc é")


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="User-defined"):
        PieceTokenizer(make_unigram_model({"a": 0}, kind=4))


def test_edge_case_rows_and_column_name_collisions(spark, content, tokenizer):
    result_df = tokenizer.tokenize(
        with_clashing_columns(make_corpus(spark, edge_case_rows()))
    )
    reference = sentencepiece.SentencePieceProcessor(model_proto=content)
    rows = result_df.collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        row.round_trip and row.token_ids == reference.encode(row.text or "")
        for row in rows
    )
    assert_clashing_columns_intact(result_df)


def test_decodes_special_and_invalid_token_ids(spark, tokenizer):
    # Ids 1 and 2 are the BOS and EOS tokens; id 3 + b encodes byte b.
    cases = [
        (None, None),
        ([], ""),
        ([1, 68, 2], "A"),
        ([258], "�"),
        ([68, None, -1], "A ⁇  ⁇ "),
    ]
    df = spark.createDataFrame(cases, "ids array<int>, text string")
    assert all(
        expected == actual
        for expected, actual in df.select("text", tokenizer.decode("ids")).collect()
    )


def test_empty_input(spark, tokenizer):
    assert tokenizer.tokenize(make_corpus(spark, [])).collect() == []

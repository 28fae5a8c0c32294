"""Tests for BPE encoding and decoding against the reference tokenizer libraries."""

from __future__ import annotations

import sys
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from tokenizers.pre_tokenizers import ByteLevel

from linklex.llm import queries
from linklex.llm.byte_pairs import Codec, decode, encode
from linklex.llm.pieces import PreTokenizer
from linklex.llm.vocabulary import SPLIT_PATTERN, Vocabulary, resolve_tokenizer_file
from tests.llm.corpus import (
    make_df_with_conflicting_columns,
    make_edge_case_rows,
    edge_case_texts,
    write_corpus,
)
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def short_segments(vocabulary):
    return Codec(vocabulary, segment_chars=5)


@settings(max_examples=300, deadline=None)
@given(edge_case_texts)
def test_segmentation_does_not_change_token_ids(short_segments, ids_of, text):
    assert short_segments.encode(text).tolist() == ids_of(text)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("unit", [" ", "\n", "ab", "中文。"])
def test_million_character_run_round_trips(vocabulary, ids_of, unit):
    text = unit * (1_000_000 // len(unit)) + "x"
    result = Codec(vocabulary).round_trip_batch(pa.array([text]))
    assert result.field("decoded").to_pylist() == [text.encode()]
    assert result.field("ids").to_pylist() == [ids_of(text)]


@pytest.mark.parametrize("recent_letter", ["\u088f", "\u0558"])
def test_long_text_encoding_is_independent_of_unicode_version(
    vocabulary, library, ids_of, recent_letter
):
    text = f"a{recent_letter}'s," * 20_000
    assert (
        Codec(vocabulary).encode(text).tolist()
        == library.encode_ordinary(text)
        == ids_of(text)
    )


def test_tokenization_matches_both_libraries_for_every_code_point(vocabulary, library):
    codec = Codec(vocabulary, segment_chars=999)
    pre_tokenizer = PreTokenizer()
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    reference = ByteLevel(add_prefix_space=False)
    for batch in batched(code_points, 20_000):
        text = "".join(f"a{chr(code_point)}1" for code_point in batch)
        expected = [
            text[start:end] for _, (start, end) in reference.pre_tokenize_str(text)
        ]
        assert pre_tokenizer.split(text) == expected
        assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_both_file_formats_load_same_ranks_and_unsupported_models_are_rejected(
    vocabulary,
):
    from_ranks = Vocabulary.from_rank_file(
        resolve_tokenizer_file("byte_bpe_50k.tiktoken")
    )
    assert from_ranks == Vocabulary(vocabulary.ranks)
    with pytest.raises(ValueError, match="no plain byte-level BPE"):
        Vocabulary.from_tokenizer_json(resolve_tokenizer_file("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = make_edge_case_rows()
    decoded_col = decode(encode("text", vocabulary), vocabulary)
    expected = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert (
        collect_rows(
            make_df_with_conflicting_columns(spark, rows).select("doc_id", decoded_col)
        )
        == expected
    )
    assert (
        make_df_with_conflicting_columns(spark, []).select(decoded_col).collect() == []
    )


def test_decode_returns_raw_bytes_for_partial_characters(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = make_df(
        spark, [([lead_byte_id, None],), ([],), (None,)], "ids array<bigint>"
    )
    assert collect_rows(ids_df.select(decode("ids", vocabulary))) == [
        (b"\xc3",),
        (b"",),
        (b"",),
    ]


def test_query_hashes_token_ids_without_special_tokens(spark, tmp_path, library):
    def compute_count_and_digests(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        joined_ids = " ".join(map(str, ids))
        return (
            len(ids),
            sha256(joined_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    data_dir = write_corpus(tmp_path, [(*row, None) for row in make_edge_case_rows()])
    expected = [
        (doc_id, *compute_count_and_digests(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_rows(queries.encoded_documents(spark, data_dir)) == expected

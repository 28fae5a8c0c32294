"""Tests for sequence packing against linear-scan first fit, and for recovering the packed documents."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linklex.llm import queries
from linklex.llm.packing import (
    assemble_sequences,
    chunk_documents,
    first_fit,
    pack_pieces,
)
from tests.llm.corpus import make_df_with_conflicting_columns, make_edge_case_rows
from tests.support import make_df, collect_rows, run_sql, get_sample_data_dir


@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_matches_linear_scan(lengths):
    loads, bins, offsets = [0] * len(lengths), [], []
    for length in lengths:
        bins.append(next(i for i, load in enumerate(loads) if load + length <= 10))
        offsets.append(loads[bins[-1]])
        loads[bins[-1]] += length
    assert first_fit(lengths, 10) == (bins, offsets)


def test_first_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="fits no sequence"):
        first_fit([11], 10)


def test_every_token_of_edge_case_rows_is_packed_exactly_once(
    spark, as_if_large, vocabulary, ids_of
):
    rows = make_edge_case_rows()
    chunks_df = chunk_documents(
        make_df_with_conflicting_columns(spark, rows),
        vocabulary,
        capacity=100,
        end_id=7,
    )
    sequences_df = assemble_sequences(
        pack_pieces(chunks_df, 100, pieces_per_group=50), 100, pad_id=9
    )

    actual = Counter()
    for _, n_tokens, ids, parts in collect_rows(sequences_df):
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [9] * (100 - n_tokens)
        )
        assert sum(part["length"] for part in parts) == n_tokens
        for part in parts:
            actual[
                part["doc_id"], part["start"], *ids[part["offset"] :][: part["length"]]
            ] += 1
    encoded = [(doc_id, [*ids_of(text), 7]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )


def test_tie_breaking_is_independent_of_partitioning_and_existing_offsets_are_overwritten(
    spark,
):
    rows = [(doc_id, 0, 3 + doc_id % 5, -1, "mine") for doc_id in range(200)]
    chunks_df = make_df(
        spark,
        rows,
        "doc_id bigint, start bigint, length bigint, offset bigint, group string",
    )
    baseline, repartitioned = (
        sorted(collect_rows(pack_pieces(df, 10, 64)))
        for df in (chunks_df, chunks_df.repartition(7))
    )
    assert baseline == repartitioned and {row[3] for row in baseline} == {"mine"}
    assert len({sequence_id >> 32 for *_, sequence_id, _ in baseline}) == 4


def test_empty_input_returns_no_sequences(spark, vocabulary):
    packed_df = pack_pieces(
        chunk_documents(make_df_with_conflicting_columns(spark, []), vocabulary)
    )
    assert assemble_sequences(packed_df).collect() == []


def test_sample_data_is_packed_contiguously_with_little_padding(spark, ids_of):
    sample_dir = get_sample_data_dir("sf0.001")
    rows = collect_rows(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    encoded = {doc_id: [*ids_of(text), 0] for doc_id, text in rows}
    end_offsets = defaultdict(int)
    for chunk in queries.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        ids = np.array(encoded[chunk.doc_id], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        assert (chunk.doc_tokens, chunk.offset) == (
            len(ids),
            end_offsets[chunk.sequence_id],
        )
        end_offsets[chunk.sequence_id] += chunk.length
    assert max(end_offsets.values()) == 1024
    assert (
        sum(map(len, encoded.values()))
        == sum(end_offsets.values())
        > 0.98 * 1024 * len(end_offsets)
    )

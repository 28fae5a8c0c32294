"""Tests that compare prefix token counts with tokenizing each prefix from scratch."""

from __future__ import annotations

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from linklex.llm import queries
from linklex.llm.pieces import PreTokenizer
from linklex.llm.token_counts import (
    PrefixTokenCounter,
    prefix_token_counts,
    token_summary,
    tokens_in_prefix,
    truncate_to_budget,
)
from linklex.llm.vocabulary import SPLIT_PATTERN
from linklex.scratch import materialize
from tests.llm.corpus import (
    make_df_with_conflicting_columns,
    make_edge_case_rows,
    edge_case_texts,
    write_corpus,
)
from tests.support import collect_rows, run_sql, get_sample_data_dir

batches = st.lists(edge_case_texts, min_size=1, max_size=5)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return PrefixTokenCounter(vocabulary)


@settings(max_examples=200, deadline=None)
@given(batches)
def test_prefix_counts_match_reference_tokenizer(counter, ids_of, texts):
    for text, counts in zip(texts, counter.tables(texts), strict=True):
        assert counts.tolist() == [
            len(ids_of(text[:end])) for end in range(len(text) + 1)
        ]


def test_character_classes_match_reference_tokenizer(counter, ids_of):
    texts = [f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in range(0x2100)]
    assert [counts[-1] for counts in counter.tables(texts)] == [
        len(ids_of(text)) for text in texts
    ]


def test_new_unicode_letter_before_special_token_matches_reference_tokenizer(
    counter, ids_of
):
    texts = [
        f"a{letter}{suffix}<|endoftext|>"
        for letter in "\u088f\u0558"
        for suffix in ("", "'s", ".")
    ]
    for text, counts in zip(texts, counter.tables(texts), strict=True):
        assert counts.tolist() == [
            len(ids_of(text[:end])) for end in range(len(text) + 1)
        ]


@pytest.fixture(scope="module")
def cutter():
    return PreTokenizer()


@settings(max_examples=200, deadline=None)
@given(batches)
def test_batch_pre_tokenization_matches_split_pattern(cutter, texts):
    expected = [
        piece for text in texts for piece in (*regex.findall(SPLIT_PATTERN, text), "\0")
    ]
    assert [
        piece.decode() for piece in cutter.cut(texts).spellings.to_pylist()
    ] == expected


def test_budget_queries_on_materialized_counts_need_no_python_udf(
    spark, vocabulary, ids_of, capsys
):
    texts = ["Understanding internationalization, we'll  see 😀.", "", None]
    docs_df = make_df_with_conflicting_columns(spark, list(enumerate(texts))).coalesce(
        1
    )
    counts_df = materialize(
        docs_df.withColumn("counts", prefix_token_counts("text", vocabulary))
    )
    budgets = (0, 1, 3, 9, 99)
    counts_col = col("counts")
    truncated_col = array(
        *[truncate_to_budget("text", counts_col, budget) for budget in budgets]
    )
    result_df = counts_df.select(truncated_col, tokens_in_prefix(counts_col, 7))

    for text, (truncated, prefix_count) in zip(
        texts, collect_rows(result_df), strict=True
    ):
        prefixes = [(text or "")[:end] for end in range(99)]
        expected = [
            [p for p in prefixes if len(ids_of(p)) <= budget][-1] for budget in budgets
        ]
        assert (truncated, prefix_count) == (expected, len(ids_of(prefixes[7])))
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_document_token_counts_on_edge_cases_and_sample_data(spark, tmp_path, ids_of):
    sample_rows = collect_rows(
        run_sql("SELECT doc_id, text FROM documents", get_sample_data_dir("sf0.001"))
    )
    rows = make_edge_case_rows() + sample_rows
    data_dir = write_corpus(tmp_path, [(*row, None) for row in rows])
    result = collect_rows(queries.document_token_counts(spark, data_dir))
    for (doc_id, text), (*summary, prefix_length) in zip(rows, result, strict=True):
        text, token_count = text or "", len(ids_of(text))
        assert summary == [doc_id, len(text.encode()), token_count, token_count > 1024]
        assert len(ids_of(text[:prefix_length])) <= 1024
        assert (
            prefix_length == len(text) or len(ids_of(text[: prefix_length + 1])) > 1024
        )


def test_empty_input_returns_no_rows_and_negative_budget_raises(spark, vocabulary):
    assert (
        make_df_with_conflicting_columns(spark, [])
        .select(token_summary("text", vocabulary))
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        token_summary("text", vocabulary, [-1])

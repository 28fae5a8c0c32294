"""Tests for the corpus pipeline stages on a corpus with injected bad records."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from linklex.scratch import materialize
from tests.llm.corpus import (
    SCHEMA,
    SYLLABLES,
    make_df_with_conflicting_columns,
    make_corrupted_text,
    make_prose,
    write_corpus,
)


@pytest.fixture
def planted(tmp_path):
    """Return the data directory, all rows, the clean rows and the bad rows keyed by stage."""
    rng = random.Random(4)
    clean_rows = [
        (n, make_prose(rng, 8, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 40)
    ]
    clean_rows += [
        (150, make_prose(rng, 2000), None),
        (None, make_prose(rng, 8), "north"),
    ]
    bad_rows_by_stage = {
        "language_id": [
            (200, None),
            (201, ""),
            (202, "1 2 3"),
            (203, "совсем другой язык"),
        ],
        "quality": [(300 + n, make_corrupted_text(rng)) for n in range(60)],
        "exact_dedup": [
            clean_rows[0][:2],
            (400, clean_rows[3][1]),
            (401, clean_rows[6][1].replace("\n", "")),
        ],
        "near_dedup": [
            (500, clean_rows[9][1] + " Ther."),
            (501, clean_rows[9][1] + " Anst ing."),
        ],
    }
    rows = clean_rows + [
        (*row, "north") for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    labels = [(row[0], 1) for row in clean_rows] + [
        (row[0], 0) for row in bad_rows_by_stage["quality"]
    ]
    return write_corpus(tmp_path, rows, labels), rows, clean_rows, bad_rows_by_stage


def ids_by_document(segments_df) -> dict:
    token_ids = defaultdict(list)
    for segment in segments_df.orderBy("start").collect():
        token_ids[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    return token_ids


def test_each_stage_removes_only_its_own_bad_records(spark, planted, ids_of):
    data_dir, rows, clean_rows, bad_rows_by_stage = planted
    docs_df = make_df_with_conflicting_columns(spark, rows, f"{SCHEMA}, lang string")

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    columns = docs_df.columns
    remaining_ids = [row[0] for row in rows]
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id, _ in bad_rows_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert docs_df.columns == columns
        assert sorted(docs_df.toArrow()["doc_id"].to_pylist(), key=str) == sorted(
            remaining_ids, key=str
        )

    token_ids = ids_by_document(pack_stage(spark, docs_df, data_dir))
    assert token_ids == {doc_id: [*ids_of(text), 0] for doc_id, text, _ in clean_rows}


def test_full_run_packs_exactly_the_clean_documents_without_gaps(
    spark, planted, ids_of
):
    data_dir, _, clean_rows, _ = planted
    segments_df = corpus_pipeline.run(spark, data_dir)
    sequence_lengths = defaultdict(int)
    assert ids_by_document(segments_df) == {
        doc_id: [*ids_of(text), 0] for doc_id, text, _ in clean_rows
    }
    for segment in segments_df.orderBy("offset").collect():
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) == 1024


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []

"""Tests for language identification against a reference implementation and on held-out documents."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
import regex

from linklex.llm import queries
from linklex.llm.language import fit_profiles, identify_language, filter_known_languages
from tests.llm.corpus import (
    SCHEMA,
    SYLLABLES,
    make_df_with_conflicting_columns,
    make_edge_case_rows,
    make_prose,
    write_corpus,
)
from tests.support import collect_rows, run_sql, get_sample_data_dir

LABELLED_SCHEMA = f"{SCHEMA}, lang string"
EXAMPLES = [
    (doc_id, make_prose(random.Random(doc_id), 3, language), language)
    for doc_id, language in enumerate(list(SYLLABLES) * 20)
]


def rank_ngrams(text: str, size: int) -> list[str]:
    counts = Counter()
    for word in regex.findall(r"\p{L}+", text):
        padded = f" {''.join(letter.lower()[0] for letter in word)} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_edge_case_rows_get_language_with_lowest_out_of_place_distance(spark):
    profile_size, top_k = 200, 60
    ngrams_by_language = {
        language: rank_ngrams(
            " ".join(t for _, t, lang in EXAMPLES if lang == language), profile_size
        )
        for language in SYLLABLES
    }

    def reference_identify(text: str) -> tuple[str, float]:
        if not (profile := rank_ngrams(text, top_k)):
            return "und", 0
        distances = {
            language: sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else profile_size
                for rank, ngram in enumerate(profile)
            )
            for language, ngrams in sorted(ngrams_by_language.items())
        }
        best = min(distances, key=distances.get)
        return best, pytest.approx(1 - distances[best] / (profile_size * len(profile)))

    invalid_examples = [
        (90, None, "west"),
        (91, "123", "west"),
        (92, "unlabelled", None),
    ]
    profiles = fit_profiles(
        make_df_with_conflicting_columns(
            spark, EXAMPLES + invalid_examples, LABELLED_SCHEMA
        ),
        profile_size,
    )
    rows = make_edge_case_rows() + [row[:2] for row in EXAMPLES[:6]]
    result = make_df_with_conflicting_columns(spark, rows).select(
        identify_language("text", profiles, top_k).alias("best")
    )
    assert collect_rows(result.select("best.*")) == [
        reference_identify(text or "") for _, text in rows
    ]


def test_filter_drops_letterless_and_unknown_language_texts_and_preserves_columns(
    spark,
):
    profiles = fit_profiles(
        make_df_with_conflicting_columns(spark, EXAMPLES, LABELLED_SCHEMA)
    )
    rejected = [
        (100, None, None),
        (101, "1 2 3", "north"),
        (102, "совсем другой язык", "north"),
    ]
    filtered_df = filter_known_languages(
        make_df_with_conflicting_columns(spark, EXAMPLES + rejected, LABELLED_SCHEMA),
        profiles,
    )
    assert collect_rows(filtered_df) == collect_rows(
        make_df_with_conflicting_columns(spark, EXAMPLES, LABELLED_SCHEMA)
    )


def test_language_is_undetermined_without_training_examples(spark):
    empty_df = make_df_with_conflicting_columns(spark, [], LABELLED_SCHEMA)
    prediction_col = identify_language("text", fit_profiles(empty_df))
    assert empty_df.select(prediction_col).collect() == []
    assert tuple(
        make_df_with_conflicting_columns(spark, [(1, "word")])
        .select(prediction_col)
        .first()[0]
    ) == ("und", 0)


def test_held_out_documents_are_identified_without_label_leakage(spark, tmp_path):
    sample_dir = get_sample_data_dir("sf0.01")
    rows = collect_rows(
        run_sql("SELECT doc_id, text, lang FROM documents ORDER BY 1", sample_dir)
    )
    result = sorted(collect_rows(queries.document_languages(spark, sample_dir)))
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, *_ in rows]
    assert [row[1] for row in result] == held_out
    correct = [
        prediction[2] == row[2]
        for prediction, row in zip(result, rows)
        if prediction[1]
    ]
    assert sum(correct) > 0.98 * len(correct)

    mislabelled_rows = [
        (*row[:2], "xx" if is_held_out else row[2])
        for row, is_held_out in zip(rows, held_out)
    ]
    rerun_df = queries.document_languages(
        spark, write_corpus(tmp_path, mislabelled_rows)
    )
    assert sorted(collect_rows(rerun_df)) == result

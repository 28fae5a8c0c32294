"""Tests for fingerprints against a reference random walk, and edit distances against full Levenshtein."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, reverse

from linklex.llm import fingerprints, queries
from linklex.llm.banding import EditThreshold, plan_banding
from linklex.llm.batches import random_numbers, splitmix64
from linklex.llm.edit_distance import OVER_LIMIT, edit_distance, edit_distances
from linklex.llm.edit_embedding import EditEmbedding
from linklex.llm.fingerprints import compare_texts, group_by_edit_distance, fingerprint
from tests.llm.corpus import (
    make_df_with_conflicting_columns,
    min_id_by_component,
    make_edge_case_rows,
    make_prose,
    write_corpus,
)
from tests.support import collect_rows


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng: random.Random, text: str, count: int) -> str:
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def likeness(left: str, right: str) -> float:
    left_fingerprint, right_fingerprint = EditEmbedding().fingerprints([left, right])
    return np.mean(left_fingerprint == right_fingerprint)


@settings(deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 9))
def test_bounded_edit_distance_matches_levenshtein(left, right, limit):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@settings(deadline=None)
@given(st.lists(st.text("a\0😀", max_size=20), min_size=2, max_size=6))
def test_batched_edit_distances_respect_per_pair_limits(texts):
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    limits = np.arange(len(pairs)) * 5 % 14
    exact = np.array([levenshtein(texts[left], texts[right]) for left, right in pairs])
    assert (
        edit_distances(texts, pairs, limits)
        == np.where(exact <= limits, exact, OVER_LIMIT)
    ).all()


def test_fingerprint_samples_come_from_reference_random_walk():
    texts = ["a", "banana 😀", "abracadabra"]
    random_bits = random_numbers(0, 50_000) >> 63
    for text, samples_per_walk in zip(
        texts, EditEmbedding(3, 1, 40).fingerprints(texts)
    ):
        for walk, samples in enumerate(samples_per_walk):
            steps, pos = [], 0
            while pos < len(text):
                code_point = ord(text[pos])
                pos += int(
                    random_bits[
                        4096 * walk
                        + len(steps)
                        + (code_point * 0x9E3779B1 % 2**32 >> 20)
                    ]
                )
                steps.append(len(steps) << 21 | code_point)
            assert set(samples) <= set(splitmix64(np.array(steps)).astype(np.uint8))


def test_similarity_decreases_with_edit_distance_and_covers_end_of_long_text():
    rng = random.Random(1)
    texts = [make_prose(rng, 12) for _ in range(12)]
    means = [
        np.mean([likeness(t, add_typos(rng, t, n)) for t in texts])
        for n in (0, 2, 30, 300)
    ]
    assert means[0] == 1 > means[1] > 0.85 and means[1] > means[2] > means[3]
    assert likeness(texts[0], texts[1]) < 0.2

    long_text = make_prose(rng, 300)
    assert (
        0.8
        < likeness(
            long_text, long_text[: len(long_text) * 9 // 10].ljust(len(long_text), "#")
        )
        < 0.97
    )


def test_fingerprint_is_independent_of_other_rows_in_batch(spark):
    texts = [text or "" for _, text in make_edge_case_rows()]
    actual = collect_rows(
        make_df_with_conflicting_columns(spark, make_edge_case_rows())
        .coalesce(1)
        .select(fingerprint("text"))
    )
    assert len(set(actual)) == len(set(texts)) == len(set(zip(texts, actual)))
    assert actual[4] == (EditEmbedding().fingerprints([texts[4]]).tobytes().hex(),)


def test_compare_texts_compares_each_column_with_the_first(spark):
    text = make_prose(random.Random(2), 8)
    other_cols = (concat("text", lit("!!")), reverse("text"), lit(None))
    comparison_col = compare_texts("text", *other_cols)
    [([identical, similar, dissimilar, missing],)] = collect_rows(
        make_df_with_conflicting_columns(spark, [(1, text)]).select(comparison_col)
    )
    assert (identical["likeness"], identical["shared_bands"], identical["edits"]) == (
        1,
        18,
        0,
    )
    assert similar["likeness"] > 0.95 and similar["edits"] == 2
    assert (dissimilar["shared_bands"], dissimilar["edits"], missing["edits"]) == (
        0,
        None,
        None,
    )
    assert (
        make_df_with_conflicting_columns(spark, []).select(comparison_col).collect()
        == []
    )


def test_groups_match_all_pairs_reference(spark):
    rng = random.Random(3)
    originals = [make_prose(rng, 10) for _ in range(6)]
    texts = [add_typos(rng, text, rng.choice([0, 1, 1, 6])) for text in originals * 5]
    rows = list(enumerate(texts, 100))
    similar_pairs = [
        (left_id, right_id)
        for (left_id, left_text), (right_id, right_text) in combinations(rows, 2)
        if edit_distance(left_text, right_text, 2) is not None
    ]
    component_ids = min_id_by_component(
        [doc_id for doc_id, _ in rows], similar_pairs
    ) | {2: 1, 6: 5}
    rows += make_edge_case_rows()
    result = group_by_edit_distance(
        make_df_with_conflicting_columns(spark, rows), max_edits=2
    ).drop("fingerprint")
    assert Counter(collect_rows(result)) == Counter(
        (n, component_ids.get(n, n)) for n, _ in rows
    )


def find_similar_pairs(texts: list[str]) -> list[list[int]]:
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    limits = np.minimum(np.array(list(map(len, texts)))[pairs].max(axis=1) // 8, 32)
    return pairs[edit_distances(texts, pairs, limits) != OVER_LIMIT].tolist()


def test_recall_at_default_limit_is_at_least_90_percent_for_every_length(
    spark, tmp_path
):
    rng = random.Random(5)
    lengths = (60, 150, 270, 500, 1200, 4000)
    originals = [make_prose(rng, 60)[:length] for length in lengths for _ in range(50)]
    texts = originals + [
        add_typos(rng, text, min(len(text) // 8, 32)) for text in originals
    ]
    data_dir = write_corpus(tmp_path, [(i, text, None) for i, text in enumerate(texts)])
    actual = dict(
        collect_rows(
            queries.edit_distance_duplicates(spark, data_dir).drop("fingerprint")
        )
    )

    similar_pairs = find_similar_pairs(texts)
    for length in lengths:
        same_group = [
            actual[left] == actual[right]
            for left, right in similar_pairs
            if len(texts[left]) == length
        ]
        assert len(same_group) == 50 and np.mean(same_group) >= 0.9
    component_ids = min_id_by_component(list(actual), similar_pairs)
    assert all(
        component_ids[doc_id] == component_ids[group_id]
        for doc_id, group_id in actual.items()
    )


def test_large_cluster_without_its_original_matches_all_pairs_reference(
    spark, as_if_large
):
    rng = random.Random(6)
    original = make_prose(rng, 9)
    chain = [make_prose(rng, 9)]
    for _ in range(25):
        chain.append(add_typos(rng, chain[-1], 12))
    texts = chain + [
        add_typos(rng, original, rng.choice([3, 6, 9, 60])) for _ in range(70)
    ]
    component_ids = min_id_by_component(
        list(range(len(texts))), find_similar_pairs(texts)
    )
    result = group_by_edit_distance(
        make_df_with_conflicting_columns(spark, list(enumerate(texts)))
    ).drop("fingerprint")
    assert dict(collect_rows(result)) == component_ids


@pytest.mark.parametrize("place", [0, 0.2, 0.45, 0.8])
def test_banding_recall_is_at_least_90_percent_after_deleting_a_passage(place):
    rng = random.Random(7)
    banding = plan_banding(fingerprints._CORPUS_EMBEDDING, EditThreshold(), 0.03)
    for length in (300, 1500, 6000):
        texts, pos = [make_prose(rng, 80)[:length] for _ in range(60)], int(
            place * length
        )
        edited = [add_typos(rng, text[:pos] + text[pos + 26 :], 6) for text in texts]
        original_buckets, edited_buckets = (
            banding.buckets(batch)[1] for batch in (texts, edited)
        )
        assert (
            np.mean(
                [
                    bool(set(left) & set(right))
                    for left, right in zip(original_buckets, edited_buckets)
                ]
            )
            >= 0.9
        )


def test_higher_edit_limit_or_lower_miss_rate_requires_more_bands():
    def get_max_repeats(max_edits: int, miss_rate: float) -> int:
        return max(
            plan_banding(EditEmbedding(), EditThreshold(max_edits), miss_rate).repeats
        )

    assert (
        get_max_repeats(8, 0.2) < get_max_repeats(32, 0.2) < get_max_repeats(32, 0.02)
    )
    with pytest.raises(ValueError, match="miss_rate"):
        get_max_repeats(8, 0)


def test_empty_input_returns_no_groups(spark):
    assert (
        group_by_edit_distance(make_df_with_conflicting_columns(spark, [])).collect()
        == []
    )

"""Test the core jobs on small, hand-verifiable inputs. Row order is asserted where it matters."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import linklex
from linklex.functions.lexicon import DELIMITERS, STOP_WORDS
from linklex.jobs.words import top_weighted_words
from tests.support import make_df, collect_rows

TITLES = [
    "The_List_of_Schools",
    "list-of-schools_(2009)",
    "Don't_Stop",
    "New York, new LIST",
]
LINKS = ["1: 2 3 3", "2: 3 10", "4: 4", "5: ", "6: 2  9 10"]


def make_lines_df(spark, lines):
    return make_df(spark, list(enumerate(lines)), "line_no bigint, text string")


@pytest.fixture
def titles(spark):
    return make_lines_df(spark, TITLES)


@pytest.fixture
def adjacency(spark):
    return linklex.parse_adjacency(make_lines_df(spark, LINKS))


def test_default_stop_words_and_delimiters_are_complete():
    assert len(set(STOP_WORDS)) == 127
    assert len(set(DELIMITERS)) == 19


def test_word_count_preserves_case_punctuation_and_non_delimiter_whitespace(spark):
    counts = linklex.word_count(
        make_lines_df(spark, ["York, york\tYork,\fa\x0bb\r\nc\xa0d", None, ""])
    )
    assert dict(collect_rows(counts)) == {
        "York,": 2,
        "york": 1,
        "a\x0bb": 1,
        "c\xa0d": 1,
    }


def test_title_count_preserves_digits_and_apostrophes(titles):
    expected = {
        "2009": 1,
        "don't": 1,
        "list": 3,
        "new": 2,
        "schools": 2,
        "stop": 1,
        "york": 1,
    }
    assert dict(collect_rows(linklex.title_count(titles))) == expected


def test_control_character_token_counts_as_empty_string(spark):
    counts = linklex.title_count(make_lines_df(spark, ["x \x01 \x00Y y\x1f é"]))
    assert dict(collect_rows(counts)) == {"x": 1, "": 1, "y": 2, "é": 1}


@pytest.mark.parametrize("delimiters", ["!-:", "^]\\", "&&", "\N{GRINNING FACE}"])
def test_delimiters_are_literal_characters(spark, delimiters):
    text = "a5b" + "".join(f"{delimiter}x" for delimiter in delimiters)
    counts = linklex.title_count(make_lines_df(spark, [text]), [], delimiters)
    assert dict(collect_rows(counts)) == {"a5b": 1, "x": len(delimiters)}


def test_stop_words_are_not_normalized(spark, titles):
    stop_words_list = ["List", "new ", None, "schools", "schools"]
    stop_words_df = make_df(spark, [(word,) for word in stop_words_list], "word string")
    for stop_words in (stop_words_list, stop_words_df):
        words = {
            word for word, _ in collect_rows(linklex.title_count(titles, stop_words))
        }
        assert {"list", "new", "the"} <= words and "schools" not in words


def test_top_titles_sorts_ascending_and_breaks_ties_by_greater_word(titles):
    assert collect_rows(linklex.top_titles(titles, n=2)) == [
        ("schools", 2),
        ("list", 3),
    ]


def test_top_words_cased(titles):
    expected = [
        "Don't",
        "LIST",
        "List",
        "New",
        "Schools",
        "Stop",
        "York",
        "list",
        "new",
        "schools",
    ]
    assert collect_rows(linklex.top_words_cased(titles)) == [
        (word, 1) for word in expected
    ]


def test_statistics_floor_mean_and_variance(titles):
    expected = [("Mean", 1), ("Sum", 9), ("Min", 1), ("Max", 3), ("Var", 1)]
    assert collect_rows(linklex.top_title_statistics(titles, n=5)) == expected


def test_statistics_handle_fewer_than_n_words(spark, titles):
    assert (
        dict(collect_rows(linklex.top_title_statistics(titles, n=100)))["Mean"]
        == 11 // 7
    )
    assert (
        collect_rows(linklex.top_title_statistics(make_lines_df(spark, ["the"]))) == []
    )


def test_top_titles_requires_positive_n(titles):
    with pytest.raises(ValueError, match="at least 1"):
        linklex.top_titles(titles, n=0)


def test_top_weighted_words_sorts_descending_and_breaks_ties_by_smaller_word(
    spark, titles
):
    sample = make_df(spark, [(1, 2), (2, 1), (3, 1)], "line_no bigint, weight bigint")
    expected = [("list", 3), ("new", 2), ("schools", 2), ("stop", 1), ("york", 1)]
    assert (
        collect_rows(top_weighted_words(linklex.take_rows(titles, sample))) == expected
    )


def _reference_draw_counts(seed: str, num_draws: int, population_size: int) -> Counter:
    digests = (
        hashlib.sha1(f"{seed}:{draw}".encode()).hexdigest() for draw in range(num_draws)
    )
    return Counter(int(digest[:15], 16) % population_size for digest in digests)


def test_sample_positions_trims_and_lowercases_seed(spark):
    sample = linklex.sample_positions(spark, " Ann\t", 500, 37)
    assert dict(collect_rows(sample)) == _reference_draw_counts("ann", 500, 37)
    assert collect_rows(linklex.sample_positions(spark, "ann", 500, 0)) == []


def test_sampled_lines_are_weighted_by_draw_count(titles):
    weights = _reference_draw_counts("7", 100, 4)
    counts = dict(
        collect_rows(linklex.sampled_top_words(titles.repartition(3), "7", draws=100))
    )
    assert counts["new"] == 2 * weights[3]
    assert counts["list"] == 100 - weights[2]


def test_in_degree_counts_duplicate_edges_and_self_loops(adjacency):
    expected = {2: 2, 3: 3, 4: 1, 9: 1, 10: 2}
    assert (
        dict(collect_rows(linklex.in_degree(linklex.explode_links(adjacency))))
        == expected
    )
    assert dict(collect_rows(linklex.in_degree_all(adjacency))) == {
        **expected,
        1: 0,
        5: 0,
        6: 0,
    }


def test_orphans_include_sources_without_targets_and_exclude_self_loops(adjacency):
    assert sorted(collect_rows(linklex.orphan_pages(adjacency))) == [(1,), (5,), (6,)]


def test_source_with_null_targets_can_be_orphan(spark):
    adjacency = make_df(
        spark, [(1, None), (2, [None, 3])], "src bigint, dsts array<bigint>"
    )
    assert sorted(collect_rows(linklex.orphan_pages(adjacency))) == [(1,), (2,)]
    assert collect_rows(linklex.explode_links(adjacency)) == [(2, 3)]


def test_top_popular_links_compares_ids_numerically(adjacency):
    assert collect_rows(linklex.top_popular_links(adjacency, n=2)) == [(10, 2), (3, 3)]


def test_league_skips_ranks_after_ties_and_omits_unlinked_members(spark, adjacency):
    league = make_df(
        spark, [(page,) for page in (1, 2, 3, 3, 4, 10, 99, None)], "page_id bigint"
    )
    expected = [(4, 0), (2, 1), (10, 1), (3, 3)]
    assert collect_rows(linklex.popularity_league(adjacency, league)) == expected

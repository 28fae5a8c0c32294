"""Evaluate the models on held-out data from a synthetic site with known topics."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from linklex.graph import propagation
from linklex.graph.propagation import LinkIndex
from linklex.learning import topics
from linklex.learning.themes import fit_themes
from linklex.learning.topics import classify_by_neighbours, classify_by_words
from tests import brute_force
from tests.support import at, make_df, collect_rows, write_site

TOPICS = ("art", "food", "sport")
PAGES = range(300)
UNKNOWN_WORDS = 1001
NO_WORDS = 1002
UNLINKED = 1003


def topic_of(page: int) -> str:
    return TOPICS[page % 3]


@pytest.fixture(scope="module")
def tables():
    """Generate pages with topic-specific words and links, plus a shared word and a shared hub."""
    rng = random.Random(11)

    def make_title(page: int) -> str:
        return "List of " + " ".join(
            f"{topic_of(page)}{rng.randrange(20)}" for _ in range(3)
        )

    superseded_titles = [(page, make_title(page + 1)) for page in PAGES[:9]]
    titles = superseded_titles + [(page, make_title(page)) for page in PAGES]
    titles += [
        (UNKNOWN_WORDS, "alone"),
        (NO_WORDS, "of ..."),
        (None, "art1"),
        (5, None),
    ]
    links = [
        (page, rng.choice(PAGES[page % 3 :: 3])) for page in PAGES for _ in range(5)
    ]
    links += [(page, 1) for page in PAGES] + [
        (page, rng.choice(PAGES)) for page in PAGES[::2]
    ]
    return {
        "titles": [(line_no, *row, None) for line_no, row in enumerate(titles)],
        "stop_words": [("of",), (None,)],
        "crawl_links": [(*link, None) for link in links + [(UNLINKED, None), (2, 2)]],
        "page_topics": [(page, topic_of(page)) for page in PAGES[:140]] + [(201, None)],
    }


@pytest.fixture(scope="module")
def site(tmp_path_factory, tables):
    return write_site(tmp_path_factory.mktemp("planted"), **tables)


def test_label_propagation_prunes_clique_edges_while_traversing_chain(
    spark, monkeypatch
):
    index_sizes, original_relay = [], LinkIndex.relay

    def relay_spy(index, sending):
        index_sizes.append(index.size)
        return original_relay(index, sending)

    monkeypatch.setattr(LinkIndex, "relay", relay_spy)
    clique_edges = [(src, dst) for src in range(20) for dst in range(src)]
    edges_df = make_df(
        spark, clique_edges + list(pairwise(range(19, 40))), "src bigint, dst bigint"
    )
    labels_df = make_df(spark, [(0, "art")], "page_id bigint, topic string")
    predictions_df = classify_by_neighbours(edges_df, labels_df)
    assert sorted(collect_rows(predictions_df)) == [(page, "art") for page in range(40)]
    # Nine edges lead to unreached pages, and two to each of the five with voting rounds left.
    assert index_sizes[0] > len(clique_edges) and index_sizes[1:] == [9 + 2 * 5]


@pytest.mark.parametrize(
    ("ballots", "per_save", "before_shedding"), [(4, 4, 99), (4, 3, 3), (1, 2, 6)]
)
def test_label_propagation_matches_reference_across_checkpoint_and_pruning_intervals(
    spark, monkeypatch, ballots, per_save, before_shedding
):
    rng = random.Random(2)
    links = [(page, page + rng.randint(1, 9)) for page in range(70) for _ in range(2)]
    labels = {
        0: "art",
        2: "food",
        5: "sport",
        7: "art",
        11: "food",
        60: "art",
        64: "sport",
    }
    monkeypatch.setattr(propagation, "STEPS_PER_SAVE", per_save)
    monkeypatch.setattr(topics, "STEPS_BEFORE_SHEDDING", before_shedding)
    edges_df = make_df(spark, links, "src bigint, dst bigint")
    labels_df = make_df(spark, list(labels.items()), "page_id bigint, topic string")
    expected = sorted(
        brute_force.propagate_topic_labels(links, labels, ballots).items()
    )
    assert (
        sorted(collect_rows(classify_by_neighbours(edges_df, labels_df, ballots)))
        == expected
    )


def test_classify_by_words_can_predict_topic_with_no_matching_training_words(spark):
    labels = [(0, "rare")] + [(page, "usual") for page in range(1, 60)]
    words = [(0, f"word{i}") for i in range(9)] + [(1, "other"), (99, "word0")]
    predictions_df = classify_by_words(
        make_df(spark, words, "page_id bigint, word string"),
        make_df(spark, labels, "page_id bigint, topic string"),
    )
    assert collect_rows(predictions_df) == [(99, "usual")]


def test_fit_themes_stops_at_convergence_tolerance(spark, tables):
    titles = tables["titles"][9 : 9 + len(PAGES)]
    words = {(page, word) for _, page, title, _ in titles for word in title.split()}
    model = fit_themes(
        make_df(spark, sorted(words), "page_id bigint, word string"), 3, 1e-3
    )
    within_tol = np.diff(model.likelihoods) <= 1e-3 * np.abs(model.likelihoods[1:])
    assert (
        list(within_tol[1:] & within_tol[:-1])
        == [False] * (len(within_tol) - 2) + [True]
        and not within_tol[0]
    )

"""Tests for reports with non-trivial algorithms against pure-Python reference implementations."""

from __future__ import annotations

import heapq
import math
import random
from os.path import commonprefix

import pytest

from linklex import scratch
from linklex.graph.boxes import mine_closed_itemsets
from linklex.graph.cover import greedy_set_cover
from linklex.operators.mentions import find_mentions
from linklex.operators.skew import ROWS_PER_SHARD_SETTING
from linklex.operators.spelling import suggest_spellings
from linklex.plans import crawl, dump, edits
from tests.brute_force import get_targets
from tests.support import (
    at,
    track_rows_read,
    make_df,
    read_part_lines,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_site,
)

LINKS_SCHEMA = "src bigint, dst bigint"


def are_one_edit_apart(left: str, right: str) -> bool:
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def test_suggests_most_frequent_word_within_one_edit(spark, as_if_large):
    rng = random.Random(1)
    words = {"".join(rng.choices("ab😀é\n", k=rng.randint(1, 5))) for _ in range(300)}
    counts = [(word, rng.choice([1, 2, 9, 10, 20, 100])) for word in sorted(words)]
    expected = []
    for word, cnt in counts:
        candidates = sorted(
            (-n, candidate)
            for candidate, n in counts
            if are_one_edit_apart(word, candidate)
        )
        expected += [
            (word, cnt, candidate, -n)
            for n, candidate in candidates[:1]
            if -n >= 10 * cnt
        ]
    counts_df = make_df(spark, [*counts, ("", 5000)], "word string, cnt bigint")
    assert sorted(collect_rows(suggest_spellings(counts_df, 10))) == expected


def test_spelling_scratch_size_is_linear_in_word_length(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    word, unrelated = (random.Random(seed).randbytes(50_000).hex() for seed in (1, 2))
    misspelled = word[:70_000] + word[70_001:]
    counts_df = make_df(
        spark, [(word, 10), (misspelled, 1), (unrelated, 1)], "word string, cnt bigint"
    )
    assert collect_rows(suggest_spellings(counts_df, 10)) == [(misspelled, 1, word, 10)]
    assert 0 < sum(file.stat().st_size for file in tmp_path.rglob("part-*")) < 15e6


def test_link_history_opens_new_period_when_link_is_restored(spark, tmp_path):
    updates = [
        (1, 5, [7, 8, 8], False, at(days=1)),
        (2, 5, [9], False, at(days=2)),
        (3, 5, [7], True, at(days=2)),
        (4, 5, [7, None], False, at(days=3)),
    ]
    site = write_site(
        tmp_path, link_lines=[(1, "5: 6"), (2, "5: 7")], page_updates=updates * 2
    )
    assert sorted(collect_rows(edits.link_history(spark, site))) == [
        (5, 6, 1, None, at(days=1)),
        (5, 7, 1, None, at(days=2)),
        (5, 7, 2, at(days=3), None),
        (5, 8, 1, at(days=1), at(days=2)),
    ]


def test_detects_reverts_in_edit_wars_and_nested_ranges(spark, as_if_large, tmp_path):
    rng = random.Random(2)
    histories = {
        1: [{7, 8}, *rng.choices([{7, 8}, {7}, set(), None], k=60)],
        2: [None, *({abs(i)} for i in range(-40, 41)), None],
        3: [set(), *({rng.randrange(150)} for _ in range(100))],
    }
    updates, expected = [], []
    for src, history in histories.items():
        previous_match = [
            max((n for n in range(revision) if history[n] == targets), default=revision)
            for revision, targets in enumerate(history)
        ]
        for revision, targets in list(enumerate(history))[1:]:
            dsts = [*targets, None, *targets] if targets else rng.choice([None, []])
            updates.append(
                (
                    1000 * src + revision,
                    src,
                    dsts,
                    targets is None,
                    at(days=revision // 3),
                )
            )
            restores = (
                previous_match[revision]
                if previous_match[revision] < revision - 1
                else None
            )
            undone_by = next(
                (
                    n
                    for n, previous in enumerate(previous_match)
                    if previous < revision < n
                ),
                None,
            )
            expected.append((1000 * src + revision, src, revision, restores, undone_by))
    lines = list(enumerate(["1: 8 8", "1: 7", "3:", "2: x"]))
    site = write_site(
        tmp_path, link_lines=lines, page_updates=updates[::-1] + updates[::7]
    )
    assert sorted(collect_rows(edits.edit_reverts(spark, site))) == expected


def test_finds_mentions_of_any_length(spark, as_if_large):
    rng = random.Random(3)
    long_name = rng.choices(["a", "b", ""], k=700)
    names = [
        long_name[start : start + rng.randint(1, 20)] for start in range(0, 600, 7)
    ]
    names += [
        long_name,
        long_name[5:518],
        long_name[100:356],
        long_name[100:356],
        long_name[-256:],
        [*long_name[9:300], "c"],
    ]
    names += [["a"] * 9, ["ab"]]
    expected = []
    for dst, name in enumerate(names):
        for src, words in enumerate(names if names.count(name) == 1 else ()):
            starts = [n for n in range(len(words)) if words[n : n + len(name)] == name]
            expected += [
                (src, dst, start + 1, len(name)) for start in starts[:1] if src != dst
            ]
    names_df = spark.createDataFrame(
        enumerate(names), "page_id bigint, words array<string>"
    )
    assert sorted(collect_rows(find_mentions(names_df))) == sorted(expected)


@pytest.mark.parametrize(
    ("min_referrers", "task_cells"), [(5, 50_000), (5, 25), (1, 200)]
)
def test_closed_itemsets_match_frequent_target_set_intersections(
    spark, configure, min_referrers, task_cells
):
    configure(ROWS_PER_SHARD_SETTING, str(task_cells))
    rng = random.Random(4)
    target_sets = [{0, *rng.sample(range(-6, 9), rng.randint(1, 7))} for _ in range(60)]
    target_sets += [
        {0, *range(100, 160), rng.randrange(9)} - {100 + n % 3} for n in range(20)
    ]
    target_sets += [set(range(-6, 400))]
    itemsets = set()
    for targets in map(frozenset, target_sets):
        itemsets |= {targets} | {targets & itemset for itemset in itemsets}
    support_counts = [
        (sorted(pages), sum(pages <= targets for targets in target_sets))
        for pages in itemsets
    ]
    expected = [
        (pages, n)
        for pages, n in support_counts
        if len(pages) >= 3 and n >= min_referrers
    ]

    links = make_df(
        spark,
        [(n, dst) for n, targets in enumerate(target_sets) for dst in targets],
        LINKS_SCHEMA,
    )
    assert sorted(collect_rows(mine_closed_itemsets(links, min_referrers))) == sorted(
        expected
    )


def test_navigation_boxes_include_cohesion(spark, tmp_path):
    lines = [f"{src}: 10 9 9" for src in range(40)] + [
        f"{src}: -3" for src in range(25)
    ]
    lines += [f"{src}: 100" for src in range(5, 25)] + [
        f"{src}: 7" for src in range(19)
    ]
    site = write_site(tmp_path, link_lines=list(enumerate([*lines, *lines, "19: 7 x"])))
    result = dump.navigation_boxes(spark, site)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "int",
        "bigint",
        "double",
    ]
    assert sorted(collect_rows(result)) == [
        ("-3 9 10", 3, 25, 25 / 40),
        ("-3 9 10 100", 4, 20, 0.5),
    ]


def test_navigation_boxes_read_links_to_infrequent_pages_only_twice(spark, tmp_path):
    infrequent_targets = [
        " ".join(map(str, range(100 * src, 100 * src + 100))) for src in range(1, 101)
    ]
    lines = [
        (src, f"{src}: 1 2 3 {targets}")
        for src, targets in enumerate(infrequent_targets)
    ]
    site = write_site(tmp_path, link_lines=lines)
    rows_read = track_rows_read(spark)
    assert collect_rows(dump.navigation_boxes(spark, site)) == [("1 2 3", 3, 100, 1.0)]
    assert rows_read() < 2.5 * 100 * len(lines)


@pytest.mark.parametrize(
    "lines", [[], [None, "", "1:", "x: 1 2 3"], ["1: 1 2 3 3"] * 25]
)
def test_empty_invalid_or_duplicate_lines_produce_no_navigation_boxes(
    spark, tmp_path, lines
):
    site = write_site(tmp_path, link_lines=list(enumerate(lines)))
    assert collect_rows(dump.navigation_boxes(spark, site)) == []


def test_closed_itemsets_ignore_null_sources_and_targets(spark):
    links = [(src, dst) for src in (None, 1, 2, 3) for dst in (None, 7, 8, 9)]
    assert collect_rows(
        mine_closed_itemsets(make_df(spark, links, LINKS_SCHEMA), 2)
    ) == [([7, 8, 9], 3)]


def greedy_cover_size(links: list[tuple]) -> int:
    heap = [
        (-len(targets), -src, targets) for src, targets in get_targets(links).items()
    ]
    covered, cover_size = set(), 0
    heapq.heapify(heap)
    while heap:
        _, src, targets = heapq.heappop(heap)
        if (uncovered := targets - covered) == targets:
            covered = covered | uncovered
            cover_size = cover_size + 1
        elif uncovered:
            heapq.heappush(heap, (-len(uncovered), src, uncovered))
    return cover_size


def test_recrawl_plan_covers_all_pages_with_near_greedy_size(spark, tmp_path):
    sample_dir = get_sample_data_dir("sf0.001")
    links = collect_rows(
        run_sql("SELECT src, dst FROM crawl_links WHERE dst IS NOT NULL", sample_dir)
    )
    (tmp_path / "part-left-over").write_text("1\n")
    result = collect_rows(crawl.recrawl_plan(spark, sample_dir, str(tmp_path)))
    selected_sources = {src for _, src in result}
    assert sorted(page for page, _ in result) == sorted({dst for _, dst in links})
    assert {(src, page) for page, src in result} <= set(links)
    assert len(selected_sources) <= math.ceil(1.05 * greedy_cover_size(links))
    assert sorted(map(int, sum(read_part_lines(tmp_path), []))) == sorted(
        selected_sources
    )


def test_set_cover_is_independent_of_row_order_and_sharding(spark, request):
    links = [(src, dst % 200) for src in range(200) for dst in (src, src + 1)]
    links += [(src, -1) for src in range(200)]
    baseline = sorted(
        collect_rows(greedy_set_cover(make_df(spark, links, LINKS_SCHEMA)))
    )
    request.getfixturevalue("as_if_large")
    assert (
        sorted(
            collect_rows(greedy_set_cover(make_df(spark, links[::-1], LINKS_SCHEMA)))
        )
        == baseline
    )
    assert sorted(dst for _, dst in baseline) == list(range(-1, 200))

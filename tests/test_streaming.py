"""Live tables against plain Python, over shuffled deliveries with crashes and restarts between."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linklex import streaming
from linklex.functions.lexicon import DELIMITERS
from linklex.functions.text import PADDING_CHARS
from linklex.sources.tables import SCHEMAS
from tests.awkward_site import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    at,
    track_rows_read,
    track_rows_shuffled,
    make_df,
    interrupt_commit,
    collect_rows,
)
from tests.test_records import parse_by_hand

TABLES = make_edge_case_tables()


def extract_word_events(tables):
    stopped = {word for (word,) in tables["stop_words"]}
    for *_, title, seen_at in tables["titles"]:
        for piece in re.findall(f"[^{re.escape(DELIMITERS)}\r\n]+", title or ""):
            if (word := piece.strip(PADDING_CHARS).lower()) not in stopped:
                yield word, seen_at


def extract_link_events(tables):
    return [
        (dst, seen)
        for _, dst, seen in tables["crawl_links"]
        if dst is not None and seen
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def time_range(instants):
    known = list(filter(None, instants))
    return min(known, default=None), max(known, default=None)


def top_items_per_period(pairs):
    for period, items in group_by_key(pairs):
        best = sorted((cnt, item) for item, cnt in Counter(items).items())[-10:]
        yield from ((period, item, cnt, pos) for pos, (cnt, item) in enumerate(best, 1))


def title_count(tables):
    return [
        (word, len(seen), *time_range(seen))
        for word, seen in group_by_key(extract_word_events(tables))
    ]


def daily_top_words(tables):
    return top_items_per_period(
        (seen_at.date(), word)
        for word, seen_at in extract_word_events(tables)
        if seen_at
    )


def sliding_top_links(tables):
    return top_items_per_period(
        (at(hours=6 * ((seen_at - at()) // timedelta(hours=6) - back)), page)
        for page, seen_at in extract_link_events(tables)
        for back in range(4)
    )


def league_ranks(tables):
    members = {page for (page,) in tables["league"]} - {None}
    counts = Counter(dst for _, dst, _ in tables["crawl_links"] if dst in members)
    return [
        (page, cnt, sum(n < cnt for n in counts.values()))
        for page, cnt in counts.items()
    ]


def orphan_pages(tables):
    lines = [
        (line_no, *parse_by_hand(line)[1:]) for line_no, line in tables["link_lines"]
    ]
    linked = {dst for *_, dsts in lines for dst in dsts or []} | {None}
    sources = group_by_key(
        (src, line_no) for line_no, src, _ in lines if src not in linked
    )
    return [(page, min(line_nos)) for page, line_nos in sources]


def distinct_links(tables):
    links = group_by_key(
        (link[:2], link[2]) for link in tables["crawl_links"] if link[1] is not None
    )
    return [(*pair, *time_range(seen), len(set(seen) - {None})) for pair, seen in links]


def live_in_degree(tables):
    in_order = sorted(tables["page_updates"], key=lambda update: (update[4], update[0]))
    current = {
        src: [] if removed else dsts or [] for _, src, dsts, removed, _ in in_order
    }
    links = group_by_key(
        (dst, src) for src, dsts in current.items() for dst in dsts if dst is not None
    )
    return [(page, len(sources), len(set(sources))) for page, sources in links]


def link_bursts(tables):
    for page, instants in group_by_key(extract_link_events(tables)):
        spells = []
        for instant in sorted(instants):
            if not spells or instant - spells[-1][-1] > timedelta(minutes=30):
                spells.append([])
            spells[-1].append(instant)
        yield from (
            (page, *time_range(spell), len(spell))
            for spell in spells
            if len(spell) >= 5
        )


def early_links(tables):
    links = dict(group_by_key(extract_link_events(tables)))
    for line_no, page, _, start in tables["titles"]:
        if page is not None and start:
            early = [
                seen
                for seen in links.get(page, [])
                if start <= seen < start + timedelta(1)
            ]
            yield line_no, page, len(early), min(early, default=None)


REFERENCE_IMPLEMENTATIONS = [
    title_count,
    daily_top_words,
    sliding_top_links,
    league_ranks,
    orphan_pages,
    distinct_links,
    live_in_degree,
    link_bursts,
    early_links,
]


class StreamingHarness:
    """Folders that rows are delivered to, and a live table that follows them."""

    def __init__(self, spark, root, name):
        self.spark = spark
        self.root = root
        self.kind = streaming.LIVE_TABLES[name]
        self.delivered = {**TABLES, **{feed: [] for feed in self.kind.FEEDS}}

    def deliver(self, feed, rows):
        (self.root / feed).mkdir(exist_ok=True)
        unfinished = self.root / feed / "_unfinished"
        pq.write_table(make_arrow_table(rows, SCHEMAS[feed]), unfinished)
        unfinished.rename(unfinished.with_name(f"{time.monotonic_ns()}.parquet"))
        self.delivered[feed] += rows

    def start(self, interval=None):
        spark, kind = self.spark, self.kind
        streams = [
            streaming.read_feed(spark, str(self.root / feed), feed)
            for feed in kind.FEEDS
        ]
        fixed = [make_df(spark, TABLES[table], SCHEMAS[table]) for table in kind.FIXED]
        return kind(spark, str(self.root / "live"), interval).follow(*streams, *fixed)

    def forget_last_batch(self):
        """Leave the checkpoint as a crash would that came just after the table took a batch."""
        commits = self.root / "live/checkpoints/table/commits"
        last = max(int(commit.name) for commit in commits.glob("[0-9]*"))
        for commit in [*commits.glob(f"{last}*"), *commits.glob(f".{last}.*")]:
            commit.unlink()

    def catch_up(self):
        return sorted(collect_rows(self.start().wait().read()))


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.mark.parametrize("definition", REFERENCE_IMPLEMENTATIONS)
def test_the_table_is_right_after_every_delivery_and_after_crashes(
    spark, tmp_path, definition
):
    feeds = StreamingHarness(spark, tmp_path, definition.__name__)
    for third in range(3):
        for feed in feeds.kind.FEEDS:
            feeds.deliver(
                feed, random.Random(4).sample(TABLES[feed], len(TABLES[feed]))[third::3]
            )
        if third == 1:
            feeds.forget_last_batch()
            with interrupt_commit(1, "/table/"), pytest.raises(StreamingQueryException):
                feeds.catch_up()
        assert feeds.catch_up() == sorted(definition(feeds.delivered))
    assert feeds.catch_up()


@pytest.mark.parametrize("name", streaming.LIVE_TABLES)
def test_an_empty_file_gives_an_empty_table(spark, tmp_path, name):
    feeds = StreamingHarness(spark, tmp_path, name)
    for feed in feeds.kind.FEEDS:
        feeds.deliver(feed, [])
    assert feeds.catch_up() == []


def test_an_orphan_is_withdrawn_and_bad_lines_are_set_aside_once(spark, tmp_path):
    feeds = StreamingHarness(spark, tmp_path, "orphan_pages")
    feeds.deliver("link_lines", [(10, "1: 2"), (11, "broken"), (12, " ")])
    assert feeds.catch_up() == [(1, 10)]
    feeds.deliver("link_lines", [(5, "3: 1"), (6, "2:")])
    assert feeds.catch_up() == [(3, 5)]
    rejected = spark.read.parquet(str(tmp_path / "live/rejected"))
    assert collect_rows(rejected) == [(11, "broken", "no_colon")]


def test_a_late_sighting_joins_two_spells(spark, tmp_path):
    feeds = StreamingHarness(spark, tmp_path, "link_bursts")
    feeds.deliver("crawl_links", [(1, 2, at())] * 5 + [(1, 2, at(hours=1))] * 5)
    assert len(feeds.catch_up()) == 2
    feeds.deliver("crawl_links", [(1, 2, at(minutes=30))])
    assert feeds.catch_up() == [(2, at(), at(hours=1), 11)]


def test_with_an_interval_the_stream_runs_until_stopped(spark, tmp_path):
    feeds = StreamingHarness(spark, tmp_path, "title_count")
    feeds.deliver("titles", [])
    live = feeds.start(interval="100 milliseconds")
    try:
        feeds.deliver("titles", [(1, 1, "late", None)])
        deadline = time.monotonic() + 60
        while live.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        live.stop()
    assert collect_rows(live.read()) == [("late", 1, None, None)]


@pytest.mark.parametrize("definition", [distinct_links, link_bursts, live_in_degree])
def test_a_small_batch_reads_a_small_part_of_a_large_table(
    spark, configure, tmp_path, definition
):
    configure("parquet.page.row.count.limit", "200")
    feeds = StreamingHarness(spark, tmp_path, definition.__name__)
    size = 20_000
    (feed,) = feeds.kind.FEEDS

    def row(number: int) -> tuple:
        if feed == "crawl_links":
            return number % 997, number // 5, at(minutes=3 * number)
        return number, number % size, [number, number + 1], False, at(minutes=number)

    feeds.deliver(feed, list(map(row, range(size))))
    feeds.start().wait()
    feeds.deliver(feed, list(map(row, range(size - 2, size + 3))))
    rows_read = track_rows_read(spark)
    live = feeds.start().wait()
    read = rows_read()

    result = sorted(collect_rows(live.read()))
    assert result == sorted(definition(feeds.delivered))
    assert 0 < read < len(result) / 5


def test_a_batch_of_ten_thousand_edits_reads_nothing_but_itself(spark, tmp_path):
    feeds = StreamingHarness(spark, tmp_path, "live_in_degree")
    feeds.deliver(
        "page_updates", [(n, n, [n + 1, 2**62 + 1], False, at()) for n in range(15_000)]
    )
    feeds.start().wait()
    edited = [
        (-n, n if n % 3 else 1, [n, n, None], n % 7 == 0, at(days=n % 5 - 1))
        for n in range(1, 10_001)
    ]
    feeds.deliver("page_updates", edited)
    rows_read = track_rows_read(spark)
    live = feeds.start().wait()
    assert rows_read() == 10_000
    assert sorted(collect_rows(live.read())) == sorted(live_in_degree(feeds.delivered))


def test_many_edited_pages_share_few_keys_of_the_state(spark, tmp_path, monkeypatch):
    feeds = StreamingHarness(spark, tmp_path, "live_in_degree")
    monkeypatch.setattr(feeds.kind, "STATE_SLOTS", 16, raising=False)
    for day in (1, 0, 2):
        edits = [
            (1000 * day + n, n, [n + day] * (n % 3), n % 7 == day, at(days=day))
            for n in range(100 * day, 600)
        ]
        feeds.deliver("page_updates", edits)
        live = feeds.start()
        (query,) = live._queries
        assert sorted(collect_rows(live.wait().read())) == sorted(
            live_in_degree(feeds.delivered)
        )
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 16


def test_a_new_sighting_is_shuffled_only_twice(spark, tmp_path):
    feeds = StreamingHarness(spark, tmp_path, "distinct_links")
    size = 5000
    sightings = [(n, n + 1, at(minutes=n)) for n in range(size)]
    feeds.deliver(
        "crawl_links", [*sightings, (0, 1, at()), (0, 1, at(days=2)), (0, 1, None)]
    )
    shuffled = track_rows_shuffled(spark)
    live = feeds.start().wait()
    assert shuffled() < 2.1 * size
    assert sorted(collect_rows(live.read())) == sorted(distinct_links(feeds.delivered))


def test_early_links_read_the_files_of_a_batch_once(spark, tmp_path):
    feeds = StreamingHarness(spark, tmp_path, "early_links")
    size = 5000
    for day in (0, 5):
        feeds.deliver("titles", [(day, 7, "title", at(days=day))])
        feeds.deliver(
            "crawl_links", [(0, n, at(days=day, seconds=n)) for n in range(size)]
        )
        rows_read = track_rows_read(spark)
        live = feeds.start().wait()
        assert size < rows_read() < 1.5 * size
    assert sorted(collect_rows(live.read())) == sorted(early_links(feeds.delivered))


@pytest.mark.parametrize("table", ["/sightings/", "/table/"])
def test_early_links_count_odd_rows_once_after_a_crash(spark, tmp_path, table):
    feeds = StreamingHarness(spark, tmp_path, "early_links")
    kept = spark.sparkContext._jsc.getPersistentRDDs
    kept_before = set(kept())
    links = [(1, 7, at(hours=30))] * 2 + [
        (1, None, at()),
        (1, 7, None),
        (7, 7, at(hours=44)),
    ]
    feeds.deliver(
        "titles", [(1, 7, None, at(hours=20)), (2, None, "a", at()), (3, 7, "b", None)]
    )
    feeds.deliver("crawl_links", links)
    assert feeds.catch_up() == [(1, 7, 2, at(hours=30))]

    feeds.deliver("titles", [(4, 7, "c", at(hours=30))] * 2 + [(5, 8, "d", at())])
    feeds.deliver("crawl_links", [*links, (2, 7, at(hours=20))])
    with interrupt_commit(1, table), pytest.raises(StreamingQueryException):
        feeds.catch_up()
    assert feeds.catch_up() == [
        (1, 7, 5, at(hours=20)),
        (4, 7, 6, at(hours=30)),
        (5, 8, 0, None),
    ]
    assert set(kept()) <= kept_before

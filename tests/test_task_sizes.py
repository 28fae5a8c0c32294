"""Reports with high-cardinality keys partition their work based on input size."""

from __future__ import annotations

import pytest

from linklex import session as settings
from linklex import streaming
from linklex.plans import crawl, edits
from tests.support import at, collect_rows, track_max_rows_per_task, write_site

NUM_ROWS = 12_000


@pytest.fixture
def rows_per_task(spark, configure, monkeypatch):
    """Track the maximum rows per task in a session that defaults to one shuffle partition."""
    monkeypatch.setattr(settings, "TASK_BYTES", 40_000, raising=False)
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return track_max_rows_per_task(spark)


def test_co_citations_are_counted_in_small_tasks(spark, tmp_path, rows_per_task):
    links = [
        (page // 2 * 2 + offset, NUM_ROWS + page, None)
        for page in range(NUM_ROWS)
        for offset in (0, 1)
    ]
    co_cited_df = crawl.co_cited_pages(spark, write_site(tmp_path, crawl_links=links))
    assert sorted(collect_rows(co_cited_df)) == [
        (page, page ^ 1, 2, 1) for page in range(NUM_ROWS, 2 * NUM_ROWS)
    ]
    assert rows_per_task() < NUM_ROWS / 2


def test_in_degree_is_refreshed_in_small_tasks(spark, tmp_path, rows_per_task):
    lines = [(page, f"{page}: {page + 1} {page + 2}") for page in range(NUM_ROWS)]
    site = write_site(
        tmp_path, link_lines=lines, page_updates=[(1, 5, [6, 9], False, at())]
    )
    assert sorted(collect_rows(edits.refresh_in_degree(spark, site))) == [
        (7, 2, 1),
        (9, 2, 3),
    ]
    assert rows_per_task() < NUM_ROWS / 2


def test_link_bursts_from_one_large_file_are_merged_in_small_tasks(
    spark, tmp_path, rows_per_task
):
    links = [(0, page, at(seconds=page)) for page in range(NUM_ROWS)] + [
        (1, 0, at(minutes=9))
    ] * 4
    site = write_site(tmp_path / "site", crawl_links=links)
    stream_df = streaming.read_feed(spark, f"{site}/crawl_links*", "crawl_links")
    bursts = (
        streaming.LinkBursts(spark, str(tmp_path / "live")).follow(stream_df).wait()
    )
    assert collect_rows(bursts.read()) == [(0, at(), at(minutes=9), 5)]
    assert rows_per_task() < NUM_ROWS * 0.6

"""Tests for line-level deduplication against handwritten cases and Python and SQL references."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from linklex.llm import queries, queries_sql
from linklex.llm.line_dedup import drop_duplicate_lines
from tests.llm.corpus import make_df_with_conflicting_columns
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_site,
)

BOILERPLATE_LINE = "All rights reserved"


def test_handles_edge_case_rows(spark, as_if_large):
    cases = [
        (
            1,
            f"{BOILERPLATE_LINE}\nmine\n{BOILERPLATE_LINE}",
            f"{BOILERPLATE_LINE}\nmine\n{BOILERPLATE_LINE}",
            3,
            0,
        ),
        (2, f"mine\n\t{BOILERPLATE_LINE.upper()} \r\n\nend", "mine\n\nend", 4, 1),
        (3, BOILERPLATE_LINE, "", 1, 1),
        (3, BOILERPLATE_LINE, "", 1, 1),
        (3, f"another text\n{BOILERPLATE_LINE}", "another text", 2, 1),
        (4, "ÄÄÄÄÄÄÄÄÄÄ\n😀😀😀😀😀😀😀😀😀", "ÄÄÄÄÄÄÄÄÄÄ\n😀😀😀😀😀😀😀😀😀", 2, 0),
        (5, "ääääääääää\n😀😀😀😀😀😀😀😀😀", "ääääääääää\n😀😀😀😀😀😀😀😀😀", 2, 0),
        (6, None, "", 1, 0),
        (7, "", "", 1, 0),
        (None, BOILERPLATE_LINE, BOILERPLATE_LINE, 1, 0),
    ]
    result = drop_duplicate_lines(
        make_df_with_conflicting_columns(spark, [case[:2] for case in cases])
    )
    assert Counter(collect_rows(result)) == Counter(
        (case[0], *case[2:]) for case in cases
    )
    assert (
        drop_duplicate_lines(make_df_with_conflicting_columns(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize(("min_documents", "dropped"), [(3, [0, 2, 1]), (4, [0, 0, 0])])
def test_threshold_counts_documents_not_line_occurrences(spark, min_documents, dropped):
    docs = make_df_with_conflicting_columns(
        spark,
        [
            (1, BOILERPLATE_LINE),
            (2, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
            (3, BOILERPLATE_LINE),
        ],
    )
    assert [
        row[3]
        for row in sorted(collect_rows(drop_duplicate_lines(docs, min_documents)))
    ] == dropped


def test_preserves_line_order_in_large_document(spark):
    lines = [f"line number {i}" for i in range(100_000)]
    docs = make_df_with_conflicting_columns(
        spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    )
    assert max(collect_rows(drop_duplicate_lines(docs))) == (
        2,
        "\n".join(lines[1::2]),
        100_000,
        50_000,
    )


def test_drops_lines_seen_in_earlier_documents_on_random_input(spark, as_if_large):
    rng = random.Random(6)
    pool = [
        f"{pad}{line}"
        for pad in ("", " ", "\v", "\xa0")
        for line in (BOILERPLATE_LINE, BOILERPLATE_LINE.upper())
    ]
    pool += [f"Élan {i}" * (1 + i % 2) for i in range(20)] + [""]
    rows = [
        (n, "\n".join(rng.choices(pool, k=rng.randint(1, 8)))) for n in range(-20, 60)
    ]
    seen, expected = set(), []
    for doc_id, text in rows:
        keyed_lines = [
            (line, line.encode().strip().lower().decode()) for line in text.split("\n")
        ]
        retained_lines = [
            line for line, key in keyed_lines if len(key) < 10 or key not in seen
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(keyed_lines),
                len(keyed_lines) - len(retained_lines),
            )
        )
        seen.update(key for _, key in keyed_lines)
    assert (
        sorted(
            collect_rows(
                drop_duplicate_lines(
                    make_df_with_conflicting_columns(spark, rows[::-1])
                )
            )
        )
        == expected
    )


def test_query_matches_reference_sql(spark, as_if_large, tmp_path):
    rng = random.Random(5)
    lines = [
        BOILERPLATE_LINE,
        f" {BOILERPLATE_LINE}\v",
        f"\xa0{BOILERPLATE_LINE}",
        "ten chars.",
        "nine char",
        "",
        "Other\rline",
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 6))), None) for n in range(60)
    ]
    for data_dir in (
        write_site(tmp_path, documents=[*rows, (99, None, None)]),
        get_sample_data_dir("sf0.01"),
    ):
        expected = run_sql(queries_sql.DEDUPLICATED_LINES, data_dir)
        assert_same_rows(
            queries.deduplicated_lines(spark, data_dir).toArrow(), expected
        )

"""Synthetic test data for a small site with nulls, duplicates, ties and malformed lines."""

from __future__ import annotations

import random

from tests.support import at

_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
_WORDS = [
    *(
        "List",
        "list",
        "LIST",
        "the",
        "The",
        "of",
        "new",
        "York",
        "2009",
        "don't",
        '"quoted"',
    ),
    *("café", "cafe\N{COMBINING ACUTE ACCENT}", "ÜBER", "Жук", "\N{GRINNING FACE}"),
    *("\N{FULLWIDTH LATIN SMALL LETTER Z}", "a\N{NO-BREAK SPACE}b", f"{_BOM}mark"),
    *("\x01", "\x02pad\x0b", "pad", "a\x0cb"),
]
_PAGES = [-4, 0, *range(1, 16), 5_000_000_007, 999_999_999_999_999_999]

EDGE_CASE_LINK_LINES = [
    *(
        None,
        "",
        " \t\r",
        "5",
        ":",
        ": 1",
        "x: 1",
        "1 2: 3",
        "5: 1 x",
        "5: 1.0",
        "5: 1-2",
        "+: 1",
    ),
    *(
        "5: 1234567890123456789",
        "1234567890123456789: 1",
        "5: ٣",
        "5:\N{NO-BREAK SPACE}1",
    ),
    *(
        "70:",
        "71: ",
        " 072 : +3: x",
        "73:\t1\x0b2\x0c3\r",
        "74: 74",
        "75::1",
        "76: 80 80\n",
    ),
    *(f"{_BOM}77: 1", "78: 1\N{LINE SEPARATOR}", "\x0179: 1"),
]
_EDGE_CASE_COUNT_LINES = [
    *(
        None,
        "",
        " ",
        "list",
        "list\t",
        "list\t-1",
        "list\t1.5",
        "list\t1\t2",
        "list\t 1",
        "3\t2\r",
    ),
    *(
        "\t4",
        "List\t2",
        '"q\t3',
        "03\t5",
        "+3\t1",
        "7\t0",
        "list\t1234567890123",
        f"{_BOM}mark\t9",
    ),
    *("two\nlines\x0b0\t50", "list\t60\n"),
    *["huge\t999999999999"] * 3,
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table. Page 1 is a hot key: about a third of sources and targets."""
    rng = random.Random(seed)

    def or_null(value):
        return None if rng.random() < 0.08 else value

    def rand_page() -> int:
        return 1 if rng.random() < 1 / 3 else rng.choice(_PAGES)

    def rand_pages(max_count: int) -> list[int]:
        return [rand_page() for _ in range(rng.randint(0, max_count))]

    def rand_time():
        return at(
            days=rng.choice([0, 1, 1, 2, 7, 8, 10]), minutes=30 * rng.randint(-3, 3)
        )

    def rand_text(max_words: int, separators: list[str]) -> str:
        words = rng.choices(_WORDS, k=rng.randint(0, max_words))
        return "".join(word + rng.choice(separators) for word in words)[
            : rng.choice([None, -1])
        ]

    titles = [or_null(rand_text(6, [*" _-,/(\t\r"])) for _ in range(150)] + [
        "New_York list"
    ] * 12
    titles += [" ".join(f"w{i}x" for i in range(140))] * 2 + ["...", ""]
    links = [
        f"{rand_page()}: {' '.join(map(str, rand_pages(5)))}" for _ in range(25)
    ] + EDGE_CASE_LINK_LINES
    crawl_links = [
        (rand_page(), or_null(rand_page()), or_null(rand_time())) for _ in range(220)
    ]
    crawl_links += [
        (60, None, at()),
        (61, 1, None),
        (62, 62, at()),
        (63, 2, at()),
        (1, 64, at()),
    ]
    updates = [
        (3 * i - 9, rng.choice([1, 2, 3, 4, 70, 90, 91, 92]))
        + (
            or_null([or_null(dst) for dst in rand_pages(4)]),
            rng.random() < 0.25,
            rand_time(),
        )
        for i in range(30)
    ]
    counts = [
        f"{rng.choice([*_WORDS, *_PAGES])}\t{rng.randint(0, 4)}" for _ in range(200)
    ]
    return {
        "titles": [
            (
                7 * i - 20,
                or_null(rng.choice([rand_page(), 60, 61, 99])),
                title,
                or_null(rand_time()),
            )
            for i, title in rng.sample(list(enumerate(titles)), len(titles))
        ]
        + [(5000, 98, None, at()), (5001, None, "lisst lost lit 😀list lsit", None)],
        "link_lines": [(3 * i, line) for i, line in enumerate(links + links[:3])],
        "crawl_links": crawl_links + crawl_links[:20],
        "page_updates": updates + updates[:5],
        "saved_counts": [
            (rng.choice([1, 2, 5]), rng.choice(["word", "page", "Word"]), line)
            for line in counts
        ]
        + [
            (2, kind, line)
            for kind in ("word", "page")
            for line in _EDGE_CASE_COUNT_LINES
        ],
        "league": [
            (page_id,) for page_id in (1, 2, 3, 3, 5, 7, 9, -4, 70, 404, 2**62, None)
        ],
        "league_members": [
            (rng.choice([1, 1, 2, 3]), or_null(rand_page())) for _ in range(45)
        ]
        + [(4, None), (5, 404)],
        "drawn_lines": [
            (
                rng.choice(["ann", " Ann\t", "BO", "", None]),
                or_null(7 * rng.randint(0, 175) - 20),
            )
            for _ in range(120)
        ],
        "page_topics": [
            (page_id, or_null(rng.choice(["art", "sport"]))) for page_id in _PAGES[:12]
        ],
        "stop_words": list(
            zip(["the", "of", "of", "New", "york ", "unused", "t", None])
        ),
        "documents": [
            (
                5 * i - 7,
                or_null(rand_text(25, [" ", ". ", "\n", "\r", "\r\n", "\n\n", "\x0b"])),
            )
            + (rng.choice(["en", "EN", "unknown", None]),)
            for i in rng.sample(range(30), 30)
        ]
        + [(500, "", "xx"), (501, "\n", "xx"), (502, "one two", "flat")],
    }

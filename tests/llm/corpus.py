"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df

SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score kept digest key row size count line lines pos pieces ids start offset length group"
    " signature fingerprint component_id text_hash quality features _shard"
).split()

SYLLABLES = {
    "north": "th er an ing ed wh st nd ly ou".split(),
    "south": "ción que ado ñ ja ll rr mi ez ó".split(),
    "east": "sch ung ü keit pf tz ä ie ß ber".split(),
}

# Fragments that cover the boundary cases of pre-tokenization.
_FRAGMENTS = [
    *"aers<!é😀中1 \n\t'\0\xa0\x1c\x85",
    *[
        "  ",
        "\r\n",
        "'re",
        "'ll",
        "23",
        "the",
        "aaaa",
        "ing",
        "..",
        "====",
        "<|endoftext|>",
    ],
]
edge_case_texts = st.lists(st.sampled_from(_FRAGMENTS), max_size=16).map("".join)


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    """Generate random words in one of the synthetic languages."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_prose(rng: random.Random, num_lines: int = 3, language: str = "north") -> str:
    """Generate text with one random sentence per line."""
    sentences = (
        " ".join(words(rng, rng.randint(8, 30), language)) for _ in range(num_lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_corrupted_text(rng: random.Random, num_lines: int = 3) -> str:
    """Generate low-quality text with all-caps words, symbol noise or repeated words."""
    corrupt = rng.choice(
        [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word}###",
            lambda word: f"{word} " * 5,
        ]
    )
    return "\n".join(" ".join(map(corrupt, words(rng, 15))) for _ in range(num_lines))


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, non-alphabetic and long texts, duplicates and extreme ids."""
    rng = random.Random(0)
    duplicate_text = make_prose(rng)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n"),
        (4, "12345 ... 😀"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (7, make_prose(rng, 2500)),
        (8, "x" * 100_000),
        (-(2**63), "Größe İstanbul ΣΊΣΥΦΟΣ 中文"),
        (2**63 - 1, "a <|endoftext|> b"),
        (None, "This row has no id at all."),
    ]


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    return make_df(spark, rows, schema).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def write_corpus(folder: Path, documents: list[tuple], labels: list[tuple] = ()) -> str:
    """Write ``(doc_id, text, lang)`` and ``(doc_id, quality)`` Parquet files; return the folder."""
    pq.write_table(
        make_arrow_table(documents, f"{SCHEMA}, lang string"),
        folder / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality bigint"),
        folder / "labels.parquet",
    )
    return str(folder)


def min_id_by_component(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the minimum id in its connected component."""
    min_ids = {doc_id: doc_id for doc_id in ids}
    while unmerged_edges := [
        edge for edge in edges if min_ids[edge[0]] != min_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            min_ids[src] = min_ids[dst] = min(min_ids[src], min_ids[dst])
    return min_ids

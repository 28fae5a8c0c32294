"""CLI tests for the file-based jobs, the launcher and the other commands."""

from __future__ import annotations

import hashlib
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import linklex
from linklex.cli import main
from linklex.functions.lexicon import DELIMITERS
from linklex.jobs import files
from linklex.sources.tables import SCHEMAS
from linklex.streaming import DistinctLinks
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    make_df,
    read_part_lines,
    collect_rows,
    write_site,
)
from tests.test_core_jobs import LINKS, TITLES

EXPECTED_OUTPUTS = {
    "A": ["2009\t1", "don't\t1", "list\t3", "new\t2", "schools\t2", "york\t1"],
    "B": ["don't\t1", "york\t1", "new\t2", "schools\t2", "list\t3"],
    "C": ["Mean\t1", "Sum\t9", "Min\t1", "Max\t3", "Var\t1"],
    "D": ["1", "5", "6"],
    "E": ["4\t1", "9\t1", "2\t2", "10\t2", "3\t3"],
    "F": ["4\t0", "2\t1", "10\t1", "3\t3"],
}


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def project(spark, tmp_path):
    (tmp_path / "misc").mkdir()
    (tmp_path / "titles").write_text("\n".join(TITLES))
    # The last two lines are intentionally malformed.
    (tmp_path / "links").write_text("\n".join([*LINKS, "", "7: 1 x", "no colon"]))
    (tmp_path / "misc/stopwords.txt").write_text("the\nof\nstop")
    (tmp_path / "misc/delimiters.txt").write_text(DELIMITERS)
    (tmp_path / "misc/league.txt").write_text("1\n2\n3\n4\n10\n99")
    return tmp_path


def test_launch_writes_and_prints_output_for_each_job(project, capsys):
    for letter, lines in EXPECTED_OUTPUTS.items():
        assert run("launch", letter, project) == 0
        assert capsys.readouterr().out.splitlines() == lines
    for letter, lines in EXPECTED_OUTPUTS.items():
        assert read_part_lines(project / f"{letter}-output") == [lines]


def test_quiet_launch_writes_output_without_printing(project, capsys):
    assert run("launch", "D", project, "--quiet") == 0
    assert capsys.readouterr().out == "" and read_part_lines(project / "D-output") == [
        EXPECTED_OUTPUTS["D"]
    ]


@pytest.mark.parametrize("letter", ["G", "a", "AB", ""])
def test_unknown_job_letter_fails_without_writing_output(project, letter):
    paths_before = sorted(project.rglob("*"))
    assert run("launch", letter, project) == 1
    assert sorted(project.rglob("*")) == paths_before


def test_exit_code_propagates_to_shell(tmp_path):
    command = [sys.executable, "-m", "linklex", "launch", "G", str(tmp_path)]
    process = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True
    )
    assert process.returncode == 1 and b"invalid choice" in process.stderr


def test_rerun_overwrites_partial_output(project):
    output = project / "out"
    (output / "_temporary").mkdir(parents=True)
    (output / "part-99999.txt").write_text("stale\t1\n")
    assert run("top-titles", project / "titles", output, "-n", 2) == 0
    assert read_part_lines(output) == [["schools\t2", "list\t3"]]


def test_part_files_are_sorted_and_top_n_output_is_single_file(project, as_if_large):
    (project / "many").write_text("\n".join(f"{page}: 0" for page in range(1, 120)))
    assert run("word-count", project / "many", project / "words") == 0
    assert run("orphan-pages", project / "many", project / "orphans") == 0
    assert run("top-words-cased", project / "many", project / "top", "-n", 500) == 0

    word_parts = read_part_lines(project / "words")
    orphan_parts = read_part_lines(project / "orphans")
    assert len(word_parts) > 1 and all(lines == sorted(lines) for lines in word_parts)
    assert len(orphan_parts) > 1 and all(
        lines == sorted(lines, key=int) for lines in orphan_parts
    )
    assert [len(lines) for lines in read_part_lines(project / "top")] == [120]


def test_custom_stop_word_and_delimiter_files_are_applied(project):
    (project / "underscore").write_text("_")
    options = ["--stop-words", project / "misc/stopwords.txt"]
    options += ["--delimiters", project / "underscore"]
    assert run("title-count", project / "titles", project / "out", *options) == 0
    words = {
        line.split("\t")[0]
        for lines in read_part_lines(project / "out")
        for line in lines
    }
    assert words == {
        "list",
        "schools",
        "list-of-schools",
        "(2009)",
        "don't",
        "new york, new list",
    }


def test_invalid_lines_are_quarantined(spark, project):
    assert run("top-popular-links", project / "links", project / "out") == 0
    rejected = pq.read_table(project / "out/_rejected", columns=["text", "status"])
    assert sorted(collect_rows(rejected)) == [
        ("7: 1 x", "bad_target"),
        ("no colon", "no_colon"),
    ]


def test_strict_mode_failure_preserves_previous_output(project, capsys):
    (project / "clean").write_text("1: 2\n\n")
    assert run("orphan-pages", project / "clean", project / "out", "--strict") == 0
    assert run("orphan-pages", project / "links", project / "out", "--strict") == 1
    assert "bad_target" in capsys.readouterr().err
    assert read_part_lines(project / "out") == [["1"]]


def test_invalid_arguments_fail_without_side_effects(project):
    paths_before = sorted(project.rglob("*"))
    assert run("top-titles", project / "titles", project / "out", "-n", 0) == 1
    assert run("word-count", project / "missing", project / "out") == 1
    assert run("word-count", project / "titles", project) == 1
    assert run("word-count", project / "misc", project / "misc/out") == 1
    assert run("word-count", project / "m*/*.txt", project / "misc") == 1
    assert run("word-count", project / "titles", project / "misc") == 1
    assert run("word-count", project / "titles", project / "links") == 1
    assert run("sampled-top-words", project / "titles", project / "out") == 1
    assert sorted(project.rglob("*")) == paths_before


def test_sampling_uses_normalized_seed(project):
    for output, seed in [("a", "Ann "), ("b", "ann")]:
        assert run("sampled-top-words", project / "titles", project / output, seed) == 0
    (words,) = read_part_lines(project / "a")
    assert [words] == read_part_lines(project / "b")
    assert words[0] == "list" and set(words) == {
        "list",
        "new",
        "schools",
        "stop",
        "york",
    }


@pytest.mark.parametrize("seed", ["ann", "bob"])
def test_seeded_sample_is_consistent_across_command_report_and_job(
    spark, tmp_path, seed
):
    titles = [f"w{first}{second}" for first in "abcdefgh" for second in "abcdefgh"]
    digests = (
        hashlib.sha1(f"{seed}:{draw}".encode()).hexdigest() for draw in range(40)
    )
    counts = Counter(titles[int(digest[:15], 16) % len(titles)] for digest in digests)
    expected = sorted(counts, key=lambda word: (-counts[word], word))[:5]

    (tmp_path / "titles").write_text("\n".join(titles))
    options = [seed, "--draws", 40, "-n", 5]
    assert (
        run("sampled-top-words", tmp_path / "titles", tmp_path / "command", *options)
        == 0
    )
    site = write_site(
        tmp_path / "site", titles=[(n, n, t, None) for n, t in enumerate(titles)]
    )
    options = [
        f"--parameter={setting}" for setting in (f"seed={seed}", "draws=40", "n=5")
    ]
    assert run("report", "sampled_top_words", site, tmp_path / "report", *options) == 0
    assert (
        read_part_lines(tmp_path / "command")
        == read_part_lines(tmp_path / "report/stored")
        == [expected]
    )

    titles_df = make_df(spark, list(enumerate(titles)), "line_no bigint, text string")
    assert [
        word
        for word, _ in collect_rows(linklex.sampled_top_words(titles_df, seed, 40, 5))
    ] == expected


def test_unknown_report_parameter_is_rejected(spark, tmp_path, capsys):
    site = write_site(tmp_path / "site")
    assert (
        run("report", "co_cited_pages", site, tmp_path / "out", "--parameter", "m=3")
        == 1
    )
    assert "only for the names ['n']" in capsys.readouterr().err


def test_link_job_writes_success_marker_only_after_rejected_lines(project, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    assert run("orphan-pages", project / "links", project / "out") == 0
    assert (project / "out/_SUCCESS").exists()
    monkeypatch.setattr(files, "write_table", crash)
    assert run("orphan-pages", project / "links", project / "out") == 1
    assert read_part_lines(project / "out") and not (project / "out/_SUCCESS").exists()


def test_incremental_title_merge_is_idempotent_and_rejects_modified_run(
    spark, tmp_path
):
    def run_merge(titles: list[tuple], count_lines: list[str]) -> tuple[int, dict]:
        title_rows = [(line_no, None, title, None) for line_no, title in titles]
        count_rows = [(1, "word", line) for line in count_lines]
        site = write_site(tmp_path / "site", titles=title_rows, saved_counts=count_rows)
        exit_code = run("report", "merge_saved_counts", site, tmp_path / "out")
        result = pq.read_table(tmp_path / "out/result", columns=["word", "cnt"])
        return exit_code, dict(collect_rows(result))

    batch1 = [(1, "apple")]
    batch2 = [(2, "pear apple")]
    saved_counts = ["apple\t10"]
    assert run_merge(batch1, saved_counts) == (0, {"apple": 11})
    assert (
        run_merge(batch2, saved_counts)
        == run_merge(batch2, saved_counts)
        == (0, {"apple": 12, "pear": 1})
    )
    assert run_merge([*batch1, *batch2, (3, "pear")], saved_counts) == (
        0,
        {"apple": 12, "pear": 2},
    )
    assert run_merge(batch1, [*saved_counts, "plum\t1"]) == (
        1,
        {"apple": 12, "pear": 2},
    )


def test_top_saved_words_aggregates_counts_per_run(spark, tmp_path):
    for run_no, content in {
        1: "a\t2\nb\t3\na\t2\nbroken\n",
        2: "c\t1\nd\t1\n\n",
    }.items():
        (tmp_path / f"runs/run_no={run_no}").mkdir(parents=True)
        (tmp_path / f"runs/run_no={run_no}/part-0").write_text(content)
    assert run("top-saved-words", tmp_path / "runs", tmp_path / "out", "-n", 1) == 0
    assert sorted(collect_rows(pq.read_table(tmp_path / "out"))) == [
        (1, "a", 4, 1),
        (2, "d", 1, 1),
    ]
    assert collect_rows(pq.read_table(tmp_path / "out/_rejected")) == [("broken", 1)]


def test_report_writes_result_table_and_output_files(spark, tmp_path):
    site = write_site(tmp_path / "site", link_lines=[(1, "1: 2 2")])
    assert run("report", "in_degree_all", site, tmp_path / "out") == 0
    assert sorted(collect_rows(pq.read_table(tmp_path / "out/result"))) == [
        (1, 0),
        (2, 2),
    ]
    assert read_part_lines(tmp_path / "out/stored") == [["1\t0", "2\t2"]]


def test_follow_processes_available_files(spark, tmp_path):
    (tmp_path / "crawl_links.parquet").mkdir()
    links = make_arrow_table([(1, 2, None)], SCHEMAS["crawl_links"])
    pq.write_table(links, tmp_path / "crawl_links.parquet/first.parquet")
    assert run("follow", "distinct_links", tmp_path, tmp_path / "live") == 0
    assert collect_rows(DistinctLinks(spark, str(tmp_path / "live")).read()) == [
        (1, 2, None, None, 0)
    ]

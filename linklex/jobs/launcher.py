"""Run the six standard jobs, identified by letter, on a project directory.

Each job writes to its own ``<letter>-output`` subdirectory. The expected inputs are::

    titles                 one title per line (a file or a directory)
    links                  the link dump (a file or a directory)
    misc/stopwords.txt     one stop word per line
    misc/delimiters.txt    the characters that separate words
    misc/league.txt        one page id per line
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linklex.jobs import files
from linklex.sources.text import read_lines

LETTERS = tuple("ABCDEF")


@dataclass(frozen=True)
class Project:
    """Input and output paths within a project directory."""

    root: str

    @property
    def titles(self) -> str:
        return f"{self.root}/titles"

    @property
    def links(self) -> str:
        return f"{self.root}/links"

    @property
    def stop_words(self) -> str:
        return f"{self.root}/misc/stopwords.txt"

    @property
    def delimiters(self) -> str:
        return f"{self.root}/misc/delimiters.txt"

    @property
    def league(self) -> str:
        return f"{self.root}/misc/league.txt"

    def output(self, letter: str) -> str:
        return f"{self.root}/{letter}-output"


def launch(spark: SparkSession, letter: str, project: Project, n: int = 5) -> DataFrame:
    """Run one job, overwriting only its own previous output, and return the lines it wrote.

    A counts the title words, B lists the top words, C summarizes their counts, D lists the
    orphan pages, E lists the most linked pages and F ranks the league.
    """
    if letter not in LETTERS:
        raise ValueError(
            f"there is no job {letter!r}; choose one of {', '.join(LETTERS)}"
        )
    title_kwargs = {
        "source": project.titles,
        "stop_words": project.stop_words,
        "delimiters": project.delimiters,
    }
    job = {
        "A": partial(files.title_count, **title_kwargs),
        "B": partial(files.top_titles, **title_kwargs, n=n),
        "C": partial(files.top_title_statistics, **title_kwargs, n=n),
        "D": partial(files.orphan_pages, source=project.links),
        "E": partial(files.top_popular_links, source=project.links, n=n),
        "F": partial(
            files.popularity_league, source=project.links, league=project.league
        ),
    }[letter]
    job(spark, output=project.output(letter))
    return read_lines(spark, project.output(letter))

"""Source tables in a data directory and the derived views shared across reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linklex.operators.links import explode_links, in_degree, parse_adjacency
from linklex.operators.skew import join_skewed
from linklex.sources.tables import read_documents, read_table


@dataclass(frozen=True)
class SiteTables:
    """Lazy access to the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table defined in :data:`linklex.sources.tables.SCHEMAS`."""
        return read_table(self.spark, self.data_dir, name)

    @property
    def titles(self) -> DataFrame:
        """One row per title line."""
        return self.table("titles")

    @property
    def title_texts(self) -> DataFrame:
        """The titles as a corpus, with the single column ``text``."""
        return self.titles.select(col("title").alias("text"))

    @property
    def stop_words(self) -> DataFrame:
        """The stop word table."""
        return self.table("stop_words")

    @property
    def documents(self) -> DataFrame:
        """The corpus of long-form documents."""
        return read_documents(self.spark, self.data_dir)

    @property
    def crawl(self) -> DataFrame:
        """One edge per link observed by the crawler."""
        return self.table("crawl_links")

    @property
    def adjacency(self) -> DataFrame:
        """Adjacency lists parsed from the valid lines of the link dump."""
        return parse_adjacency(self.table("link_lines").select("line"), "line")

    @property
    def dump_edges(self) -> DataFrame:
        """One edge per target listed in the link dump."""
        return explode_links(self.adjacency)

    @property
    def league(self) -> DataFrame:
        """The pages of the selected league; may contain duplicates and nulls."""
        return self.table("league")

    @property
    def members(self) -> DataFrame:
        """The distinct ``league_id``, ``page_id`` rows of all leagues."""
        return self.table("league_members").dropna().distinct()

    @property
    def member_counts(self) -> DataFrame:
        """The members of all leagues with their crawl in-degree, 0 for unlinked members."""
        member_degrees = join_skewed(
            self.members, in_degree(self.crawl), ["page_id"], "left"
        )
        return member_degrees.fillna(0, ["cnt"])

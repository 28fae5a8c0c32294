"""Read and write a site's Parquet tables, each stored as the file or directory ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklex import filesystem
from linklex.scratch import new_scratch_path

SCHEMAS = {
    "titles": "line_no bigint, page_id bigint, title string, seen_at timestamp",
    "link_lines": "line_no bigint, line string",
    "crawl_links": "src bigint, dst bigint, seen_at timestamp",
    "page_updates": (
        "update_id bigint, src bigint, dsts array<bigint>, removed boolean, edited_at timestamp"
    ),
    "saved_counts": "run_no bigint, kind string, line string",
    "league": "page_id bigint",
    "league_members": "league_id bigint, page_id bigint",
    "drawn_lines": "user_name string, line_no bigint",
    "page_topics": "page_id bigint, topic string",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string, lang string",
}

# Session config key for repartitioning a corpus that has too few row groups to use all cores.
DOCUMENT_PARTITIONS_SETTING = "spark.linklex.documentPartitions"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it only if a partition count is configured."""
    documents = read_table(spark, data_dir, "documents")
    num_partitions = spark.conf.get(DOCUMENT_PARTITIONS_SETTING, None)
    return (
        documents.repartition(int(num_partitions), "doc_id")
        if num_partitions
        else documents
    )


def write_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` (default: a new scratch path) and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    filesystem.require_safe_to_overwrite(spark, path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

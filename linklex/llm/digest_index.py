"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from linklex import filesystem
from linklex.llm.documents import WHITE_SPACE, filter_by_verdicts
from linklex.operators.ranking import require_positive
from linklex.operators.skew import join_skewed
from linklex.scratch import materialize
from linklex.session import overriding, use_default_settings

_SCHEMA = "digest binary, keep_id bigint"
_FOLDER_PREFIX = "buckets-"

# Commit marker: a compacted generation is ignored until its directory contains this file.
_COMPLETE = "_COMPLETE"

# Lets Spark reuse the on-disk sort order. Only takes effect when each bucket is a single file.
_STORED_ORDER = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

# Forces a bucketed scan. Otherwise Spark optimizes away a repartition into the same buckets and
# then reads file by file.
_BUCKET_BY_BUCKET = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


class _IndexGeneration(NamedTuple):
    """A versioned index directory. ``generation`` starts at 0 and increments on each compaction."""

    generation: int
    buckets: int

    @property
    def name(self) -> str:
        suffix = f".{self.generation}" if self.generation else ""
        return f"{_FOLDER_PREFIX}{self.buckets}{suffix}"

    @classmethod
    def from_name(cls, name: str) -> _IndexGeneration:
        buckets, _, generation = name.removeprefix(_FOLDER_PREFIX).partition(".")
        return cls(int(generation or 0), int(buckets))


def digest_documents(docs_df: DataFrame) -> DataFrame:
    """Materialize the ``doc_id``, ``text_hash``, ``n_chars`` and ``digest`` of each row.

    The digest is the SHA-256 of the full text with ASCII whitespace removed. Null text is treated
    as empty.
    """
    text = coalesce("text", lit(""))
    normalized = regexp_replace(text, f"[{WHITE_SPACE}]+", "")
    return materialize(
        docs_df.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            length(text).alias("n_chars"),
            unhex(sha2(normalized, 256)).alias("digest"),
        )
    )


class DigestIndex:
    """A persistent index at ``path`` that maps each digest seen so far to the document kept for it.

    The index is a Parquet table bucketed and sorted by digest, so a batch can be sort-merge joined
    against it without shuffling the index. Only one writer may append at a time. The number of
    ``buckets`` is fixed by the first batch and defaults to the session's shuffle partition count.
    It is encoded in the directory name, so no persistent metastore is required.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark, self._path = spark, path
        latest = max(filter(self._is_complete, self._folders()), default=None)
        if latest and buckets not in (None, latest.buckets):
            raise ValueError(
                f"the index at {path} has {latest.buckets} buckets, not {buckets}"
            )
        if buckets is None:
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        require_positive(buckets=buckets)
        self._folder = latest or _IndexGeneration(0, buckets)

    def as_table(self) -> AbstractContextManager[str]:
        """Register the index as an external table and yield its name. Files are kept on exit."""
        return self._registered(self._folder)

    def add(self, digests_df: DataFrame) -> DataFrame:
        """Add a batch from :func:`digest_documents` to the index and flag the rows to keep.

        A digest that is already indexed keeps its existing document. Among new duplicates, the
        longest text is kept, with ties broken by lowest ID (nulls last). Each row gains ``keep_id``
        (the ID of the kept document), ``kept`` and ``group_size`` (the number of rows in the batch
        with its digest). Identical rows are all counted and get the same verdict.

        Idempotent: re-adding a batch, even after a partial failure, produces the same verdicts and
        the same index. An empty batch is a no-op.
        """
        sort_key = struct(-col("n_chars"), col("doc_id").isNull(), "doc_id")
        groups_df = materialize(
            digests_df.groupBy("digest").agg(
                min_by("doc_id", sort_key).alias("keep_id"),
                count("*").alias("group_size"),
            )
        )
        with (
            self.as_table() as table_name,
            use_default_settings(self._spark, _STORED_ORDER),
        ):
            # Scan the index only once, keeping the entries that also occur in this batch.
            index_df = self._spark.table(table_name).hint("merge")
            existing_df = materialize(
                groups_df.drop("keep_id").join(index_df, "digest")
            )
            new_df = materialize(
                groups_df.join(existing_df.hint("merge"), "digest", "left_anti")
            )
            bucketed_df = new_df.select("digest", "keep_id").repartition(
                self._folder.buckets, "digest"
            )
            bucketed_df.write.insertInto(table_name)
        verdicts_df = join_skewed(
            digests_df, existing_df.unionByName(new_df), ["digest"], size="group_size"
        )
        return verdicts_df.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))

    def keep_new(self, docs_df: DataFrame) -> DataFrame:
        """Add the documents to the index and return the kept ones, dropping duplicate rows."""
        return filter_by_verdicts(docs_df, self.add(digest_documents(docs_df)))

    def files_per_bucket(self) -> float:
        """Return the mean number of files per bucket. Each batch adds at most one per bucket."""
        file_names = filesystem.list_names(self._spark, self._location(self._folder))
        return (
            sum(name.startswith("part-") for name in file_names) / self._folder.buckets
        )

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the index as one sorted file per bucket, optionally with a new bucket count.

        The next batch can then be joined without sorting the index. The new generation only becomes
        active once it is fully written, so a partial failure leaves the index unchanged. Old
        directories are not deleted; see :meth:`superseded`. Other instances that have this index
        open must reopen it.
        """
        buckets = self._folder.buckets if buckets is None else buckets
        require_positive(buckets=buckets)
        target = _IndexGeneration(
            max(self._folders(), default=self._folder).generation + 1, buckets
        )
        with (
            self.as_table() as source_table,
            self._registered(target) as target_table,
            overriding(self._spark, _BUCKET_BY_BUCKET),
        ):
            self._spark.table(source_table).repartition(
                buckets, "digest"
            ).write.insertInto(target_table)
        filesystem.create_marker(self._spark, f"{self._location(target)}/{_COMPLETE}")
        self._folder = target

    def superseded(self) -> list[str]:
        """Return the directories replaced by compaction, which are safe to delete."""
        return [
            self._location(folder)
            for folder in self._folders()
            if folder < self._folder
        ]

    def _folders(self) -> list[_IndexGeneration]:
        names = filesystem.list_names(self._spark, self._path)
        return [
            _IndexGeneration.from_name(name)
            for name in names
            if name.startswith(_FOLDER_PREFIX)
        ]

    def _location(self, folder: _IndexGeneration) -> str:
        return f"{self._path}/{folder.name}"

    def _is_complete(self, folder: _IndexGeneration) -> bool:
        marker_path = f"{self._location(folder)}/{_COMPLETE}"
        return not folder.generation or filesystem.exists(self._spark, marker_path)

    @contextmanager
    def _registered(self, folder: _IndexGeneration) -> Iterator[str]:
        table_name = f"digest_index_{uuid.uuid4().hex}"
        escaped_location = (
            self._location(folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        filesystem.make_dirs(self._spark, self._location(folder))
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} ({_SCHEMA}) USING parquet CLUSTERED BY (digest)"
            f" SORTED BY (digest) INTO {folder.buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

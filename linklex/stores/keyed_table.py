"""Merge-on-read upserts and deletes on plain Parquet, which does not support ``MERGE``.

Each batch writes only its changed rows to a new directory, then commits by creating an empty marker
file containing the batch name in its filename. Readers see only committed directories and merge
them by key. Writes are therefore atomic, and replaying a committed batch is a no-op.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, rank, xxhash64
from pyspark.sql.types import StructType

from linklex import filesystem

# Maximum number of cluster values that a lookup pushes down to the scan as an IN filter.
_MAX_LISTED_CLUSTERS = 1_000


def batch_checksum(*columns: Column | str) -> Column:
    """Return an order-independent checksum of all rows, including duplicates, to name a batch."""
    return F.sum(xxhash64(*columns).cast("decimal(20,0)"))


class _Commit(NamedTuple):
    """A committed data directory that supersedes all earlier versions from ``since`` onward."""

    version: int
    since: int
    batch: str

    @property
    def marker(self) -> str:
        return f"{self.version:012d}.{self.since}.{quote(self.batch, safe='')}"

    @classmethod
    def from_marker(cls, marker: str) -> _Commit:
        version, since, batch = marker.split(".", 2)
        return cls(int(version), int(since), unquote(batch))


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    active: list[_Commit] = []
    for commit in commits:
        active = [
            *(previous for previous in active if previous.version < commit.since),
            commit,
        ]
    return active


class KeyedTable:
    """A snapshot of the table at ``path`` when opened, plus the commits made by this instance.

    A key may have multiple rows, which a batch replaces together. Only one writer is supported.
    Once there are more than ``compact_after`` active commits, the newest are compacted into one to
    bound read amplification. A commit is compacted only when later commits add up to at least its
    size, so a small batch never triggers a rewrite of a large table.

    ``cluster`` is an integer clustering column, such as a day or a hash of the key. Rows with the
    same value are co-located, so lookups on it can skip unrelated files and row groups.
    """

    # Data is written once and retained, so a higher compression ratio is worth the cost.
    _CODEC = "zstd"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 16,
        cluster: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._fields = StructType.fromDDL(schema).fields
        self._stored_schema = f"{schema}, _version bigint, _deleted boolean"
        self._compact_after = compact_after
        self._cluster = cluster
        markers = filesystem.list_names(spark, f"{path}/commits")
        self._commits = [_Commit.from_marker(marker) for marker in markers]
        self._written: set[str] = set()

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return [commit.batch for commit in self._commits if commit.batch]

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` and filtered by ``where``.

        The columns of ``matching`` must be immutable for a given key. Once ``where`` is true for a
        key, it must remain true for all later versions of that key.
        """
        return self._read(self._commits, matching, where)

    def as_of(self, batch: str) -> DataFrame:
        """Return a snapshot of the table immediately after ``batch`` was committed."""
        return self._read(self._commits[: self._version_of(batch) + 1])

    def merge(self, batch: str, df: DataFrame, delete: Column | None = None) -> None:
        """Upsert ``df`` by key, deleting the keys for which ``delete`` is true."""
        if batch not in self.batches:
            self._commit(batch, df, len(self._commits), delete)
            self._compact()

    def replace(self, batch: str, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        if batch not in self.batches:
            self._commit(batch, df, since=0)

    def added(self, batch: str) -> DataFrame:
        """Return the rows upserted by a merged batch."""
        return self._live(self._scan([self._commits[self._version_of(batch)]]))

    def changes(self, batch: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows a merged batch replaced or deleted, and the rows it upserted."""
        version = self._version_of(batch)
        keys = self._scan([self._commits[version]]).select(*self._key)
        return self._read(self._commits[:version], keys), self.added(batch)

    def superseded(self, keep: int = 16) -> list[str]:
        """List removable directories: those not needed to read the last ``keep`` versions."""
        old_commits = self._commits[: max(len(self._commits) - keep, 0)]
        return sorted(
            map(self._folder, set(old_commits) - set(_get_active_commits(old_commits)))
        )

    def expire(self, keep: int = 16) -> None:
        """Delete superseded directories, but only those written by this instance."""
        for directory in self._written.intersection(self.superseded(keep)):
            filesystem.remove(self._spark, directory)
            self._written.remove(directory)

    def _version_of(self, batch: str) -> int:
        return [commit.batch for commit in self._commits].index(batch)

    def _commit(
        self, batch: str, df: DataFrame, since: int, delete: Column | None = None
    ) -> None:
        commit = _Commit(len(self._commits), since, batch)
        df = df.select(
            *[col(field.name).cast(field.dataType) for field in self._fields],
            lit(commit.version).cast("bigint").alias("_version"),
            (lit(False) if delete is None else delete.eqNullSafe(True)).alias(
                "_deleted"
            ),
        )
        if self._cluster:
            df = df.hint("rebalance", self._cluster).sortWithinPartitions(self._cluster)
        df.write.mode("overwrite").parquet(
            self._folder(commit), compression=self._CODEC
        )
        filesystem.create_marker(self._spark, f"{self._path}/commits/{commit.marker}")
        self._commits.append(commit)
        self._written.add(self._folder(commit))

    def _compact(self) -> None:
        active = _get_active_commits(self._commits)
        if len(active) <= max(self._compact_after, 1):
            return
        sizes = [
            filesystem.size_in_bytes(self._spark, self._folder(commit))
            for commit in active
        ]
        eligible_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        if eligible_indices:
            to_compact = active[eligible_indices[0] :]
            df = self._combine(self._scan(to_compact[:1]), self._scan(to_compact[1:]))
            # Tombstones are needed only while an older commit may still contain their keys.
            df = df if to_compact[0].since else df.filter(~col("_deleted"))
            self._commit("", df, to_compact[0].since, col("_deleted"))

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._key).orderBy(desc("_version"))
        )
        latest_df = (
            delta_df.withColumn("age", version_rank).filter(col("age") == 1).drop("age")
        )
        return self._sift(
            base_df, delta_df.select(*self._key), "left_anti"
        ).unionByName(latest_df)

    def _sift(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return df.join(keys, keys.columns, how)

    def _in_clusters_of(self, matching: DataFrame) -> Column:
        clusters_df = (
            matching.select(self._cluster).dropna().distinct().orderBy(self._cluster)
        )
        values = [value for (value,) in clusters_df.take(_MAX_LISTED_CLUSTERS + 1)]
        if not values:
            return lit(False)
        in_filter = expr(f"{self._cluster} in ({', '.join(map(str, values))})")
        range_filter = col(self._cluster) >= values[0]
        return (
            range_filter
            if len(values) > _MAX_LISTED_CLUSTERS
            else range_filter & in_filter
        )

    def _read(
        self,
        commits: list[_Commit],
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        where = lit(True) if where is None else where
        if commits and matching is not None and self._cluster in matching.columns:
            where &= self._in_clusters_of(matching)

        def scan_filtered(selected_commits: list[_Commit]) -> DataFrame:
            df = self._scan(selected_commits).filter(where)
            return df if matching is None else self._sift(df, matching, "left_semi")

        active = _get_active_commits(commits)
        base_df = scan_filtered(active[:1])
        df = (
            self._combine(base_df, scan_filtered(active[1:]))
            if active[1:]
            else self._alone(base_df)
        )
        return self._live(df)

    def _alone(self, base_df: DataFrame) -> DataFrame:
        """Return the rows of a table with a single active commit."""
        return base_df

    def _folder(self, commit: _Commit) -> str:
        return f"{self._path}/data/{commit.version:012d}"

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        df = self._spark.read.schema(self._stored_schema).parquet(
            *map(self._folder, commits)
        )
        return df if commits else df.limit(0)

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("_deleted")).select(
            *[field.name for field in self._fields]
        )


class RunningTotals(KeyedTable):
    """A keyed table that aggregates each batch into the existing values instead of replacing them.

    Each batch is pre-aggregated and appended without reading stored data; reads and compactions
    aggregate across batches. Every expression in ``totals`` must therefore support partial
    aggregation, like sum, min and max. A key is deleted when ``is_void`` is true for its totals,
    which must imply that they have no effect on later aggregation (for example, a sum of zero).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        totals: Mapping[str, Column],
        is_void: Column | None = None,
        compact_after: int = 16,
        cluster: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, key, compact_after, cluster)
        self._totals = [total.alias(name) for name, total in totals.items()]
        self._is_void = lit(False) if is_void is None else is_void

    def add(self, batch: str, df: DataFrame) -> None:
        """Aggregate ``df`` and add it to the totals, unless the batch is already committed."""
        self.merge(batch, self._fold(df), col("_deleted"))

    def _fold(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._key)
            .agg(*self._totals)
            .withColumn("_deleted", self._is_void)
        )

    def _combine(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return self._fold(base_df.unionByName(delta_df))


class DeferredTotals(RunningTotals):
    """Running totals for keys that rarely repeat within a batch.

    Pre-aggregating such a batch would shuffle every row for little reduction. It is appended as is,
    and aggregation is deferred to reads and compactions, which aggregate across batches anyway.
    """

    def add(self, batch: str, df: DataFrame) -> None:
        """Append ``df`` without aggregating it, unless the batch is already committed."""
        self.merge(batch, df)

    def _alone(self, base_df: DataFrame) -> DataFrame:
        return self._fold(base_df)

"""Shared infrastructure for live tables: file sources, checkpointing and exactly-once merges."""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linklex.operators.ranking import top_n_per_group
from linklex.scratch import materialize, scratch_scope
from linklex.session import use_default_settings
from linklex.sources.tables import SCHEMAS
from linklex.stores.keyed_table import KeyedTable

# Without a watermark, state grows with the number of keys, so keep it on disk instead of the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream with the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


class LiveTable:
    """A table stored in ``folder`` and the streaming query that keeps it up to date.

    ``follow`` starts the query or resumes it from its checkpoint. With a trigger ``interval`` such
    as ``"1 minute"`` it runs until stopped; otherwise it processes the available files and exits.
    """

    # The input tables of ``follow``, in argument order: streaming inputs, then static inputs.
    FEEDS: ClassVar[Sequence[str]]
    FIXED: ClassVar[Sequence[str]] = ()

    # Storage layout; see ``KeyedTable``.
    SCHEMA: ClassVar[str]
    KEY: ClassVar[Sequence[str]]
    CLUSTER: ClassVar[str | None] = None

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self._spark, self._folder = spark, folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._table = self._open()
        self._queries: list[StreamingQuery] = []

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch. Does not require a running stream."""
        return self._open().read()

    def wait(self) -> Self:
        """Block until the stream terminates, and raise its exception if it failed."""
        try:
            running = list(self._queries)
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop the stream. An incomplete batch is replayed on restart."""
        while self._queries:
            self._queries.pop().stop()

    def superseded(self) -> list[str]:
        """Return the paths of superseded table versions that are safe to delete.

        A running stream deletes the ones it wrote itself, but not those from earlier runs.
        """
        return [
            path
            for table in (self._table, *self._helpers())
            for path in table.superseded()
        ]

    def _helpers(self) -> Sequence[KeyedTable]:
        """Return the auxiliary tables that ``_merge`` maintains."""
        return ()

    def _merge(self, batch: str, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the table."""
        self._table.merge(batch, batch_df)

    def _open(self) -> KeyedTable:
        path = f"{self._folder}/table"
        return KeyedTable(
            self._spark, path, self.SCHEMA, self.KEY, cluster=self.CLUSTER
        )

    def _follow(self, stream: DataFrame, output_mode: str = "update") -> Self:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = f"batch-{batch_id}"
            if batch in self._table.batches:
                # Already committed to the table, but the batch must still run to update the state.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(self._spark):
                self._merge(batch, batch_df)
            for table in (self._table, *self._helpers()):
                table.expire()

        self._start(
            stream.writeStream.outputMode(output_mode).foreachBatch(write_batch),
            "table",
        )
        return self

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/{name}"
        )
        with use_default_settings(self._spark, _STATE_STORE_SETTINGS):
            self._queries.append(writer.trigger(**self._trigger).start())


class StreamingTopN(LiveTable):
    """Maintains the top N values of ``ITEM`` per ``KEY`` from a stream of running counts.

    Counts never decrease, so the new top N is drawn from the stored top N and the counts updated
    in the batch. Keys that are not in the batch are left unchanged.
    """

    ITEM: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None, n: int = 10
    ) -> None:
        super().__init__(spark, folder, interval)
        self._n = n

    def _merge(self, batch: str, batch_df: DataFrame) -> None:
        batch_top_n = materialize(
            top_n_per_group(batch_df, self.KEY, self.ITEM, self._n)
        )
        candidates = (
            self._table.read(matching=batch_top_n.select(*self.KEY))
            .unionByName(batch_top_n)
            .groupBy(*self.KEY, self.ITEM)
            .agg(F.max("cnt").alias("cnt"))
        )
        self._table.merge(
            batch, top_n_per_group(candidates, self.KEY, self.ITEM, self._n)
        )

"""Track each page's current version in keyed streaming state, so batch cost scales with changes.

A *version* is a flat list: the edit timestamp, the ``update_id``, and then the link targets.
Comparing these lists lexicographically gives the edit order.

The overhead of one Python call per key far exceeds the cost of comparing two versions. Pages are
therefore hashed into buckets called *slots*, which serve as the grouping key: a batch makes one
call per affected slot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, lit, pmod, unix_micros, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linklex.stores.pages import updated_targets

NUM_SLOTS = 8192


def stream_version_changes(updates: DataFrame, num_slots: int = NUM_SLOTS) -> DataFrame:
    """Emit the old and new ``dsts`` of each ``src`` whose links change in a stream of updates.

    ``is_new`` distinguishes the two rows. Updates that are not newer than the page's state, by
    ``edited_at`` and then ``update_id``, are ignored. A deleted page keeps its state, so that an
    older edit cannot restore it. ``num_slots`` must not change for an existing checkpoint.
    """

    def keep_latest_per_page(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            newest_first = np.lexsort(
                [pc.list_element(batch["version"], i) for i in (1, 0)]
            )[::-1]
            _, first_indices = np.unique(
                batch["src"].take(newest_first), return_index=True
            )
            yield batch.take(newest_first[first_indices])

    def serialize_state(pages: dict[int, list[int]]) -> bytes:
        values = []
        for src, version in pages.items():
            values += (src, len(version), *version)
        return np.array(values, "<i8").tobytes()

    def deserialize_state(data: bytes) -> dict[int, list[int]]:
        values = np.frombuffer(data, "<i8").tolist()
        pages = {}
        start = 0
        while start < len(values):
            end = start + 2 + values[start + 1]
            pages[values[start]] = values[start + 2 : end]
            start = end
        return pages

    def update_state(
        _: tuple[int], edit_batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old = deserialize_state(state.get[0]) if state.exists else {}
        new = {}
        for pdf in edit_batches:
            for edit in pdf["edit"].to_numpy():
                src, *version = edit.tolist()
                if version > (new.get(src) or old.get(src, [])):
                    new[src] = version
        if new:
            state.update((serialize_state(old | new),))
        changes = [
            [[src], old.get(src, [])[2:], version[2:]] for src, version in new.items()
        ]
        if changes := [change for change in changes if change[1] != change[2]]:
            yield pd.Series(changes, name="change").to_frame()

    slot = pmod(xxhash64("src"), lit(num_slots))
    version = concat(array(unix_micros("edited_at"), "update_id"), updated_targets())
    versions = updates.select("src", version.alias("version"))
    # Drop superseded edits before the shuffle, so a heavily edited page does not become a hot key.
    return (
        versions.mapInArrow(keep_latest_per_page, versions.schema)
        .select(slot.alias("slot"), concat(array("src"), "version").alias("edit"))
        .groupBy("slot")
        .applyInPandasWithState(
            update_state,
            outputStructType="change array<array<bigint>>",
            stateStructType="pages binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .selectExpr("change[0][0]", "stack(2, false, change[1], true, change[2])")
        .toDF("src", "is_new", "dsts")
    )

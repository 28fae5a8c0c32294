"""Tests for the size of the Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa

from linklex.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    SLICE_BYTES,
    configure_small_arrow_batches,
)


def test_small_batches_are_bounded_in_size_and_lose_no_text(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    configure_small_arrow_batches(spark)
    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "repeat(string(id % 10), 10000) as text"
    )
    sizes = [
        size
        for (size,) in texts_df.mapInArrow(measure_batch_sizes, "size bigint").collect()
    ]
    assert sum(sizes) == 2000 * 10_000 and max(sizes) < 5 * SLICE_BYTES


def test_configured_batch_size_is_not_overridden(spark, configure):
    configure(BATCH_BYTES_CONFIG_KEY, "123456")
    configure_small_arrow_batches(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "123456"

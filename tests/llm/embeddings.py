"""Small vector datasets for tests."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, collect_rows, get_sample_data_dir

# Column names that the vector operators use internally.
CONFLICTING_COLUMNS = "tree block page score rank pos query_id cluster distance others part place n".split()


def make_blobs(
    seed: int, n_rows: int, n_dims: int, n_centers: int, cluster_std: float
) -> np.ndarray:
    """Generate integer points around random centers that are about 1,000 apart in each dimension."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(scale=700, size=(n_centers, n_dims))[
        rng.integers(n_centers, size=n_rows)
    ]
    return rng.normal(centers, cluster_std).astype(np.int64)


def make_vector_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a vector DataFrame with extra columns that conflict with the operators' internal names."""
    vectors_df = make_df(spark, rows, "vec_id bigint, vector array<bigint>")
    return vectors_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_embeddings() -> list[tuple]:
    """Return sample embeddings plus null, non-finite and zero ones, and one shared by a third of the rows."""
    sample = pq.read_table(f"{get_sample_data_dir('sf0.001')}/embeddings.parquet")
    rows = collect_rows(sample.select(["vec_id", "embedding"]))
    first = rows[0][1]
    invalid_embeddings = [
        None,
        *([value, *first[1:]] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += [
        (1000 + 100 * i, embedding) for i, embedding in enumerate(invalid_embeddings)
    ]
    return [*rows, (-100, [0.0] * len(first)), *((2000 + i, first) for i in range(250))]


def write_embeddings(data_dir: Path, rows: list[tuple]) -> str:
    """Write the embeddings as three Parquet files with conflicting columns and return the data directory."""
    (table_dir := data_dir / "embeddings.parquet").mkdir()
    for part in range(3):
        part_rows = rows[part::3]
        columns = {
            "vec_id": pa.array([vec_id for vec_id, _ in part_rows], pa.int64()),
            "embedding": pa.array(
                [embedding for _, embedding in part_rows], pa.list_(pa.float32())
            ),
        }
        extra_columns = dict.fromkeys(
            [*CONFLICTING_COLUMNS, "vector"],
            pa.array(["mine"] * len(part_rows), pa.string()),
        )
        pq.write_table(pa.table(columns | extra_columns), table_dir / f"{part}.parquet")
    return str(data_dir)


def quantize_embeddings(rows: list[tuple], scale: int, offset: int = 0) -> list[tuple]:
    """Quantize embeddings to integers, skipping those with null or non-finite values."""
    return [
        (vec_id, [math.floor(scale * value) + offset for value in embedding])
        for vec_id, embedding in rows
        if embedding is not None
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]

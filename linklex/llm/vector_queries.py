"""Embedding queries that run each vector operator given a Spark session and a data directory.

The directory contains ``embeddings.parquet`` (``vec_id``, ``embedding``). Embeddings that are null
or contain null or non-finite values are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    nvl,
    posexplode,
    posexplode_outer,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from linklex.llm.clustering import cluster_vectors
from linklex.llm.vector_search import MetricForest
from linklex.llm.vectors import quantize
from linklex.llm.whitening import fit_whitening
from linklex.scratch import materialize, materialize_with_count
from linklex.sources.tables import get_table_path


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings"))


def _array_literal(values: Sequence, element_type: str) -> Column:
    return lit(list(values)).cast(f"array<{element_type}>")


def top_inner_product_matches(
    spark: SparkSession, data_dir: str, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each id divisible by ``query_stride``.

    Values are quantized to integer units of 1/1024, rounding down. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``.
    """
    vectors_df = quantize(read_embeddings(spark, data_dir), 1024)
    return MetricForest.build(vectors_df).search(
        vectors_df.filter(col("vec_id") % query_stride == 0), k
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 16, offset: int = 1_000_000
) -> DataFrame:
    """Return each embedding's ``whitened`` coordinate on each leading ``component`` (1-based).

    Values are quantized to integer units of 1/64, rounding down, and shifted by ``offset``; missing
    values are treated as zero before the shift. The model is fitted on the ``n`` distinct vectors.
    ``deviation`` is the exact squared distance from their mean times ``n`` squared, or null on
    bigint overflow. ``explained`` is the component's explained variance ratio, and
    ``identity_error`` measures how far the whitened covariance is from the identity matrix.
    """
    vectors_df = materialize(quantize(read_embeddings(spark, data_dir), 64, offset))
    distinct_df, n = materialize_with_count(vectors_df.select("vector").distinct())
    model = fit_whitening(distinct_df, components, fill=offset)

    entries_df = distinct_df.select(posexplode("vector").alias("place", "entry"))
    totals = sorted(
        entries_df.groupBy("place").agg(F.sum(col("entry") - offset)).collect()
    )

    def squared_deviation(entry: Column, total: Column) -> Column:
        diff = try_subtract(try_multiply(nvl(entry - offset, lit(0)), lit(n)), total)
        return try_multiply(diff, diff)

    squares = zip_with(
        "vector",
        _array_literal([total for _, total in totals], "bigint"),
        squared_deviation,
    )
    deviation = aggregate(squares, lit(0).cast("bigint"), try_add)
    return (
        vectors_df.select(
            "vec_id", deviation.alias("deviation"), model.whiten().alias("coordinates")
        )
        .select(
            "vec_id",
            "deviation",
            posexplode_outer("coordinates").alias("place", "whitened"),
        )
        .filter(col("place").isNotNull())
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            get(_array_literal(model.explained.tolist(), "double"), "place").alias(
                "explained"
            ),
            lit(model.identity_error(distinct_df)).alias("identity_error"),
        )
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
) -> DataFrame:
    """Return the ``cluster`` and squared ``distance`` of each embedding of length ``dimensions``.

    Values are quantized to integer units of 1/64, rounding down. ``cluster_inertia`` and ``inertia``
    sum the squared distances per cluster and overall. ``centroid_sha256`` is the hash of the
    centroid's coordinates.
    """
    embeddings_df = read_embeddings(spark, data_dir).filter(
        size("embedding") == dimensions
    )
    clustering = cluster_vectors(quantize(embeddings_df, 64), k, rounds)
    inertias = clustering.inertias()
    serialized_centroids = (
        ",".join(map(str, centroid)) for centroid in clustering.centroids.tolist()
    )
    digests = [sha256(text.encode()).hexdigest() for text in serialized_centroids]
    return clustering.assignments.select(
        "*",
        get(_array_literal(inertias, "bigint"), "cluster").alias("cluster_inertia"),
        lit(sum(inertias)).cast("bigint").alias("inertia"),
        get(_array_literal(digests, "string"), "cluster").alias("centroid_sha256"),
    )

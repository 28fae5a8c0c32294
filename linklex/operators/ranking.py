"""Sorting, top-N lists and ranks over tables with a ``cnt`` column.

Two opposite sort orders are used. A *top-N list* breaks ties in favor of the greater key and is
sorted ascending, so the top row comes last. *Frequency order* is by count descending and breaks
ties in favor of the smaller word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from linklex.operators.skew import join_skewed


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` for any named value below 1."""
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def frequency_order() -> list[Column]:
    """Return the sort expressions for count descending, then word ascending."""
    return [desc("cnt"), asc("word")]


def top_n(counts: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Return the top-N list as one partition. Only each task's top ``n`` rows are merged."""
    require_positive(n=n)
    return (
        counts.orderBy(desc("cnt"), desc(key)).limit(n).coalesce(1).orderBy("cnt", key)
    )


def sort_by_frequency(counts: DataFrame, n: int | None = None) -> DataFrame:
    """Sort word counts by frequency. If ``n`` is given, return the first ``n`` as one partition."""
    ordered = counts.orderBy(*frequency_order())
    if n is None:
        return ordered
    require_positive(n=n)
    return ordered.limit(n).coalesce(1).orderBy(*frequency_order())


def sort_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Sort within partitions by ``key``, so that each output file is sorted without a shuffle."""
    return rows.sortWithinPartitions(key)


def limit_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number as ``pos``.

    Spark also applies the limit before the shuffle (for ``n`` up to 1,000 by default), so a group
    of any size shuffles at most ``n`` rows per task.
    """
    require_positive(n=n)
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("pos", row_number).filter(col("pos") <= n)


def top_n_per_group(
    counts: DataFrame, group_by: Sequence[str], key: str, n: int = 10
) -> DataFrame:
    """Return each group's top-N list, with each row's 1-based position in that list as ``pos``."""
    top_rows = limit_per_group(counts, group_by, [desc("cnt"), desc(key)], n)
    return top_rows.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*group_by).orderBy("cnt", key))
    )


def build_count_histogram(counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count the rows with an ``equal``, ``smaller`` or ``greater`` value per group and ``cnt``.

    Counts that sum to T have at most sqrt(2T) + 1 distinct values, so the window partitions stay
    small regardless of group size.
    """
    count_window = Window.partitionBy(*group_by).orderBy("cnt")
    equal = col("equal")
    cumulative = F.sum(equal).over(
        count_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(equal).over(
        count_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        counts.groupBy(*group_by, "cnt")
        .agg(count("*").alias("equal"))
        .withColumns({"smaller": cumulative - equal, "greater": total - cumulative})
    )


def rank_by_count(counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``: the number of rows in the same group with a strictly smaller ``cnt``.

    Counts 1, 1, 2 get ranks 0, 0, 2. Ranks come from the histogram, so no task sorts a whole group.
    """
    ranked = join_skewed(
        counts,
        build_count_histogram(counts, group_by),
        [*group_by, "cnt"],
        size="equal",
    )
    return ranked.select(*counts.columns, col("smaller").alias("rank"))

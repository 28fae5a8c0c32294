"""Parsing and summarizing tables of counts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from linklex.functions import records

# Maps each statistic's label to its column in ``summarize_counts``, in output order.
STATISTIC_COLUMNS = {
    "Mean": "mean_cnt",
    "Sum": "sum_cnt",
    "Min": "min_cnt",
    "Max": "max_cnt",
    "Var": "var_cnt",
}

_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def parse_counts(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Parse ``text_col`` into ``key`` and ``cnt``, dropping that column and any invalid lines."""
    line = col(text_col)
    return (
        lines.filter(records.is_count_line(line))
        .withColumns({"key": records.count_key(line), "cnt": records.count_value(line)})
        .drop(text_col)
    )


def find_invalid_count_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the non-blank lines that :func:`parse_counts` drops."""
    line = col(text_col)
    return lines.filter(~records.is_count_line(line) & ~records.is_blank(line))


def sum_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``cnt`` grouped by ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def _floor_divide_decimal(dividend: Column, divisor: Column) -> Column:
    """Divide a non-negative 38-digit number by a bigint exactly, rounding down.

    ``div`` is limited to 19 digits and ``/`` to 32, so each computes one half of the quotient.
    """
    base = lit(Decimal(10**19))
    high_digits = call_function("div", dividend, divisor * base)
    remainder = dividend % (divisor * base)
    return (
        high_digits * base
        + ((remainder - remainder % divisor) / divisor).cast(_WIDE_DECIMAL_TYPE)
    ).cast(_WIDE_DECIMAL_TYPE)


def summarize_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute integer statistics of the non-negative ``cnt`` per non-empty group, in one pass.

    Returns ``n_keys``, ``n_zeros``, ``mean_cnt``, ``sum_cnt``, ``min_cnt``, ``max_cnt`` and
    ``var_cnt``. The mean is rounded down. The variance is computed around that rounded mean and
    also rounded down, so ``var_pop`` cannot be used.
    """
    cnt_decimal = col("cnt").cast(_WIDE_DECIMAL_TYPE)
    totals = counts.groupBy(*by).agg(
        count("cnt").alias("n_keys"),
        count_if(col("cnt") == 0).alias("n_zeros"),
        F.sum("cnt").alias("sum_cnt"),
        F.min("cnt").alias("min_cnt"),
        F.max("cnt").alias("max_cnt"),
        F.sum(cnt_decimal * cnt_decimal).alias("squares"),
    )
    n_keys = col("n_keys")
    total = col("sum_cnt").cast(_WIDE_DECIMAL_TYPE)
    mean = col("mean_cnt").cast(_WIDE_DECIMAL_TYPE)
    sum_squared_deviations = col("squares") - mean * (2 * total - n_keys * mean)
    return (
        totals.filter(n_keys > 0)
        .withColumn("mean_cnt", expr("sum_cnt div n_keys"))
        .withColumn("var_cnt", _floor_divide_decimal(sum_squared_deviations, n_keys))
        .select(*by, "n_keys", "n_zeros", *STATISTIC_COLUMNS.values())
    )


def count_statistics(counts: DataFrame) -> DataFrame:
    """Return the five statistics of ``cnt`` as ``stat``, ``value`` rows; none for empty input."""
    stat_structs = [
        struct(
            lit(label).alias("stat"),
            col(column).cast(_WIDE_DECIMAL_TYPE).alias("value"),
        )
        for label, column in STATISTIC_COLUMNS.items()
    ]
    return summarize_counts(counts).select(inline(array(*stat_structs)))

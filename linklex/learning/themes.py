"""Unsupervised topic (theme) modelling for short texts.

The model is a mixture of unigrams, fitted by expectation maximization (Nigam et al., 2000). It
suits titles better than a model that assigns a theme to each word, because a few words are not
enough to distinguish several themes within one text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode, xxhash64

from linklex.graph.propagation import LinkIndex
from linklex.operators.ranking import limit_per_group, require_positive
from linklex.scratch import Checkpoint, materialize


@dataclass(frozen=True)
class ThemeModel:
    """A fitted topic model.

    ``words`` has one row per ``word`` and ``theme``: ``cnt`` is the word's expected page count in
    the theme, and ``lean`` is that count as a fraction of all the word's pages. ``pages`` has one
    row per ``page_id`` and ``theme``, with ``share`` values that sum to 1 per page. ``likelihoods``
    holds the corpus log-likelihood after each iteration.
    """

    words: DataFrame
    pages: DataFrame
    likelihoods: list[float]

    def leading_words(self, n: int = 10) -> DataFrame:
        """Return the top ``n`` words per theme, ranked by both frequency and exclusivity."""
        relevance = F.round(col("cnt") * col("lean") ** 4, 6)
        return limit_per_group(self.words, ["theme"], [relevance.desc(), "word"], n)


def fit_themes(
    words: DataFrame,
    themes: int = 10,
    tolerance: float = 1e-4,
    smoothing: float = 0.5,
    seed: int = 0,
) -> ThemeModel:
    """Fit the model to distinct (``page_id``, ``word``) rows, with no limit on vocabulary size.

    Fitting stops once the relative log-likelihood gain is at most ``tolerance`` for two consecutive
    iterations.
    """
    require_positive(themes=themes)
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    columns = [f"theme_{theme}" for theme in range(themes)]
    theme_sums = {column: F.sum(column) for column in columns}
    random_logits = {
        column: xxhash64(lit(seed), lit(column), "node") / 2.0**61 for column in columns
    }

    with (
        LinkIndex(words.select("page_id", "word").toDF("src", "dst")) as page_index,
        LinkIndex(page_index.links.toDF("dst", "src")) as word_index,
    ):
        # Each page's log-likelihood is split evenly across its words, so one sum gives the total.
        log_likelihood = F.sum("fit")
        aggregate_by_word = page_index.gather(fit=log_likelihood, **theme_sums)
        aggregate_by_page = word_index.gather(count=count("*"), **theme_sums)
        initial_state = (
            page_index.links.groupBy(col("src").alias("node"))
            .count()
            .withColumns(random_logits)
        )
        pages, checkpoint, log_likelihoods = (
            _softmax(initial_state, columns),
            Checkpoint(),
            [],
        )
        # Skip the first value: it comes from the random initialization and is not a likelihood.
        while not _has_converged(log_likelihoods[1:], tolerance):
            word_counts = checkpoint.save(
                aggregate_by_word(pages),
                vocabulary=count("*"),
                fit=log_likelihood,
                **theme_sums,
            )
            log_likelihoods.append(checkpoint.metrics["fit"] or 0.0)
            smoothing_mass = smoothing * max(checkpoint.metrics["vocabulary"], 1)
            totals = {
                column: (checkpoint.metrics[column] or 0) + smoothing_mass
                for column in columns
            }
            log_probs = [
                f"ln(({c} + {smoothing}D) / {totals[c]}D) as {c}" for c in columns
            ]
            pages = _softmax(
                aggregate_by_page(word_counts.selectExpr("node", *log_probs)), columns
            )
        pages = materialize(pages)

    exploded_themes = posexplode(array(*columns))
    return ThemeModel(
        words=word_counts.select("*", exploded_themes.alias("theme", "cnt")).selectExpr(
            "node as word", "theme", "cnt", f"cnt / ({' + '.join(columns)}) as lean"
        ),
        pages=pages.select(
            col("node").alias("page_id"), exploded_themes.alias("theme", "share")
        ),
        likelihoods=log_likelihoods[1:],
    )


def _has_converged(log_likelihoods: list[float], tolerance: float) -> bool:
    gains = [
        (current - previous, current)
        for previous, current in pairwise(log_likelihoods[-3:])
    ]
    return len(gains) == 2 and all(
        gain <= tolerance * abs(current) for gain, current in gains
    )


def _softmax(log_weights: DataFrame, columns: list[str]) -> DataFrame:
    """Convert each row's log weights to probabilities, subtracting the max to avoid underflow."""
    max_expr = f"array_max(array({', '.join(columns)}))"
    sum_expr = " + ".join(columns)
    weights = [f"exp({column} - greatest) as {column}" for column in columns]
    probabilities = [f"{column} / ({sum_expr}) as {column}" for column in columns]
    return (
        log_weights.withColumn("greatest", expr(max_expr))
        .selectExpr("node", "count", "greatest", *weights)
        .selectExpr(
            "node", f"(greatest + ln({sum_expr})) / count as fit", *probabilities
        )
    )

"""Document quality from a conditional random field over lines.

The field labels every line good or bad from its own features and those of the lines beside it. A
document's score is the mean of its lines' chances of being good, weighted by their lengths: the
share of its text that is expected to be good.

A text that is null or has only empty lines scores 0. Rows are scored independently of each other,
so repeated rows get equal scores and an empty table an empty result. A very long text is scored
whole, as one chain; its lines are described in blocks, so each costs only a few numbers of memory.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from linklex.llm.batches import apply_in_slices, list_array, struct_array, text_or_empty
from linklex.llm.crf import LinearChainCRF, fit_crf
from linklex.llm.line_features import (
    FEATURES,
    LineFeatureExtractor,
    split_lines,
    add_neighbour_features,
)
from linklex.operators.ranking import require_positive

# Labels are per document, so within one the label never changes. Every fourth training chain joins
# two documents, which shows the model where good text gives way to bad.
_DOCUMENTS_PER_CHAIN = 1.25


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 64
) -> LinearChainCRF:
    """Fit the field to ``labels``, which give some ``doc_id`` a ``quality`` of 1 (good) or 0.

    The sample is bounded: ``max_documents`` labelled documents, chosen by a hash of their ids, and
    ``max_lines`` from the middle of each. Lines take their document's label. Null labels, null ids
    and empty texts are left out; of contradicting labels the lower holds. Without any example,
    every line gets even chances.
    """
    require_positive(max_documents=max_documents, max_lines=max_lines)

    def middle_lines(reader: LineFeatureExtractor, texts: pa.Array) -> pa.Array:
        lines = split_lines(texts)
        counts = np.minimum(lines.sizes, max_lines)
        starts = np.cumsum(lines.sizes) - (lines.sizes + counts + 1) // 2
        middles = np.concatenate(
            [np.arange(at, at + count) for at, count in zip(starts, counts)]
        )
        by_text = np.split(reader.describe(lines, middles), np.cumsum(counts)[:-1])
        return list_array([features.ravel() for features in by_text])

    drawn = [xxhash64("doc_id"), "doc_id"]
    chosen = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality").cast("int") > 0).alias("good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*drawn)
        .limit(max_documents)
    )
    features = apply_in_slices(
        text_or_empty(),
        lambda: partial(middle_lines, LineFeatureExtractor()),
        "array<double>",
    )
    sample = (
        docs.select("doc_id", "text")
        .filter(col("text") != "")
        .join(broadcast(chosen), "doc_id")
        .select("doc_id", "good", features.alias("features"))
        # Ids may repeat in the documents, so the bound is applied to the rows too.
        .orderBy(*drawn, "features")
        .limit(max_documents)
        .toArrow()
    )

    rows = sample["features"].combine_chunks()
    sizes = rows.value_lengths().to_numpy() // len(FEATURES)
    chain_numbers = (np.arange(len(sizes)) / _DOCUMENTS_PER_CHAIN).astype(np.int64)
    chains = np.bincount(chain_numbers, sizes).astype(np.int64)
    matrix = add_neighbour_features(
        rows.flatten().to_numpy().reshape(-1, len(FEATURES)), chains
    )
    return fit_crf(
        matrix, chains, np.repeat(sample["good"].to_numpy(), sizes).astype(float)
    )


def score_texts(
    texts: pa.Array, model: LinearChainCRF, reader: LineFeatureExtractor
) -> pa.StructArray:
    """What :func:`assess_quality` gives, for a batch inside a task."""
    lines = split_lines(texts)
    chances = model.marginals_of(reader.weigh(lines, model.weights), lines.sizes)
    lengths = lines.lengths
    starts = np.cumsum(lines.sizes) - lines.sizes
    good = np.add.reduceat(chances * lengths, starts)
    total = np.add.reduceat(lengths, starts)
    # Rounding hides the last bits, which depend on a row's place in its batch.
    return struct_array(
        score=np.round(good / np.maximum(total, 1), 9),
        line_scores=list_array(np.split(np.round(chances, 9), starts[1:])),
    )


def score_quality(text: Column | str, model: LinearChainCRF) -> Column:
    """A struct of a whole text's ``score`` and its ``line_scores``: the chances of being good."""
    return apply_in_slices(
        text_or_empty(text),
        lambda: partial(score_texts, model=model, reader=LineFeatureExtractor()),
        "score double, line_scores array<double>",
    )


def filter_by_quality(
    docs: DataFrame, model: LinearChainCRF, min_score: float = 0.3
) -> DataFrame:
    """The documents that score at least ``min_score``."""
    return docs.filter(score_quality("text", model)["score"] >= min_score)

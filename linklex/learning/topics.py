"""Semi-supervised page topic classification from title words or the link graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    max_by,
    min_by,
    sqrt,
    struct,
    transform,
    when,
)

from linklex.graph.propagation import (
    STEPS_BEFORE_SHEDDING,
    LinkIndex,
    Step,
    own_value,
    received_value,
    iterate_until_converged,
)
from linklex.graph.views import neighbour_links
from linklex.operators.ranking import require_positive
from linklex.operators.skew import join_skewed
from linklex.scratch import CheckpointedUnion, materialize

# Fixed-point scale: scores are summed as integers so the result is independent of summation order.
_RESOLUTION = 1_000_000


def most_common_topic(labels: DataFrame) -> str | None:
    """Return the topic with the most labels, or ``None`` if there are no labels."""
    top_row = labels.groupBy("topic").count().orderBy(desc("count"), "topic").first()
    return top_row.topic if top_row else None


def classify_by_words(
    words: DataFrame, labels: DataFrame, smoothing: float = 0.5
) -> DataFrame:
    """Predict a ``topic`` for each unlabelled ``page_id`` with an in-vocabulary word.

    Uses multinomial naive Bayes. ``words`` has distinct ``page_id``, ``word`` rows. The model
    stores only observed word-topic pairs, but every topic is scored. Ties go to the topic that
    sorts first.
    """
    word_topic_counts = materialize(
        words.join(labels, "page_id").groupBy("word", "topic").count()
    )
    vocab_size = max(word_topic_counts.select("word").distinct().count(), 1)
    base_log_prob = log(smoothing / (F.sum("count") + smoothing * vocab_size))
    topic_params = (
        word_topic_counts.select("topic", "count")
        .union(labels.select("topic", lit(0)))
        .groupBy("topic")
        .agg(
            log(count_if(col("count") == 0)).alias("prior"),
            base_log_prob.alias("per_word"),
        )
        .agg(collect_list(struct("*")))
    )

    # Add a null-topic row per word so the same aggregation counts a page's in-vocabulary words.
    evidence = (log1p(col("count") / smoothing) * _RESOLUTION).cast("bigint")
    model = word_topic_counts.select("word", "topic", evidence.alias("evidence")).union(
        word_topic_counts.select("word", lit(None), lit(1)).distinct()
    )
    has_topic = col("topic").isNotNull()
    by_topic = map_from_entries(
        collect_list(when(has_topic, struct("topic", "evidence")))
    )

    def build_sort_key(topic: Column) -> Column:
        word_score = coalesce(col("by_topic")[topic["topic"]], lit(0)) / _RESOLUTION
        score = topic["prior"] + col("known_words") * topic["per_word"] + word_score
        return struct((-score).alias("cost"), topic["topic"].alias("topic"))

    return (
        join_skewed(words.join(labels, "page_id", "left_anti"), model, ["word"])
        .groupBy("page_id", "topic")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("page_id")
        .agg(
            by_topic.alias("by_topic"),
            min_by("evidence", has_topic).alias("known_words"),
        )
        .withColumn("topics", topic_params.scalar())
        .select(
            "page_id",
            array_min(transform("topics", build_sort_key))["topic"].alias("topic"),
        )
    )


def classify_by_neighbours(
    edges: DataFrame, labels: DataFrame, ballots: int = 6
) -> DataFrame:
    """Assign a ``topic`` to each ``page_id`` connected to a labelled page, by label propagation.

    In each iteration, an unlabelled page takes the weighted majority topic of its neighbours.
    Vote weight decreases with the voter's degree, since hub pages are uninformative, and doubles
    for labelled voters. Once reached, a page is updated ``ballots`` times and its topic is then
    frozen. Propagation stops when all reached pages are frozen. A page's neighbours are reached
    at most one iteration after it, so it only needs to send votes for ``ballots`` iterations.

    Long runs periodically prune edges into frozen pages. This does not affect the result, and
    avoids reprocessing the converged part of the graph while propagating along a long chain.
    """
    require_positive(ballots=ballots)
    neighbours = neighbour_links(edges)
    degrees = neighbours.groupBy("src").count()
    vote_weight = ceil(_RESOLUTION / sqrt("count")).alias("say")
    links = join_skewed(neighbours, degrees, ["src"], size="count").select(
        "src", "dst", vote_weight
    )

    state = labels.selectExpr(
        "page_id as node", "topic", "true as labelled", f"{ballots} as held", "0 as age"
    )
    # A newly reached page may reach others in the next iteration, even if it is already frozen.
    is_updatable = col("held") < ballots
    results = CheckpointedUnion(state.select("node", "topic").limit(0))
    is_active = is_updatable | col("is_new")
    while True:
        with LinkIndex(links) as index:
            state, converged = iterate_until_converged(
                state,
                _make_voting_step(index, ballots),
                is_active,
                STEPS_BEFORE_SHEDDING,
            )
        if converged:
            results.add(state)
            return results.rows.toDF("page_id", "topic")
        frozen = state.filter(~is_updatable)
        frozen_targets = frozen.select(col("node").alias("dst"), "held")
        flagged_links = join_skewed(index.links, frozen_targets, ["dst"], "left")
        links = materialize(flagged_links.filter(col("held").isNull()).drop("held"))
        voters = links.select(col("src").alias("node")).distinct()
        results.add(materialize(frozen.join(voters, "node", "left_anti")))
        state = frozen.join(voters, "node", "left_semi").unionByName(
            state.filter(is_updatable)
        )


def _make_voting_step(index: LinkIndex, ballots: int) -> Step:
    vote = received_value(col("say") * when(col("labelled"), 2).otherwise(1))
    state_cols = [own_value(name).alias(name) for name in ("labelled", "held", "age")]
    vote_aggs = [*state_cols, F.sum(vote).alias("votes")]
    is_frozen = col("held").eqNullSafe(ballots)
    node_aggs = [
        max_by("topic", struct(is_frozen, "votes", "topic")).alias("topic"),
        (count_if("labelled") > 0).alias("labelled"),
        least(coalesce(F.max("held"), lit(0)) + 1, lit(ballots)).alias("held"),
        (count("held") == 0).alias("is_new"),
        coalesce(F.max("age") + 1, lit(0)).alias("age"),
    ]
    send_messages = index.relay(col("age") < ballots)
    return lambda state: (
        send_messages(state)
        .groupBy("node", "topic")
        .agg(*vote_aggs)
        .groupBy("node")
        .agg(*node_aggs)
    )

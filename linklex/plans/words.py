"""Reports on the vocabulary of the titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    asc,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    unix_date,
)

from linklex.functions.lexicon import DELIMITERS
from linklex.functions.text import normalize, split_on_delimiters, trim_padding
from linklex.jobs.words import title_count
from linklex.operators.numbering import running_totals
from linklex.operators.partners import find_top_cooccurrences
from linklex.operators.ranking import (
    limit_per_group,
    frequency_order,
    sort_by_frequency,
)
from linklex.operators.skew import join_lookup, join_skewed
from linklex.operators.spelling import suggest_spellings
from linklex.operators.titles import explode_daily_words, explode_distinct_title_words
from linklex.operators.tokens import (
    count_tokens,
    exclude_words,
    extract_plain_words,
    extract_strict_words,
    tokenize_delimiters,
    build_word_arrays,
)
from linklex.plans.site import SiteTables
from linklex.scratch import materialize, new_scratch_path
from linklex.sources.tables import write_table
from linklex.sources.text import write_pairs


def tokenize_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a reusable table of title tokens with their normalized form and a stop word flag.

    Returns ``line_no``, the token's 1-based ``pos``, the raw ``token``, its normalized ``word``
    and ``is_stop``.
    """
    site = SiteTables(spark, data_dir)
    exploded_tokens = posexplode(split_on_delimiters("title", DELIMITERS)).alias(
        "place", "token"
    )
    words = site.titles.select("line_no", exploded_tokens).withColumns(
        {"pos": col("place") + 1, "word": normalize("token")}
    )
    stop_word_flags = site.stop_words.withColumn("is_stop", lit(True))
    tokens = join_lookup(words, stop_word_flags, "word", "left").fillna(
        False, ["is_stop"]
    )
    return write_table(
        tokens.select("line_no", "pos", "token", "word", "is_stop"), output
    )


def frequency_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all title words by frequency, with their cumulative share of all occurrences.

    The ``word<TAB>count`` files written to ``output`` keep this order when read in filename order.
    """
    site = SiteTables(spark, data_dir)
    counts = materialize(title_count(site.title_texts, site.stop_words))
    write_pairs(sort_by_frequency(counts), output or new_scratch_path(spark))

    ranked = running_totals(counts, frequency_order(), pos=lit(1), covered=col("cnt"))
    coverage = col("covered") / counts.agg(F.sum("cnt")).scalar()
    return ranked.select("word", "cnt", "pos", coverage.alias("coverage"))


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words whose counts differ between the plain and strict tokenizers.

    This explains why a sample's top words differ from those of the full count. Returns ``word``,
    ``plain_cnt`` and ``strict_cnt``; either count may be 0.
    """
    site = SiteTables(spark, data_dir)
    plain = extract_plain_words(site.title_texts, stop_words=()).withColumn(
        "strict", lit(False)
    )
    strict = extract_strict_words(site.title_texts, stop_words=()).withColumn(
        "strict", lit(True)
    )
    counts = (
        plain.union(strict)
        .groupBy("word")
        .agg(
            count_if(~col("strict")).alias("plain_cnt"),
            count_if("strict").alias("strict_cnt"),
        )
    )
    mismatches = counts.filter(col("plain_cnt") != col("strict_cnt"))
    return exclude_words(mismatches, site.stop_words, counted=True)


def word_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the title words with multiple case variants, and the most frequent variant of each.

    Returns ``word``, its ``cnt``, its number of ``forms``, the ``usual_form`` (the first in sort
    order on a tie) and that form's ``usual_cnt``.
    """
    site = SiteTables(spark, data_dir)
    tokens = tokenize_delimiters(site.title_texts).withColumn(
        "word", trim_padding("word")
    )
    forms = count_tokens(tokens).toDF("form", "cnt").withColumn("word", lower("form"))
    variants = forms.groupBy("word").agg(
        F.sum("cnt").alias("cnt"),
        count("*").alias("forms"),
        min_by("form", struct(-col("cnt"), "form")).alias("usual_form"),
        F.max("cnt").alias("usual_cnt"),
    )
    return exclude_words(
        variants.filter(col("forms") > 1), site.stop_words, counted=True
    )


def stop_list_review(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Return counts for each stop word and for words in at least ``min_percent`` percent of titles.

    A stop word with a count of zero is unused; an unlisted word is a candidate for the list.
    """
    site = SiteTables(spark, data_dir)
    # Append each title's distinct words to its words to get term and document frequency in one pass.
    exploded_words = posexplode(concat("words", array_distinct("words"))).alias(
        "place", "word"
    )
    occurrences = (
        site.titles.select(
            transform(split_on_delimiters("title", DELIMITERS), normalize).alias(
                "words"
            )
        )
        .withColumn("length", size("words"))
        .select("length", exploded_words)
        .select("word", (col("place") >= col("length")).alias("per_title"))
    )
    stop_words = site.stop_words.dropna().withColumn(
        "per_title", lit(None).cast("boolean")
    )
    total_titles = site.titles.agg(count("title")).scalar()
    return (
        occurrences.union(stop_words)
        .groupBy("word")
        .agg(
            bool_or(col("per_title").isNull()).alias("listed"),
            count_if(~col("per_title")).alias("cnt"),
            count_if("per_title").alias("n_titles"),
        )
        .filter(col("listed") | (col("n_titles") * 100 >= total_titles * min_percent))
    )


def title_phrases(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Find the title bigrams that occur at least ``min_count`` times and compute their ``lift``.

    Stop words are removed first, so a bigram may span one. Returns ``first_word``,
    ``second_word``, ``cnt`` and ``lift``: the observed count divided by the expected count if the
    two words were independent. Expected counts use all bigrams, even those below ``min_count``.
    """
    site = SiteTables(spark, data_dir)
    words = col("words")
    n_bigrams = size("words") - 1
    bigrams = arrays_zip(F.slice(words, 1, n_bigrams), F.slice(words, 2, n_bigrams))
    counts = materialize(
        build_word_arrays(site.titles, "line_no", site.stop_words, "title")
        .select(inline(bigrams).alias("first_word", "second_word"))
        .groupBy("first_word", "second_word")
        .agg(count("*").alias("cnt"))
    )
    phrases = counts.filter(col("cnt") >= min_count)
    for word_col in ("first_word", "second_word"):
        totals = counts.groupBy(word_col).agg(
            F.sum("cnt").cast("double").alias(f"{word_col}_total")
        )
        phrases = join_skewed(phrases, totals, [word_col])

    marginal_product = col("first_word_total") * col("second_word_total")
    lift = col("cnt") / (marginal_product / counts.agg(F.sum("cnt")).scalar())
    return phrases.select("first_word", "second_word", "cnt", lift.alias("lift"))


def word_cooccurrence(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each title word, return the top ``n`` words that co-occur with it in at least two titles.

    Returns ``word``, ``companion``, ``together`` (the number of title rows containing both),
    ``share`` (that number as a fraction of the word's rows) and the 1-based ``pos``. Ties are
    broken by ascending ``companion``.
    """
    site = SiteTables(spark, data_dir)
    words = explode_distinct_title_words(
        site.titles.select("line_no", "title"), site.stop_words
    )
    memberships = materialize(words.toDF("group", "item"))
    titles_per_word = memberships.groupBy("item").agg(count("*").alias("titles"))
    return (
        find_top_cooccurrences(memberships, n, min_shared=2, tie_break=asc)
        .join(titles_per_word, "item")
        .select("item", "partner", "shared", col("shared") / col("titles"), "pos")
        .toDF("word", "companion", "together", "share", "pos")
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily title word counts, first-seen words and the cumulative vocabulary size.

    Returns the UTC ``day``, its ``cnt`` of occurrences, its ``distinct_words``, the ``new_words``
    among them and the ``vocabulary`` to date. Each window partition has at most one row per day.
    """
    site = SiteTables(spark, data_dir)
    is_new = col("day") == F.min("day").over(Window.partitionBy("word"))
    daily_stats = (
        count_tokens(explode_daily_words(site.titles, site.stop_words), by=["day"])
        .withColumn("is_new", is_new)
        .groupBy("day")
        .agg(
            F.sum("cnt").alias("cnt"),
            count("*").alias("distinct_words"),
            count_if("is_new").alias("new_words"),
        )
    )
    return daily_stats.withColumn(
        "vocabulary", F.sum("new_words").over(Window.orderBy("day"))
    )


def trending_words(
    spark: SparkSession, data_dir: str, n: int = 10, days: int = 7, min_count: int = 3
) -> DataFrame:
    """Return each day's top ``n`` title words by growth relative to the preceding ``days`` days.

    Days without a full lookback window are skipped. Returns the UTC ``day``, ``word``, that day's
    ``cnt``, ``prior_cnt``, ``rise`` (``cnt / (prior_cnt + 1)``) and the 1-based ``pos``. Ties are
    broken by ascending ``word``.
    """
    site = SiteTables(spark, data_dir)
    counts = materialize(
        count_tokens(explode_daily_words(site.titles, site.stop_words), by=["day"])
    )
    lookback_window = (
        Window.partitionBy("word").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    has_full_lookback = datediff("day", counts.agg(F.min("day")).scalar()) >= days
    candidates = (
        counts.withColumn(
            "prior_cnt", coalesce(F.sum("cnt").over(lookback_window), lit(0))
        )
        .filter(has_full_lookback & (col("cnt") >= min_count))
        .withColumn("rise", col("cnt") / (col("prior_cnt") + 1))
    )
    return limit_per_group(candidates, ["day"], [desc("rise"), "word"], n)


def spelling_suggestions(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Suggest a much more frequent word at edit distance 1 for each likely misspelled title word.

    Returns ``word``, ``cnt``, the most frequent ``suggestion`` with at least ``factor`` times that
    count, and ``suggestion_cnt``. Ties are broken by ascending ``suggestion``.
    """
    site = SiteTables(spark, data_dir)
    return suggest_spellings(title_count(site.title_texts, site.stop_words), factor)

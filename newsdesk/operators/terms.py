"""Word cloud terms: unigrams with their variants merged, and bigram collocations.

The texts are scanned once, by ``spelling_counts``. Its counts are additive across categories and
batches; all later steps operate on the vocabulary, separately for each ``by`` group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.functions.text import (
    looks_plural,
    split_words,
    stem,
    with_next_words,
    drop_last_char,
)
from newsdesk.operators.counts import order_by_count_desc, sum_counts
from newsdesk.operators.joins import broadcast_if_small, fits_broadcast, join_side_table
from newsdesk.operators.ranking import SortOrder, top_k
from newsdesk.operators.selection import first_headlines, expand_by_filter
from newsdesk.operators.words import content_words, normalise_stopwords
from newsdesk.storage.scratch import materialize

CLOUD_TERMS = 200
PREVIEW_TERMS = 30

# A bigram is a collocation when its log-likelihood ratio exceeds this threshold.
COLLOCATION_THRESHOLD = 30
MIN_PROBABILITY = 1e-10


def word_spelling_counts(
    df: DataFrame,
    stopwords: DataFrame,
    by: Sequence[str] = (),
    text_col: str = "headline",
) -> DataFrame:
    """Count the occurrences of each ``spelling`` of a content word."""
    words = content_words(df.select(*by, text_col), stopwords, text_col)
    return words.groupBy(*by, "spelling").count()


def spelling_counts(
    df: DataFrame,
    stopwords: DataFrame,
    by: Sequence[str] = (),
    text_col: str = "headline",
) -> DataFrame:
    """Like ``word_spelling_counts``, but also count space-joined bigrams of content words."""
    stopword_lookup = broadcast_if_small(
        normalise_stopwords(stopwords).distinct().toDF("_stop")
    )
    bigram = F.when(F.col("_stop").isNull(), F.concat("word", F.lit(" "), "following"))
    return (
        df.select(*by, split_words(F.col(text_col)).alias("words"))
        .select(
            *by, F.inline(with_next_words(F.col("words"), 1)).alias("word", "following")
        )
        .join(stopword_lookup, F.lower("word") == F.col("_stop"), "left_anti")
        .join(stopword_lookup, F.lower("following") == F.col("_stop"), "left")
        .select(*by, F.explode(F.array("word", bigram)).alias("spelling"))
        .where(F.col("spelling").isNotNull())
        .groupBy(*by, "spelling")
        .count()
    )


def term_counts(spellings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate spelling counts into ``(stem, term, count)``.

    Case variants are merged, and a plural is merged into its singular if that also occurs. The
    term uses its most frequent spelling, with merged plurals counting towards their singular.
    """
    lowercased = F.lower("spelling")
    singularized = F.when(F.col("plural"), drop_last_char(F.col("spelling")))

    def most_frequent(spelling_col: str) -> Column:
        return F.min(
            F.struct(
                (-F.col("count")).alias("rarity"), F.col(spelling_col).alias("text")
            )
        )

    term = F.when(F.bool_and("plural"), F.min("written")).otherwise(
        most_frequent("singular")
    )
    return (
        spellings.withColumns(
            {"stem": stem(lowercased), "plural": looks_plural(lowercased)}
        )
        .repartition(*by, "stem")
        .groupBy(
            *by, "stem", singularized.otherwise(F.col("spelling")).alias("singular")
        )
        .agg(
            F.sum("count").alias("count"),
            F.bool_and("plural").alias("plural"),
            most_frequent("spelling").alias("written"),
        )
        .groupBy(*by, "stem")
        .agg(term["text"].alias("term"), F.sum("count").alias("count"))
    )


def likelihood_ratio(
    bigram_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Compute a bigram's log-likelihood ratio, which measures the association of its words.

    This is the statistic from Dunning, "Accurate Methods for the Statistics of Surprise and
    Coincidence" (Computational Linguistics 19, 1993).
    """

    def log_likelihood(
        successes: Column, trials: Column, probability: Column
    ) -> Column:
        epsilon = F.lit(MIN_PROBABILITY)
        return successes * F.log(F.greatest(probability, epsilon)) + (
            trials - successes
        ) * F.log(F.greatest(1 - probability, epsilon))

    second_only_count = second_count - bigram_count
    not_first_count = total - first_count
    p_second = second_count / total
    log_ratio = (
        log_likelihood(bigram_count, first_count, bigram_count / first_count)
        + log_likelihood(
            second_only_count, not_first_count, second_only_count / not_first_count
        )
        - log_likelihood(bigram_count, first_count, p_second)
        - log_likelihood(second_only_count, not_first_count, p_second)
    )
    return F.when(
        (first_count < total) & (second_count < total), 2 * log_ratio
    ).otherwise(0.0)


def collocations(
    spellings: DataFrame,
    by: Sequence[str] = (),
    threshold: float = COLLOCATION_THRESHOLD,
) -> DataFrame:
    """Return the collocations in the output of ``spelling_counts``, with counts and scores."""
    phrases = _score_collocations(
        materialize(term_counts(spellings, by)), by, threshold
    )
    return phrases.select(*by, "term", "count", "first_count", "second_count", "score")


def _is_bigram() -> Column:
    return F.col("stem").contains(" ")


def _score_collocations(
    terms: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    unigrams = terms.where(~_is_bigram()).select(*by, "stem", "count")
    can_broadcast = fits_broadcast(unigrams)
    bigrams = terms.where(_is_bigram()).withColumns(
        {
            "first_stem": stem(F.substring_index("stem", " ", 1)),
            "second_stem": F.substring_index("stem", " ", -1),
        }
    )
    for side in ("first", "second"):
        counts = unigrams.toDF(*by, f"{side}_stem", f"{side}_count")
        bigrams = join_side_table(
            bigrams, counts, [*by, f"{side}_stem"], small=can_broadcast
        )
    totals = unigrams.groupBy(*by).agg(F.sum("count").alias("total"))
    if by:
        bigrams = join_side_table(
            bigrams, totals, by, small=can_broadcast or fits_broadcast(totals)
        )
    else:
        bigrams = bigrams.withColumn("total", totals.scalar())
    score = likelihood_ratio(
        *map(F.col, ("count", "first_count", "second_count", "total"))
    )
    return bigrams.withColumn("score", score).where(F.col("score") > threshold)


def cloud_terms(
    spellings: DataFrame,
    k: int = CLOUD_TERMS,
    by: Sequence[str] = (),
    threshold: float = COLLOCATION_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` ``(rank, term, count, weight)`` from the output of ``spelling_counts``.

    A collocation's count is subtracted from both of its words. The weight, which sets a term's
    size in the cloud, is its count divided by the top term's count.
    """
    terms = materialize(term_counts(spellings, by))

    def build_decrement(stem_col: str) -> Column:
        null_term = F.lit(None).cast("string").alias("term")
        return F.struct(
            F.col(stem_col).alias("stem"), null_term, (-F.col("count")).alias("count")
        )

    count_deltas = F.array(
        F.struct("stem", "term", "count"),
        build_decrement("first_stem"),
        build_decrement("second_stem"),
    )
    candidates = (
        _score_collocations(terms, by, threshold)
        .select(*by, F.inline(count_deltas))
        .unionByName(terms.where(~_is_bigram()))
        .groupBy(*by, "stem")
        .agg(F.max("term").alias("term"), F.sum("count").alias("count"))
        .where(F.col("count") > 0)
    )
    weight = F.col("count") / F.max("count").over(Window.partitionBy(*by))
    ranked_terms = top_k(candidates, order_by_count_desc("term"), k, by)
    return ranked_terms.select(*by, "rank", "term", "count", weight.alias("weight"))


def top_terms(
    df: DataFrame,
    stopwords: DataFrame,
    k: int = CLOUD_TERMS,
    by: Sequence[str] = (),
    text_col: str = "headline",
) -> DataFrame:
    """Return the top ``k`` word cloud terms for each group's texts."""
    return cloud_terms(spelling_counts(df, stopwords, by, text_col), k, by)


def preview_terms(
    df: DataFrame, stopwords: DataFrame, order_by: SortOrder, text_col: str = "headline"
) -> DataFrame:
    """Return the preview word cloud terms, computed from the first texts in ``order_by`` order."""
    return top_terms(
        first_headlines(df, order_by), stopwords, PREVIEW_TERMS, text_col=text_col
    )


def cloud_terms_per_filter(
    category_spellings: DataFrame, filters: DataFrame, k: int = CLOUD_TERMS
) -> DataFrame:
    """Return each saved filter's word cloud terms, from per-category ``spelling_counts``.

    Filters that select the same categories are deduplicated and computed once.
    """
    sorted_categories = F.sort_array(F.array_distinct(F.array_compact("categories")))
    selection_key = F.coalesce(F.unhex(F.md5(F.to_json("categories"))), F.lit(b""))
    keyed_filters = filters.select(
        "filter_id", sorted_categories.alias("categories")
    ).withColumn("_selection", selection_key)
    selected = expand_by_filter(
        category_spellings, keyed_filters.drop("filter_id").distinct()
    )
    clouds = cloud_terms(
        sum_counts(selected, "_selection", "spelling"), k, ["_selection"]
    )
    return (
        keyed_filters.drop("categories").join(clouds, "_selection").drop("_selection")
    )

"""Row filtering for views, by a single category list or by many saved filters at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.text import to_string_or_empty
from newsdesk.operators.ranking import SortOrder, top_k

PREVIEW_HEADLINES = 100

Categories = Sequence[str | None] | None


def filter_categories(df: DataFrame, categories: Categories = None) -> DataFrame:
    """Keep rows in ``categories``. None selects all non-null categories; [] selects no rows."""
    if categories is None:
        return df.where(F.col("category").isNotNull())
    return df.where(
        F.col("category").isin([name for name in categories if name is not None])
    )


def distinct_categories(df: DataFrame) -> DataFrame:
    """Return the distinct non-null categories, used as the options of a category filter."""
    return filter_categories(df).select("category").distinct()


def filter_by_label(counts: DataFrame, label: str) -> DataFrame:
    """Keep rows with the given sentiment label."""
    return counts.where(F.col("sentiment_label") == label)


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` is non-empty. An empty view needs a no-data notice."""
    return not df.isEmpty()


def expand_by_filter(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each row to every filter that selects its category, adding that filter's columns.

    A filter's ``categories`` have the same semantics as in ``filter_categories``. Aggregate by
    category first, so that the articles are scanned once regardless of the number of filters.
    """
    wildcard = F.lit(None).cast("string")
    join_keys = F.coalesce(
        F.array_distinct(F.array_compact("categories")), F.array(wildcard)
    )
    exploded_filters = filters.withColumn("_wanted", F.explode(join_keys)).drop(
        "categories"
    )
    return (
        filter_categories(df)
        .withColumn("_offered", F.explode(F.array("category", wildcard)))
        .join(exploded_filters, F.col("_offered").eqNullSafe(F.col("_wanted")))
        .drop("_offered", "_wanted")
    )


def filter_match_counts(stats: DataFrame, filters: DataFrame) -> DataFrame:
    """Count each filter's matched articles, matched categories and unknown category names."""
    matches = (
        expand_by_filter(stats, filters)
        .groupBy("filter_id")
        .agg(F.sum("count").alias("articles"), F.count("*").alias("matched_categories"))
    )
    num_requested = F.array_size(F.array_distinct(F.array_compact("categories")))
    return (
        filters.join(matches, "filter_id", "left")
        .fillna(0, ["articles", "matched_categories"])
        .select(
            "filter_id",
            "articles",
            "matched_categories",
            (F.col("articles") > 0).alias("has_rows"),
            F.coalesce(num_requested - F.col("matched_categories"), F.lit(0)).alias(
                "unknown_names"
            ),
        )
    )


def previewed_categories(stats: DataFrame, filters: DataFrame) -> DataFrame:
    """Return each filter's preview category: its first known one, or by default the largest."""
    position = F.array_position("_picked", F.col("category"))
    sort_key = F.struct(
        position.alias("place"), (-F.col("count")).alias("size"), "category"
    )
    return (
        expand_by_filter(stats, filters.withColumn("_picked", F.col("categories")))
        .groupBy("filter_id", "resolution")
        .agg(F.min(sort_key)["category"].alias("category"))
    )


def first_headlines(
    df: DataFrame,
    order_by: SortOrder,
    n: int = PREVIEW_HEADLINES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``rank``, for building previews."""
    return top_k(df, order_by, n, by)


def first_headlines_per_filter(
    articles: DataFrame,
    filters: DataFrame,
    order_by: SortOrder,
    n: int = PREVIEW_HEADLINES,
) -> DataFrame:
    """Return each filter's first ``n`` articles. Only the first ``n`` per category can qualify."""
    candidates = first_headlines(filter_categories(articles), order_by, n, ["category"])
    return first_headlines(
        expand_by_filter(candidates, filters), order_by, n, ["filter_id"]
    )


def concat_headlines(ranked_headlines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Concatenate the output of ``first_headlines`` into one ``preview_text`` per group."""
    sorted_headlines = F.sort_array(
        F.collect_list(
            F.struct("rank", to_string_or_empty(F.col("headline")).alias("text"))
        )
    )
    return ranked_headlines.groupBy(*by).agg(
        F.count("*").alias("headlines"),
        F.array_join(sorted_headlines["text"], " ").alias("preview_text"),
    )

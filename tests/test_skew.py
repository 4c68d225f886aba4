"""Tests that the code paths for skewed keys and oversized lookup tables match the default paths."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from newsdesk.operators import (
    components,
    edits,
    ranking,
    vocabulary,
    word_graph,
    word_sets,
)
from newsdesk.operators.joins import join_side_table
from newsdesk.plans import upkeep
from newsdesk.plans import vocabulary as vocabulary_plans
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows in 12 partitions; two thirds of the rows share a key."""
    key = F.when(F.col("id") % 3 > 0, 0).when(F.col("id") > 30, F.col("id"))
    return spark.range(3_000, numPartitions=12).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, nothing_fits, how):
    lookup_df = create_df(
        spark, [(0, "a"), (0, "b"), (33, "c"), (None, "d")], "key BIGINT, tag STRING"
    )
    joined_df = join_side_table(lopsided, lookup_df, ["key"], how)
    assert_rows_equal(
        joined_df, collect_sorted_rows(lopsided.join(lookup_df, "key", how))
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, lopsided, nothing_fits):
    joined_df = join_side_table(
        lopsided, create_df(spark, [(0,)], "key BIGINT"), ["key"]
    )
    partition_counts_df = joined_df.groupBy(
        F.spark_partition_id().alias("task")
    ).count()
    assert partition_counts_df.count() > 2


def test_top_k_considers_all_partitions(lopsided):
    top_df = ranking.top_k(lopsided, [F.desc("id")], 3, ["key"]).where(
        F.col("key") == 0
    )
    assert_rows_equal(top_df, [(2999, 0, 1), (2998, 0, 2), (2996, 0, 3)])


def test_ranks_are_consecutive_across_partitions(lopsided):
    ranked_df = ranking.with_rank(lopsided.select("id"), [F.desc("id")])
    assert_rows_equal(ranked_df, [(n, 3_000 - n) for n in range(3_000)])


def test_lag_lead_is_unchanged_by_splitting_groups(lopsided):
    args = (lopsided.dropna(), "key", ["id"], F.struct("id"))
    expected = collect_sorted_rows(ranking.with_lag_lead(*args))
    assert_rows_equal(ranking.with_lag_lead(*args, split_groups=True), expected)


def test_version_history_with_skewed_link_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(edits, "MAX_EDITS_PER_TASK", 5)
    history_df = upkeep.article_version_history(spark, odd_dir)
    assert_matches_sql(history_df, odd_dir, upkeep.ARTICLE_VERSION_HISTORY_SQL)


def test_tiled_category_similarity_matches_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(vocabulary, "TILE_CATEGORIES", 3)
    monkeypatch.setattr(vocabulary, "TILE_CELLS", 100)
    similarity_df = vocabulary_plans.category_vocabulary_similarity(spark, odd_dir)
    assert_matches_sql(
        similarity_df, odd_dir, vocabulary_plans.CATEGORY_VOCABULARY_SIMILARITY_SQL
    )


def test_connected_components_of_chain_star_and_random_edges(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 50)
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(2_000)] + [(-1, -n) for n in range(1, 1_000)]
    edges += [
        (rng.randint(5_000, 6_500), rng.randint(5_000, 6_500)) for _ in range(700)
    ]
    components_df = components.connected_components(
        create_df(spark, edges, "a INT, b INT").repartition(8)
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    )
    assert {
        frozenset(row["nodes"]) for row in groups
    } == brute_force.find_connected_components(edges)
    assert components_df.count() == len({node for edge in edges for node in edge})


@pytest.mark.parametrize(
    ("query", "graph_column"),
    [
        (vocabulary_plans.keyword_rank, "share"),
        (vocabulary_plans.lexicon_propagation, "word_set"),
    ],
)
def test_iteration_does_not_shuffle_graph(
    spark, odd_dir, nothing_fits, monkeypatch, query, graph_column
):
    shuffled_columns = []

    def collect_exchanges(node):
        if node.nodeName() == "Exchange":
            shuffled_columns.append(
                set(re.findall(r"(\w+)#", node.output().toString()))
            )
        for i in range(node.children().size()):
            collect_exchanges(node.children().apply(i))

    def plan_one_iteration(state, step, times):
        collect_exchanges(
            step(state)._jdf.queryExecution().executedPlan().executedPlan()
        )
        return state

    monkeypatch.setattr(word_graph, "_iterate", plan_one_iteration)
    query(spark, odd_dir)
    assert shuffled_columns and all(
        "sum" in columns or graph_column not in columns for columns in shuffled_columns
    )


def test_frequent_word_sets_with_headlines_split_into_blocks(
    spark, stopwords, monkeypatch
):
    monkeypatch.setattr(word_sets, "BLOCK_WORDS", 4)
    rng = random.Random(1)
    headline_words = [
        sorted(f"w{n}" for n in rng.sample(range(25), rng.randrange(20)))
        for _ in range(20)
    ]
    counts = Counter(
        itemset
        for words in headline_words
        for n in (2, 3)
        for itemset in combinations(words, n)
    )
    articles_df = create_df(
        spark, [(" ".join(words),) for words in headline_words], "headline STRING"
    )
    assert_rows_equal(
        word_sets.frequent_word_sets(articles_df, stopwords).select(
            "words", "articles"
        ),
        [(" ".join(itemset), count) for itemset, count in counts.items() if count >= 3],
    )


def test_explode_pairs_spreads_long_headline_across_partitions(spark):
    headline_df = create_df(
        spark, [([f"w{n:04d}" for n in range(4_000)],)], "words ARRAY<STRING>"
    )
    pairs_df = word_sets.explode_pairs(headline_df, "words", "first", "second")
    partition_counts = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_counts) == 4_000 * 3_999 // 2
        and max(partition_counts) < sum(partition_counts) / 2
    )

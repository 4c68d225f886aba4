"""Tests for the Jaccard similarity join on shingles, checked against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsdesk.llm import jaccard_join, queries
from newsdesk.llm.arrays import RaggedArray
from newsdesk.llm.jaccard_join import JaccardJoin
from newsdesk.llm.shingles import intersection_sizes, shingle_sets
from tests.llm.support import (
    TEXT_SCHEMA,
    generate_random_text,
    compute_component_ids,
    read_table_rows,
    split_words,
)
from tests.support import assert_rows_equal, data_dir, create_df


def build_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple]:
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def compute_expected_clusters(
    sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple]:
    component_ids = compute_component_ids(
        sets, [pair[:2] for pair in brute_force_similar_pairs(sets, threshold_pct)]
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in sets.items()
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"edit{rng.randrange(3)}"]
    return " ".join(words)


TEXT_FRAGMENTS = [
    "a",
    "A",
    "É",
    "é",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\0",
    "x" * 7,
    "y" * 60,
]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed = shingle_sets(RaggedArray.from_texts(pa.array(texts, pa.string())), width)
    sets = [build_shingles(text, width) for text in texts]
    assert intersection_sizes(hashed, hashed).tolist() == [
        [len(a & b) for b in sets] for a in sets
    ]
    assert hashed.lengths.tolist() == list(map(len, sets))


def test_finds_all_pairs_in_dense_clusters_and_chains_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 20 * jaccard_join.SET_WEIGHT)
    rng = random.Random(0)
    base_text = generate_random_text(rng, 100)
    shared_prefix = generate_random_text(rng, 60)
    chain = [generate_random_text(rng, 80)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = chain + [
        apply_random_edits(rng, base_text, rng.randrange(1, 4)) for _ in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_random_text(rng, rng.randrange(30))}"
        for _ in range(60)
    ]
    texts += [generate_random_text(rng, rng.randrange(1, 12), 4) for _ in range(80)] + [
        chain[5].upper()
    ] * 40
    rng.shuffle(texts)
    sets = {doc_id: build_shingles(text, 5) for doc_id, text in enumerate(texts)}
    join = JaccardJoin(create_df(spark, enumerate(texts), TEXT_SCHEMA))
    assert_rows_equal(
        join.classes().drop("original_id"), compute_expected_clusters(sets, 80)
    )
    canonical_ids = {shingles: doc_id for doc_id, shingles in reversed(sets.items())}
    distinct_sets = {doc_id: sets[doc_id] for doc_id in canonical_ids.values()}
    assert_rows_equal(join.links(), brute_force_similar_pairs(distinct_sets, 80))


def test_handles_edge_case_rows_ties_and_column_name_conflicts(spark, nothing_fits):
    long_text = generate_random_text(random.Random(0), 200_000, 10**9)
    rows = [(1, None), (2, ""), (3, " \n"), (4, long_text), (5, f"{long_text} end")]
    rows += [(None, "a b c d"), (6, "a b c d e"), (6, "a b c d e"), (7, "a b c d f g")]
    rows += [
        (None, "alone"),
        (8, "one text"),
        (8, "another text"),
        (9, "ANOTHER\ttext"),
    ]
    docs_df = create_df(
        spark, [(*row, 7, 8) for row in rows], f"{TEXT_SCHEMA}, row_key INT, count INT"
    )
    join = JaccardJoin(docs_df, shingle_words=1)
    component_ids = [1, 2, 3, 4, 4, 6, 6, 6, 7, None, 8, 8, 8]
    expected = [
        (row[0], component_id)
        for row, component_id in zip(rows, component_ids, strict=True)
    ]
    assert_rows_equal(join.classes().select("doc_id", "component_id"), expected)
    retained_rows = [rows[index] for index in (0, 1, 2, 3, 6, 8, 9, 10, 11)]
    assert_rows_equal(join.deduplicated(), [(*row, 7, 8) for row in retained_rows])


def test_handles_empty_input(spark):
    join = JaccardJoin(create_df(spark, [], TEXT_SCHEMA))
    assert join.classes().isEmpty() and join.links().isEmpty()


def test_query_matches_brute_force(spark):
    sets = {
        row["doc_id"]: build_shingles(row["text"], 4)
        for row in read_table_rows("sf0.01", "documents")
    }
    assert_rows_equal(
        queries.similar_text_classes(spark, data_dir("sf0.01")),
        compute_expected_clusters(sets, 85),
    )

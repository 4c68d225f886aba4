"""Exact Jaccard similarity join on word shingles, using prefix filtering with multiple orderings.

Under any global token ordering, two sufficiently similar sets share a token in their *prefixes*
(the first few tokens of each). A pair is verified only if it passes this filter under all three
orderings (Rong et al., IEEE TKDE 2013): ascending frequency, descending frequency, and hash. Each
ordering starts with the *private* tokens, which occur in only one set.

1. Deduplicate identical sets, so exact duplicates add no comparisons.
2. Count token frequencies across all sets. A set whose prefix contains only private tokens cannot
   match any other. Most sets can be pruned this way using only part of the hash range, so that
   part is counted first, and full counts are computed only for the remaining sets.
3. Group sets by the tokens in their ascending-frequency prefixes. Split the groups into tiles of
   bounded size, which each task filters and verifies one at a time.
4. To find connected components, first compare each group with its most representative member (the
   *hub*). Members that match the hub need not be compared with each other, so a large group of
   near-duplicates takes linear time.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.arrays import RaggedArray, iter_sorted_groups, iter_text_chunks
from newsdesk.llm.columns import FINGERPRINT_TYPE, fingerprint, unique_column_name
from newsdesk.llm.links import find_local_roots, propagate_component_min
from newsdesk.llm.settings import limit_arrow_batch_size
from newsdesk.llm.shingles import intersection_sizes, set_digests, shingle_sets
from newsdesk.operators.joins import broadcast_if_small
from newsdesk.storage.scratch import staged, materialize_narrow, store_scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Fraction of the hash range counted in the first pass, as a multiple of the prefix fraction.
FIRST_RANGE_FACTOR = 1.6

# Target weight of one side of a tile. Each set contributes its token count plus a fixed overhead.
BLOCK_WEIGHT = 2**19
SET_WEIGHT = 2**10

CHUNK_BYTES = 2**20

_PREFIX_ORDERINGS = ("rarest_first", "commonest_first", "by_hash")
_TILE_KEYS = ("group", "seeker_block", "member_block")


class JaccardJoin:
    """Match documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    A text shorter than one shingle is treated as a single shingle, and long texts are never
    truncated. Null texts and texts without words have no shingles and match nothing. The threshold
    is inclusive. Duplicate rows and rows with duplicate or null ids are each compared using their
    own text. Other columns do not affect matching, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        self._docs = docs
        self._id_col = id_col
        self._key = fingerprint(id_col, text_col)
        self._shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10**6)

        limit_arrow_batch_size(docs.sparkSession)
        texts_df = docs.select(
            self._key.alias("key"),
            F.col(id_col).alias("id"),
            F.col(text_col).alias("text"),
        )
        first_pass_fraction = min(FIRST_RANGE_FACTOR * (1 - threshold), 1)
        with staged(self._with_shingles(texts_df, first_pass_fraction)) as shingled_df:
            self._rows = store_scratch(shingled_df.drop("tokens"), "shingled_rows")
            self._sets = materialize_narrow(
                _deduplicate_sets(self._rows), "shingle_sets"
            )
            unpruned_df = materialize_narrow(
                self._undecided_sets(shingled_df), "undecided_sets"
            )
        unpruned_texts_df = texts_df.join(
            broadcast_if_small(unpruned_df), "key"
        ).select("node", "text")
        with staged(
            self._with_shingles(unpruned_texts_df, 1).dropDuplicates(["node"])
        ) as full_sets_df:
            self._candidates = self._candidate_sets(full_sets_df)

    def classes(self) -> DataFrame:
        """Return the id, ``n_shingles``, ``original_id`` and ``component_id`` of each input row.

        ``original_id`` is the smallest id with an identical shingle set, and ``component_id`` is
        the smallest id in the same connected component.
        """
        sets_df = self._classified_sets.select("digest", "first", "leader")
        return self._rows.join(sets_df, "digest", "left").select(
            F.col("id").alias(self._id_col),
            F.col("size").alias("n_shingles"),
            F.coalesce("first.id", "id").alias("original_id"),
            F.coalesce("leader.id", "id").alias("component_id"),
        )

    def links(self) -> DataFrame:
        """Return ``(id_a, id_b, similarity)`` for each matching pair of distinct sets.

        Each set is identified by its ``original_id``.
        """

        def build_undirected_edges(tile: pa.RecordBatch, a, b, similarity) -> dict:
            nodes = tile["node"].to_numpy()
            endpoints = np.sort([nodes[a], nodes[b]], axis=0)
            return {"a": endpoints[0], "b": endpoints[1], "similarity": similarity}

        members_df = self._memberships().withColumn("seeker", F.lit(True))
        schema = "a BIGINT, b BIGINT, similarity DOUBLE"
        pairs_df = self._compare(members_df, build_undirected_edges, schema).distinct()
        for side in "ab":
            pairs_df = pairs_df.join(
                self._sets.select("node", "first.id").toDF(side, f"{side}_id"), side
            )
        sorted_ids = F.array_sort(F.array("a_id", "b_id"))
        return pairs_df.select(
            sorted_ids[0].alias("id_a"), sorted_ids[1].alias("id_b"), "similarity"
        )

    def deduplicated(self) -> DataFrame:
        """Return the full row with the smallest id (nulls last) from each connected component."""
        key_col = unique_column_name(self._docs, "row_key")
        representatives_df = self._classified_sets.select(
            "digest", F.col("leader.key").alias("leader")
        )
        retained_keys_df = materialize_narrow(
            self._rows.join(representatives_df, "digest", "left")
            .where(F.col("key") == F.coalesce("leader", "key"))
            .groupBy(F.col("key").alias(key_col))
            .count(),
            "kept_rows",
        )
        keyed_df = self._docs.withColumn(key_col, self._key)
        unique_df, duplicates_df = (
            keyed_df.join(
                broadcast_if_small(retained_keys_df.where(condition).select(key_col)),
                key_col,
                "left_semi",
            )
            for condition in (F.col("count") == 1, F.col("count") > 1)
        )
        return unique_df.unionByName(duplicates_df.dropDuplicates([key_col])).drop(
            key_col
        )

    def _with_shingles(self, texts: DataFrame, hash_fraction: float) -> DataFrame:
        """Replace ``text`` with the ``digest``, ``size`` and ``tokens`` of its shingle set.

        ``tokens`` includes only the hashes in the lowest ``hash_fraction`` of the hash range.
        """
        shingle_words = self._shingle_words
        max_hash = min(int(hash_fraction * 2**64), 2**64 - 1) - 2**63

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, CHUNK_BYTES):
                sets = shingle_sets(
                    RaggedArray.from_texts(chunk["text"]), shingle_words
                )
                digests = pa.StructArray.from_arrays(set_digests(sets), ["high", "low"])
                yield (
                    chunk.drop_columns("text")
                    .append_column("digest", digests)
                    .append_column("size", pa.array(sets.lengths))
                    .append_column(
                        "tokens", sets.where(sets.values <= max_hash).to_lists()
                    )
                )

        shingle_schema = f"digest {FINGERPRINT_TYPE}, size BIGINT, tokens ARRAY<BIGINT>"
        return texts.mapInArrow(
            shingle_batches, f"{texts.drop('text').schema.toDDL()}, {shingle_schema}"
        )

    def _least_overlap(self) -> Column:
        """Return the minimum number of tokens a set of this ``size`` must share with any match."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")

    def _undecided_sets(self, shingled_df: DataFrame) -> DataFrame:
        """Return ``(node, key)`` for sets whose private ``tokens`` do not fill their prefix."""
        private_counts_df = (
            shingled_df.select(
                F.col("digest.high").alias("holder"), F.explode("tokens").alias("token")
            )
            .groupBy("token")
            .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
            .where(F.col("holder") == F.col("last_holder"))
            .groupBy("holder")
            .agg(F.count("*").alias("private"))
        )
        return (
            self._sets.withColumn("holder", F.col("digest.high"))
            .join(private_counts_df, "holder", "left")
            .where(
                F.col("size") - F.coalesce("private", F.lit(0)) >= self._least_overlap()
            )
            .select("node", "first.key")
        )

    def _candidate_sets(self, full_sets_df: DataFrame) -> DataFrame:
        """Return the candidate sets with their shared ``tokens`` (rarest first) and ``groups``.

        ``reach`` is the prefix length excluding private tokens. A token's group is keyed by the
        smallest node containing it, so sets that share a passage are grouped once rather than once
        per token.
        """
        tokens_df = full_sets_df.select(
            "node", "size", F.explode("tokens").alias("token")
        )
        shared_tokens_df = (
            tokens_df.groupBy("token")
            .agg(F.count("*").alias("holders"), F.min("node").alias("group"))
            .where(F.col("holders") > 1)
        )
        sorted_tokens = F.sort_array(
            F.collect_list(F.struct("holders", "group", "token"))
        )
        hub_score = F.sum("holders") / F.col("size")
        with staged(shared_tokens_df) as token_counts_df:
            return store_scratch(
                tokens_df.join(token_counts_df, "token")
                .groupBy("node", "size")
                .agg(sorted_tokens.alias("shared"), hub_score.alias("typicality"))
                .withColumn(
                    "reach", (F.size("shared") - self._least_overlap() + 1).cast("int")
                )
                .where(F.col("reach") > 0)
                .select(
                    *("node", "size", "reach", "typicality"),
                    F.col("shared.token").alias("tokens"),
                    F.array_distinct(F.slice("shared.group", 1, "reach")).alias(
                        "groups"
                    ),
                ),
                "candidate_sets",
            )

    def _memberships(self) -> DataFrame:
        return self._candidates.select(
            F.explode("groups").alias("group"), "node", "size", "typicality"
        )

    @cached_property
    def _classified_sets(self) -> DataFrame:
        """The distinct sets, with ``leader`` set to the minimum ``first`` row in each component."""

        def build_spanning_edges(tile: pa.RecordBatch, a, b, _) -> dict:
            nodes, node_indices = np.unique(
                tile["node"].to_numpy(), return_inverse=True
            )
            roots = nodes[
                find_local_roots(len(nodes), node_indices[a], node_indices[b])
            ]
            is_non_root = roots != nodes
            return {"a": nodes[is_non_root], "b": roots[is_non_root]}

        members_df = self._memberships()
        hub_node = F.max_by("node", F.struct("typicality", "node"))
        hubs_df = members_df.groupBy("group").agg(
            hub_node.alias("hub"), F.count("*").alias("members")
        )
        members_df = members_df.join(
            materialize_narrow(hubs_df.where(F.col("members") > 1), "hubs"), "group"
        )
        is_hub = F.col("node") == F.col("hub")
        schema = "a BIGINT, b BIGINT"

        def build_hub_edges(tile: pa.RecordBatch, a, b, _) -> dict:
            return {"a": tile["node"].take(a), "b": tile["node"].take(b)}

        hub_edges_df = self._compare(
            members_df.withColumn("seeker", is_hub), build_hub_edges, schema
        )
        hub_edges_df = materialize_narrow(hub_edges_df.distinct(), "links")
        hub_matches_df = hub_edges_df.toDF("hub", "node").withColumn(
            "attached", F.lit(True)
        )
        non_hubs_df = (
            members_df.where(~is_hub)
            .join(hub_matches_df, ["hub", "node"], "left")
            .withColumn("seeker", F.col("attached").isNull())
        )
        edges_df = hub_edges_df.union(
            materialize_narrow(
                self._compare(non_hubs_df, build_spanning_edges, schema), "links"
            )
        )
        sets_df = propagate_component_min(
            self._sets.withColumn("leader", F.col("first")), edges_df, "leader"
        )
        return materialize_narrow(sets_df, "classified_sets")

    def _compare(
        self, members_df: DataFrame, build_edges: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Compare each group's probe sets (flagged by ``seeker``) with all of its members.

        ``build_edges`` converts the matches in each tile into output columns.
        """
        threshold = self._threshold

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in iter_sorted_groups(batches, _TILE_KEYS):
                a, b, similarity = _find_edges_in_tile(tile, threshold)
                if len(a):
                    yield pa.record_batch(build_edges(tile, a, b, similarity))

        orderings = (F.col("tokens"), F.reverse("tokens"), F.sort_array("tokens"))
        prefixes = {
            name: F.slice(ordering, 1, "reach")
            for name, ordering in zip(_PREFIX_ORDERINGS, orderings)
        }
        return (
            _build_tiles(members_df)
            .join(self._candidates.select("node", "size", "reach", "tokens"), "node")
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
            .withColumns(prefixes)
            .mapInArrow(compare_tiles, schema)
        )


def _deduplicate_sets(shingled_df: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a ``node`` id and its ``first`` source row."""
    first_row = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "key"))
    return (
        shingled_df.where(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(first_row.alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_tiles(members_df: DataFrame) -> DataFrame:
    """Partition each group into a tile grid, with probe sets on one axis and all members on the other."""
    weight = F.col("size") + SET_WEIGHT
    grids_df = members_df.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("seeker"), weight)) / BLOCK_WEIGHT).alias(
            "seeker_blocks"
        ),
        F.ceil(F.sum(weight) / BLOCK_WEIGHT).alias("member_blocks"),
    )
    with_grid_df = members_df.join(
        materialize_narrow(grids_df.where(F.col("seeker_blocks") > 0), "grids"), "group"
    )

    def assign_blocks(side: str, is_on_side: Column) -> Column:
        num_blocks = F.col(f"{side}_blocks")
        hashed_block = F.array(F.pmod(F.xxhash64("node"), num_blocks))
        return F.explode(
            F.when(is_on_side, hashed_block).otherwise(
                F.sequence(F.lit(0), num_blocks - 1)
            )
        )

    return (
        with_grid_df.withColumn(
            "seeker", F.explode(F.array_distinct(F.array(F.lit(False), "seeker")))
        )
        .withColumn("seeker_block", assign_blocks("seeker", F.col("seeker")))
        .withColumn("member_block", assign_blocks("member", ~F.col("seeker")))
        .select(*_TILE_KEYS, "node", "seeker")
    )


def _find_edges_in_tile(
    tile: pa.RecordBatch, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the probe row indices, member row indices and similarities of the matching pairs."""
    numerator, denominator = threshold.as_integer_ratio()
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    is_probe = tile["seeker"].to_numpy(zero_copy_only=False)
    a = np.flatnonzero(is_probe)
    b = np.flatnonzero(~is_probe)
    min_sizes = np.minimum.outer(sizes[a], sizes[b])
    max_sizes = np.maximum.outer(sizes[a], sizes[b])
    is_candidate = (nodes[a, None] != nodes[b]) & (
        min_sizes * denominator >= max_sizes * numerator
    )
    for column in (*_PREFIX_ORDERINGS, "tokens"):
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        a = a[row_mask]
        b = b[col_mask]
        is_candidate = is_candidate[row_mask][:, col_mask]
        if not len(a):
            return a, b, np.zeros(0)
        tokens = RaggedArray.from_lists(tile[column])
        overlaps = intersection_sizes(tokens.take(a), tokens.take(b))
        is_candidate &= overlaps > 0
    union_sizes = np.add.outer(sizes[a], sizes[b]) - overlaps
    matches = np.nonzero(
        is_candidate & (overlaps * denominator >= union_sizes * numerator)
    )
    return a[matches[0]], b[matches[1]], overlaps[matches] / union_sizes[matches]

"""Extract the main text of web pages using per-host wrapper induction.

1. Parse each page into a tree structure and the hashes of its text blocks.
2. Use each host's most frequent tree as its seed, and align every page to it with simple tree
   matching. Aligned nodes form a *slot*. Pages are aligned independently, so hosts can be any size.
3. Aggregate over all pages of a host to find which slots vary. Text that is constant within its
   slot, slots that only rotate through recurring text, and link menus are classified as template.
   The remaining slots are content.
4. Extract the content inside each page's article: the region identified by the markup or, as a
   fallback, the subtree where the host's text varies most.

Navigation, ads and comments vary as much as articles do, so they are excluded based on their tag
names and attributes instead.
"""

from __future__ import annotations

import ast
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.arrays import iter_text_chunks
from newsdesk.llm.columns import fingerprint
from newsdesk.llm.html_tree import (
    FURNITURE,
    UNMARKED,
    Block,
    Shape,
    parse_outline,
    preorder,
)
from newsdesk.llm.tree_matching import TreeMatcher
from newsdesk.llm.url_filter import url_host
from newsdesk.operators.joins import broadcast_if_small
from newsdesk.storage.scratch import staged, store_scratch

# Minimum number of distinct pages needed to classify a slot's text as constant or recurring.
MIN_PAGES = 3

# A text is constant if it appears in a slot on at least this fraction of the slot's pages.
CONSTANT_RATIO = 0.8

# A slot is template if at least this fraction of its text recurs on other pages, or is link text.
RECURRING_RATIO = 0.9
LINK_DENSITY_THRESHOLD = 0.8

# Without article markup, use the deepest subtree containing this fraction of the varying text.
ARTICLE_RATIO = 0.8

CHUNK_BYTES = 2**21

_BLOCK_TYPE = pa.struct(
    {"node": pa.int32(), "hash": pa.int64(), "chars": pa.int32(), "linked": pa.int32()}
)
_OUTLINE_SCHEMA = "shape STRING, blocks ARRAY<STRUCT<node: INT, hash: BIGINT, chars: INT, linked: INT>>"


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the id, URL and article ``text`` of each page, with one text block per line.

    Null or empty HTML yields empty text. Pages are never truncated by length or depth, and
    malformed markup is parsed on a best-effort basis. Pages without a host are grouped as a single
    host. For hosts with too few pages, extraction relies on markup and text distribution alone.
    Duplicate pages count once during wrapper induction, but duplicate pages, duplicate rows and
    rows with a null id are all extracted normally. Ties between seeds are broken by hash. Other
    columns are ignored, and empty input produces empty output.
    """
    source_df = pages.select(
        fingerprint(id_col, url_col, html_col).alias("page"),
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("text"),
    )
    aligned_df = align_pages(
        source_df.select("page", url_host(F.col("url")).alias("host"), "text")
    )
    rule_struct = F.struct("node", "variety", "recurring", "template", "constants")
    rules_df = store_scratch(
        aligned_df.select(
            "page", "slots", F.explode(F.array_distinct("blocks.node")).alias("node")
        )
        .select("page", "node", F.get("slots", "node").alias("slot"))
        .join(broadcast_if_small(induce_wrappers(aligned_df)), "slot")
        .groupBy("page")
        .agg(F.collect_set(rule_struct).alias("rules")),
        "page_rules",
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            texts = map(
                _apply_wrapper, chunk["text"].to_pylist(), chunk["rules"].to_pylist()
            )
            yield chunk.select(["id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    joined_df = source_df.join(broadcast_if_small(rules_df), "page", "left").drop(
        "page"
    )
    return joined_df.mapInArrow(extract_batches, source_df.drop("page").schema).toDF(
        id_col, url_col, "text"
    )


def align_pages(source_df: DataFrame) -> DataFrame:
    """Align ``(page, host, text)`` rows, returning each page's ``blocks`` and per-node ``slots``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            shapes, blocks = zip(
                *map(_extract_page_structure, chunk["text"].to_pylist())
            )
            yield (
                chunk.drop_columns("text")
                .append_column("shape", pa.array(shapes))
                .append_column("blocks", pa.array(blocks, pa.list_(_BLOCK_TYPE)))
            )

    @F.arrow_udf("array<bigint>")
    def assign_slots(hosts: pa.Array, shapes: pa.Array, seeds: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (hosts, shapes, seeds))
        return pa.array(
            map(lru_cache(maxsize=1024)(_compute_slot_ids), *columns),
            pa.list_(pa.int64()),
        )

    parsed_df = source_df.mapInArrow(
        parse_batches, f"{source_df.drop('text').schema.toDDL()}, {_OUTLINE_SCHEMA}"
    )
    with staged(parsed_df.where(F.size("blocks") > 0)) as outlines_df:
        most_frequent_shape = F.max_by(
            "shape", F.struct("count", F.xxhash64("shape"))
        ).alias("seed")
        seeds_df = (
            outlines_df.groupBy("host", "shape")
            .count()
            .groupBy("host")
            .agg(most_frequent_shape)
        )
        with_seed_df = outlines_df.join(
            broadcast_if_small(store_scratch(seeds_df, "seeds")), "host"
        )
        aligned_df = with_seed_df.select(
            "page", "blocks", assign_slots("host", "shape", "seed").alias("slots")
        )
        return store_scratch(aligned_df, "aligned_pages")


def induce_wrappers(aligned_df: DataFrame) -> DataFrame:
    """Compute the extraction rules for each host, with one row per ``slot``.

    ``variety`` is the total length of the slot's distinct texts, and ``recurring`` is the fraction
    of its text that appears on multiple pages. ``template`` flags the whole slot as template;
    otherwise only the texts whose hashes are in ``constants`` are. That array stays small: its
    size cannot be much larger than the number of blocks on a single page.
    """
    with staged(aligned_df.select("slots", "blocks").distinct()) as distinct_pages_df:
        slot = F.get("slots", "node").alias("slot")
        nodes_df = distinct_pages_df.select(
            "slots", F.explode(F.array_distinct("blocks.node")).alias("node")
        )
        page_counts_df = nodes_df.groupBy(slot).agg(F.count("*").alias("pages"))
        blocks_df = distinct_pages_df.select(
            "slots", F.inline(F.array_distinct("blocks"))
        )
        text_counts_df = blocks_df.groupBy(slot, "hash", "chars", "linked").agg(
            F.count("*").alias("uses")
        )
        page_count = F.col("pages")
        text_count = F.col("uses")
        char_count = F.col("chars")
        with staged(text_counts_df) as staged_counts_df:
            text_stats_df = staged_counts_df.groupBy("slot").agg(
                F.sum(char_count).alias("variety"),
                _weighted_char_ratio(
                    F.when(text_count > 1, char_count).otherwise(0)
                ).alias("recurring"),
                _weighted_char_ratio(F.col("linked")).alias("linked"),
            )
            slots_df = store_scratch(
                text_stats_df.join(page_counts_df, "slot"), "slots"
            )
            constants_df = store_scratch(
                staged_counts_df.where(text_count >= MIN_PAGES)
                .join(slots_df.select("slot", "pages"), "slot")
                .where(text_count >= CONSTANT_RATIO * page_count),
                "constants",
            )
    slot_constants_df = constants_df.groupBy("slot").agg(
        F.collect_list("hash").alias("constants")
    )
    is_recurring = (page_count >= MIN_PAGES) & (F.col("recurring") >= RECURRING_RATIO)
    is_template = is_recurring | (F.col("linked") >= LINK_DENSITY_THRESHOLD)
    wrappers_df = slots_df.withColumn("template", is_template).join(
        slot_constants_df, "slot", "left"
    )
    return store_scratch(wrappers_df, "wrappers")


def _weighted_char_ratio(char_count: Column) -> Column:
    return F.sum(F.col("uses") * char_count) / F.sum(F.col("uses") * F.col("chars"))


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _extract_page_structure(page: str | None) -> tuple[str, list[tuple]]:
    shape, blocks = parse_outline(page)
    return repr(shape), [
        (block.node, _hash_text(block.text), len(block.text), block.linked_chars)
        for block in blocks
        if block.zone != FURNITURE
    ]


def _compute_slot_ids(host: str, shape: str, seed: str) -> list[int]:
    slot_names = TreeMatcher(ast.literal_eval(seed)).slots(ast.literal_eval(shape))
    return [_hash_text(host + name) for name in slot_names]


def _apply_wrapper(page: str | None, rules: list[dict] | None) -> str:
    """Filter a page's blocks using the wrapper's per-node rules and return the remaining text."""
    if not rules:
        return ""
    rules_by_node = {rule["node"]: rule for rule in rules}
    shape, blocks = parse_outline(page)
    best_zone = max(block.zone for block in blocks)
    blocks = [block for block in blocks if block.zone == best_zone]
    variety_by_node = {
        block.node: rules_by_node[block.node]["variety"] for block in blocks
    }
    if best_zone == UNMARKED:
        blocks = _select_main_subtree_blocks(shape, blocks, variety_by_node)
    # If even the most variable slot is mostly recurring text, the pages are versions of the same
    # article, so skip template removal.
    if rules_by_node[max(variety_by_node, key=variety_by_node.get)]["recurring"] <= 0.5:
        blocks = [
            block
            for block in blocks
            if not (rule := rules_by_node[block.node])["template"]
            and not (rule["constants"] and _hash_text(block.text) in rule["constants"])
        ]
    return "\n".join(block.text for block in blocks)


def _select_main_subtree_blocks(
    shape: Shape, blocks: list[Block], variety_by_node: dict[int, int]
) -> list[Block]:
    """Return the blocks in the subtree containing most of the varying text, plus any ``h1`` blocks.

    Descends while a single child holds at least ``ARTICLE_RATIO`` of the varying text, stopping at
    a non-root element that directly contains text or paragraphs.
    """
    paths, labels = zip(*preorder(shape))
    tags = [label.partition(" ")[0] for label in labels]
    text_container_paths = {
        paths[node][: -1 if tags[node] == "p" else None] for node in variety_by_node
    }
    subtree_nodes, current_path = set(variety_by_node), ()
    while not (current_path and current_path in text_container_paths):
        variety_by_child = Counter()
        for node in subtree_nodes:
            variety_by_child[paths[node][: len(current_path) + 1]] += variety_by_node[
                node
            ]
        [(child_path, child_variety)] = variety_by_child.most_common(1)
        child_nodes = {
            node
            for node in subtree_nodes
            if paths[node][: len(current_path) + 1] == child_path
        }
        if child_variety < ARTICLE_RATIO * variety_by_child.total() or all(
            paths[node] == child_path for node in child_nodes
        ):
            break
        subtree_nodes, current_path = child_nodes, child_path
    return [
        block
        for block in blocks
        if block.node in subtree_nodes or tags[block.node] == "h1"
    ]

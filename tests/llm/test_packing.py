"""Tests for document tokenization, chunking and sequence packing."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsdesk.llm import queries, token_ids
from newsdesk.llm.arrays import RaggedArray
from newsdesk.llm.packing import assemble_sequences, pack_documents
from newsdesk.llm.packing_plan import plan_packing
from newsdesk.llm.token_ids import TextEncoder, resolve_tokenizer_path
from tests.llm.support import (
    TEXT_SCHEMA,
    generate_edge_case_texts,
    generate_random_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, data_dir, create_df, collect_sorted_rows

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def compute_expected_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    return pieces


def count_gapless_bins(spans: list[tuple[int, int, int]], capacity: int) -> int:
    """Count bins, asserting that ``(bin, offset, length)`` spans are contiguous and within capacity."""
    bin_sizes = defaultdict(int)
    for bin_id, offset, length in sorted(spans):
        assert offset == bin_sizes[bin_id] and offset + length <= capacity
        bin_sizes[bin_id] += length
    return len(bin_sizes)


def count_planned_bins(counts: list[int], **options) -> int:
    spans, placed_counts = [], [0] * len(counts)
    for run in plan_packing(np.array(counts), **options):
        assert run.first_rank == placed_counts[run.length]
        placed_counts[run.length] += run.bins * run.per_bin
        spans += [
            (
                run.first_bin + bin_index,
                run.first_offset + slot * run.length,
                run.length,
            )
            for bin_index in range(run.bins)
            for slot in range(run.per_bin)
        ]
    assert placed_counts == counts
    return count_gapless_bins(spans, len(counts) - 1)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segmented_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(token_ids, "MEMO_BYTES", 60_000)
    encoder = TextEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for seed in range(5):
        texts = generate_edge_case_texts(seed)
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            encoder.encode(RaggedArray.from_texts(pa.array(texts)))
            .to_lists()
            .to_pylist()
            == expected
        )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=70), st.integers(1, 40))
def test_plan_places_every_item_exactly_once(counts, num_groups):
    count_planned_bins([0, *counts], groups=num_groups)


def test_plan_uses_fewer_bins_than_best_fit_decreasing():
    counts = [0] * 101
    counts[51], counts[27], counts[26], counts[23] = 600, 600, 600, 1_200
    # Best-fit decreasing needs 1,100 bins for this input.
    assert count_planned_bins(counts, groups=5) == 900


def test_plan_size_does_not_grow_with_item_count():
    counts = np.array([0, *np.random.default_rng(0).integers(10**9, size=255), 0])
    # Pair every length with its complement so that the optimal packing needs no padding.
    counts = counts + counts[::-1]
    plan = plan_packing(counts)
    assert len(plan) < 5_000
    assert (
        max(run.first_bin + run.bins for run in plan)
        < 1.005 * (counts @ np.arange(257)) / 256
    )


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    rng = random.Random(0)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_random_text(rng, 30_000)),
        (4, " a" * 31),
    ]
    rows += [(5, " a" * 32), *[(6, "twice")] * 2, (6, "same id")]
    rows += [(n, generate_random_text(rng, rng.randrange(12))) for n in range(10, 200)]
    docs_df = create_df(
        spark, [(*row, 0, 0) for row in rows], f"{TEXT_SCHEMA}, length INT, id INT"
    )
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = pack_documents(docs_df, tokenizer_path, 2, 32)
    assert_rows_equal(
        pieces_df.select(PIECE_COLUMNS), compute_expected_pieces(rows, 32)
    )
    assert_rows_equal(
        pack_documents(docs_df.repartition(3), tokenizer_path, 2, 32),
        collect_sorted_rows(pieces_df),
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in assemble_sequences(pieces_df).collect()
    }
    placements = pieces_df.select("sequence_id", "offset", "length", "ids").collect()
    assert count_gapless_bins([row[:3] for row in placements], 32) == len(sequences)
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for sequence_id, offset, _, ids in placements
    )
    assert pack_documents(docs_df.limit(0), tokenizer_path, 2).isEmpty()


def test_query_packs_documents_with_minimal_padding(spark):
    pieces_df = queries.packed_pieces(spark, data_dir("sf0.01"))
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows("sf0.01", "documents")
    ]
    assert_rows_equal(
        pieces_df.select(PIECE_COLUMNS), compute_expected_pieces(docs, 1024)
    )
    spans = collect_sorted_rows(pieces_df.select("sequence_id", "offset", "length"))
    assert (
        count_gapless_bins(spans, 1024) < 1.01 * sum(span[2] for span in spans) / 1024
    )

"""Tests for the pipeline from raw documents to packed sequences. The spam text is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

import corpus_pipeline
from newsdesk.storage.scratch import store_scratch
from tests.llm.support import TEXT_SCHEMA, generate_random_text
from tests.support import create_arrow_table, create_df

DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang STRING, source STRING, n_chars BIGINT"
CONFLICTING_COLUMNS_SCHEMA = "score INT, n_removed INT, row_key INT, length INT"
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_each_stage_produces_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    footer = generate_random_text(rng, 40)
    texts = {doc_id: generate_random_text(rng, 150) for doc_id in range(60)}
    texts |= {doc_id: "BUY $$$ NOW!!! " * doc_id for doc_id in range(60, 80)}
    texts |= {80: texts[0], 81: f"{texts[1]} more", 82: "", 83: None, 84: footer}
    texts |= {
        85: "\n".join(generate_random_text(rng, 150) for _ in range(300)),
        None: generate_random_text(rng, 150),
    }
    labels = [(doc_id, int(doc_id not in range(60, 80))) for doc_id in texts]
    pq.write_table(
        create_arrow_table(labels, LABEL_SCHEMA), tmp_path / "labels.parquet"
    )
    raw_texts = texts | {
        doc_id: f"{texts[doc_id]}\n{footer}" for doc_id in range(10, 30)
    }
    rows = [
        (
            doc_id,
            text,
            None,
            f"site {doc_id % 7}" if doc_id else None,
            len(text or ""),
            1,
            2,
            3,
            4,
        )
        for doc_id, text in [*raw_texts.items(), (2, texts[2])]
    ]
    docs_df = create_df(spark, rows, f"{DOCUMENT_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store_scratch(stage(spark, docs_df, str(tmp_path)), name)
        stage_outputs.append(docs_df.collect())

    accepted_ids, cleaned_ids, deduped_ids, packed_ids = (
        {row["doc_id"] for row in rows} for rows in stage_outputs
    )
    assert accepted_ids == set(texts) - set(range(60, 80))
    assert cleaned_ids == accepted_ids - {84}
    assert deduped_ids == packed_ids == cleaned_ids - {80, 81} and len(
        stage_outputs[2]
    ) == len(deduped_ids)
    for row in stage_outputs[2]:
        text = texts[row["doc_id"]]
        assert (row["text"], row["n_chars"], *row[-4:]) == (
            text,
            len(text or ""),
            1,
            2,
            3,
            4,
        )


def test_text_duplicated_across_sources_is_packed_once_and_intact(spark, tmp_path):
    rng = random.Random(0)
    footer = generate_random_text(rng, 12)
    duplicate_lines, near_duplicate_lines = (
        [generate_random_text(rng, 40) for _ in range(8)] for _ in range(2)
    )
    texts = {doc_id: generate_random_text(rng, 100) for doc_id in range(6)}
    texts[6] = f"{generate_random_text(rng, 100)}\n{duplicate_lines[0]}"
    texts |= dict.fromkeys(range(10, 17), "\n".join(duplicate_lines))
    for i, line in enumerate(near_duplicate_lines):
        texts[20 + i] = "\n".join(near_duplicate_lines).replace(line, f"{line} changed")
    raw_texts = texts | {
        doc_id: f"{texts[doc_id]}\n{footer}" for doc_id in [*range(6), 10, 20]
    }
    raw_texts |= dict.fromkeys(range(30, 36), footer)
    rows = [
        (n, text, None, f"site {n % 10}", len(text)) for n, text in raw_texts.items()
    ]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA)
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = store_scratch(stage(spark, docs_df, str(tmp_path)), name)

    expected_ids = [*range(7), 10, 20]
    assert sorted(docs_df.select("doc_id", "text").collect()) == [
        (n, texts[n]) for n in expected_ids
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert sorted(row["doc_id"] for row in packed_df.collect()) == expected_ids


def test_handles_empty_input(spark, tmp_path):
    for name, schema in {"documents": DOCUMENT_SCHEMA, "labels": LABEL_SCHEMA}.items():
        pq.write_table(create_arrow_table([], schema), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Document quality scoring with multiple-instance learning.

Labels apply to whole documents but are often explained by only a few passages. Each document is
therefore modelled as a bag of passages, and attention learns from the document labels how to
weight them. The model is trained on a bounded sample and has a few thousand weights; scoring is a
single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.llm.arrays import RaggedArray, iter_text_chunks
from newsdesk.llm.attention import AttentionModel
from newsdesk.llm.columns import column_type_string
from newsdesk.llm.passages import NUM_FEATURES, PASSAGE_BYTES, extract_passage_features
from newsdesk.llm.settings import limit_arrow_batch_size
from newsdesk.storage.scratch import staged

MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_PASSAGES = 80_000

# Scores at or above this threshold predict label 1.
ACCEPT_THRESHOLD = 0.5

CHUNK_BYTES = 2**19


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AttentionModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``.

    Whole documents are sampled by a hash of the id, up to ``max_documents`` documents and
    ``max_passages`` passages in total. Documents with over a tenth of ``max_passages`` are skipped.
    Labels with a null value or id are ignored, and multiple labels for one id are averaged.
    Duplicate rows count once. With no labels, the model scores every text 0.5.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
        )
        .where(F.col("label").between(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )
    num_passages = F.greatest(F.ceil(F.octet_length("text") / PASSAGE_BYTES), F.lit(1))
    candidates = (
        texts.join(F.broadcast(sampled_labels), "id")
        .select(
            F.xxhash64("id", "text").alias("draw"),
            "label",
            "text",
            num_passages.alias("passages"),
        )
        .where(F.col("passages") <= max_passages / 10)
        .distinct()
    )
    with staged(candidates) as staged_candidates:
        selected_keys = (
            staged_candidates.select("draw", "passages")
            .orderBy("draw")
            .limit(max_documents)
            .withColumn("so_far", F.sum("passages").over(Window.orderBy("draw")))
            .where(F.col("so_far") <= max_passages)
        )
        sample = (
            staged_candidates.join(F.broadcast(selected_keys), "draw", "left_semi")
            .toArrow()
            .sort_by("draw")
        )

    model = AttentionModel.untrained(NUM_FEATURES)
    if sample.num_rows:
        model.fit(_build_bags(sample), sample["label"].to_numpy())
    return model


def score_quality(
    docs: DataFrame,
    model: AttentionModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``score``, ``predicted`` label and per-passage ``attention`` of each row.

    The score depends only on the text, so identical texts get identical scores. Texts are never
    truncated. A null text is treated as empty, which is a single empty passage. Duplicate rows and
    rows with a null id are scored like any other. A score of exactly 0.5 predicts 1. Other columns
    are ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            scores, attention = _score_batch(chunk["text"], model)
            yield pa.record_batch(
                {"id": chunk["id"], "score": scores, "attention": attention}
            )

    schema = (
        f"id {column_type_string(texts, 'id')}, score DOUBLE, attention ARRAY<DOUBLE>"
    )
    predicted = (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    return texts.mapInArrow(score_partition, schema).select(
        F.col("id").alias(id_col), "score", predicted.alias("predicted"), "attention"
    )


def filter_by_quality(
    docs: DataFrame, model: AttentionModel, text_col: str = "text"
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
        return pa.array(
            np.concatenate([_score_batch(chunk["text"], model)[0] for chunk in chunks])
        )

    return docs.where(score(text_col) >= ACCEPT_THRESHOLD)


def _score_batch(
    texts: pa.Array, model: AttentionModel
) -> tuple[np.ndarray, pa.ListArray]:
    bags = extract_passage_features(RaggedArray.from_texts(texts))
    output = model.read(bags)
    # Round the scores, since the low-order bits of a matrix product depend on the batch's other rows.
    return (
        output.scores.round(10),
        RaggedArray(output.attention, bags.offsets).to_lists(),
    )


def _build_bags(sample: pa.Table) -> RaggedArray:
    features = [
        extract_passage_features(RaggedArray.from_texts(chunk["text"])).values.astype(
            np.float32
        )
        for chunk in iter_text_chunks(sample.to_batches(), CHUNK_BYTES)
    ]
    return RaggedArray.from_lengths(
        np.concatenate(features), sample["passages"].to_numpy()
    )

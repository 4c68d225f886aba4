"""Queries that run each operator on its full input table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.attention import AttentionModel
from newsdesk.llm.columns import assign_fold
from newsdesk.llm.embedding_dedup import find_near_duplicate_vectors
from newsdesk.llm.html_extraction import extract_main_text
from newsdesk.llm.jaccard_join import JaccardJoin
from newsdesk.llm.language_model import TRIGRAM_PRIORS, score_texts
from newsdesk.llm.line_dedup import MIN_SITES, remove_boilerplate
from newsdesk.llm.packing import pack_documents
from newsdesk.llm.quality import score_quality, train_quality_model
from newsdesk.llm.sentencepiece_codec import encode_texts
from newsdesk.llm.token_ids import resolve_tokenizer_path
from newsdesk.llm.top_k_search import build_index, quantise, search_index
from newsdesk.llm.url_filter import ALLOW, BLOCK, apply_url_rules

# Maps a host (including its subdomains) and path prefix to the verdict for matching pages.
SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the site rule that matched."""
    rules = {
        "rule": list(SITE_RULES),
        "pattern": [f"||{site}" for site in SITE_RULES],
        "verdict": list(SITE_RULES.values()),
    }
    pages = read_table(spark, data_dir, "pages")
    verdicts = apply_url_rules(pages, spark.createDataFrame(pa.table(rules)))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT row_number() OVER () AS place, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(r.host || r.path) DESC) = 1
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, those shared by many sources, from every document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, source, string_split(text, chr(10)) AS lines
    FROM documents
), uses AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT place, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
          FROM docs)
), boilerplate AS (
    SELECT content, true AS removed
    FROM (SELECT DISTINCT content, source FROM uses WHERE content <> '')
    GROUP BY content HAVING count(*) >= {MIN_SITES}
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN coalesce(
           string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') END AS text,
       count(line)::INTEGER AS n_lines, count(removed)::INTEGER AS n_removed
FROM docs LEFT JOIN uses USING (place) LEFT JOIN boilerplate USING (content)
GROUP BY place, doc_id
"""


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AttentionModel:
    """Train a quality model on the labels in ``data_dir``, holding out a third for evaluation."""
    labels = read_table(spark, data_dir, "labels")
    return train_quality_model(docs, labels.where(assign_fold("doc_id", 3) != 1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality_model(spark, docs, data_dir))
    held_out = assign_fold("doc_id", 3).eqNullSafe(1)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    ).drop("ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, with reference-library parity and round-trip checks."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_texts(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    return encoded.select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "parity", "round_trip"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every hundredth embedding."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    neighbours = search_index(
        build_index(vectors), vectors.where(F.col("id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("id", "vec_id")


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON len(q.vector) = len(v.vector) AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def similar_embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def similar_text_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    clusters = JaccardJoin(docs, shingle_words=4, threshold=0.85).classes()
    return clusters.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(
        docs, held_out=assign_fold("doc_id", 10) == 0, priors=TRIGRAM_PRIORS
    )

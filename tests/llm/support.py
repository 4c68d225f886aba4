"""Shared helpers for the corpus operator tests. All generated text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import assert_rows_equal, data_dir

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> str:
    """Generate random text with a skewed, Zipf-like word distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def generate_edge_case_texts(seed: int) -> list[str]:
    """Generate short texts that exercise tokenizer edge cases."""
    rng = random.Random(seed)
    fragments = "the word The 's 'll ' é ß × 12 . ! ▁ 語 😀 привет <s> <0x41> <|endoftext|>".split()
    fragments += [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\u2003",
        "\u0301",
        "\0",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(800)]


def read_table_rows(scale: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def compute_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(df: DataFrame, data_path: str, sql: str) -> None:
    """Assert that ``df`` matches the columns and rows of a DuckDB query over the corpus tables."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table_name in ("documents", "pages", "embeddings"):
            conn.read_parquet(f"{data_path}/{table_name}.parquet").create_view(
                table_name
            )
        result = conn.sql(sql)
        assert df.columns == result.columns
        assert_rows_equal(df, result.fetchall())

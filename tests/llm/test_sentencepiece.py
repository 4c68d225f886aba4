"""Tests for the reconstructed SentencePiece tokenizer, compared with the sentencepiece library."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import normalizers

from newsdesk.llm import queries
from newsdesk.llm.sentencepiece_codec import (
    SentencePieceCodec,
    decode_ids,
    encode_texts,
)
from newsdesk.llm.sentencepiece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from newsdesk.llm.token_ids import to_ragged_ids, resolve_tokenizer_path
from tests.llm.support import (
    TEXT_SCHEMA,
    generate_edge_case_texts,
    generate_random_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, data_dir, create_df


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def build_unigram_model(
    add_dummy_prefix: bool,
    remove_extra_whitespace: bool,
    byte_fallback: bool,
    character_map: bytes = b"",
) -> bytes:
    """Build a small serialized unigram model with arbitrary scores."""
    rng = random.Random(0)
    texts = "▁ ▁▁ t h e w o r d s . ▁the the ▁word or rd ▁t he é ▁é 1 12".split()
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, -rng.randrange(2_000, 9_000) / 1024, NORMAL) for text in texts]
    return b"".join(
        [
            *(
                encode_protobuf_field(
                    1,
                    encode_protobuf_field(1, p.encode())
                    + encode_protobuf_field(2, s)
                    + encode_protobuf_field(3, k),
                )
                for p, s, k in pieces
            ),
            encode_protobuf_field(2, encode_protobuf_field(35, byte_fallback)),
            encode_protobuf_field(
                3,
                encode_protobuf_field(2, character_map)
                + encode_protobuf_field(3, add_dummy_prefix)
                + encode_protobuf_field(4, remove_extra_whitespace),
            ),
        ]
    )


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


def assert_matches_sentencepiece(model_proto: bytes):
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = SentencePieceCodec(model_proto)
    texts = generate_edge_case_texts(0) + [
        f"a{' ' * num_spaces}b" for num_spaces in range(70)
    ]
    ids, parity = codec.encode(pa.array(texts))
    expected = reference.encode(texts)
    assert ids.to_lists().to_pylist() == expected and parity.false_count == 0
    assert codec.decode(ids).to_pylist() == [reference.decode(row) for row in expected]


def test_bpe_model_matches_sentencepiece(model_path):
    assert_matches_sentencepiece(Path(model_path).read_bytes())


@pytest.mark.parametrize(
    "options", [(True, True, True), (True, False, False), (False, False, True)]
)
def test_unigram_model_matches_sentencepiece(options):
    assert_matches_sentencepiece(build_unigram_model(*options))


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_normalization_matches_sentencepiece(rule):
    normalizer_proto = SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    character_map = PieceModel.parse(
        encode_protobuf_field(1, encode_protobuf_field(1, b"a")) + normalizer_proto
    ).character_map
    model_proto = build_unigram_model(True, True, True, character_map)
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = SentencePieceCodec(model_proto)
    texts = [
        "ｔｈｅ ﬁrst Word",
        "the\xa0word\u2003①²",
        "e\u0301 the\tword\n",
        "ﾊﾟﾝ ㍿ ß",
        " \n ",
    ]
    texts += generate_edge_case_texts(0)
    ids, parity = codec.encode(pa.array(texts))
    assert (
        ids.to_lists().to_pylist() == reference.encode(texts)
        and parity.false_count == 0
    )


def test_decoding_random_ids_matches_sentencepiece(model_path):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(3, rng.choice([300, 32_000])) for _ in range(6)]
        for _ in range(500)
    ]
    rows = [[rng.randrange(3), *sequence, rng.randrange(3)] for sequence in sequences]
    decoded = SentencePieceCodec(Path(model_path).read_bytes()).decode(
        to_ragged_ids(rows)
    )
    assert decoded.to_pylist() == SentencePieceProcessor(model_file=model_path).decode(
        rows
    )


def test_parity_check_detects_tokenizer_mismatch(model_path):
    codec = SentencePieceCodec(Path(model_path).read_bytes())
    steps = [normalizers.Lowercase(), normalizers.Prepend("▁")]
    codec.tokenizer.normalizer = normalizers.Sequence(steps)
    assert codec.encode(pa.array(["all lower", "one Upper"]))[1].to_pylist() == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    "content", [b"", b'{"model": 1}', build_unigram_model(True, True, True)[:-1]]
)
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model_path):
    rows = [
        (1, None),
        (2, ""),
        (None, " no id"),
        (3, generate_random_text(random.Random(0), 100_000)),
    ]
    rows += [(4, "twice"), (4, "twice"), (5, "a▁b")]
    docs_df = create_df(
        spark, [(*row, 0, 0) for row in rows], f"{TEXT_SCHEMA}, ids INT, id INT"
    )
    encoded_df = encode_texts(docs_df, model_path)
    assert_rows_equal(
        encoded_df.drop("ids"), [(doc_id, True, doc_id != 5) for doc_id, _ in rows]
    )
    expected_decoded = [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    ]
    assert_rows_equal(decode_ids(encoded_df, model_path), expected_decoded)
    invalid_id_rows = [(1, None), (2, [None, -1, 1, 272, 99_999])]
    invalid_ids_df = create_df(spark, invalid_id_rows, "doc_id INT, ids ARRAY<INT>")
    assert_rows_equal(decode_ids(invalid_ids_df, model_path), [(1, ""), (2, "the")])
    assert decode_ids(encode_texts(docs_df.limit(0), model_path), model_path).isEmpty()


def test_query_matches_sentencepiece_ids_for_full_documents(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = []
    for row in read_table_rows("sf0.01", "documents"):
        ids = reference.encode(row["text"])
        expected.append((row["doc_id"], len(ids), ids, True, True))
    assert_rows_equal(queries.sentencepiece_ids(spark, data_dir("sf0.01")), expected)

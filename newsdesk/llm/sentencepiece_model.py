"""Parse a SentencePiece model file and convert it to an equivalent ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

# The character that represents a space in a piece.
SPACE_MARKER = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A parsed model: pieces, scores and piece types indexed by id, plus tokenization settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a unigram or BPE model, raising ``ValueError`` if it cannot be converted."""
        fields = list(_fields(model_bytes))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        algorithm = trainer_spec.get(_ALGORITHM, UNIGRAM)
        if not entries or algorithm not in (UNIGRAM, BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark spaces at the start of a piece are supported"
            )
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        if algorithm == BPE and USER_DEFINED in kinds:
            raise ValueError("BPE models with user-defined pieces are not supported")
        return cls(
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            algorithm=algorithm,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    def keeps_words_apart(self) -> bool:
        """Return whether a word after a space always gets the same ids as it does in isolation."""
        return self.dummy_prefix and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each token id."""
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_surface.encode()}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, piece.replace(SPACE_MARKER, " ").encode()
                )
            )
            for piece, kind in zip(self.pieces, self.kinds, strict=True)
        ]

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that reproduces the model's ids.

        The model's character map must already have been applied to the input. Control piece names
        in the input are tokenized as ordinary text.
        """
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Split literal text such as "<0x41>" so it doesn't match the byte piece of that name.
            byte_piece_pattern = Regex("<(?=0x[0-9A-F]{2}>)")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                byte_piece_pattern, "merged_with_previous"
            )
        return tokenizer

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.squeeze_spaces:
            yield normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        if self.dummy_prefix:
            yield normalizers.Prepend(SPACE_MARKER)
        yield normalizers.Replace(" ", SPACE_MARKER)

    def _unigram(self) -> models.Unigram:
        # Normalised text contains no spaces, so a leading space stops a piece from ever matching.
        tokens = [
            f" {piece}" if kind in (UNKNOWN, CONTROL, UNUSED) else piece
            for piece, kind in zip(self.pieces, self.kinds, strict=True)
        ]
        vocab = list(zip(tokens, self.scores, strict=True))
        return models.Unigram(vocab, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merge list because the file does not store one.

        Any two pieces that concatenate to a third form a merge, ranked by the third's score.
        SentencePiece breaks ties leftmost first, which amounts to preferring the longest left part.
        """
        vocab = {piece: token_id for token_id, piece in enumerate(self.pieces)}
        merges = sorted(
            (-self.scores[token_id], -split, piece[:split], piece[split:])
            for piece, token_id in vocab.items()
            if self.kinds[token_id] == NORMAL
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        return models.BPE(
            vocab,
            [merge[2:] for merge in merges],
            unk_token=self.pieces[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size = _FIXED_WIRE_TYPE_SIZES.get(wire_type)
            if wire_type == _DELIMITED:
                size, offset = _read_varint(message, offset)
            if size is None or offset + size > len(message):
                raise ValueError("not a protocol buffer")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("not a protocol buffer")

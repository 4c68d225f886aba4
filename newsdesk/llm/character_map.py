"""SentencePiece's precompiled character map, which normalises text before tokenization.

Rules are applied by longest prefix match. The tokenizers library applies the same data one grapheme
at a time, so it drops a combining mark after a replaced character and fails to compose long
graphemes.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

# Bit masks for the fields of a unit in the serialised double-array trie.
_LABEL = 0x800000FF
_ENDS_A_RULE = 0x100
_FAR_OFFSET = 0x200
_VALUE = 0x7FFFFFFF


class CharacterMap:
    """Normalisation rules, stored as the trie size, a UTF-8 byte trie, and the replacements."""

    def __init__(self, data: bytes):
        [trie_size] = struct.unpack_from("<I", data)
        self._units = struct.unpack_from(f"<{trie_size // 4}I", data, 4)
        self._replacements = data[4 + trie_size :]
        self._ascii_rule = re.compile(
            "|".join(map(re.escape, self._ascii_rules())) or "(?!)"
        )

    def apply(self, text: str) -> str:
        if text.isascii() and not self._ascii_rule.search(text):
            return text
        source = text.encode()
        result = bytearray()
        pos = 0
        while pos < len(source):
            pos, replacement = self._longest_rule(source, pos)
            result += replacement
        return result.decode()

    def _longest_rule(self, source: bytes, start: int) -> tuple[int, bytes]:
        """Return the end offset and replacement of the longest match at ``start``.

        If no rule matches, one byte is passed through unchanged.
        """
        longest_match = (start + 1, source[start : start + 1])
        node = 0
        for pos in range(start, len(source)):
            if not (node := self._child(node, source[pos])):
                break
            if self._units[node] & _ENDS_A_RULE:
                offset = self._units[self._base(node)] & _VALUE
                longest_match = (
                    pos + 1,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return longest_match

    def _ascii_rules(self, node: int = 0, prefix: str = "") -> Iterator[str]:
        for byte in range(0x80):
            if child := self._child(node, byte):
                if self._units[child] & _ENDS_A_RULE:
                    yield prefix + chr(byte)
                yield from self._ascii_rules(child, prefix + chr(byte))

    def _base(self, node: int) -> int:
        unit = self._units[node]
        return node ^ ((unit >> 10) << (8 if unit & _FAR_OFFSET else 0))

    def _child(self, node: int, byte: int) -> int | None:
        child = self._base(node) ^ byte
        return child if byte and self._units[child] & _LABEL == byte else None

"""Text tokenization: tokens for sentiment scoring and words for term counts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing punctuation that the sentiment tokenizer strips from a plain word.
EDGE_PUNCTUATION = (
    ".",
    "!",
    "?",
    ",",
    ";",
    ":",
    "-",
    "'",
    '"',
    "!!",
    "!!!",
    "??",
    "???",
    "?!?",
    "!?!",
    "?!?!",
    "!?!?",
)

_NON_WHITESPACE = r"\P{IsWhite_Space}"
_TOKEN_END = f"(?!{_NON_WHITESPACE})"
_PLAIN_WORD = r"[^\p{Punct}\p{IsWhite_Space}]{2,}+"
_PUNCTUATION = r"(?=\p{Punct})(?:" + "|".join(map(re.escape, EDGE_PUNCTUATION)) + ")"
_TOKEN_PATTERN = (
    f"(?:{_PUNCTUATION}(?={_PLAIN_WORD}{_TOKEN_END}))?"
    f"({_PLAIN_WORD}(?={_TOKEN_END}|{_PUNCTUATION}{_TOKEN_END})|{_NON_WHITESPACE}{{2,}}+)"
    f"{_NON_WHITESPACE}*+"
)

_WORD_CHAR = r"[\p{L}\p{N}_]"
_WORD_END = r"(?![\p{L}\p{N}_'])"
_POSSESSIVE = f"'[sS]{_WORD_END}"
# Numbers match the first alternative, which has no capture group.
_WORD_PATTERN = (
    rf"\p{{Nd}}++(?:{_POSSESSIVE}|{_WORD_END})"
    f"|({_WORD_CHAR}++(?:(?!{_POSSESSIVE})'{_WORD_CHAR}*+)*+)(?:{_POSSESSIVE})?"
)


def to_string_or_empty(value: Column) -> Column:
    """Cast a value to a string, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def split_tokens(text: Column) -> Column:
    """Split text into an array of tokens for sentiment scoring.

    Tokens are whitespace-delimited and at least two characters long. One leading or trailing
    ``EDGE_PUNCTUATION`` entry is stripped from plain words; contractions and emoticons stay intact.
    """
    return F.regexp_extract_all(to_string_or_empty(text), F.lit(_TOKEN_PATTERN), 1)


def split_words(text: Column) -> Column:
    """Split text into an array of words for term counts.

    A word is a sequence of letters, numbers, underscores and inner or trailing apostrophes. A
    trailing 's is stripped, and digit-only words are dropped.
    """
    return F.array_remove(
        F.regexp_extract_all(to_string_or_empty(text), F.lit(_WORD_PATTERN), 1), ""
    )


def lowercase_words(words: Column) -> Column:
    """Lowercase each word in an array."""
    return F.transform(words, lambda word: F.lower(word))


def with_next_words(words: Column, count: int) -> Column:
    """Zip each word with the next ``count`` words into an array of structs, padded with nulls."""
    shifted = (F.slice(words, offset + 2, F.size(words)) for offset in range(count))
    return F.arrays_zip(words, *shifted)


def shouts(token: Column) -> Column:
    """Return whether a token is all caps: at least one uppercase letter and no lowercase ones."""
    return token.rlike(r"\A(?=\P{Ll}*+\z)\P{Lu}*+\p{Lu}")


def looks_plural(word: Column) -> Column:
    """Return whether a lowercase word ends in "s" but not "ss"."""
    return word.endswith("s") & ~word.endswith("ss")


def drop_last_char(word: Column) -> Column:
    """Remove the last character of a word."""
    return F.substring(word, 1, F.length(word) - 1)


def stem(word: Column) -> Column:
    """Stem a lowercase word by stripping the trailing "s" if it looks plural."""
    return F.when(looks_plural(word), drop_last_char(word)).otherwise(word)

"""Pure-Python reference implementations of the text rules, used to verify the Spark expressions."""

from __future__ import annotations

import math
import string
import unicodedata
from collections.abc import Collection, Iterable, Mapping
from fractions import Fraction

import regex

from newsdesk.functions.text import EDGE_PUNCTUATION


def words(text: str | None) -> list[str]:
    matches = regex.findall(r"[\p{L}\p{N}_][\p{L}\p{N}_']*", text or "")
    trimmed = (word[:-2] if word[-2:] in ("'s", "'S") else word for word in matches)
    return [word for word in trimmed if not word.isdecimal()]


def mask_stopwords(
    text: str | None, stopwords: Collection[str | None]
) -> list[str | None]:
    """Return the lowercased words, with each stop word replaced by None."""
    stopword_set = {word.lower() for word in stopwords if word}
    return [
        None if word.lower() in stopword_set else word.lower() for word in words(text)
    ]


def tokens(text: str | None) -> list[str]:
    def strip_punctuation(token: str) -> str:
        for affix in EDGE_PUNCTUATION:
            for stripped in (token.removeprefix(affix), token.removesuffix(affix)):
                if len(stripped) >= 2 and not set(stripped) & set(string.punctuation):
                    return stripped
        return token

    return [
        strip_punctuation(token)
        for token in regex.split(r"\p{White_Space}+", text or "")
        if len(token) > 1
    ]


def _apply_boost(valence: Fraction, boost: Fraction) -> Fraction:
    return valence + boost * ((valence > 0) - (valence < 0))


def valences(
    text: str | None, lexicon: Mapping[str, float], rules: list[tuple]
) -> dict:
    """Return the exact final valence of each lexicon match, keyed by 1-based token position."""
    rule_types = {phrase: rule_type for phrase, rule_type, _ in rules}
    idioms = {
        phrase: value for phrase, _, value in rules if value and math.isfinite(value)
    }
    raw_tokens = tokens(text)
    lower_tokens = dict(enumerate(token.lower() for token in raw_tokens))
    char_categories = [set(map(unicodedata.category, token)) for token in raw_tokens]
    caps_flags = [
        "Lu" in categories and "Ll" not in categories for categories in char_categories
    ]
    caps_boosts = [
        Fraction("0.733") * (is_caps and not all(caps_flags)) for is_caps in caps_flags
    ]
    first_but_pos = min(
        (pos for pos, word in lower_tokens.items() if word == "but"), default=None
    )

    result = {}
    for pos, word in lower_tokens.items():
        if word not in lexicon or rule_types.get(word) in ("booster", "dampener"):
            continue
        if (word, lower_tokens.get(pos + 1)) == ("kind", "of"):
            continue
        valence = _apply_boost(Fraction(str(lexicon[word])), caps_boosts[pos])
        for offset, decay, emphasis in (
            (1, "1", None),
            (2, "0.95", "1.5"),
            (3, "0.9", "1.25"),
        ):
            prev_word = lower_tokens.get(pos - offset)
            if prev_word is None or prev_word in lexicon:
                continue
            if rule_types.get(prev_word) in ("booster", "dampener"):
                boost = Fraction(
                    "0.293" if rule_types[prev_word] == "booster" else "-0.293"
                )
                valence = _apply_boost(
                    valence, (boost + caps_boosts[pos - offset]) * Fraction(decay)
                )
            if (
                emphasis
                and prev_word == "never"
                and lower_tokens[pos - offset + 1] in ("so", "this")
            ):
                valence *= Fraction(emphasis)
            elif rule_types.get(prev_word) == "negator" or "n't" in prev_word:
                valence *= Fraction("-0.74")
        for start, length in (
            (pos - 2, 3),
            (pos - 1, 3),
            (pos - 1, 2),
            (pos, 3),
            (pos, 2),
        ):
            phrase = " ".join(
                lower_tokens.get(index, "") for index in range(start, start + length)
            )
            if phrase in idioms:
                valence = Fraction(str(idioms[phrase]))
                break
        if lower_tokens.get(pos - 1) == "least" and "least" not in lexicon:
            valence *= (
                1 if lower_tokens.get(pos - 2) in ("at", "very") else Fraction("-0.74")
            )
        if first_but_pos not in (None, pos):
            valence *= Fraction("0.5" if pos < first_but_pos else "1.5")
        result[pos + 1] = valence
    return result


def score_sentiment(
    text: str | None, lexicon: Mapping[str, float], rules: list[tuple]
) -> float:
    total = sum(valences(text, lexicon, rules).values())
    if not total:
        return 0.0
    question_boost = {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(text.count("?"), 0.96)
    magnitude = abs(total) + 0.292 * min(text.count("!"), 4) + question_boost
    return round(math.copysign(magnitude, total) / math.sqrt(magnitude**2 + 15), 4)


def find_connected_components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    """Return the connected components of the graph as sets of nodes."""
    components = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (components.setdefault(src, {src}), components.setdefault(dst, {dst})),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {id(c): c for c in components.values()}.values()
    }

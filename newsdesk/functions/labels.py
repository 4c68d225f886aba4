"""Sentiment labels, plus the abbreviations and colours used in charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "Positive"
NEUTRAL = "Neutral"
NEGATIVE = "Negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)

# A score's absolute value must be strictly greater than this to be positive or negative.
LABEL_THRESHOLD = 0.05

# Chart colour for each label, and the fallback for any other value.
LABEL_COLOURS = {POSITIVE: "green", NEUTRAL: "gray", NEGATIVE: "red"}
DEFAULT_COLOUR = "blue"


def sentiment_label(
    score: Column, threshold: float | Column = LABEL_THRESHOLD
) -> Column:
    """Label a score Positive above ``threshold``, Negative below ``-threshold``, else Neutral.

    Null and NaN scores are Neutral.
    """
    value = F.nanvl(score, F.lit(0.0))
    return (
        F.when(value > threshold, POSITIVE)
        .when(value < -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def label_counts(*labels: str) -> list[Column]:
    """Return one row count aggregate per label, aliased to the lowercase label."""
    return [
        F.count_if(F.col("sentiment_label") == label).alias(label.lower())
        for label in labels or LABELS
    ]


def label_prefix(label: Column) -> Column:
    """Return the first three characters of a label."""
    return F.substring(label, 1, 3)


def label_colour(label: Column) -> Column:
    """Return the chart colour for a label."""
    colour_map = F.create_map(
        *(F.lit(text) for pair in LABEL_COLOURS.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(colour_map, label), F.lit(DEFAULT_COLOUR))


def abbreviate(name: Column, width: int = 8) -> Column:
    """Truncate names longer than ``width`` and append "..", for use as axis labels."""
    truncated = F.concat(F.substring(name, 1, width), F.lit(".."))
    return F.when(F.length(name) > width, truncated).otherwise(name)

"""Allow or block URLs using pattern rules, scaling to millions of rules.

A pattern is matched against the concatenation of a URL's host, path and query:

- a leading ``||`` anchors it to the start of the host or of any of the host's labels;
- a leading or trailing ``|`` anchors it to the start or the end;
- ``*`` matches any text, and ``^`` matches one separator (such as ``/``, ``?``, ``:``) or the end;
- everything else is literal. Hosts are lowercased, and the rest is case-sensitive.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
one token that all of its matches contain, choosing the least frequent among the URLs. URLs are
joined to rules on that token, and only those candidate rules have their regex evaluated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.columns import fingerprint, unique_column_name
from newsdesk.operators.joins import join_side_table
from newsdesk.storage.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

# Added to every URL as the fallback join key for rules that contain no complete token.
_WILDCARD_TOKEN = ""

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_URL_TOKEN = r"[a-z0-9]+"
# Next to a wildcard or an unanchored end, an alphanumeric run may be only part of a URL token.
_WHOLE_TOKEN = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"

# Convert a pattern to a regex: escape all punctuation, then translate the pattern operators.
_PATTERN_REWRITES = (
    (r"\p{Punct}", r"\\$0"),
    (r"\A\\\|\\\|", r"\\A(?:[^/?]*[.])?"),
    (r"\A\\\|", r"\\A"),
    (r"\\\|\z", r"\\z"),
    (r"\\\^", r"(?:[^\\w.%-]|\\z)"),
    (r"(?:\\\*)++", r".*"),
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every row.

    ``rules`` has the columns ``rule`` (its name), ``pattern`` and ``verdict``. The longest matching
    pattern takes precedence; ties prefer block rules, then the first name in sort order. If nothing
    matches, the rule is null and the verdict is ``default``. Rules with a null or empty pattern,
    or with a verdict other than allow or block, are ignored.

    A URL that is null or has no ``://`` gets an empty host and path. URLs are never truncated.
    Duplicate rows and rows with a null id are evaluated normally. Existing columns named like the
    four outputs are overwritten, and all others are preserved. Empty input gives empty output.
    """
    url = F.col(url_col)
    key_col = unique_column_name(pages, "row_key")
    match_col = unique_column_name(pages, "winner")
    targets = pages.select(
        fingerprint(id_col, url_col).alias(key_col),
        F.concat(url_host(url), url_path(url), _extract_url_part(url, 3)).alias(
            "target"
        ),
    )
    tokens = targets.withColumn(
        "token", F.explode(_extract_tokens(F.col("target"), _URL_TOKEN))
    )
    precedence = F.struct(
        -F.length("pattern"), F.col("verdict") != BLOCK, "rule", "verdict"
    )
    best_matches = (
        join_side_table(tokens, index_rules(rules, tokens), ["token"])
        .where(F.regexp_like("target", "regex"))
        .groupBy(key_col)
        .agg(F.min(precedence).alias(match_col))
    )
    output_cols = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    keyed = pages.withColumn(key_col, fingerprint(id_col, url_col))
    return (
        keyed.join(best_matches, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, match_col)
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each valid rule with its ``regex`` and least frequent ``token`` in ``url_tokens``."""
    rule_tokens = materialize(
        rules.where((F.col("pattern") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .select("rule", "pattern", "verdict")
        .withColumn("token", F.explode(_extract_tokens(F.col("pattern"), _WHOLE_TOKEN)))
    )
    frequencies = (
        join_side_table(
            url_tokens.select("token"),
            rule_tokens.select("token").distinct(),
            ["token"],
        )
        .groupBy("token")
        .agg(F.count("*").alias("urls"))
    )
    token_order = F.struct(
        F.col("token") == _WILDCARD_TOKEN,
        F.coalesce("urls", F.lit(0)),
        -F.length("token"),
        "token",
    )
    return materialize(
        join_side_table(rule_tokens, materialize(frequencies), ["token"], "left")
        .groupBy("rule", "pattern", "verdict")
        .agg(F.min_by("token", token_order).alias("token"))
        .withColumn("regex", _pattern_to_regex(F.col("pattern")))
    )


def _pattern_to_regex(pattern: Column) -> Column:
    host = F.regexp_extract(pattern, r"\A\|\|?[^/?*^]*", 0)
    regex = F.concat(_ascii_lower(host), F.substr(pattern, F.length(host) + 1))
    for old, new in _PATTERN_REWRITES:
        regex = F.regexp_replace(regex, old, new)
    return F.concat(F.lit("(?s)"), regex)


def _extract_tokens(text: Column, token_regex: str) -> Column:
    tokens = F.regexp_extract_all(_ascii_lower(text), F.lit(token_regex), 0)
    return F.array_append(F.array_distinct(tokens), _WILDCARD_TOKEN)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""CTEs and SQL fragments shared by the DuckDB reference queries.

They implement the rules as simply as possible, using rows and window functions where the library
uses arrays, so that comparing the two is an independent check of correctness.
"""


def parse_date_sql(text_expr: str) -> str:
    """Build an expression that parses a yyyy-MM-dd string, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text_expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {text_expr} NOT LIKE '0000%' THEN try_cast({text_expr} AS DATE) END"""


def lower_sql(text_expr: str) -> str:
    """Build a Unicode lowercase expression, adding the final-sigma rule that DuckDB lacks."""
    return rf"lower(regexp_replace({text_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def label_sql(score_expr: str, threshold: str = "0.05::DOUBLE") -> str:
    """Build an expression that maps a sentiment score to its label."""
    return f"""CASE WHEN {score_expr} > {threshold} THEN 'Positive'
        WHEN {score_expr} < -({threshold}) THEN 'Negative' ELSE 'Neutral' END"""


def words_sql(relation: str, text_col: str = "headline") -> str:
    """Build a subquery that explodes text to one row per word, with ``position`` and ``spelling``."""
    return rf"""(
    SELECT * EXCLUDE (words), generate_subscripts(words, 1)::INT AS position,
           unnest(words) AS spelling
    FROM (
        SELECT * EXCLUDE ({text_col}), list_filter(
            list_transform(
                regexp_extract_all({text_col}, '[\pL\pN_][\pL\pN_'']*'),
                lambda w: regexp_replace(w, '''[sS]$', '')),
            lambda w: NOT regexp_full_match(w, '\p{{Nd}}+')) AS words
        FROM {relation}))"""


def content_words_sql(relation: str, text_col: str = "headline") -> str:
    """Like ``words_sql``, but remove stop words and add a lowercase ``word`` column."""
    return f"""(
    SELECT * FROM (SELECT *, {lower_sql("spelling")} AS word FROM {words_sql(relation, text_col)})
    ANTI JOIN (SELECT {lower_sql("word")} AS word FROM stop_words) USING (word))"""


LABEL_COUNTS_SQL = """
    count(*) FILTER (sentiment_label = 'Positive') AS positive,
    count(*) FILTER (sentiment_label = 'Neutral') AS neutral,
    count(*) FILTER (sentiment_label = 'Negative') AS negative"""

# Defines `dated`, `articles` and `categorised`.
ARTICLES_CTE = f"""
dated AS (SELECT *, {parse_date_sql("date_text")} AS publish_date FROM news_records),
articles AS (SELECT * FROM dated WHERE publish_date IS NOT NULL),
categorised AS (SELECT * FROM articles WHERE category IS NOT NULL)"""

# Defines `selected`: the articles matching each saved filter.
SELECTED_CTE = """
selected AS (
    SELECT filter_id, resolution, categorised.*
    FROM dashboard_filters JOIN categorised
      ON categories IS NULL OR list_contains(categories, category))"""

# Defines `lexicon`: the latest valid valence for each token.
LEXICON_CTE = """
lexicon AS (
    SELECT token, arg_max(valence, entry_id) AS valence, count(*) AS entries
    FROM lexicon_entries WHERE token <> '' AND isfinite(valence) GROUP BY token)"""

_PUNCTUATION_PATTERN = (
    r"""(?:[.!?,;:''"-]|!!|!!!|\?\?|\?\?\?|\?!\?|!\?!|\?!\?!|!\?!\?)"""
)


def tokens_sql(relation: str) -> str:
    """Build a subquery with one row per sentiment ``token`` of a headline, with its ``position``."""
    return rf"""(
    SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1)::INT AS position,
           regexp_replace(unnest(pieces),
               '^(?:{_PUNCTUATION_PATTERN}([^[:punct:]]{{2,}})|([^[:punct:]]{{2,}}){_PUNCTUATION_PATTERN})$', '\1\2') AS token
    FROM (
        SELECT *, list_filter(regexp_split_to_array(headline, '[\pZ\t-\r\x{{85}}]+'),
                              lambda piece: length(piece) >= 2) AS pieces
        FROM {relation}))"""


def _apply_modifier_sql(
    valence_col: str, distance: int, decay: float, never_so_factor: float | None
) -> str:
    never_so_clause = (
        f"WHEN back{distance}.never_so THEN {never_so_factor}"
        if never_so_factor
        else ""
    )
    return f"""({valence_col} + sign({valence_col}) * coalesce(back{distance}.push, 0) * {decay})
        * CASE {never_so_clause} WHEN back{distance}.negates THEN -0.74 ELSE 1 END"""


def _idiom_sql(start_offset: int, length: int) -> str:
    phrase_expr = " || ' ' || ".join(
        f"lead(word, {start_offset + i}) OVER text" for i in range(length)
    )
    return f"(SELECT map(list(phrase), list(valence)) FROM idioms)[{phrase_expr}]"


def hits_sql(relation: str, lexicon: str = "lexicon") -> str:
    """Build a subquery of lexicon hits per distinct headline, with valences at all three stages."""
    idiom_lookups = ", ".join(
        _idiom_sql(*span) for span in [(-2, 3), (-1, 3), (-1, 2), (0, 3), (0, 2)]
    )
    return rf"""(
    WITH idioms AS (SELECT * FROM rule_words WHERE rule_kind = 'idiom' AND isfinite(valence)),
    known AS (
        SELECT t.*, {lower_sql("t.token")} AS word, l.valence AS base, r.rule_kind,
               regexp_matches(t.token, '\p{{Lu}}')
                   AND NOT regexp_matches(t.token, '\p{{Ll}}') AS capitals
        FROM {tokens_sql(f"(SELECT DISTINCT headline FROM {relation})")} t
        LEFT JOIN {lexicon} l ON l.token = {lower_sql("t.token")}
        LEFT JOIN rule_words r ON r.phrase = {lower_sql("t.token")}),
    placed AS (
        SELECT *, capitals AND NOT bool_and(capitals) OVER (PARTITION BY headline) AS shouts,
               min(CASE word WHEN 'but' THEN position END) OVER (PARTITION BY headline) AS but,
               coalesce(lag(word) OVER text, '') AS word_before,
               coalesce(lead(word) OVER text, '') AS word_after,
               coalesce({idiom_lookups}) AS idiom
        FROM known WINDOW text AS (PARTITION BY headline ORDER BY position)),
    acting AS (
        SELECT *, CASE WHEN base IS NULL THEN {{
            push: CASE rule_kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 END
                  + CASE WHEN shouts THEN 0.733 ELSE 0 END,
            negates: rule_kind = 'negator' OR contains(word, 'n''t'),
            never_so: word = 'never' AND word_after IN ('so', 'this'),
            belittles: word = 'least' AND word_before NOT IN ('at', 'very')}} END AS effect
        FROM placed),
    surrounded AS (
        SELECT *, lag(effect, 1) OVER text AS back1, lag(effect, 2) OVER text AS back2,
               lag(effect, 3) OVER text AS back3
        FROM acting WINDOW text AS (PARTITION BY headline ORDER BY position))
    SELECT headline, position, token, word, base,
           base + sign(base) * CASE WHEN shouts THEN 0.733 ELSE 0 END AS step0,
           {_apply_modifier_sql("step0", 1, 1.0, None)} AS step1,
           {_apply_modifier_sql("step1", 2, 0.95, 1.5)} AS step2,
           {_apply_modifier_sql("step2", 3, 0.9, 1.25)} AS modified,
           coalesce(idiom, modified) * CASE WHEN back1.belittles THEN -0.74 ELSE 1 END
               * CASE WHEN position < but THEN 0.5 WHEN position > but THEN 1.5 ELSE 1 END
               AS contextual
    FROM surrounded
    WHERE base IS NOT NULL AND coalesce(rule_kind, '') NOT IN ('booster', 'dampener')
      AND NOT (word = 'kind' AND word_after = 'of'))"""


def scored_sql(relation: str, lexicon: str = "lexicon") -> str:
    """Build a subquery that adds the headline's ``sentiment`` and ``sentiment_label`` to each row."""
    return f"""(
    SELECT r.*, coalesce(s.score, 0) AS sentiment, {label_sql("s.score")} AS sentiment_label
    FROM {relation} r LEFT JOIN (
        SELECT headline, length(regexp_extract_all(headline, '[?]')) AS questions,
               x + sign(x) * (
                   0.292 * least(length(regexp_extract_all(headline, '!')), 4)
                   + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions
                          ELSE 0 END) AS strength,
               round(strength / sqrt(strength * strength + 15), 4) AS score
        FROM (
            SELECT headline, sum(contextual::DECIMAL(28, 12))::DOUBLE AS x
            FROM {hits_sql(relation, lexicon)} GROUP BY headline)
    ) s ON s.headline = r.headline)"""


# Defines `terms`, `phrases` and `cloud` per `grp`. Requires `corpus(grp, record_id, headline)`.
WORD_CLOUD_CTE = f"""
content AS MATERIALIZED {content_words_sql("corpus")},
uses AS (
    SELECT grp, spelling, word, word AS first_word, NULL AS second_word FROM content
    UNION ALL
    SELECT a.grp, a.spelling || ' ' || b.spelling, a.word || ' ' || b.word, a.word, b.word
    FROM content a JOIN content b
      ON a.grp = b.grp AND a.record_id = b.record_id AND a.position + 1 = b.position),
folded AS MATERIALIZED (
    SELECT u.grp, u.first_word, u.second_word, coalesce(s.word, u.word) AS term_key,
           CASE WHEN s.word IS NULL THEN u.spelling ELSE left(u.spelling, -1) END AS spelling
    FROM uses u LEFT JOIN (SELECT DISTINCT grp, word FROM uses WHERE word NOT LIKE '%s') s
      ON u.grp = s.grp AND u.word = s.word || 's'),
terms AS MATERIALIZED (
    SELECT grp, term_key, first(spelling ORDER BY n DESC, spelling) AS term,
           sum(n)::BIGINT AS count, min(first_word) AS first_word, min(second_word) AS second_word
    FROM (
        SELECT grp, term_key, spelling, count(*) AS n, min(first_word) AS first_word,
               min(second_word) AS second_word
        FROM folded GROUP BY ALL)
    GROUP BY grp, term_key),
word_terms AS (
    SELECT DISTINCT f.grp, f.first_word AS word, t.term_key, t.count
    FROM folded f JOIN terms t USING (grp, term_key) WHERE f.second_word IS NULL),
pair_figures AS MATERIALIZED (
    SELECT p.grp, p.term, p.count AS c, x.count AS a, y.count AS b, n,
           x.term_key AS first_key, y.term_key AS second_key
    FROM terms p
    LEFT JOIN word_terms x ON x.grp = p.grp AND x.word = p.first_word
    LEFT JOIN word_terms y ON y.grp = p.grp AND y.word = p.second_word
    LEFT JOIN (SELECT grp, count(*) AS n FROM content GROUP BY grp) total ON total.grp = p.grp
    WHERE p.second_word IS NOT NULL),
phrases AS (
    SELECT *, CASE WHEN a = n OR b = n THEN 0 ELSE 2 * list_sum(list_transform(
        [[1, c, a, c / a], [1, b - c, n - a, (b - c) / (n - a)],
         [-1, c, a, b / n], [-1, b - c, n - a, b / n]],
        lambda l: l[1] * (l[2] * ln(greatest(l[4], 1e-10))
                          + (l[3] - l[2]) * ln(greatest(1 - l[4], 1e-10))))) END AS score
    FROM pair_figures WHERE score > 30),
candidates AS (
    SELECT grp, term, c AS count FROM phrases
    UNION ALL
    SELECT grp, term, (count - coalesce(taken, 0))::BIGINT
    FROM terms LEFT JOIN (
        SELECT grp, term_key, sum(c) AS taken
        FROM (SELECT grp, unnest([first_key, second_key]) AS term_key, c FROM phrases)
        GROUP BY ALL) USING (grp, term_key)
    WHERE second_word IS NULL),
cloud AS (
    SELECT grp, row_number() OVER (PARTITION BY grp ORDER BY count DESC, term)::INT AS rank,
           term, count, count / max(count) OVER (PARTITION BY grp) AS weight
    FROM candidates WHERE count > 0)"""


def resampled_sql(relation: str) -> str:
    """Build a subquery counting articles per period in ``relation(grp, resolution, category, publish_date)``."""
    return f"""(
    WITH counted AS (
        SELECT grp, resolution, category, count(*) AS count,
               CASE resolution WHEN 'month' THEN last_day(publish_date)
                               WHEN 'year' THEN make_date(year(publish_date), 12, 31)
                               ELSE publish_date END AS period_end
        FROM {relation} GROUP BY ALL),
    months AS (
        SELECT grp, resolution, category, last_day(unnest(generate_series(
            date_trunc('month', low), high, INTERVAL 1 MONTH))) AS period_end
        FROM (
            SELECT grp, resolution, category, min(period_end) AS low, max(period_end) AS high
            FROM counted WHERE resolution IN ('month', 'year') GROUP BY ALL))
    SELECT grp, category, period_end AS publish_date, coalesce(sum(count), 0)::BIGINT AS count
    FROM (
        SELECT * FROM counted UNION ALL BY NAME
        SELECT * FROM months WHERE resolution = 'month' OR month(period_end) = 12)
    GROUP BY ALL)"""

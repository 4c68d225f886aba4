"""Small synthetic input tables that cover many edge cases."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from newsdesk.schemas import INPUT_SCHEMAS
from tests.support import create_arrow_table

LEXICON = {
    "good": 2.0,
    "bad": -2.5,
    "best": 3.0,
    "faint": 0.1,
    "fair": 0.2,
    "dull": -0.3,
    "flat": 0.0,
    "kind": 2.1,
    "bomb": -2.2,
    "hugely": 0.6,
    "nope": -0.9,
    "can't": -0.4,
    "éclat": 1.7,
    ":)": 1.7,
    ':"(': -2.3,
    "\\o/": 2.5,
    "LOUD": 1.0,
}

RULE_WORDS = [
    *((word, "negator", None) for word in ("not", "never", "nope", "without")),
    *((word, "booster", None) for word in ("very", "so", "hugely")),
    *((word, "dampener", None) for word in ("slightly", "barely")),
    ("the bomb", "idiom", 3.0),
    ("the bomb squad", "idiom", -1.0),
    ("bomb squad", "idiom", 0.5),
    ("not the bomb", "idiom", -3.5),
    ("good good", "idiom", 0.7),
    ("bad day", "idiom", float("nan")),
    ("best day", "idiom", None),
]

STOP_WORDS = [
    "the",
    "The",
    "OF",
    "and",
    "at",
    "but",
    "not",
    "so",
    "isn't",
    "day ",
    "",
    None,
]

_HEADLINE_FRAGMENTS = [
    *LEXICON,
    *"not never nope without very so hugely slightly barely this but least at of the".split(),
    *"isn't ISN'T isn’t day squad cat cats Cat's CATS boss bos bosses s news new a I".split(),
    *"2020 2020's ٢٠٢٠ 3rd ½ re-run o'clock rock'n'roll's dogs' it's's _ straße ΟΔΟΣ".split(),
    *"Жук 霧港 🔥 🔥🔥 𝐀𝐁 ?! ... -".split(),
    "cafe\N{COMBINING ACUTE ACCENT}",
    *[
        "the bomb",
        "bomb squad",
        "kind of",
        "never so",
        "at least",
        "red fox",
        "Red Foxs",
    ]
    * 2,
    "harbour bridge opens",
]
_PUNCTUATION = (
    [""] * 24 + list(".!?,;:-'\"()") + ["!!", "!!!!", "??", "?!?", "!?!?", "?!", "..."]
)
_WHITESPACE = [" "] * 20 + [
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\x85",
]

_CATEGORIES = ["NEWS"] * 6 + ["ARTS"] * 2
_CATEGORIES += ["NEWS ", "news", "", None, 'Q&A, "LIVE"', "CAFÉ/SOCIETY"]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "undated",
        "2021-02-30",
        "0000-01-01",
        "2022-1-05",
        " 2022-01-05",
        "2022-01-05\n",
    ),
    *(
        "2022",
        "20220105",
        "٢٠٢٢-٠١-٠٥",
        "2022-01-05T00:00:00Z",
        "2020-02-29",
        "2019-12-31",
    ),
    *(
        "2022-03-13 02:30:00",
        "2022-01-05 24:00:00",
        "2022-01-05 23:59:60",
        "2021-06-01 12:00:00",
    ),
    *("12/31/2022", "31/12/2022", "02/29/2022"),
]

# Deliberately corrupted lines.
MALFORMED_JSON_LINES = [
    '{"headline": "cut',
    "{'headline': 'single'}",
    '{"headline": "comma",}',
    '[{"headline": "array"}]',
    '{"a": 1} trailing',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"headline": "bad \\q escape"}',
    '{"a": "raw\ttab"}',
    "plain text",
    "null",
    "17",
]


def generate_edge_case_headline(rng: random.Random, max_fragments: int = 9) -> str:
    """Generate a random headline likely to trigger several scoring and tokenization rules at once."""
    case_fn = rng.choice([str, str, str.title, str.upper])
    fragments = (
        rng.choice(_PUNCTUATION)
        + rng.choice([case_fn] * 5 + [str.upper])(fragment)
        + rng.choice(_PUNCTUATION)
        for fragment in rng.choices(
            _HEADLINE_FRAGMENTS, k=rng.randint(1, max_fragments)
        )
    )
    return "".join(fragment + rng.choice(_WHITESPACE) for fragment in fragments).rstrip(
        " "
    )


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate deterministic edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)

    def random_content() -> tuple[str | None, str | None, str | None]:
        headline = rng.choice(
            [generate_edge_case_headline(rng)] * 12
            + [None, "", " ", "Good red fox news"]
        )
        day = date(2022, 11, 20) + timedelta(
            rng.choice([rng.randint(-500, 60), 41, 42])
        )
        return (
            headline,
            rng.choice(_CATEGORIES),
            rng.choice([str(day)] * 70 + _EDGE_CASE_DATES),
        )

    def random_link() -> str | None:
        return rng.choice(
            [f"story/{rng.randint(0, 250)}"] * 6 + ["hot", "hot", "hot", "", None]
        )

    def random_timestamp() -> datetime:
        start = rng.choice([datetime(2022, 3, 12), datetime(2022, 12, 30)])
        return start + timedelta(
            hours=rng.randint(0, 16) * 6, microseconds=rng.choice([0, 0, 1])
        )

    records = []
    for record_id in rng.sample(range(-20, 2_000), 400):
        headline, category, date_text = random_content()
        description = rng.choice([None, "", generate_edge_case_headline(rng)])
        fields = (headline, category, description, None, date_text)
        records.append((record_id, random_link(), *fields, random_timestamp()))
    long_headline = " ".join(generate_edge_case_headline(rng) for _ in range(150))
    records += [
        (
            3_000 + i,
            "long",
            long_headline,
            "ARTS",
            None,
            None,
            "2022-06-01",
            random_timestamp(),
        )
        for i in range(3)
    ]
    records.append(
        (4_000, "mute", None, "WORDLESS", None, None, "2023-01-01", random_timestamp())
    )

    edits = []
    for edit_id in rng.sample(range(500), 150):
        operation = rng.choice(["upsert"] * 4 + ["withdraw", "withdraw", "WITHDRAW"])
        unchanged_content = ("unchanged", None, "2022-01-01")
        edits.append(
            (
                edit_id,
                random_link(),
                operation,
                *rng.choice([random_content(), unchanged_content]),
                random_timestamp(),
            )
        )

    lines = []
    for line_id in range(200):
        fields = dict(
            zip(("headline", "category", "date"), random_content(), strict=True)
        )
        fields |= rng.choice(
            [{}] * 5 + [{"headline": 404}, {"category": True}, {"Date": [{}]}]
        )
        text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        file_name = rng.choice(
            ["a.jsonl", "_b c+%20.gz", "dir/é.jsonl", "bad-1", "bad-2"]
        )
        choices = [text] * 20 + [f" {text}\t", text + "\r", "", " \t", "{}"]
        lines.append(
            (
                line_id,
                file_name,
                rng.choice(choices + MALFORMED_JSON_LINES * ("bad" in file_name)),
            )
        )
    lines.append((200, "blank", ""))
    rng.shuffle(lines)

    ratings = [
        (rng.choice(records)[0], rng.randint(1, 3), rng.choice([*range(-5, 6), None]))
        for _ in range(700)
    ]
    entries = [
        ("good", -1.0),
        *LEXICON.items(),
        ("bad", None),
        ("best", float("inf")),
        ("", 1.0),
    ]
    updates = [
        ("good", 1.0),
        ("good", 3.1),
        ("bad", None),
        ("least", 0.0),
        ("not", -1.0),
    ]
    updates += [
        ("nope", float("nan")),
        ("fox", 2.0),
        (None, 1.0),
        ("", 1.0),
        ("BEST", -3.0),
    ]
    filters = [
        (None, "day"),
        (None, "year"),
        ([], "month"),
        ([None], None),
        (["ARTS", "NEWS"], "month"),
        (["NEWS", None, "ARTS", "NEWS"], "MONTH"),
        (["nowhere", "", "nowhere"], "year"),
        (["WORDLESS"], "week"),
    ]
    searches = [
        "red fox",
        "FOX red, the red",
        "cats",
        "good nowhere",
        "the 2020",
        "",
        None,
    ]
    return {
        "news_records": records,
        "news_lines": lines,
        "news_edits": edits + edits[:20],
        "headline_ratings": ratings + ratings[:50] + [(-999, 1, 4)],
        "lexicon_entries": [
            (i, *entry) for i, entry in enumerate([*entries, (None, 1.0)])
        ][::-1],
        "lexicon_updates": [(i, *update) for i, update in enumerate(updates)][::-1],
        "rule_words": RULE_WORDS,
        "stop_words": [(word,) for word in STOP_WORDS],
        "dashboard_filters": [
            (i, *filter_values) for i, filter_values in enumerate(filters)
        ],
        "saved_searches": list(enumerate(searches)),
    }


def write_tables(output_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

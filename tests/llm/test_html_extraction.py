"""Tests for HTML main-text extraction by wrapper induction. The test pages are synthetic."""

from __future__ import annotations

import html
import random
import re

from newsdesk.llm import queries
from newsdesk.llm.html_extraction import extract_main_text
from newsdesk.llm.html_tree import ARTICLE, FURNITURE, parse_outline
from newsdesk.llm.tree_matching import TreeMatcher
from tests.llm.support import PAGE_SCHEMA, generate_random_text, read_table_rows
from tests.support import assert_rows_equal, data_dir, create_df


def extract_article_text(page: str) -> str:
    """Extract the expected text of a sample page, assuming one plain ``article`` element."""
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_parses_malformed_html_into_blocks():
    page = (
        '<!DOCTYPE html><title>no</title><script>x="</p>"</script><!-- <p>no --><svg/>'
        '<P title="a>b">one <b>bo</b>ld&nbsp;&amp;lt; 1 < 2<br>two\n lines<p>three</span></div>'
        "<ul><li>four<li>five</ul>six<style>unclosed"
    )
    expected = ["one bold &lt; 1 < 2", "two lines", "three", "four", "five", "six"]
    assert [block.text for block in parse_outline(page).blocks] == expected


def test_aligns_nodes_around_optional_subtree():
    body = "<div><h2>a</h2><p>b<p>c</div><div><ul><li>d</ul></div>"
    seed_tree = parse_outline(body).shape
    page_tree = parse_outline(f"<div><h3>new</h3></div>{body}").shape
    matcher = TreeMatcher(seed_tree)
    assert matcher.slots(page_tree)[3:] == matcher.slots(seed_tree)[1:]
    assert not set(matcher.slots(page_tree)[1:3]) & set(matcher.slots(seed_tree))


def test_aligns_block_after_long_run_of_mixed_children():
    section = "<h2>a</h2><p>b</p>"
    block = "<div><h3>Tell your friends</h3></div>"
    seed_tree = parse_outline(f"{section}{block}<pre>c</pre>").shape
    page_tree = parse_outline(f"<h1>d</h1>{section * 100}{block}<h4>e</h4>").shape
    matcher = TreeMatcher(seed_tree)
    assert matcher.slots(page_tree)[-3:-1] == matcher.slots(seed_tree)[-3:-1]


def test_matching_is_optimal_for_long_child_lists():
    rng = random.Random(0)
    leaves = [(label, ()) for label in ("p", "p lead", "h2", "div", "div x")]
    for lengths in [(300, 200), (3, 5_000), (5_000, 3), *[(6, 5)] * 200]:
        page_children, seed_children = (
            tuple(rng.choices(leaves, k=length)) for length in lengths
        )
        matcher = TreeMatcher(("", seed_children))
        dp_row = [0] * (len(seed_children) + 1)
        for a in page_children:
            prev_row, dp_row = dp_row, [0]
            for j, b in enumerate(seed_children):
                dp_row.append(
                    max(prev_row[j] + matcher.weight(a, b), prev_row[j + 1], dp_row[j])
                )
        assert (
            matcher.weight(("", page_children), ("", seed_children)) == 2 + dp_row[-1]
        )


def test_detects_boilerplate_by_tag_or_class_at_any_depth():
    inner_html = '<p>one<nav>menu</nav><div class="comments"><div>a</div>b</div>two<footer>end</footer>'
    blocks = parse_outline(
        f"<article>{'<div>' * 100}{inner_html}{'</div>' * 100}three</article>"
    ).blocks
    assert [block.text for block in blocks if block.zone == ARTICLE] == [
        "one",
        "two",
        "three",
    ]
    assert [block.text for block in blocks if block.zone == FURNITURE] == [
        "menu",
        "a",
        "b",
        "end",
    ]


def test_learns_template_without_semantic_markup(spark, nothing_fits):
    rng = random.Random(0)
    ads = [generate_random_text(rng, 30) for _ in range(3)]
    terms = generate_random_text(rng, 300)
    rows, expected = [], []
    for page_id in range(40):
        title, *paragraphs = (
            generate_random_text(rng, 25) for _ in range(rng.randrange(3, 7))
        )
        banner = "<div><h3>Sale today</h3></div>" * (page_id % 4 == 0)
        page = (
            f'{banner}<div><a href="/">Home</a> <a href="/{page_id}">Page {page_id}</a></div>'
            f"<div><h2>{title}</h2><div>{rng.choice(ads)}</div>"
            f"<p>{'<p>'.join(paragraphs)}<p>Please tell your friends</div>"
            f"<div>{terms}</div><div>Served in {page_id} ms</div>"
        )
        num_copies = 20 if page_id == 1 else 1
        rows += [(page_id, f"https://Plain.example/{page_id}", page)] * num_copies
        expected += [(page_id, "\n".join([title, *paragraphs]))] * num_copies
    assert_rows_equal(
        extract_main_text(create_df(spark, rows, PAGE_SCHEMA)).drop("url"), expected
    )


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    semantic_page = (
        '<header>site</header><div class="cookie-notice">agree</div><main class="has-sidebar">'
        '<article><header><h1><a href="/">Title</a></h1></header><p>Body<form>sign up</form>'
        '<div id="comments"><p>first!</div></article><aside>more</aside></main><footer>end</footer>'
    )
    lines = [f"line {i}" for i in range(20_000)]
    long_page = "".join(f"<div>{line}</div>" for line in lines)
    cases = [
        (1, "http://a/", None, ""),
        (2, "http://a/", "", ""),
        (3, None, "bare text", "bare text"),
        (None, "http://b/", semantic_page, "Title\nBody"),
        (8, "http://g/", f"<form>{semantic_page}</form>", "Title\nBody"),
        (4, "http://c/", long_page, "\n".join(lines)),
        (5, "http://d/", "<div>deep" * 5_000, "\n".join(["deep"] * 5_000)),
        *[(6, "http://e/", "<p>repeated", "repeated")] * 4,
        *[(7, "http://f/", f"<p>one story<p>{n}", f"one story\n{n}") for n in range(5)],
    ]
    pages_df = create_df(
        spark,
        [(*case[:3], 0, 0) for case in cases],
        f"{PAGE_SCHEMA}, text INT, page INT",
    )
    assert_rows_equal(
        extract_main_text(pages_df), [(*case[:2], case[3]) for case in cases]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_every_article(spark):
    expected = [
        (
            row["page_id"],
            row["url"],
            text := extract_article_text(row["html"]),
            len(text),
        )
        for row in read_table_rows("sf0.01", "pages")
    ]
    assert_rows_equal(queries.page_texts(spark, data_dir("sf0.01")), expected)


def test_extracts_sample_pages_without_semantic_tags(spark):
    pages = read_table_rows("sf0.1", "pages")
    tag_pattern = re.compile(r'(?<=[</])(?:nav|article|footer|div class="ad")(?=>)')
    rows = [
        (row["page_id"], row["url"], tag_pattern.sub("div", row["html"]))
        for row in pages
    ]
    texts = dict(
        extract_main_text(create_df(spark, rows, PAGE_SCHEMA)).drop("url").collect()
    )
    num_exact_matches = sum(
        texts[row["page_id"]] == extract_article_text(row["html"]) for row in pages
    )
    assert num_exact_matches > 0.99 * len(pages)

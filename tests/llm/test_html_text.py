"""Test main-text extraction on hand-written HTML pages."""

import html
import random
import re

import pytest

from loadsweep.llm import queries
from loadsweep.llm.html_text import (
    LineBlockConfig,
    extract_main_text,
    extract_page_text,
)
from tests.builders import make_df
from tests.llm.corpus import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples

FIRST = prose(1)
SECOND = prose(2)
ASIDE = prose(3, 200)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(9))
    + "</ul>"
)


def test_detects_unmarked_article_by_text_density():
    page = f"""<div>Site name</div>{MENU}<div>Buy two, pay for one.</div>
        <div><h1>Title</h1><p>{FIRST}<p>Short.<p><a href="/">A source</a><p>{SECOND}<p>The end.</div>
        <div>{MENU}</div><div>All rights reserved.</div>"""
    assert (
        extract_page_text(page)
        == f"Title\n{FIRST}\nShort.\nA source\n{SECOND}\nThe end."
    )


def reference_line_blocks(lines, config):
    """Extract the main text using sliding-window sums of plain-text line lengths. Empty strings are blank lines."""
    lines = [""] * config.window + lines + [""] * config.window
    window_sums = [
        len("".join(lines[start : start + config.window]))
        for start in range(len(lines))
    ]
    regions, region_start = [], 0
    for index, total in enumerate(window_sums):
        if not total:
            if max(window_sums[region_start : index + 1]) >= max(
                1, min(config.surge_chars, max(window_sums))
            ):
                regions.append(
                    (len("".join(lines[region_start:index])), region_start, index)
                )
            region_start = index
    content_spans = [
        span for size, *span in regions if size >= config.min_share * max(regions)[0]
    ]
    return (
        "\n".join(filter(None, lines[content_spans[0][0] : content_spans[-1][1]]))
        if content_spans
        else ""
    )


@pytest.mark.parametrize(
    "blocks",
    [LineBlockConfig(), LineBlockConfig(3, 200, 0.5), LineBlockConfig(5, 60, 0.1)],
)
def test_unmarked_pages_match_line_block_reference(blocks):
    rng = random.Random(0)
    for _ in range(300):
        lines = [
            prose(rng.random(), rng.choice([0, 0, 1, 4, 15, 60]))
            for _ in range(rng.randrange(25))
        ]
        page = "".join(f"{line}<br>" if line else "<div></div>" for line in lines)
        plain_lines = [
            text for line in lines for text in ([line] if line else ["", ""])
        ]
        assert extract_page_text(page, blocks) == reference_line_blocks(
            plain_lines, blocks
        )


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="site right-sidebar">{}</div>',
        '<div class="content-sidebar-wrap"><article>{}</article></div>',
        '<article class="post topic-social-policy">{}</article>',
        '<div class="story ad-free">{}</div>',
        '<div id="sidebar-left"><div class="modal">{}</div></div>',
        "<article><article>{}</article></article>",
    ],
)
def test_keeps_main_content_container_despite_boilerplate_class_or_id(wrapper):
    article = f'<h1>Title</h1><p>{FIRST}<div class="ad">{ASIDE}</div><p>{SECOND}<ul><li>One<li>Two</ul><p>End.</p>'
    page = f"{MENU}<div>Welcome</div>{wrapper.format(article)}<div>All rights reserved.</div>"
    assert extract_page_text(page) == f"Title\n{FIRST}\n{SECOND}\nOne\nTwo\nEnd."


def test_removes_inline_boilerplate_only_if_it_spans_whole_line():
    page = f'<p>{FIRST}<p>Its <span class="share-price">42 dollars</span> rose.<p> <b class="share">Share this</b>'
    assert extract_page_text(page) == f"{FIRST}\nIts 42 dollars rose."


def test_prefers_longer_content_over_teaser_in_article_tag():
    page = f"<article><h2>Also new</h2><p>{prose(4, 55)}</article><div><p>{FIRST}<p>{SECOND}</div>"
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<div><div>Title</div><div>{}</div><div>{}</div><div>The end.</div></div>",
        "<div><div><h2>Title</h2></div><div><p>{}<p>{}</div><div><div>The end.</div></div></div>",
        "<div><h1>Title</h1></div><div><p>{}<p>{}</div><div><p>The end.</div>",
    ],
)
def test_keeps_title_and_last_paragraph_in_separate_containers(layout):
    page = f"<div>{MENU}<div>Site name</div>{layout.format(FIRST, SECOND)}<div>All rights reserved.</div></div>"
    assert extract_page_text(page) == f"Title\n{FIRST}\n{SECOND}\nThe end."


@pytest.mark.parametrize(
    "comments",
    ['<ol class="commentlist">{}</ol>', "<section><article>{}</article></section>"],
)
def test_removes_comments_in_list_or_nested_article(comments):
    replies = "".join(f"<li><p>{prose(n, 40)}</li>" for n in range(12))
    assert (
        extract_page_text(
            f"<article><h1>Title</h1><p>{FIRST}</p>{comments.format(replies)}</article>"
        )
        == f"Title\n{FIRST}"
    )


def test_prefers_article_over_unmarked_comments():
    comments = "".join(
        f"<div><div>Reader {n}</div><p>{prose(n, 40)}</p></div>" for n in range(4)
    )
    page = f'<div class="has-sidebar"><div class="comments-open">{f"<p>{FIRST}" * 4}</div>{comments}</div>'
    assert extract_page_text(page) == "\n".join([FIRST] * 4)


def test_keeps_text_but_removes_link_list_between_dense_regions():
    page = f"<div>Top</div><div>{FIRST}</div><div>Between.</div><div>{MENU}</div><div>{SECOND}</div><div>Bottom</div>"
    assert extract_page_text(page) == f"{FIRST}\nBetween.\n{SECOND}"


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><article><p>{}</article></aside>",
        "<form><label>{}</label><input></form>",
        '<div class="box ad-slot"><div>{}</div></div>',
        "<section id=comments><p>{}</section>",
        "<div role='dialog'>{}</div>",
        '<p class="cookie-notice">{}',
        "<div hidden>{}</div>",
        "<footer>{}</footer>",
        '<section id="related-posts"><p>{}</section>',
        "<video src=clip.webm>{}</video>",
        '<SCRIPT>let end = "</p>"; // {}</SCRIPT >',
        "<style>{}</style>",
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_long_boilerplate_without_truncating_article(furniture, wrapper):
    article = (
        f"<{wrapper}><p>{FIRST}</p>{furniture.format(ASIDE)}<p>Last.</p></{wrapper}>"
    )
    assert (
        extract_page_text(f'<body class="sidebar"><header>{ASIDE}</header>{article}')
        == f"{FIRST}\nLast."
    )


@pytest.mark.parametrize(
    "content",
    [
        "<article><p>{}</article>",
        "<nav>Home</nav><div><p>{}</div>",
        '<input name="__VIEWSTATE"><div><p>{}</div>',
    ],
)
def test_extracts_article_from_page_wrapped_in_form(content):
    assert (
        extract_page_text(
            f"<form id=page>{content.format(FIRST)}</form><form><label>{ASIDE}</label></form>"
        )
        == FIRST
    )


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = f"""<article><h2 id="related-work">Related work</h2><p>{FIRST}</p>
        <section id="social-history"><p>{SECOND}</p></section>
        <pre><span class="token comment"># Count from one.</span> n = 1</pre></article>"""
    assert (
        extract_page_text(page)
        == f"Related work\n{FIRST}\n{SECOND}\n# Count from one. n = 1"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", ""),
        ("<title>Only a title</title>" + MENU, ""),
        ("plain  text,\n1 < 2", "plain text, 1 < 2"),
        ('<p title="a>b">un<b>broken</b><br>next', "unbroken\nnext"),
        ("&lt;i&gt;&amp;amp; &#233;&#x1F600;&nbsp;x", "<i>&amp; é😀 x"),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        ("</div></p><p>stray<a href='never closed", "stray"),
        (
            "<article><header><h1>Kept</h1></header>Hi</article><div>Not the article</div>",
            "Kept\nHi",
        ),
        ("<nav>never closed<main>Still found</main>", "Still found"),
        ('<div class="cookie-notice">We use cookies.</div>', ""),
        ('<div class="story ad-free">Brief news.</div>', "Brief news."),
    ],
    ids=range(11),
)
def test_short_and_malformed_pages(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "flood",
    ["<div>", "</b>", "<", "<a b='", "<!--", "<script ", "<form>", "&", "<div id=ad>x"],
)
def test_parses_pathological_pages_in_linear_time(flood):
    assert extract_page_text(f"<p>{FIRST}{flood * 100_000}").startswith(FIRST)


def test_extracts_text_for_every_row(spark):
    pages = [
        (1, None),
        (2, "<p>twice"),
        (2, "<p>twice"),
        (3, f"<p>{FIRST}</p>" * 15_000),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "n int, html string, text int", pages)
    )
    extracted_df = extract_main_text(pages_df)
    assert collect_tuples(extracted_df, "n", "text") == [
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "\n".join([FIRST] * 15_000)),
    ]
    assert preserves_conflicting_columns(extracted_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def extract_article_text(page):
    blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_sample_articles_without_semantic_markup(data_dir):
    def strip_semantic_markup(page):
        generic_html = re.sub(
            r"<(/?)(article|aside|footer|header|main|nav|section)\b", r"<\1div", page
        )
        return re.sub(r' (class|id|role)="[^"]*"', "", generic_html)

    pages = [row["html"] for row in table(data_dir, "pages")]
    assert sum(
        extract_page_text(strip_semantic_markup(page)) == extract_article_text(page)
        for page in pages
    ) >= 0.97 * len(pages)


def test_query_returns_article_text_for_sample_pages(spark, data_dir):
    expected = sorted(
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in table(data_dir, "pages")
    )
    assert collect_tuples(queries.extract_page_texts(spark, data_dir), "*") == [
        (*row, len(row[-1])) for row in expected
    ]

"""Tests for article extraction. The pages defined here are synthetic, some with deliberately malformed HTML."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import prose, read_sample_rows, with_clashing_columns
from tests.support import create_df, collect_records, sample_dir, collect_sorted_tuples
from wakeline.llm.html_text import composite_density, extract_page_text
from wakeline.llm.queries import page_texts

PAGE_SCHEMA = "page_id bigint, url string, html string"

PARAGRAPHS = [prose(1, 70), "Short one.", prose(2, 30), prose(3, 90)]
BODY = "".join(f"<p>{paragraph}</p>\n" for paragraph in PARAGRAPHS)
FIRST, REST = BODY.split("\n", 1)
ARTICLE = f"<h1>The headline</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 3)}</a>' for n in range(8))
    + "</ul>"
)
NOTICE, COMMENT = prose(4, 25), prose(5, 150)
COMMENT_THREAD = "".join(
    f'<div><div><a href="/u">Someone</a> wrote</div><p>{prose(n, 200)}</p></div>'
    for n in range(9)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE}</article></main>
        <aside><p>{COMMENT}</p></aside><footer>{NOTICE}</footer>""",
    "named": f"""<div id="topNav">{LINKS}</div><div class="cookie-notice">{NOTICE}</div><div class="layout has-sidebar">
        <div class="post tag-social">{ARTICLE}</div><div class="sidebar">{COMMENT}</div></div>""",
    "anonymous": f"""<div class="x1">{LINKS}</div><div class="x2"><p>{NOTICE}</p></div><div class="x3">
        <div class="x7ad4">{ARTICLE}</div><div class="x5"><h3>More</h3>{LINKS}</div></div><div>{NOTICE}</div>""",
    "anonymous thread": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{COMMENT_THREAD}</div>",
    "thread within": f"<article>{ARTICLE}{COMMENT_THREAD}</article>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{prose(7, 8)}<tr><td>{NOTICE}</table>",
    "long comments": f"""<article>{ARTICLE}
        <section id="comments">{f"<article><p>{COMMENT}</article>" * 30}</section></article>""",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE}</div><button>Send</button></form>",
    "headline apart": f"""<div>{LINKS}</div><div><h1>The headline</h1></div><div class="text">{BODY}</div>
        <div><p>{COMMENT}<p>{COMMENT}</div>""",
    "article header": f"""<header>{NOTICE}</header>
        <article><header><h1>The headline</h1></header><div>{BODY}</div></article>""",
    "split by an advert": f"""<div>{LINKS}</div><div><div class="part"><h1>The headline</h1><p>{PARAGRAPHS[0]}</div>
        <div class="ad">{NOTICE}</div><div class="part">{BODY.partition("</p>")[2]}</div></div>""",
    "furniture within": f"""<article><h1>The headline</h1><div class="ad-slot">{NOTICE}</div>
        <script>a = "</p><p>"</script>{BODY}<p hidden>{NOTICE}</p><div>{LINKS}</div>
        <form><label>Mail</label><input></form><!-- <p>old</p> --></article>""",
    "bare": ARTICLE,
    "lead and rest": f"""<div>{LINKS}</div><div><h1>The headline</h1><div class="x1">{FIRST}</div>
        <div><a href="/buy">{NOTICE}</a></div><div class="x2">{REST}</div></div><div>{NOTICE}</div>""",
    "unnamed sections": f"""<div>{LINKS}</div><div><h1>The headline</h1>
        {"".join(f"<div><p>{paragraph}</p></div>" for paragraph in PARAGRAPHS)}</div><div>{NOTICE}</div>""",
    "standfirst": f"<div>{LINKS}</div><div><div><h1>The headline</h1>{FIRST}</div><div>{REST}</div></div>",
    "entry header": f"""<div class="header">{NOTICE}</div>
        <div><div class="entry-header"><h1>The headline</h1></div><div>{BODY}</div></div>""",
    "thread without bylines": f"""<div>{LINKS}</div><div>{ARTICLE}</div>
        <div><h3>What readers say</h3>{f"<div><p>{COMMENT}</p></div>" * 4}</div>""",
    "replies within": f"""<div>{LINKS}</div><div>{ARTICLE}<h3>What readers say</h3>
        {f'<div><p>{COMMENT}</p><a href="#">Answer</a></div>' * 3}</div>""",
    "headline over columns": f"""<div>{LINKS}</div><div><h1>The headline</h1><div>{BODY}</div>
        <div><p>{NOTICE}</p>{LINKS}</div><div>{NOTICE}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}</body>"
    assert extract_page_text(page).split("\n") == ["The headline", *PARAGRAPHS]


@pytest.mark.parametrize("densest", range(3))
@pytest.mark.parametrize("around", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize(
    "part",
    [
        "<article>{}</article>",
        '<article class="part">{}</article>',
        '<div role="article">{}</div>',
        "<div><article><div>{}</div></article></div>",
    ],
)
def test_merges_content_split_across_article_elements(part, around, densest):
    texts = [
        [prose(3 * n + line, 80 if n == densest else 60) for line in range(3)]
        for n in range(3)
    ]
    first, *rest = ["".join(f"<p>{line}</p>" for line in lines) for lines in texts]
    article_html = f'<div class="ad">{NOTICE}</div>'.join(
        map(part.format, [f"<h1>The headline</h1>{first}", *rest])
    )
    page = f"<div>{LINKS}</div>{around.format(article_html)}<div><p>{NOTICE}</p></div>"
    assert extract_page_text(page).split("\n") == ["The headline", *sum(texts, [])]


@pytest.mark.parametrize(
    "other",
    [
        f"<article><h1>Another headline</h1><p>{NOTICE}</p><p>{NOTICE}</p></article>",
        f'<article><h2><a href="/next">Read next</a></h2><p>{prose(6, 90)}</p></article>',
        f"<article><p>Too thin.</p>{LINKS}</article>",
        f"<div><p>{COMMENT}</p><p>{COMMENT}</p><p>{COMMENT}</p></div>",
    ],
    ids=["story", "teaser", "below the threshold", "undeclared"],
)
def test_excludes_unrelated_sibling_elements(other):
    page = f"<div>{LINKS}</div><div><article>{ARTICLE}</article>{other}</div>"
    assert extract_page_text(page).split("\n") == ["The headline", *PARAGRAPHS]


@pytest.mark.parametrize(
    "heading", ["Salt &amp; stone", '<a href="/here">Salt &amp; stone</a>']
)
def test_uses_subheading_matching_title_as_headline(heading):
    page = f"""<title>Salt &#38; Stone | Site</title><div><h1>Site</h1>{LINKS}</div>
        <div><h2>{heading}</h2><div>{BODY}</div></div><div><h2>About us</h2><p>{NOTICE}</p></div>"""
    assert extract_page_text(page).split("\n") == ["Salt & stone", *PARAGRAPHS]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a &amp;amp; b&nbsp;&lt;c&gt;\n\t&#233;&#x1F600; &copy d </p>",
            "a &amp; b <c> é😀 © d",
        ),
        (
            '<p>un<b>broken</b> <a href="/" title="a > b">word</a>s, 1 < 2</p>',
            "unbroken words, 1 < 2",
        ),
        (
            "<DIV>one<BR/>two<P><B>three<P>four</B> more</DIV>",
            "one\ntwo\nthree\nfour more",
        ),
        (
            "<article><p>one</p>two<ul><li>three<li>four</ul><h2>five</h3>six",
            "one\ntwo\nthree\nfour\nfive\nsix",
        ),
        (
            '<article><pre><span class="comment"># kept</span>\n  code</pre></article>',
            "# kept code",
        ),
        ("<p>cut off<script>never closed", "cut off"),
        ("<p>cut off<!-- never closed <p>", "cut off"),
        ('<p>cut off<a href="', "cut off"),
        ("<![bad]><?xml?></div></p>plain", "plain"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
        (f"<nav>{LINKS}</nav><footer>{NOTICE}</footer>", ""),
        (LINKS, ""),
    ],
    ids=lambda value: value[:20],
)
def test_converts_markup_to_text(markup, text):
    assert extract_page_text(markup) == text


def test_composite_density_matches_expected_values():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(1 + 5 * 2) / math.log(base)
    )
    assert (
        composite_density(100, 4, 0, 0, 0.25)
        > composite_density(100, 4, 20, 2, 0.25)
        > 0
    )
    assert (
        composite_density(100, 4, 100, 2, 0.25)
        == composite_density(0, 0, 0, 0, 0.25)
        == 0
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<a ", "<!--", "</p>", '<p x="', "<td><li>", "<", "&"]
)
def test_pathological_markup_takes_linear_time(unit):
    assert "kept" in extract_page_text(f"<article><p>kept</p>{unit * 50_000}")


@pytest.mark.parametrize(
    "unit",
    [f"<div><h1>A headline</h1><p>{NOTICE}", f"<div><h1>A headline</h1>{NOTICE}</div>"],
)
def test_many_headlines_take_linear_time(unit):
    assert NOTICE in extract_page_text(
        f"<title>{'A headline ' * 10_000}</title>{unit * 10_000}"
    )


_HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> </a> <li> <td> <nav> <h1> <main> < w".split(),
    "<a href=x>",
    " ",
]


@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=30))
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())
    assert text.count("w") <= fragments.count("w")


def test_extracts_exact_article_text_from_sample_pages(spark):
    expected = []
    for page in read_sample_rows("pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_sorted_tuples(page_texts(spark, sample_dir()))) == sorted(
        expected
    )


def test_edge_case_pages_and_empty_input(spark, tmp_path):
    paragraphs = [prose(seed) for seed in range(5000)]
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀"),
        (3, "u", "<p>".join(paragraphs)),
        *[(4, "u", "x")] * 2,
    ]
    for name, pages in [("odd", rows), ("none", [])]:
        with_clashing_columns(
            create_df(spark, pages, PAGE_SCHEMA), "text"
        ).write.parquet(f"{tmp_path}/{name}/pages.parquet")
    actual = collect_sorted_tuples(
        page_texts(spark, f"{tmp_path}/odd"), "page_id", "text", "n_chars"
    )
    full_text = "\n".join(paragraphs)
    assert actual == [
        (1, "", 0),
        (2, "", 0),
        (3, full_text, len(full_text)),
        (4, "x", 1),
        (4, "x", 1),
        (None, "😀", 1),
    ]
    assert collect_records(page_texts(spark, f"{tmp_path}/none")) == []

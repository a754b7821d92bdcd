from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import generate_text, add_conflicting_columns
from tests.support import assert_rows_equal, data_dir, make_df
from tieout.llm.html_pages import Block, parse_page
from tieout.llm.html_templates import infer_templates, extract_main_text
from tieout.llm.queries import html_main_text, read_corpus_table

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic site layouts. Only the first two identify page regions with semantic tags, classes or IDs.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>
        {paragraphs}<div class="ad">{advert}</div></article><section id="comments">{comments}</section></main>
        <aside>{advert}</aside><form><label>Mail</label><input></form><footer>{legal}</footer>""",
    "named": """<form><div class="page with-sidebar"><div class="topMenu">{menu}</div><div id="cookie-bar">{legal}</div>
        <h1>{title}</h1><div class="post-{number}000 story">{paragraphs}<span class="promo">{advert}</span></div>
        <div class="comment-list">{comments}</div></div></form>""",
    "neutral": """<div class="c1">{menu}</div><div class="c2">{advert}</div><div class="c3"><h1>{title}</h1>
        {paragraphs}<p>Tell a friend about us.</p><ul><li>{menu}</ul></div><div class="c4">{comments}</div>
        <div class="c5">{legal}</div>""",
    "nameless": "<div>{menu}</div><div><h1>{title}</h1>{paragraphs}</div><div>{advert}</div><div>{legal}</div>",
    "table": "<table><tr><td>{menu}<td>{title}<br>{broken}<td>{advert}<tr><td>{legal}</table>",
    "divided": """<div class="k1">{menu}</div><div class="k2"><h1>{title}</h1>{divisions}</div>
        <div class="k3">{advert}</div><div class="k4">{legal}</div>""",
    "wrapped": '<div class="w"><h1>{title}</h1>{paragraphs}<div class="z">{comments}</div></div>{legal}',
    "sections": '<div class="s1">{menu}</div><div class="s2"><h1>{title}</h1>{sections}</div>{advert}',
    "shifting": "{notice}<div>{menu}</div><div><h1>{title}</h1>{paragraphs}</div><div>{advert}</div>",
}


def page(layout: str, page_number: int) -> tuple[str, str]:
    """Return a page's HTML and expected main text. The article on page 0 is shorter than its boilerplate."""
    title = generate_text(100 + page_number, 4)
    texts = (
        [generate_text(10 * page_number + n, 70) for n in range(2 + page_number % 3)]
        if page_number
        else ["short"]
    )
    body = LAYOUTS[layout].format(
        number=page_number,
        title=title,
        notice=f"<div>{generate_text(500 + page_number, 9)}</div>" * (page_number % 2),
        paragraphs="".join(f"<p>{text}" for text in texts),
        divisions="".join(f"<div>{text}</div>" for text in texts),
        sections="".join(f"<div><p>{text}</p></div>" for text in texts),
        broken="<br>".join(texts),
        menu="".join(
            f'<a href="/{word}">{word}</a> '
            for word in generate_text(200 + page_number, 30).split()
        ),
        advert=generate_text(300 + page_number, 12),
        comments="".join(
            f'<div class="x"><b>reader</b><p>{generate_text(400 + page_number + n, 45)}</p></div>'
            for n in range(6)
        ),
        legal=generate_text(999, 400),
    )
    head = '<head><title>Title</title><style>p {}</style><script>var t = "</p>";</script></head>'
    return (
        f"<!DOCTYPE html><html>{head}<body><!-- note -->{body}</body></html>",
        " ".join([title, *texts]),
    )


def test_extracts_article_from_every_layout(spark_at_scale):
    cases = [
        (f"https://{layout}.example/{n}", *page(layout, n))
        for layout in LAYOUTS
        for n in range(6)
    ]
    pages_df = make_df(
        spark_at_scale,
        PAGES_SCHEMA,
        [(i, url, source) for i, (url, source, _) in enumerate(cases)],
    )
    text_by_url = {row.url: row.text for row in extract_main_text(pages_df).collect()}
    assert [url for url, _, text in cases if text_by_url[url] != text] == []


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_falls_back_to_markup_without_template(spark, layout):
    source, text = page(layout, 1)
    assert (
        extract_main_text(make_df(spark, PAGES_SCHEMA, [(1, None, source)]))
        .first()
        .text
        == text
    )


def test_infers_nested_classes_and_drops_inconsistently_ordered_ones(spark):
    def build_html(page_number: int) -> str:
        swappable_divs = [
            '<div class="a"></div>' * (page_number + 1),
            '<div class="b"></div>' * (page_number + 1),
        ]
        records = "<li><h2></h2><p></p></li>" * (page_number + 2)
        return f"<body><ul>{records}</ul>{''.join(swappable_divs[:: 1 if page_number % 2 else -1])}<p>Always here</p></body>"

    tokens = infer_templates(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(n, "//host.example", build_html(n)) for n in range(4)],
        )
    ).collect()
    (root_class,) = {row.class_id for row in tokens if row.parent_class is None}
    (record_class,) = {row.class_id for row in tokens} - {root_class}
    assert sum(row.class_id == root_class for row in tokens) == 4
    assert sorted(
        row.parent_class == root_class for row in tokens if row.class_id == record_class
    ) == [False, False, True]


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 100_000)
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (None, "no url", "plain\n text", "plain text"),
        (
            4,
            None,
            "<p>a&amp;b &lt;i&gt;&nbsp;&#x1F600; in<b>side</b><![odd]></p>",
            "a&b <i> 😀 inside",
        ),
        (5, "http://b.example", f"<article><p>{long_text}", long_text),
        (6, "http://c.example", "<div>" * 5000 + "deep", "deep"),
        (
            7,
            "http://d.example",
            "<nav>menu</nav><article></article><footer>end</footer>",
            "",
        ),
        (8, None, f"<p>&#{'9' * 5000};</p>", "\ufffd"),
        (
            8,
            "http://e.example",
            '<div class="x">one</div><div class="y">two</div>',
            "one",
        ),
        *[(9, "http://f.example", "<article><p>the same</p></article>", "the same")]
        * 5,
        *[
            (
                10 + n,
                "http://g.example",
                f"<!--{n}--><article><p>mirrored</p></article>",
                "mirrored",
            )
            for n in range(5)
        ],
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, cases), "host", "template", "text"
    )
    assert_rows_equal(
        extract_main_text(pages_df),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []


@given(
    st.lists(
        st.sampled_from(
            [*'<>/!-[&#;"= x\n', *"<p> </p> <li> <td> </div> <b> </b> <script>".split()]
        )
    )
)
def test_parses_arbitrary_markup_without_empty_blocks(fragments):
    assert all(
        item.text for item in parse_page("".join(fragments)) if isinstance(item, Block)
    )


def test_job_extracts_every_sample_article(spark):
    corpus_dir = data_dir("sf0.01")

    def build_expected_row(page_id: int, url: str, source: str) -> tuple:
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page_id, url, text, len(text)

    pages = read_corpus_table(spark, corpus_dir, "pages").collect()
    assert_rows_equal(
        html_main_text(spark, corpus_dir), [build_expected_row(*row) for row in pages]
    )

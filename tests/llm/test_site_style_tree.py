"""Test main text extraction on synthetic sites with known article text."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from random import Random

import pytest

from earshot.llm.dom import parse_page
from earshot.llm.queries import page_texts
from earshot.llm.site_style_tree import extract_main_text
from tests.llm.corpora import (
    make_df,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
)


def run_extraction(spark, rows):
    pages_df = make_df(spark, rows, "page_id bigint, url string, html string")
    return count_row_occurrences(extract_main_text(pages_df), "page_id", "text")


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a<b>b</b>\n c<p>d<br>e", ["ab c", "d", "e"]),
        ("<P title='a>b'>x &amp;lt; &#233;&nbsp;&am</P>", ["x &lt; é &am"]),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><title>t</title>a',
            ["a"],
        ),
        ("a < b </div></p> c <a href='x", ["a < b", "c"]),
        ("<p>a <button><svg>icon</svg>Go</button> b<svg/> c", ["a b c"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 20_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=range(8),
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [text for _, text, _ in parse_page(html).blocks] == blocks


def test_detects_each_host_template_from_entropy_alone(session):
    rng, rows, expected = Random(1), [], Counter()
    for host, n_pages in (("large.example", 60), ("small.example", 2)):
        header, sidebar, footer = (generate_text(rng, size) for size in (6, 40, 200))
        for _ in range(n_pages):
            article = [generate_text(rng, 20) for _ in range(rng.randint(1, 4))]
            html = (
                f"<div>{header}</div>"
                f"<div><div><p>{sidebar}</div><div><p>{'<p>'.join(article)}</div></div>"
                f"<div><a href='/next'>{generate_text(rng, 5)}</a></div><div><p>{footer}</p></div>"
            )
            rows.append((len(rows), f"https://{host}/{len(rows)}", html))
            expected[rows[-1][0], "\n".join(article)] += 1
    # The same text counts as main content on a host where it is not repeated.
    rows.append((99, "http://other.example", f"<div>{header}</div>"))
    assert run_extraction(session, rows) == expected + Counter([(99, header)])


def test_removes_mostly_static_container_including_its_dynamic_text(spark):
    rng = Random(4)
    articles = [generate_text(rng, 60) for _ in range(30)]
    boilerplate = "".join(f"<div>{generate_text(rng, 4)}</div>" for _ in range(6))
    rows = [
        (
            day,
            "http://a.example",
            f"<div>{boilerplate}<p>{text}</div><div>{boilerplate}<p>Day {day}</div>",
        )
        for day, text in enumerate(articles)
    ]
    assert run_extraction(spark, rows) == Counter(enumerate(articles))


def test_removes_boilerplate_notice_and_keeps_shared_paragraphs(spark):
    rng, rows, expected = Random(2), [], Counter()
    for page_id in range(40):
        article = [generate_text(rng, 30), "A line that many articles end with."]
        html = (
            f"<article><p>{'<p>'.join(article)}<div>Printed on paper.</div></article>"
        )
        rows.append((page_id, f"HTTP://user@News.example:{page_id}/", html))
        expected[page_id, "\n".join(article)] += 1
    assert run_extraction(spark, rows) == expected


def test_uses_markup_heuristics_for_single_page_host(spark):
    html = """<form><header><h1>Site</h1></header><div id=cookieNotice>We use cookies</div>
        <div class="with-sidebar"><main><article><header><h1>Title</h1></header><p>Body
        <div class='ad-slot'>Buy</div><ul><li><a href=/x>Source</a></ul><p hidden>Unseen</article>
        <section id="comments"><article><p>A made-up reader's remark</article></section></main>
        <div>Teaser</div><aside>More</aside></div><footer>Imprint</footer></form>"""
    assert list(run_extraction(spark, [(1, "http://a.example", html)])) == [
        (1, "Title\nBody\nSource")
    ]


def test_preserves_text_of_duplicate_pages_and_edge_case_rows(session):
    long_text = generate_text(Random(3), 100_000)
    rows = [
        (page_id, f"http://a.example/{page_id}", "<div>Mirrored</div>")
        for page_id in range(30)
    ]
    rows += [
        rows[0],
        (None, None, "Mirrored"),
        (40, "", None),
        (41, "::", "<nav>Menu</nav>"),
    ]
    rows += [(42, "http://b.example", f"<p>{long_text}")]
    texts = {40: "", 41: "", 42: long_text}
    expected = Counter(
        (page_id, texts.get(page_id, "Mirrored")) for page_id, *_ in rows
    )
    assert run_extraction(session, rows) == expected


def test_handles_empty_table(spark):
    assert not run_extraction(spark, [])


def test_extracts_article_text_from_sample_pages(spark, samples):
    expected = Counter()
    for page_id, url, html in read_sample_rows(
        samples / "sf0.1", "pages", "page_id", "url", "html"
    ):
        blocks = re.split(r"<[^>]*>", re.search(r"(?s)<article>.*</article>", html)[0])
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page_id, url, text, len(text)] += 1
    assert count_row_occurrences(page_texts(spark, samples / "sf0.1")) == expected

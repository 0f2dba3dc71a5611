"""Tests for main-text extraction. All sites and reader comments are synthetic."""

import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabscore.llm import queries
from tabscore.llm.dom import parse
from tabscore.llm.extraction import extract_main_text, extract_site_texts
from tabscore.llm.wrappers import Wrapper
from tabscore.sources.tables import read_table
from tests.llm.corpora import make_random_text

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav><a href=/>Home</a></nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{noise}</div>
        <footer>{noise}</footer></article><section id=comments><article><p>{chatter}</article>
        </section></main><aside>{noise}</aside><form>Join <button>Go</button></form>""",
    "named": """<form><div class="page with-sidebar"><div id=cookieNotice>We use cookies</div><main>
        <div class=post><h1>{title}</h1><div class=text>{body}</div></div>
        <div class="comment-list"><p>{chatter}</div></main>
        <div class=sidebar>{noise}</div></div></form>""",
    "bare": """<div><a href=/a>{noise}</a> <a href=/b>More</a></div><div><p>{legal}</p></div>
        <div><h1>{title}</h1>{body}<div>Tell your friends</div></div><div><p>{noise}</p></div>""",
    "table": """<table><tr><td><ul><li><a href=/>{noise}<li><a href=/>Two</ul><td><h1>{title}</h1>
        {body}<p>Tell your friends<td><p>{noise}<tr><td>{legal}</table>""",
    "opaque": """<div class=q1>{legal}</div><div class=zz><h1>{title}</h1><div class=k>{offer}</div>
        {body}<div class=w><div class=v><b>Sam</b><p>{noise}</div><div class=v><p>Agreed</div>""",
    "line breaks": """<div><div><h2>{title}</h2>{lines}</div><div><h3>Your views</h3>
        <div><p>{noise}</div></div></div><div>{legal}</div>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    title = make_random_text(4, seed)
    paragraphs = [
        make_random_text(25, 100 * seed + n + 100) for n in range(1 + seed % 5)
    ]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        lines="<br><br>".join(paragraphs),
        offer=make_random_text(8, 8000 + seed % 3),
        noise=make_random_text(12, seed + 5000),
        chatter=make_random_text(400, seed + 6000),
        legal=make_random_text(300, 7000),
    )
    return html, " ".join([title, *paragraphs])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_only_article_text(layout):
    pages, texts = zip(*(make_page(layout, seed) for seed in range(8)))
    assert extract_site_texts(pages) == list(texts)


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_extracts_article_from_single_page_and_near_duplicates(layout):
    html, text = make_page(layout, 3)
    assert extract_site_texts([html]) == [text]
    assert (
        extract_site_texts([f"<div>{n}:00</div>{html}" for n in range(6)]) == [text] * 6
    )


def test_handles_markup_entities_and_whitespace():
    html = """<title>t</title><script>x = "</p><p>";</script><STYLE>p {}</STYLE><article>
        <p title="a > b">un<b>bro</b>ken &amp;amp; &#233;&nbsp;\n a < b<br>c<!-- <p>no -->
        <span hidden>no</span><svg><text>no</text></svg>
        <ul><li>d<li><a href=/x/>e</a> and f</ul></b>g"""
    assert extract_site_texts([html]) == ["unbroken &amp; é a < b c d e and f g"]


def test_alignment_skips_element_missing_from_one_page():
    wrapper = Wrapper()
    short_page = parse("<div class=a><p>1</div><div class=b><h2>2</h2><p>3</div>")
    long_page = parse(
        "<div class=a><p>1</div><div><ul></ul></div><div class=c><h2>4</h2><p>5</div>"
    )
    short_alignment = wrapper.align(short_page)
    long_alignment = wrapper.align(long_page)
    slots = [long_alignment[node] for node in long_page.children]
    assert [short_alignment[node] for node in short_page.children] == [
        slots[0],
        slots[2],
    ]
    assert slots[1] not in short_alignment.values()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^<]*", "".join(LAYOUTS.values())) + list("<\"'&"))
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    for text in extract_site_texts(["".join(fragments), "".join(reversed(fragments))]):
        assert text == " ".join(text.split())


def test_handles_large_host_and_edge_cases(cluttered):
    pages = [make_page("bare", seed) for seed in range(120)]
    rows = [
        (n, f"https://{'bB'[n % 2]}ig.example:80/{n}", *page)
        for n, page in enumerate(pages)
    ]
    wide_html = "".join(
        f"<div class={'x' * (n % 90 + 1)}>w{n}</div>" for n in range(20_000)
    )
    rows += [rows[0], (None, None, None, ""), (200, "?", "", "")]
    rows.append((201, None, "<div>" * 5000 + "a", "a"))
    rows.append((202, "//c", wide_html, " ".join(f"w{n}" for n in range(20_000))))
    input_df = cluttered("page_id bigint, url string, html string, text string", rows)
    actual = extract_main_text(input_df, panel_pages=20).collect()
    assert Counter(actual) == Counter((n, url, text) for n, url, _, text in rows)
    assert extract_main_text(input_df.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, medium_tables):
    expected = set()
    for page_id, url, html in read_table(spark, medium_tables, "pages").collect():
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.add((page_id, url, text, len(text)))
    assert set(queries.html_extraction(spark, medium_tables).collect()) == expected

"""Tests for main-text extraction from HTML. All test pages are synthetic."""

import random
import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagflow.llm import html_text
from tagflow.llm.html_text import (
    extract_main_text,
    extract_page_text,
    smooth,
    upper_cluster,
)
from tagflow.llm.queries import page_texts, read_table
from tests.llm.corpus import make_df, random_text, with_conflicting_columns
from tests.rows import collect_dicts, collect_sorted_tuples

draw = random.Random(0)
ONE, TWO, OTHER = (random_text(draw, 40) for _ in range(3))
ARTICLE = f"Title\n{ONE}\nShort.\n{TWO}\nEnd."
BODY = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>End.</p>"
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6)) + "</ul>"
)
COMMENTS = f"<div><b>reader</b><p>{OTHER} {OTHER} {OTHER}</p></div>" * 4

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>
        <h1>Title</h1><p>By someone, yesterday</p></header>{BODY}<footer>{OTHER}</footer>
        <section><article><p>{OTHER}</p></article></section></article></main>
        <aside><p>{OTHER}</p></aside>""",
    "named divisions": f"""<div class="page has-sidebar"><div id="cookieNotice">{OTHER}</div>
        <div class="post"><h1>Title</h1>{BODY}<div class="ad-slot">Buy</div></div></div>
        <div id="comments"><p>{OTHER}</p></div>""",
    "nameless divisions": f"""<div><div>{LINKS}</div><div><p>We use small files.</p></div>
        <div><h1>Title</h1>{BODY}</div><div>{COMMENTS}</div><div><p>{OTHER}</p></div></div>""",
    "title outside the text": f"""<div>{LINKS}</div><div><h1>Title</h1><div>{BODY}</div></div>
        <div>Imprint</div>""",
    "paragraphs as divisions": f"""<div>{LINKS}</div><div><h1>Title</h1>
        {BODY.replace("p>", "div>")}</div><div>Imprint</div>""",
    "sections": f"""<div>{LINKS}</div><div><div class="s"><h1>Title</h1><p>{ONE}</p></div>
        <div class="s"><h2 id="related">Short.</h2><p>{TWO}</p><p>End.</p></div></div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<tr><td>Imprint</table>""",
    "inside one form": f"""<form><div>{LINKS}</div><div><h1>Title</h1>{BODY}
        <form><label>Your name</label><button>Send</button></form></div></form>""",
    "teasers": f"""<main><article><h1>Title</h1>{BODY}{LINKS}</article>
        <article><h2>Next</h2><p>{OTHER}</p></article></main>""",
    "page builder": f"""<article><h1>Title</h1><div class="builder-widget-wrap">
        <div class="builder-widget-container">{BODY}</div></div></article>""",
    "body with an unlucky name": f"""<article><h1>Title</h1><div class="text ad-free">{BODY}</div>
        <div class="comments"><p>{OTHER}</p></div></article>""",
    "sections with doubtful ids": f"""<article><h1>Title</h1><section id="related-work">
        <p>{ONE}</p></section><section id="discussion"><h2>Short.</h2><p>{TWO}</p><p>End.</p>
        </section><div class="share-box"><p>Tell a friend</p></div></article>""",
    "directly in the body": f"""<div>Home | News | Sport</div><div>We use cookies to give you the
        best experience of our site, and by going on you agree to that.</div><h1>Title</h1>
        <p>{ONE}</p><div>Buy now</div><p>Short.</p><p>{TWO}</p><p>End.</p>
        <div><p>© 2031 Nobody</p></div>{COMMENTS}""",
    "thin boxes in the article": f"""<article><div><p>3 min</p></div><h1>Title</h1><p>{ONE}</p>
        <div>Buy now</div><span class="ad">{OTHER}</span><p>Short.</p>{LINKS}<p>{TWO}</p>
        <p>End.</p><div><p>Print</p></div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>let a='</p>text'</script></head>"
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a \n\t b&amp;c &#233;&eacute; &lt;p&gt;</p>", "a b&c éé <p>"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a><p><b>next<br>line",
            "unbroken link\nnext\nline",
        ),
        (
            "<p>seen <span hidden><span>not</span> this</span>too<!-- no --></p>",
            "seen too",
        ),
        ("<p>a<![bogus]>b &#" + "9" * 5_000 + ";</p>", "ab \ufffd"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
    ],
    ids=range(6),
)
def test_extracts_block_text(html, expected):
    assert extract_page_text(html) == expected


@pytest.mark.parametrize(
    "page",
    [
        "<div>{post}</div><div>{comments}</div>",
        "<div>{post}</div><div>{paragraphs}</div>",
        "<div>{post}{comments}</div>",
        "{post}<div>{paragraphs}</div>",
    ],
)
def test_prefers_short_post_over_unlabelled_comments(page):
    post = f"<h2>A title</h2><p>{ONE[:120]}.</p>"
    paragraphs = f"<p>{OTHER} {OTHER}</p>" * 6
    html = page.format(post=post, comments=COMMENTS, paragraphs=paragraphs)
    assert extract_page_text(f"<body>{html}</body>") == f"A title\n{ONE[:120]}."


def test_preserves_article_links_and_inline_text_with_boilerplate_classes():
    page = f"""<article><p>She met <a class="related-link" href=x>the mayor</a> on
        <span class="share-quote promo">Monday</span> in town.</p><p>{ONE}</p>
        <ul><li><a href=x>Two cups of flour</a>, sifted<li><a href=x>Salt</a></ul></article>"""
    expected = (
        f"She met the mayor on Monday in town.\n{ONE}\nTwo cups of flour, sifted\nSalt"
    )
    assert extract_page_text(page) == expected


def test_smoothing_and_thresholding_both_affect_extraction(monkeypatch):
    page = f"""<article><p>{ONE}</p><p><a href=x>The full report</a></p><p>{TWO}</p>
        <p>{OTHER}</p><div>Buy now</div>{LINKS}</article>"""
    assert extract_page_text(page) == f"{ONE}\nThe full report\n{TWO}\n{OTHER}"
    with monkeypatch.context() as patch:
        patch.setattr(html_text, "smooth", lambda values, sigma: values)
        assert extract_page_text(page) == f"{ONE}\n{TWO}\n{OTHER}"
    monkeypatch.setattr(html_text, "upper_cluster", lambda values, eligible: eligible)
    assert "Buy now\nSection 0" in extract_page_text(page)


@pytest.mark.parametrize("paragraphs", [1, 2, 8, 9])
def test_extracts_article_of_any_length_from_page_wide_form(paragraphs):
    page = f"<body><form>{LINKS}{f'<p>{ONE}</p>' * paragraphs}</form></body>"
    assert extract_page_text(page) == "\n".join([ONE] * paragraphs)


@pytest.mark.parametrize("wrapper", ['<div class="has-sidebar tag-social">', "<form>"])
def test_wrapper_around_untitled_article_is_not_boilerplate(wrapper):
    assert extract_page_text(
        f"{wrapper}{LINKS}<div>{BODY}</div>"
    ) == ARTICLE.removeprefix("Title\n")


@pytest.mark.parametrize(
    ("attribute", "stays"),
    [
        ('data-ad-slot="7"', False),
        ('aria-label="Advertisement"', False),
        ('itemprop="comment"', False),
        ('itemtype="https://schema.org/UserComments"', False),
        ('data-address="7"', True),
        ('aria-label="A history of social dance"', True),
        ('itemprop="articleBody"', True),
    ],
)
def test_container_without_class_is_classified_by_other_attributes(attribute, stays):
    page = f"<article><p>{ONE}</p><div {attribute}><p>{OTHER}</p></div><p>{TWO}</p></article>"
    assert extract_page_text(page).split("\n") == (
        [ONE, OTHER, TWO] if stays else [ONE, TWO]
    )


def test_smoothing_keeps_short_line_only_near_content():
    ratios = np.array([0.5, 0, 0, 0, 5, 0.5, 5, 0, 0])
    assert np.flatnonzero(upper_cluster(smooth(ratios, 1.0), ratios > 0)).tolist() == [
        4,
        5,
        6,
    ]


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(f"<article>{f'<p><b>{ONE}' * 20_000}") == "\n".join(
        [ONE] * 20_000
    )
    assert extract_page_text("<div>" * 30_000 + f"<p>{ONE}") == ONE


HTML_FRAGMENTS = "<p> </p> <div> </div> <article> </article> <main> <h1> </h1> <nav> <li> <td> <form> <br>"
HTML_FRAGMENTS += (
    " <svg/> <button> </body> <header> <!-- --> <![ < > & &# </a> word word"
)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), "<a href=x>", " ", "\n"])))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_preserves_all_rows_and_extra_columns(spark):
    rows = [(1, None), (2, ""), (None, "<p>a</p>"), (3, "<p>b</p>"), (3, "<p>b</p>")]
    pages = with_conflicting_columns(
        make_df(spark, rows, "page_id long, html string"), "text input0"
    )
    assert collect_sorted_tuples(extract_main_text(pages).drop("html")) == [
        (page_id, "extra", text)
        for page_id, text in [(1, ""), (2, ""), (3, "b"), (3, "b"), (None, "a")]
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_dir):
    pages = dict(
        collect_sorted_tuples(read_table(spark, sample_dir, "pages"), "page_id", "html")
    )
    for row in collect_dicts(page_texts(spark, sample_dir)):
        article = re.search(
            "<article>(.*)</article>", pages.pop(row["page_id"]), re.DOTALL
        )[1]
        blocks = (
            unescape(re.sub("<[^>]*>", "", part)) for part in re.split("<p>", article)
        )
        assert row["text"] == "\n".join(
            filter(None, (" ".join(b.split()) for b in blocks))
        )
        assert row["n_chars"] == len(row["text"])
    assert not pages

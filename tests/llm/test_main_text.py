"""Tests for main text extraction from HTML. All pages built here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framelake.llm.main_text import extract_main_text
from framelake.llm.queries import page_main_texts
from tests.llm.corpus import read_column_by_key, generate_text

TITLE = "The Title"
FIRST = generate_text(60, 1)
SECOND = generate_text(40, 2)
THIRD = "Short."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in generate_text(8).split())
    + "</ul>"
)
BOILERPLATE_TEXT = generate_text(12, 3)
COMMENTS_HTML = "".join(
    f"<article><p>{generate_text(90, seed)}</p></article>" for seed in range(4, 9)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments>{COMMENTS_HTML}</section></main><aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
    "class names": f'<div class="topNav">{LINKS_HTML}</div><div class="cookie-notice">{BOILERPLATE_TEXT}</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div class="comment_list">{COMMENTS_HTML}</div>',
    "no hints": f"<div>{LINKS_HTML}</div><div>{BOILERPLATE_TEXT}</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>More</h3>{LINKS_HTML}</div></div><div>{BOILERPLATE_TEXT} <a href=/>Home</a></div>",
    "unmarked comments": f"{LINKS_HTML}<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
    "title apart": f'<div class="site-header"><h1>Site</h1></div><div class="entry-header">'
    f"<h1>{TITLE}</h1></div><div class=text><p>{FIRST}<p>{SECOND}<p>{THIRD}</div>",
    "quoted article": f"<div><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<article>{THIRD}</article></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{BOILERPLATE_TEXT}<tr><td>{BOILERPLATE_TEXT}</table>",
    "marked wrappers": f'<form><div class="page has-sidebar"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{BOILERPLATE_TEXT}</div></div></form>',
    "interrupted": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}"
    f"<div class=ad>{BOILERPLATE_TEXT}</div>"
    f"<p>{SECOND}<span class=sponsored>{BOILERPLATE_TEXT}</span>{LINKS_HTML}<form>Name <input></form>"
    f"<p hidden>{BOILERPLATE_TEXT}<p>{THIRD}<button>Share</button></article>",
    "sections": f"{LINKS_HTML}<div><h1>{TITLE}</h1><section><p>{FIRST}<p>{SECOND}</section>"
    f"<div>{BOILERPLATE_TEXT}</div><section><p>{THIRD}</section></div>",
    "line breaks": f"<div>{LINKS_HTML}</div>"
    f"<div><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<br>{THIRD}</div>",
    "list": f"{LINKS_HTML}<div><h1>{TITLE}</h1><ol><li>{FIRST}<li>{SECOND}</ol><p>{THIRD}</div>",
}


@pytest.mark.parametrize("body", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_across_layouts(body):
    head = '<title>Tab</title><style>p{}</style><script>if (a<b) x="</p>"</script><!-- <p>no -->'
    page = f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"
    assert extract_main_text(page).split("\n") == [TITLE, FIRST, SECOND, THIRD]


TEASER_HTML = f"<article><h1>Read next</h1><p>{BOILERPLATE_TEXT}</p></article>"


@pytest.mark.parametrize("tag", ["div", "main", "article"])
@pytest.mark.parametrize(
    "box", ["<aside>{}</aside>", "<div class=related>{}</div>", "{}"]
)
def test_prefers_article_over_adjacent_teaser(tag, box):
    article = f"<{tag}>{ARTICLE_HTML}</{tag}>"
    teaser = box.format(TEASER_HTML)
    for page in (
        article + teaser,
        teaser + article,
        LINKS_HTML + teaser + article + teaser,
    ):
        assert extract_main_text(page).split("\n") == [TITLE, FIRST, SECOND, THIRD]


def test_excludes_text_and_headline_of_teaser_in_aside():
    aside = f"<aside>{TEASER_HTML}</aside>"
    text = f"<div><p>{FIRST}<p>{SECOND}<p>{THIRD}</div>"
    for page in (
        f"<main>{ARTICLE_HTML}{aside}</main>",
        ARTICLE_HTML + aside,
        f"<h1>{TITLE}</h1>{aside}{text}",
    ):
        assert extract_main_text(page).split("\n") == [TITLE, FIRST, SECOND, THIRD]


@pytest.mark.parametrize("count", [2, 9])
def test_includes_dense_text_outside_article_element(count):
    paragraphs = [generate_text(45, seed) for seed in range(10, 10 + count)]
    page = f"{LINKS_HTML}<article>{ARTICLE_HTML}</article><div><p>{'<p>'.join(paragraphs)}</div><div>{BOILERPLATE_TEXT}</div>"
    assert extract_main_text(page).split("\n") == [
        TITLE,
        FIRST,
        SECOND,
        THIRD,
        *paragraphs,
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav><script>never closed", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (
            "<P> a&amp;lt;\n\tb&nbsp;<B>c</B>d &#x1F600;&copy &nope; </P>",
            "a&lt; b cd 😀© &nope;",
        ),
        (
            '<p title="a>b">one <a href=x>link</a>.<p><a href=y>only</a><p>cut <a href="',
            "one link.\nonly\ncut",
        ),
        ("<p>twice<p>twice", "twice\ntwice"),
        (f"<p>a&#{'9' * 5000};b", "a\ufffdb"),
    ],
    ids=[
        "empty",
        "no prose",
        "plain",
        "references",
        "broken",
        "repeated",
        "endless number",
    ],
)
def test_decodes_entities_and_preserves_text(page, text):
    assert extract_main_text(page) == text


def test_parses_large_and_deeply_nested_pages_without_truncation():
    assert extract_main_text("<div><b>" * 50_000 + "deep" + "</i>" * 50_000) == "deep"
    assert (
        extract_main_text("<b><div>" + "<i>" * 50_000 + "kept" + "</b>" * 50_000)
        == "kept"
    )
    assert extract_main_text("<p>text" + "<a " * 100_000) == "text"
    assert extract_main_text(f"<p>{BOILERPLATE_TEXT}" * 30_000).count("\n") == 29_999


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^<]*?>|[^<]{1,9}", "".join(LAYOUTS.values())))
    )
)
def test_normalizes_whitespace_in_malformed_html(parts):
    text = extract_main_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_article_blocks_from_every_dataset_page(spark, data_dir):
    pages = read_column_by_key(data_dir, "pages", "page_id", "html")
    for page_id, _, text, n_chars in page_main_texts(spark, data_dir).collect():
        article = re.search("<article>(.*)</article>", pages.pop(page_id), re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert (text, n_chars) == ("\n".join(filter(None, blocks)), len(text))
    assert not pages

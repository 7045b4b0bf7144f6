import html
import re

import pytest

from cohortlake.llm.html_text import extract_main_text, page_texts, with_main_text
from tests.llm.support import (
    make_random_text,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_sample_warehouse_path

PARAGRAPHS = [make_random_text(1, 60), "Short.", make_random_text(2, 90)]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
TITLE_HTML = "<h1>Title</h1>"
LINKS_HTML = "<ul>" + '<li><a href="/x">Another page</a>' * 8 + "</ul>"
COMMENTS_HTML = f"<p>{make_random_text(3, 200)}</p>" * 5
NOTICE_HTML = f"<div>{make_random_text(4, 25)}</div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{TITLE_HTML}{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside>",
        f"<div>{LINKS_HTML}</div>{NOTICE_HTML}<div><div>{TITLE_HTML}{ARTICLE_HTML}</div><div>{NOTICE_HTML}{LINKS_HTML}</div></div>{NOTICE_HTML}",
        f'<div class="has-sidebar"><div>{TITLE_HTML}<div>{ARTICLE_HTML}</div></div><div id="sidebar">{NOTICE_HTML}</div></div>',
        f'<main><div>{TITLE_HTML}{ARTICLE_HTML}</div><section id="readerComments"><article>{COMMENTS_HTML}</article></section></main>',
        f'<article><header>{TITLE_HTML}</header><div class="ad">Buy</div>{ARTICLE_HTML}<div>{LINKS_HTML}</div><footer>Tags</footer>',
        f"<form><table><tr><td>{LINKS_HTML}<td>{TITLE_HTML}{ARTICLE_HTML}<tr><td>Imprint</table><button>Send</button></form>",
        f'{LINKS_HTML}<div>{TITLE_HTML}<p hidden>No</p>{ARTICLE_HTML}<form>{NOTICE_HTML}</form><div style="display: none">{COMMENTS_HTML}',
        f"<head><title>No</title><style>p{{}}</style><script>'</p>'</script></head>{TITLE_HTML}<!-- no -->{ARTICLE_HTML}",
        f"{LINKS_HTML}<div>{TITLE_HTML}{'<br><br>'.join(PARAGRAPHS)}</div>{NOTICE_HTML}",
        f"{LINKS_HTML}<div>{TITLE_HTML}<p><b>{'<p>'.join(PARAGRAPHS)}</div></span></div>",
        f'{LINKS_HTML}<div><div class="post-header">{TITLE_HTML}</div><div class="post-body">{ARTICLE_HTML}</div></div>{NOTICE_HTML}',
    ],
    ids=range(11),
)
def test_extracts_article_from_each_layout(page):
    assert extract_main_text(page) == " ".join(["Title", *PARAGRAPHS])


def test_extracts_article_split_across_containers():
    containers = NOTICE_HTML.join(
        f'<div class="text">{ARTICLE_HTML}</div>' for _ in range(2)
    )
    assert extract_main_text(LINKS_HTML + containers) == " ".join(PARAGRAPHS * 2)


@pytest.mark.parametrize("box", ["div", "main"])
def test_prefers_denser_article_over_teaser_cards(box):
    cards = (
        f'<article><h2><a href="/x">Another page</a></h2><p>{make_random_text(5, 15)}</p></article>'
        * 4
    )
    assert extract_main_text(
        f"{LINKS_HTML}<div>{TITLE_HTML}{ARTICLE_HTML}</div><{box}>{cards}</{box}>"
    ) == " ".join(["Title", *PARAGRAPHS])


@pytest.mark.parametrize(
    "part",
    [
        f"<article>{ARTICLE_HTML}</article>",
        f"<div><article>{ARTICLE_HTML}</article></div>",
    ],
    ids=[0, 1],
)
def test_extracts_text_split_across_article_elements(part):
    page = f"{LINKS_HTML}<main>{TITLE_HTML}{part * 3}<article>{LINKS_HTML}</article></main>"
    assert extract_main_text(page) == " ".join(["Title", *PARAGRAPHS * 3])


def test_inline_markup_entities_and_whitespace():
    page = '<p>\n un<b>bro</b>ken &amp;amp; caf&eacute;&#33;\t<a href="/">link</a>, 1 &lt; 2 </p><ul><li>a<li>b</ul>'
    assert extract_main_text(page) == "unbroken &amp; café! link, 1 < 2 a b"


def test_malformed_and_very_large_pages():
    assert extract_main_text("<div>" * 20_000 + "deep") == "deep"
    assert extract_main_text("<p>a<![oddity]>b &#" + "9" * 5_000 + ";") == "ab \ufffd"
    assert len(extract_main_text("<p>word</p>" * 50_000).split()) == 50_000


def test_extracts_articles_from_sample_pages(spark):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    texts = map(extract_article_text, read_sample_column("pages", "html", "sf0.1"))
    actual_df = page_texts(spark, get_sample_warehouse_path("sf0.1")).select(
        "text", "n_chars"
    )
    assert_rows_equal(actual_df, [(text, len(text)) for text in texts])


def test_edge_case_rows(spark):
    rows = [(None, 1), ("", 1), (f"<nav>{LINKS_HTML}</nav>", 1), ("x", 1), ("x", None)]
    pages_df = create_df(spark, "html string, text int", rows)
    assert_rows_equal(
        with_main_text(with_conflicting_columns(pages_df)).select("text"),
        zip(["", "", "", "x", "x"]),
    )
    assert with_main_text(pages_df.limit(0)).count() == 0

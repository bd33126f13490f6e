"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm.html_text import extract_main_text, extract_pages
from tests.llm.corpus import as_multiset, generate_prose, read_table_rows
from tests.support import make_df

FIRST, SECOND, THIRD, REMARK = (generate_prose(seed, 60) for seed in range(4))
BODY = (
    f"<p>{FIRST}</p><p>Short.</p><h2>Part</h2><p>{SECOND}</p><p>{THIRD}</p><p>End.</p>"
)
ARTICLE = f"<h1>Title</h1>{BODY}"
COMMENT = f'<div class="q5"><a href="/ann">Ann</a><p>{REMARK}</p></div>'
EXPECTED_TEXT = f"Title\n{FIRST}\nShort.\nPart\n{SECOND}\n{THIRD}\nEnd."
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article></main>"
    f"<aside><p>{REMARK}</p></aside><footer>{REMARK}</footer>",
    "named": f'<div class="cookie-banner">{REMARK}</div><div id="text">{ARTICLE}</div>'
    f'<div id="readerComments">{f"<p>{REMARK}</p>" * 9}</div>',
    "unnamed": f"<div>{MENU}</div><div>Buy our things today.</div><div><div>{ARTICLE}</div><div>{MENU}</div></div>"
    "<div><div><b>Ann</b> <i>says</i></div><div>Nice one, thanks.</div></div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>All rights reserved.</table>",
    "furniture inside": f'<article>{ARTICLE}<div class="ad">{REMARK}</div><form><p>Sign up<button>Go</button></form>'
    f'{MENU}<p hidden>Unseen</p><script>let t = "</p>";</script><section id="comments">{REMARK}</section></article>',
    "meaningless names": f'<div class="q1"><p>{REMARK}</p></div><div class="q2"><div class="q3">{ARTICLE}</div>'
    f'<div class="q4"><h3>Replies</h3>{COMMENT * 12}</div></div><div class="q7"><p>{REMARK}</p>{MENU}</div>',
    "title apart": f'<div><div><h1>Title</h1><div>By Ann</div></div><div class="q2">{BODY}</div>{COMMENT}</div>',
    "in sections": f"{MENU}<div><section>{ARTICLE.replace('<h2>', '</section><div>Buy now!</div><section><h2>')}"
    "</section></div><div>All rights reserved.</div>",
    "a div per paragraph": f"<div>{MENU}</div><div>{ARTICLE.replace('p>', 'div>')}</div><div>Goodbye</div>",
    "with its own header": f"<article><header><h1>Title</h1><p>By Ann</p></header><div>{BODY}</div></article>",
    "bare columns": f'<div id="header"><h1>Site</h1></div><div>{ARTICLE}</div><div><p>{REMARK}</p></div>',
    "misleading name without main": f'<div class="post has-comments">{ARTICLE}</div><div>All rights reserved.</div>',
    "nested replies": f"<article>{ARTICLE}<section>{f'<article><p>{REMARK}</article>' * 5}</section></article>",
    "wrapped in a form": f"<form><div>{MENU}</div><div>{ARTICLE}</div></form>",
    "misleading name": f'<div class="has-sidebar"><main>{ARTICLE}</main><aside>{REMARK}</aside></div>Fin',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(page) == EXPECTED_TEXT


OPENING = f"<h1>Title</h1><p>{FIRST}</p>"
REST = BODY.removeprefix(f"<p>{FIRST}</p>")
ADVERT = "<div class=ad>Buy</div>"

SPLIT_LAYOUTS = {
    "by an advert": f"<div class=text>{OPENING}</div>{ADVERT}<div class=text>{REST}</div>",
    "without names": f"<div>{OPENING}</div>{ADVERT}<div>{REST}</div>",
    "summary apart": f"<div class=top>{OPENING}</div><div class=text>{REST}</div>",
    "in wrappers": f"<div class=top><div>{OPENING}</div></div><div class=text><div>{REST}</div></div>",
    "a div per paragraph": f"<div class=top>{OPENING}</div><div class=text>{REST.replace('p>', 'div>')}</div>",
    "table rows": f"<table><tr><td>{OPENING}<tr><td>{ADVERT}<tr><td>{REST}</table>",
    "short last part": f"<div class=text>{ARTICLE.replace('<p>End', f'</div>{ADVERT}<div class=text><p>End')}</div>",
    "between a notice and comments": f"<div class=q1><p>{REMARK}</p></div><div class=top>{OPENING}</div>"
    f"<div class=text>{REST}</div><div class=q4><h3>Replies</h3>{COMMENT * 3}</div>",
}


@pytest.mark.parametrize("wrapper", ["body", "div", "main"])
@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_across_containers(layout, wrapper):
    assert (
        extract_main_text(f"<{wrapper}>{SPLIT_LAYOUTS[layout]}</{wrapper}>")
        == EXPECTED_TEXT
    )


def test_callout_between_article_parts_is_not_treated_as_comment():
    callout = f"<div class=fact><div>Note</div><p>{REMARK}</p></div>"
    page = f"<div class=text>{OPENING}</div>{callout}<div class=text>{REST}</div>"
    assert {FIRST, REMARK, SECOND, THIRD} <= set(extract_main_text(page).split("\n"))


@pytest.mark.parametrize("summary", ["In short.", FIRST], ids=["short", "long"])
@pytest.mark.parametrize("size", [1, 8, 30])
def test_keeps_summary_and_body_regardless_of_length(summary, size):
    paragraphs = [generate_prose(10 + i, 60) for i in range(size)]
    page = f"<div class=top><h1>Title</h1><p>{summary}</p></div><div class=text><p>{'<p>'.join(paragraphs)}</div>"
    assert extract_main_text(page).split("\n") == ["Title", summary, *paragraphs]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_semantic_tag_bounds_article_only_if_it_matches_content_cluster(tag):
    page_with_body_outside_tag = (
        f"<{tag}><h1>Title</h1><p>In short.</p></{tag}><div class=text>{BODY}</div>"
    )
    assert extract_main_text(page_with_body_outside_tag) == EXPECTED_TEXT.replace(
        "Title", "Title\nIn short."
    )
    assert (
        extract_main_text(
            f"<{tag}>{ARTICLE}</{tag}><div class=q7><p>{REMARK}</p></div>"
        )
        == EXPECTED_TEXT
    )
    assert (
        extract_main_text(f"<{tag}>{OPENING}</{tag}><div class=q4>{COMMENT * 12}</div>")
        == f"Title\n{FIRST}"
    )


def test_prefers_short_article_over_long_comment():
    page = f"<div><h1>Title</h1><p>{FIRST[:99]}.</p></div><div><p>{REMARK} {REMARK}</p></div>"
    assert extract_main_text(page) == f"Title\n{FIRST[:99]}."


def test_decodes_entities_and_merges_inline_markup():
    page = "<p> caf&eacute;\n &amp;\t<b>t</b>ea &#x1F600; <a href=x>and a link</a> &lt;p&gt; in it<p><b>open<br>next"
    assert extract_main_text(page) == "café & tea 😀 and a link <p> in it\nopen\nnext"


HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <b> </b> <li> <td> <tr> <br> <svg> </svg> <nav> <h1> <!-- <![x <? < &# &#9 ab"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())))
def test_malformed_html_does_not_raise(fragments):
    assert all(
        line == line.strip()
        for line in extract_main_text("".join(fragments)).split("\n")
    )


def test_extracts_dataset_and_edge_case_pages(spark, data_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    dataset_rows = read_table_rows(data_dir, "pages", "page_id", "url", "html")
    edge_cases = {
        None: "",
        "": "",
        MENU: "",
        "<div>" * 50_000 + "deep": "deep",
        "bare text": "bare text",
    }
    edge_cases[f"&#{'9' * 5_000};"] = "\N{REPLACEMENT CHARACTER}"
    rows = [*dataset_rows, *((None, None, page) for page in [*edge_cases, *edge_cases])]
    pages_df = make_df(spark, rows, "page_id long, url string, html string")
    expected = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in dataset_rows
    ]
    assert as_multiset(extract_pages(pages_df)) == as_multiset(
        [*expected, *[(None, None, text) for text in edge_cases.values()] * 2]
    )

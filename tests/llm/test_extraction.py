"""Tests for wrapper inference and article text extraction. All pages are synthetic."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflists.llm import queries
from shelflists.llm.extraction import extract_main_text, infer_wrappers
from shelflists.llm.main_text import extract_article_text
from shelflists.llm.markup import TEXT, parse
from shelflists.llm.wrappers import (
    MAX_TERMS,
    Term,
    generalise,
    trim_wrapper,
    build_wrapper,
)
from tests.llm.support import collect_by_id, prose
from tests.support import collect_multiset, create_df

PAGES_SCHEMA = "page_id long, url string, html string"
TOKENS = "<p> </p> <div> </div> <h2> </h2> <li> </li> x".split()

TEMPLATES = {
    "tags": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>{title}</header>"
    "{body}<aside>{advert}</aside><footer>{advert}</footer></article>"
    "<section id=comments>{comments}</section></main><form><p>{advert}</p></form>",
    "names": "<div class='page has-sidebar'><div id=topMenu>{menu}</div><div class=post-{n}>{title}"
    "<div class=ad-slot>{advert}</div>{body}</div><div class=sidebar>{advert}</div>"
    "<div class=commentList>{comments}</div></div><div class=cookie-notice>{notice}</div>",
    "opaque": "<div class=aa>{menu}</div><div class=bb>{notice}</div><div class=cc>"
    "<div class=dd>{title}{body}<div class=ee>{notice}</div><div class=ff>{menu}</div></div>"
    "<div class=gg>{advert}</div><div class=hh>{comments}</div></div><div class=ii>{notice}</div>",
    "bare": "<div>{menu}</div><div><p>{notice}</p></div><div>{title}{body}</div>"
    "<div><p>{advert}</p></div><div>{comments}</div>",
    "table": "<form><table><tr><td class=l>{menu}<td class=m>{title}{body}<td class=r>{notice}"
    "<tr><td>{notice}</table></form>",
    "apart": "<div class=t>{title}</div><div class=k>{menu}</div><div class=b>{body}</div>"
    "<div class=z>{notice}</div>",
    "inside": "<div class=a>{title}{body}<div class=b>{comments}</div></div><div>{advert}</div>",
    "flat": "<div class=k>{menu}</div>{title}{body}<div class=z>{notice}</div>",
}


def make_page(template, page_number):
    """Return a page's HTML and article text. Every fifth article is much shorter than the boilerplate."""
    rng = random.Random(page_number)
    n_paragraphs, n_words = (rng.randint(2, 8), 60) if page_number % 5 else (1, 4)
    blocks = [prose(rng.random(), size) for size in [5] + [n_words] * n_paragraphs]
    links = (
        f"<li><a href='/{i}'>{prose(rng.random(), 2)}</a>"
        for i in range(page_number % 4 + 3)
    )
    comments = (
        f"<div><p><b>{prose(rng.random(), 1)}</b><div>{prose(rng.random(), 50)}</div></div>"
        for _ in range(rng.randint(0, 9))
    )
    page = TEMPLATES[template].format(
        n=page_number,
        title=f"<h1>{blocks[0]}</h1>",
        body="".join(
            f"<p>{block}" + rng.choice(["</p>", "\n"]) for block in blocks[1:]
        ),
        menu=f"<ul>{''.join(links)}</ul>",
        advert=prose(rng.random(), 15),
        notice=prose(0, 300),
        comments="".join(comments),
    )
    return f"<html><head><title>{page_number}</title></head><body>{page}", "\n".join(
        blocks
    )


def infer_wrapper(pages):
    return trim_wrapper(
        reduce(generalise, (build_wrapper(parse(page)) for page in pages))
    )


def extract_single_page(page):
    return extract_article_text(parse(page), infer_wrapper([page]))


def stream(element):
    inner = "".join(map(stream, element.children))
    return "#" if element.tag == TEXT else f"<{element.label}>{inner}</>"


def test_mismatches_become_slots_optionals_and_repeated_groups():
    wrapper = infer_wrapper(
        [
            "<h2>Books</h2><dl><dt>a<dd>b</dl>",
            "<h2>Books</h2><p>new<dl><dt>c<dd>d<dt>e<dd>f</dl>",
        ]
    )
    assert (
        wrapper.pattern() == "<html><h2>#</>(?:<p>#</>)?<dl>(?:<dt>#</><dd>#</>)+</></>"
    )
    heading, _, definition_list = wrapper.terms
    assert (
        heading.terms[0].is_constant
        and not definition_list.terms[0].terms[0].is_constant
    )
    assert Term.loads(wrapper.dumps()) == wrapper


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(TOKENS), max_size=12), min_size=2, max_size=5))
def test_merged_wrappers_match_all_source_pages(token_lists):
    pages = ["".join(tokens) for tokens in token_lists]
    pattern = generalise(
        infer_wrapper(pages[::2]), infer_wrapper(pages[1::2])
    ).pattern()
    assert "|" not in pattern and all(
        re.fullmatch(pattern, stream(parse(page))) for page in pages
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_articles_from_each_template(template):
    pages, articles = zip(*(make_page(template, n) for n in range(20)), strict=True)
    wrapper = infer_wrapper(pages)
    assert (
        tuple(extract_article_text(parse(page), wrapper) for page in pages) == articles
    )


def test_page_without_article_returns_empty_text():
    boilerplate = [f"<div class=x>{prose(n, 9)}</div>" for n in range(6)]
    pages = [
        f"{page}<div class=y><p>{prose(page, 99)}</div>" for page in boilerplate[1:]
    ] + boilerplate[:1]
    assert extract_article_text(parse(pages[-1]), infer_wrapper(pages)) == ""


def test_extracts_article_duplicated_on_every_page_of_a_host():
    article = "<div class=x><h1>T</h1><p class=y>Same.</div>"
    pages = [f"<div class=ad>{n}</div>{article}" for n in range(9)]
    assert extract_article_text(parse(pages[0]), infer_wrapper(pages)) == "T\nSame."


def test_extracts_text_when_structure_exceeds_wrapper_size_limit():
    class_names = [prose(n, 6).replace(" ", "") for n in range(300)]
    lists_html = "".join(f"<ul class={name}><li>item</ul>" for name in class_names[:30])
    pages = [
        f"<article class={name}><p>{name}</p>{lists_html}</article>"
        for name in class_names
    ]
    wrapper = infer_wrapper(pages)
    assert wrapper.size() <= MAX_TERMS
    assert all(
        extract_article_text(parse(page), wrapper) == extract_single_page(page) != ""
        for page in pages[::10]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600; \n\t c</p>", "a &lt; b é\U0001f600 c"),
        ("<P>un<B>broken</B> <a href='a>b'>link</a><BR>next", "unbroken link\nnext"),
        ("<p>a<script>x='</p>'</script><!-- <p>no -->b<style>p{}</style>", "ab"),
        ("<p>1 < 2 <p hidden>no<p style='display: none'>no<p>cut <a hre", "1 < 2\ncut"),
        ("<p>text<script>never closed", "text"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("just text", "just text"),
        ("<nav>only a menu</nav>", ""),
        (
            "<div>A long first one.</div><h2>Then</h2><div>b</div>",
            "A long first one.\nThen\nb",
        ),
    ],
    ids=range(10),
)
def test_handles_edge_case_markup(page, text):
    assert extract_single_page(page) == text


def test_host_wrappers_are_inferred_across_partitions_and_reusable(spark, at_scale):
    samples = [(name, *make_page(name, n)) for name in TEMPLATES for n in range(12)]
    rows = [
        (i, f"https://{name}.example.org/{i}", page)
        for i, (name, page, _) in enumerate(samples)
    ]
    pages = create_df(spark, rows, PAGES_SCHEMA).repartition(9)
    wrappers = infer_wrappers(pages.filter("page_id % 12 > 0"))
    result = collect_by_id(extract_main_text(pages, wrappers), "page_id")
    assert [result[i].text for i in range(len(samples))] == [
        article for *_, article in samples
    ]


def test_sample_page_text_matches_article_element(spark, data_dir):
    result = collect_by_id(queries.page_texts(spark, data_dir), "page_id")
    for page in queries.read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected = "\n".join(filter(None, blocks))
        assert result[page.page_id] == (page.page_id, page.url, expected, len(expected))


def test_handles_nulls_long_pages_duplicates_column_collisions_and_empty_input(spark):
    long_text = prose(1, 400_000)
    rows = [
        (None, None, None),
        (1, "no url", "<p>a"),
        (3, "http://h/", ""),
        (4, "//h", long_text),
    ]
    rows += [(2, "http://user@H:80/x", "<p>b")] * 2
    schema = f"{PAGES_SCHEMA}, text string, host string"
    pages = create_df(spark, [(*row, "old", "old") for row in rows], schema)
    assert collect_multiset(
        extract_main_text(pages), "page_id", "host", "text", "n_chars"
    ) == {
        (None, "old", "", 0): 1,
        (1, "old", "a", 1): 1,
        (2, "old", "b", 1): 2,
        (3, "old", "", 0): 1,
        (4, "old", long_text, len(long_text)): 1,
    }
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).collect() == []

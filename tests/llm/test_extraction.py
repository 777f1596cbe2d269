"""Test main text extraction from pages with and without semantic markup. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.samples import create_df, generate_text, with_conflicting_columns
from tests.samples import read_rows
from wordtide.llm import queries
from wordtide.llm.dom import outline
from wordtide.llm.extraction import extract_main_text
from wordtide.llm.wrappers import Slot, Wrapper, count_matching_nodes

# No tag or class name in this layout identifies the article.
NON_SEMANTIC_LAYOUT = """
<html><body><div class=a1>The Daily Tide</div><div class=b2><a href=/>{other}</a> <a href=/x>News</a></div>
<div class=c3><div class=d4><h1>{title}</h1>{paragraphs}<p>Subscribe for more stories.</p></div>
<div class=e5><p>{other}</p></div></div>{extra}<div class=f6>Printed on recycled pixels.</div></body></html>"""

SEMANTIC_LAYOUT = """
<header><h1>{other}</h1></header><div id=cookieBar>{other}</div><div class="page has-sidebar"><main><article>
<header><h1>{title}</h1></header>{paragraphs}<div class=ad-slot>{other}</div><footer>{other}</footer></article>
<section id=comments><article><p>{other} {other}</p></article></section></main><aside>{other}</aside></div>{extra}
<form><label>{other}</label><button>Send</button></form>"""

# A table-based layout whose unlabeled comment section is longer than the article above it.
TABLE_LAYOUT = """
<table><tr><td colspan=2>The Daily Tide<tr><td><a href=/>Home</a><td><h1>{title}</h1>{paragraphs}<td>{other}
<tr><td>{extra}<div class=k9><p>{remarks}</div></table>"""


def generate_site(layout, num_pages, seed=0):
    """Return an ``(html, article_text)`` pair for each generated page."""
    rng, pages = random.Random(seed), []
    for _ in range(num_pages):
        title, *body = (generate_text(rng, 30) for _ in range(rng.randrange(2, 7)))
        parts = {
            "paragraphs": "".join(f"<p>{text}</p>" for text in body),
            "extra": rng.choice(["", "<hr><div></div>"]),
        }
        source = layout.format(
            title=title,
            other=generate_text(rng, 8),
            remarks=generate_text(rng, 110),
            **parts,
        )
        pages.append((source, "\n".join([title, *body])))
    return pages


def extract_texts(*sources):
    pages = [outline(source) for source in sources]
    wrapper = Wrapper(pages)
    return [wrapper.main_text(*page) for page in pages]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark, rows, page_id="int64", url="string", html="string"
        ).repartition(3)
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a  &amp;amp;\n&#x1F600;&nbsp;<b>b</b>c<br>d </p>",
            "a &amp; \U0001f600 bc d",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><p><b>one<p>two",
            "one\ntwo",
        ),
        ("<div>before<p>inside</p>after<hr>last</div>", "before\ninside\nafter\nlast"),
        (
            "<p>x</p><ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            "x\na\nb\nc\nd\ne\nf",
        ),
        (
            "<p>seen<span hidden>no<b>no</b></span> too</p><div style='display: none'><div>no</div>no</div>",
            "seen too",
        ),
        (
            "<p>same</p><p>same</p><p>see <a href=x>a link</a> here</p>",
            "same\nsame\nsee a link here",
        ),
        (
            "<form><h1>title</h1><p>a page inside a form</p></form>",
            "title\na page inside a form",
        ),
        (
            "<div class='body has-comments'>one<br>line<br> <br>next</div>",
            "one line\nnext",
        ),
        ("<nav>menu</nav><article></article><div>elsewhere</div>", ""),
        ("<![odd]><p>a &#" + "9" * 5000 + ";</i></div>", "a \ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(source, text):
    assert extract_texts(source) == [text]


@pytest.mark.parametrize(
    ("layout", "pages"),
    [
        (SEMANTIC_LAYOUT, 1),
        (SEMANTIC_LAYOUT, 9),
        (NON_SEMANTIC_LAYOUT, 4),
        (NON_SEMANTIC_LAYOUT, 30),
        (TABLE_LAYOUT, 30),
    ],
    ids=range(5),
)
def test_extracts_articles_from_site(layout, pages):
    sources, articles = zip(*generate_site(layout, pages), strict=True)
    assert extract_texts(*sources) == list(articles)


def test_unlabeled_boilerplate_is_not_detected_from_single_page():
    assert "Subscribe" in extract_texts(generate_site(NON_SEMANTIC_LAYOUT, 1)[0][0])[0]


def test_duplicate_articles_and_coincidental_overlap_are_not_boilerplate():
    duplicates = [
        f"<div>advert {i}</div><article><p>the story</p></article>" for i in range(9)
    ]
    assert extract_texts(*duplicates) == ["the story"] * 9
    assert extract_texts("<p>shared</p><p>one</p>", "<p>shared</p><p>two</p>") == [
        "shared\none",
        "shared\ntwo",
    ]


def test_tree_matching_respects_sibling_order_and_depth():
    def node(tag, *children):
        return (tag, "", ""), children

    def build_slot(label, children):
        return Slot(label, children=[build_slot(*child) for child in children])

    tree = build_slot(*node("r", node("a", node("x"), node("y")), node("b"), node("c")))
    assert (
        count_matching_nodes(
            tree, node("r", node("b"), node("a", node("x"), node("y")), node("c"))
        )
        == 5
    )
    assert count_matching_nodes(tree, node("r", node("x"), node("y"))) == 1
    assert count_matching_nodes(tree, node("other", node("b"))) == 0


HTML_FRAGMENTS = "<div>|</div>|<p>|</p>|<li>|<td>|<table>|<h1>|</h2>|<article>|<main>|<a href>".split(
    "|"
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*HTML_FRAGMENTS, "<nav>", "<svg/>", "<![", "<", "&#", "one ", "two "]
            )
        ),
        min_size=1,
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(pages):
    for text in filter(None, extract_texts(*map("".join, pages))):
        assert all(line and line == " ".join(line.split()) for line in text.split("\n"))


def test_handles_skewed_hosts_and_edge_case_rows(spark, as_if_large):
    urls = ["https://Big.example.org/a", "http://guest@big.example.org:80?b"]
    pages = [
        (i, urls[i % 2], *page)
        for i, page in enumerate(generate_site(NON_SEMANTIC_LAYOUT, 120))
    ]
    pages += [
        (200 + i, "//small.example.org", *page)
        for i, page in enumerate(generate_site(SEMANTIC_LAYOUT, 2))
    ]
    pages += [
        (300 + i, None, f"<p>unrelated</p><p>{i}</p>", f"unrelated\n{i}")
        for i in range(6)
    ]
    pages += [(None, urls[0], None, ""), (None, "", "", ""), pages[0], pages[0]]
    pages.append(
        (
            400,
            "https://long.example.org",
            "<p>line</p>" * 30_000,
            "\n".join(["line"] * 30_000),
        )
    )
    result = extract_main_text(
        create_pages_df(spark, [page[:3] for page in pages]), group_pages=30
    )
    assert_rows_equal(result, [(page_id, url, text) for page_id, url, _, text in pages])


@pytest.mark.parametrize("group_pages", [1, 7, 1000])
def test_rare_layout_extraction_is_independent_of_group_size(spark, group_pages):
    rare_layout = "<article><h1>{title}</h1>{paragraphs}<div class=box><p>Prices may change.</p></div></article>{extra}"
    site = generate_site(NON_SEMANTIC_LAYOUT, 240) + generate_site(
        rare_layout, 3, seed=1
    )
    pages = [(i, "https://example.org", *page) for i, page in enumerate(site)]
    result = extract_main_text(
        create_pages_df(spark, [page[:3] for page in pages]), group_pages
    )
    assert_rows_equal(result, [(page_id, url, text) for page_id, url, _, text in pages])


def test_aggregated_group_counts_match_single_wrapper_per_host(spark):
    hosts = [
        [source for source, _ in generate_site(layout, 12)]
        for layout in (SEMANTIC_LAYOUT, NON_SEMANTIC_LAYOUT, TABLE_LAYOUT)
    ]
    hosts += [[f"<p>shared</p><p>{n}</p>" for n in range(size)] for size in (3, 4)]
    hosts += [
        [f"<p>{'often' if n < num_repeats else -n}</p><p>{n}</p>" for n in range(10)]
        for num_repeats in (7, 8)
    ]
    hosts.append(
        [f"<div>advert {n}</div><article><p>the story</p></article>" for n in range(9)]
        * 2
    )
    pages = [
        (None, f"//host{host_index}.example.org", *page)
        for host_index, sources in enumerate(hosts)
        for page in zip(sources, extract_texts(*sources), strict=True)
    ]
    result = extract_main_text(
        create_pages_df(spark, [page[:3] for page in pages]), group_pages=2
    )
    assert_rows_equal(result, [(page_id, url, text) for page_id, url, _, text in pages])


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize("tables_fixture", ["small_tables", "medium_tables"])
def test_extracts_articles_from_stored_pages(spark, request, tables_fixture):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    data_dir = request.getfixturevalue(tables_fixture)
    assert_rows_equal(
        queries.html_extraction(spark, data_dir),
        map(build_expected_row, read_rows(data_dir, "pages")),
    )


def test_long_pages_with_alternating_containers_have_bounded_fanout_and_preserve_text():
    def generate_qa_blocks(page):
        return [
            (css_class, f"{css_class} {page} {turn}")
            for turn in range(3000 + page)
            for css_class in ("question", "answer")
        ]

    def render_html(blocks):
        return "<article>" + "".join(
            f"<div class={css_class}>{text}</div>" for css_class, text in blocks
        )

    pages = [outline(render_html(generate_qa_blocks(page))) for page in range(3)]
    assert all(len(children) < 20 for (_, ((_, children),)), _ in pages)
    wrapper = Wrapper(pages)
    for i, page in enumerate(pages):
        assert wrapper.main_text(*page).split("\n") == [
            text for _, text in generate_qa_blocks(i)
        ]


def test_preserves_all_repeated_sibling_articles():
    page = outline(
        "".join(
            f"<article><p>Update {n}</p></article><div class=ad>Buy {n}</div>"
            for n in range(30)
        )
    )
    assert Wrapper([page]).main_text(*page).split("\n") == [
        f"Update {n}" for n in range(30)
    ]

"""Tests for main text extraction. All sites and pages are synthetic, and some markup is intentionally malformed."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlex.llm import frames
from starlex.llm.page_blocks import ParsedPage
from starlex.llm.site_templates import TemplateSettings, extract_main_text
from starlex.runtime import create_small_df
from tests.llm.corpus import sort_rows, generate_text

SCHEMA = "page_id long, url string, html string, site string, text string, `a.b` string"

PAGES = {
    "<p>a &amp; b&#233;&#x41;&lt;p&gt; &unknown; 1 < 2</p>": [
        "a & béA<p> &unknown; 1 < 2"
    ],
    "<P> one\n\t<B>tw</b>o<br>three&nbsp; <p><b>open<br><p>next": [
        "one two three",
        "open",
        "next",
    ],
    '<title>t</title><script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no -->yes': [
        "yes"
    ],
    '<p title="a > b">in</p>loose<div>deep<p>er</p>tail</div>': [
        "in",
        "loose",
        "deep",
        "er",
        "tail",
    ],
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>": list(
        "abcdef"
    ),
    "<header>no</header><nav>no</nav><aside>no</aside><form>no</form><p>yes</p><footer>no": [
        "yes"
    ],
    '<div class="x cookie-notice">no</div><div id=sideBar role=complementary>no</div><p hidden>no<p>yes': [
        "yes"
    ],
    '<div class="has-sidebar shadow"><h2 id="comments">a</h2>b<span class="ad"><span>no</span>no</span>c': [
        "a",
        "bc",
    ],
    "no<article><header><h1>a</h1></header>b<section id=comments><article>no</article></section></article>": [
        "a",
        "b",
    ],
    "<form><nav>no</nav><main><p>the text</p><article>more</article></main></form>no": [
        "the text",
        "more",
    ],
    "<article class=comments-open>yes</article>": ["yes"],
    "<article>yes</article><article class=comment>no</article>": ["yes"],
    "<nav>never closed<article>yes</article>": ["yes"],
    '<p>a<svg/>b<svg width="1"/>c</i></div>d<a href="never closed': ["abc", "d"],
    "&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;": ["�A"],
    "<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a " * 50_000: ["deep"],
}


def create_pages_df(spark, rows):
    return create_small_df(
        spark, [(*row, "site", "text", "a.b") for row in rows], SCHEMA
    ).repartition(3)


def build_plain_page(site, blocks):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    content = "".join(f"<p>{html.escape(block)}</p>" for block in blocks)
    return f"<div><ul><li><a>Home</a><li><a>About {site}</a></ul></div><div>{content}</div><div>Made by {site}</div>"


def build_article_html(blocks):
    return "<article>{}</article>".format("".join(f"<p>{block}" for block in blocks))


def collect_main_text(spark, rows, options=TemplateSettings()):
    return sort_rows(
        extract_main_text(create_pages_df(spark, rows), options)
        .select("page_id", "text")
        .collect()
    )


@pytest.mark.parametrize("markup", PAGES, ids=range(len(PAGES)))
def test_parses_page_into_text_blocks(markup):
    assert ParsedPage(markup).texts == PAGES[markup]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-=\"' a&#;",
                "<p>",
                "</p>",
                "<li>",
                "<tr>",
                "<b",
                "<nav>",
                "<main>",
                "script",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    page = ParsedPage("".join(fragments))
    assert len(page.texts) == len(page.subtrees) and all(
        text and text == " ".join(text.split()) for text in page.texts
    )


def test_subtree_fingerprint_depends_only_on_tags_and_text():
    fingerprints = ParsedPage('<div id="1">a<p>b <i>c</i></p></div>').subtrees
    assert ParsedPage('<section><DIV id="2"> a <p>b\nc</div>').subtrees == fingerprints
    assert not set(ParsedPage("<div>a<h1>b c</h1></div>").subtrees) & set(fingerprints)


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_removes_only_per_site_boilerplate(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    sites = ["hot"] * 40 + ["one", "two"] * 5
    contents = [
        [generate_text(page_id, 20), f"{page_id} < é & more"]
        for page_id in range(len(sites))
    ]
    contents[:20] = [contents[0]] * 20
    contents[-1].append("Made by one")
    rows = [
        (
            page_id,
            f"http://{site.upper() if page_id % 3 else site}.example/{page_id}",
            build_plain_page(site, blocks),
        )
        for page_id, (site, blocks) in enumerate(zip(sites, contents, strict=True))
    ]
    assert collect_main_text(spark, rows) == sort_rows(
        enumerate(map("\n\n".join, contents))
    )


def test_template_thresholds_are_inclusive(spark):
    rows = [
        (
            n,
            "http://a.example/",
            f"<p>{n}" + "<p>four" * (n < 4) + "<p>three" * 2 * (n < 3),
        )
        for n in range(10)
    ]
    expected = sort_rows((n, f"{n}" + "\n\nthree" * 2 * (n < 3)) for n in range(10))
    assert (
        collect_main_text(spark, rows, TemplateSettings(least_pages=2, percent=40))
        == expected
    )
    assert (
        collect_main_text(spark, rows, TemplateSettings(least_pages=4, percent=1))
        == expected
    )


def test_removes_article_boilerplate_but_keeps_common_lines_and_near_duplicates(spark):
    news = [
        [generate_text(i, 30), *["A much quoted line."] * (i % 2)] for i in range(12)
    ]
    drafts = [[generate_text("draft", 30), f"Version {i}"] for i in range(8)]
    rows = [
        (page_id, "http://news.example/", build_article_html([*blocks, "Follow us!"]))
        for page_id, blocks in enumerate(news)
    ]
    rows += [
        (page_id, "http://drafts.example/", build_article_html(blocks))
        for page_id, blocks in enumerate(drafts, len(news))
    ]
    assert collect_main_text(spark, rows) == sort_rows(
        enumerate(map("\n\n".join, news + drafts))
    )


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    long_text = generate_text("long", 60_000)
    rows = [
        (1, "http://a.example/", None),
        (None, None, ""),
        *[(2, "http://a.example/", f"<p>{long_text}")] * 2,
    ]
    rows += [
        (3, url, f"<p>same<p>{i}") for i, url in enumerate([None, "", "no host"] * 2)
    ]
    expected = [
        (1, ""),
        (None, ""),
        (2, long_text),
        (2, long_text),
        *((3, f"same\n\n{i}") for i in range(6)),
    ]
    result_df = extract_main_text(create_pages_df(spark, rows))
    assert sort_rows(result_df.drop("url").collect()) == sort_rows(
        (page_id, "site", "a.b", text, 0) for page_id, text in expected
    )
    assert collect_main_text(spark, []) == []

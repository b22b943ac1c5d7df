from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm import queries
from costloom.llm.html_text import find_dense_blocks, extract_main_text, main_text
from tests.llm.support import TextGenerator
from tests.support.compare import assert_rows_equal, collect_rows

FIRST, SECOND, NOISE = (TextGenerator(seed).text(40) for seed in range(3))


def test_dense_blocks_span_from_density_rise_to_drop():
    weights = [9, 0, 0, 0, 12, 300, 0, 0, 4, 0, 0, 0, 60, 0, 0, 0, 200]
    assert list(find_dense_blocks(weights, 3)) == [slice(4, 9), slice(16, 17)]
    assert list(find_dense_blocks([0, 0], 3)) == []


def test_text_density_finds_article_without_semantic_markup():
    links = "".join(f'<li><a href="/{n}">{NOISE[:60]}</a>' for n in range(20))
    page = f"""
        <div><div>Welcome to our site</div></div><div><div><ul>{links}</ul></div></div>
        <div><div><h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</div></div>
        <div><div>All content is ours, since long ago</div></div>"""
    assert main_text(page) == f"Title\n{FIRST}\nShort.\n{SECOND}"


def test_removes_boilerplate_regardless_of_length():
    page = f"""<!DOCTYPE html><html><head><title>{NOISE}</title><style>p {{}}</style></head>
        <body class="sidebar-left"><header>{NOISE}</header><div id=cookie-notice>{NOISE}</div>
        <div class="has-sidebar"><aside><p>{NOISE}</aside><article><header><h1>Title</h1></header>
        <p>{FIRST}</p><div class='ad'><div>{NOISE}</div></div><script>a = "</p>{NOISE}"</script>
        <!-- <p>{NOISE} --><p hidden>{NOISE}<p title="a > b">{SECOND}<form>{NOISE}</form>
        <section class="comments"><article>{NOISE * 9}</article></section></article></div>
        <footer>{NOISE}"""
    assert main_text(page) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="content-sidebar-wrap"><article>',
        "<form><div><article>",
        '<article class="post comments-open">',
    ],
)
def test_keeps_article_with_sole_headline_regardless_of_wrapper(opening):
    page = f"""<nav>{NOISE}</nav>{opening}<header><h1>Title</h1></header><p>{FIRST}
        <div class="ad">{NOISE}</div><p>{SECOND}</article><div class="sidebar">{NOISE}</div>"""
    assert main_text(page) == f"Title\n{FIRST}\n{SECOND}"


def test_removes_sidebar_teaser_with_its_own_headline():
    teaser = (
        f'<div class="sidebar"><article><h1>Elsewhere</h1><p>{NOISE}</article></div>'
    )
    assert (
        main_text(f"{teaser}<article><h1>Title</h1><p>{FIRST}</article>")
        == f"Title\n{FIRST}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<P>un<B>bro</B>ken \n\t&nbsp;word<BR>next", "unbroken word\nnext"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x4e2d; 1 < 2", "<b> &amp; é中 1 < 2"),
        pytest.param("a&#" + "9" * 5000 + ";b", "a\ufffdb", id="endless number"),
        ("plain text", "plain text"),
        ("<p>cut off<a href='", "cut off"),
        (
            "<form><main><p>inside a page-wide form</main>outside</form>",
            "inside a page-wide form",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<a name=top><p>after an anchor left open", "after an anchor left open"),
        ("<p>around <svg/>an icon", "around an icon"),
    ],
)
def test_blocks_are_decoded_and_normalized(page, text):
    assert main_text(page) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\"! -&;x", "<p", "</div>", "<nav>", "<script>", "<!--"])
    )
)
def test_malformed_html_yields_trimmed_lines(parts):
    text = main_text("".join(parts))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    def extract_article(source: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>|<br>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = collect_rows(spark.read.parquet(f"{sample}/pages.parquet"))
    expected = [
        (page_id, url, text := extract_article(source), len(text))
        for page_id, url, source in pages
    ]
    assert_rows_equal(queries.page_texts(spark, sample), expected)


def test_extracts_text_from_edge_case_pages(spark):
    nested_html = "<div>" * 50_000 + "<p>😀" * 50_000
    rows = [
        (None, "theirs"),
        ("", None),
        ("<p>a", "theirs"),
        ("<p>a", "theirs"),
        (nested_html, None),
    ]
    pages_df = spark.createDataFrame(rows, "html string, text string")
    assert_rows_equal(
        extract_main_text(pages_df).drop("html"),
        [("", 0), ("", 0), ("a", 1), ("a", 1), ("\n".join("😀" * 50_000), 99_999)],
    )
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []

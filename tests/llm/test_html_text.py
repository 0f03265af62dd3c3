"""Tests for HTML main-content extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roundstats.llm.html_text import (
    FAR,
    INSIDE,
    NEAR,
    OUTSIDE,
    ContentModel,
    find_max_subarray,
)
from roundstats.llm.reports import page_texts
from roundstats.sources.tables import read_table
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, read_table_rows

A = generate_text(40, 1)
B = generate_text(30, 2)
OTHER = generate_text(60, 3)
BODY = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>End.</p>"
TEXT = f"Title\n{A}\n{B}\nEnd."
LINKS = "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(6))
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><main><article>{BODY}</article></main><aside><p>{OTHER}</p></aside>",
    "named": f'<div id="menu">{LINKS}</div><div class="post-content">{BODY}</div><div class="sideBar">{OTHER}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><ul>{LINKS}</ul><div>All rights reserved.</div>",
    "unnamed prose": f"<div><p>{generate_text(25, 4)}</div><div>{BODY}</div><div>"
    + f"<div><b>Ann</b><p>{B}</div>" * 9,
    "headline apart": f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{A}<p>{B}<p>End.</div></div><p>Made by us.",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td><a href=/>Home</a> | Contact</table>",
    "comments": f'<article>{BODY}<section id="comments"><article><p>{OTHER} {OTHER}</p></article></section></article>',
    "advert within": f'<article><h1>Title</h1><p>{A}<div class="ad-slot"><p>{OTHER}</div><p>{B}<p>End.</article>',
    "own header": f"<article><header><h1>Title</h1></header><p>{A}<p>{B}<p>End.<footer>Tags</footer></article>",
    "wrapped in a form": f'<form><div class="with-sidebar"><article>{BODY}</article><input value="a>b"></div></form>',
    "teasers": f"<article><p>Read this too</p></article><article>{BODY}</article><article>And this</article>",
    "notice": f'<div class="cookie-notice"><p>{OTHER}</p></div><div>{BODY}</div><form><p>{OTHER}</p></form>',
    "hidden": f'<main>{BODY}<p hidden>{OTHER}</p><div style="display: none">{OTHER}</div><noscript>No</noscript>',
    "scripts": f'<title>T</title><SCRIPT>a = "<p>{OTHER}</p>"</script ><!-- <p>{OTHER}</p> -->{BODY}<style>p {{',
    "named by its topics": f'<article class="post tag-social category-ads">{BODY.replace("h1", "h2")}</article>',
    "named by its neighbours": f'<div class="content hasSidebar no-ads">{BODY}</div><div class="sidebar">{OTHER}</div>',
    "page as a form": f'<form><ul>{LINKS}</ul><div id="content">{BODY}</div><div id="footer">{OTHER}</div></form>',
    "form within": f'<article>{BODY}<form><div class="content"><h3>Write to us</h3><p>{OTHER}</div></form></article>',
    "named header": f'<div class="post"><header class="entry-header"><h1>Title</h1></header><p>{A}<p>{B}<p>End.</div>',
    "site header": f'<div class="main"><div class="main-header"><h1>Site</h1><p>{OTHER}</div>{BODY}</div>',
    "cut off": f"<html><head><meta charset=utf-8><body><ARTICLE>{BODY}<p class=",
}


@pytest.fixture(scope="module", params=["priors", "learned"])
def model(request, spark, small_data):
    return (
        ContentModel()
        if request.param == "priors"
        else ContentModel.fit(read_table(spark, small_data, "pages"))
    )


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)
    )


def test_extracts_exact_article_text_from_sample_pages(spark, medium_data):
    expected = []
    for page in read_table_rows(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(page_texts(spark, medium_data), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(model, layout):
    assert model.extract(LAYOUTS[layout]) == TEXT


def test_extracts_article_spanning_multiple_non_semantic_containers(model):
    sections = [
        [generate_text(60, 10 * section_index + i) for i in range(2 + section_index)]
        for section_index in range(3)
    ]
    article = "".join(f"<div><p>{'<p>'.join(section)}</div>" for section in sections)
    page = f"<ul>{LINKS}</ul>{article}<div>Contact"
    assert model.extract(page) == "\n".join(sum(sections, []))


def test_preserves_section_and_table_headers_inside_article(model):
    section = (
        '<section><header><h2>Part</h2></header><h3 class="sub-header">Figures</h3>'
    )
    table = '<table><tr class="header"><th>Year</th></tr><tr><td>2020</td></tr></table>'
    page = f"<header><h2>Site</h2></header><article>{BODY}{section}{table}</section></article>"
    assert model.extract(page) == f"{TEXT}\nPart\nFigures\nYear\n2020"


def test_prefers_cjk_article_over_shorter_space_delimited_text(model):
    paragraphs = ["山川の春は花が多く人々は朝から歩く。" * count for count in (9, 7, 8)]
    page = f"<div><p>{generate_text(25, 4)}</div><ul>{LINKS}</ul><div><p>{'<p>'.join(paragraphs)}</div><ul>{LINKS}</ul>"
    assert model.extract(page) == "\n".join(paragraphs)


def test_model_save_and_load_round_trips(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert ContentModel.load(spark, str(tmp_path)) == model


def test_handles_block_elements_entities_and_whitespace(model):
    page = "<article><p> a&amp;lt;b\n\t<b>bo</b>ld <a href=x>link</a> 1 < 2&#33; &#x1F600;<ul><li>x<li>y</ul>z<br>w"
    assert model.extract(page) == "a&lt;b bold link 1 < 2! 😀\nx\ny\nz\nw"


@pytest.mark.parametrize(
    "part",
    ["", "<nav>Only a menu</nav>", "<p></p>", "<!--", "<a ", "<div>", "</b>", '<a b="'],
)
def test_pages_without_article_return_empty_text_in_linear_time(part):
    assert ContentModel().extract(part) == ContentModel().extract(part * 30_000) == ""


def test_handles_very_long_pages_and_character_references():
    assert (
        ContentModel().extract(f"<p>{A}" * 20_000 + f" &#{'9' * 5000};")
        == "\n".join([A] * 20_000) + " �"
    )


def test_only_tags_have_negative_weights(model):
    for zone in (INSIDE, OUTSIDE, NEAR, FAR):
        for token_type in [
            "<div>",
            "link li",
            *(token_type for _, token_type in model.counts),
        ]:
            assert (model.weight(zone, token_type) < 0) == token_type.startswith("<")


def test_training_on_labeled_text_corrects_priors(spark):
    def make_labeled_page(seed: int) -> tuple[str, str]:
        return (
            f"<p>{generate_text(50, seed)}</p><blockquote>{generate_text(8, -seed)}</blockquote>",
            generate_text(50, seed),
        )

    pages_df = spark.createDataFrame(
        [*map(make_labeled_page, range(1, 200)), (None, None)],
        "html string, text string",
    )
    held_out_page, expected = make_labeled_page(500)
    assert (
        ContentModel().extract(held_out_page)
        != expected
        == ContentModel.fit(pages_df, known_text="text").extract(held_out_page)
    )


def test_handles_null_pages_and_empty_training_data(spark):
    pages_df = spark.createDataFrame([(None,), (BODY,), (BODY,)], "html string")
    model = ContentModel.fit(pages_df.limit(0))
    assert model == ContentModel()
    assert [row[0] for row in pages_df.select(model.main_text("html")).collect()] == [
        "",
        TEXT,
        TEXT,
    ]

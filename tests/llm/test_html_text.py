"""Tests for HTML text extraction. All pages and reader comments are synthetic."""

import random

import pytest

from relval.llm.html_text import extract_text, extract_main_text
from tests.builders import frame
from tests.llm.brute_force import extract_line_block_text
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)

FIRST = generate_text(60, 1)
SECOND = generate_text(50, 2)
ASIDE = generate_text(70, 3)


def test_page_without_markup_hints_is_extracted_by_text_density():
    menu = "".join(
        f'<li><a href="/{i}">{generate_text(4, i)}</a></li>' for i in range(30)
    )
    page = f"""<div><div>Example News</div></div><div><ul>{menu}</ul></div>
        <div><h2>Title</h2><p>{FIRST}</p><p>Yes.</p><p><a href="/x">A linked line</a></p>
        <p>{SECOND}</p><p>End.</p></div>
        <div><div>All rights reserved</div></div>"""
    assert extract_main_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Yes.",
        "A linked line",
        SECOND,
        "End.",
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</p></aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label><input></form>",
        '<div class="ad-slot">{}</div>',
        '<div id="cookieNotice"><p>{}</div>',
        '<section class="comments"><article><p>{}</p></article></section>',
        '<div role="complementary">{}</div>',
        '<p style="display: none">{}</p>',
        '<script>var closing = "</p>{}";</script>',
        "<style>{}</style>",
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_at_any_position(furniture, container):
    boilerplate = furniture.format(ASIDE)
    article = f"<{container}><p>{FIRST}</p>{boilerplate}<p>{SECOND}</p></{container}>"
    page = f"<header><h1>Site</h1></header>{boilerplate}{article}{boilerplate}"
    assert extract_main_text(page) == f"{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a &amp;amp;\n b&nbsp;&#x1F600;&eacute;<br>c<b>d</b> </p>",
            "a &amp; b 😀é cd",
        ),
        (
            "<article><h1>Hi</h1><p><b>One<br><p>Two</article><footer>A much longer footer line",
            "Hi\n\nOne\n\nTwo",
        ),
        ("<main><ul><li>one<li class=ad>buy<li>two</ul></main>", "one\n\ntwo"),
        (
            '<form><div class="has-sidebar"><main><p>Inside</p></main><p>Beside</p></div></form>',
            "Inside",
        ),
        ("1 < 2 <![odd]> and &#" + "9" * 5000 + ";</div>", "1 < 2 and �"),
        (
            "<main><ul><li><a href=a>Home</a><li><a href=b>News</a></ul><p><a href=c>Source</a></main>",
            "Source",
        ),
        ("<title>Only</title><nav>furniture</nav>", ""),
    ],
    ids=[
        "references",
        "unclosed tags",
        "implied ends",
        "wrapped article",
        "broken markup",
        "menu",
        "no article",
    ],
)
def test_small_pages(page, expected):
    assert extract_main_text(page) == expected


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("story_tag", ["div", "article"])
def test_teaser_in_semantic_tag_does_not_replace_main_content(tag, story_tag):
    content = f"<{story_tag}><p>{FIRST}</p><p>{SECOND}</p></{story_tag}>"
    teaser = f"<div><{tag}><p>Read this next</p></{tag}></div>"
    assert (
        extract_main_text(content + teaser)
        == extract_main_text(teaser + content)
        == f"{FIRST}\n\n{SECOND}"
    )


def test_trims_teaser_within_dense_region_of_main_content():
    assert (
        extract_main_text(
            f"<div><p>{FIRST}</p></div><article><p>Read this next</p></article>"
        )
        == FIRST
    )


def test_keeps_main_content_next_to_longer_comment_in_article_tag():
    page = f"<div><h1>Title</h1><p>{SECOND}</p></div><article><p>{ASIDE}</p></article>"
    assert extract_main_text(page).split("\n\n")[:2] == ["Title", SECOND]


def test_article_containing_density_peak_sets_content_boundaries():
    gap = "<div><div><img></div></div>"
    page = f"<article><h1>Title</h1>{gap}<p>{FIRST}</p>{gap}<p>End.</p></article><div><p>{SECOND}</p></div>"
    assert extract_main_text(page).split("\n\n") == ["Title", FIRST, "End."]


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content has-sidebar">{}</div>',
        '<article class="post category-social">{}</article>',
        '<div class="with-sidebar"><article>{}</article></div>',
        "<form><div>{}</div></form>",
        '<div class="widget Blog"><div>{}</div></div>',
    ],
)
def test_wrapper_of_density_peak_is_not_boilerplate_regardless_of_name(wrapper):
    content = f'<h2>Title</h2><p>{FIRST}</p><p>{SECOND}</p><div class="sidebar"><p>{ASIDE}</p></div>'
    page = f"<div>Example News</div>{wrapper.format(content)}<div>All rights reserved</div>"
    assert extract_main_text(page).split("\n\n") == ["Title", FIRST, SECOND]


def test_boilerplate_class_does_not_remove_text_within_sentence():
    page = f'<div><p>{FIRST} at <span class="share-price">42 USD</span>.</p><p><span class="ad">Buy</span></p></div>'
    assert extract_main_text(page) == f"{FIRST} at 42 USD."


@pytest.mark.parametrize(
    "comments",
    [
        "</div><div><h3>3 Comments</h3><p>{}</p></div>",
        "</div><div><div>3 Comments</div><div><p>{}</p></div></div>",
        "<h3>Leave a reply</h3><p>{}</p></div>",
    ],
)
def test_detects_comment_section_by_heading(comments):
    assert (
        extract_main_text(f"<div><p>{FIRST}</p><p>{SECOND}</p>{comments.format(ASIDE)}")
        == f"{FIRST}\n\n{SECOND}"
    )


def test_comment_count_does_not_truncate_main_content():
    assert (
        extract_main_text(f"<div><p>{FIRST}</p><p>3 Comments</p><p>{SECOND}</p></div>")
        == f"{FIRST}\n\n{SECOND}"
    )


def test_pages_without_markup_hints_match_line_block_reference():
    rng = random.Random(0)
    for seed in range(300):
        paragraphs = [
            f"<p>{generate_text(rng.choice([1, 3, 8, 40]), seed + line)}</p>"
            for line in range(12)
        ]
        page = "".join(
            rng.sample(
                paragraphs + ["<div>", "</div>", "<p><a href=x>Home</a></p>"] * 5, 27
            )
        )
        assert extract_main_text(page) == extract_line_block_text(page)


def test_window_and_density_threshold_control_extraction():
    page = f"<div>Buy now</div><div><p>{FIRST}</p></div><div>All rights reserved</div>"
    assert extract_main_text(page) == FIRST
    assert (
        extract_main_text(page, window=50)
        == extract_main_text(page, surge_share=0)
        == f"Buy now\n\n{FIRST}\n\nAll rights reserved"
    )


def test_extracts_text_from_edge_case_rows(spark):
    long_page = f"<p>{FIRST}</p>" * 3000
    deep_page = "<div>" * 20_000 + "deep 😀"
    expected = {
        None: "",
        "": "",
        "<p>a</p>": "a",
        long_page: "\n\n".join([FIRST] * 3000),
        deep_page: "deep 😀",
    }
    pages = frame(spark, "html string, page_id long", zip([*expected, "<p>a</p>"]))
    rows = extract_text(with_colliding_columns(pages, "text")).collect()
    assert len(rows) == 6
    assert_colliding_columns_preserved(rows)
    assert all(
        (row.text, row.n_chars) == (expected[row.html], len(row.text)) for row in rows
    )

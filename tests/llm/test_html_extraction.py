"""All hand-written pages in this module are synthetic test data."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, regexp_replace, size, split

from reelcart.llm.html_blocks import split_blocks
from reelcart.llm.html_examples import generate_example_pages
from reelcart.llm.html_extraction import TreeNode, extract_main_text, train_block_tree
from reelcart.llm.html_features import block_features
from reelcart.llm.tables import read_table
from tests.llm.support import generate_text
from tests.support import make_df, rows_of

NAV_LINKS_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">World news</a><li><a href="/c">Help</a></ul>'
ARTICLE_BLOCKS = [
    "A headline",
    generate_text(1, 60),
    "Yes.",
    "Subhead",
    "an item",
    f"See this note, {generate_text(2, 9)}",
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}<p>{}<h2>{}</h2><ul><li>{}</ul>".format(*ARTICLE_BLOCKS)
    + f'<p>See <a href="/n">this note</a>, {generate_text(2, 9)}</p>'
)
BOILERPLATE_HTML = f"<p>{generate_text(3, 90)}</p>"
PAGE_LAYOUTS = [
    f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main>{ARTICLE_HTML}</main><aside>{BOILERPLATE_HTML}</aside>",
    f'<div id="cookieBar">{BOILERPLATE_HTML}</div><div class="entry-content">{ARTICLE_HTML}</div>{NAV_LINKS_HTML}',
    f'<article>{ARTICLE_HTML}<div class="ad-slot">{BOILERPLATE_HTML}</div><form>{BOILERPLATE_HTML}</form></article>',
    f'<article>{ARTICLE_HTML}</article><section id="comments"><article>{BOILERPLATE_HTML * 9}</article></section>',
    f'<form><div class="page has-sidebar">{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article></div></form>',
    f'<div>{NAV_LINKS_HTML}</div><div id="content">{ARTICLE_HTML}</div><div class="footer">{BOILERPLATE_HTML}</div>',
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>All rights reserved.</div>",
    f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>{BOILERPLATE_HTML}</footer>",
    f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr><tr><td>All rights reserved.</td></table>",
    f"{NAV_LINKS_HTML}<article>{''.join(f'<div><p>{text}</p></div>' for text in ARTICLE_BLOCKS)}</article>",
    f"<main><h1>{ARTICLE_BLOCKS[0]}</h1><div>{'</div><div>'.join(ARTICLE_BLOCKS[1:])}</div></main>{NAV_LINKS_HTML}",
    f"{NAV_LINKS_HTML}<article><div>{ARTICLE_HTML.replace('<h2>', '</div><div><h2>')}</div></article>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


def collect_tree_features(node) -> set[str]:
    if not isinstance(node, TreeNode):
        return set()
    return {
        node.feature,
        *collect_tree_features(node.at_most),
        *collect_tree_features(node.above),
    }


def test_blocks_contain_only_visible_text():
    page = (
        "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>no</p> --><![odd]>"
        "<p> A&amp;B \n&#233;&nbsp;<b>bo</b>ld<br>next<p hidden>no<p>1 &lt; 2 <button>no</button>"
        '</span><div style="display: none"><p>no</p></div><div>cut off'
    )
    blocks, _ = split_blocks(page)
    assert [block.text for block in blocks] == ["A&B é bold next", "1 < 2", "cut off"]


@given(
    st.lists(
        st.sampled_from("< > </ <! <![ -- p div a & &# x \" ' = /".split() + [" "])
    )
)
def test_malformed_html_produces_whitespace_normalized_blocks(fragments):
    blocks, containers = split_blocks("".join(fragments))
    assert len([*block_features(blocks, containers)]) == len(blocks)
    for block in blocks:
        assert (
            block.text.split(" ") == block.text.split() and 0 <= block.link_density <= 1
        )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir, tree):
    for page in extract_main_text(
        read_table(spark, sample_dir, "pages"), tree
    ).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        assert page.text == "\n\n".join(filter(None, blocks))
        assert page.n_chars == len(page.text)


def test_generalizes_to_unseen_layouts(spark, tree):
    pages = make_df(spark, [(layout,) for layout in PAGE_LAYOUTS], "html string")
    texts = [
        page.text.split("\n\n") for page in extract_main_text(pages, tree).collect()
    ]
    assert texts == [ARTICLE_BLOCKS] * len(PAGE_LAYOUTS)


def test_misleading_and_unknown_classes_and_ids_do_not_affect_extraction(spark, tree):
    wrappers = [
        'div class="content-sidebar-wrap"',
        'div class="layout sidebar-right"',
        "form",
    ]
    articles = [f"<article>{ARTICLE_HTML}</article>", f"<div>{ARTICLE_HTML}</div>"]
    layouts = [
        f"<nav>{NAV_LINKS_HTML}</nav><{tag}>{article}"
        for tag in wrappers
        for article in articles
    ]
    advert = f'<div class="werbung">{generate_text(4, 12)} <a href="/">Jetzt kaufen</a></div>'
    comment = f'<div><p><a href="/">Anna</a></p><p>{generate_text(5, 40)}</p></div>'
    german_boilerplate = f'{advert}<div class="kommentare">{comment * 2}</div>'
    layouts += [
        f'<article class="post comments-open">{ARTICLE_HTML}</article>{german_boilerplate}'
    ]
    layouts += [
        f"<article>{ARTICLE_HTML}{german_boilerplate}</article>",
        f"<div>{ARTICLE_HTML}</div>{german_boilerplate}",
    ]
    expected = dict.fromkeys(layouts, ARTICLE_BLOCKS)
    extra_text = generate_text(6, 45)
    for section_id in ("related-work", "social-history"):
        section = (
            f'<section id="{section_id}"><h2>Title</h2><p>{extra_text}</p></section>'
        )
        expected[f"<article>{ARTICLE_HTML}{section}</article>"] = [
            *ARTICLE_BLOCKS,
            "Title",
            extra_text,
        ]
    code = f'<pre><code><span class="token comment">{extra_text}</span></code></pre>'
    expected[f"<article>{ARTICLE_HTML}{code}</article>"] = [*ARTICLE_BLOCKS, extra_text]
    pages = extract_main_text(
        make_df(spark, [(page,) for page in expected], "html string"), tree
    )
    assert {page.html: page.text.split("\n\n") for page in pages.collect()} == expected


def test_held_out_precision_and_recall_without_classes_and_ids(spark, tree):
    stripped_html = regexp_replace("html", ' (class|id)="[^"]*"', "")
    pages = extract_main_text(
        generate_example_pages(spark, seed=1).withColumn("html", stripped_html), tree
    )
    predicted, expected = (split(name, "\n\n") for name in ("text", "main_text"))
    counts = (
        F.sum(size(blocks))
        for blocks in (array_intersect(predicted, expected), predicted, expected)
    )
    n_correct, n_predicted, n_expected = pages.agg(*counts).first()
    # Without its class or id, an advert with no link is indistinguishable from a regular paragraph.
    assert n_correct / n_predicted > 0.93 and n_correct / n_expected > 0.95


def test_classifies_held_out_pages_using_link_density_and_context_features(spark, tree):
    n_correct = n_total = 0
    for page in extract_main_text(
        generate_example_pages(spark, seed=1), tree
    ).collect():
        predicted = set(page.text.split("\n\n"))
        expected = set(page.main_text.split("\n\n"))
        n_correct = n_correct + len(predicted & expected)
        n_total = n_total + len(predicted | expected)
    assert n_correct / n_total > 0.94
    assert "link_density" in collect_tree_features(tree)
    assert any(
        name.startswith(("previous_", "next_")) for name in collect_tree_features(tree)
    )


def test_handles_edge_case_rows(spark, tree):
    paragraphs = [generate_text(n, 30) for n in range(5000)]
    long_page = "<div>" * 3000 + "<article><p>" + "<p>".join(paragraphs)
    input_pages = [
        None,
        "",
        NAV_LINKS_HTML,
        long_page,
        "<article>😀</article>",
        "<article>😀</article>",
    ]
    pages = make_df(
        spark, [(p, 1, 2) for p in input_pages], "html string, text int, _page_0 int"
    )
    texts = ["", "", "", "\n\n".join(paragraphs), "😀", "😀"]
    assert rows_of(extract_main_text(pages, tree).drop("html")) == [
        (t, 2, len(t)) for t in texts
    ]
    assert extract_main_text(pages.limit(0), tree).collect() == []


def test_keeps_all_blocks_when_trained_without_labels(spark):
    train_df = make_df(
        spark, [(NAV_LINKS_HTML, None), (None, "a")], "html string, main_text string"
    )
    extracted = extract_main_text(train_df, train_block_tree(train_df))
    assert [page.text for page in extracted.collect()] == [
        "Home\n\nWorld news\n\nHelp",
        "",
    ]

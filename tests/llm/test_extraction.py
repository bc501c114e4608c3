import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import read_sample_column, table, with_conflicting_columns
from tillsight.llm import queries
from tillsight.llm.extraction import fit_block_classifier, with_main_text
from tillsight.llm.html_blocks import FEATURES, block_features, text_blocks

# Synthetic pages that are not in the classifier's training data.
FIRST_PARAGRAPH = " ".join(
    ["The river rose through the night and reached the mill by dawn."] * 4
)
SECOND_PARAGRAPH = " ".join(
    ["Nobody was hurt, but the bridge stays closed for now."] * 3
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">Local news</a><li><a href="/s">Sport</a></ul>'
PAGES = {
    "semantic": f"""<header><h1>The Bugle</h1></header><nav>{MENU}</nav><main>
        <article class="post has-comments"><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}
        <aside>{SECOND_PARAGRAPH} Aside.</aside><div class="adSlot">{FIRST_PARAGRAPH} Buy.</div><p>{SECOND_PARAGRAPH}</p>
        <footer>Filed under weather</footer></article>
        <section id="comments"><article><p>{FIRST_PARAGRAPH} Reply.</article></section>
        <p>{SECOND_PARAGRAPH} Teaser.</main><form><label>Mail</label><textarea><p>x</textarea></form>""",
    "named": f"""<body class="sidebar-left"><div id="cookie-bar">{SECOND_PARAGRAPH} Accept.</div>
        <div class="menu">{MENU}</div><div class="entry-content"><h2>Flood</h2><p>{FIRST_PARAGRAPH}</p>
        <p hidden>{FIRST_PARAGRAPH} Hidden.</p><p>{SECOND_PARAGRAPH}</p></div>
        <div class="sidebar">{FIRST_PARAGRAPH} More.</div>""",
    "wrapped": f"""<form id="page"><nav>{MENU}</nav><article class="tag-social category-search">
        <h1>Flood</h1><p>{FIRST_PARAGRAPH}<p style="VISIBILITY : Hidden">{FIRST_PARAGRAPH} Unseen.<p>{SECOND_PARAGRAPH}
        <form>{SECOND_PARAGRAPH} Sign up.</form></article>
        <aside><article><p>{FIRST_PARAGRAPH} Teaser.</article></aside></form>""",
    "headed": f"""<div class="site-header">The Bugle</div><div class="post">
        <div class="post-header"><h1>Flood</h1></div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p>
        <div class="category-menu">{SECOND_PARAGRAPH} Browse.</div></div>""",
    "bare": f"""<div>{MENU}</div><div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div>
        <div>{MENU}</div><div>All rights reserved</div>""",
}


def extract_block_texts(page: str | None) -> list[str]:
    return [block.text for block in text_blocks(page)]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b>\n\t c<br>d<p> e ", ["ab c d", "e"]),
        ("x &lt;p&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;y", ["x <p> &amp; ééé y"]),
        ("&#" + "9" * 5000 + "; &#000000000065;", ["� A"]),
        ('a<SCRIPT>"</p><!--"</Script >b<!-- <p>c --><style>p{}</style>', ["ab"]),
        ('<a title="1 > 0" href=it\'s>a</a> 1 < 2 <3 <svg/>b', ["a 1 < 2 <3 b"]),
        ("<title>t</title>a</div></div><table><td>b<td>c", ["a", "b", "c"]),
        ("a<script>never closed", ["a"]),
        ('a<p class="cut off', ["a"]),
    ],
)
def test_parses_html_into_text_blocks(page, expected):
    assert extract_block_texts(page) == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*"<>/!-\"'=& \nx", "p", "a", "script", "class", "#9"]))
)
def test_malformed_html_yields_normalized_non_empty_blocks(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_block_texts("".join(fragments))
    )


def test_block_features_include_adjacent_blocks():
    blocks = text_blocks('<p><a href="/">a b</a> c d<p>e f g<p><a href="/">h</a>')
    middle_features = dict(zip(FEATURES, block_features(blocks)[1]))
    assert [middle_features[name] for name in FEATURES[4:]] == [3, 0, 4, 0.5, 1, 1]


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark):
    cases = {
        page: f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}" for page in PAGES.values()
    }
    cases |= {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    }
    cases[f"<form>Search<main>{FIRST_PARAGRAPH}</main></form>"] = FIRST_PARAGRAPH
    cases["<article>" + f"<div>{FIRST_PARAGRAPH}" * 5000] = "\n".join(
        [FIRST_PARAGRAPH] * 5000
    )
    pages_df = table(
        spark, [(page, "old") for page in cases] * 2, "html string, text string"
    )
    result_df = with_main_text(
        with_conflicting_columns(pages_df), fit_block_classifier()
    )
    assert_same_rows(
        collect_rows(result_df.select("html", "text")), list(cases.items()) * 2
    )


def test_classifier_learns_from_custom_labels(spark):
    training_rows = [
        (PAGES["bare"], "Home\nLocal news\nSport"),
        (None, "x"),
        ("<p>y", None),
    ]
    classifier = fit_block_classifier(
        table(spark, training_rows, "html string, main_text string")
    )
    page_df = table(
        spark, [(f'<p>{FIRST_PARAGRAPH}<p><a href="/">Index</a>',)], "html string"
    )
    assert with_main_text(page_df, classifier).first().text == "Index"


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, page in read_sample_column(
        sample_dir, "pages", "page_id", "html"
    ).items():
        parts = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))
    assert_same_rows(
        collect_rows(queries.main_texts(spark, sample_dir).drop("url")), expected
    )

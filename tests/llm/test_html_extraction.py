"""Tests for HTML block parsing and labelling. All inline sample pages are synthetic."""

import re
from html import unescape

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import queries
from ledgerlens.llm.html_blocks import (
    CONTENT,
    FURNITURE,
    BlockParser,
    get_markup_labels,
)
from ledgerlens.llm.html_extraction import extract_block_features, train_extractor
from ledgerlens.llm.page_layouts import SyntheticPageGenerator
from ledgerlens.llm.sequence_labeller import SequenceLabeller
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, read_parquet_rows, add_conflicting_columns

ARTICLE_PARAGRAPHS = [
    "River bridge opens after three years",
    "The new bridge across the river opened on Monday, and the first buses crossed it at dawn. "
    "Engineers said that the work had taken longer than planned because of two winter floods.",
    "It cost less than feared.",
    "Residents of both banks welcomed the shorter way to the market, although some of them worry "
    "about the noise that the traffic will bring to streets that have been quiet for years.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_PARAGRAPHS[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE_PARAGRAPHS[1:]
)
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href=/>{name}</a>" for name in ("Home", "News", "Sport"))
    + "</ul>"
)
COMMENT_HTML = "<p>I have lived here all my life and never thought that I would see it finished.</p>"
LAYOUTS = {
    "elements": f"<html><body><header><h1>Daily Post</h1><nav>{MENU_HTML}</nav></header><main><article>"
    f"{ARTICLE_HTML}</article><section id=comments><article>{COMMENT_HTML}</article></section></main>"
    f"<aside>{COMMENT_HTML}</aside><form><label>Your mail</label></form><footer>Imprint</footer>",
    "classes": f"<body><div class=cookie-notice>We value your privacy</div><div id=topMenu>{MENU_HTML}"
    f"</div><div class='post big'>{ARTICLE_HTML}</div><div class=commentList>{COMMENT_HTML}</div>"
    "<div class=site-footer>Imprint</div>",
    "no cues": f"<html><body><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}Copyright 2031</div>",
    "bare": ARTICLE_HTML,
    "all in a form": f"<body><form id=page><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>"
    "<label>Your mail</label><button>Send</button></form>",
    "described wrapper": f"<body><div class='page has-sidebar noAds'><div class=story>{ARTICLE_HTML}"
    f"</div><div class=sidebar>{COMMENT_HTML}</div></div>",
    "topic classes": f"<body><nav>{MENU_HTML}</nav><article class='category-social tag-cookies'>"
    f"{ARTICLE_HTML}</article><div id=comments>{COMMENT_HTML}</div>",
    "main in a named grid": f"<body><div class=sidebar-layout><main>{ARTICLE_HTML}<div class=ad>Buy now"
    f"</div></main><div>{COMMENT_HTML}</div></div>",
    "unclosed header": f"<body><header><nav>{MENU_HTML}</nav><div role='main'>{ARTICLE_HTML}</div>Imprint",
}


def extract_reference_article(html):
    body = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    blocks = (re.sub("<[^>]*>", "", block) for block in body.split("<p>"))
    return "\n".join(
        filter(None, (" ".join(unescape(block).split()) for block in blocks))
    )


def extract_block_texts(html):
    return [block.text for block in BlockParser().read(html)]


@pytest.fixture(scope="module")
def extractor(spark, tiny_dir):
    return train_extractor(queries.read_table(spark, tiny_dir, "pages"))


def test_blocks_contain_only_visible_decoded_text():
    html = (
        "<title>No</title><script>x='</p>no'</script><style>p{}</style><!-- no --><p hidden>no"
        "<p>a<b>b</b>\n &amp;lt; &#233;&nbsp;c<br>d<div style='display: none'><p>no</div>e &copy"
    )
    assert extract_block_texts(html) == ["ab &lt; é c", "d", "e ©"]


@pytest.mark.parametrize(
    "junk", ["<a ", "<!--", "</", "<script>", "<a b='", "<![", "<b x=y z"]
)
def test_unterminated_markup_is_dropped_in_one_pass(junk):
    assert extract_block_texts("<p>text" + junk * 200_000) == ["text"]


def test_inline_svg_and_overlong_character_references_do_not_split_block():
    html = (
        f"<p>a<svg><path d=x /><g>no</g></svg>b<svg/>&#{'0' * 5_000}99;&#{'9' * 5_000};"
    )
    assert extract_block_texts(html) == ["abc\ufffd"]


def test_unclosed_element_does_not_affect_sibling_labels():
    blocks = BlockParser().read(
        "<main><p class=ad><b>x<p>y<ul><li class=ad>x<li>y</ul>y</i>"
    )
    assert get_markup_labels(blocks) == [block.text == "y" for block in blocks]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ <p <a> </a> <![ <!-- & &# <li> <svg/> </p> x".split())
    )
)
def test_parses_arbitrary_malformed_markup(parts):
    assert all(
        text == text.strip() != "" for text in extract_block_texts("".join(parts))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = SequenceLabeller.untrained(3, np.float64)
    sequences = [rng.normal(size=(length, 3)) * 9 for length in (5, 1, 3)]
    labels = [rng.integers(0, 2, len(sequence)) for sequence in sequences]

    def compute_loss():
        logits = np.concatenate(model.logits(sequences))
        return np.mean(np.logaddexp(0, logits) - np.concatenate(labels) * logits)

    for weights, gradient in zip(
        vars(model).values(), model.gradients(sequences, labels)
    ):
        delta = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_labeller_is_bidirectional_and_independent_of_batch():
    model = SequenceLabeller.untrained(2, np.float64)
    page = np.ones((5, 2))
    left_perturbed, right_perturbed = (page + 9 * np.eye(5, 2, -row) for row in (0, 3))
    baseline = model.logits([page])[0][2]
    batched, *perturbed, _ = model.logits(
        [page, left_perturbed, right_perturbed, np.ones((40, 2))]
    )
    assert batched[2] == pytest.approx(baseline) and all(
        abs(logits[2] - baseline) > 1e-4 for logits in perturbed
    )


def test_query_extracts_every_article(spark, small_dir):
    pages = read_parquet_rows(small_dir, "pages")
    articles = [
        (page["page_id"], page["url"], extract_reference_article(page["html"]))
        for page in pages
    ]
    expected = [(*row, len(row[2])) for row in articles]
    assert_same_rows(queries.html_main_text(spark, small_dir), expected)


def test_unseen_pages_are_extracted_exactly(extractor, small_dir):
    html_pages = [page["html"] for page in read_parquet_rows(small_dir, "pages")]
    assert extractor.main_texts(pa.array(html_pages)).to_pylist() == list(
        map(extract_reference_article, html_pages)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_unseen_layouts_are_extracted_exactly(extractor, layout):
    assert extractor.main_texts(pa.array([LAYOUTS[layout]])).to_pylist() == [
        "\n".join(ARTICLE_PARAGRAPHS)
    ]


@pytest.mark.parametrize("hidden, floor", [(0, 0.995), (CONTENT | FURNITURE, 0.9)])
def test_block_accuracy_on_unseen_random_layouts(extractor, hidden, floor):
    generator = SyntheticPageGenerator(generate_text(0, 5_000).split(), seed=1)
    pages = [BlockParser().read(generator.page()) for _ in range(300)]
    masked_pages = [
        [block._replace(path=block.path & ~hidden) for block in page] for page in pages
    ]
    predictions = (
        np.concatenate(extractor.labeller.logits(extract_block_features(masked_pages)))
        > 0
    )
    assert (
        np.mean(predictions == np.concatenate(list(map(get_markup_labels, pages))))
        >= floor
    )


def test_handles_edge_case_pages(spark):
    long_html = "<article>" + f"<p>{ARTICLE_PARAGRAPHS[1]}" * 5_000
    nested_html = "<span>" * 50_000 + ARTICLE_PARAGRAPHS[1] + "</div>" * 50_000
    rows = [
        (None, ""),
        ("", ""),
        ("<html><script>x", ""),
        (nested_html, ARTICLE_PARAGRAPHS[1]),
        (ARTICLE_PARAGRAPHS[3], ARTICLE_PARAGRAPHS[3]),
    ]
    rows += [(long_html, "\n".join([ARTICLE_PARAGRAPHS[1]] * 5_000))] * 2
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "html string, wanted string")
    )
    extract = train_extractor(pages_df.limit(0)).extract
    assert all(
        row[0] == row[1] for row in pages_df.select(extract(), "wanted").collect()
    )
    assert pages_df.limit(0).select(extract()).collect() == []

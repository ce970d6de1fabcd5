"""Tests for HTML block segmentation, the BiLSTM and main text extraction, using synthetic pages."""

import numpy as np
import pytest

from prevalens.llm.html_blocks import extract_leaf_blocks
from prevalens.llm.lstm import BiLstm, Example, train
from prevalens.llm.main_text import (
    extract_main_text,
    fit_block_labeller,
    label_blocks,
    extract_articles,
)
from prevalens.llm.page_layouts import SyntheticPageGenerator
from prevalens.sources.tables import create_small_df
from tests.llm.samples import sort_rows, generate_prose, collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
ARTICLE = [
    "Bridge reopens",
    generate_prose(1, 60),
    "What comes next",
    generate_prose(2, 45),
    "First lane",
    "Second lane",
    generate_prose(3, 70),
]
BODY = "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *ARTICLE
)
LINKS = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/s'>Sport</a></li></ul>"
LAYOUTS = {
    "telling tags": f"<header><h1>The Daily</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article></main>"
    f"<aside><p>{generate_prose(4, 50)}</p></aside><form><label>Email</label><button>Go</button></form><footer>Imprint</footer>",
    "telling classes": f"<div id='cookieBanner'><p>{generate_prose(5, 30)}</p></div><div class='layout has-sidebar'>"
    f"<div class='post-content'>{BODY}<div class='ad slot'>{generate_prose(6, 20)}</div></div>"
    f"<section class=comments><h2>Replies</h2><article><p>{generate_prose(7, 80)}</p></article></section></div>",
    "anonymous": f"<div>{LINKS}</div><div>Buy now and save</div><div>{BODY}</div><div>{LINKS}</div><div>© Daily</div>",
    "layout table": f"<table><tr><td>{LINKS}</td><td>{BODY}</td><td>{LINKS}</td></tr></table>",
    "prose around the article": f"<div>{generate_prose(8, 60)}</div><article>{BODY}</article><div><p>{generate_prose(9, 60)}</p></div>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(create_small_df(spark, [], SCHEMA))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<P> a\n <b>b</b>c<br>d <p>&lt;e&gt; &amp;amp; &#x1F600; &copy",
            ["a bc d", "<e> &amp; 😀 ©"],
        ),
        (
            '<title>t</title><script>x="</p>"</script ><style>p{}</style><!-- <p>c --><p title="a>b">x < y',
            ["x < y"],
        ),
        (
            "a<div>b</span></li><div hidden><p>c</div>d</div>e<svg><text>f</text></svg>g<svg/>h",
            ["a", "b", "d", "egh"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><p>d<script>never closed",
            ["a", "b", "c", "d"],
        ),
        ("\ufeff<!DOCTYPE html><?xml x?><p>cut <a href='", ["cut"]),
    ],
)
def test_blocks_contain_only_visible_text(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@pytest.mark.parametrize(
    "unit", ["<div>x", "<a b='", "<!--", "</p>", "<", "<script ", '<a b="c']
)
def test_pathological_markup_parses_in_linear_time(unit):
    assert len(extract_leaf_blocks(unit * 50_000)) <= 50_000


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(5 * weights.astype(float) for weights in BiLstm.initial(4, 3, rng))
    )
    features = rng.normal(size=(8, 4))
    lengths = np.array([2, 0, 5, 1])
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1])

    def loss(weights: BiLstm) -> float:
        logits = weights.logits(features, lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits)

    for name, weights, gradient in zip(
        model._fields, model, model.gradients(features, lengths, labels)
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        loss_delta = loss(model._replace(**{name: weights + step})) - loss(
            model._replace(**{name: weights - step})
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-5)


def test_bilstm_uses_bidirectional_context():
    rng = np.random.default_rng(1)

    def make_span_example() -> Example:
        start, end = sorted(rng.choice(20, 2, replace=False))
        positions = np.arange(20)
        features = np.column_stack(
            [np.ones(20), (positions == start) | (positions == end)]
        )
        return Example(
            np.float32(features), np.float32((positions > start) & (positions < end))
        )

    model = train([make_span_example() for _ in range(200)], units=8, steps=300)
    for features, labels in (make_span_example() for _ in range(20)):
        assert ((model.logits(features, np.array([20])) > 0) == labels).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert extract_articles(labeller, [LAYOUTS[layout]])[0].split("\n\n") == ARTICLE


def test_block_labelling_accuracy_on_held_out_pages(labeller):
    generator = SyntheticPageGenerator([generate_prose(9, 5_000)], seed=99)
    pages, labels = zip(*(generator.page() for _ in range(300)))
    assert (
        np.mean(np.concatenate(label_blocks(labeller, pages)) == np.concatenate(labels))
        >= 0.98
    )


def test_edge_case_pages_are_extracted_independently(spark, labeller):
    paragraphs = [generate_prose(i, 30) for i in range(5_000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>end</footer>"
    cases = [
        (1, "u", None, ""),
        (None, None, "", ""),
        (2, "u", f"<nav>{LINKS}</nav>", ""),
        (3, "u", "just some text 😀", "just some text 😀"),
        (3, "u", "just some text 😀", "just some text 😀"),
        (3, "v", long_page, "\n\n".join(paragraphs)),
    ]
    pages_df = create_small_df(spark, [case[:3] for case in cases], SCHEMA)
    pages_df = pages_df.selectExpr("*", "1 AS text", "2 AS data", "3 AS _0")
    expected = sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert collect_sorted_rows(extract_main_text(pages_df, labeller), "*") == expected
    assert extract_main_text(pages_df.limit(0), labeller).isEmpty()

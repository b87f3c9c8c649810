"""Test article extraction on synthetic page layouts and check LSTM gradients with finite differences."""

import random
import re

import numpy as np
import pytest

from marginbook.llm.html_blocks import parse_page
from marginbook.llm.html_extraction import extract_articles, fit_block_labeller
from marginbook.llm.lstm import BiLstm
from tests.builders import rows, sorted_rows
from tests.llm.texts import documents, sort_rows, generate_text

# `{}` is a placeholder for boilerplate text that is not part of the article.
LAYOUTS = [
    """<header><h1>{}</h1></header><nav><a href=/>{}</a></nav><main><article><header><h1>{title}</h1></header>{body}
    <ul><li><a href=1>one</a><li><a href=2>two</a><li><a href=3>three</a></ul>
    <div class="share-bar">{}</div></article><section id="comments"><article><p>{}</article></section></main>
    <aside><p>{}</aside><footer>{}""",
    """<body class="has-sidebar"><div id=cookieNotice>{}</div><div class="post"><h1>{title}</h1>
    <div class="ad">{}</div><div class="entry-content">{body}</div></div><div class="sidebar"><p>{}</div>
    <form><label>{}</label><input></form>""",
    """<table><tr><td><a href="a>b">{}</a><br><a href=c>{}</a><td><h1>{title}</h1>{body}</table><div>{}</div>""",
    """<form id="page"><div class="x1"><ul><li><a href=/>{}</a><li><a href=/>{}</a></ul></div>
    <div class="x2"><h1>{title}</h1>{body}</div></form>""",
]


def make_html_page(rng, layout, n_paragraphs):
    title, *paragraphs = [
        generate_text(rng, 5),
        *[generate_text(rng, rng.randint(20, 50)) for _ in range(n_paragraphs)],
    ]
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return layout.format(
        *[generate_text(rng, 6) for _ in range(6)], title=title, body=body
    ), "\n".join([title, *paragraphs])


def pages(spark, page_rows):
    docs = documents(spark, [(*row, None) for row in page_rows], "url")
    return docs.withColumns({"page_id": docs.doc_id, "html": docs.text})


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(0)
    return fit_block_labeller(
        pages(
            spark,
            [
                (0, make_html_page(rng, layout, rng.randint(2, 8))[0])
                for layout in LAYOUTS[:3] * 30
            ],
        )
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e</p></p></div>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#x41;&#66;&copy; 1 < 2", ["<p> &amp; AB© 1 < 2"]),
        (
            '<title>t</title><SCRIPT>"</p>"</script ><!-- <p>c --><svg/>a<style>p{}',
            ["a"],
        ),
        (
            'a<span hidden>b</span><i style="display: none">c</i><img alt="x > y">d<a href="',
            ["ad"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["white space", "references", "unrendered", "hidden", "deep"],
)
def test_blocks_match_visible_text(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_extracts_exact_articles_from_unseen_pages_and_layout(spark, labeller):
    rng = random.Random(1)
    samples = [
        make_html_page(rng, layout, rng.randint(2, 12)) for layout in LAYOUTS * 10
    ] + [make_html_page(rng, LAYOUTS[0], 5000)]
    articles = extract_articles(
        pages(spark, enumerate(markup for markup, _ in samples)), labeller
    )
    assert sorted_rows(articles, "page_id", "text") == list(
        enumerate(text for _, text in samples)
    )


def test_extracts_articles_without_semantic_markup(spark):
    layout = """<nav><ul><li><a href=/>{}</a><li><a href=/>{}</a></ul></nav><div class="ad">{}</div>
    <article><h1>{title}</h1>{body}</article><footer>{}</footer>"""
    rng = random.Random(3)
    samples = [make_html_page(rng, layout, rng.randint(3, 8)) for _ in range(60)]
    labeller = fit_block_labeller(
        pages(spark, enumerate(markup for markup, _ in samples[:40]))
    )
    non_semantic_pages = [
        re.sub(r"<(/?)(nav|div|article|footer)[^>]*>", r"<\1div>", markup)
        for markup, _ in samples[40:]
    ]
    articles = extract_articles(pages(spark, enumerate(non_semantic_pages)), labeller)
    assert sorted_rows(articles, "page_id", "text") == list(
        enumerate(text for _, text in samples[40:])
    )


def test_keeps_single_link_and_drops_link_list(spark, labeller):
    rng = random.Random(4)
    first = generate_text(rng, 30)
    last = generate_text(rng, 30)
    link = "<p><a href=/>read the source</a>"
    html_pages = [
        f"<article><p>{first}{link * count}<p>{last}</article>" for count in (1, 5)
    ]
    articles = extract_articles(pages(spark, enumerate(html_pages)), labeller)
    expected = [f"{first}\nread the source\n{last}", f"{first}\n{last}"]
    assert sorted_rows(articles, "page_id", "text") == list(enumerate(expected))


def test_returns_non_null_text_for_edge_case_rows(spark, labeller):
    markup, text = make_html_page(random.Random(2), LAYOUTS[0], 2)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<nav>menu only</nav>", ""),
        (None, markup, text),
        *[(4, markup, text)] * 2,
    ]
    articles = extract_articles(
        pages(spark, [row[:2] for row in cases]).repartition(6), labeller
    )
    assert sorted_rows(articles, "page_id", "text") == sort_rows(
        row[::2] for row in cases
    )


def test_labeller_trained_on_empty_pages_drops_all_blocks(spark):
    empty_labeller = fit_block_labeller(pages(spark, [(1, None), (2, "<p>")]))
    assert rows(extract_articles(pages(spark, [(1, "<p>text")]), empty_labeller)) == [
        (1, None, "", 1, 0)
    ]


def test_lstm_gradients_match_finite_differences_and_context_is_bidirectional():
    rng = np.random.default_rng(0)
    net = BiLstm(
        *[rng.normal(0, 0.7, weights.shape) for weights in BiLstm.random(3, 2, rng)]
    )
    inputs = rng.normal(size=(8, 3))
    lengths = np.array([3, 0, 4, 1])
    labels = rng.random(8) < 0.5

    def compute_loss():
        return np.logaddexp(
            0, np.where(labels, -1, 1) * net.logits(inputs, lengths)
        ).mean()

    for weights, gradient in zip(
        net, net.gradients(inputs, lengths, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )

    perturbed_logits = net.logits(inputs + (np.arange(8) == 4)[:, None], lengths)
    assert np.flatnonzero(
        ~np.isclose(perturbed_logits, net.logits(inputs, lengths))
    ).tolist() == [3, 4, 5, 6]

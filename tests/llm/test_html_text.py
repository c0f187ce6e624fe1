import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from bidloom.llm.html_blocks import BlockParser
from bidloom.llm.html_examples import LayoutGenerator
from bidloom.llm.html_text import (
    LabellerConfig,
    featurize_blocks,
    fit_labeller,
    with_main_text,
)
from bidloom.llm.lstm import BiLstm
from tests.llm.corpus import generate_words

# All pages in this file are synthetic test data.
RNG = random.Random(1)
TITLE, FIRST, SECOND, OTHER = "Rain & shine", *(
    " ".join(generate_words(RNG, count)) + "." for count in (70, 45, 25)
)
ARTICLE = f"<h1>Rain &amp; shine</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Shop"))
    + "</ul>"
)
LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article>"
    f"<section id='comments'><h2>Replies</h2><article><p>{OTHER}</p></article></section></main>"
    f"<aside><p>{OTHER}</p></aside><form><p>Sign up today.</p><input></form><footer>{OTHER}</footer>",
    "class names": f"<body class='has-sidebar'><div class='cookieBar'>{OTHER}</div><div id=menu>{LINKS}</div>"
    f"<div class='wrap'><div class='post-body'>{ARTICLE}<div class='ad-slot'>{OTHER}</div></div>"
    f"<div class='comment'><p>{OTHER}</p></div></div><div class='site-footer'>All rights reserved.</div>",
    "markup that tells nothing": f"<div class=x1>{LINKS}</div><div class=x2>{ARTICLE}</div><div class=x3>{LINKS}</div>",
    "table layout": f"<table><tr><td>{LINKS}</td><td>{ARTICLE}</td></tr><tr><td><a>About</a> | <a>Jobs</a></table>",
    "title in a header": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<aside>{OTHER}</aside><p>{SECOND}",
    "page inside a form": f"<form><nav>{LINKS}</nav><main><article>{ARTICLE}</article></main><footer>{OTHER}</form>",
    "article alone": ARTICLE,
}


@pytest.fixture(scope="module")
def sample_pages(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.01" / "pages.parquet"))


@pytest.fixture(scope="module")
def labeller(sample_pages):
    return fit_labeller(sample_pages.where("page_id % 2 = 0"))


def extract_main_texts(spark, labeller, pages):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    ).withColumn("text", lit(1))
    return [
        row.text
        for row in with_main_text(pages_df, labeller).orderBy("page_id").collect()
    ]


def test_extracts_exact_article_text_from_held_out_pages(labeller, sample_pages):
    rows = with_main_text(sample_pages.where("page_id % 2 = 1"), labeller).collect()
    articles = [
        row.html.partition("<article>")[2].partition("</article>")[0] for row in rows
    ]
    assert [row.text for row in rows] == [
        "\n\n".join(block.text for block in BlockParser().blocks(article))
        for article in articles
    ]


def test_extracts_main_text_from_handwritten_layouts(spark, labeller):
    texts = dict(zip(LAYOUTS, extract_main_texts(spark, labeller, LAYOUTS.values())))
    assert texts == dict.fromkeys(LAYOUTS, f"{TITLE}\n\n{FIRST}\n\n{SECOND}")


def test_block_accuracy_on_unseen_layouts_and_text(labeller):
    generator = LayoutGenerator(
        [" ".join(generate_words(RNG, RNG.randint(5, 80))) + "." for _ in range(200)],
        random.Random(2),
    )
    is_correct = [
        (labeller.logits(featurize_blocks(blocks), np.array([len(blocks)])) > 0)
        == labels
        for blocks, labels in (generator.example() for _ in range(200))
    ]
    assert np.concatenate(is_correct).mean() > 0.95


def test_handles_edge_case_pages_duplicate_rows_and_long_page(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{SECOND}' * 5_000}<p>The end.</article><footer>{OTHER}"
    texts = extract_main_texts(
        spark, labeller, [None, "", f"<nav>{LINKS}</nav>", long_page, long_page]
    )
    assert (
        texts[:3] == [""] * 3
        and texts[3] == texts[4] == f"{SECOND}\n\n" * 5_000 + "The end."
    )


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert (
        with_main_text(
            pages_df, fit_labeller(pages_df, LabellerConfig(layouts=20, steps=5))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>c --><P>a<b>b</b>\n c<br>d",
            ["ab c d"],
        ),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2<div title='a>b'>y</b></p>z",
            ["<p> &amp; é😀 1 < 2", "y", "z"],
        ),
        ("<p>kept<svg/> too<script>never closed <p>", ["kept too"]),
        ("<div>" * 5_000 + "deep" + "</li>" * 5_000 + "<a href='cut", ["deep"]),
    ],
    ids=["unseen parts", "references", "unclosed script", "deep nesting"],
)
def test_parses_blocks_from_malformed_html(html, texts):
    assert [block.text for block in BlockParser().blocks(html)] == texts


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(3)
    network = BiLstm(
        {
            name: 5 * value.astype(float)
            for name, value in BiLstm.untrained(4, 3, rng).weights.items()
        }
    )
    inputs = rng.normal(size=(7, 4))
    lengths = np.array([2, 0, 4, 1])
    labels = np.array([1, 0, 0, np.nan, 1, 1, 0])

    def compute_loss(name, delta):
        logits = BiLstm(network.weights | {name: network.weights[name] + delta}).logits(
            inputs, lengths
        )
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / 7

    for name, gradient in network.gradients(inputs, lengths, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (compute_loss(name, delta) - compute_loss(name, -delta)) / 2, rel=1e-4
        )

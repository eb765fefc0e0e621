"""Tests for HTML block parsing, LSTM gradients and main text extraction on unseen layouts."""

import html
import re

import numpy as np
import pytest

from gridtide.llm.html_blocks import path_mask, extract_leaf_blocks
from gridtide.llm.lstm import BiLstm
from gridtide.llm.main_text import extract_main_text, train_labeller
from gridtide.llm.queries import page_main_text
from gridtide.sources.tables import create_small_df
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support import collect_sorted_rows


def pages(spark, htmls):
    rows = [(n or None, None, page) for n, page in enumerate(htmls)]
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def extract_expected_article(page):
    """Extract the article text, relying on sample pages always using the same few tags."""
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def read_sample_pages(spark, tables_dir):
    return spark.read.parquet(str(tables_dir / "pages.parquet"))


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return train_labeller(read_sample_pages(spark, data_dir / "sf0.01"), max_pages=200)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("a <b>bo</b>ld\n &amp;lt; &#x1F600;&nbsp;1 < 2", ["a bold &lt; 😀 1 < 2"]),
        ("<P>one<br/>two<p>three</div>four", ["one", "two", "three", "four"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<div hidden><div>a</div>b</div>c<span style='display: none'>d</span>e",
            ["ce"],
        ),
        ("<svg/>kept<svg><text>no</text></svg><style>never closed", ["kept"]),
        ("cut <a href='", ["cut"]),
        (f"&#{'9' * 5000};" + "<a " * 50_000, ["�"]),
    ],
    ids=["inline", "breaks", "unseen", "hidden", "drawings", "cut-off", "hostile"],
)
def test_extract_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_blocks_include_path_and_link_features():
    page = "<body class='has-sidebar'><div id=mainMenu><ul><li>x<li><a>to</a>go</ul></div><p>y"
    _, list_item, paragraph = extract_leaf_blocks(page)
    assert list_item[1:4] == (
        path_mask("body div .content .menu ul li"),
        path_mask("li"),
        0.5,
    )
    assert paragraph[1:6] == (path_mask("body p"), path_mask("p"), 0, 3, 1)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = BiLstm(4, width=3, dtype=np.float64)
    inputs = rng.normal(0, 9, (9, 4))
    lengths = np.array([2, 0, 6, 1])
    labels = np.array([1, 0, 0, -1, 1, 1, 0, -1, 1])

    def compute_loss():
        logits = net.logits(inputs, lengths)
        return (np.logaddexp(0, logits) - labels * logits)[labels >= 0].mean()

    for name, gradient in net.gradients(inputs, lengths, labels).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        base_loss = compute_loss()
        net.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        ), name


def test_lstm_learns_bidirectional_context():
    rng = np.random.default_rng(0)
    net = BiLstm(2, width=8)

    def make_batch():
        starts = rng.integers(0, 4, (16, 1))
        ends = rng.integers(5, 10, (16, 1))
        pos = np.arange(10)
        inputs = np.stack([pos == starts, pos == ends], axis=2).reshape(-1, 2)
        return (
            inputs.astype("f"),
            np.full(16, 10),
            ((pos > starts) & (pos < ends)).ravel() * 1,
        )

    net.fit(make_batch() for _ in range(200))
    inputs, lengths, labels = make_batch()
    assert np.array_equal(net.logits(inputs, lengths) > 0, labels)


def test_extracts_held_out_pages_with_and_without_semantic_markup(
    spark, data_dir, labeller
):
    originals = [
        row["html"] for row in read_sample_pages(spark, data_dir / "sf0.1").tail(500)
    ]
    non_semantic = [
        re.sub('(?<=[</])(nav|article|footer|div class="ad")>', "div>", x)
        for x in originals
    ]
    texts = extract_main_text(
        pages(spark, originals + non_semantic), labeller
    ).toPandas()["text"]
    is_correct = texts == [extract_expected_article(page) for page in originals] * 2
    assert is_correct[:500].all()
    assert is_correct[500:].mean() >= 0.95


def test_handles_unseen_layout_and_edge_case_pages(spark, labeller):
    paragraph, quote, noise = (
        " ".join(generate_words(30, seed)) + "." for seed in range(3)
    )
    page = f"""<body><div class="cookie-notice"><p>{noise}</div><header><h1>Site</h1></header>
        <main><article><header><h1>Title</h1></header><p>{paragraph}</p><div class=ad>{noise}</div>
        <h2>Part</h2><ul><li>an item</ul><blockquote>{quote}</blockquote>
        <form><label>Name</label><button>Send</button></form>
        <section id="comments"><article><p>{noise}</p></article></section></article></main>
        <aside><p>{noise}</aside><footer>{noise}</footer>"""
    long_page = f"<nav>menu</nav><article>{f'<p>{paragraph}' * 5000}</article>"
    htmls = [page, page, None, "", "<nav><a>Home</a></nav>", long_page]
    main_text = f"Title\n{paragraph}\nPart\nan item\n{quote}"
    actual = extract_main_text(pages(spark, htmls), labeller).collect()
    assert [row["text"] for row in actual] == [
        main_text,
        main_text,
        "",
        "",
        "",
        "\n".join([paragraph] * 5000),
    ]


def test_learns_from_prose_location_without_semantic_markup(spark):
    def make_prose(n_words, seed):
        return " ".join(generate_words(n_words, seed)) + "."

    def make_page(n):
        article = [
            make_prose(5, n),
            *(make_prose(8 + (n + k * 17) % 50, n + k) for k in range(4 + n % 4)),
        ]
        links = "".join(f"<li><a>{word}</a>" for word in generate_words(3 + n % 4, n))
        comments = "".join(
            f"<div><b>reader</b><p>{make_prose(14, n - k)}</div>" for k in range(n % 3)
        )
        markup = (
            f"<div>{make_prose(12, 0)}</div><table><tr><td><ul>{links}</ul><td><h1>{article[0]}</h1>"
            f"<p>{'<p>'.join(article[1:])}</table><div>{comments}</div><p>{make_prose(6, 1)}"
        )
        return markup, "\n".join(article)

    htmls, articles = zip(*map(make_page, range(150)), strict=True)
    result_df = extract_main_text(
        pages(spark, htmls[100:]), train_labeller(pages(spark, htmls[:100]))
    )
    assert tuple(row["text"] for row in result_df.collect()) == articles[100:]


def test_empty_input(spark):
    empty_df = pages(spark, [])
    assert extract_main_text(empty_df, train_labeller(empty_df)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, data_dir):
    rows = read_sample_pages(spark, data_dir / "sf0.001").collect()
    expected = sorted(
        (
            page_id,
            url,
            extract_expected_article(page),
            len(extract_expected_article(page)),
        )
        for page_id, url, page in rows
    )
    assert collect_sorted_rows(page_main_text(spark, data_dir / "sf0.001")) == expected

"""Tests for main text extraction. All HTML pages are synthetic."""

import random
import time
from itertools import product

import numpy as np
import pytest

from farelane.llm.crf import ChainModel, Chains
from farelane.llm.extraction import extract_main_text, fit_extractor, label_by_markup
from farelane.llm.html_blocks import parse_page
from farelane.llm.html_features import Layout
from tests.compare import values
from tests.llm.corpus import prose


def page(seed):
    """Generate an HTML page and its main text. Odd seeds wrap sections in plain ``div`` tags, not semantic markup."""
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return prose(rng.random().hex(), rng.randint(min_words, max_words))

    def wrap_section(tag, inner_html):
        return (
            f"<div>{inner_html}</div>"
            if seed % 2
            else f"<{tag}>{inner_html}</{tag.split()[0]}>"
        )

    lines = [
        random_text(3, 8),
        *(f"{random_text(2, 70)}." for _ in range(rng.randint(2, 8))),
    ]
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    menu = wrap_section(
        "nav",
        "".join(
            f'<li><a href="/">{random_text(1, 2)}</a>' for _ in range(rng.randint(2, 6))
        ),
    )
    comments = "".join(
        f"<div><h4>{random_text(1, 1)}</h4><p>{random_text(5, 60)}.</p></div>"
        for _ in range(rng.randrange(4))
    )
    body = [
        menu,
        wrap_section('div class="ad"', random_text(4, 20)),
        wrap_section("article", article),
        wrap_section('div id="comments"', comments),
    ]
    return (
        f"<title>{lines[0]}</title>{''.join(body)}{wrap_section('footer', random_text(3, 25))}",
        "\n".join(lines),
    )


def make_pages(spark, rows):
    return spark.createDataFrame(list(rows), "html string, main_text string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        make_pages(
            spark, [*map(page, range(150)), (None, "x"), ("<p>unlabelled", None)]
        ),
        max_chains=120,
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;</p><P>&lt;e&gt; &amp;amp; &#233;&copy",
            ["a bc d", "<e> &amp; é©"],
        ),
        (
            '<script>var a = "</p><p>";</SCRIPT ><style>p {}</style><!-- <p>x --><p title="a>b">c',
            ["c"],
        ),
        (
            "<p><b>open<br><p>next</p>one<br>line<br> <br>another",
            ["open", "next", "one line", "another"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d</div></div></b>e < f <3",
            ["a", "b", "c", "d", "e < f <3"],
        ),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><button>d</button><svg/>e',
            ["be"],
        ),
        (
            "<title>t</title><table><tr><td>a<td>b<tr><td>c</table><p>cut <a href='",
            ["a", "b", "c", "cut"],
        ),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(8),
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_parses_pathological_markup_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "<div>x",
        "<a ",
        "<b><p></i>x",
        '<a b="',
        "<!--",
        "<i><div></i>",
        "<script",
    ):
        Layout(parse_page(fragment * 20_000)).block_features()
    assert time.process_time() - start_time < 15


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 7, 11, 11])
    chains = Chains(rng.integers(0, 2, (11, 4)), rng.integers(0, 2, (11, 3)), offsets)
    chains.edges[[0, 1, 7]] = 0
    model = ChainModel(rng.normal(size=4), rng.normal(size=(3, 2, 2)))
    expected_labels = []
    expected_marginals = []
    log_partition = 0
    for start, end in zip(offsets, offsets[1:]):
        paths = np.array(list(product((0, 1), repeat=end - start)), int)
        scores = paths @ chains.items[start:end] @ model.item_weights
        for i in range(1, end - start):
            scores += (
                chains.edges[start + i]
                @ model.edge_weights[:, paths[:, i - 1], paths[:, i]]
            )
        expected_labels += paths[scores.argmax()].tolist()
        expected_marginals += (np.exp(scores) @ paths / np.exp(scores).sum()).tolist()
        log_partition += np.log(np.exp(scores).sum())
    assert model.decode(chains).tolist() == expected_labels
    assert model.marginals(chains)[:2] == (
        pytest.approx(log_partition),
        pytest.approx(np.array(expected_marginals)),
    )


def test_extracts_held_out_pages_with_and_without_semantic_markup(spark, model):
    results = values(
        extract_main_text(make_pages(spark, map(page, range(1000, 1200))), model),
        "text",
        "main_text",
    )
    assert np.mean([actual == expected for actual, expected in results]) >= 0.97


def test_extracts_null_empty_and_very_long_pages(spark, model):
    lines = [f"{prose(seed, 20)}." for seed in range(3000)]
    long_page = (
        "<nav><a href=/>home</a></nav><article><p>" + "<p>".join(lines),
        "\n".join(lines),
    )
    rows = [
        (None, ""),
        ("", ""),
        ("<html><script>x</script>", ""),
        long_page,
        long_page,
    ]
    results = values(
        extract_main_text(make_pages(spark, rows), model), "text", "main_text"
    )
    assert len(results) == len(rows) and all(
        actual == expected for actual, expected in results
    )


def test_label_by_markup_only_labels_single_article_pages(spark):
    nested_html = "<article><header><h1>a</h1>by b</header><p>c<aside>d</aside></article><div class=comments><article>e"
    rows = [
        page(0),
        page(1),
        (nested_html, None),
        ("<article>a</article><article>b</article>", None),
        (None, None),
    ]
    assert values(
        label_by_markup(make_pages(spark, rows).drop("main_text")), "main_text"
    ) == ["a\nc", page(0)[1]]


def test_untrained_model_returns_empty_text(spark):
    assert values(
        extract_main_text(
            make_pages(spark, [page(0)]), fit_extractor(make_pages(spark, []))
        ),
        "text",
    ) == [""]

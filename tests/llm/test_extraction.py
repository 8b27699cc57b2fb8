"""Tests for HTML block segmentation and CRF-based main text extraction on unseen pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketweave.llm.crf import CRFModel, forward_backward
from marketweave.llm.extraction import (
    extract_block_features,
    extract_main_text,
    fit_extractor,
    label_pages,
)
from marketweave.llm.html_blocks import parse_leaf_blocks
from tests.llm.corpus import generate_text
from tests.support import frame, rows

LABELLED_SCHEMA = "html string, main_text string"
PAGES_SCHEMA = "page_id long, html string, text string, n_chars string"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d</p><div>e<p>f</p>g</div>", ["a bc d", "e", "f", "g"]),
        ("<p>&lt;&amp;amp;&#233;&#xE9;&copy &am &nbsp;x</p>", ["<&amp;éé© &am x"]),
        (
            "<p><b>open<br><p>next<br>line<li>one<li>two",
            ["open", "next line", "one", "two"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style>x<!-- <p>c -->y',
            ["xy"],
        ),
        (
            '<p hidden>a<p style="DISPLAY: none">b<p>c<noscript><p>d</p></noscript>e',
            ["ce"],
        ),
        ('</div></p><P title="a>b">1 < 2<![if x]></span></P><![bogus', ["1 < 2"]),
        (
            "\ufeff<!DOCTYPE html><table><tr><td>a<td>b<tr><td>c</table>",
            ["a", "b", "c"],
        ),
        ("<p>a<svg><path/><title>icon</title></svg>b<button>Go</button></p>", ["ab"]),
    ],
)
def test_parses_leaf_blocks(html, blocks):
    assert [block.text for block in parse_leaf_blocks(html)][: len(blocks)] == blocks


def test_blocks_record_role_link_chars_and_ancestry():
    html = """<head><body class="sidebar"><div class="has-sidebar post"><h1>a</h1>
        <p>b <a href=x>cd</a><div id="readerComments"><article><p>e</p></article></div>
        <p class="shadow">f"""
    blocks = parse_leaf_blocks(html)
    actual = [
        (b.element.role, b.link_chars, "role:comments" in b.element.ancestry)
        for b in blocks
    ]
    assert actual == [
        ("content", *rest) for rest in [(0, False), (2, False), (0, True), (0, False)]
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ <! [ -- ? & # ; x 9 p div a li td script = ' /".split())
    )
)
def test_extracts_features_from_arbitrary_markup(fragments):
    blocks = parse_leaf_blocks("".join(fragments))
    assert len(extract_block_features(blocks)) == len(blocks)


def test_deeply_nested_page_parses_in_linear_time():
    blocks = parse_leaf_blocks("<div><b>x</i>" * 30_000 + "&#" + "9" * 5_000 + ";")
    assert len(extract_block_features(blocks)) == 30_000


@pytest.mark.parametrize("length", [1, 2, 6])
def test_decode_and_forward_backward_match_brute_force(length):
    scores = np.random.default_rng(length).normal(size=(length, 3)) * 2
    paths = list(product([False, True], repeat=length))
    indicators = np.array(
        [
            [(curr, curr > prev, curr < prev) for prev, curr in zip((False, *p), p)]
            for p in paths
        ]
    )
    weights = np.exp((indicators * scores).sum(axis=(1, 2)))
    model = CRFModel(
        {str(n): n + 1 for n in range(length)}, np.vstack([np.zeros(3), scores])
    )
    assert (
        tuple(model.decode([[str(n), "unseen"] for n in range(length)]))
        == paths[weights.argmax()]
    )
    log_partition, marginals = forward_backward(
        np.vstack([np.zeros((3, 3)), scores]), np.array([3, length])
    )
    assert log_partition == pytest.approx(np.log(8 * weights.sum()))
    assert marginals[3:] == pytest.approx(
        np.tensordot(weights / weights.sum(), indicators, 1)
    )


def generate_page(rng, num_paragraphs=None):
    """Return (HTML, main text) for an article with boilerplate. Half have no tag or class hints."""

    def random_text(num_words):
        return " ".join(generate_text(rng, num_words).split())

    def wrap(tag, inner):
        return (
            f"<{tag}>{inner}</{tag.split()[0]}>" if has_hints else f"<div>{inner}</div>"
        )

    has_hints = rng.random() < 0.5
    main_blocks = [
        random_text(5),
        *(
            random_text(rng.randint(1, 60))
            for _ in range(num_paragraphs or rng.randint(2, 6))
        ),
    ]
    menu = wrap(
        "nav",
        "".join(
            f"<li><a href=/>{random_text(1)}</a>" for _ in range(rng.randint(2, 6))
        ),
    )
    article = wrap(
        "article",
        f"<h1>{main_blocks[0]}</h1>" + "".join(f"<p>{p}</p>" for p in main_blocks[1:]),
    )
    comments = wrap(
        "div class=comments", f"<p>{random_text(30)}</p>" * rng.randint(0, 2)
    )
    html = (
        menu
        + wrap("div class=ad", random_text(8))
        + article
        + comments
        + wrap("footer", f"© {random_text(6)}")
    )
    return html, "\n\n".join(main_blocks)


def test_extracts_full_text_from_unseen_and_edge_case_pages(spark):
    rng = random.Random(8)
    labelled = [generate_page(rng) for _ in range(60)] + [
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    model = fit_extractor(frame(spark, labelled, LABELLED_SCHEMA))
    pages = [generate_page(rng) for _ in range(40)] + [generate_page(rng, 3_000)]
    pages += [pages[0], (None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", "")]
    pages_df = frame(
        spark,
        [(n or None, html, "old", "old") for n, (html, _) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    extracted_df = extract_main_text(pages_df, model).select(
        "page_id", "text", "n_chars"
    )
    assert rows(extracted_df) == [
        (n or None, text, len(text)) for n, (_, text) in enumerate(pages)
    ]


def test_model_fitted_on_empty_data_extracts_no_text(spark):
    model = fit_extractor(frame(spark, [], LABELLED_SCHEMA))
    assert rows(extract_main_text(frame(spark, [], PAGES_SCHEMA), model)) == []
    pages_df = frame(spark, [(1, "<article><p>text", None, None)], PAGES_SCHEMA)
    assert rows(extract_main_text(pages_df, model).select("text")) == [("",)]


def test_labels_use_markup_and_exclude_per_host_boilerplate(spark):
    def build_page(text):
        return f"<nav>Home</nav><main><article><div><p>{text}</div><p>Visit us</article></main>"

    texts = [f"Made-up article number {n}" for n in range(5)]
    pages = [("https://a.example/x", build_page(text)) for text in texts[:3]]
    pages += [("https://b.example/x", build_page(texts[3]))] * 3 + [
        ("no address", build_page(texts[4]))
    ]
    pages += [
        (None, html) for html in (None, "<p>Unmarked", "<article>A</article><article>B")
    ]
    input_rows = [(n, *row) for n, row in enumerate(pages)]
    labelled_df = label_pages(
        frame(spark, input_rows, "page_id long, url string, html string")
    )
    expected = texts[:3] + [f"{texts[n]}\n\nVisit us" for n in (3, 3, 3, 4)]
    assert [text for _, text in rows(labelled_df)] == expected

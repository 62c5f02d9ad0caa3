"""Tests for HTML leaf block parsing, the CRF against brute-force enumeration, and extraction from unseen pages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from sendledger.llm import queries
from sendledger.llm.crf import FeatureSequence, CrfModel, train_crf
from sendledger.llm.html_blocks import parse_page
from sendledger.llm.main_text import (
    extract_main_text,
    extract_page_text,
    train_extractor,
)
from tests.llm.corpus import random_prose, with_clashing_columns
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELLED_PAGES_SCHEMA = "html string, main_blocks array<string>"


def made_up_page(seed):
    rng = random.Random(seed)

    def random_text(max_words):
        return random_prose(rng.random(), rng.randint(2, max_words))

    title = random_text(8)
    paragraphs = [random_text(60) for _ in range(rng.randint(1, 6))]
    boilerplate = [
        f"<nav><ul>{''.join(f'<li><a href=/>{random_text(2)}</a>' for _ in range(4))}</ul></nav>",
        f"<div class={rng.choice(['ad', 'cookieNotice', 'sidebar'])}>{random_text(30)}</div>",
        f"<div id=comments><article><p>{random_text(60)}</article><article><p>{random_text(60)}</article></div>",
        f"<form><p>{random_text(9)}<button>{random_text(2)}</button></form>",
        f"<footer><p>{random_text(30)}</footer>",
    ]
    parts = [
        f"<article><h1>{title}</h1>{''.join(f'<p>{paragraph}' for paragraph in paragraphs)}</article>",
        *rng.sample(boilerplate, 3),
    ]
    return f"<title>{title}</title><body>{''.join(rng.sample(parts, 4))}", [
        title,
        *paragraphs,
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark,
        LABELLED_PAGES_SCHEMA,
        [*map(made_up_page, range(80)), (None, ["x"]), ("<p>x", None), ("", [None])],
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a\n\t b<br>c<p> d <b>e</b>f</p>", ["a b c", "d ef"]),
        ("<div>a<div>b</div>c</div></div></td>d", ["a", "b", "c", "d"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a<svg/>b",
            ["ab"],
        ),
        ("<p>&amp;lt; &#233;&#x1F600;&nbsp;&copy &nosuch;", ["&lt; é😀 © &nosuch;"]),
        ("<p title='a>b'>1 < 2<![bogus]> 3", ["1 < 2 3"]),
        (" <p> </p> ", []),
    ],
)
def test_parses_leaf_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_omitted_end_tags_do_not_cause_nesting():
    page = parse_page(
        "<ul><li><p>a<li><a href=/>b</a> c</ul><table><tr><td>d<tr><td>e</table>f"
    )
    actual = [
        (block.element.tag, block.element.parent.tag, block.link_chars)
        for block in page.blocks[:-1]
    ]
    assert actual == [("p", "li", 0), ("li", "ul", 1), ("td", "tr", 0), ("td", "tr", 0)]
    assert page.blocks[-1].element.parent is None


def random_chain(rng, length):
    return FeatureSequence(
        [rng.sample("abcd", 2) for _ in range(length)], rng.choices((0, 1), k=length)
    )


def path_score(model, sequence, labels):
    emission_score = sum(
        model.weights[name]
        for features, label in zip(sequence.features, labels)
        if label
        for name in features
    )
    return emission_score + sum(
        model.transitions[transition_type][a][b]
        for transition_type, (a, b) in zip(sequence.joints[1:], pairwise(labels))
    )


def test_viterbi_finds_highest_scoring_path():
    rng = random.Random(1)
    for length in [0, 1, *[7] * 30]:
        transitions = [[[rng.gauss(), rng.gauss()] for _ in range(2)] for _ in range(2)]
        model, sequence = CrfModel(
            {name: rng.gauss() for name in "abcd"}, transitions
        ), random_chain(rng, length)
        best_score = max(
            path_score(model, sequence, labels)
            for labels in product((0, 1), repeat=length)
        )
        assert path_score(model, sequence, model.decode(sequence)) == pytest.approx(
            best_score
        )


def test_training_maximizes_regularized_log_likelihood():
    rng = random.Random(2)
    sequences = [random_chain(rng, rng.randint(1, 5)) for _ in range(25)]
    labels = [
        [
            int(("a" in features) != (rng.random() < 0.2))
            for features in sequence.features
        ]
        for sequence in sequences
    ]

    def objective(parameters):
        model = CrfModel(dict(zip("abcd", parameters)), parameters[4:].reshape(2, 2, 2))
        all_path_scores = [
            [
                path_score(model, sequence, path)
                for path in product((0, 1), repeat=len(sequence.joints))
            ]
            for sequence in sequences
        ]
        observed_score = sum(
            path_score(model, *example) for example in zip(sequences, labels)
        )
        return (
            observed_score
            - sum(map(np.logaddexp.reduce, all_path_scores))
            - parameters @ parameters / 2
        )

    model = train_crf(sequences, labels, joints=2)
    fitted_params = np.append(
        [model.weights[name] for name in "abcd"], model.transitions
    )
    assert all(
        objective(fitted_params + step) < objective(fitted_params)
        for step in np.vstack([np.eye(12), -np.eye(12)]) / 20
    )


def test_extracts_text_from_unseen_and_edge_case_pages(spark, labelled):
    unseen_pages = [made_up_page(seed) for seed in range(100, 140)]
    cases = [
        (page_id, "u", html, " ".join(blocks))
        for page_id, (html, blocks) in enumerate(unseen_pages)
    ]
    long_page = f"<article><h1>Title</h1>{'<p>a few words</p>' * 20_000}</article><footer>end</footer>"
    cases += [
        cases[0],
        (None, None, None, ""),
        (50, "u", "", ""),
        (51, "u", long_page, "Title" + " a few words" * 20_000),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    result = queries.page_texts(
        pages_df.withColumn("text", pages_df.url), with_clashing_columns(labelled)
    )
    assert_same_rows(
        result, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


def test_handles_empty_tables_and_deep_nesting(spark, labelled):
    assert extract_main_text(
        make_df(spark, PAGES_SCHEMA, []), train_extractor(labelled)
    ).isEmpty()
    assert (
        extract_page_text(
            "<div>x" * 20_000,
            train_extractor(make_df(spark, LABELLED_PAGES_SCHEMA, [])),
        )
        == ""
    )

"""Test the class-based language model against reference formulas, and exchange clustering against known classes."""

import random
import re
import zlib
from collections import Counter
from itertools import pairwise, product
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from sendledger.llm import queries
from sendledger.llm.class_model import score_documents, train_class_model
from sendledger.llm.exchange import count_class_bigrams, run_exchange_clustering
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_prose,
    read_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows

END_TOKEN = None


def tokenize_text(text):
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END_TOKEN,
    ]


def test_scores_match_reference_formulas(spark):
    train_rows = [*edge_case_rows(), (20, "The THE É é", None, None)]
    eval_rows = [
        *train_rows,
        (21, f"the unseen {random_prose('new', 50)} ÿ", None, None),
    ]
    params = {"classes": 6, "word_units": 20, "ending_units": 7, "head_words": 100}
    model = train_class_model(
        with_clashing_columns(make_documents(spark, train_rows)), **params
    )

    words = sorted({token for row in eval_rows for token in tokenize_text(row[1])[:-1]})
    class_of = {
        END_TOKEN: 0,
        **dict(
            zip(words, model.unit_classes[model.lexicon.look_up(pa.array(words))[1]])
        ),
    }
    counts = Counter(token for row in train_rows for token in tokenize_text(row[1]))
    bigrams = Counter(
        pair
        for row in train_rows
        for pair in pairwise(map(class_of.get, [END_TOKEN, *tokenize_text(row[1])]))
    )
    class_totals = Counter(model.unit_classes[-params["ending_units"] :])
    for token, count in counts.items():
        class_totals[class_of[token]] += count + 1
    transitions = {}
    for prev_class, next_class in product(class_totals, class_totals):
        observed = [
            count for (first, _), count in bigrams.items() if first == prev_class
        ]
        prior = (len(observed) + 1) * class_totals[next_class] / class_totals.total()
        transitions[prev_class, next_class] = (
            bigrams[prev_class, next_class] + prior
        ) / (sum(observed) + len(observed) + 1)

    def expected_row(doc_id, text, *_):
        tokens = tokenize_text(text)
        base_score = sum(
            log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        score = sum(
            log10(
                transitions[class_of[prev], class_of[token]]
                * (counts[token] + 1)
                / class_totals[class_of[token]]
            )
            for prev, token in pairwise([END_TOKEN, *tokens])
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    assert (model.tokens, model.types) == (counts.total(), len(counts))
    assert model.transitions.sum(1) == pytest.approx(1)
    result = score_documents(
        with_clashing_columns(make_documents(spark, eval_rows)), model
    )
    assert_same_rows(result, [expected_row(*row) for row in eval_rows])


def test_exchange_clustering_recovers_known_classes():
    rng = random.Random(2)
    bigrams = np.zeros((13, 13))
    parts_of_speech = [range(1, 4), range(4, 9), range(9, 13)]
    for _ in range(500):
        for pair in pairwise([0, *map(rng.choice, parts_of_speech * 2), 0]):
            bigrams[pair] += 1
    assignments = run_exchange_clustering(bigrams, classes=4, max_passes=10)
    members = [
        np.flatnonzero(assignments == class_id).tolist() for class_id in range(4)
    ]
    assert sorted(members) == [[0], *map(list, parts_of_speech)]


def test_exchange_clustering_converges_to_local_optimum():
    def log_likelihood(assignments):
        counts = count_class_bigrams(bigrams, assignments, 5)
        return sum(n * np.log(n) for n in counts.ravel() if n) - 2 * sum(
            n * np.log(n) for n in counts.sum(0) if n
        )

    tokens = np.random.default_rng(3).geometric(0.15, 2000) % 20
    bigrams = np.zeros((20, 20))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    assignments = run_exchange_clustering(bigrams, classes=5, max_passes=50)
    for unit, target in product(range(1, 20), range(1, 5)):
        assert (
            log_likelihood(np.where(np.arange(20) == unit, target, assignments))
            <= log_likelihood(assignments) + 1e-6
        )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_tables):
    result = queries.class_model_scores(spark, medium_tables).toPandas()
    train_rows = [
        row
        for row in read_rows(medium_tables)
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 != 2
    ]
    assert set(result.doc_id[~result.held_out]) == {row["doc_id"] for row in train_rows}
    assert set(result.train_tokens) == {
        sum(len(tokenize_text(row["text"])) for row in train_rows)
    }
    held_out = result[result.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_model_trained_on_empty_corpus_scores_documents(spark, no_docs):
    model = train_class_model(no_docs, ending_units=9)
    expected = [(0, 3, 0, 0.0, -3.0, 10.0), (1, 1, 0, 0.0, -1.0, 10.0)]
    assert_same_rows(
        score_documents(make_documents(spark, ["two words", None]), model), expected
    )
    assert score_documents(no_docs, model).isEmpty()

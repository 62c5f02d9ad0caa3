"""Tests for language identification: parity with a reference naive Bayes model and held-out accuracy."""

import re
from collections import Counter
from math import exp, log

import pytest
from pyspark.sql import functions as F

from sendledger.llm import language_id, queries
from sendledger.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_prose,
    read_rows,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows


def extract_ngrams(text):
    words = [f" {word} " for word in re.findall(r"[a-z\x80-\U0010ffff]+", text.lower())]
    ngrams = (
        word[i : i + n]
        for word in words
        for n in (1, 2, 3, 4)
        for i in range(len(word) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_posteriors_match_naive_bayes_without_hashing(spark):
    training_data = [
        ("en", "The cat, the hat."),
        ("en", "that"),
        ("fr", "Le chat été"),
        ("zh", "猫和帽子"),
    ]
    texts = ["CHAT", "hat 42", "ét", "帽子", "x" + " " * 70_000 + "the"]
    model = train_language_model(
        make_documents(spark, [(0, text, lang, None) for lang, text in training_data])
    )

    def joint_log_prob(language, text):
        examples = [example for lang, example in training_data if lang == language]
        counts = Counter(
            ngram for example in examples for ngram in extract_ngrams(example)
        )
        total = counts.total() + 0.05 * 2**model.hasher.bits
        return (
            log(len(examples))
            + sum(log((counts[ngram] + 0.05) / total) for ngram in extract_ngrams(text))
            / 4
        )

    for doc_id, language, score in collect_rows(
        identify_languages(make_documents(spark, texts), model)
    ):
        log_probs = {
            name: joint_log_prob(name, texts[doc_id]) for name in model.languages
        }
        assert language == max(log_probs, key=log_probs.get)
        assert score == pytest.approx(
            exp(log_probs[language]) / sum(map(exp, log_probs.values())), rel=1e-4
        )


def test_held_out_accuracy_without_label_leakage(spark, tmp_path, medium_tables):
    result = queries.languages(spark, medium_tables)
    held_out = dict(collect_rows(result.filter("held_out"), "doc_id", "lang_pred"))
    rows = read_rows(medium_tables)
    assert (
        sum(held_out.get(row["doc_id"]) == row["lang"] for row in rows)
        >= 0.98 * len(held_out)
        > 100
    )
    relabelled_rows = [
        (
            row["doc_id"],
            row["text"],
            "xx" if row["doc_id"] in held_out else row["lang"],
            None,
        )
        for row in rows
    ]
    assert_same_rows(
        queries.languages(spark, write_documents(tmp_path, relabelled_rows)), result
    )


def test_long_text_is_not_truncated(spark):
    other_vocabulary = "ska tro pli gru".split()
    model = train_language_model(
        make_documents(
            spark,
            [
                (0, random_prose(0, 99), "aa", None),
                (1, random_prose(1, 99, other_vocabulary), "bb", None),
            ],
        )
    )
    text = f"{random_prose(2, 20_000)} {random_prose(3, 60_000, other_vocabulary)}"
    assert collect_rows(identify_languages(make_documents(spark, [text]), model)) == [
        (0, "bb", 1.0)
    ]


def test_handles_edge_cases_and_empty_tables(spark, odd_docs, no_docs):
    model = train_language_model(odd_docs)
    result = identify_languages(odd_docs, model)
    assert result.filter("score BETWEEN 0 AND 1").count() == len(edge_case_rows())
    assert_same_rows(
        result.filter("lang_pred = 'und'"),
        [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, None)],
    )
    assert collect_rows(
        identify_languages(make_documents(spark, ["12 😀 …"]), model)
    ) == [(0, "und", 0.0)]
    assert identify_languages(no_docs, model).isEmpty()
    assert set(
        collect_rows(
            identify_languages(odd_docs, train_language_model(no_docs)), "lang_pred"
        )
    ) == {("und",)}


def test_ties_are_broken_alphabetically(spark):
    duplicates_df = make_documents(
        spark, [(0, "same", "bb", None), (1, "same", "aa", None)]
    )
    assert_same_rows(
        identify_languages(duplicates_df, train_language_model(duplicates_df)),
        [(0, "aa", 0.5), (1, "aa", 0.5)],
    )


def test_model_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 1 << 12)
    labelled_df = spark.range(5000).select(
        F.col("id").cast("string").alias("lang"), F.lit("text").alias("text")
    )
    assert train_language_model(labelled_df.limit(20)).log_probabilities.shape == (
        20,
        128,
    )
    with pytest.raises(ValueError, match="cannot be a language"):
        train_language_model(labelled_df)

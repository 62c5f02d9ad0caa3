"""Tests for the CNN toxicity classifier: gradients, calibration and held-out accuracy."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from sendledger.llm import queries
from sendledger.llm.text_cnn import CnnSettings, TextCnn, encode_words, train_cnn
from tests.llm.corpus import make_documents, random_prose

LABELS_SCHEMA = "doc_id bigint, toxic int"
FAST_CNN_SETTINGS = CnnSettings(steps=150)


def text_with_phrase(seed, phrase):
    return f"{random_prose(seed, 12)} {phrase} {random_prose(-seed, 12)}"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    labels = np.array([1, 0, 1])
    word_ids, offsets = encode_words(pa.array(["one two three four", "", "two five"]))
    shapes = [(1 << 19, 2), (4, 6), 4, 4, 1]
    model = TextCnn(*(rng.standard_normal(shape, np.float32) / 2 for shape in shapes))

    def compute_loss():
        logits = model.logits(word_ids, offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    embedding_rows, gradients = model.gradients(word_ids, offsets, labels)
    for name, gradient in vars(gradients).items():
        indices = embedding_rows if name == "embeddings" else ...
        perturbation = 1e-3 * rng.standard_normal(gradient.shape)
        baseline_loss = compute_loss()
        getattr(model, name)[indices] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=0.05, abs=1e-5
        )
        getattr(model, name)[indices] -= perturbation


def test_multi_word_filters_learn_word_order():
    def make_examples(seeds):
        texts = [
            text_with_phrase(seed, "grolk you" if seed % 2 else "you grolk")
            for seed in seeds
        ]
        return *encode_words(pa.array(texts)), np.array(seeds) % 2

    word_ids, offsets, labels = make_examples(range(1, 601))
    model = train_cnn(np.split(word_ids, offsets[1:-1]), labels, CnnSettings())
    word_ids, offsets, labels = make_examples(range(1001, 1101))
    assert ((model.logits(word_ids, offsets) > 0) == labels).mean() >= 0.95

"""Perplexity under a Brown class-based bigram model.

``P(word | previous) = P(class of word | class of previous) * P(word | its class)``, with classes found by
exchange clustering. Clustering operates on *units*: each frequent word has its own unit, and all other words,
including unseen ones, are hashed into shared units by suffix. This keeps the unit bigram matrix at a fixed
size while still counting every token in the corpus.

Every word, however rare, keeps its own count for its emission probability. The vocabulary grows with the
corpus, so it is looked up with a join; only its head (the hot keys of that join) is shipped with the tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.functions.numbers import coalesce_zero
from sendledger.llm.batches import (
    hash_words,
    sizes_to_offsets,
    offsets_to_row_indices,
    pad_rows,
    slice_batches,
    split_words,
)
from sendledger.llm.exchange import (
    BOUNDARY_ID,
    count_class_bigrams,
    run_exchange_clustering,
)
from sendledger.llm.rows import materialize_with_row_ids
from sendledger.llm.text import sanitize_text
from sendledger.sources.scratch import materialize

# Longer words are excluded from the vocabulary head to bound its size in bytes.
_MAX_HEAD_WORD_LENGTH = 64
_SUFFIX_LENGTH = 3
_SLICE_BYTES = 4 << 20
_BIGRAM_SCHEMA = "unit bigint, followers array<smallint>, counts array<bigint>"


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary head, sorted by descending frequency, and the mapping from any word to its unit."""

    words: pa.Array
    counts: np.ndarray
    word_units: int
    ending_units: int

    @property
    def units(self) -> int:
        """The total number of units: the text boundary, the frequent words and the suffix buckets."""
        return 1 + self.word_units + self.ending_units

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank in the vocabulary head (-1 if absent) and its unit id."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        unit_ids = ranks.astype(np.int64) + 1
        is_rare = (ranks < 0) | (ranks >= self.word_units)
        suffix_hashes = hash_words(
            pc.utf8_slice_codeunits(words.filter(is_rare), -_SUFFIX_LENGTH)
        )
        unit_ids[is_rare] = 1 + self.word_units + suffix_hashes % self.ending_units
        return ranks, unit_ids


@dataclass(frozen=True)
class ClassModel:
    """A trained model. Each of the ``texts`` has one end token, which is included in ``tokens`` and ``types``."""

    vocabulary: DataFrame
    lexicon: Lexicon
    texts: int
    tokens: int
    types: int
    unit_classes: np.ndarray
    transitions: np.ndarray
    class_masses: np.ndarray


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    word_units: int = 1500,
    ending_units: int = 500,
    head_words: int = 1 << 17,
    max_passes: int = 8,
) -> ClassModel:
    """Train the model on every token of every text: its ASCII-lowercased words plus one end token.

    Emissions use add-one smoothing, with one unseen word reserved per suffix bucket. Transitions are
    interpolated with the class frequencies using Witten-Bell smoothing. An empty corpus yields a
    uniform model. ``head_words`` only affects performance, provided it is at least ``word_units``.
    """
    texts_df = docs.select(sanitize_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, count bigint")
    vocabulary_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    short_words_df = vocabulary_df.filter(
        F.octet_length("word") <= _MAX_HEAD_WORD_LENGTH
    )
    head = short_words_df.orderBy(F.desc("count"), "word").limit(head_words).toArrow()
    lexicon = Lexicon(
        head["word"].combine_chunks(),
        head["count"].to_numpy(),
        min(word_units, len(head)),
        ending_units,
    )

    bigrams = _count_unit_bigrams(texts_df, lexicon)
    unit_classes = run_exchange_clustering(bigrams, classes, max_passes)
    n_texts = int(bigrams[BOUNDARY_ID].sum())
    types_per_unit = _count_types_per_unit(vocabulary_df, lexicon)
    pseudocounts = types_per_unit + (np.arange(lexicon.units) > lexicon.word_units)
    pseudocounts[BOUNDARY_ID] = 1
    class_masses = np.bincount(unit_classes, bigrams.sum(0) + pseudocounts, classes)

    class_bigrams = count_class_bigrams(bigrams, unit_classes, classes)
    backoff_counts = np.count_nonzero(class_bigrams, axis=1)[:, None] + 1
    transitions = (
        class_bigrams + backoff_counts * class_masses / class_masses.sum()
    ) / (class_bigrams.sum(1)[:, None] + backoff_counts)
    n_types = int(types_per_unit.sum()) + (n_texts > 0)
    return ClassModel(
        vocabulary_df,
        lexicon,
        n_texts,
        int(bigrams.sum()),
        n_types,
        unit_classes,
        transitions,
        class_masses,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return each document's log10 probability as ``score``, along with its per-token ``perplexity``.

    ``base_score`` is the log10 probability under an add-one unigram baseline. ``n_known`` is how many of the
    ``n_tokens`` were seen in training. A null or blank text is scored as a single end token.
    """
    transition_scores = np.log10(
        np.where(model.class_masses > 0, model.transitions, 1)
        / np.maximum(model.class_masses, 1)
    )
    head_scores_df = materialize_with_row_ids(
        docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        ).mapInArrow(
            partial(
                _score_head_words, model.lexicon, model.unit_classes, transition_scores
            ),
            "doc_id bigint, n_tokens bigint, head_known bigint, head_log double, class_log double, tail array<string>",
        )
    )
    tail_scores_df = (
        head_scores_df.select("row", F.explode("tail").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("tail_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("tail_log"),
        )
    )
    n_tokens = F.col("n_tokens")
    log_counts = F.col("head_log") + coalesce_zero("tail_log") + log10(model.texts + 1)
    score = log_counts + F.col("class_log")
    return head_scores_df.join(tail_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (
            F.col("head_known") + coalesce_zero("tail_known") + int(model.texts > 0)
        ).alias("n_known"),
        (log_counts - n_tokens * log10(model.tokens + model.types + 1)).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        yield pa.record_batch(
            _tokenize(batch["text"])[0].value_counts().flatten(), ["word", "count"]
        )


def _count_unit_bigrams(texts_df: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Count unit bigrams into a fixed-size matrix per partition, then shuffle by unit and sum the partial counts."""
    n_units = lexicon.units

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigram_counts = np.zeros(n_units * n_units, np.int64)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words, offsets = _tokenize(batch["text"])
            # Each text's trailing boundary token also starts the next text; np.roll wraps the last one to the first.
            unit_ids, _ = pad_rows(lexicon.look_up(words)[1], offsets, 1)
            np.add.at(bigram_counts, np.roll(unit_ids, 1) * n_units + unit_ids, 1)
        yield _to_sparse_rows(bigram_counts, n_units)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_sparse_rows(_sum_sparse_rows(batches, n_units), n_units)

    sparse_rows_df = (
        texts_df.mapInArrow(count_partition, _BIGRAM_SCHEMA)
        .repartition("unit")
        .mapInArrow(merge_counts, _BIGRAM_SCHEMA)
    )
    return (
        _sum_sparse_rows(sparse_rows_df.toArrow().to_batches(), n_units)
        .reshape(n_units, n_units)
        .astype(float)
    )


def _to_sparse_rows(bigram_counts: np.ndarray, n_units: int) -> pa.RecordBatch:
    flat_indices = np.flatnonzero(bigram_counts)
    row_indices, row_sizes = np.unique(flat_indices // n_units, return_counts=True)
    offsets = sizes_to_offsets(row_sizes).astype(np.int32)
    col_indices = pa.ListArray.from_arrays(
        offsets, (flat_indices % n_units).astype(np.int16)
    )
    counts = pa.ListArray.from_arrays(offsets, bigram_counts[flat_indices])
    return pa.record_batch(
        {"unit": row_indices, "followers": col_indices, "counts": counts}
    )


def _sum_sparse_rows(batches: Iterator[pa.RecordBatch], n_units: int) -> np.ndarray:
    bigram_counts = np.zeros(n_units * n_units, np.int64)
    for batch in batches:
        row_indices = np.repeat(
            batch["unit"].to_numpy(), batch["followers"].value_lengths().to_numpy()
        )
        flat_indices = row_indices * n_units + batch["followers"].flatten().to_numpy()
        np.add.at(bigram_counts, flat_indices, batch["counts"].flatten().to_numpy())
    return bigram_counts


def _count_types_per_unit(vocabulary_df: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Count the distinct words in each unit."""

    def map_words_to_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"unit": frequent_lexicon.look_up(batch["word"])[1]})

    frequent_words = pa.array(
        lexicon.words[: lexicon.word_units].to_pylist(), lexicon.words.type
    )
    frequent_lexicon = Lexicon(
        frequent_words,
        lexicon.counts[: lexicon.word_units],
        lexicon.word_units,
        lexicon.ending_units,
    )
    type_counts = (
        vocabulary_df.select("word")
        .mapInArrow(map_words_to_units, "unit bigint")
        .groupBy("unit")
        .count()
        .toArrow()
    )
    return np.bincount(
        type_counts["unit"].to_numpy(), type_counts["count"].to_numpy(), lexicon.units
    )


def _score_head_words(
    lexicon: Lexicon,
    unit_classes: np.ndarray,
    steps: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores, omitting the counts of words outside the head, which are returned in ``tail``."""
    # Words outside the head have rank -1, which indexes the appended zero.
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words, offsets = _tokenize(batch["text"])
        ranks, unit_ids = lexicon.look_up(words)
        class_ids, padded_offsets = pad_rows(unit_classes[unit_ids], offsets, 1)
        tail_offsets = sizes_to_offsets(ranks < 0)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(padded_offsets),
                "head_known": np.diff(offsets - tail_offsets),
                "head_log": np.bincount(
                    offsets_to_row_indices(offsets), log_counts[ranks], len(batch)
                ).astype(float),
                "class_log": np.add.reduceat(
                    steps[np.roll(class_ids, 1), class_ids], padded_offsets[:-1]
                ),
                "tail": pa.ListArray.from_arrays(
                    tail_offsets.astype(np.int32), words.filter(ranks < 0)
                ),
            }
        )

"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. Feature hashing bounds the model size (one row of
log-probabilities per language), so the model can be broadcast regardless of corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.llm.batches import (
    normalize_letters,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    slice_batches,
    iter_chunks,
)
from sendledger.llm.text import sanitize_text

UNDETERMINED = "und"

# Maximum number of log-probabilities in the model (128 MB). More languages means fewer buckets per language.
MAX_MODEL_CELLS = 1 << 25
MAX_LANGUAGES = 4096

_MAX_BUCKET_BITS = 18
_CHARS_PER_STEP = 1 << 15
_HASH_FACTOR = 0x9E3779B1
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the character n-grams of each space-padded word into ``2 ** bits`` buckets."""

    orders: tuple[int, ...]
    bits: int

    def cells(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield one cell index per n-gram, in chunks, with the text's row in the high bits and the bucket in the low."""
        padded_texts = [f" {text} " for text in normalize_letters(texts).to_pylist()]
        max_order = max(self.orders)
        code_points = np.frombuffer(
            ("".join(padded_texts) + " " * max_order).encode("utf-32-le"), np.uint32
        )
        for chunk, rows, chunk_offsets in iter_chunks(
            sizes_to_offsets([len(text) for text in padded_texts]), _CHARS_PER_STEP
        ):
            row_prefix = (offsets_to_row_indices(chunk_offsets) + rows.start).astype(
                np.uint32
            ) << self.bits
            chars = [
                code_points[chunk.start + shift : chunk.stop + shift]
                for shift in range(max_order)
            ]
            is_letter = [char != ord(" ") for char in chars]
            hashes = np.zeros(len(row_prefix), np.uint32)
            cells_by_order = []
            for order, char in enumerate(chars, 1):
                hashes = (hashes ^ hashes >> 15 ^ char) * _HASH_FACTOR
                if order in self.orders:
                    in_word = (
                        np.any(is_letter[:order], 0)
                        if order <= 2
                        else np.all(is_letter[1 : order - 1], 0)
                    )
                    cells_by_order.append(
                        (row_prefix | hashes >> 32 - self.bits)[in_word]
                    )
            yield np.concatenate(cells_by_order)

    def split(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack ``cells`` into row indices and bucket indices."""
        return (cells >> self.bits).astype(np.intp), (
            cells & (1 << self.bits) - 1
        ).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log-prior per language and a log-probability per language and bucket."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior, breaking ties by language name."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for cells in self.hasher.cells(texts):
            # Sort to build a sparse n-gram count matrix, then multiply it by the model's log-probabilities.
            cells.sort()
            runs = run_offsets(cells)
            (rows, buckets), counts = self.hasher.split(cells[runs[:-1]]), np.diff(runs)
            for log_likelihood, log_probabilities in zip(
                log_likelihoods, self.log_probabilities
            ):
                log_likelihood += np.bincount(
                    rows, log_probabilities[buckets] * counts, len(texts)
                )
        # All n-gram orders cover the same characters, so average their log-likelihoods instead of summing them.
        log_joint = log_likelihoods / len(self.hasher.orders) + self.log_priors[:, None]
        return np.array(self.languages, object)[log_joint.argmax(0)], 1 / np.exp(
            log_joint - log_joint.max(0)
        ).sum(0)


def train_language_model(
    labelled_docs: DataFrame,
    orders: tuple[int, ...] = (1, 2, 3, 4),
    smoothing: float = 0.05,
) -> LanguageModel:
    """Train on the ``text`` of rows with a non-null ``lang``. Raise ``ValueError`` above ``MAX_LANGUAGES`` labels."""
    texts = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    doc_counts = dict(
        sorted(texts.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot be a language"
        )
    languages = tuple(doc_counts)
    available_bits = (MAX_MODEL_CELLS // max(len(languages), 1)).bit_length() - 1
    hasher = NgramHasher(orders, min(_MAX_BUCKET_BITS, available_bits))

    cell_counts = (
        texts.mapInArrow(
            partial(_count_ngrams, hasher, languages), "cell bigint, count bigint"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full((len(languages), 1 << hasher.bits), smoothing)
    counts.reshape(-1)[cell_counts["cell"].to_numpy()] += cell_counts[
        "count"
    ].to_numpy()
    log_priors = np.log(np.array(list(doc_counts.values()), float))
    return LanguageModel(
        hasher,
        languages,
        log_priors,
        np.log(counts / counts.sum(1)[:, None], dtype=np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language (``lang_pred``) and posterior (``score``) in one scan without a shuffle.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            languages, posteriors = model.predict(batch["text"])
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            predictions = pa.array(
                np.where(has_letter, languages, UNDETERMINED), pa.string()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions,
                    "score": posteriors * has_letter,
                }
            )

    text = sanitize_text()
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        text.alias("text"),
        text.rlike(_LETTER).alias("has_letter"),
    )
    # PySpark automatically broadcasts a closure of this size, including the captured model.
    return texts.mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def _count_ngrams(
    hasher: NgramHasher, languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts per partition, so each task emits at most one row per model cell."""
    counts = defaultdict(lambda: np.zeros(1 << hasher.bits, np.int64))
    for batch in slice_batches(batches, "text"):
        encoded_labels = batch["lang"].dictionary_encode()
        for label_index, language in enumerate(encoded_labels.dictionary.to_pylist()):
            for cells in hasher.cells(
                batch["text"].filter(encoded_labels.indices.to_numpy() == label_index)
            ):
                np.add.at(counts[language], hasher.split(cells)[1], 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        cells = languages.index(language) << hasher.bits | buckets
        yield pa.record_batch({"cell": cells, "count": bucket_counts[buckets]})

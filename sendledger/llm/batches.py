"""Vectorized helpers for processing Arrow batches within a task.

Variable-length rows are stored as one flat array plus ``offsets``, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MAX_SLICE_ROWS = 2048
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_CHUNK_BYTES = 1 << 15
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTER_TO_SPACE = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to about ``BATCH_BYTES``, unless it is already configured.

    A task holds several off-heap copies of its batch, in the JVM and in Python, so at Spark's default
    size full documents use hundreds of megabytes per core. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``MAX_SLICE_ROWS`` rows, each limited to ``max_bytes`` of ``column`` plus one row."""
    for batch in batches:
        if batch.num_rows:
            weights = (
                pc.binary_length(batch[column]).to_numpy().astype(np.int64)
                + max_bytes // MAX_SLICE_ROWS
            )
            for start, end in pairwise(run_offsets(np.cumsum(weights) // max_bytes)):
                yield batch.slice(start, end - start)
    # Python workers are reused across tasks, so release freed buffers instead of holding them in later stages.
    pa.default_memory_pool().release_unused()


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-batch rows sorted by ``key`` on group boundaries, yielding each batch with its group offsets.

    Unlike a grouped map, this lets a single call process thousands of small groups.
    """
    pending_group = None
    for batch in batches:
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = run_offsets(combined[key].to_numpy(zero_copy_only=False))
        if len(offsets) > 2:
            yield combined.slice(0, offsets[-2]), offsets[:-1]
        pending_group = combined.slice(offsets[-2])
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_chunks(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Iterate over the values of non-empty rows in fixed-size chunks, regardless of row length.

    Yields the chunk's value slice, the slice of rows that overlap it, and their offsets within the chunk.
    """
    for start in range(0, offsets[-1], chunk_size):
        end = min(start + chunk_size, offsets[-1])
        start_row = np.searchsorted(offsets, start, "right") - 1
        end_row = np.searchsorted(offsets, end)
        yield slice(start, end), slice(start_row, end_row), np.clip(
            offsets[start_row : end_row + 1], start, end
        ) - start


def pad_rows(
    values: np.ndarray, offsets: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``pad_width`` zeros to each row and return the padded values and their offsets."""
    padded_offsets = offsets + pad_width * np.arange(len(offsets))
    padded = np.zeros(padded_offsets[-1], values.dtype)
    padded[np.arange(len(values)) + pad_width * offsets_to_row_indices(offsets)] = (
        values
    )
    return padded, padded_offsets


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words and their per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-letter ASCII character with a space."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    normalized = data.tobytes().translate(_NON_LETTER_TO_SPACE)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each non-empty string by summing (position, byte) hashes."""
    data, offsets = get_bytes_and_offsets(words)
    hash_sums = np.zeros(len(words), np.uint64)
    for chunk, row_slice, chunk_offsets in iter_chunks(offsets, _CHUNK_BYTES):
        positions = np.arange(chunk.start, chunk.stop) - np.repeat(
            offsets[row_slice] - 1, np.diff(chunk_offsets)
        )
        hash_sums[row_slice] += np.add.reduceat(
            splitmix64((positions << 8 | data[chunk]).view(np.uint64)),
            chunk_offsets[:-1],
        )
    return splitmix64(hash_sums)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31

"""Task-local word shingle hashing, MinHash signatures and exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sendledger.llm.batches import (
    hash_words,
    sizes_to_offsets,
    offsets_to_row_indices,
    pad_rows,
    splitmix64,
    split_words,
    iter_chunks,
)

_SHINGLES_PER_CHUNK = 1 << 15
_MATMUL_BLOCK_COLUMNS = 2048
_ROLLING_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the lowercased word shingles and the offsets of each text.

    A text with fewer than ``shingle_size`` words yields a single shingle.
    """
    words, offsets = split_words(pc.utf8_lower(texts))
    padded_hashes, padded_offsets = pad_rows(hash_words(words), offsets, shingle_size)
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * _ROLLING_HASH_MULTIPLIER
            + padded_hashes[shift : shift + len(rolling_hashes)]
        )
    shingle_counts = np.maximum(np.diff(offsets) - shingle_size + 1, 1)
    shingle_offsets = sizes_to_offsets(shingle_counts)
    starts = np.arange(shingle_offsets[-1]) + np.repeat(
        (padded_offsets - shingle_offsets)[:-1], shingle_counts
    )
    return splitmix64(rolling_hashes[starts] + 1), shingle_offsets


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int, seed: int
) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` values for each text.

    Two signatures match at each position with probability equal to the Jaccard similarity of their texts.
    """
    multipliers = (
        splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64) + seed * num_hashes)
        | 1
    )
    minhashes = np.full(
        (num_hashes, len(offsets) - 1), np.iinfo(np.uint64).max, np.uint64
    )
    for chunk, rows, chunk_offsets in iter_chunks(offsets, _SHINGLES_PER_CHUNK):
        chunk_minhashes = [
            np.minimum.reduceat(shingles[chunk] * multiplier, chunk_offsets[:-1])
            for multiplier in multipliers
        ]
        minhashes[:, rows] = np.minimum(minhashes[:, rows], chunk_minhashes)
    return splitmix64(np.ascontiguousarray(minhashes.T))


def compute_jaccard_matrix(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities of a small set of texts.

    Intersection sizes come from an incidence matrix product over the shingles shared by at least two texts.
    """
    num_texts = len(offsets) - 1
    sort_order = np.argsort(shingles, kind="stable")
    shingles = shingles[sort_order]
    text_indices = offsets_to_row_indices(offsets)[sort_order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_distinct = is_first | np.append(True, text_indices[1:] != text_indices[:-1])
    is_first = is_first[is_distinct]
    text_indices = text_indices[is_distinct]
    set_sizes = np.bincount(text_indices, minlength=num_texts)

    is_shared = ~(is_first & np.append(is_first[1:], True))
    column_indices = np.cumsum(is_first[is_shared]) - 1
    text_indices = text_indices[is_shared]
    num_columns = column_indices[-1] + 1 if len(column_indices) else 0
    intersections = np.zeros((num_texts, num_texts))
    for block_start in range(0, num_columns, _MATMUL_BLOCK_COLUMNS):
        block = slice(
            *np.searchsorted(
                column_indices, [block_start, block_start + _MATMUL_BLOCK_COLUMNS]
            )
        )
        incidence = np.zeros(
            (num_texts, min(_MATMUL_BLOCK_COLUMNS, num_columns - block_start)),
            np.float32,
        )
        incidence[text_indices[block], column_indices[block] - block_start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)

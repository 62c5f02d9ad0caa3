"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into groups of a
few thousand, and each group is packed independently. That group size keeps padding well under 1%, and a
task holds only one group in memory at a time.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.llm.batches import (
    BATCH_BYTES,
    slice_batches,
    configure_arrow_batch_size,
)
from sendledger.llm.text import sanitize_text
from sendledger.llm.tokenizing import TOKEN_ID_DTYPE, CachingTokenizer

_PIECES_ARROW_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("doc_id", "start", "length", "doc_tokens", "lot")
        ),
        ("ids", pa.binary()),
    ]
)
_PIECES_DDL = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, lot bigint, ids binary"

# Number of low bits in a sequence id that hold its index within the group. The high bits hold the group id.
_SEQUENCE_BITS = 28


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    sequence_length: int = 2048,
    end_id: int = 1,
    group_pieces: int = 8192,
    seed: int = 0,
    payload: Sequence[Column | str] = ("ids",),
) -> DataFrame:
    """Return one row per piece with its position in the document (``start``, ``length``) and sequence (``offset``).

    Each document becomes its token ids followed by ``end_id`` (``doc_tokens`` in total), so a null or empty text
    yields only ``end_id``. Duplicate rows are each packed. ``ids`` holds a piece's ids as little-endian 32-bit
    integers; pass expressions over it as ``payload`` to shuffle and return less data. The average group has at
    most ``group_pieces`` pieces. Ties in length are broken by a seeded hash, so the result is deterministic.
    """
    configure_arrow_batch_size(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    # Each token is at least one byte, which gives an upper bound on the piece count without tokenizing.
    max_pieces = (
        texts.agg(F.sum(F.floor(F.octet_length("text") / sequence_length) + 1)).first()[
            0
        ]
        or 0
    )
    group = F.pmod("lot", F.lit(max_pieces // group_pieces + 1)).alias("group")

    pieces = texts.mapInArrow(
        partial(_tokenize_and_split, definition, sequence_length, end_id, seed),
        _PIECES_DDL,
    )
    keyed_pieces = pieces.select(
        "doc_id", "start", "length", "doc_tokens", *payload, "lot", group
    )
    output_schema = (
        keyed_pieces.drop("lot", "group")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return keyed_pieces.groupBy("group").applyInArrow(
        lambda rows: _pack_group(rows, sequence_length), output_schema
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` (excluding padding) and ``piece_offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    padding = F.array_repeat(
        F.lit(_token_id_to_bytes(pad_id)),
        (sequence_length - F.sum("length")).cast("int"),
    )
    ids = F.aggregate(
        F.concat(sorted_pieces["ids"], padding),
        F.lit(b""),
        lambda acc, chunk: F.concat(acc, chunk),
    )
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )


def first_fit_bin_pack(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Place each item in the first bin that fits and return the bins and offsets, in O(log n) per item.

    Uses a tournament tree: leaves hold each bin's free space, and internal nodes the maximum of their children.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _tokenize_and_split(
    definition: str,
    sequence_length: int,
    end_id: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = CachingTokenizer(definition)
    end_bytes = _token_id_to_bytes(end_id)
    id_size = TOKEN_ID_DTYPE.itemsize
    partition_id = TaskContext.get().partitionId()
    seen_counts = Counter()
    for batch in slice_batches(batches, "text", BATCH_BYTES):
        pieces = []
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"])
        ):
            ids = text_ids.tobytes() + end_bytes
            num_tokens = len(ids) // id_size
            doc_key = (doc_id, xxhash.xxh3_64_intdigest(ids))
            # Salt duplicate rows so they hash differently. A task retry yields the same hashes in any row order.
            salt = (
                (partition_id, seen_counts[doc_key]) if seen_counts[doc_key] else None
            )
            seen_counts[doc_key] += 1
            for start in range(0, num_tokens, sequence_length):
                length = min(sequence_length, num_tokens - start)
                piece_hash = (
                    xxhash.xxh3_64_intdigest(
                        repr((doc_key, salt, start)).encode(), seed
                    )
                    >> 1
                )
                pieces.append(
                    (
                        doc_id,
                        start,
                        length,
                        num_tokens,
                        piece_hash,
                        ids[start * id_size : (start + length) * id_size],
                    )
                )
        yield pa.record_batch(
            [list(column) for column in zip(*pieces)], _PIECES_ARROW_SCHEMA
        )


def _pack_group(pieces: pa.Table, sequence_length: int) -> pa.Table:
    pieces = pieces.sort_by([("length", "descending"), ("lot", "ascending")])
    bins, offsets = first_fit_bin_pack(pieces["length"].to_pylist(), sequence_length)
    sequence_ids = (pieces["group"].to_numpy() << _SEQUENCE_BITS) + bins
    return (
        pieces.drop_columns(["lot", "group"])
        .append_column("sequence_id", pa.array(sequence_ids))
        .append_column("offset", pa.array(offsets, pa.int64()))
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return np.array(token_id, TOKEN_ID_DTYPE).tobytes()

"""Tests for sequence packing, verified by an exact round trip from packed sequences back to documents."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sendledger.llm import queries
from sendledger.llm.packing import (
    assemble_sequences,
    first_fit_bin_pack,
    pack_documents,
)
from sendledger.llm.tokenizing import TOKEN_ID_DTYPE, MAX_CACHE_BYTES, CachingTokenizer
from tests.llm.corpus import make_documents, edge_case_rows, read_rows
from tests.support import assert_same_rows, collect_rows

TOKENIZER_FILE = queries.get_tokenizer_path()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(encode, rows, sequence_length):
    for doc_id, text, *_ in rows:
        ids = np.array([*encode(text), 1], TOKEN_ID_DTYPE)
        for start in range(0, len(ids), sequence_length):
            yield doc_id, start, len(ids[start : start + sequence_length]), len(
                ids
            ), ids[start : start + sequence_length].tobytes()


@pytest.mark.parametrize("memory_bytes", [0, 1000, MAX_CACHE_BYTES])
def test_caching_tokenizer_matches_reference_tokenizer(ids_of, memory_bytes):
    tokenizer = CachingTokenizer(TOKENIZER_FILE.read_text("utf-8"), memory_bytes)
    fragments = st.sampled_from(
        [*" \n\t\x1c\x85\xa0᠎　'!😀", " ", " ", "the", "'s", "12", "é", "<|endoftext|>"]
    )

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=3), max_size=20).map("".join),
            min_size=1,
            max_size=3,
        )
    )
    def assert_same_token_ids(texts):
        assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == list(
            map(ids_of, texts)
        )

    assert_same_token_ids()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CachingTokenizer(
            TOKENIZER_FILE.with_name("word_bpe_49k.json").read_text("utf-8")
        )


@pytest.mark.parametrize("count", [0, 1, 2, 64, 300])
def test_tournament_tree_matches_naive_first_fit(count):
    lengths = random.Random(count).choices(range(1, 101), k=count)
    bin_loads, expected = [0] * count, []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 100)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit_bin_pack(lengths, 100))) == expected


def test_every_token_is_packed_exactly_once(odd_docs, ids_of):
    pieces_df = pack_documents(
        odd_docs, TOKENIZER_FILE, sequence_length=512, group_pieces=100
    )
    assert_same_rows(
        pieces_df.drop("sequence_id", "offset"),
        list(expected_pieces(ids_of, edge_case_rows(), 512)),
    )

    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, ids in sorted(
        collect_rows(pieces_df, "sequence_id", "offset", "ids")
    ):
        assert offset * TOKEN_ID_DTYPE.itemsize == sum(
            map(len, pieces_by_sequence[sequence_id])
        )
        pieces_by_sequence[sequence_id].append(ids)
    sequences = collect_rows(assemble_sequences(pieces_df, 512))
    assert len(sequences) == len(pieces_by_sequence)
    for sequence_id, ids, n_tokens, offsets in sequences:
        assert len(ids) == 512 * TOKEN_ID_DTYPE.itemsize and ids == b"".join(
            pieces_by_sequence[sequence_id]
        ).ljust(len(ids), b"\0")
        assert [*offsets, n_tokens] == list(
            accumulate(
                (len(piece) // 4 for piece in pieces_by_sequence[sequence_id]),
                initial=0,
            )
        )


def test_sample_data_packs_with_minimal_padding(spark, medium_tables, ids_of):
    pieces_pdf = queries.packed_pieces(spark, medium_tables).toPandas()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_tables)]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(ids_of, rows, 2048)
    ]
    actual = pieces_pdf[
        ["doc_id", "start", "length", "doc_tokens", "ids_crc32"]
    ].itertuples(index=False)
    assert_same_rows(list(actual), expected)
    tokens_per_sequence = pieces_pdf.groupby("sequence_id").length.sum()
    assert (
        tokens_per_sequence.max() == 2048 and tokens_per_sequence.mean() > 0.99 * 2048
    )


def test_duplicate_rows_are_distributed_across_groups(spark):
    pieces_df = pack_documents(
        make_documents(spark, [(1, "same", None, None)] * 1000),
        TOKENIZER_FILE,
        group_pieces=100,
    )
    assert (
        max(
            count for _, count in collect_rows(pieces_df.groupBy("sequence_id").count())
        )
        < 150
    )


def test_empty_table_produces_no_pieces(no_docs):
    assert pack_documents(no_docs, TOKENIZER_FILE).isEmpty()

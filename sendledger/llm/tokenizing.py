"""Fast byte-level BPE tokenization with a word-level cache."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sendledger.llm.batches import get_bytes_and_offsets, sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 512

# Size limit for cached words and token IDs. Frequent words matter most and tend to be cached first.
MAX_CACHE_BYTES = 8 << 20

# Lookup tables that classify UTF-8 bytes. All non-ASCII whitespace starts with one of the four bytes excluded below.
_IS_LETTER = bytes(byte in string.ascii_letters.encode() for byte in range(256))
_IS_NON_LETTER = bytes(byte < 128 and not _IS_LETTER[byte] for byte in range(256))
_IS_NON_SPACE = bytes(
    byte > ord(" ") and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)


class CachingTokenizer:
    """Produces the same token IDs as the wrapped tokenizer, but only calls it for distinct, uncached words.

    Special token strings are encoded as ordinary text, so documents cannot inject special tokens.
    """

    def __init__(self, tokenizer_json: str, max_cache_bytes: int = MAX_CACHE_BYTES):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        has_custom_tokens = any(
            not token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        if (
            not is_plain_byte_level
            or has_custom_tokens
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                "only plain byte-level BPE tokenizers can be applied word by word"
            )
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memory_bytes = max_cache_bytes
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text as an array of ``TOKEN_ID_DTYPE``."""
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dictionary_array = words.dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._look_up(dictionary_array.dictionary).take(dictionary_array.indices)
        )
        text_starts = (
            id_offsets[np.searchsorted(word_offsets, text_offsets[1:-1])]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.split(ids.view(TOKEN_ID_DTYPE), text_starts)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words. Cache misses are encoded, and cached if they fit."""
        cache_indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy()
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices = np.where(
            is_new, len(self._known_words) + np.cumsum(is_new) - 1, cache_indices
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_each(new_words)])
        if (
            self._known_words.nbytes + new_words.nbytes + ids.nbytes
            <= self._memory_bytes
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the token IDs at each word's byte boundary."""
        id_batches = [np.zeros(0, TOKEN_ID_DTYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        ids = np.concatenate(id_batches)
        id_offsets = (
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]),
                get_bytes_and_offsets(words)[1],
            )
            * TOKEN_ID_DTYPE.itemsize
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(id_offsets), pa.py_buffer(ids)],
        )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where byte-level BPE always splits: after a run of letters and at the space before a word."""

    def classify_bytes(lookup_table: bytes) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(lookup_table), bool)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        classify_bytes(_IS_LETTER)[:-1] & classify_bytes(_IS_NON_LETTER)[1:]
    )
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & classify_bytes(_IS_NON_SPACE)[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

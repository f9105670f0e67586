"""Document tokenization with a cache that encodes each distinct word once per worker instead of once per occurrence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderledger.llm.arrays import RaggedArray, lengths_to_offsets, slices_by_size
from orderledger.llm.batches import cache_per_worker, iter_text_slices
from orderledger.llm.words import is_space

# Storage type of token ids in binary columns.
ID_TYPE = np.dtype("<u4")
_MEMO_WORDS = 700_000
_CACHE_BYTES = 12 * 2**20
_WORDS_PER_CALL = 256


def resolve_vocabulary_file(path: str | None, default_name: str) -> Path:
    """Return ``path`` if set, else ``default_name`` under ``TOKENIZER_DIR``. Executors don't need access to the file."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def find_safe_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets at which the byte-level pre-tokenizer regex always splits, regardless of context.

    A match never contains whitespace after a non-whitespace character, or a non-letter after a letter. The result
    includes only the offsets that can be determined from the raw bytes, plus the text boundaries.
    """
    data = texts.values
    is_letter = (data | 0x20) - ord("a") < 26
    # Mark the last byte of characters that can't be whitespace. Multi-byte whitespace starts with 0xC2 or 0xE1 to 0xE3.
    is_non_space = data - 0x21 < 0x5E
    is_non_space[1:] |= data[:-1] - 0xC3 < 0x1D
    is_non_space[2:] |= (data[:-2] == 0xE0) | (data[:-2] - 0xE4 < 0x0C)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_space[:-1] & is_space(data[1:])) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts by splitting them with ``find_safe_boundaries`` and passing only cache misses to ``encode``.

    The cache keeps the first words it sees up to a fixed size, without eviction. That covers nearly all frequent words.
    """

    def __init__(self, encode: Callable[[pa.Array], RaggedArray], dtype: DTypeLike):
        self._encode, self._dtype = encode, dtype
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> RaggedArray:
        raw = RaggedArray.from_arrow(texts)
        n_cached = len(self._words)
        boundaries = find_safe_boundaries(raw)
        dict_array = pa.concat_arrays(
            [self._words, RaggedArray(raw.values, boundaries).to_binary()]
        ).dictionary_encode()
        cache_misses = iter_text_slices(
            dict_array.dictionary[n_cached:].cast(pa.large_string())
        )
        word_ids = pa.concat_arrays(
            [self._ids, *(self._encode(words).to_binary() for words in cache_misses)]
        )
        cache_slice = next(
            slices_by_size(
                pc.binary_length(dict_array.dictionary).to_numpy(),
                _CACHE_BYTES,
                _MEMO_WORDS,
            ),
            slice(0),
        )
        self._words, self._ids = (
            dict_array.dictionary[cache_slice],
            word_ids[cache_slice],
        )
        ids = RaggedArray.from_arrow(
            word_ids.take(dict_array.indices[n_cached:]), self._dtype
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, raw.offsets)]
        )


class DocumentEncoder:
    """Wraps a Hugging Face ``tokenizers`` tokenizer, appending ``end_id`` to each text and no other special tokens.

    Special token strings inside a text are encoded as ordinary text. Ids are uint16 if they all fit, otherwise uint32.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        self._token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_sizes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.dtype = (
            np.dtype("<u2")
            if max(len(self._token_sizes) - 1, end_id) < 2**16
            else ID_TYPE
        )
        use_cache = _splits_at_safe_boundaries(
            json.loads(tokenizer_json)
        ) and vocabulary.keys() >= set(ByteLevel.alphabet())
        self._encode = (
            WordCache(self._encode_words, self.dtype)
            if use_cache
            else self._encode_whole
        )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        ids = self._encode(texts)
        return RaggedArray.from_lengths(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.lengths + 1
        )

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        chunks = [
            self._ids_of(encode(batch.to_pylist())).to_binary()
            for batch in iter_text_slices(texts)
        ]
        return RaggedArray.from_arrow(
            pa.chunked_array(chunks, pa.large_binary()).combine_chunks(), self.dtype
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words in batches and return one row of token ids per word.

        Byte-level tokens have one character per byte, so word boundaries can be recovered from the token lengths.
        """
        batches = list(batched(words.to_pylist(), _WORDS_PER_CALL))
        ids = self._ids_of(
            self._tokenizer.encode_batch_fast(
                batches, is_pretokenized=True, add_special_tokens=False
            )
        )
        byte_offsets = lengths_to_offsets(self._token_sizes[ids.values])
        return RaggedArray(
            ids.values,
            np.searchsorted(byte_offsets, RaggedArray.from_arrow(words).offsets),
        )

    def _ids_of(self, encodings: list[Encoding]) -> RaggedArray:
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        return RaggedArray.from_lengths(ids, [len(encoding) for encoding in encodings])


def _splits_at_safe_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


def get_encoder_factory(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Return a function that tasks call to get their worker's cached encoder for a ``tokenizers`` JSON file."""
    tokenizer_json = resolve_vocabulary_file(
        tokenizer_file, "byte_bpe_50k.json"
    ).read_text(encoding="utf-8")
    return cache_per_worker(spark, partial(DocumentEncoder, tokenizer_json, end_id))

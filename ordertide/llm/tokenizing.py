"""Tokenizer loading and a per-task cache that avoids re-encoding repeated words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from ordertide.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_list_ranges,
    slice_by_size,
    to_utf8_buffers,
)
from ordertide.sources.filesystem import Location

CACHE_BYTES = 32 * 2**20

# Split pattern for vocabularies that use end-of-word markers and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Equivalent pattern for texts containing only printable ASCII and whitespace.
_ASCII_WORD = re.compile(r"[a-zA-Z]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\sa-zA-Z0-9]+")
_OTHER_CHARACTER = re.compile(r"[^\t-\r -~]")
# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_STARTS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_NEW_BYTES_AT_ONCE = 2**17
_BYTES_PER_CALL = 2**14
_CHUNKS_PER_RUN = 200


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a ``tokenizers`` JSON file. A bare file name is resolved against ``$TOKENIZER_DIR``.

    The file is read once, from a local path or URI, and its contents are serialized with the tasks.
    """
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    return Location(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    ).read_text()


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_component_steps(component: Any) -> list[dict]:
    """Return the config of each step in a normalizer, pre-tokenizer or decoder."""
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get("normalizers") or config.get("pretokenizers") or [config]


def build_word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Build a function that normalizes and pre-tokenizes a text into words.

    Recognized configurations use an equivalent, much faster regex for ASCII text.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def split_with_library(text: str) -> list[str]:
        return [word for word, _ in pre_tokenize(normalize(text))]

    if (
        not _drops_spaces(tokenizer)
        or get_component_steps(tokenizer.pre_tokenizer)[-1]["use_regex"]
    ):
        return split_with_library
    fold_case = (
        str.lower
        if {"type": "Lowercase"} in get_component_steps(tokenizer.normalizer)
        else str
    )
    needs_fallback = _OTHER_CHARACTER.search
    find_words = _ASCII_WORD.findall
    return lambda text: (
        split_with_library(text)
        if needs_fallback(text)
        else find_words(fold_case(text))
    )


class ChunkCache:
    """Encoder that caches token ids per distinct chunk, usually a word with its leading space.

    Texts are split only at boundaries that don't affect tokenization. A full cache evicts its
    newest entries, since frequent words tend to be seen first.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode: Callable[[pa.Array], pa.ListArray]
    ) -> None:
        self._encode = encode
        self._starts_chunk = _build_chunk_start_mask(tokenizer)
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(texts)
        is_boundary = _find_chunk_boundaries(data, self._starts_chunk)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays(
            [self._chunks, _strings_from_offsets(data, boundaries)]
        ).dictionary_encode()
        self._chunks = dict_array.dictionary
        uncached = self._chunks[num_cached:]
        slices = slice_by_size(
            np.diff(to_utf8_buffers(uncached)[1]), _NEW_BYTES_AT_ONCE
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode(uncached[s]) for s in slices)]
        )
        ids = concat_list_ranges(
            self._ids.take(dict_array.indices[num_cached:]),
            np.searchsorted(boundaries, offsets),
        )
        while self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        return ids


def build_library_encoder(tokenizer_json: str) -> ChunkCache:
    """Build a caching encoder backed by ``tokenizers`` that adds no special tokens."""
    # Each task has one core, so the library's threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer(tokenizer_json)
    if (
        _is_byte_level(tokenizer)
        and (starts_chunk := _build_chunk_start_mask(tokenizer)).any()
    ):
        encode = partial(
            _encode_joined, tokenizer, starts_chunk, _token_byte_lengths(tokenizer)
        )
        return ChunkCache(tokenizer, encode)
    return ChunkCache(tokenizer, partial(_encode_each, tokenizer))


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    id_arrays = [pa.array([], pa.list_(pa.int32()))]
    for batch_slice in slice_by_size(
        np.diff(to_utf8_buffers(texts)[1]), _BYTES_PER_CALL
    ):
        encodings = tokenizer.encode_batch_fast(
            texts[batch_slice].to_pylist(), add_special_tokens=False
        )
        id_arrays.append(
            pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
        )
    return pa.concat_arrays(id_arrays)


def _encode_joined(
    tokenizer: Tokenizer, starts_chunk: np.ndarray, widths: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    """Encode concatenated chunks, which halves the cost, then split the ids by byte offset."""
    data, offsets = to_utf8_buffers(chunks)
    can_concat = _find_chunk_boundaries(data, starts_chunk)[offsets]
    can_concat[::_CHUNKS_PER_RUN] = False
    ids = _encode_each(
        tokenizer, _strings_from_offsets(data, offsets[~can_concat])
    ).flatten()
    return to_list_array(
        ids,
        np.diff(np.searchsorted(lengths_to_offsets(widths[ids.to_numpy()]), offsets)),
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths by token id. Except in added tokens, one character represents a byte."""
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    widths[list(vocabulary.values())] = [*map(len, vocabulary)]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        widths[token_id] = len(token.content.encode())
    return widths


def _strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def _find_chunk_boundaries(data: np.ndarray, starts_chunk: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces[starts_chunk[data[spaces + 1]]]] = True
    return is_boundary


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Check for byte-level BPE that preserves the input bytes and uses the default split regex."""
    match get_component_steps(tokenizer.pre_tokenizer):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            model = tokenizer.model
            is_plain_bpe = isinstance(model, BPE) and not (
                model.continuing_subword_prefix or model.end_of_word_suffix
            )
            has_all_bytes = None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            return is_plain_bpe and has_all_bytes and tokenizer.normalizer is None
    return False


def _build_chunk_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Build a mask by byte value: true if a space followed by that byte can start a chunk.

    With the two recognized pre-tokenizers, no word extends back past a space that precedes a
    non-whitespace character. With any other pre-tokenizer, texts are not split.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = _drops_spaces(tokenizer) or _is_byte_level(tokenizer)
    added_tokens_safe = not any(
        t.lstrip or t.rstrip or t.single_word or " " in t.content for t in added_tokens
    )
    mask = np.full(256, is_supported and added_tokens_safe)
    mask[_SPACE_STARTS + [token.content.encode()[0] for token in added_tokens]] = False
    return mask


def _drops_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether words are split by ``_WORD_PATTERN`` and normalized independently."""
    match get_component_steps(tokenizer.pre_tokenizer):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            normalizers = get_component_steps(tokenizer.normalizer)
            return pattern == _WORD_PATTERN and all(
                map(_preserves_word_boundaries, normalizers)
            )
    return False


def _preserves_word_boundaries(step: dict) -> bool:
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return step["type"] in ("NFC", "NFD", "Lowercase") or step == collapse_whitespace

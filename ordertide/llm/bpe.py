"""BPE encoding and decoding of documents, matching the output of the ``tokenizers`` library.

Non-ASCII text is split into words by the tokenizer file's own normaliser and pre-tokeniser, so that
Unicode handling matches training. ``MergeTable`` converts words to tokens. Rows are encoded without
a shuffle, so duplicate rows are preserved. Special tokens in the text are recognised, but none are
inserted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from ordertide.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_list_ranges,
    slice_by_size,
    iter_text_batches,
)
from ordertide.llm.bpe_merges import MergeTable
from ordertide.llm.frames import valid_utf8_text
from ordertide.llm.tokenizing import (
    ChunkCache,
    load_tokenizer,
    read_tokenizer,
    get_component_steps,
    build_word_splitter,
)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, plus the ``decoded`` text if ``decode`` is set."""
    codec = BpeCodec(read_tokenizer(docs.sparkSession, tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec.encoder()
        for batch in iter_text_batches(batches):
            ids = encoder.encode(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if decode else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    input_df = docs.select(col("doc_id").cast("long"), valid_utf8_text())
    return input_df.mapInArrow(
        encode, "doc_id long, ids array<int>" + ", decoded string" * decode
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode token ``ids``, returning ``doc_id`` and ``decoded``. Skips null and unknown ids."""
    codec = BpeCodec(read_tokenizer(encoded.sparkSession, tokenizer_file))

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [codec.decode(ids[row_slice]) for row_slice in slice_by_size(lengths)]
        )

    return encoded.select("doc_id", decode("ids").alias("decoded"))


class BpeCodec:
    """Encoder and decoder for a byte-level BPE vocabulary with an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _check_supported(config, load_tokenizer(tokenizer_json))
        self._definition = tokenizer_json
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""

        # Base token ids by code point: row 0 for within a word, row 1 for the end of a word.
        char_to_byte = _build_char_to_byte_map()
        self._symbols = np.zeros((2, ord(max(char_to_byte)) + 1), np.int64)
        for char in char_to_byte:
            self._symbols[:, ord(char)] = vocabulary[char], vocabulary[char + suffix]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self.merges = MergeTable(
            self._symbols[:, [*map(ord, char_to_byte)]].ravel().tolist(),
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
        )

        # Without a decoder, the tokenizers library joins the token strings with spaces.
        self._to_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        to_bytes = (
            partial(_token_to_bytes, char_to_byte) if self._to_bytes else str.encode
        )
        self._pieces = pa.array(
            [to_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )

    def encoder(self) -> ChunkCache:
        """Create an encoder with its own cache, for use by a single task."""
        tokenizer = load_tokenizer(self._definition)
        return ChunkCache(
            tokenizer, partial(self._encode_chunks, build_word_splitter(tokenizer))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        unknown_positions = np.flatnonzero(
            (flat_ids < 0) | (flat_ids >= len(self._pieces))
        )
        lengths = np.diff(offsets - np.searchsorted(unknown_positions, offsets))
        pieces = to_list_array(
            self._pieces.take(np.delete(flat_ids, unknown_positions)), lengths
        )
        if not self._to_bytes:
            return pc.binary_join(pieces, b" ").cast(pa.string())
        texts = pc.binary_join(pieces, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened base token ids of pre-tokenised words, and each word's length."""
        lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._symbols[0][code_points]
        last_positions = np.cumsum(lengths) - 1
        symbols[last_positions] = self._symbols[1][code_points[last_positions]]
        return symbols, lengths

    def _encode_chunks(
        self, split_words: Callable[[str], list[str]], chunks: pa.Array
    ) -> pa.ListArray:
        added_tokens = sorted(self._added, key=len, reverse=True)
        split_on_added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        ).split

        # Byte-level words never contain a space, so a leading space identifies added tokens.
        words = [f" {token}" for token in added_tokens]
        offsets = [len(added_tokens)]
        for chunk in chunks.to_pylist():
            for piece in split_on_added(chunk):
                words += [f" {piece}"] if piece in self._added else split_words(piece)
            offsets.append(len(words))
        dict_array = pa.array(words, pa.large_string()).dictionary_encode()
        distinct_words = dict_array.dictionary[len(added_tokens) :].to_pylist()
        added_ids = pa.array(
            [[self._added[token]] for token in added_tokens], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays(
            [added_ids, self.merges.encode(*self.spell(distinct_words))]
        )
        return concat_list_ranges(encoded.take(dict_array.indices), np.array(offsets))


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printable bytes use code points from 256 upwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _token_to_bytes(letters: dict[str, int], name: str) -> bytes:
    return (
        bytes(map(letters.get, name)) if letters.keys() >= set(name) else name.encode()
    )


def _check_supported(config: dict, tokenizer: Tokenizer) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    has_normalizer = config["normalizer"] is not None
    requirements = {
        "a BPE model": model["type"] == "BPE",
        "no dropout, subword prefix or skipped merges": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "byte-level words": "ByteLevel"
        in [s["type"] for s in get_component_steps(tokenizer.pre_tokenizer)],
        "a byte-level decoder or none": all(
            step["type"] == "ByteLevel"
            for step in get_component_steps(tokenizer.decoder)
        ),
        "added tokens that match literally": not any(
            t["lstrip"]
            or t["rstrip"]
            or t["single_word"]
            or (t["normalized"] and has_normalizer)
            for t in added_tokens
        ),
    }
    if missing := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"The tokenizer must have {' and '.join(missing)}")

"""Structural text features for any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ordertide.llm.batches import map_texts, lengths_to_parent_indices, to_utf8_buffers

FEATURES = (
    "log_bytes",
    "log_words",
    "bytes_per_word",
    "log_words_per_line",
    "upper_case_share",
    "digit_share",
    "non_ascii_share",
    "full_stops_per_word",
    "commas_per_word",
    "exclamations_per_word",
    "symbols_per_word",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "unfinished_line_share",
)

_BYTE_CLASSES = {
    "space": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_SENTENCE_END_PATTERN = r"""[.!?"'”。！？]$"""
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        after_boundary = np.concatenate([[True], ~is_word_byte])
        after_boundary[offsets] = True
        word_starts = np.flatnonzero(is_word_byte & after_boundary[:-1])
        return pa.array(np.diff(np.searchsorted(word_starts, offsets)))

    return map_texts(count_words, "long", text)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``FEATURES`` for each text independently. Empty texts yield all zeros."""
    num_bytes, counts = _count_bytes(texts)
    words = _DictionaryEncodedUnits(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    lines = _DictionaryEncodedUnits(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(words.distinct)
    features = {
        "log_bytes": np.log1p(num_bytes),
        "log_words": np.log1p(words.count),
        "bytes_per_word": _safe_ratio(num_bytes - counts["space"], words.count),
        "log_words_per_line": np.log1p(_safe_ratio(words.count, lines.count)),
        "upper_case_share": _safe_ratio(
            counts["upper"], counts["upper"] + counts["lower"]
        ),
        "digit_share": _safe_ratio(counts["digit"], num_bytes),
        "non_ascii_share": _safe_ratio(counts["non_ascii"], num_bytes),
        "full_stops_per_word": _safe_ratio(counts["full_stop"], words.count),
        "commas_per_word": _safe_ratio(counts["comma"], words.count),
        "exclamations_per_word": _safe_ratio(counts["exclamation"], words.count),
        "symbols_per_word": _safe_ratio(counts["symbol"], words.count),
        "short_word_share": words.share(pc.less_equal(word_lengths, 3)),
        "long_word_share": words.share(pc.greater_equal(word_lengths, 12)),
        "letterless_word_share": words.share_without(r"\pL"),
        "repeated_word_share": words.repeated_share(1),
        "top_word_share": words.top_share(),
        "stutter_share": words.stutter_share(),
        "repeated_phrase_share": words.repeated_share(3),
        "repeated_line_share": lines.repeated_share(1),
        "unfinished_line_share": lines.share_without(_SENTENCE_END_PATTERN),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _count_bytes(texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    data, offsets = to_utf8_buffers(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = {
        name: counts[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    return np.diff(offsets), class_counts


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _DictionaryEncodedUnits:
    """The units (words or lines) of a batch of texts, encoded as indices into ``distinct``."""

    def __init__(self, units: pa.ListArray) -> None:
        encoded = pc.ascii_trim_whitespace(units.flatten()).dictionary_encode()
        self.distinct = encoded.dictionary
        ids = encoded.indices.to_numpy()
        is_non_empty = pc.binary_length(self.distinct).to_numpy()[ids] > 0
        self._ids = ids[is_non_empty]
        self._texts = lengths_to_parent_indices(units.value_lengths().to_numpy())[
            is_non_empty
        ]
        self.count = np.bincount(self._texts, minlength=len(units))

    def share(self, distinct_mask: pa.BooleanArray) -> np.ndarray:
        return self._share_of(
            self._texts[distinct_mask.to_numpy(zero_copy_only=False)[self._ids]]
        )

    def share_without(self, pattern: str) -> np.ndarray:
        return self.share(pc.invert(pc.match_substring_regex(self.distinct, pattern)))

    def stutter_share(self) -> np.ndarray:
        """Return the fraction of units that equal the preceding unit."""
        is_repeat = (np.diff(self._ids) == 0) & (np.diff(self._texts) == 0)
        return self._share_of(self._texts[1:][is_repeat])

    def top_share(self) -> np.ndarray:
        """Return the most frequent unit's fraction of the text, excluding its first occurrence."""
        keys, counts = np.unique(self._texts << 32 | self._ids, return_counts=True)
        max_repeats = np.zeros_like(self.count)
        np.maximum.at(max_repeats, keys >> 32, counts - 1)
        return _safe_ratio(max_repeats, self.count)

    def repeated_share(self, n: int) -> np.ndarray:
        """Return the fraction of units that start an n-gram already seen in the same text."""
        num_ngrams = max(len(self._ids) - n + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint64)
        for i in range(n):
            hashes = (
                hashes + self._ids[i : i + num_ngrams].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        # Pack the text index into the high bits so that a single sort covers the whole batch.
        text_bits = len(self.count).bit_length()
        keys = (
            self._texts[:num_ngrams].astype(np.uint64) << (64 - text_bits)
            | hashes >> text_bits
        )
        keys = np.sort(keys[self._texts[:num_ngrams] == self._texts[n - 1 :]])
        return self._share_of(
            (keys[1:][keys[1:] == keys[:-1]] >> (64 - text_bits)).astype(int)
        )

    def _share_of(self, text_indices: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.bincount(text_indices, minlength=len(self.count)), self.count
        )

"""Language scoring with naive Bayes over hashed UTF-8 byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordertide.llm.batches import (
    map_texts,
    matrix_to_list_array,
    iter_text_batches,
    to_utf8_buffers,
)
from ordertide.llm.frames import valid_utf8_text

BUCKET_BITS = 16
MAX_LANGUAGES = 256

_BUCKETS = 2**BUCKET_BITS
# Smoothing: the probability mass each language spreads uniformly to cover unseen trigrams.
_UNSEEN_SHARE = 0.01
# Each byte appears in three trigrams, so weights are scaled down to avoid triple counting.
_OVERLAP = 3
_BYTES_PER_STEP = 2**18
# Byte lookup table that lowercases ASCII letters and maps all other ASCII to a space.
_FOLDED = np.array(
    [
        b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else ord(" ")
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with sorted ``languages`` and a row of log-probability ``weights`` each."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array of log-likelihoods per language, shifted so that the maximum is 0.

        All values are 0 for a text with no language signal.
        """
        return map_texts(
            lambda texts: matrix_to_list_array(self._score(texts)),
            "array<double>",
            text,
        )

    def _score(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros((len(texts), len(self.languages)))
        for buckets, rows, starts in _iter_trigram_batches(texts):
            for language_index, weights in enumerate(self.weights):
                scores[rows, language_index] += np.add.reduceat(
                    weights[buckets], starts
                )
        return scores - scores.max(axis=1, keepdims=True, initial=-np.inf)


def fit_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from ``text`` trigram counts per ``lang``, ignoring rows with a null language.

    Args:
        max_languages: limits the model size, which is half a megabyte per language. Exceeding
            it raises ``ValueError``.
    """
    labelled = docs.filter(col("lang").isNotNull()).select("lang", valid_utf8_text())
    language_rows = (
        labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(
            f"There are more than max_languages = {max_languages} languages"
        )
    languages = tuple(sorted(row.lang for row in language_rows))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * _BUCKETS, np.int64)
        for batch in iter_text_batches(batches):
            lang_offsets = (
                np.array([*map(languages.index, batch["lang"].to_pylist())]) * _BUCKETS
            )
            for buckets, rows, starts in _iter_trigram_batches(batch["text"]):
                lengths = np.diff(starts, append=len(buckets))
                np.add.at(counts, np.repeat(lang_offsets[rows], lengths) + buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    partial_counts = labelled.mapInArrow(count_trigrams, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    # Ignore the all-space trigram: runs of digits, punctuation and spaces carry no language signal.
    counts[:, _hash_trigrams(np.full(3, ord(" ")))] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    weights = (
        np.log((1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / _BUCKETS) / _OVERLAP
    )
    return LanguageModel(languages, weights)


def _iter_trigram_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (hash buckets, row indices, row start offsets) in batches of bounded size.

    Texts are padded with two spaces on each side, so no trigram spans two texts and every text
    has at least one trigram.
    """
    data, offsets = to_utf8_buffers(texts)
    padded = np.insert(_FOLDED[data], np.repeat(offsets, 2), ord(" "))
    starts = offsets[:-1] + 2 * np.arange(len(texts))
    for batch_start in range(0, len(padded) - 2, _BYTES_PER_STEP):
        buckets = _hash_trigrams(
            padded[batch_start : batch_start + _BYTES_PER_STEP + 2]
        )
        first, last = np.searchsorted(
            starts, [batch_start + 1, batch_start + len(buckets)]
        )
        rows = np.arange(first - 1, last)
        yield buckets, rows, np.maximum(starts[rows] - batch_start, 0)


def _hash_trigrams(data: np.ndarray) -> np.ndarray:
    data_u32 = data.astype(np.uint32)
    trigrams = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    return (trigrams * 0x9E3779B1 >> (32 - BUCKET_BITS)).astype(np.intp)

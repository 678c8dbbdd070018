"""Fuzzy blocking keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Decoding a word and its 23
neighbours yields one or six codewords. Two words within distance 2 share a neighbour, and therefore
a codeword, whose 12-bit index serves as an error-tolerant key.

A 12-bit key alone would produce very large buckets, so exact-match bits are added using the
pigeonhole principle. If two fingerprints differ in at most ``d`` bits, one of ``d + 1`` segments
matches exactly, and one of the ``d // 3 + 1`` words that follow it differs in at most two bits.
Each key combines that segment with a codeword index. For ``d = 2``, this gives about 16 keys of 33
bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from ordertide.llm.batches import to_list_array

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def bit_flip_masks(num_bits: int, max_flips: int) -> list[int]:
    """Return all masks with at most ``max_flips`` of the lowest ``num_bits`` bits set."""
    return [
        sum(1 << b for b in positions)
        for n in range(max_flips + 1)
        for positions in combinations(range(num_bits), n)
    ]


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. The syndrome of a codeword is zero."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a table mapping each syndrome to its error patterns of up to 4 bits, padded with -1."""
    error_patterns = np.array(bit_flip_masks(WORD_BITS, 4))
    error_patterns = error_patterns[
        np.argsort(compute_syndromes(error_patterns), kind="stable")
    ]
    syndromes = compute_syndromes(error_patterns)
    table = np.full((2**CHECK_BITS, 6), -1, np.int32)
    table[
        syndromes, np.arange(len(syndromes)) - np.searchsorted(syndromes, syndromes)
    ] = error_patterns
    return table


CORRECTION_TABLE = _build_correction_table()


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the codeword indices that each word and its neighbours decode to, padded with -1."""
    corrections = CORRECTION_TABLE[compute_syndromes(words)]
    return np.where(corrections < 0, -1, (words[:, None] ^ corrections) >> CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> pa.ListArray:
    """Generate blocking keys for each fingerprint.

    Any two fingerprints within Hamming distance ``max_distance`` (1 to 5) share at least one key.
    """
    num_segments = max_distance + 1
    num_words = max_distance // 3 + 1
    keys = []
    for segment_index in range(num_segments):
        start = 64 * segment_index // num_segments
        end = 64 * (segment_index + 1) // num_segments
        segment_bits = _extract_bits(fingerprints, start, end - start)
        for word_index in range(num_words):
            indices = nearby_codeword_indices(
                _extract_bits(fingerprints, end + word_index * WORD_BITS, WORD_BITS)
            )
            prefix = (len(keys) << 32 | segment_bits) << INDEX_BITS
            keys.append(np.where(indices < 0, -1, prefix[:, None] | indices))
    key_matrix = np.hstack(keys)
    return to_list_array(key_matrix[key_matrix >= 0], (key_matrix >= 0).sum(axis=1))


def _extract_bits(fingerprints: np.ndarray, start: int, num_bits: int) -> np.ndarray:
    """Extract ``num_bits`` bits from ``start`` upwards, wrapping around after the highest bit."""
    values = fingerprints.view(np.uint64)
    rotated = values >> np.uint64(start % 64) | values << np.uint64(-start % 64)
    return (rotated & np.uint64(2**num_bits - 1)).view(np.int64)

"""Task-side helpers for slicing Arrow batches by byte size and viewing them as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Working memory scales with this limit or the longest text, regardless of a batch's row count.
SLICE_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_list_ranges(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds`` into a single list."""
    offsets = lists.offsets.to_numpy()[bounds]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lists.values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``limit``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield row_slice
        # Arrow's memory pool would otherwise retain freed memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of the ``text`` column in each."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply a vectorised ``func`` to size-limited slices of a text column, treating null as empty."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, SLICE_BYTES // 4)
        return pa.concat_arrays(
            [func(texts[row_slice].fill_null("")) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, return_type)(make_valid_utf8(text.cast("string")))

"""NumPy and Arrow array helpers for executor-side code."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield batches of whole texts, roughly `target_bytes` per batch, to limit memory use."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    batch_ids = (np.cumsum(lengths) - lengths) // target_bytes
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]


def dictionary_encode_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ascending, disjoint slices of `data`, returning the indices and the binary dictionary."""
    offsets = (
        np.append(0, np.column_stack([starts, ends])).astype(np.int64) * data.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    encoded = with_gaps.take(np.arange(1, len(with_gaps), 2)).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )

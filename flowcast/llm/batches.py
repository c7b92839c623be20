"""Utilities for processing Arrow batches as flat NumPy buffers, in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flowcast.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def batched_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int = 1 << 20,
    max_rows: int = 2048,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``function`` on strings or lists, at most ``max_size`` bytes or elements at a time.

    An oversized value is processed on its own, so task memory scales with the largest value, not the batch size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in iter_batch_bounds(
                np.diff(get_offsets(batch)), max_size, max_rows
            ):
                yield function(batch[start:stop])
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def iter_batch_bounds(
    sizes: np.ndarray, max_size: int, max_rows: int = 1 << 30
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for batches with a total size of at most ``max_size``. Oversized rows get their own batch."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield start, stop
        start = stop


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offsets of a string, binary or list array, including the final end offset."""
    offset_dtype = np.int64 if str(values.type).startswith("large_") else np.int32
    return np.frombuffer(
        values.buffers()[1], offset_dtype, values.offset + len(values) + 1
    )[values.offset :].astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert value sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and the offsets of the texts within it."""
    offsets = get_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list array, and the offsets of the lists within them."""
    offsets = get_offsets(lists)
    return (
        lists.values[offsets[0] : offsets[-1]].to_numpy(zero_copy_only=False),
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

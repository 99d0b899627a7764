"""Helpers for vectorized processing of texts or id lists stored as a flat array with bounds.

Item `i` is `values[bounds[i] : bounds[i + 1]]`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to bounds, using a cumulative sum that starts at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_flat(items: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the values (viewed as `dtype`) and bounds of a binary array without nulls."""
    items = items.cast(pa.large_binary())
    _, offsets, data = items.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(items) + 1, 8 * items.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def from_flat(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and bounds, with one element per item."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def concatenate_items(items: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate each range of consecutive items into a single binary value."""
    data, item_bounds = to_flat(items)
    return from_flat(data, item_bounds[bounds])


def slice_by_bytes(items: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole items of up to `max_bytes` in total. A larger item gets its own slice."""
    bounds = to_flat(items)[1]
    start = 0
    while start < len(items):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_words(
    values: np.ndarray,
    bounds: np.ndarray,
    split_points: np.ndarray,
    convert: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Split items into words at `split_points`, convert each distinct word once, and rejoin them."""
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[split_points] = is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = from_flat(values, word_bounds).dictionary_encode()
    converted = convert(words.dictionary).take(words.indices)
    return concatenate_items(converted, np.searchsorted(word_bounds, bounds))


def concatenate_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[start, stop)` into one array."""
    bounds = lengths_to_bounds(stops - starts)
    return np.repeat(starts - bounds[:-1], stops - starts) + np.arange(bounds[-1])


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if len(starts) == 0:
        return starts, stops
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    return starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive elements that are equal in all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the window size.

    The two subwindows combined in the final step may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def mix(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two 64-bit values into an order-dependent 64-bit hash."""
    mixed = first * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= _ODD_MULTIPLIER
    return mixed

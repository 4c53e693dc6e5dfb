"""Vectorised views of the texts in an Arrow string array.

Arrow keeps the texts of a batch end to end in one UTF-8 buffer. The helpers
here find words and lines in that buffer and hash byte ranges of it with
NumPy, so no Python object is made per word. Work goes in chunks of about
``CHUNK_BYTES``, which bounds the memory of a task; only a single text longer
than that makes a larger chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's bounds in them
    (one more bound than texts). A null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.string()), "")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds.astype(np.int64) - bounds[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string array of about ``limit`` bytes each."""
    if len(column) == 0:
        return
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(column)], strict=True):
        yield column.slice(start, end - start)


def in_chunks(column: pa.Array, work: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """Apply ``work`` chunk by chunk and join the results to one array."""
    parts = [work(part).cast(kind) for part in chunks(column)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _classes(symbols_apart: bool) -> np.ndarray:
    """Class of each byte: 0 white space, 1 part of a word, 2 ASCII symbol."""
    kinds = np.ones(256, dtype=np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    if symbols_apart:
        kinds[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
    return kinds


def word_ranges(
    data: np.ndarray, bounds: np.ndarray, symbols_apart: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word, where words are runs without
    the six ASCII white-space characters; no word spans two texts. With
    ``symbols_apart``, runs of ASCII symbols count as words of their own."""
    kinds = np.zeros(len(data) + 2, dtype=np.uint8)
    kinds[1:-1] = _classes(symbols_apart)[data]
    change = kinds[1:] != kinds[:-1]
    change[bounds[:-1]] = True
    change[-1] = True
    edges = np.flatnonzero(change)
    inside = kinds[1:][edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes."""
    powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, _BASE_INVERSE, dtype=np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return mixed((sums[ends] - sums[starts]) * back[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def sums_by_text(values: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum of ``values`` per text number."""
    return np.bincount(text, weights=values, minlength=n_texts)

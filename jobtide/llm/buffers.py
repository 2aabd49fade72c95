"""Text columns as numpy byte arrays, without a Python string for each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its rows; a null is an empty row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    _, places, data = column.buffers()
    if not n or places is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    places = np.frombuffer(places, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[places[0] : places[-1]], places - places[0]


#: Each byte with A-Z in lower case.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[pa.Array]:
    """The column in parts of about `size` bytes; a longer text makes a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, side="right")))
        yield texts[first:last]
        first = last

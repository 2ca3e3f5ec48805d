"""Conversions between Arrow columns and NumPy matrices, and batching of variable-length rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.ChunkedArray | pa.ListArray


def list_sizes(column: ListColumn) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def to_matrix(column: ListColumn) -> np.ndarray:
    """Convert a column of finite, equal-length vectors to a float64 matrix."""
    if not len(column):
        return np.empty((0, 0))
    sizes = list_sizes(column)
    values = np.asarray(pc.list_flatten(column), dtype=np.float64)
    if sizes.min() != sizes.max() or sizes.min() == 0 or not np.isfinite(values).all():
        raise ValueError(
            "vectors must all have the same length and hold only finite numbers"
        )
    return values.reshape(len(sizes), -1)


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def rows_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_bytes(batch: pa.RecordBatch, compression: str | None = None) -> bytes:
    """Serialize a record batch in the Arrow IPC stream format."""
    sink = pa.BufferOutputStream()
    _write_stream(batch, sink, compression)
    return sink.getvalue().to_pybytes()


def from_bytes(value: bytes | pa.Buffer) -> pa.Table:
    """Deserialize the output of :func:`to_bytes` into a table."""
    return pa.ipc.open_stream(
        value, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def pack_arrays(arrays: Iterable[np.ndarray], compression: str | None = None) -> bytes:
    """Serialize arrays of any length as one binary value to avoid Spark's per-element overhead."""
    return to_bytes(_to_record_batch(arrays), compression)


def pack_arrays_to_column(arrays: Iterable[np.ndarray]) -> pa.BinaryArray:
    """Like :func:`pack_arrays`, but write directly to a one-row column's exactly sized buffer."""
    batch = _to_record_batch(arrays)
    mock_sink = pa.MockOutputStream()
    _write_stream(batch, mock_sink)
    offsets = np.array([0, mock_sink.size()], np.int32)
    data = np.empty(mock_sink.size(), np.uint8)
    _write_stream(batch, pa.FixedSizeBufferWriter(pa.py_buffer(data)))
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, *map(pa.py_buffer, (offsets, data))]
    )


def unpack_arrays(value: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack_arrays` into flattened arrays."""
    return [
        np.asarray(column.chunk(0).values)
        for column in from_bytes(value.as_buffer()).columns
    ]


def batches_by_size(sizes: np.ndarray, target_cells: int) -> Iterator[np.ndarray]:
    """Yield indices of similarly sized rows, in batches of about ``target_cells`` after padding."""
    order = np.argsort(-sizes, kind="stable")
    while len(order):
        batch_size = max(1, target_cells // max(1, sizes[order[0]]))
        yield order[:batch_size]
        order = order[batch_size:]


def padded_batches(
    sizes: np.ndarray, target_cells: int, min_size: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch consecutive lists of the given sizes into padded index matrices.

    Yields the list indices in a batch, each cell's index into the flat values, and a mask of the
    non-padding cells. Each list counts as at least ``min_size`` cells towards the batch size.
    """
    starts = np.cumsum(sizes) - sizes
    for rows in batches_by_size(np.maximum(sizes, min_size), target_cells):
        positions = np.arange(sizes[rows].max())
        valid_mask = positions < sizes[rows, None]
        yield rows, (starts[rows, None] + positions) * valid_mask, valid_mask


def _to_record_batch(arrays: Iterable[np.ndarray]) -> pa.RecordBatch:
    columns = {
        str(i): to_lists(array.ravel(), [array.size]) for i, array in enumerate(arrays)
    }
    return pa.record_batch(columns)


def _write_stream(
    batch: pa.RecordBatch, sink: pa.NativeFile, compression: str | None = None
) -> None:
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)

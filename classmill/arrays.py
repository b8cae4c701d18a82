"""Conversions between Arrow list columns and NumPy matrices, for executor-side code."""

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert an array of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. Inverse of :func:`to_matrix`."""
    return split_into_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def split_into_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum(np.append(0, lengths)), pa.int32()), values
    )

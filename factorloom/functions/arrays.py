"""Batched linear algebra that runs inside tasks, for operations with no Spark built-in."""

import ctypes
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def release_memory() -> None:
    """Return freed memory to the OS, since reused workers would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    # NumPy arrays and Spark's input batches are allocated on the C heap, which Arrow may not trim.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit integer with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    """Multiply a vector column by a small constant matrix."""

    @arrow_udf("array<double>")
    def product(vectors: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(vectors) @ matrix)

    return product(vector_col)


def solve_ridge(
    gram: np.ndarray, rhs: np.ndarray, penalty: float | np.ndarray
) -> np.ndarray:
    """Solve per row for the x minimizing |Wx - r|^2 + penalty * |x|^2, given W^T W and W^T r."""
    lhs = gram + np.multiply.outer(penalty, np.eye(rhs.shape[1]))
    try:
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        # With very large vectors the penalty is lost to rounding. Fall back to the minimum-norm
        # solution, which is the limit as the penalty approaches zero.
        return (np.linalg.pinv(lhs, hermitian=True) @ rhs[:, :, None])[:, :, 0]


def symmetric_from_triangle(triangles: np.ndarray, rank: int) -> np.ndarray:
    """Build symmetric matrices from lower triangles packed along the last axis."""
    rows, columns = np.tril_indices(rank)
    packed_idx = np.empty((rank, rank), int)
    packed_idx[rows, columns] = packed_idx[columns, rows] = np.arange(len(rows))
    return triangles.take(packed_idx, axis=-1)

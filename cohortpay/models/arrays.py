"""Conversions of feature rows between Spark, Arrow and NumPy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(points: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix, with NaN for null elements."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def group_into_lists(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def to_bytes(values: np.ndarray) -> bytes:
    """Compress a flat array, byte-shuffling it first to improve the compression ratio."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zlib.compress(byte_planes.tobytes(), 1)


def from_bytes(compressed: bytes, dtype: DTypeLike) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.flatten().view(dtype)


def sample_points(
    df: DataFrame, row_count: int, sample_size: int, width: int
) -> np.ndarray:
    """Sample about ``sample_size`` ``point`` values, for choosing bin edges or cell boundaries.

    Rows are selected by a hash of ``id``, so the sample does not depend on partitioning.
    """
    id_hash = F.xxhash64("id")
    sampled = df.filter(
        F.shiftrightunsigned(id_hash, 1) <= sample_size / row_count * 2.0**63
    )
    table = sampled.select(id_hash.alias("draw"), "point").toArrow()
    return to_matrix(table.sort_by("draw")["point"], width)

"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_embedding(embedding_col: str) -> Column:
    """Return whether all components of a vector are finite and at least one is non-zero."""
    all_finite = forall(embedding_col, lambda value: F.abs(value) < float("inf"))
    return coalesce(
        all_finite & exists(embedding_col, lambda value: value != 0), lit(False)
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, zero-padded to ``width`` or to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.zeros((len(lengths), width or lengths.max()))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return rows


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling it first to avoid overflow and underflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def to_list_array(rows: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.reshape(-1)
    )

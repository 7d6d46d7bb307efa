"""Vectorized conversion of sparse feature columns to dense arrays."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def written_out(column: Column) -> Column:
    """Densify to length ``size``, with ``values`` at ``positions`` and ``absent`` tiled elsewhere."""
    return arrow_udf(_densify, "ARRAY<DOUBLE>")(column)


def _densify(rows: pa.Array) -> pa.Array:
    size, defaults, positions, values = (
        pc.struct_field(rows, name)
        for name in ("size", "absent", "positions", "values")
    )
    if size.null_count or len(size.unique()) != 1 or not _list_lengths(defaults).all():
        raise ValueError(
            "Every row of a sparse column needs the same size, and an absent pattern"
        )
    width = size[0].as_py()
    dense = np.empty((len(rows), width))

    patterns = _flatten(defaults)
    periods = _list_lengths(defaults)
    offsets = _starts(defaults)
    for period in np.unique(periods):
        mask = periods == period
        pattern = patterns[offsets[mask, None] + np.arange(period)]
        dense[mask] = pattern.take(np.arange(width) % period, axis=1)

    row_idx = np.repeat(np.arange(len(rows)), _list_lengths(positions))
    col_idx = _flatten(positions)
    list_idx = np.arange(len(row_idx)) - _starts(positions)[row_idx]
    # Assign in reverse order so that a duplicate position keeps its first value.
    valid = np.flatnonzero(
        (col_idx >= 0) & (col_idx < width) & (list_idx < _list_lengths(values)[row_idx])
    )[::-1]
    entries = values.flatten().take(_starts(values)[row_idx[valid]] + list_idx[valid])
    valid = valid[entries.is_valid().to_numpy(zero_copy_only=False)]
    dense[row_idx[valid], col_idx[valid].astype(np.intp)] = (
        entries.drop_null().to_numpy()
    )
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1) * width, dense.ravel())


def _flatten(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _starts(lists: pa.Array) -> np.ndarray:
    lengths = _list_lengths(lists)
    return lengths.cumsum() - lengths

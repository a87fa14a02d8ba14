"""Embeddings as vectors of whole numbers, on which sums and comparisons are exact."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Scaled components stay below this size, so that sums over a vector's squares fit 64 bits.
LIMIT = 1 << 23


def whole_vectors(table: DataFrame, vector: str, keep: list[str], size: int | None = None) -> DataFrame:
    """The columns ``keep`` and ``x``, the whole numbers ``floor(256 * component)``.

    Rows without a vector, with a null or non-finite component or one of 32,768 or more, and with ``size``
    also vectors of another length, are left out.
    """
    columns = [F.col(c) for c in keep]
    schema = table.select(*columns, F.array(F.lit(0)).alias("x")).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(keep))
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            scaled = np.floor(lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) * SCALE)
            owner = np.repeat(np.arange(batch.num_rows), lengths)
            fine = lists.is_valid().to_numpy(zero_copy_only=False) & (lengths == size if size else True)
            fine[owner[~(np.abs(scaled) < LIMIT)]] = False
            ends = np.r_[0, np.cumsum(lengths[fine])].astype(np.int32)
            x = pa.ListArray.from_arrays(pa.array(ends), pa.array(scaled[fine[owner]].astype(np.int32)))
            kept = batch.filter(pa.array(fine)).columns[: len(keep)]
            yield pa.RecordBatch.from_arrays([*kept, x], [*keep, "x"])

    return table.select(*columns, F.col(vector).cast("array<double>")).mapInArrow(rows, schema)


def matrix(lists: pa.ListArray | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` exact doubles; shorter ones end in zeros, longer ones are cut."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == len(lengths) * size and (lengths == size).all():
        return flat.reshape(-1, size).astype(np.float64)
    out = np.zeros((len(lengths), size))
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[at < size], at[at < size]] = flat[at < size]
    return out

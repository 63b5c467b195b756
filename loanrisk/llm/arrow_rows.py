"""Row batches that keep a table's own columns and get new ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that a Python worker works on at a time; one longer text is a part of its own.
PART_BYTES = 4 << 20


def parts_of(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts of at most ``PART_BYTES`` of text in ``column`` or of one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0).to_numpy()
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(before + sizes, before[first] + PART_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def with_columns_from(df: DataFrame, column: str, fields: list[T.StructField],
                      compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with ``fields`` set from each batch; a column of the same name keeps its place and is replaced.

    ``compute`` takes rows with all columns of ``df``, cut into parts by the text in
    ``column``, and returns an array for each field.
    """
    df[column]
    schema = df.schema
    names = {f.name: f for f in fields}
    out = T.StructType([names.get(f.name, f) for f in schema] + [f for f in fields if f.name not in schema.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, column):
                made = dict(zip(names, compute(part)))
                yield pa.RecordBatch.from_arrays(
                    [made[n] if n in made else part.column(part.schema.get_field_index(n)) for n in out.names], out.names)

    return df.mapInArrow(run, out)

"""Adding computed columns to a DataFrame batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def add_columns(df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns of ``schema`` appended; ``compute`` makes them from an Arrow batch.

    A column of ``df`` that has the name of a new one is replaced by it.
    """
    new = T.StructType.fromDDL(schema)
    names = {f.name.lower() for f in new}
    keep = [f for f in df.schema if f.name.lower() not in names]
    kept, every = [f.name for f in keep], [f.name for f in keep] + [f.name for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + compute(batch), names=every)

    return df.mapInArrow(run, T.StructType(keep + list(new)))

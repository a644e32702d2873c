"""Add columns that are computed from whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_batch_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], new: str) -> DataFrame:
    """All columns of ``df`` and those of the schema ``new``, which replace columns of the same name."""
    added = StructType.fromDDL(new)
    taken = {name.lower() for name in added.names}
    kept = [field for field in df.schema if field.name.lower() not in taken]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name) for name in names] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names + added.names)

    return df.mapInArrow(run, StructType([*kept, *added]))

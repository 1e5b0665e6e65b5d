"""Run Python functions over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import _parse_datatype_string


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Map every batch to dicts of columns (lists or arrays), each of which becomes an output batch."""
    target = to_arrow_schema(_parse_datatype_string(schema))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in rows(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[field.name], field.type) for field in target], schema=target
                )

    return df.mapInArrow(mapped, schema)


def arrow_type(schema: str) -> pa.DataType:
    """The Arrow type of a Spark type or of a row, given as text."""
    return to_arrow_type(_parse_datatype_string(schema))


def row_function(function: Callable, schema: str) -> Callable:
    """A column function that calls `function` with each row's values and returns results of the given type."""
    target = arrow_type(schema)

    @F.arrow_udf(schema)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in zip(*(c.to_pylist() for c in columns))], target)

    return apply

"""Running Python over Arrow batches with only a few rows unpacked at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

_ROWS_PER_BATCH = 256


def encode_utf8(text: Column | str) -> Column:
    """The bytes of ``text``; none for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """The rows that ``columns`` make up."""
    for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
        yield from zip(
            *(column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns)
        )


def batch_by_size(
    items: Iterable[T], size_of: Callable[[T], int], enough: int
) -> Iterator[list[T]]:
    """``items`` in consecutive lists, each ended by the item that brings its size to ``enough``."""
    bundle, size = [], 0
    for item in items:
        bundle.append(item)
        size += size_of(item)
        if size >= enough:
            yield bundle
            bundle, size = [], 0
    if bundle:
        yield bundle


def batch_text_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """``rows``, which end in a text's bytes, in lists whose working arrays fit a CPU cache."""
    return batch_by_size(rows, lambda row: len(row[-1]) + 1024, 1 << 18)


def map_rows(
    frame: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, which yields rows of ``columns``."""
    schema = DataType.fromDDL(columns)
    layout = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(
            transform(row for batch in batches for row in iter_rows(batch.columns))
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            arrays = [
                pa.array(values, kind) for values, kind in zip(zip(*rows), layout.types)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=layout)

    return frame.mapInArrow(run, schema)


def map_values(
    function: Callable[..., object], result: str, *columns: Column
) -> Column:
    """``function`` of each row's ``columns``, as a column of type ``result``."""
    kind = DataType.fromDDL(result)
    layout = to_arrow_type(kind)

    def run(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            (function(*row) for row in iter_rows(arrays)), layout, size=len(arrays[0])
        )

    return F.arrow_udf(run, kind)(*columns)

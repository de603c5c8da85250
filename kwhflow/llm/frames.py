"""Running a per-document function over the texts of a frame, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS = 4096  # rows of one batch that goes back to Spark


def documents_of(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, text as UTF-8) of each row; a null text is an empty one."""
    texts = batch.column("text").cast(pa.large_binary())
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
        yield doc_id, text.as_py() or b""


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The rows as record batches of at most `size` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*chunk), schema)], schema=schema)


def map_batches(documents: DataFrame, rows: Callable[[pa.RecordBatch], Iterable[tuple]],
                schema: str) -> DataFrame:
    """Apply `rows` to every batch of (doc_id, text); it yields tuples in the order of `schema`."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from batches_of(rows(batch), target)

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def keep_texts(documents: DataFrame, keep: Callable[[bytes], bool]) -> DataFrame:
    """The rows whose text passes `keep`, with all their columns and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(text) for _, text in documents_of(batch)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)

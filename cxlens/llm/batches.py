"""Arrow batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def utf8(column: Column | str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def map_rows(rows: DataFrame, make: Callable[[], Callable[..., Iterable[tuple]]], schema: str,
             batch_rows: int = 2000) -> DataFrame:
    """Call a function on each row and collect the tuples it yields, Arrow batch by Arrow batch.

    ``make`` runs once per task and returns the row function, so tables and caches are built
    once. Values are converted one row at a time and results leave after every ``batch_rows``
    tuples: memory holds one incoming batch and a bounded part of the output.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def pack(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*out, strict=True), arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, out = make(), []
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                out.extend(row(*(v.as_py() for v in values)))
                if len(out) >= batch_rows:
                    yield pack(out)
                    out = []
        if out:
            yield pack(out)

    return rows.mapInArrow(run, schema)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and read them back: later steps survive lost executors and start anew."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

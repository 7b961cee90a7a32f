"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession



def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table (a file or a folder of part files) of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quoted(name: str) -> str:
    """A column's name as Spark reads it, also if it holds dots."""
    return f"`{name}`"


def bounded_batches(batches: Iterator[pa.RecordBatch], column: str,
                    max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``max_bytes`` at
    most, or a single row that is longer."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = batch[column]
        lengths = values.value_lengths() if pa.types.is_list(values.type) else (
            pc.binary_length(values))
        parts = np.cumsum(np.asarray(lengths.fill_null(0), np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)

"""Helpers that all text operators share: column picking, Arrow batches, written steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import run_dir

# Texts are scanned with numpy in pieces of about this many bytes, so that the
# scratch arrays (a few 8-byte values for each byte) stay small.
SCAN_BYTES = 500_000


def pick(df: DataFrame, **wanted: str) -> DataFrame:
    """The wanted columns under new names: ``pick(df, doc_id="id", text="body")``.

    Columns are found by exact name and, where a name repeats, by first
    position, so tables with extra columns that differ only in case, repeat a
    name, or share a name with an operator's output can be read.
    """
    names = df.columns
    by_place = df.toDF(*[f"c{i}" for i in range(len(names))])
    return by_place.select(*[F.col(f"c{names.index(source)}").alias(name)
                             for name, source in wanted.items()])


def map_texts(df: DataFrame, schema: str,
              per_batch: Callable[[pa.RecordBatch], Iterator[dict]]) -> DataFrame:
    """Apply ``per_batch`` to the Arrow batches of ``df``.

    It yields dicts of column values in the order of ``schema``; empty results
    are skipped.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in per_batch(batch) if batch.num_rows else ():
                arrays = [pa.array(columns[field.name], type=field.type)
                          for field in arrow_schema]
                if len(arrays[0]):
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


def in_pieces(texts: list[bytes], limit: int = SCAN_BYTES,
              most: int = 20_000) -> Iterator[tuple[int, int]]:
    """Ranges of up to ``most`` consecutive texts whose total length stays near ``limit``."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > limit or i - start >= most):
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def joined(texts: list[bytes], gap: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end as one byte array, ``gap`` after each, and where each starts."""
    sizes = np.fromiter((len(t) + len(gap) for t in texts), np.int64, len(texts))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return np.frombuffer(gap.join([*texts, b""]), np.uint8), starts


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the stored rows instead of computing them again, also
    after an executor that computed them is lost.
    """
    path = run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class NumberedRows:
    """A table whose rows are told apart by a number, so that ids may repeat or be missing.

    It is written once, as row numbers are only certain to stay in a stored table.
    """

    def __init__(self, df: DataFrame, step: str):
        self.columns = df.columns
        self.rows = written(df.toDF(*[f"c{i}" for i in range(len(self.columns))])
                            .withColumn("row", F.monotonically_increasing_id()), step)

    def place(self, column: str) -> str:
        """What ``column`` is called in ``rows``."""
        return f"c{self.columns.index(column)}"

    def named(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns of the original table."""
        return rows.select(*[f"c{i}" for i in range(len(self.columns))]).toDF(*self.columns)

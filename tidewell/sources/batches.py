"""Tables that a stream appends to, one micro-batch after another, kept in few folders.

Each batch is written to a folder named after its number.  When ten folders of the same
size have come together, they are merged into one of the next size.  So a table of a
million batches has at most some sixty folders to read, and each row is rewritten six
times at most.

A folder counts once Spark has committed it, and then stands for all that lie in its
range.  So a merge that fails halfway changes nothing, and a batch that is replayed after
it was committed is left as it is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewell.sources import store

FOLDER = re.compile(r"batches=([0-9]+)-([0-9]+)-([0-9]+)")
FAN_IN = 10


class BatchTable:
    """Rows of ``schema`` under ``root``, by micro-batch.

    With ``combine``, a merge keeps only what that makes of the merged rows, such as the
    latest row of each key.  One writer at a time; readers can come at any time.  Merged
    folders are deleted one merge later, and only those that this object has written.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, partition_by: tuple[str, ...] = (),
                 combine: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.root, self.schema = spark, root, schema
        self.partition_by, self.combine = partition_by, combine
        self._written: set[str] = set()
        self._merged: list[str] = []

    def exists(self) -> bool:
        return store.exists(self.spark, self.root)

    def folders(self) -> list[tuple[int, int, int, str]]:
        """First and last batch, size class and name of the folders that hold the table."""
        found = [(int(m[1]), int(m[2]), int(m[3]), m[0])
                 for m in map(FOLDER.fullmatch, store.folder_names(self.spark, self.root)) if m]
        live = []
        for first, last, size, name in sorted(found, key=lambda f: (f[0], -f[1])):
            if (not live or last > live[-1][1]) and store.exists(
                    self.spark, os.path.join(self.root, name, store.SUCCESS)):
                live.append((first, last, size, name))
        return live

    def read(self, since: int = 0) -> DataFrame:
        """All rows, or those of the folders that hold batch ``since`` or later ones."""
        return self._read([name for _, last, _, name in self.folders() if last >= since])

    def _read(self, names: list[str]) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema)
        if not names:
            return empty
        paths = [os.path.join(self.root, name) for name in names]
        return (self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)
                .select(*empty.columns))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store a micro-batch, unless it is stored already; then merge what is due."""
        folders = self.folders()
        if any(first <= batch_id <= last for first, last, _, _ in folders):
            return
        self._write(rows, batch_id, batch_id, 0)
        while True:
            due = self.folders()[-FAN_IN:]
            if len(due) < FAN_IN or len({size for _, _, size, _ in due}) > 1:
                return
            for name in self._merged:
                store.drop_version(self.spark, self.root, name)
            names = [name for *_, name in due]
            self._write(self.combine(self._read(names)), due[0][0], due[-1][1], due[0][2] + 1)
            self._merged = [name for name in names if name in self._written]

    def _write(self, rows: DataFrame, first: int, last: int, size: int) -> None:
        name = f"batches={first:012d}-{last:012d}-{size}"
        # What an interrupted attempt left there was never part of the table.
        writer = rows.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(os.path.join(self.root, name))
        self._written.add(name)

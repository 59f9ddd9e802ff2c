"""A Parquet table that is replaced whole or not at all.

Rows lie in folders beside each other. A small index file names those that
make up the table, and the newest index counts. New rows are written first and
the index last, so a job that stops midway leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from costshare.sources import fs


class SnapshotTable:
    """The table at ``path``. Folders that a replacement leaves behind stay for the table's owner to clear."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _index(self) -> tuple[int, list[str]]:
        """Number of the newest index and the folders it names."""
        names = [n for n in fs.list_names(self.spark, f"{self.path}/index") if n.isdigit()]
        return (int(names[-1]), json.loads(fs.read_text(self.spark, f"{self.path}/index/{names[-1]}"))) if names else (0, [])

    def read(self) -> DataFrame:
        """The stored rows; a table not written yet reads as empty."""
        folders = [f"{self.path}/{folder}" for folder in self._index()[1]]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _add(self, rows: DataFrame, keep: bool) -> None:
        number, folders = self._index()
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/{folder}")
        # Fails if another job has changed the table since the index was read.
        fs.write_text_once(self.spark, f"{self.path}/index/{number + 1:012d}", json.dumps([*folders, folder] if keep else [folder]))

    def append(self, rows: DataFrame) -> None:
        self._add(rows, keep=True)

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows``, which may be read from this table, in the place of all stored ones."""
        self._add(rows, keep=False)

"""A stored table that every micro-batch updates, kept as parts that merge when they are read.

Rewriting a large table for each small batch would cost more than the batch.
Each update is therefore written as a new part, and once ``FAN_IN`` parts of
one level have gathered they become a single part of the next level, so a row
is rewritten a few times in all, however many batches follow.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.sinks.files import Storage

FAN_IN = 8


class MergedTable:
    """Rows combined by ``merge``, which must give the same table for any split and order of its input.

    ``merge`` takes and returns rows of ``schema``.  A version file lists the
    parts that count after a batch and is written last: readers see whole
    updates only, and a replayed batch changes nothing.  Replaced parts stay in
    the folder, for readers that still use them.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.schema, self.merge, self.storage = spark, folder.rstrip("/"), schema, merge, Storage(spark)

    def _versions(self) -> list[str]:
        return sorted(n for n in self.storage.list_dir(f"{self.folder}/versions") if n.endswith(".json") and not n.startswith("."))

    def _parts(self, before: int | None = None) -> list[dict]:
        """The parts that count now, or did before a batch, oldest first; levels never rise along the list."""
        names = [n for n in self._versions() if before is None or int(n[:-5]) < before]
        return self.storage.read_json(f"{self.folder}/versions/{names[-1]}")["parts"] if names else []

    def _load(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[p["path"] for p in parts])

    def _write(self, rows: DataFrame, level: int) -> dict:
        path = f"{self.folder}/parts/{level}-{uuid.uuid4().hex[:12]}"
        self.merge(rows).write.parquet(path)
        return {"path": path, "level": level}

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch's rows into the table, once per ``batch_id``."""
        version = f"{self.folder}/versions/{batch_id:012d}.json"
        if self.storage.exists(version):
            return
        parts = [*self._parts(), self._write(rows, 0)]
        while len(parts) >= FAN_IN and parts[-FAN_IN]["level"] == parts[-1]["level"]:
            parts[-FAN_IN:] = [self._write(self._load(parts[-FAN_IN:]), parts[-1]["level"] + 1)]
        self.storage.write_json(version, {"parts": parts})

    def has_rows(self, before: int | None = None) -> bool:
        """Whether any batch, or any before the given one, has updated the table."""
        return bool(self._parts(before))

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of the last whole update, or as it was before a batch."""
        return self.merge(self._load(self._parts(before)))

"""A stream source with one reader and one saved position per shard.

Spark keeps the positions in the query's checkpoint, as ``{shard: last sequence number read}``.  Each micro-batch
has one task per shard with new records, which delivers them in the order of their sequence numbers, compared as
integers.  A live stream needs a :class:`ShardSource` subclass whose ``client`` talks to the service.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quayside.functions.sequence import sequence_key
from quayside.operators.envelope import SHARD_KEY
from quayside.sources.capture import SHARD_LOG_SCHEMA

# The reader's processes get this module inside the query, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = ["shard_id", "sequence_number", "partition_key", "approximate_arrival", "data"]


def order(sequence: str | None) -> int:
    """Rank of a sequence number; None comes before all."""
    return -1 if sequence is None else int(sequence)


class ShardClient(Protocol):
    """What the reader needs of a stream of shards."""

    def last_positions(self) -> dict[str, str]:
        """The newest sequence number of every shard that has records."""

    def records(self, shard: str, after: str | None, upto: str) -> Iterator[pa.RecordBatch]:
        """The shard's records with ``after < sequence_number <= upto``, in order, with COLUMNS."""


@dataclass
class SplitCapture:
    """A captured shard log as :func:`split_by_shard` writes it, on any storage that Arrow reads."""

    path: str

    def _files(self, folder: str) -> list[str]:
        storage, _ = fs.FileSystem.from_uri(self.path)
        return sorted(i.path for i in storage.get_file_info(fs.FileSelector(folder)) if i.base_name.startswith("part-"))

    def _shards(self) -> dict[str, str]:
        storage, root = fs.FileSystem.from_uri(self.path)
        return {unquote(i.base_name.partition("=")[2]): i.path for i in storage.get_file_info(fs.FileSelector(root)) if "=" in i.base_name}

    def last_positions(self) -> dict[str, str]:
        storage, _ = fs.FileSystem.from_uri(self.path)
        last = {}
        for shard, folder in self._shards().items():
            with storage.open_input_file(self._files(folder)[-1]) as file:
                log = pq.ParquetFile(file)
                last[shard] = log.read_row_group(log.num_row_groups - 1, ["sequence_number"]).column(0)[-1].as_py()
        return last

    def records(self, shard: str, after: str | None, upto: str) -> Iterator[pa.RecordBatch]:
        storage, _ = fs.FileSystem.from_uri(self.path)
        arrival = pa.timestamp("us", "UTC")
        for path in self._files(self._shards()[shard]):
            with storage.open_input_file(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(4096, columns=COLUMNS[1:]):
                    wanted = [order(after) < order(s) <= order(upto) for s in batch.column("sequence_number").to_pylist()]
                    if not any(wanted):
                        continue
                    rows = batch.filter(pa.array(wanted))
                    columns = [rows.column(name) for name in COLUMNS[1:]]
                    columns[2] = columns[2].cast(arrival, safe=False)
                    yield pa.RecordBatch.from_arrays([pa.array([shard] * rows.num_rows), *columns], COLUMNS)


@dataclass
class ShardRange(InputPartition):
    """One shard's part of a micro-batch."""

    shard: str
    after: str | None
    upto: str


class ShardStreamReader(DataSourceStreamReader):
    def __init__(self, client: ShardClient, start: dict[str, str]) -> None:
        self.client, self.start = client, start

    def initialOffset(self) -> dict:
        return self.start

    def latestOffset(self) -> dict:
        return self.start | self.client.last_positions()

    def partitions(self, start: dict, end: dict) -> list[ShardRange]:
        return [ShardRange(s, start.get(s), end[s]) for s in sorted(end) if order(end[s]) > order(start.get(s))]

    def read(self, partition: ShardRange) -> Iterator[pa.RecordBatch]:
        return self.client.records(partition.shard, partition.after, partition.upto)


class ShardSource(DataSource):
    """``format("shards")``: option ``path`` names a split capture, ``after`` the positions of a first start as JSON."""

    @classmethod
    def name(cls) -> str:
        return "shards"

    def schema(self) -> str:
        return SHARD_LOG_SCHEMA

    def client(self) -> ShardClient:
        return SplitCapture(self.options["path"])

    def streamReader(self, schema) -> ShardStreamReader:
        return ShardStreamReader(self.client(), json.loads(self.options.get("after", "{}")))


def split_by_shard(log: DataFrame, folder: str) -> None:
    """Write a captured shard log, each record once, in one folder per shard and in the order of sequence numbers."""
    rows = log.select(*COLUMNS).dropDuplicates(SHARD_KEY).withColumn("_order", sequence_key(F.col("sequence_number")))
    rows.repartitionByRange("shard_id", "_order").sortWithinPartitions("shard_id", "_order").drop("_order") \
        .write.partitionBy("shard_id").parquet(folder)


def read_shards(spark: SparkSession, path: str, after: dict[str, str] | None = None, source: type[ShardSource] = ShardSource) -> DataFrame:
    """Stream of all shards, from the oldest record or from after the given position of each shard."""
    spark.dataSource.register(source)
    return spark.readStream.format(source.name()).option("path", path).option("after", json.dumps(after or {})).load()

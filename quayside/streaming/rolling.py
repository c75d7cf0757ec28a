"""Text files that close by size, age and idle time, one open file per shard.

Inside ``foreachBatch`` each shard's records go to one task, in the order of their clock.  The task appends them to
the shard's open file and starts new files as the limits demand.  Files grow in a staging folder; a closed file is
moved to its hour's directory, so readers see whole files only.  What is still open after a batch is remembered with
the batch and continued by the next one, from a copy, so that a replay finds it unchanged.

Closed files have names made of their shard and first record.  A replayed batch makes the same files again and
leaves those alone that are in place already.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import shutil
import sys
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sequence import sequence_key
from quayside.functions.text import payload_text
from quayside.sinks.files import Storage

# Writers get this module inside the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR_DIRECTORY = "%Y-%m-%d--%H"
FILE_ROWS = "shard string, directory string, opened_at long, last_write long, closed_at long, lines long, bytes long, first string, staged string"
FILE_COLUMNS = [c.split()[0] for c in FILE_ROWS.split(", ")]


@dataclass(frozen=True)
class RollingLimits:
    """When a file closes: as soon as it exceeds ``max_bytes``, so long after its first, or so long after its latest record."""

    max_bytes: int = 1024 ** 3
    open_seconds: int = 900
    idle_seconds: int = 300


@dataclass
class TextFile:
    """A file being written; times are microseconds since the epoch."""

    shard: str
    directory: str
    opened_at: int
    last_write: int
    lines: int
    bytes: int
    first: str  # sequence number of the first record
    staged: str

    def closes_at(self, limits: RollingLimits) -> int:
        if self.bytes > limits.max_bytes:
            return self.last_write
        return min(self.opened_at + limits.open_seconds * 1_000_000, self.last_write + limits.idle_seconds * 1_000_000)

    def row(self, closed_at: int | None) -> tuple:
        return self.shard, self.directory, self.opened_at, self.last_write, closed_at, self.lines, self.bytes, self.first, self.staged


def write_files(records: DataFrame, staging: str, open_files: dict[str, TextFile], limits: RollingLimits) -> DataFrame:
    """Write rows of ``shard``, ``at`` (microseconds), ``text`` and ``number`` (sequence number), sorted within their shard's partition; one row per file touched.

    ``closed_at`` is null for files that are still open at the end.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, folder = fs.FileSystem.from_uri(staging)
        storage.create_dir(folder, recursive=True)
        file: TextFile | None = None
        out = None
        shard = None
        done: list[tuple] = []

        def start(new: TextFile) -> None:
            nonlocal file, out
            old, new.staged = new.staged, f"{folder}/{uuid.uuid4().hex}"
            file, out = new, storage.open_output_stream(new.staged, buffer_size=1 << 20)
            if old:
                with storage.open_input_stream(old) as source:
                    shutil.copyfileobj(source, out, 1 << 20)

        def finish(closed_at: int | None) -> None:
            nonlocal file, out
            if file:
                out.close()
                done.append(file.row(closed_at))
            file = out = None

        for batch in batches:
            for name, at, text, number in zip(batch["shard"], batch["at"].tolist(), batch["text"], batch["number"]):
                if name != shard:
                    finish(None)
                    shard = name
                    if name in open_files:
                        start(TextFile(**asdict(open_files[name])))
                directory = dt.datetime.fromtimestamp(at // 1_000_000, dt.timezone.utc).strftime(HOUR_DIRECTORY)
                if file and (at >= file.closes_at(limits) or directory != file.directory):
                    finish(file.closes_at(limits))
                if not file:
                    start(TextFile(name, directory, at, at, 0, 0, number, ""))
                line = text.encode() + b"\n"
                out.write(line)
                file.last_write, file.lines, file.bytes = at, file.lines + line.count(b"\n"), file.bytes + len(line)
                if file.bytes > limits.max_bytes:
                    finish(at)
            yield pd.DataFrame(done, columns=FILE_COLUMNS, dtype=object)
            done.clear()
        finish(None)
        yield pd.DataFrame(done, columns=FILE_COLUMNS, dtype=object)

    return records.mapInPandas(write, FILE_ROWS)


def publish(files: DataFrame, target: str) -> None:
    """Move closed files to their hour's directory; tasks do so, and leave files alone that are there already."""

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = fs.FileSystem.from_uri(target)
        for batch in batches:
            for shard, directory, first, staged in zip(batch["shard"], batch["directory"], batch["first"], batch["staged"]):
                place = f"{root}/{directory}/{shard}-{first}.txt"
                if storage.get_file_info(place).type == fs.FileType.NotFound:
                    storage.create_dir(posixpath.dirname(place), recursive=True)
                    storage.move(staged, place)
            yield pd.DataFrame({"moved": [len(batch)]})

    files.where("closed_at IS NOT NULL").mapInPandas(move, "moved long").agg(F.sum("moved")).collect()


class RollingTextSink:
    """A ``foreachBatch`` handler that writes shard records as lines of rolling text files.

    ``location`` and ``state_dir`` lie on one storage that Arrow and Spark both reach.
    """

    def __init__(self, spark: SparkSession, location: str, state_dir: str, limits: RollingLimits = RollingLimits()):
        self.spark, self.location, self.state_dir, self.limits = spark, location, state_dir, limits
        self.storage = Storage(spark)

    def _records(self) -> list[str]:
        folder = f"{self.state_dir}/done"
        return sorted(f"{folder}/{n}" for n in self.storage.list_dir(folder) if n.endswith(".json") and not n.startswith("."))

    def open_files(self) -> dict[str, TextFile]:
        """The open file of each shard after the last completed batch."""
        records = self._records()
        return {s: TextFile(**f) for s, f in self.storage.read_json(records[-1])["open"].items()} if records else {}

    def _finish(self, name: str, files: DataFrame) -> None:
        """Keep the report of the files touched, publish the closed ones, and remember the open ones, at most one per shard."""
        report = f"{self.state_dir}/files/{name}-{uuid.uuid4().hex[:12]}"
        files.write.parquet(report)
        kept = self.spark.read.schema(FILE_ROWS).parquet(report)
        publish(kept, self.location)
        touched = {r["shard"] for r in kept.select("shard").distinct().collect()}
        still_open = {s: asdict(f) for s, f in self.open_files().items() if s not in touched}
        for r in kept.where("closed_at IS NULL").drop("closed_at").collect():
            still_open[r["shard"]] = r.asDict()
        self.storage.write_json(f"{self.state_dir}/done/{name}.json", {"files": report, "open": still_open})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch with the columns of a shard log; a batch that completed before is skipped."""
        name = f"{batch_id:012d}-0"
        if self.storage.exists(f"{self.state_dir}/done/{name}.json"):
            return
        rows = batch.select(F.col("shard_id").alias("shard"), F.unix_micros("approximate_arrival").alias("at"),
                            payload_text("data").alias("text"), F.col("sequence_number").alias("number"))
        rows = rows.repartition("shard").sortWithinPartitions("shard", "at", sequence_key(F.col("number")))
        self._finish(name, write_files(rows, f"{self.state_dir}/staged/{name}", self.open_files(), self.limits))

    def flush(self) -> None:
        """Close every open file, as at the end of a bounded run; a second flush closes nothing."""
        left = self.open_files()
        if left:
            name = posixpath.basename(self._records()[-1]).split("-")[0] + "-1"
            self._finish(name, self.spark.createDataFrame([f.row(f.closes_at(self.limits)) for f in left.values()], FILE_ROWS))

    def closed_files(self) -> DataFrame:
        """One row per closed file: shard, directory, times, lines and bytes."""
        reports = [self.storage.read_json(uri)["files"] for uri in self._records()]
        files = self.spark.read.schema(FILE_ROWS).parquet(*reports) if reports else self.spark.createDataFrame([], FILE_ROWS)
        at = [F.timestamp_micros(c).alias(c) for c in ("opened_at", "last_write", "closed_at")]
        return files.where("closed_at IS NOT NULL").select("shard", "directory", *at, "lines", "bytes")


def land_rolling_text(spark: SparkSession, stream: DataFrame, location: str, state_dir: str, checkpoint: str,
                      limits: RollingLimits = RollingLimits(), continuous_interval: str | None = None) -> RollingTextSink:
    """Write a stream with the columns of a shard log, each record once, as rolling text files.

    Without an interval the stream is read until it has caught up, and the open files are closed.
    """
    sink = RollingTextSink(spark, location, state_dir, limits)
    writer = stream.writeStream.foreachBatch(sink.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=continuous_interval) if continuous_interval else writer.trigger(availableNow=True)
    writer.start().awaitTermination()
    sink.flush()
    return sink

"""The committing sink: stage, publish, decide, commit, record - once per micro-batch.

Spark's file sink cannot publish a partition when the watermark passes it,
and ``insertInto`` registers partitions as soon as files land.  This sink runs
inside ``foreachBatch`` and, for batch ``n``:

1. **Intent** - records the name of an attempt at batch ``n``, which the names
   of its data files will carry.  If an earlier attempt recorded that it
   finished writing ``n``, its files are kept and the write is skipped (the
   replay delivers the same rows).  If it only recorded its intent, a crash
   may have come after Spark committed files but before that record: the
   files that carry its name are hidden.
2. **Write** - appends the batch's rows under the table location, hash-
   partitioned on the partition columns so each partition receives one file,
   and one writer, per ~128 MB.  Spark's commit protocol makes the files appear together and
   does every file operation in the JVM and on executors.  After batch
   compaction moved the table to a new root, rows go there.  The record of the
   finished write holds the per-source maxima of event time and the touched
   partitions, so a replay after it reads no rows again.
3. **Decide** - merges these maxima and partitions with the ledger of the last completed
   batch, advances the watermark (least per-source maximum minus the lag,
   never falling) and selects the pending partitions whose start plus delay
   it now exceeds.
4. **Commit** - registers those partitions in the catalog (``ADD IF NOT
   EXISTS``) or writes their ``_SUCCESS`` markers; both are idempotent, and a
   partition that receives late rows after committing commits again.
5. **Record** - writes ledger ``n`` last.  A replay that finds it skips the batch.

Rows never reach the driver: it sees only per-source maxima and the touched
partitions.  Files of a new partition stay invisible to catalog readers until
the partition is registered.  Limit: one writer per table.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.paths import DEFAULT_PARTITION_NAME, ESCAPED_CHARACTERS
from quayside.session import list_in_few_tasks
from quayside.sinks import catalog
from quayside.sinks.files import Storage

log = logging.getLogger(__name__)

# Rolling size of the landed Parquet files.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Files of a partition below this size say little about the size of a row.
TELLING_BYTES = 1024 * 1024


@dataclass
class CommitPolicy:
    """How and when a time-partitioned sink publishes partitions."""

    partition_cols: list[str]
    delay_seconds: int
    lag_seconds: int = 5
    table: str | None = None          # register in this catalog table ...
    success_marker: bool = False      # ... and/or write _SUCCESS into the directory
    target_file_bytes: int = TARGET_FILE_BYTES
    approx_row_bytes: int = 512       # turns the byte target into a row cap per file, until written files tell
    source_col: str = "kafka_partition"
    event_seconds_col: str = "event_seconds"
    start_seconds_col: str = "partition_start_seconds"
    data_cols: list[str] = field(default_factory=list)
    writers: int | None = None        # tasks writing a batch; default: shuffle partitions

    @property
    def rows_per_file(self) -> int:
        return self.rows_of(None)

    def rows_of(self, row_bytes: float | None) -> int:
        """Rows that fill a file, given the size of a row where it is known."""
        return max(1, int(self.target_file_bytes / (row_bytes or self.approx_row_bytes)))


def _dir_name(col: str, value: str) -> str:
    """Directory Spark's writer uses for ``col=value`` (same escaping as ``escape_path_value``)."""
    if value is None or value == "":
        return f"{col}={DEFAULT_PARTITION_NAME}"
    escaped = "".join("%%%02X" % ord(ch) if ch in ESCAPED_CHARACTERS else ch for ch in value)
    return f"{col}={escaped}"


def writer_per_file(rows: DataFrame, cols: list[str], rows_per_file: int, writers: int | None = None) -> DataFrame:
    """Partition ``rows`` for writing: one task per output partition, and one per file of those that fill several.

    The number of writing tasks is fixed, by default at the session's shuffle partitions: the cost of many small
    files lies in their number, and rows that are few in bytes would otherwise end up in a single task.
    """
    writers = writers or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files")
    # At most one entry for each full file that is about to be written.
    large = F.broadcast(rows.groupBy(*cols).agg(files).where(F.col("_files") > 1))
    share = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in cols]), F.coalesce("_files", F.lit(1)))
    keys = [*cols, share]
    spread = rows.join(large, cols, "left")
    return spread.repartition(writers, *keys).select(*rows.columns)


class PartitionCommitSink:
    """A ``foreachBatch`` handler that lands rows and publishes ready partitions."""

    def __init__(self, spark: SparkSession, location: str, state_dir: str, policy: CommitPolicy,
                 query_id: str = "q", fail_after: str | None = None,
                 on_commit: Callable[[list[list[str]], str], None] | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.state_dir = state_dir.rstrip("/")
        self.policy = policy
        self.query_id = query_id
        self.storage = Storage(spark)
        list_in_few_tasks(spark)
        self.on_commit = on_commit  # told of published partitions, with a label that a replay repeats
        self.fail_after = fail_after  # test hook: raise after the named step
        self._last: dict | None = None  # ledger of the last batch this process completed
        self._root: str | None = None

    # -- ledger ---------------------------------------------------------------
    def _ledger_uri(self, batch_id: int, seq: int = 0) -> str:
        """Ledger record ``seq`` of a batch: 0 is written by the batch, later ones by flushes."""
        return f"{self.state_dir}/ledger/{batch_id:012d}-{seq:04d}.json"

    def _ledger_ids(self) -> list[tuple[int, int]]:
        out = []
        for n in self.storage.list_dir(f"{self.state_dir}/ledger"):
            if n.endswith(".json") and not n.startswith("."):
                batch, seq = n[:-5].split("-")
                out.append((int(batch), int(seq)))
        return sorted(out)

    def last_ledger(self, before: int | None = None) -> dict:
        """The latest ledger record of the batches before ``before``.

        The folder is listed only on the first batch after a start; later
        batches use the record this process just wrote.
        """
        if self._last is not None and (before is None or self._last["batch"] == before - 1):
            return self._last
        ids = [i for i in self._ledger_ids() if before is None or i[0] < before]
        if not ids:
            return {"batch": -1, "seq": 0, "watermark": None, "source_max": {}, "pending": []}
        return self.storage.read_json(self._ledger_uri(*ids[-1]))

    def _moves(self) -> list[str]:
        return sorted(n for n in self.storage.list_dir(f"{self.state_dir}/roots") if n.endswith(".json")
                      and not n.startswith("."))

    def current_root(self) -> str:
        """Where new files go: the table root, or the root batch compaction last moved it to.

        The first call finishes a move that was interrupted.  The table moves only
        while no stream runs, so later calls use the same answer.
        """
        if self._root is None:
            moves = self._moves()
            self._root = self.storage.read_json(f"{self.state_dir}/roots/{moves[-1]}")["root"] if moves else self.location
            if moves and not self.storage.exists(f"{self.state_dir}/moved/{moves[-1]}"):
                if self.policy.table:
                    catalog.relocate_table(self.spark, self.policy.table, self._root)
                self.storage.write_json(f"{self.state_dir}/moved/{moves[-1]}", {"root": self._root})
        return self._root

    def move_root(self, new_root: str) -> None:
        """Switch the table to ``new_root``, which holds a copy of all its rows."""
        self.storage.write_json(f"{self.state_dir}/roots/{len(self._moves()):06d}.json", {"root": new_root})
        self._maybe_fail("move", self.last_ledger()["batch"])
        self._root = None
        self.current_root()

    def _maybe_fail(self, step: str, batch_id: int) -> None:
        if self.fail_after == step:
            self.fail_after = None
            raise RuntimeError(f"injected failure after {step} of batch {batch_id}")

    # -- steps ----------------------------------------------------------------
    def _intents(self, batch_id: int) -> list[dict]:
        folder = f"{self.state_dir}/intents"
        names = sorted(n for n in self.storage.list_dir(folder)
                       if n.startswith("%012d-" % batch_id) and n.endswith(".json"))
        return [self.storage.read_json(f"{folder}/{n}") for n in names]

    def hide_unfinished(self, batch_id: int) -> None:
        """Hide the data files of attempts at ``batch_id`` that never recorded a finished write."""
        if self.storage.exists(self._written_uri(batch_id)):
            return
        for intent in self._intents(batch_id):
            if self.storage.exists(intent["root"]):
                files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                         .option("pathGlobFilter", f"{intent['files']}-*").load(intent["root"]).select("path"))
                self.storage.hide([r["path"] for r in files.collect()])

    def _written_uri(self, batch_id: int) -> str:
        return f"{self.state_dir}/written/{batch_id:012d}.json"

    def has_written(self, batch_id: int) -> bool:
        """Whether an attempt at the batch finished its write; a replay then needs none of the batch's rows."""
        written = self.storage.read_json(self._written_uri(batch_id))
        return written is not None and "touched" in written

    def _write(self, rows: DataFrame, batch_id: int, rows_per_file: int, extra: dict | None) -> dict:
        """Land the rows unless an earlier attempt has, and return the record of the finished write."""
        pol = self.policy
        cols = pol.partition_cols
        written = self.storage.read_json(self._written_uri(batch_id))
        if written is not None:
            # An earlier attempt finished writing this batch (Spark commits a
            # write as a whole); a replay delivers the same rows, so keep them.
            return written if "touched" in written else {**written, **self._summary(rows), "extra": extra}
        self.hide_unfinished(batch_id)
        attempt = uuid.uuid4().hex[:12]
        name = f"part-{batch_id:012d}-{attempt}"
        self.storage.write_json(f"{self.state_dir}/intents/{batch_id:012d}-{attempt}.json",
                                {"batch": batch_id, "files": name, "root": self.current_root()})
        (writer_per_file(rows.select(*pol.data_cols, *cols), cols, rows_per_file, pol.writers)
         .write.mode("append")
         .option("maxRecordsPerFile", rows_per_file)
         .option("mapreduce.output.basename", name)
         .partitionBy(*cols)
         .parquet(self.current_root()))
        self._maybe_fail("files", batch_id)
        written = {"batch": batch_id, **self._summary(rows), "extra": extra}
        self.storage.write_json(self._written_uri(batch_id), written)
        return written

    def _summary(self, rows: DataFrame) -> dict:
        """Latest event of each source, and start and row count of each partition that the rows touch."""
        pol = self.policy
        latest = rows.groupBy(pol.source_col).agg(F.max(pol.event_seconds_col)).collect()
        touched = rows.groupBy(*pol.partition_cols).agg(F.min(pol.start_seconds_col), F.count(F.lit(1))).collect()
        return {"source_max": {str(source): seconds for source, seconds in latest}, "touched": [list(r) for r in touched]}

    def _partition_dir(self, values: list[str]) -> str:
        levels = "/".join(_dir_name(c, v) for c, v in zip(self.policy.partition_cols, values))
        return f"{self.current_root()}/{levels}"

    def _row_bytes(self, batch_id: int, values: list[str], n: int) -> float | None:
        """Stored size of a row, from the files a batch wrote to the partition that received most rows."""
        files = self.storage.list_files(self._partition_dir(values), recursive=False)
        size = sum(b for f, b in files if f.rsplit("/", 1)[1].startswith(f"part-{batch_id:012d}-"))
        return size / n if size >= TELLING_BYTES else None

    def _decide(self, written: dict, ledger: dict, batch_id: int) -> tuple[dict, list[list[str]]]:
        pol = self.policy
        source_max = dict(ledger["source_max"])
        for k, seconds in written["source_max"].items():
            source_max[k] = max(source_max.get(k, seconds), seconds)
        touched = written["touched"]
        watermark = ledger["watermark"]
        if source_max:
            cand = min(source_max.values()) - pol.lag_seconds
            watermark = cand if watermark is None else max(watermark, cand)
        pending = {tuple(p[:-1]): p[-1] for p in ledger["pending"]}
        for *values, start, _ in touched:
            pending[tuple(values)] = start
        ready = [list(k) for k, s in pending.items() if watermark is not None and watermark > s + pol.delay_seconds]
        for k in ready:
            pending.pop(tuple(k))
        new = {"watermark": watermark, "source_max": source_max, "rows": sum(n for *_, n in touched),
               "pending": [list(k) + [s] for k, s in sorted(pending.items())], "row_bytes": ledger.get("row_bytes")}
        if touched:
            *values, _, n = max(touched, key=lambda t: t[-1])
            new["row_bytes"] = self._row_bytes(batch_id, values, n) or new["row_bytes"]
        return new, ready

    def _commit(self, ready: list[list[str]], label: str) -> None:
        pol = self.policy
        if not ready:
            return
        if pol.table:
            catalog.add_partitions(self.spark, pol.table, pol.partition_cols, ready)
        if pol.success_marker:
            for values in ready:
                self.storage.touch(f"{self._partition_dir(values)}/_SUCCESS")
        if self.on_commit:
            self.on_commit(ready, label)

    # -- entry points ---------------------------------------------------------
    def process(self, rows: DataFrame, batch_id: int, extra: dict | None = None) -> list[list[str]]:
        """Land one micro-batch of stored rows; returns the partitions committed.

        ``extra`` is recorded in the batch's ledger entry (e.g. where the
        batch's rejects were written); that of the attempt which finished the write counts.
        """
        if self.storage.exists(self._ledger_uri(batch_id)):
            return []
        ledger = self.last_ledger(before=batch_id)
        clock = time.monotonic()
        written = self._write(rows, batch_id, self.policy.rows_of(ledger.get("row_bytes")), extra)
        self._maybe_fail("write", batch_id)
        t_publish = time.monotonic()
        new, ready = self._decide(written, ledger, batch_id)
        t_decide = time.monotonic()
        self._commit(ready, f"{batch_id:012d}-{0:04d}")
        self._maybe_fail("commit", batch_id)
        t_commit = time.monotonic()
        new["batch"] = batch_id
        new["seq"] = 0
        new.update(written["extra"] or {})
        new["committed_at"] = dt.datetime.now(dt.timezone.utc).isoformat()
        self.storage.write_json(self._ledger_uri(batch_id), new)
        self._last = new
        log.info("batch %d: write %.1fs decide %.1fs commit %.1fs (%d partitions ready)",
                 batch_id, t_publish - clock, t_decide - t_publish, t_commit - t_decide, len(ready))
        return ready

    def ledgers(self) -> list[dict]:
        return [self.storage.read_json(self._ledger_uri(*i)) for i in self._ledger_ids()]

    def rows_landed(self) -> int:
        """Rows written by all completed batches."""
        return sum(entry.get("rows", 0) for entry in self.ledgers())

    def flush(self) -> list[list[str]]:
        """Commit every pending partition, whatever the watermark; a second flush commits nothing."""
        ledger = self.last_ledger()
        ready = [p[:-1] for p in ledger["pending"]]
        self._commit(ready, f"{ledger['batch']:012d}-{ledger.get('seq', 0) + 1:04d}")
        ledger = dict(ledger, pending=[], flushed=True, seq=ledger.get("seq", 0) + 1)
        ledger.pop("rejects", None)
        ledger.pop("rows", None)
        self.storage.write_json(self._ledger_uri(ledger["batch"], ledger["seq"]), ledger)
        self._last = ledger
        return ready

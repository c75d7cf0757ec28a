"""Packing documents into fixed-length training sequences along a space-filling curve.

Each document's byte pairs are hashed into a few random directions, the point
is placed on a Hilbert curve, and the corpus is range-sorted by that place.
Neighbours on the curve have similar text, and they are laid end to end into
sequences.  Only a partition's last tokens do not fill a sequence; they are cut
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import written
from quayside.llm.tokens import encode_marked, load_tokenizer, read_vocabulary
from quayside.session import read_table

AXES = 3
BITS = 16
PIECES = ("{key} string, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def project(text: str | None, directions: np.ndarray) -> np.ndarray:
    """Mean direction of the text's byte pairs; the origin for texts of under two bytes."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    if len(raw) < 2:
        return np.zeros(directions.shape[1])
    pairs = np.bincount(raw[:-1].astype(np.int64) * 256 + raw[1:]) if len(raw) > 30_000 else None
    if pairs is not None:
        return pairs @ directions[:len(pairs)] / (len(raw) - 1)
    return directions[raw[:-1].astype(np.int64) * 256 + raw[1:]].mean(0)


def hilbert(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Distance along the Hilbert curve of integer points, one per row, each coordinate below ``2**bits``."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(n):
            high = (x[i] & level) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[n - 1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            place = (place << 1) | ((x[i] >> bit) & 1)
    return place


def curve_order(docs: DataFrame, text: str = "text", seed: int = 7) -> DataFrame:
    """Add ``curve``, each document's place on the curve; the corpus mean and spread set the scale of each axis."""
    directions = np.random.default_rng(seed).normal(size=(65536, AXES)).astype(np.float32)

    @F.pandas_udf("array<double>")
    def point(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([project(t, directions) for t in batch])

    placed = written(docs.sparkSession, docs.withColumn("_point", point(text)), "points")
    scale = placed.agg(*[f(F.col("_point")[i]) for f in (F.avg, F.stddev_pop) for i in range(AXES)]).first()
    mean = np.array([v or 0.0 for v in scale[:AXES]])
    spread = np.array([v or 1.0 for v in scale[AXES:]])

    @F.pandas_udf("long")
    def place(points: pd.Series) -> pd.Series:
        scaled = (np.stack(points) - mean) / spread if len(points) else np.zeros((0, AXES))
        return pd.Series(hilbert((2 ** BITS - 1) / (1 + np.exp(-1.7 * np.clip(scaled, -9, 9)))))

    return placed.withColumn("curve", place("_point")).drop("_point")


class _Packer:
    """Lays documents end to end and gives out the pieces of each full sequence."""

    def __init__(self, length: int, first_id: int) -> None:
        self.length, self.next_id, self.used, self.open = length, first_id, 0, []

    def add(self, key: str | None, ids: bytes) -> Iterator[tuple]:
        total, at = len(ids) // 4, 0
        while at < total:
            size = min(total - at, self.length - self.used)
            self.open.append((key, at, ids[4 * at:4 * (at + size)], total))
            self.used, at = self.used + size, at + size
            if self.used == self.length:
                yield from self._close(self.open)
                self.open, self.used = [], 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, total in pieces:
            yield key, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset, ids
            offset += len(ids) // 4
        self.next_id += 1

    def finish(self) -> Iterator[tuple]:
        """Cut what is left into sequences as long as the powers of two that add up to it."""
        rest = self.open[::-1]
        for bit in range(self.length.bit_length(), -1, -1):
            room = self.used & (1 << bit)
            pieces = []
            while room:
                key, start, ids, total = rest.pop()
                size = min(room, len(ids) // 4)
                pieces.append((key, start, ids[:4 * size], total))
                if 4 * size < len(ids):
                    rest.append((key, start + size, ids[4 * size:], total))
                room -= size
            if pieces:
                yield from self._close(pieces)


def pack(spark: SparkSession, docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text",
         length: int = 1024, with_ids: bool = True) -> DataFrame:
    """Pack every document, followed by id 0, into sequences of at most ``length`` tokens.

    Returns one row per piece: the document's ``key``, the piece's ``start``
    and ``length`` in the document's ids, their CRC-32, the document's token
    count, the sequence and the offset in it, and the ids themselves as
    little-endian unsigned 32-bit integers.  Null and empty texts consist of
    id 0 alone.  Repeated documents are packed as often as they occur.
    """
    ranks = spark.sparkContext.broadcast(vocabulary)
    ordered = curve_order(docs.select(F.col(key).cast("string").alias(key), text), text)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, "curve", key).sortWithinPartitions("curve", key)
    columns = PIECES.format(key=key)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(ranks.value)
        packer = _Packer(length, TaskContext.get().partitionId() << 36)
        names = [c.split()[0] for c in columns.split(", ")]

        def table(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=names)
            return out if with_ids else out.drop(columns="ids")

        for batch in batches:
            rows: list[tuple] = []
            for doc, body in zip(batch[key], batch[text]):
                rows.extend(packer.add(doc, np.array([*encode_marked(tokenizer, body or ""), 0], "<u4").tobytes()))
                if len(rows) >= 5000:
                    yield table(rows)
                    rows = []
            yield table(rows)
        yield table(list(packer.finish()))

    packed = ordered.drop("curve").mapInPandas(fill, columns if with_ids else columns.replace(", ids binary", ""))
    return packed.withColumn(key, F.col(key).cast(docs.schema[key].dataType))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 1024."""
    docs = read_table(spark, tables_dir, "documents")
    return pack(spark, docs, read_vocabulary(), with_ids=False)

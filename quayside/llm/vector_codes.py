"""Compressing vectors to a few bytes: each part of a vector becomes the number of its codebook's nearest entry.

Components are scaled to integers first, so training and encoding give the same codes on any machine and in any
order of the rows.  The nearest entry is found in a tree over the codebook's entries (a geometric near-neighbour
access tree): every branch keeps, for each split entry, the least and greatest distance from that entry to the
branch's entries, and a query skips the branches that these ranges put out of reach.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import written
from quayside.session import read_table

#: Integer components beyond this could overflow squared distances.
LARGEST = 2 ** 27


def _squared(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    gap = points - entry
    return np.einsum("ij,ij->i", gap, gap)


class EntryTree:
    """Exact nearest-entry search over one codebook; ``entries`` is an integer array, one row per entry."""

    def __init__(self, entries: np.ndarray, ids: np.ndarray | None = None, fanout: int = 4) -> None:
        self.entries = entries
        ids = np.arange(len(entries)) if ids is None else ids
        # Split entries lie far apart: each is the one farthest from those before it.
        self.splits = [int(ids[0])]
        gap = _squared(entries[ids], entries[ids[0]])
        while len(self.splits) < fanout and gap.max() > 0:
            self.splits.append(int(ids[gap.argmax()]))
            gap = np.minimum(gap, _squared(entries[ids], entries[self.splits[-1]]))
        rest = np.setdiff1d(ids, self.splits)
        apart = np.stack([_squared(entries[rest], entries[s]) for s in self.splits])
        nearest = apart.argmin(0)
        self.branches = []
        for branch in np.unique(nearest):
            inside = nearest == branch
            reach = np.sqrt(apart[:, inside].astype(float))
            self.branches.append((reach.min(1), reach.max(1), EntryTree(entries, rest[inside], fanout)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the lower number at equal distance, and the squared distance."""
        best = np.full(len(points), -1)
        least = np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), best, least)
        return best, least

    def _search(self, points: np.ndarray, at: np.ndarray, best: np.ndarray, least: np.ndarray) -> None:
        away = []
        for split in self.splits:
            gap = _squared(points[at], self.entries[split])
            closer = (gap < least[at]) | ((gap == least[at]) & (split < best[at]))
            best[at[closer]], least[at[closer]] = split, gap[closer]
            away.append(np.sqrt(gap.astype(float)))
        away = np.stack(away)
        for low, high, branch in self.branches:
            # Rounded in the branch's favour, and only what is strictly farther is skipped: ties are settled on integers.
            radius = np.sqrt(least[at].astype(float)) + 1e-9 * (1 + away.max(0))
            open_ = ((away - radius <= high[:, None]) & (away + radius >= low[:, None])).all(0)
            if open_.any():
                branch._search(points, at[open_], best, least)


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int, extra: list[str]) -> DataFrame:
    """``key``, ``extra`` and ``whole`` (floor of the scaled components); rows with null or non-finite components go."""
    sound = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.coalesce(sound, F.lit(False))).select(key, *extra, whole.alias("whole"))


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The batch's vectors as an array of part, row and component."""
    values = batch.column("whole").flatten().to_numpy(zero_copy_only=False)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"scaled components must lie within {LARGEST}")
    return values.reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def train_codebooks(whole: DataFrame, key: str, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) by rounds of assigning all vectors and averaging what each entry received.

    They start as the vectors with the smallest keys; with fewer vectors than ``entries`` there are fewer entries.
    Tasks send sums, never vectors.
    """
    first = whole.orderBy(key, "whole").limit(entries).select("whole").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    size = books.shape[2]

    for _ in range(rounds):
        trees = [EntryTree(book) for book in books]

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, books.shape[1], size + 1), np.int64)
            for batch in batches:
                for part, points in enumerate(_points(batch, parts)):
                    code, _ = trees[part].nearest(points)
                    np.add.at(total[part], code, np.column_stack([points, np.ones(len(points), np.int64)]))
            flat = total.reshape(-1)
            used = np.repeat(total[:, :, -1].reshape(-1) > 0, size + 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(used)), pa.array(flat[used])], ["cell", "total"])

        cells = whole.select("whole").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
        total = np.zeros(books.shape[0] * books.shape[1] * (size + 1), np.int64)
        for cell, value in cells.collect():  # one number per codebook component
            total[cell] = value
        total = total.reshape(parts, -1, size + 1)
        used = total[:, :, -1] > 0
        books[used] = total[used][:, :-1] // total[used][:, -1:]
    return books


def encode_vectors(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """Replace ``whole`` by ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to what it stands for."""
    parts = len(books)
    trees = [EntryTree(book) for book in books if len(book)]
    rest = [f for f in whole.schema if f.name != "whole"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tree.nearest(points) for tree, points in zip(trees, _points(batch, parts))]
            digits = np.stack([code for code, _ in found], 1).astype(np.uint8).tobytes().hex() if found else ""
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            error = sum((gap for _, gap in found), np.zeros(batch.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(codes, pa.string()), pa.array(error)],
                                             [*(f.name for f in rest), "code", "error"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    return whole.mapInArrow(encode, f"{schema}, code string, error long")


def decode_codes(codes: DataFrame, books: np.ndarray, scale: int, code: str = "code") -> DataFrame:
    """Add ``vector``, the vector that each code stands for."""
    entries = F.array(*[F.array(*[F.array(*[F.lit(x / scale) for x in entry.tolist()]) for entry in book]) for book in books])
    number = [F.conv(F.substring(code, 2 * p + 1, 2), 16, 10).cast("int") for p in range(len(books))]
    return codes.withColumn("vector", F.flatten(F.array(*[entries[p][n] for p, n in enumerate(number)])))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over all rows of an equal ``group``, nulls being one group.

    Groups larger than an average partition are fewer than the partitions; their sums are broadcast, so that no
    task receives such a group.  The other groups are joined by key.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = written(rows.sparkSession, rows.groupBy(F.col(group).alias("_group")).agg(
        F.sum(value).alias(total), F.count("*").alias("_rows")), "group-totals")
    large = F.col("_rows") * parts > (sums.agg(F.sum("_rows")).first()[0] or 0)
    same = F.col(group).eqNullSafe(F.col("_group"))
    top = F.broadcast(sums.where(large).drop("_rows"))
    rest = rows.join(top, same, "left_anti").join(sums.where(~large).drop("_rows"), same)
    return rows.join(top, same).unionByName(rest).drop("_group")


def compress_vectors(spark: SparkSession, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8,
                     entries: int = 16, rounds: int = 6, scale: int = 4096, extra: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (``key``, ``extra``, ``code``, ``error``) and the codebooks they refer to.

    Null vectors and those with null or non-finite components get no row.  Repeated rows keep theirs.  All other
    vectors have one length, a multiple of ``parts``; ``entries`` is at most 256.  An empty table gives no rows.
    """
    whole = written(spark, whole_vectors(vectors, key, vector, scale, list(extra)), "whole-vectors")
    books = train_codebooks(whole, key, parts, entries, rounds)
    return encode_vectors(whole, books), books


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every embedding, with its error and that of all embeddings of its label."""
    codes, books = compress_vectors(spark, read_table(spark, tables_dir, "embeddings"), extra=("label",))
    totals = with_group_total(written(spark, codes, "vector-codes"), "label", "error", "label_error")
    return totals.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))

"""Removes every long byte string that already occurred earlier in the corpus, exactly and without a global index.

Each window of ``length`` bytes names an anchor inside itself: the position of
its smallest hash of a shorter gram.  Equal windows name equal anchors, so all
occurrences of a repeated window meet when the corpus is grouped by anchor
hash.  Neighbouring windows with one anchor travel together as a run.  Runs
with equal bytes are settled as a whole; only where an anchor occurs in
different surroundings are the windows of its runs compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import written
from quayside.session import read_table

GRAM = 32
BLOCK = 1 << 18
POSITION = np.uint64((1 << 20) - 1)
BASE = 0x9E3779B97F4A7C15


class Hasher:
    """Hashes of any substring of a block of bytes, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, size: int = BLOCK + 4096, seed: int = 11) -> None:
        self.letters = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.powers = np.full(size, BASE, np.uint64)
        self.inverse = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
        self.powers[0] = self.inverse[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)

    def prefix(self, raw: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.letters[raw] * self.powers[:len(raw)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (sums[end] - sums[start]) * self.inverse[start]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def runs(raw: np.ndarray, hasher: Hasher, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: anchor hash, hash of the run's bytes, first window, number of windows."""
    sums = hasher.prefix(raw)
    at = np.arange(len(raw) - GRAM + 1)
    grams = hasher.between(sums, at, at + GRAM)
    least, span, width = (grams & ~POSITION) | at.astype(np.uint64), 1, length - GRAM + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = len(raw) - length + 1
    least = np.minimum(least[:n], least[width - span:width - span + n])
    start = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    count = np.diff(start, append=n)
    anchor = (least[start] & POSITION).astype(np.int64)
    return grams[anchor].view(np.int64), hasher.between(sums, start, start + count - 1 + length).view(np.int64), start, count


def _blocks(text: str | None, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a text's bytes, with their offsets, such that every window lies in exactly one piece."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    for at in range(0, len(raw) - length + 1, BLOCK):
        yield at, raw[at:at + BLOCK + length - 1]


def _joined(key: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs of one document that follow each other without a gap; rows are sorted by key and start."""
    if not len(key):
        return key, start, count
    new = np.append(True, (key[1:] != key[:-1]) | (start[1:] != start[:-1] + count[:-1]))
    first = np.flatnonzero(new)
    return key[first], start[first], np.add.reduceat(count, first)


def repeated_windows(spark: SparkSession, docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Runs of windows (``key``, ``start``, ``count``) that also start earlier: in a smaller key, or before in the same text."""
    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            batch = batch.sort_values(key, kind="stable")
            parts = []
            for k, t in zip(batch[key].tolist(), batch[text]):
                for at, raw in _blocks(t, length):
                    anchor, content, start, count = runs(raw, hasher, length)
                    parts.append((np.full(len(anchor), k), anchor, content, start + at, count))
            if parts:
                k, anchor, content, start, count = map(np.concatenate, zip(*parts))
                first = np.unique(anchor * 31 + content * 17 + count, return_index=True)[1]
                again = np.ones(len(k), bool)
                again[first] = False
                yield pd.DataFrame({"anchor": anchor[first], "content": content[first], key: k[first], "start": start[first],
                                    "count": count[first], "known": False})
                k, start, count = _joined(k[again], start[again], count[again])
                yield pd.DataFrame({"anchor": k * 1_000_003 + start, "content": start, key: k, "start": start, "count": count, "known": True})

    columns = f"anchor long, content long, {key} long, start int, count int, known boolean"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.mapInPandas(find_runs, columns).repartition(parts, "known", "anchor")
    same = Window.partitionBy("known", "anchor", "content", "count").orderBy(key, "start")
    group = Window.partitionBy("known", "anchor")
    sorted_runs = found.withColumn("nth", F.row_number().over(same)).withColumn(
        "varied", (F.min("content").over(group) < F.max("content").over(group)) | (F.min("count").over(group) < F.max("count").over(group)))
    settled = written(spark, sorted_runs.where("known OR nth > 1 OR varied").select(
        key, "start", "count", (F.col("known") | (F.col("nth") > 1)).alias("repeated")), "repeated-runs")

    def spell_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            out = []
            for k, t, open_runs in zip(batch[key].tolist(), batch[text], batch["open"]):
                pairs = np.array([(r["start"], r["count"]) for r in open_runs])
                wanted = np.repeat(pairs[:, 0] - np.cumsum(pairs[:, 1]) + pairs[:, 1], pairs[:, 1]) + np.arange(pairs[:, 1].sum())
                for at, raw in _blocks(t, length):
                    here = wanted[(wanted >= at) & (wanted < at + BLOCK)]
                    hashes = hasher.between(hasher.prefix(raw), here - at, here - at + length).view(np.int64)
                    out.append(pd.DataFrame({"window": hashes, key: k, "start": here}))
            if out:
                yield pd.concat(out)

    open_runs = settled.where("NOT repeated").groupBy(key).agg(F.collect_list(F.struct("start", "count")).alias("open"))
    spelled = docs.join(open_runs, key).mapInPandas(spell_out, f"window long, {key} long, start int")
    later = spelled.withColumn("nth", F.row_number().over(Window.partitionBy("window").orderBy(key, "start"))).where("nth > 1")
    return settled.where("repeated").select(key, "start", "count").unionByName(later.select(key, "start", F.lit(1).alias("count")))


def remove_repeats(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``key``, ``n_bytes``, ``kept`` (the bytes that remain), ``n_removed`` and ``n_spans`` for every document.

    A byte is removed when a string of ``length`` bytes around it also starts
    earlier in the corpus, judged on the unchanged input.  Keys must be unique
    integers; documents without a key stay whole and are compared with none.
    Null and empty texts have no bytes, and texts shorter than ``length`` stay whole.
    """
    docs = docs.select(F.col(key).cast("long").alias(key), text)
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    nameless = docs.where(F.col(key).isNull()).select(key, F.length(body).cast("long").alias("n_bytes"), body.alias("kept"),
                                                      F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    docs = docs.where(F.col(key).isNotNull())
    cuts = repeated_windows(spark, docs, key, text, length).groupBy(key).agg(F.collect_list(F.struct("start", "count")).alias("cuts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, t, found in zip(batch[key].tolist(), batch[text], batch["cuts"]):
                raw = np.frombuffer((t or "").encode(), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                if found is not None and len(found):
                    pairs = np.array([(r["start"], r["count"]) for r in found])
                    np.add.at(edges, pairs[:, 0], 1)
                    np.add.at(edges, pairs[:, 0] + pairs[:, 1] - 1 + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                rows.append((k, len(raw), raw[~gone].tobytes(), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            yield pd.DataFrame(rows, columns=[key, "n_bytes", "kept", "n_removed", "n_spans"])

    return docs.join(cuts, key, "left").mapInPandas(
        cut, f"{key} long, n_bytes long, kept binary, n_removed long, n_spans long").unionByName(nameless)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once strings of 100 bytes that occurred earlier are removed."""
    found = remove_repeats(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

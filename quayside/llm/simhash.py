"""Near-duplicate documents by SimHash, linked at a small Hamming distance.

Fingerprints that differ in at most two bits are found in two steps.  First
each 64-bit fingerprint is cut into two halves, of which one can differ in at
most one bit; every half is indexed once for each bit left out of it, and an
equality join on those keys finds the fingerprints that have any candidate.
Then the candidates are verified: two values lie within two bits exactly when
they share a value one flip away from both, so grouping by such values links
each member to the smallest of its group.  No step forms pairs within a group,
and the work grows in proportion to the number of distinct fingerprints.  All
joins are merge joins, since every table in them grows with the corpus and none
may be gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.tables import written
from quayside.session import read_table

BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint: a bit is set when it is set in over half of the shingles' hashes.

    Words are separated by ASCII white space and compared without regard to
    ASCII case.  A text with fewer words than ``shingle`` is one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingle = len(words)
    total = len(words) - shingle + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        part = words[at:at + BLOCK + shingle - 1]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(part[i:] for i in range(shingle)))), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str, text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` of every document."""
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    return docs.select(key, of(text).alias("fingerprint"))


def linked(values: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (``a``, ``b``) that connect all ``fingerprint`` values within ``max_bits`` (1 or 2) of each other.

    Following the edges reaches exactly what following every close pair would reach.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.hash("fingerprint")  # small tables about to grow 64-fold; a repartition by the column itself would be optimised away
    values = values.repartition(parts, spread)
    halves = values.select("fingerprint", F.expr("""
        explode(transform(sequence(0, 63), i -> struct(i AS bit,
            (CASE WHEN i < 32 THEN fingerprint & 4294967295L ELSE shiftrightunsigned(fingerprint, 32) END)
            & ~shiftleft(1L, i % 32) AS rest)))""").alias("k")).select("fingerprint", "k.*")
    shared = halves.groupBy("bit", "rest").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = halves.join(shared.hint("merge"), ["bit", "rest"], "left_semi").select("fingerprint").distinct().repartition(parts, spread)
    near = ("array_append(transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)), fingerprint)" if max_bits == 2 else
            "transform(sequence(0, 63), i -> struct(i, fingerprint & ~shiftleft(1L, i)))")
    points = candidates.select("fingerprint", F.explode(F.expr(near)).alias("point"))
    centres = points.groupBy("point").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return points.join(centres.hint("merge"), "point").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest key that links of at most ``max_bits``
    differing bits reach, the document itself included.  Texts without words
    (null, empty or blank) share fingerprint 0 and are linked like any other.
    """
    prints = written(spark, fingerprints(docs, key, text, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = components(spark, linked(first.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = first.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = grouped.join(lowest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(ids.hint("merge"), "fingerprint").select(key, "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

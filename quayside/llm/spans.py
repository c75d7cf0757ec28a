"""Positions of every regular-expression match in a text, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_lengths(text: Column, pattern: Column, group: Column | None = None) -> Column:
    """One entry per match, left to right: characters skipped before it, its length, and its group's length."""
    def lengths(parts: Column) -> Column:
        return F.transform(parts, F.length)

    whole = lengths(F.regexp_extract_all(text, pattern, F.lit(0)))
    inner = whole if group is None else lengths(F.regexp_extract_all(text, pattern, group))
    return F.arrays_zip(lengths(F.split(text, pattern, -1)).alias("gap"), whole.alias("size"), inner.alias("inner"))


def with_positions(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Turn ``lengths`` (an array from :func:`match_lengths`) into rows with ``start`` and ``end``.

    ``keys`` identify one text and pattern.  The running sum is a window over
    one text's matches of one pattern, so a text with very many matches costs
    time in proportion to them.  (The outer explode keeps the optimizer from
    evaluating the patterns a second time in an inferred filter.)
    """
    rows = matches.select("*", F.posexplode_outer("lengths").alias("_i", "_m")).drop("lengths").where("_m.size IS NOT NULL")
    upto = Window.partitionBy(*keys).orderBy("_i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("_m.gap") + F.col("_m.size")).over(upto)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("_m.size")).withColumn(
        "inner", F.col("_m.inner")).drop("_i", "_m")

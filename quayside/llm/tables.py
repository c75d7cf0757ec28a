"""Shared steps of the corpus operators: reading tables and cutting lineage at written tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.session import run_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand rows to Python in batches of about ``size`` while the block runs.

    Spark packs up to 64 MB into a batch, and a task holds several copies of it.  That is much for rows that are
    worked on one by one.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def written(spark: SparkSession, df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared folder once and return the table that was written.

    Later steps then read files that every executor can reach, so losing an
    executor never repeats the work behind them.  ``rows_per_file`` keeps files of very large rows small, since
    a reader holds thousands of rows of a file at once.
    """
    path = run_dir(spark, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)

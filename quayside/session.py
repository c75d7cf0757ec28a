"""Session-level helpers: where a job may write, and how tables are read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach (HDFS,
    an object store).  Only a local-mode session without the setting gets a
    fresh folder of its own, which is then recorded in the session so that
    every later call agrees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(hdfs://, s3a://) before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe identifier that no earlier run in the session used."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let partition folders be listed by a few tasks for each core, unless the session says otherwise.

    A minute-partitioned table has thousands of small folders.  Spark's default starts one task for each of them,
    which takes longer than the listing itself.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(8 * spark.sparkContext.defaultParallelism))

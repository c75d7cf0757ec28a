"""Delivers each message of a topic log once, in whichever batches its capture repeats it.

The keys of delivered messages are stored as a table instead of in the stream's
state.  So no executor holds the key of every message in memory, and a batch
that is replayed need not be read again to restore that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.envelope import TOPIC_KEY
from quayside.streaming.merged import MergedTable

KEY_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint"


class FirstCopies:
    """The messages that no earlier batch of a stream has delivered."""

    def __init__(self, spark: SparkSession, folder: str):
        # Sorted by offset, so that a reader skips the pages that a batch cannot meet.
        self.delivered = MergedTable(spark, folder, KEY_SCHEMA, lambda keys: keys.sortWithinPartitions("kafka_offset"))

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each message of the batch that earlier batches did not hold."""
        # Offsets come first, since rows sort fastest by a number that tells most of them apart.
        rows = batch.repartition(*TOPIC_KEY).dropDuplicates(TOPIC_KEY[::-1])
        if not self.delivered.has_rows(before=batch_id):
            return rows
        first, last = batch.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
        earlier = self.delivered.read(before=batch_id)
        return rows.join(earlier.where(F.col("kafka_offset").between(first, last)), TOPIC_KEY, "left_anti")

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Remember the messages that a batch delivers."""
        self.delivered.update(rows.select(*TOPIC_KEY), batch_id)

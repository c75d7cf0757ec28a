"""quayside: land JSON event streams as query-ready, partitioned Parquet on Spark.

The package turns message logs (Kafka topics, Kinesis shards, or captured copies
of either) into Parquet tables partitioned by event time or by a record field.
It decodes payloads under a strict, tolerant or sentinel error policy, tracks an
event-time watermark per source partition, publishes a partition (catalog
registration or a ``_SUCCESS`` marker) once the watermark has passed it, keeps
late rows, and writes every message exactly once across restarts.

Sub-packages:

* ``functions`` - column expressions (text repair, numeric coercion, event time,
  partition values, path escaping).
* ``operators`` - DataFrame -> DataFrame steps (envelopes, decoders, filters).
* ``sources`` - topic and shard readers, start positions, consumer-group offsets.
* ``streaming`` - watermarks, partition-commit decisions, the committing sink.
* ``sinks`` - file-system helpers, catalog tables, bucket and text sinks.
* ``plans`` - end-to-end jobs and operational reports over the landed data.
"""

__all__ = ["functions", "operators", "sources", "streaming", "sinks", "plans"]

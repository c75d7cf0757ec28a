"""End-to-end jobs and reports.  Each public function takes ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the message captures and operational tables
as Parquet (``ad_feed``, ``device_feed``, ``shard_feed``, ``offset_commits``,
``storage_listing``, ``partition_log``, ``job_settings``).
"""

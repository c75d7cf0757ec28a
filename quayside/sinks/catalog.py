"""Catalog tables: external partitioned Parquet tables and stored stream-source definitions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_ident(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_partitioned_table(spark: SparkSession, table: str, columns: str, partition_cols: list[str],
                             location: str, properties: dict[str, str] | None = None) -> None:
    """Create an external Parquet table over ``location`` if absent.

    Partitions are tracked in the catalog, so files written under the location
    stay invisible to table readers until their partition is registered.
    """
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_ident(table)} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(quote_ident(c) for c in partition_cols)}) "
        f"LOCATION {sql_string(location)}{props}"
    )


def partition_spec(cols: list[str], values: list[str]) -> str:
    return "PARTITION (" + ", ".join(f"{quote_ident(c)} = {sql_string(v)}" for c, v in zip(cols, values)) + ")"


def add_partitions(spark: SparkSession, table: str, cols: list[str], partitions: list[list[str]],
                   chunk: int = 200) -> None:
    """Register partitions idempotently (``ADD IF NOT EXISTS``), several per statement."""
    for i in range(0, len(partitions), chunk):
        specs = " ".join(partition_spec(cols, p) for p in partitions[i:i + chunk])
        spark.sql(f"ALTER TABLE {quote_ident(table)} ADD IF NOT EXISTS {specs}")


def relocate_table(spark: SparkSession, table: str, root: str) -> None:
    """Point a table and each registered partition at ``root``; every partition stays registered throughout."""
    spark.sql(f"ALTER TABLE {quote_ident(table)} SET LOCATION {sql_string(root)}")

    def relocate(folder: str) -> None:
        pairs = [level.split("=", 1) for level in folder.split("/")]
        spec = partition_spec([c for c, _ in pairs], [unquote(v) for _, v in pairs])
        spark.sql(f"ALTER TABLE {quote_ident(table)} {spec} SET LOCATION {sql_string(f'{root}/{folder}')}")

    # The catalog takes one partition per statement, so several run at a time.
    with ThreadPoolExecutor(8) as pool:
        for _ in pool.map(relocate, [r["partition"] for r in registered_partitions(spark, table).collect()]):
            pass
    spark.catalog.refreshTable(table)


def point_partitions(spark: SparkSession, table: str, cols: list[str], locations: dict[tuple[str, ...], str]) -> None:
    """Register each partition at its location, or move it there when it is registered already."""
    for values, location in locations.items():
        spec, where = partition_spec(cols, list(values)), f"LOCATION {sql_string(location)}"
        spark.sql(f"ALTER TABLE {quote_ident(table)} ADD IF NOT EXISTS {spec} {where}")
        spark.sql(f"ALTER TABLE {quote_ident(table)} {spec} SET {where}")
    spark.catalog.refreshTable(table)


def add_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> None:
    """Add columns (name to type) that the table lacks, before its partition columns."""
    present = set(spark.table(table).columns)
    missing = [f"{quote_ident(name)} {kind}" for name, kind in columns.items() if name not in present]
    if missing:
        spark.sql(f"ALTER TABLE {quote_ident(table)} ADD COLUMNS ({', '.join(missing)})")


def drop_partitions(spark: SparkSession, table: str, cols: list[str], partitions: list[list[str]], chunk: int = 200) -> None:
    """Unregister partitions of an external table; their files stay."""
    for i in range(0, len(partitions), chunk):
        specs = ", ".join(partition_spec(cols, p) for p in partitions[i:i + chunk])
        spark.sql(f"ALTER TABLE {quote_ident(table)} DROP IF EXISTS {specs}")


def registered_partitions(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"SHOW PARTITIONS {quote_ident(table)}")


class SourceDefinitionConflict(ValueError):
    """A stored stream-source definition exists with different options."""


SOURCE_PROPERTY_PREFIX = "quayside.source."
# Options that describe a source.  All others may carry credentials and are never stored.
STORED_OPTIONS = {"connector", "path", "topic", "format", "group.id", "properties.group.id", "properties.bootstrap.servers",
                  "scan.startup.mode", "json.ignore-parse-errors", "json.fail-on-missing-field", "kafka.bootstrap.servers",
                  "subscribe", "startingOffsets", "stream", "region", "broker_list", "source_topic", "consumer_group",
                  "schema.fields", "event-time.millis"}


class UnknownSource(LookupError):
    """No stream-source definition is stored under the name."""


def source_definition(spark: SparkSession, table: str) -> dict[str, str]:
    """The options stored for a stream source."""
    if not spark.catalog.tableExists(table):
        raise UnknownSource(f"no stored source {table}")
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_ident(table)}").collect()
    options = {r["key"][len(SOURCE_PROPERTY_PREFIX):]: r["value"] for r in rows if r["key"].startswith(SOURCE_PROPERTY_PREFIX)}
    if not options:
        raise UnknownSource(f"{table} is no stored source")
    return options


def ensure_source_definition(spark: SparkSession, table: str, options: dict[str, str],
                             location: str | None = None) -> str:
    """Store a stream source definition in the catalog, or reuse a matching one.

    The definition is an empty table whose properties hold the source options
    (topic, brokers, consumer group, format).  A stored definition with other
    options is refused.  Only options known to describe a
    source are stored, so credentials never are.  Returns 'created' or
    'reused'.
    """
    safe = {k: v for k, v in options.items() if k in STORED_OPTIONS}
    if spark.catalog.tableExists(table):
        stored = source_definition(spark, table)
        if stored != safe:
            raise SourceDefinitionConflict(f"{table} is defined with {stored}, not {safe}")
        return "reused"
    props = ", ".join(f"{sql_string(SOURCE_PROPERTY_PREFIX + k)} = {sql_string(v)}" for k, v in sorted(safe.items()))
    where = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE TABLE {quote_ident(table)} (value BINARY) USING parquet{where} TBLPROPERTIES ({props})")
    return "created"

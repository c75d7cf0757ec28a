"""Secret scanning over every historical version of a file, with a ledger of what was already scanned.

Versions are addressed by the SHA-256 of their text.  A ledger table records,
for each such blob, which rule versions have been applied and what they found.
A run scans only the pairs of blob and rule version the ledger lacks, appends
them, and joins the findings back to every path that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.spans import match_lengths, with_positions
from quayside.session import read_table, run_dir


@dataclass(frozen=True)
class SecretRule:
    """A pattern for one kind of secret; ``version`` rises when the pattern changes.

    ``gate`` is a cheaper pattern that every match contains.  Matches whose
    ``group`` is shorter than ``min_length`` are dropped after matching.
    """

    kind: str
    pattern: str
    gate: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A private key from its BEGIN line to its END line.  Where the END line is missing, the key ends with its base64
#: lines, the last of which may be short.  Line ends may be escaped, as in JSON.
_BREAK = "(?:\\\\[nr]|[\\s>\"',])"
_KEY_NAME = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
PRIVATE_KEY = (
    f"-----BEGIN {_KEY_NAME}(?:(?:(?!-----)[\\s\\S])*+-----END {_KEY_NAME}"
    f"|(?:{_BREAK}*+(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset): [^\\n\\\\]*+)*+"
    f"(?:{_BREAK}*+[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++(?:{_BREAK}++[A-Za-z0-9+/]++={{0,2}}+(?=[ \\t\\r]*+(?:[\\n\\\\\"']|$)))?+|)")

RULES = [
    SecretRule("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
               "(?i)(?:passw|secret|token|api_?key)[^:=]{0,9}\\x20*[:=]", group=2, min_length=6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
    SecretRule("private_key", PRIVATE_KEY, "PRIVATE KEY", version=2),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}", "gh[pousr]_"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}", "xox[abprs]-"),
    SecretRule("google", "AIza[0-9A-Za-z_-]{35}", "AIza"),
    SecretRule("jwt", "eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{8,}", "eyJ"),
    SecretRule("url_login", "[a-z]{2,9}://[^\\s/:@]{1,64}:[^\\s/:@]{1,64}@", "://"),
]
LEDGER_SCHEMA = "blob string, scanned array<string>, found array<struct<start: bigint, rank: int, kind: string, end: bigint, rule: string>>"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if there else spark.createDataFrame([], LEDGER_SCHEMA)


def _scan(blobs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Findings of the rules named in ``pending`` over ``text``, one row per blob that has any."""
    def lengths(rule: SecretRule) -> Column:
        due = F.array_contains("pending", rule.key) & F.col("text").rlike(rule.gate)
        return F.when(due, match_lengths(F.col("text"), F.lit(rule.pattern), F.lit(rule.group)))

    tried = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(i).alias("rank"), F.lit(r.key).alias("rule"),
                               F.lit(r.min_length).alias("least"), lengths(r).alias("lengths"))
                      for i, r in enumerate(rules)])
    hits = blobs.select("blob", F.explode_outer(F.filter(tried, lambda t: t["lengths"].isNotNull())).alias("t"))
    rows = with_positions(hits.select("blob", "t.*"), ["blob", "rule"]).where("inner >= least")
    found = F.struct(F.col("start").cast("long").alias("start"), "rank", "kind", F.col("end").cast("long").alias("end"), "rule")
    return rows.groupBy("blob").agg(F.sort_array(F.collect_list(found)).alias("found"))


def scan_versions(spark: SparkSession, versions: DataFrame, key: str, ledger_path: str,
                  rules: list[SecretRule] | None = None) -> DataFrame:
    """Return ``key``, ``blob`` and ``secrets`` for every version in ``versions`` (which has ``text``).

    ``secrets`` lists spans (start, rank, kind, end, rule) in code points,
    ordered by start and then by the rules' order; it is empty where nothing
    was found.  A null text counts as empty.  Repeated texts are scanned once,
    and every row gets its result, whatever its key.  The ledger at
    ``ledger_path`` is created when missing and only ever appended to.
    """
    rules = rules or RULES
    text = F.coalesce("text", F.lit(""))
    hashed = versions.select(F.col(key).alias("_key"), text.alias("text"), F.sha2(text, 256).alias("blob"))
    current = F.array(*[F.lit(r.key) for r in rules])
    known = _ledger(spark, ledger_path).groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
    due = (hashed.select("blob").distinct().join(known, "blob", "left")
           .select("blob", F.array_except(current, F.coalesce("seen", F.array())).alias("pending"))
           .where(F.size("pending") > 0))
    texts = hashed.groupBy("blob").agg(F.any_value("text").alias("text"))
    found = _scan(texts.join(due, "blob"), rules)
    entries = due.join(found, "blob", "left").select(
        "blob", F.col("pending").alias("scanned"), F.coalesce("found", F.array()).alias("found"))
    entries.write.mode("append").parquet(ledger_path)

    findings = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.size("found") > 0).groupBy("blob")
                .agg(F.flatten(F.collect_list("found")).alias("all")))
    live = F.filter("all", lambda s: F.array_contains(current, s["rule"]))
    return (hashed.select("_key", "blob").join(findings, "blob", "left")
            .select(F.col("_key").alias(key), "blob", F.coalesce(F.sort_array(live), F.array()).alias("secrets")))


def redacted(docs: DataFrame, scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret span of ``text`` by ``mark``; overlapping spans become one mark.

    ``scanned`` comes from :func:`scan_versions` and is matched by content, so
    every copy of a text is redacted.  Texts without findings stay unchanged.
    """
    merged = F.expr("""
        aggregate(_secrets, struct(CAST(0 AS BIGINT) AS at, CAST('' AS STRING) AS out), (a, s) ->
            CASE WHEN s.end <= a.at THEN a
                 WHEN s.start < a.at THEN struct(s.end AS at, a.out AS out)
                 ELSE struct(s.end AS at, concat(a.out, substring(text, CAST(a.at + 1 AS INT),
                             CAST(s.start - a.at AS INT)), '%s') AS out) END,
            a -> concat(a.out, substring(text, CAST(a.at + 1 AS INT))))""" % mark.replace("'", "\\'"))
    some = scanned.where(F.size("secrets") > 0).groupBy(F.col("blob").alias("_blob")).agg(F.any_value("secrets").alias("_secrets"))
    joined = docs.withColumn("_blob", F.sha2(F.coalesce("text", F.lit("")), 256)).join(some, "_blob", "left")
    return joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(merged)).select(docs.columns)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, as counts and digests that two runs can be compared by."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = scan_versions(spark, docs, "doc_id", run_dir(spark, "secret-ledger"))
    base = F.filter("secrets", lambda s: s["rank"] < 3)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", count("assign"), count("access"), count("hex"),
                          F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))

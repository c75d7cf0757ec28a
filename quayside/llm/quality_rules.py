"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Every document gets a few base measures.  The remaining rules are tried on a
bounded sample first, which gives each rule's running time and the share of
documents it rejects; the cascade then asks the rule with the most rejections
per second first.  The order changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import read_table

GAP = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    """A named condition, over a text column and the base measures, that rejects a document."""

    name: str
    rejects: Column


def default_rules(text: Column) -> list[Rule]:
    """Rules for prose in languages written with spaces."""
    n_words, lines = F.col("n_words"), F.size(F.split(text, "\n"))
    letters = F.length(F.regexp_replace(text, "[^\\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(text, "[^\\p{Lu}]+", ""))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > n_words),
        Rule("word_length", ~F.col("word_chars").between(2 * n_words, 16 * n_words)),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > lines),
        Rule("capitals", capitals * 2 > letters),
        Rule("shouting", F.length(F.regexp_replace(text, "[^!?]+", "")) * 2 > n_words),
        Rule("ellipsis_lines", F.regexp_count(text, F.lit("(?m)(\\.\\.\\.|…)$")) * 10 > 3 * lines),
        Rule("markup", F.regexp_count(text, F.lit("[{}]|\\b(javascript|lorem ipsum)\\b")) * 20 > n_words),
    ]


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; a null text has no words.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    more than once in the document.  Windows are compared by a hash that
    carries their position in its low bits, so one primitive sort per document
    finds the repeats in n log n steps however long the text is.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    measured = docs.withColumn("_words", F.array_remove(F.split(body, GAP), "")).withColumn("_lines", lines)
    n = F.size("_words")
    measured = measured.withColumn("_bits", F.length(F.bin(n))).withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr("""
            CASE WHEN size(_words) >= 3 THEN sort_array(transform(sequence(0, size(_words) - 3), i ->
                shiftleft(shiftright(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), _bits), _bits) | i))
            ELSE array() END"""),
    })
    repeated = F.expr("""
        filter(_windows, (x, i) -> shiftright(x, _bits) = shiftright(get(_windows, i - 1), _bits)
                                OR shiftright(x, _bits) = shiftright(get(_windows, i + 1), _bits))""")
    covered = measured.withColumn("_repeated", repeated).withColumn("n_repeat_words", F.expr("""
        size(array_distinct(flatten(transform(_repeated, x -> transform(array(0, 1, 2), k ->
            (x & (shiftleft(1L, _bits) - 1)) + k)))))""").cast("long"))
    return covered.drop("_words", "_lines", "_windows", "_bits", "_repeated")


def rank_rules(measured: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """Order rules by rejections per second, both measured on at most ``sample_rows`` documents."""
    sample = measured.limit(sample_rows).persist()
    total = max(sample.count(), 1)
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(rule.rejects).count()
        gain[rule.name] = (rejected / total) / max(time.perf_counter() - began, 1e-4)
    sample.unpersist()
    return sorted(rules, key=lambda rule: (-gain[rule.name], rule.name))


def apply_rules(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None,
                min_words: int = 50, max_repeat_pct: int = 50, sample_rows: int = 2000) -> DataFrame:
    """Add the base measures, ``base_failed``, ``rejected_by`` and ``kept`` to every document.

    A document fails the base test with fewer than ``min_words`` words or with
    more than ``max_repeat_pct`` percent of them in repeated windows.  Null and
    empty texts have no words and fail it.  ``rejected_by`` names the first
    rule of the cascade that rejected the document; an empty table gives an
    empty result.  Existing columns with these names are replaced.
    """
    taken = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rejected_by", "kept"]
    measured = with_measures(docs.drop(*taken), text)
    ranked = rank_rules(measured, rules or default_rules(F.coalesce(F.col(text), F.lit(""))), sample_rows)
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_pct)
    cascade = F.when(F.col("base_failed"), F.lit("base"))
    for rule in ranked:
        cascade = cascade.when(rule.rejects, F.lit(rule.name))
    return measured.withColumn("base_failed", base).withColumn("rejected_by", cascade).withColumn(
        "kept", F.col("rejected_by").isNull())


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base measures and the filter's verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed", "kept")

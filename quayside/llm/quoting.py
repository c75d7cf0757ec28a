"""Rebuilds conversations from messages that quote each other, and drops the quotes.

Lines that begin with ``>`` are quoted, at a level given by the number of
marks.  Every quoted line is normalised, hashed and joined to the latest
earlier message that wrote the same line itself; the message that wrote most of
the text quoted at the first level is the one replied to.  Where no source of
that level is known, the next deeper level decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.tables import written

MARKS = "^((?:[ \\t]*>)+)[ \\t]?"
#: A line that announces a quote: the next line that is not empty is quoted one level deeper.
ATTRIBUTION = ("(?md)^((?:[ \\t]*>)*+).{0,200}\\b(?:wrote|writes|schrieb|a écrit|escribió)[^:\\n]{0,80}:[ \\t\\r]*\\n"
               "(?=(?:\\1?[ \\t\\r]*\\n)*+\\1[ \\t]*>)")
SPANS = 1000


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), "[^\\p{L}\\p{N}]+", " "))


def quoted_lines(messages: DataFrame) -> DataFrame:
    """One row per line with words: message_id, sent_at, ``level`` (0: its own), ``line_hash`` and ``size``."""
    lines = messages.select("message_id", "sent_at", F.explode_outer(F.split(F.regexp_replace("text", ATTRIBUTION, ""), "\n")).alias("line"))
    marks = F.regexp_extract("line", MARKS, 1)
    plain = _normal(F.regexp_replace("line", MARKS, ""))
    return lines.select(
        "message_id", "sent_at", (F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))).alias("level"),
        F.sha2(plain, 256).alias("line_hash"), F.length(plain).alias("size")).where("size > 0")


def link_quotes(lines: DataFrame) -> DataFrame:
    """Join each quoted line to the latest earlier message that wrote it: message_id, ``level``, ``source``, ``size``.

    Time is cut into spans.  The search runs within a line's span, and a short
    table of each span's last writer answers for the spans before, so a line
    that a third of all messages contain is spread over many groups.
    """
    bounds = lines.agg(F.min("sent_at"), F.max("sent_at")).first()
    low, width = bounds[0] or 0, max(((bounds[1] or 0) - (bounds[0] or 0)) // SPANS, 0) + 1
    timed = lines.withColumn("span", F.floor((F.col("sent_at") - low) / width))
    writer = F.when(F.col("level") == 0, F.struct("sent_at", "message_id"))
    within = Window.partitionBy("line_hash", "span").orderBy("sent_at").rangeBetween(Window.unboundedPreceding, -1)
    near = timed.withColumn("near", F.max(writer).over(within)).where("level > 0")
    last = timed.where("level = 0").groupBy("line_hash", "span").agg(F.max(F.struct("sent_at", "message_id")).alias("last"))
    asked = near.where("near IS NULL").select("line_hash", "span").distinct()
    before = Window.partitionBy("line_hash").orderBy("span").rangeBetween(Window.unboundedPreceding, -1)
    far = asked.join(last, ["line_hash", "span"], "full").withColumn("far", F.max("last").over(before)).select("line_hash", "span", "far")
    found = near.join(far, ["line_hash", "span"], "left")
    return found.select("message_id", "level", "size", F.coalesce("near", "far").alias("source")).where("source IS NOT NULL")


def own_text(text: Column) -> Column:
    """The text without quoted lines and the lines that announce them."""
    mine = F.filter(F.split(F.regexp_replace(text, ATTRIBUTION, ""), "\n"), lambda line: ~line.rlike(MARKS))
    return F.trim(F.array_join(mine, "\n"))


def build_conversations(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Return every message with ``conversation_id``, ``position``, ``parent_id`` and its own text.

    ``messages`` has message_id (unique), sent_at (an integer that rises with
    time), role and text.  A message without a quote whose source is known
    starts a conversation, named by its smallest message_id; null and empty
    texts do so too.  Replies follow the messages they quote, in order of
    sending.  Of equally good sources the latest wins.
    """
    messages = messages.select("message_id", "sent_at", "role", "text")
    votes = link_quotes(written(spark, quoted_lines(messages), "quoted-lines")).groupBy("message_id", "level", "source").agg(F.sum("size").alias("size"))
    best = votes.groupBy("message_id").agg(F.max(F.struct((-F.col("level")).alias("near"), "size", "source")).alias("best"))
    parents = written(spark, best.select("message_id", F.col("best.source.message_id").alias("parent_id")), "replies")
    groups = components(spark, parents.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    placed = (messages.join(parents, "message_id", "left")
              .join(groups.select(F.col("node").alias("message_id"), F.col("root").alias("conversation_id")), "message_id", "left")
              .withColumn("conversation_id", F.coalesce("conversation_id", "message_id")))
    order = Window.partitionBy("conversation_id").orderBy("sent_at", "message_id")
    return placed.select("conversation_id", (F.row_number().over(order) - 1).alias("position"), "message_id", "parent_id", "role",
                         own_text(F.col("text")).alias("text"))

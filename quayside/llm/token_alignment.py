"""Aligning the tokens of two tokenizers, to carry labels, losses or embeddings from one vocabulary to the other.

Both tokenizers cut the same bytes.  Places where both end a token cut a text into groups, and two tokens are linked
where their bytes overlap.  Long stretches have one token of each side per group: they are jumped by comparing the
two lists of token ends at the current shift of their indices, in steps that double while the lists agree.  Only
where they disagree does the search walk token by token to the next common end, which sets the new shift.

How often two ids are linked is counted over the whole corpus.  Tasks write the links of a block of documents as
references to the block's distinct id pairs, so only these pairs travel to be counted and looked up.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import written
from quayside.llm.tokens import encode_plain, load_tokenizer, read_piece_model, read_vocabulary
from quayside.session import read_table

#: A block of documents is written once it holds this many links and documents; one document is never split.
BLOCK_LINKS = 3_000_000
#: Tokens compared at first where a one-to-one stretch may begin.
FIRST_STEP = 4
METRICS = ["n_a", "n_b", "n_groups", "n_links"]


def align(a: list[int], b: list[int]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Groups and links of two rising lists of token ends with the same last end.

    Both come as runs (i, j, n): n groups that start at tokens i and j, i + 1 and j + 1 and so on, or n such links.
    """
    groups: list[tuple[int, int, int]] = []
    links: list[tuple[int, int, int]] = []
    i = j = 0
    while i < len(a):
        first, width, growing = i, FIRST_STEP, True
        while width and i < len(a):
            if a[i:i + width] == b[j:j + width]:
                i, j = i + width, j + width
                width = width * 2 if growing else width // 2
            else:
                growing, width = False, width // 2
        if i >= len(a):  # the last slices were cut short, by as much on either side
            i, j = len(a), len(b)
        if i > first:
            groups.append((first, j - (i - first), i - first))
            links.append(groups[-1])
        if i == len(a):
            break
        groups.append((i, j, 1))
        end_a, end_b = a[i], b[j]
        while end_a != end_b:
            links.append((i, j, 1))
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        links.append((i, j, 1))
        i, j = i + 1, j + 1
    return groups, links


def spread(runs: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The two token numbers of every entry of the runs."""
    i, j, n = np.array(runs).T
    within = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)
    return np.repeat(i, n) + within, np.repeat(j, n) + within


def piece_bytes(piece: str) -> bytes:
    """Bytes a sentence piece stands for."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes.fromhex(piece[3:5])
    return piece.replace("▁", " ").encode()


def describe_groups(a: list[str], b: list[str], groups: list[tuple[int, int, int]]) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group, in order."""
    out = []
    for (i, j, n), (i_next, j_next, _) in zip(groups, [*groups[1:], (len(a), len(b), 0)]):
        if i_next - i == j_next - j == n:
            out.extend(map("|".join, zip(a[i:i_next], b[j:j_next])))
        else:
            out.append(",".join(a[i:i_next]) + "|" + ",".join(b[j:j_next]))
    return ";".join(out)


def align_documents(spark: SparkSession, docs: DataFrame, vocabulary: bytes, piece_model: bytes, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per document the counts of tokens, groups and links of both tokenizers, and how common its links are.

    The byte-level tokenizer (A), which can spell any text, reads a space and the text; the sentence-piece tokenizer (B) adds that space itself.
    ``n_best`` counts the links whose pair of ids is the most frequent of its B id over all documents, ``count_sum``
    adds up the frequency of each link's pair.  ``groups`` is the SHA-256 of :func:`describe_groups`.  Null and empty
    texts, and those that a tokenizer alters, have no tokens: all counts are 0 and ``groups`` is empty.  Repeated
    rows count as often as they occur.
    """
    files = spark.sparkContext.broadcast((vocabulary, piece_model))
    key_type = docs.schema[key].dataType

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(files.value[0])
        pieces = sentencepiece.SentencePieceProcessor(model_proto=files.value[1])
        a_bytes = [tokenizer.decode_single_token_bytes(i) for i in range(tokenizer.n_vocab - 1)]
        b_bytes = [piece_bytes(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())]
        a_size, b_size = np.array(list(map(len, a_bytes))), np.array(list(map(len, b_bytes)))
        names = list(map(str, range(max(len(a_bytes), len(b_bytes)))))
        rows: list[list] = []
        pairs: list[np.ndarray] = []
        held = 0

        def block() -> pd.DataFrame:
            at, distinct = pd.factorize(np.concatenate(pairs))
            count = np.bincount(at, minlength=len(distinct))
            cuts = np.cumsum([len(p) for p in pairs])[:-1]
            out = pd.DataFrame(rows, columns=["key", *METRICS, "groups"])
            out["links"] = [part.tobytes() for part in np.split(at.astype(np.int32), cuts)]
            out["block"] = uuid.uuid4().hex
            out["pairs"] = [distinct.tolist()] + [None] * (len(rows) - 1)
            out["counts"] = [count.tolist()] + [None] * (len(rows) - 1)
            rows.clear()
            pairs.clear()
            return out

        for batch in batches:
            for doc, body in zip(batch["key"], batch["text"]):
                if held + len(rows) >= BLOCK_LINKS:
                    yield block()
                    held = 0
                a = encode_plain(tokenizer, " " + body) if body else []
                b = pieces.encode(body) if body else []
                whole = (" " + (body or "")).encode()
                if not a or b"".join(map(b_bytes.__getitem__, b)) != whole:
                    rows.append([doc, 0, 0, 0, 0, ""])
                    pairs.append(np.zeros(0, np.int64))
                    continue
                a_ids, b_ids = np.array(a), np.array(b)
                a_ends, b_ends = a_size[a_ids].cumsum().tolist(), b_size[b_ids].cumsum().tolist()
                groups, links = align(a_ends, b_ends)
                linked_a, linked_b = spread(links)
                text_of = describe_groups([names[t] for t in a], [names[t] for t in b], groups)
                rows.append([doc, len(a), len(b), sum(n for _, _, n in groups), len(linked_a),
                             hashlib.sha256(text_of.encode()).hexdigest()])
                pairs.append(a_ids[linked_a] << 32 | b_ids[linked_b])
                held += len(linked_a)
        if rows:
            yield block()

    found = written(spark, docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).mapInPandas(
        link, "key string, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, block string, "
              "pairs array<long>, counts array<long>"), "aligned")

    seen = found.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p")) \
        .select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    totals = written(spark, seen.groupBy("pair").agg(F.sum("n").alias("total")), "pair-totals")
    partner = F.col("pair").bitwiseAND(0xFFFFFFFF)
    top = totals.groupBy(partner.alias("partner")).agg(F.max("total").alias("top"))  # one row for each B id
    known = totals.join(F.broadcast(top), partner == F.col("partner")).select("pair", "total", (F.col("total") == F.col("top")).alias("best"))
    looked_up = seen.join(known, "pair").select(F.col("block").alias("of_block"), "place", "total", "best")

    def weigh(part: pd.DataFrame, pair: pd.DataFrame) -> pd.DataFrame:
        total, best = np.zeros(len(pair), np.int64), np.zeros(len(pair), np.int64)
        total[pair["place"]], best[pair["place"]] = pair["total"], pair["best"]
        links = [np.frombuffer(raw, np.int32) for raw in part["links"]]
        return part[["key", *METRICS]].assign(n_best=[int(best[at].sum()) for at in links],
                                              count_sum=[int(total[at].sum()) for at in links], groups=part["groups"])

    documents = found.select("key", *METRICS, "groups", "links", "block")
    weighed = documents.groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInPandas(
        weigh, "key string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    return weighed.select(F.col("key").cast(key_type).alias(key), *METRICS, "n_best", "count_sum", "groups")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece vocabulary cut each document, and how regular their links are."""
    docs = read_table(spark, tables_dir, "documents")
    return align_documents(spark, docs, read_vocabulary(), read_piece_model()).withColumnRenamed("groups", "groups_sha256")

"""Finds benchmark passages in a corpus, word for word or paraphrased, by latent semantic retrieval.

Passages become TF-IDF vectors over the benchmark's vocabulary.  Document
frequencies are counted over the whole corpus, and the latent space is fitted to
all of its passages: Spark sums a random sketch of which words stand together,
whose singular vectors span the space.  Every passage of every document is
compared there with every benchmark item.  Copies
of an item's most telling run of words are candidates too, so that common words
or rare neighbours never hide a copy.  A candidate counts only if enough of the item's words follow in their order
(longest common subsequence), and, for looser matches, its answer as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import small_batches, written
from quayside.session import read_table

WORD = re.compile(r"\w+")
STEP = 16
RUN = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)
CHUNK_CHARS = 1 << 18
PARTS_PER_FILE = 64
# Words outside the benchmark that fewer than one in this many documents holds all weigh the same.
RARE = 2000


def word_places(item: list[int]) -> dict[int, int]:
    """The places of each word of a list, as bits."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    return places


def common_words(places: dict[int, int], size: int, passage: list[int]) -> int:
    """Length of the longest common subsequence of a passage and ``size`` words with these places."""
    free = full = (1 << size) - 1
    for here in [places[w] for w in passage if w in places]:
        here &= free
        if here:
            free = ((free + here) | (free - here)) & full
    return size - free.bit_count()


@dataclass
class Index:
    """A block of benchmark items: their words, answers and places in the latent space.

    Words are numbered by their place in ``words``, which holds their hashes, -1 standing for all others.  The first
    ``size`` words are those of the items and their answers.  The others only count towards the length of a passage.
    ``shares`` has what each word adds to the cosine of each item, and a last row of zeros for words of no item.
    """

    ids: list[int]
    items: list[list[int]]
    answers: list[list[int]]
    size: int
    words: np.ndarray
    weight: np.ndarray
    unseen: float
    shares: np.ndarray | None = None

    def __post_init__(self) -> None:
        """Choose each item's run: the ``RUN`` words in a row, or all words of a shorter item, that weigh most."""
        self.order = np.argsort(self.words)
        self.sorted = self.words[self.order]
        self.places = [(word_places(item), word_places(answer)) for item, answer in zip(self.items, self.answers)]
        self.counts = np.zeros((len(self.items), self.size + 1), np.uint16)
        self.runs: dict[int, dict[int, list[int]]] = {}
        for i, item in enumerate(self.items):
            np.add.at(self.counts[i], item, 1)
            ids = np.array(item)
            n = min(RUN, len(ids))
            weights = np.convolve(self.weight[ids], np.ones(n), "valid")
            code = int(list(self.codes(ids, n))[-1][int(weights.argmax())])
            self.runs.setdefault(n, {}).setdefault(code, []).append(i)

    @staticmethod
    def codes(ids: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """Hashes of the runs of 1, 2, ... ``longest`` words that begin at each word."""
        words = (ids.astype(np.uint64) + np.uint64(2)) * FACTOR
        words ^= words >> np.uint64(29)
        code = words
        yield code
        for n in range(1, min(longest, len(ids))):
            code = code[:-1] * FACTOR + words[n:]
            yield code

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Numbers of words given by their hashes."""
        at = np.minimum(np.searchsorted(self.sorted, words), len(self.sorted) - 1)
        return np.where(self.sorted[at] == words, self.order[at], -1)

    def passages(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cut texts of ``sizes`` words into steps of ``STEP`` words.

        Returns the step of each word, the steps of each text, the words of the items in each step (``size`` where
        there is none), and the squared TF-IDF norm of each step.
        """
        steps = np.maximum(1, -(-sizes // STEP))
        within = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        step = np.repeat(np.cumsum(steps) - steps, sizes) + within // STEP
        grid = np.full((int(steps.sum()), STEP), self.size)
        grid[step, within % STEP] = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        power = np.bincount(step, np.where(ids < 0, self.unseen, self.weight[ids]) ** 2, len(grid))
        return step, steps, grid, power

    def copies(self, ids: np.ndarray, text: np.ndarray, step: np.ndarray) -> Iterator[tuple[int, int]]:
        """(step, item) wherever an item's run begins."""
        for n, code in enumerate(self.codes(ids, max(self.runs, default=0)), 1):
            if n in self.runs:
                slots = np.zeros(1 << 20, bool)
                slots[np.fromiter(self.runs[n], np.uint64) >> np.uint64(44)] = True
                for at in np.flatnonzero(slots[code >> np.uint64(44)]):
                    if text[at] == text[at + n - 1]:
                        yield from ((int(step[at]), item) for item in self.runs[n].get(int(code[at]), ()))

    def share_words(self, ids: np.ndarray, begin: np.ndarray, end: np.ndarray, item: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which stretches of text, from ``begin`` to ``end``, have words that make up at least so many places of their ``item``."""
        ids, enough = np.where((ids >= 0) & (ids < self.size), ids, self.size), np.zeros(len(item), bool)
        for some in np.array_split(np.arange(len(item)), 1 + (int((end - begin).sum()) >> 18)):
            sizes = end[some] - begin[some]
            stretch = np.repeat(np.arange(len(some)), sizes)
            at = np.arange(len(stretch)) + (begin[some] - np.cumsum(sizes) + sizes)[stretch]
            stretch, word = np.divmod(pd.unique(stretch * (self.size + 1) + ids[at]), self.size + 1)
            enough[some] = np.bincount(stretch, self.counts[item[some][stretch], word], len(some)) >= least[some]
        return enough

    def matches(self, ids: np.ndarray, sizes: np.ndarray, min_cosine: float, min_overlap: float, sure_overlap: float) -> Iterator[tuple]:
        """(text, item, cosine, overlap, answer overlap) of every verified match, the best for each pair.

        Items are compared with windows of two steps.
        """
        step, steps, grid, power = self.passages(ids, sizes)
        cosine = self.shares[grid[:, 0]]
        added = np.empty_like(cosine)
        for column in grid.T[1:]:
            cosine += np.take(self.shares, column, 0, added, "clip")
        text = np.repeat(np.arange(len(steps)), steps)
        joined = np.append(text[1:] == text[:-1], False)
        cosine[:-1] += cosine[1:] * joined[:-1, None]
        power = power + np.append(power[1:], 0.0) * joined
        cosine /= np.sqrt(np.maximum(power, 1e-9))[:, None].astype(np.float32)
        near = cosine >= min_cosine
        for w, item in self.copies(ids, np.repeat(np.arange(len(sizes)), sizes), step):
            near[w, item] = True
        ends = np.cumsum(sizes)
        at = np.repeat(ends - sizes, steps) + (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)) * STEP
        w, item = np.nonzero(near)
        length = np.array([len(i) for i in self.items])[item]
        begin, end = np.maximum((ends - sizes)[text[w]], at[w] - length), np.minimum(ends[text[w]], at[w] + 2 * STEP + length)
        enough = self.share_words(ids, begin, end, item, min_overlap * length)
        best: dict[tuple[int, int], tuple] = {}
        for w, item, t, length, begin, end in zip(*(x[enough].tolist() for x in (w, item, text[w], length, begin, end))):
            region = ids[begin:end].tolist()
            target, answered = self.places[item]
            overlap = common_words(target, length, region) / length
            if overlap >= min_overlap and overlap > best.get((t, item), (0, 0))[1]:
                answer = common_words(answered, len(self.answers[item]), region) / max(len(self.answers[item]), 1)
                if overlap >= sure_overlap or answer >= min_overlap:
                    best[t, item] = (float(cosine[w, item]), overlap, answer)
        for (t, item), scores in sorted(best.items()):
            yield t, self.ids[item], *scores


def _chunks(batches: Iterator[pd.DataFrame], text: str) -> Iterator[pd.DataFrame]:
    """Cut batches so that each part holds about ``CHUNK_CHARS`` characters; texts stay whole."""
    for batch in batches:
        batch = batch.assign(**{text: batch[text].fillna("")})
        part = batch[text].str.len().cumsum() // CHUNK_CHARS
        yield from (rows for _, rows in batch.groupby(part, sort=False))


def word_lists(texts: list[str]) -> Iterator[list[str]]:
    """The lower-case words of each text: what ``WORD`` finds, at the speed of splitting at white space."""
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    marks = [c for c in map(chr, np.flatnonzero(np.bincount(codes))) if not WORD.match(c) and not c.isspace()]
    for t in texts:
        for mark in marks:
            t = t.replace(mark, " ")
        yield t.split()


def hashed(words: list[str] | np.ndarray) -> np.ndarray:
    """64-bit hashes that stand for words."""
    return pd.util.hash_array(np.asarray(words, object), categorize=False).view(np.int64)


def split_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Split all texts into words once, for any number of benchmark items.

    Each row is a part of the corpus: the ``keys`` of its texts, their ``sizes`` in words, the hashes of the distinct
    ``words``, how many ``texts`` hold each of them, and the ``places`` in that list of all words in turn.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _chunks(batches, text):
            texts = list(word_lists(part[text].tolist()))
            sizes = np.array([len(words) for words in texts], np.int32)
            places, distinct = pd.factorize(np.array(list(chain.from_iterable(texts)), object))
            once = pd.unique(np.repeat(np.arange(len(texts)), sizes) * len(distinct) + places) % max(len(distinct), 1)
            yield pd.DataFrame({"keys": [part["key"].tolist()], "sizes": [sizes.tobytes()], "places": [places.astype(np.int32).tobytes()],
                                "words": [hashed(distinct)], "texts": [np.bincount(once, minlength=len(distinct))]})

    schema = "keys array<string>, sizes binary, places binary, words array<long>, texts array<long>"
    return written(docs.sparkSession, docs.select(F.col(key).cast("string").alias("key"), text).mapInPandas(split, schema), "words", PARTS_PER_FILE)


def _parts(batches: Iterator[pd.DataFrame], index: Index) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, word numbers and sizes of the texts of each part."""
    for batch in batches:
        for keys, sizes, places, words in zip(batch["keys"], batch["sizes"], batch["places"], batch["words"]):
            yield keys, index.numbers(np.asarray(words, np.int64))[np.frombuffer(places, np.int32)], np.frombuffer(sizes, np.int32)


def words_together(parts: DataFrame, index: Index, column: np.ndarray, sign: np.ndarray, width: int) -> np.ndarray:
    """X'XS, where the rows of X are the unit TF-IDF vectors of all steps in the corpus.

    S adds up the words in ``width`` columns, each word in its ``column`` and with its ``sign``.  Tasks add up their
    own parts, about four for each core, and Spark adds up those sums in blocks of words.
    """
    column, sign = np.append(column, 0), np.append(sign, 0)
    block = max(1, (1 << 18) // width)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = np.zeros((index.size + 1) * width)
        weight = np.append(index.weight[:index.size], 0)
        for _, ids, sizes in _parts(batches, index):
            _, _, grid, power = index.passages(ids, sizes)
            value = weight[grid] / np.sqrt(np.maximum(power, 1e-9))[:, None]
            cells = (grid * width)[:, :, None] + column[grid][:, None, :]
            np.add.at(out, cells.ravel(), (value[:, :, None] * (value * sign[grid])[:, None, :]).ravel())
        sums = out.reshape(-1, width)[:-1]
        for first in range(0, len(sums), block):
            yield pd.DataFrame({"first": [first], "task": [TaskContext.get().partitionId()], "sum": [sums[first:first + block].tobytes()]})

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(s) for s in rows.sort_values("task")["sum"])
        return pd.DataFrame({"first": rows["first"].iloc[:1], "sum": [sums.tobytes()]})

    few = parts.select("keys", "sizes", "places", "words").coalesce(4 * parts.sparkSession.sparkContext.defaultParallelism)
    sums = few.mapInPandas(add, "first long, task long, sum binary").groupBy("first").applyInPandas(total, "first long, sum binary")
    out = np.zeros((index.size, width))
    for row in sums.collect():
        out[row["first"]:row["first"] + block] = np.frombuffer(row["sum"]).reshape(-1, width)
    return out


def build_index(parts: DataFrame, items: list[tuple[int, str, str | None]], rank: int | None = None, seed: int = 3) -> Index:
    """Index ``items`` (id, text, answer) for the texts of ``split_texts``; without an answer, an item's last sentence stands for it.

    Document frequencies and the latent space cover the whole corpus; every word carries some weight,
    even one that all texts contain.  The space has as
    many dimensions as there are items, 128 at least, and what it still loses of
    an item is made up for, so that a copy scores the same in a block of any size.
    """
    spark = parts.sparkSession
    lists = [WORD.findall((t or "").lower()) for _, t, _ in items]
    answers = [WORD.findall((a or re.split(r"[.!?]\s+|\n", (t or "").strip())[-1]).lower()) for _, t, a in items]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*lists, *answers)))}
    size = len(vocabulary)

    own = hashed(list(vocabulary))
    total = parts.agg(F.sum(F.size("keys"))).first()[0] or 0
    asked = F.broadcast(spark.createDataFrame(pd.DataFrame({"word": own, "asked": True}), "word long, asked boolean"))
    seen = (parts.select(F.explode(F.arrays_zip("words", "texts")).alias("_")).groupBy(F.col("_.words").alias("word")).agg(F.sum("_.texts").alias("n"))
            .join(asked, "word", "left").where(F.col("asked") | (F.col("n") > max(1, total / RARE))).select("word", "n").toArrow().to_pandas().set_index("word")["n"])
    others = seen.drop(own, errors="ignore").sort_index()
    frequency = np.concatenate([seen.reindex(own, fill_value=0), others])
    idf = np.log((max(total, 1) + 2) / (frequency + 1)).astype(np.float32)
    index = Index([i for i, _, _ in items], [[vocabulary[w] for w in x] for x in lists], [[vocabulary[w] for w in x] for x in answers], size,
                  np.concatenate([own, others.index.to_numpy(np.int64)]), np.maximum(idf, 1e-3), float(np.log(min(max(total, 1), RARE) + 1)))

    vectors = np.zeros((len(items), size), np.float32)
    for row, item in zip(vectors, index.items):
        np.add.at(row, item, 1)
    vectors *= index.weight[:size]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    width = min(size, rank or max(128, len(items)))
    rng = np.random.default_rng(seed)
    column, sign = rng.integers(0, width, size), rng.choice([-1.0, 1.0], size)
    corpus = words_together(parts, index, column, sign, width)
    mixed = np.zeros((size, width), np.float32)
    mixed[np.arange(size), column] = sign
    sketch = vectors.T @ (vectors @ mixed) + corpus / max(1.0, float(np.abs(corpus).max(initial=0)))
    basis = np.linalg.svd(sketch, full_matrices=False)[0].astype(np.float32)
    latent = vectors @ basis
    latent /= np.maximum((latent ** 2).sum(1, keepdims=True), 1e-3)
    index.shares = np.vstack([(basis * index.weight[:size, None]) @ latent.T, np.zeros((1, len(items)), np.float32)])
    return index


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                            min_cosine: float = 0.17, min_overlap: float = 0.6, sure_overlap: float = 0.75, block: int = 1000) -> DataFrame:
    """One row per document and benchmark item that it contains: ``key``, ``item_id``, ``cosine``, ``overlap``, ``answer``.

    ``overlap`` is the share of the item's words found in order.  A passage is
    compared if its cosine is at least ``min_cosine`` or it copies a run of the item.  Matches under
    ``sure_overlap`` must also contain the item's answer.  ``benchmark`` has
    ``item_id``, ``text`` and optionally ``answer``; it is worked through in
    blocks of ``block`` items.  Null and empty texts match nothing.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    asked = benchmark.where(F.col("text").rlike("\\w") & F.col("item_id").isNotNull()).select("item_id", "text", answer.alias("answer")).orderBy("item_id")
    schema = f"{key} long, item_id long, cosine double, overlap double, answer double"
    result, held = spark.createDataFrame([], schema), []

    def search(items: list[tuple]) -> DataFrame:
        """Matches of a block, written before the next block is indexed, so that workers hold one index at a time."""
        index = spark.sparkContext.broadcast(build_index(parts, items))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for keys, ids, sizes in _parts(batches, index.value):
                found = index.value.matches(ids, sizes, min_cosine, min_overlap, sure_overlap)
                rows = [(int(keys[t]), *rest) for t, *rest in found if keys[t] is not None]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

        found = written(spark, parts.select("keys", "sizes", "places", "words").mapInPandas(run, schema), "passages")
        index.unpersist()
        return found

    with small_batches(spark):
        parts = split_texts(docs, key, text)
        for row in asked.toLocalIterator():
            held.append(tuple(row))
            if len(held) == block:
                result, held = result.unionByName(search(held)), []
        return result.unionByName(search(held)) if held else result


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which ones."""
    return find_benchmark_passages(spark, *(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))

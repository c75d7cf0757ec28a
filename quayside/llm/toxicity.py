"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters the network as word-level and character-level inputs: how
strongly the word, and the four-byte pieces inside it, lean towards toxic
documents, plus a small sketch of its spelling.  The network reads windows of
words that overlap by half, and a document scores as high as its worst window.
Training runs in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import read_table

WORD = re.compile(r"\w+")
PIECES = 1 << 16
WORDS = 1 << 20
SKETCH = 6
CHUNK_CHARS = 1 << 20


def _piece_ids(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every four-byte piece of every word (its borders included), and where each word's pieces begin."""
    raw = np.frombuffer(("\n" + "\n\n\n".join(words) + "\n\n\n").encode(), np.uint8)
    at = np.flatnonzero(raw[1:-2] != 10)
    code = raw[at].astype(np.uint32) | raw[at + 1].astype(np.uint32) << 8 | raw[at + 2].astype(np.uint32) << 16 | raw[at + 3].astype(np.uint32) << 24
    first = np.flatnonzero(raw[at] == 10)
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), first


def _word_ids(words: list[str]) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode()) % WORDS for w in words), np.int64, len(words))


@dataclass
class Lexicon:
    """How words and word pieces lean: smoothed log ratios of document frequencies, by class."""

    words: np.ndarray
    pieces: np.ndarray
    sketch: np.ndarray = field(default_factory=lambda: np.random.default_rng(5).normal(size=(PIECES, SKETCH)).astype(np.float32))

    @classmethod
    def fit(cls, texts: list[list[str]], labels: np.ndarray, smoothing: float = 3.0) -> Lexicon:
        df, pieces = np.zeros((2, WORDS), np.float32), np.zeros((2, PIECES), np.float32)
        for words, label in zip(texts, labels):
            unique = list(set(words))
            if unique:
                df[label, np.unique(_word_ids(unique))] += 1
                pieces[label, np.unique(_piece_ids(unique)[0])] += 1
        n = np.maximum(np.bincount(labels, minlength=2), 1)
        rate = n[1] / n.sum()

        def lean(toxic, clean):
            seen = toxic + clean
            share = (toxic + smoothing * rate) / (seen + smoothing)
            return np.log(share / (1 - share)) - np.log(rate / (1 - rate))

        if rate in (0.0, 1.0):
            return cls(np.zeros(WORDS, np.float32), np.zeros(PIECES, np.float32))
        words = np.where(df.sum(0) > 2, lean(df[1], df[0]), 0)
        return cls(words.astype(np.float32), lean(pieces[1], pieces[0]).astype(np.float32))

    def inputs(self, words: list[str]) -> np.ndarray:
        """One row of network inputs per word."""
        ids, first = _piece_ids(words)
        size = np.diff(np.append(first, len(ids)))[:, None]
        lean = self.pieces[ids]
        whole = self.words[_word_ids(words)]
        spelling = np.add.reduceat(self.sketch[ids], first) / np.sqrt(size)
        return np.column_stack([whole, np.maximum.reduceat(lean, first), np.minimum.reduceat(lean, first),
                                np.add.reduceat(lean, first) / size[:, 0], 0.3 * spelling]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers, one per direction, pooled by attention into one probability."""

    def __init__(self, n_inputs: int, hidden: int = 12, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden

        def init(*shape):
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {}
        for way in "fb":
            self.p |= {f"W{way}": init(n_inputs, 3 * hidden), f"U{way}": init(hidden, 3 * hidden), f"c{way}": np.zeros(3 * hidden, np.float32)}
        self.p |= {"attend": init(2 * hidden), "out": init(2 * hidden), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, way: str, tape: list | None) -> np.ndarray:
        """States after each step; ``x`` is steps by windows by inputs."""
        n = self.hidden
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        state, states = np.zeros((x.shape[1], n), np.float32), np.empty((*x.shape[:2], n), np.float32)
        for t in steps:
            a = x[t] @ self.p["W" + way] + self.p["c" + way]
            u = state @ self.p["U" + way]
            gates = _sigmoid(a[:, :2 * n] + u[:, :2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(a[:, 2 * n:] + reset * u[:, 2 * n:])
            if tape is not None:
                tape.append((t, state, keep, reset, new, u[:, 2 * n:]))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def score(self, x: np.ndarray, mask: np.ndarray, tapes: dict | None = None) -> np.ndarray:
        """Probability per window; ``mask`` (steps by windows) is false where a window has no word."""
        states = np.concatenate([self._read(x, way, None if tapes is None else tapes.setdefault(way, [])) for way in "fb"], axis=2)
        logits = np.where(mask, states @ self.p["attend"], -30.0)
        weight = np.exp(logits - logits.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tw,twh->wh", weight, states)
        if tapes is not None:
            tapes["top"] = (states, weight, pooled)
        return _sigmoid(pooled @ self.p["out"] + self.p["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted mean cross-entropy, by back-propagation through time."""
        tapes: dict = {}
        error = (self.score(x, mask, tapes) - y) * weights / len(y)
        states, weight, pooled = tapes["top"]
        n, g = self.hidden, {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["bias"] = pooled.T @ error, error.sum(keepdims=True)
        into_pool = error[:, None] * self.p["out"]
        into_logit = weight * (np.einsum("twh,wh->tw", states, into_pool) - (pooled * into_pool).sum(1)) * mask
        g["attend"] = np.einsum("tw,twh->h", into_logit, states)
        into_states = weight[:, :, None] * into_pool + into_logit[:, :, None] * self.p["attend"]
        for way, part in (("f", into_states[:, :, :n]), ("b", into_states[:, :, n:])):
            carry = np.zeros((x.shape[1], n), np.float32)
            for t, before, keep, reset, new, inner in reversed(tapes[way]):
                d = part[t] + carry
                d_new = d * (1 - keep) * (1 - new ** 2)
                d_keep = d * (before - new) * keep * (1 - keep)
                d_reset = d_new * inner * reset * (1 - reset)
                d_in = np.concatenate([d_keep, d_reset, d_new], axis=1)
                d_rec = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                g["W" + way] += x[t].T @ d_in
                g["U" + way] += before.T @ d_rec
                g["c" + way] += d_in.sum(0)
                carry = d * keep + d_rec @ self.p["U" + way].T
        return g

    def train(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, weights: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.01) -> None:
        rng = np.random.default_rng(0)
        m, v = ({k: np.zeros_like(a) for k, a in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(y), batch)
            for k, g in self.gradients(x[:, pick], mask[:, pick], y[pick], weights[pick]).items():
                m[k] += 0.1 * (g - m[k])
                v[k] += 0.01 * (g * g - v[k])
                self.p[k] -= rate * (1 - step / (steps + 1)) * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-6)

    def calibrate(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, threshold: float) -> None:
        """Shift all scores so that ``threshold`` separates the classes with the fewest errors."""
        scores = np.clip(self.score(x, mask), 1e-6, 1 - 1e-6)
        logits, order = np.log(scores / (1 - scores)), np.argsort(scores)
        ranked = logits[order]
        errors = np.cumsum(y[order])[:-1] + (1 - y[order])[::-1].cumsum()[::-1][1:]
        best = np.flatnonzero(errors == errors.min())
        cut = best[np.argmax(np.diff(ranked)[best])]
        self.p["bias"] += np.float32(np.log(threshold / (1 - threshold)) - ranked[cut:cut + 2].mean())


def windows(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``width`` words, each half overlapping the next, over texts laid end to end.

    Returns word positions (steps by windows), a mask of the steps that exist,
    and the text each window belongs to.  Every text has at least one window.
    """
    half = width // 2
    count = np.maximum(1, -(-(sizes - half) // half))
    text = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * half
    step = np.arange(width)[:, None] + start
    mask = step < sizes[text]
    return np.where(mask, step + (np.cumsum(sizes) - sizes)[text], 0), mask, text


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    network: Network
    width: int = 32

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], width: int = 32, per_text: int = 3, threshold: float = 0.3) -> ToxicityModel:
        """Train on labelled texts.

        Inputs for training come from a lexicon fitted on the other half of the
        texts, so that the network sees them as it will see new documents.  From
        each text it learns the windows that lean most towards toxicity: one
        from toxic texts, ``per_text`` from clean ones.  Scores are shifted so that
        ``threshold`` is the best cut between the two.
        """
        known: dict[str, str] = {}
        words = [[known.setdefault(w, w) for w in WORD.findall((t or "").lower())] for t in texts]
        y = np.array(labels, np.int64)
        chosen = []
        for side in (0, 1):
            mine, other = range(side, len(y), 2), range(1 - side, len(y), 2)
            lexicon = Lexicon.fit([words[i] for i in other], y[list(other)])
            for i in mine:
                if words[i]:
                    table = lexicon.inputs(words[i])
                    at, mask, _ = windows(np.array([len(words[i])]), width)
                    lean = (np.maximum(table[:, 0], table[:, 3])[at] * mask).max(0)
                    for w in np.argsort(-lean, kind="stable")[:1 if y[i] else per_text]:
                        chosen.append((table[at[:, w]] * mask[:, w, None], mask[:, w], y[i]))
        model = cls(Lexicon.fit(words, y), Network(4 + SKETCH), width)
        if chosen and 0 < y.sum() < len(y):
            x, mask, target = (np.stack(part, axis) for part, axis in zip(zip(*chosen), (1, 1, 0)))
            share = target.mean()
            model.network.train(x, mask, target.astype(np.float32), np.where(target == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32))
            model.network.calibrate(x, mask, target, threshold)
        return model

    def scorer(self):
        """A function from texts to scores that remembers the inputs of words it has met."""
        index: dict[str, int] = {}
        table = np.zeros((0, 4 + SKETCH), np.float32)

        def some(texts: list[str]) -> np.ndarray:
            nonlocal table
            words = [WORD.findall(t.lower()) for t in texts]
            if len(index) > 300_000:
                index.clear()
                table = table[:0]
            new = list(set().union(*words).difference(index))
            if new:
                index.update(zip(new, range(len(index), len(index) + len(new))))
                table = np.concatenate([table, self.lexicon.inputs(new)])
            sizes = np.array([len(w) for w in words])
            best = np.zeros(len(texts))
            if not sizes.sum():
                return best
            rows = np.fromiter((index[w] for ws in words for w in ws), np.int64, sizes.sum())
            at, mask, text = windows(sizes, self.width)
            for i in range(0, len(text), 2048):
                part = slice(i, i + 2048)
                x = table[rows[at[:, part]]] * mask[:, part, None]
                np.maximum.at(best, text[part], self.network.score(x, mask[:, part]))
            return np.where(sizes > 0, best, 0.0)

        def score(texts: list[str | None]) -> np.ndarray:
            parts, held, size = [], [], 0
            for t in texts:
                held.append(t or "")
                size += len(held[-1])
                if size > CHUNK_CHARS:
                    parts.append(some(held))
                    held, size = [], 0
            return np.concatenate([*parts, some(held)]) if held else np.concatenate([*parts, np.zeros(0)])

        return score


def train_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, key: str = "doc_id", sample: int = 1500) -> ToxicityModel:
    """Train on at most ``sample`` labelled documents of each class for which ``learn_from`` holds.

    Without labelled documents of both classes, the model scores every text alike.
    """
    marked = labels.where(F.col("toxic").isin(0, 1) & learn_from).select(key, "toxic")
    picked = marked.where("toxic = 1").orderBy(F.xxhash64(key), key).limit(sample).unionByName(
        marked.where("toxic = 0").orderBy(F.xxhash64(key), key).limit(sample))
    rows = sorted(docs.select(key, "text").join(F.broadcast(picked), key).collect(), key=lambda r: r[key])
    return ToxicityModel.fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the score (0 to 1) of every whole text; texts without words, null included, score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for batch in batches:
            yield pd.Series(of(list(batch)), dtype="float64")

    return docs.withColumn(name, score(text))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for measuring accuracy."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels, ~held_out), name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

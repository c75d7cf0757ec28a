"""Vector codes against a plain version of the same training, on made-up vectors."""

import hashlib
import math

import numpy as np

from quayside.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, whole string"


def rows(n, size, seed):
    rng = np.random.default_rng(seed)
    vectors = np.round(rng.normal(size=(n, size)), 2).astype(np.float32)
    vectors[n // 2:n // 2 + n // 5] = vectors[0]
    table = [(i, v.tolist(), None if i % 7 == 0 else i % 3, "clash") for i, v in enumerate(vectors)]
    bad = [None, [None] * size, [float("nan")] * size, [math.inf] + [0.0] * (size - 1), [0.5, None] + [0.0] * (size - 2)]
    return table + [(-1 - i, v, 1, "clash") for i, v in enumerate(bad)]


def expected(table, parts, entries, rounds):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in table
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for _, v, _ in kept]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            owner = [nearest(p, c[p])[1] for c in cut]
            for k in set(owner):
                mine = [c[p] for c, o in zip(cut, owner) if o == k]
                books[p][k] = [sum(col) // len(mine) for col in zip(*mine)]
    found = {i: [nearest(p, c[p]) for p in range(parts)] for (i, _, _), c in zip(kept, cut)}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, digest, {i: label for i, _, label in kept}


def test_codes_match_plain_training(spark):
    for n, size, parts, entries in ((400, 16, 4, 16), (5, 8, 8, 16), (300, 6, 2, 40)):
        table = rows(n, size, n)
        df = spark.createDataFrame(table, SCHEMA).repartition(4)
        codes, books = vector_codes.compress_vectors(spark, df, parts=parts, entries=entries, rounds=3, extra=("label",))
        want, digest, labels = expected(table, parts, entries, 3)
        assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == want
        assert vector_codes.codebooks_digest(books) == digest
        sums = {}
        for i, label in labels.items():
            sums[label] = sums.get(label, 0) + want[i][1]
        totals = vector_codes.with_group_total(codes, "label", "error", "label_error").collect()
        assert {r["vec_id"]: r["label_error"] for r in totals} == {i: sums[label] for i, label in labels.items()}


def test_tree_settles_ties_by_number():
    entries = np.array([[0, 0], [4, 0], [0, 4], [4, 4], [4, 4], [0, 0], [9, 9], [100, 100]])
    points = np.array([[2, 2], [0, 0], [4, 4], [2, 0], [60, 60], [-5, 90]])
    code, gap = vector_codes.EntryTree(entries, fanout=2).nearest(points)
    plain = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert code.tolist() == plain.argmin(1).tolist() and gap.tolist() == plain.min(1).tolist()


def test_decoded_vectors_lie_as_far_as_the_error_says(spark):
    df = spark.createDataFrame(rows(50, 8, 3), SCHEMA)
    codes, books = vector_codes.compress_vectors(spark, df, parts=4, entries=8)
    back = {r["vec_id"]: r for r in vector_codes.decode_codes(codes, books, 4096).collect()}
    for i, vector, _, _ in rows(50, 8, 3)[:50]:
        whole = np.floor(4096 * np.array(vector, np.float32).astype(float))
        assert ((whole - 4096 * np.array(back[i]["vector"])) ** 2).sum() == back[i]["error"]


def test_empty_table(spark):
    codes, books = vector_codes.compress_vectors(spark, spark.createDataFrame([], SCHEMA), extra=("label",))
    assert vector_codes.with_group_total(codes, "label", "error", "total").count() == 0 and books.size == 0

"""Corpus operators against brute-force versions, exact round trips and odd rows.

All texts, secrets and messages here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quayside.llm import decontaminate, licenses, packing, quality_model, quality_rules, quoting, repeats, secret_ledger, simhash, toxicity
from quayside.llm.components import _to_smallest, components
from quayside.session import run_dir

random.seed(4)
VOCABULARY = ["".join(random.choices("abcdefghijklmnoprstuvwé", k=random.randint(2, 9))) for _ in range(300)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


SHARED = prose(60, 99)
TEXTS = [None, "", " \n\t ", "a", prose(80, 1), prose(80, 1), prose(40, 2) + "\n" + SHARED + "\n" + prose(30, 3), SHARED + " " + prose(50, 4),
         "ab " * 200, "line one\nline one\n\nline two\n" * 9, "x" * 700, prose(9000, 5), "é😀" * 90 + SHARED[:99], "# $ | % * " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, score string")


def test_quality_measures(docs, empty):
    def expected(text):
        text = text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        grams = list(zip(words, words[1:], words[2:]))
        count = Counter(grams)
        inside = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)

    rows = quality_rules.apply_rules(docs).collect()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected(TEXTS[r["doc_id"]])
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert {4, 5, 11} <= kept and not kept & {0, 1, 2, 3, 8, 9, 13}
    assert quality_rules.apply_rules(empty).count() == 0


def test_repeats_match_brute_force(spark, docs, empty):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        raw = np.frombuffer((text or "").encode(), np.uint8)
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - 99):
            window = raw[s:s + 100].tobytes()
            if window in seen:
                gone[s:s + 100] = True
            seen.add(window)
        expected[i] = (len(raw), raw[~gone].tobytes(), int(gone.sum()))
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), r["n_removed"]) for r in repeats.remove_repeats(spark, docs).collect()}
    assert got == expected
    assert repeats.remove_repeats(spark, empty).count() == 0


def test_components_and_links_match_brute_force(spark):
    values = {random.getrandbits(63) for _ in range(60)}
    for v in list(values)[:40]:
        for _ in range(6):
            for _ in range(random.randint(1, 3)):
                v ^= 1 << random.randrange(63)
            values.add(v)
    values = sorted(values)
    root = {v: v for v in values}
    for _ in values:
        before = dict(root)
        for a in values:
            root[a] = min(root[b] for b in values if (a ^ b).bit_count() <= 2)
        if root == before:
            break
    found = components(spark, simhash.linked(spark.createDataFrame([(v,) for v in values], "fingerprint long")))
    got = {r["node"]: r["root"] for r in found.collect()}
    assert {v: got.get(v, v) for v in values} == root


def test_simhash_groups(spark, docs, empty):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(spark, docs).collect()}
    assert len(rows) == len(TEXTS) and {rows[i]["component_id"] for i in (0, 1, 2)} == {0} and rows[5]["component_id"] == 4
    assert rows[0]["fingerprint"] == 0 and simhash.near_duplicates(spark, empty).count() == 0


def test_near_duplicates_gather_no_table_in_one_place(spark, docs):
    groups = simhash.near_duplicates(spark, docs)
    links = simhash.linked(groups.select("fingerprint").distinct())
    for table in (groups, links, _to_smallest(links)):
        table.collect()
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()


def test_packing_round_trip(spark, docs):
    vocabulary = packing.read_vocabulary()
    tokenizer = packing.load_tokenizer(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(spark, docs, vocabulary, length=64).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
    for i, text in enumerate(TEXTS):
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in sorted(pieces[i], key=lambda r: r["start"])), "<u4")
        assert ids[-1] == 0 and tokenizer.decode(ids[:-1].tolist()) == (text or "")
    for rows in sequences.values():
        rows.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rows] == [sum(x["length"] for x in rows[:i]) for i in range(len(rows))]
        total = sum(r["length"] for r in rows)
        assert total <= 64 and total & (total - 1) == 0


def test_hilbert_curve_visits_every_point_in_single_steps():
    points = np.array([(i, j, k) for i in range(8) for j in range(8) for k in range(8)])
    order = packing.hilbert(points, 3)
    assert sorted(order) == list(range(512))
    assert set(np.abs(np.diff(points[np.argsort(order)], axis=0)).sum(1)) == {1}


def test_secret_ledger_scans_each_blob_once_and_redacts(spark):
    texts = ["my password = hunter22x, é secret=token:abcdefgh", None, "AKIA" + "Q7" * 8 + " and " + "0a1b" * 8, "nothing here"]
    versions = spark.createDataFrame([(f"v{i}", t) for i, t in enumerate([*texts, texts[0]])], "path string, text string")
    ledger = run_dir(spark, "ledger")
    first = {r["path"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]]
             for r in secret_ledger.scan_versions(spark, versions, "path", ledger).collect()}
    assert first["v0"] == first["v4"] == [("assign", 3, 23)] and first["v1"] == first["v3"] == []
    assert first["v2"] == [("access", 0, 20), ("hex", 25, 57)]
    again = secret_ledger.scan_versions(spark, versions, "path", ledger)
    assert spark.read.parquet(ledger).count() == 4
    assert {r["path"]: r["text"] for r in secret_ledger.redacted(versions, again).collect()}["v2"] == "[secret] and [secret]"


def test_whole_private_keys_are_redacted(spark):
    body = "\n".join(["MIIEvQ+/" * 8] * 700 + ["c2hvcnQ="])  # made up, no real key
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = {f"a\n{begin}\n{body}\n{end}\nb c": "a\n[secret]\nb c",
             f"a\n{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{body}\nand more text": "a\n[secret]\nand more text",
             f"{begin}\n{body[:200]}": "[secret]",
             '{"key": "' + f"{begin}\n{body}\n{end}\n".replace("\n", "\\n") + '", "id": 1}': '{"key": "[secret]\\n", "id": 1}',
             '{"key": "' + f"{begin}\n{body}".replace("\n", "\\n") + '", "id": 1}': '{"key": "[secret]", "id": 1}',
             f"{begin}\n{body}\n{end}\nb\n{begin}\n{body}\n{end}": "[secret]\nb\n[secret]",
             f"A file starts with {begin} and then goes on.": "A file starts with [secret] and then goes on."}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_ledger.scan_versions(spark, docs, "doc_id", run_dir(spark, "ledger"))
    assert [r["text"] for r in secret_ledger.redacted(docs, found).orderBy("doc_id").collect()] == list(texts.values())


def test_license_phrases_and_suppression(docs, spark):
    texts = ["CC BY-NC cc by nc 4.0", "licensed under the GNU Lesser General Public License, version 2.1",
             "Released under the MIT License, or the Apache License, Version 2.0", None, "a b"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id")
    rows = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["labels"]) for r in found.collect()}
    assert rows == {0: (8, 2, 0, 3, ["cc-by-nc"]), 1: (11, 0, None, None, ["lgpl-2.1"]), 2: (12, 2, 1, 7, ["apache-2", "mit"]),
                    3: (0, 0, None, None, []), 4: (2, 0, None, None, [])}


def labels_of(spark, texts):
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id")
    return [r["labels"] for r in found.orderBy("doc_id").collect()]


def test_license_gates_drop_no_match(spark):
    texts = ["MIT Licence", "Licensed MIT", "licenced BSD 3", "x licence: ISC", "license type Apache 2.0", "SPDX-Licence-Identifier: MIT"]
    streams = [f" {'  '.join(re.findall('[a-z0-9]+', t.lower()))} " for t in texts]
    ungated = [sorted({s.label for s in licenses.signatures() if re.search(s.spaced(), x)}) for x in streams]
    assert labels_of(spark, texts) == ungated and all(ungated)


def test_licenses_are_known_by_their_wording(spark):
    header = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that: 1. Keep this. "
    texts = {header.format("General Public License", 3): "gpl-3", header.format("Lesser General Public License", "2.1"): "lgpl-2.1",
             header.format("Affero General Public License", 3): "agpl-3", "Released under the GPL.": "gpl", "licensed under the GNU LGPL": "lgpl",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
             bsd: "bsd-2-clause", bsd + "Neither the name of the owner nor others": "bsd-3-clause",
             bsd + "All advertising materials mentioning features must say so. Neither the name of the owner nor others": "bsd-4-clause",
             "Subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2", "http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
             "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.": "zlib"}
    assert labels_of(spark, texts) == [[label] for label in texts.values()]


def test_benchmark_items_are_found_verbatim_and_paraphrased(spark):
    item = prose(40, 7)
    loose = " ".join(w for i, w in enumerate(item.split()) if i % 8)
    rows = [(1, prose(90, 8) + " " + item + " " + prose(50, 9)), (2, prose(60, 10) + " " + loose), (3, prose(200, 11)), (4, None), (5, "")]
    filler = [(100 + i, prose(100, 100 + i)) for i in range(50)]
    leaks = decontaminate.find_benchmark_passages(spark, spark.createDataFrame(rows + filler, "doc_id long, text string"),
                                                  spark.createDataFrame([(1, item), (2, prose(30, 12)), (3, None)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(1, 1), (2, 1)}


def test_copies_of_a_thousand_items_are_all_found(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(12000)]
    odds = np.cumsum(1 / np.arange(10, 12010)).tolist()

    def varied(n):
        return " ".join(rng.choices(words, cum_weights=odds, k=n))

    items = [(i, varied(rng.randint(15, 59))) for i in range(1000)]
    texts = [(i, f"{varied(rng.randint(20, 90))} {t} {varied(60)}") for i, t in items] + [(1000 + i, varied(150)) for i in range(500)]
    leaks = decontaminate.find_benchmark_passages(spark, spark.createDataFrame(texts, "doc_id long, text string").repartition(8),
                                                  spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks.collect()) == [(i, i) for i in range(1000)]


def test_copies_made_of_common_words_are_found(spark):
    def found(texts, items):
        leaks = decontaminate.find_benchmark_passages(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                                      spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
        return sorted((r["doc_id"], r["item_id"]) for r in leaks.collect())

    item, short = prose(15, 71), "to be or not to be"
    rare = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(200)]
    assert found([f"{t} {item} {t}" if i % 2 else t for i, t in enumerate(rare)], [item]) == [(i, 0) for i in range(1, 200, 2)]
    assert found([f"{rare[0]} {item} {rare[1]}", f"{short}, {rare[2]}", f"{item} {short}"], [item, short]) == [(0, 0), (1, 1), (2, 0), (2, 1)]


def test_word_weights_and_latent_space_cover_every_document(spark):
    texts = [f"{prose(20, i)}{' harbour lantern' if i % 700 == 0 else ''}" for i in range(2800)]
    parts = decontaminate.split_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5))
    index = decontaminate.build_index(parts, [(1, prose(30, 9999) + " harbour lantern", None)])
    seen = Counter(w for t in texts for w in set(t.split()))
    numbers = index.numbers(decontaminate.hashed(list(seen)))
    assert (numbers >= 0).all()
    assert np.allclose(index.weight[numbers], [np.log(2802 / (n + 1)) for n in seen.values()], atol=1e-4)

    number, expected = dict(zip(seen, numbers)), np.zeros((index.size, index.size))
    for words in map(str.split, texts):
        for at in range(0, len(words), decontaminate.STEP):
            vector = np.zeros(len(index.weight))
            np.add.at(vector, [number[w] for w in words[at:at + decontaminate.STEP]], 1)
            norm = np.sqrt((vector * index.weight ** 2).sum())
            known = (vector * index.weight)[:index.size] / norm
            expected += np.outer(known, known)
    together = decontaminate.words_together(parts, index, np.arange(index.size), np.ones(index.size), index.size)
    assert np.allclose(together, expected, rtol=1e-4, atol=1e-6)


def test_an_empty_corpus_holds_no_benchmark_items(spark, empty):
    assert decontaminate.find_benchmark_passages(spark, empty, spark.createDataFrame([(1, prose(30, 12))], "item_id long, text string")).count() == 0


def test_texts_are_split_at_everything_but_word_characters():
    texts = ["", " \n", "Don't_stop—now… ΣΑΣ. x²", "a\x1cb\x85c\u2028d\u200be😀f", "naïve café ñ٣٤ 漢字、かな", TEXTS[-1]]
    assert list(decontaminate.word_lists(texts)) == [re.findall(r"\w+", t.lower()) for t in texts]


def test_conversations_are_rebuilt_from_quotes(spark):
    rows = [(1, 1, "ann", "Hello there\nHow are you?"), (2, 2, "bob", "ann wrote:\n> How are you?\nFine"),
            (3, 3, "eve", "Hello there"), (4, 4, "ann", "> Fine\n>> How are you?\nGood"), (5, 5, "dan", None), (6, 6, "bob", "> Hello there\nHi eve")]
    got = {r["message_id"]: (r["conversation_id"], r["position"], r["parent_id"], r["text"]) for r in quoting.build_conversations(
        spark, spark.createDataFrame(rows, "message_id long, sent_at long, role string, text string")).collect()}
    assert got == {1: (1, 0, None, "Hello there\nHow are you?"), 2: (1, 1, 1, "Fine"), 4: (1, 2, 2, "Good"), 3: (3, 0, None, "Hello there"),
                   6: (3, 1, 3, "Hi eve"), 5: (5, 0, None, None)}


def test_own_lines_that_end_like_an_attribution_stay(spark):
    rows = [(1, 1, "ann", "Here is the function I wrote:\n\ndef f(): pass"), (2, 2, "bob", "Hi\nann wrote:\n\n> Here is the function I wrote:\nNice")]
    got = {r["message_id"]: (r["parent_id"], r["text"]) for r in quoting.build_conversations(
        spark, spark.createDataFrame(rows, "message_id long, sent_at long, role string, text string")).collect()}
    assert got == {1: (None, rows[0][3]), 2: (1, "Hi\n\nNice")}


def test_deeper_quotes_link_when_the_first_level_has_no_source(spark):
    rows = [(1, 1, "ann", "Shall we go?"), (2, 2, "bob", "Or stay?"), (3, 3, "eve", "> 😀\n>> Shall we go?\n>>> Or stay?\nYes"),
            (4, 4, "dan", "> Or stay?\n>> Shall we go?\n>> Shall we go?\nNo"), (5, 5, "ann", ">>> Or stay?\nWell")]
    got = {r["message_id"]: r["parent_id"] for r in quoting.build_conversations(
        spark, spark.createDataFrame(rows, "message_id long, sent_at long, role string, text string")).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: 2, 5: 2}


@pytest.mark.parametrize("module, label, least", [(toxicity.toxicity_scores, "toxic", 0.9), (quality_model.quality_scores, "quality", 0.98)])
def test_held_out_accuracy(spark, data_root, module, label, least):
    folder = os.path.join(data_root, "sf0.1")
    rows = module(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("predicted", label).collect()
    assert np.mean([r["predicted"] == r[label] for r in rows]) >= least


def test_network_gradients():
    rng = np.random.default_rng(0)
    net = toxicity.Network(5, 3)
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    x, mask, y, weights = rng.normal(size=(6, 4, 5)), rng.random((6, 4)) > 0.2, np.array([0, 1, 1, 0.0]), np.array([1, 2, 1, 0.5])
    mask[0] = True

    def loss():
        p = net.score(x, mask)
        return -(weights * (y * np.log(p) + (1 - y) * np.log(1 - p))).mean()

    for name, slope in net.gradients(x, mask, y, weights).items():
        at = tuple(rng.integers(0, n) for n in slope.shape)
        value, sides = net.p[name][at], []
        for step in (1e-4, -1e-4):
            net.p[name][at] = value + step
            sides.append(loss())
        net.p[name][at] = value
        assert abs((sides[0] - sides[1]) / 2e-4 - slope[at]) < 1e-4


def test_items_with_a_fifth_of_their_words_replaced_are_found(spark):
    rng = random.Random(11)
    items = [prose(rng.randint(25, 60), 5000 + i).split() for i in range(60)]
    texts = []
    for i, item in enumerate(items):
        changed = set(rng.sample(range(len(item)), len(item) // 5))
        body = [rng.choice(VOCABULARY) if k in changed else w for k, w in enumerate(item)]
        texts.append(f"{prose(80, 6000 + i)} {' '.join(body)} {prose(80, 7000 + i)}")
    docs = spark.createDataFrame(list(enumerate(texts)) + [(1000 + i, prose(200, 8000 + i)) for i in range(60)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_benchmark_passages(spark, docs, benchmark).collect()}
    assert len(found & {(i, i) for i in range(60)}) >= 54
    assert all(d == i for d, i in found)


def test_benchmark_search_takes_long_texts_in_small_batches(spark):
    def sized(batches):
        for batch in batches:
            assert batch["text"].str.len().sum() < 16 << 20
            yield batch

    item = prose(30, 12)
    texts = spark.range(40, numPartitions=1).selectExpr("id AS doc_id", f"concat('{item} ', repeat('word ', 200000)) AS text")
    docs = texts.mapInPandas(sized, texts.schema)
    leaks = decontaminate.find_benchmark_passages(spark, docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r["doc_id"] for r in leaks.collect()} == set(range(40))

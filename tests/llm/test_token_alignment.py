"""Links between the tokens of two vocabularies, against a brute-force version on made-up texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quayside.llm import packing, token_alignment
from quayside.llm.tokens import read_piece_model, read_vocabulary

TEXTS = [None, "", " ", "a", "Hello there, general Kenobi! It's 12345 o'clock.", "naïve façade — 東京タワー 😀😀\n\n\tdef f(x):\n    return x",
         "<s> or <|endoftext|> is plain text </s>", "Hello there, general Kenobi! It's 12345 o'clock.", "ſtrange spaces here", "a" * 3000 + " " * 300 + "b",
         "antidisestablishmentarianism " * 40, "x" + " " * 120_000 + "ỳ \r\n end ", "▁ already a piece mark"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)


def expected(texts):
    """Every pair of tokens whose byte ranges overlap, found by bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    from quayside.llm.tokens import load_tokenizer
    spelled = load_tokenizer(read_vocabulary())
    found = {}
    for i, text in enumerate(texts):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [spelled.decode_single_token_bytes(t) for t in a]
        b_bytes = [token_alignment.piece_bytes(second.id_to_piece(t)) for t in b]
        if not a or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found[i] = ([], [], [], [])
            continue
        owner_a = [k for k, raw in enumerate(a_bytes) for _ in raw]
        owner_b = [k for k, raw in enumerate(b_bytes) for _ in raw]
        links = sorted(set(zip(owner_a, owner_b)))
        groups, cut_a, cut_b = [], 0, 0
        for at in range(len(owner_a)):
            last = at + 1 == len(owner_a)
            if last or (owner_a[at] != owner_a[at + 1] and owner_b[at] != owner_b[at + 1]):
                groups.append((a[cut_a:owner_a[at] + 1], b[cut_b:owner_b[at] + 1]))
                cut_a, cut_b = owner_a[at] + 1, owner_b[at] + 1
        found[i] = (a, b, [(a[x], b[y]) for x, y in links], groups)
    count = Counter(pair for _, _, links, _ in found.values() for pair in links)
    top = defaultdict(int)
    for (_, y), n in count.items():
        top[y] = max(top[y], n)
    rows = {}
    for i, (a, b, links, groups) in found.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows[i] = (len(a), len(b), len(groups), len(links), sum(count[p] == top[p[1]] for p in links), sum(count[p] for p in links),
                   hashlib.sha256(text.encode()).hexdigest() if a else "")
    return rows


@pytest.mark.parametrize("block", [10, token_alignment.BLOCK_LINKS])
def test_links_match_brute_force(spark, docs, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block)
    got = token_alignment.align_documents(spark, docs, read_vocabulary(), read_piece_model()).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected(TEXTS)


def test_empty_table(spark, docs):
    assert token_alignment.align_documents(spark, docs.limit(0), read_vocabulary(), read_piece_model()).count() == 0


def test_texts_of_a_million_spaces_are_packed_whole(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 1_000_000 + "b<|endoftext|>" + "\n" * 60_000, " " * 1_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(spark, docs, read_vocabulary()).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r["ids"]) for r in pieces if r["doc_id"] == i)
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert ids == b"".join(t.to_bytes(4, "little") for t in want)

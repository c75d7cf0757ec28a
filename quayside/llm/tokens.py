"""The byte-level vocabulary and its tokenizer, for texts of any length."""

from __future__ import annotations

import base64
import os
import re

import tiktoken

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space as the split pattern knows it.
SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: The splitter's stack does not hold much longer runs of white space than this.
LONG_SPACE = 50_000
_LONG_RUN = re.compile(f"(?<!{SPACE}){SPACE}{{{LONG_SPACE},}}")


def load_tokenizer(vocabulary: bytes) -> tiktoken.Encoding:
    """Tokenizer from a rank file: one base64 token and its id on each line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode_plain(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of the text, in which the strings of special tokens are ordinary text.

    A long run of white space is one piece of the split, but for its last character when other text follows.  It
    is merged as such, without the splitter.
    """
    if len(text) < LONG_SPACE:
        return tokenizer.encode_ordinary(text)
    ids, start = [], 0
    for run in _LONG_RUN.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += tokenizer.encode_ordinary(text[start:run.start()]) + tokenizer._encode_single_piece(text[run.start():end])
        start = end
    return ids + tokenizer.encode_ordinary(text[start:])


def encode_marked(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of the text, in which END_OF_TEXT is the special token of that name."""
    ids = []
    for part in text.split(END_OF_TEXT):
        ids += [*encode_plain(tokenizer, part), tokenizer.n_vocab - 1]
    return ids[:-1]


def _read(folder: str | None, name: str) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return _read(folder, "byte_bpe_50k.tiktoken")


def read_piece_model(folder: str | None = None) -> bytes:
    """The model of the 32k sentence-piece vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return _read(folder, "piece_bpe_32k.model")

"""Encoding texts as token ids with a fixed byte-pair vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary's texts are cut before pairs are merged; it belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 2
# Runs of white space, as the pattern's ``\s`` means it. tiktoken fails on one of about a million characters.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
LONG_RUN = 100_000


def tokenizer_dir() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


@cache
def encoding(folder: str) -> tiktoken.Encoding:
    """The vocabulary ``byte_bpe_50k`` of ``folder``, loaded once per process.

    Its rank file gives the same ids as its ``tokenizers`` file and encodes
    several times faster.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def _slow_tokenizer(folder: str) -> Tokenizer:
    """The same vocabulary for white space of any length."""
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _text_ids(text: str, folder: str) -> list[int]:
    """A text's ids. A long run of white space, but for the last character before a word, is one piece and encoded apart."""
    ids, at = [], 0
    for run in WHITE_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
        if run.end() - run.start() >= LONG_RUN:
            end = run.end() - (run.end() < len(text))
            ids += encoding(folder).encode_ordinary(text[at:run.start()])
            ids += _slow_tokenizer(folder).encode(text[run.start():end], add_special_tokens=False).ids
            at = end
    return ids + encoding(folder).encode_ordinary(text[at:])


def document_ids(text: str | None, folder: str) -> np.ndarray:
    """A document's ids, the end mark included. Special tokens' names in a text are ordinary text; NULL is empty."""
    ids = _text_ids(text, folder) if text else []
    ids.append(END_OF_DOCUMENT)
    return np.array(ids, dtype="<u4")

"""Byte-level BPE tokenizers from files of ranked byte strings."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import regex
import tiktoken

#: How the vocabularies' makers split text into pre-tokens before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRE_TOKEN = regex.compile(SPLIT)


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """Content of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_added(name: str, folder: str | None = None) -> dict[str, int]:
    """The tokens that a tokenizer file in JSON adds to its vocabulary, such as the end-of-text mark."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def _parse(ranks: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=4)
def encoding(ranks: bytes, added: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content with the ``added`` tokens, built once per process."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=dict(added), mergeable_ranks=_parse(ranks))


@lru_cache(maxsize=4)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    """What each token stands for: all that decoding needs, at a fraction of a tokenizer's memory."""
    return {rank: token for token, rank in _parse(ranks).items()}

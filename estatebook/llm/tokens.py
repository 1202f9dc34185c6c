"""Byte-level token ids of texts."""

from __future__ import annotations

import json
from collections.abc import Callable

import tiktoken
from pyspark import Broadcast, SparkContext

#: How byte-level BPE parts a text before merging; no token crosses these borders.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary file writes for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE file in JSON form, whose ids are in the order of merging."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = json.load(f)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoder(context: SparkContext, tokenizer_file: str) -> Callable[[list[str]], list[bytes]]:
    """A function for executors: each text's ids as little-endian 32-bit numbers.

    The encoding is the value of a broadcast variable that starts out empty, so a
    process reads the file once and keeps it from task to task.
    """
    memory: Broadcast = context.broadcast({})

    def encode(texts: list[str]) -> list[bytes]:
        kept = memory.value
        if not kept:
            kept["encoding"] = read_encoding(tokenizer_file)
        return [kept["encoding"].encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() for text in texts]

    return encode

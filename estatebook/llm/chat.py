"""Conversations as training text, with a mask over what the assistant says."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, pre_tokenizers, processors

#: A turn reads ``<turn>role<says>text</turn>``.  Each marker is one token of its own.
TURN, SAYS, END = MARKERS = ("<turn>", "<says>", "</turn>")
#: A marker in a text, with any number of backslashes before its name, gets one more.
MARKER_IN_TEXT = re.compile(r"(</?\\*)(?=turn>|says>)")
ESCAPED_MARKER = re.compile(r"(</?\\*)\\(?=turn>|says>)")
TURN_PATTERN = re.compile(r"<turn>(.*?)<says>(.*?)</turn>", re.DOTALL)


def escape(text: str) -> str:
    """A text in which no marker stands; ``unescape`` gives back the original."""
    return MARKER_IN_TEXT.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED_MARKER.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> str:
    """The whole conversation as one text."""
    return "".join(f"{TURN}{escape(role)}{SAYS}{escape(text)}{END}" for role, text in turns)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in TURN_PATTERN.findall(formatted)]


def spoken_spans(formatted: str, role: str) -> np.ndarray:
    """Where the texts of a role begin and end, in order."""
    found = [m.span(2) for m in TURN_PATTERN.finditer(formatted) if unescape(m[1]) == role]
    return np.array(found, dtype=np.int64).reshape(-1, 2)


def chat_tokenizer(tokenizer_file: str) -> Tokenizer:
    """The tokenizer with the markers as tokens, and with offsets that include leading spaces."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.add_tokens([AddedToken(m, normalized=False) for m in MARKERS])
    tokenizer.encode_special_tokens = True
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def spans_under_tokens(offsets: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens inside each span, by binary search, and the characters that these tokens cover.

    Both token offsets and spans are sorted.  A token counts when it overlaps
    the span; an empty span has no token.  Returns first and end token of each
    span, and first and end character of its tokens.
    """
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    end = np.maximum(np.searchsorted(offsets[:, 0], spans[:, 1], side="left"), first)
    covered = spans.copy()
    full = end > first
    covered[full, 0], covered[full, 1] = offsets[first[full], 0], offsets[end[full] - 1, 1]
    return np.stack([first, end], axis=1), covered


def formatted_conversations(rows: DataFrame, tokenizer_file: str, learn_from: str = "assistant") -> DataFrame:
    """Format every conversation and mark the tokens to learn from.

    ``rows`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not used.  Turns are ordered by number, without a number first; turns
    with the same number are ordered by role and text, and repeated rows are
    turns of their own.  A null text or role is empty.

    Returns one row per conversation: ``conv_id``, ``formatted``, ``token_ids``,
    ``loss_tokens`` and ``loss_spans``.  The latter two list, for each text of
    the role ``learn_from``, its first and end token, and the characters of
    ``formatted`` that these tokens cover.
    """
    context = rows.sparkSession.sparkContext
    memory = context.broadcast({})

    @F.pandas_udf("formatted string, token_ids array<int>, loss_tokens array<array<long>>, loss_spans array<array<long>>")
    def form(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        kept: dict[str, Any] = memory.value
        if not kept:
            kept["tokenizer"] = chat_tokenizer(tokenizer_file)
        for batch in batches:
            out = []
            for turns in batch:
                text = render([(t["role"], t["text"]) for t in turns])
                encoded = kept["tokenizer"].encode(text, add_special_tokens=False)
                offsets = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2)
                tokens, covered = spans_under_tokens(offsets, spoken_spans(text, learn_from))
                out.append((text, encoded.ids, tokens.tolist(), covered.tolist()))
            yield pd.DataFrame(out, columns=["formatted", "token_ids", "loss_tokens", "loss_spans"])

    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return whole.select("conv_id", form(turns).alias("out")).select("conv_id", "out.*")


def read_back(conversations: DataFrame) -> DataFrame:
    """Checksums of what formatted conversations say, read from the formatted text and the mask alone."""
    from hashlib import sha256

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, marked in zip(formatted, spans):
            turns = parse(text)
            learned = "".join(unescape(text[a:b]) for a, b in marked)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            out.append((len(turns), sha256(said.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.select("conv_id", digest("formatted", "loss_spans").alias("out")).select("conv_id", "out.*")

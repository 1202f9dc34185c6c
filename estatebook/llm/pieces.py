"""SentencePiece BPE ids of texts and back, for many words at a time."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: The factor of the substring hashes, which wrap around at 64 bits.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Few hashes share so many upper bits; each first looks there for its place among the sorted ones.
SLOT_SHIFT = np.uint64(44)
NEVER = np.iinfo(np.int64).max
#: Longer words, and those with a line break, are first cut at characters that no longer piece contains.
LONG_WORD = 32
#: Texts that are encoded at a time.
BLOCK = 500
#: Characters of the words that advance together; words of about one length do.
GROUP = 1 << 19
#: Words that a process remembers at most.
MOST_WORDS = 300_000


@dataclass(frozen=True)
class Places:
    """Sorted hashes, and for given upper bits the place of the first such hash, or -1."""

    hashes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Places:
        first = np.full(1 << (64 - int(SLOT_SHIFT)), -1, dtype=np.int32)
        slots, where = np.unique(hashes >> SLOT_SHIFT, return_index=True)
        first[slots] = where
        return cls(hashes, first)

    def find(self, sought: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1; most are told by their upper bits, and only the others are compared."""
        place = self.first[sought >> SLOT_SHIFT]
        some = np.nonzero(place >= 0)
        wanted, at = sought[some], place[some]
        crowded = np.flatnonzero(self.hashes[at] < wanted)
        at[crowded] = np.minimum(np.searchsorted(self.hashes, wanted[crowded]), len(self.hashes) - 1)
        place[some] = np.where(self.hashes[at] == wanted, at, -1)
        return place


@dataclass(frozen=True)
class Pieces:
    """A BPE model's pieces as sorted tables.

    ``hashes`` finds a piece by its hash, and ``ids`` are the pieces in that
    order.  ``rank`` orders the pieces by score, the best first.  ``parts`` has
    what stands at a piece's end and at its start before its last merge: the right and the
    left of the two pieces merged, or the piece itself.  ``pairs`` finds the pairs that make a piece, and
    ``pair_ranks`` are the ranks of these pieces.  ``spelled`` has the bytes that each piece stands for.
    """

    texts: list[str]
    hashes: Places
    ids: np.ndarray
    rank: np.ndarray
    parts: tuple[np.ndarray, np.ndarray]
    pairs: Places
    pair_ranks: np.ndarray
    byte_ids: list[int]
    spelled: list[bytes]
    runs: frozenset[int]
    cut: re.Pattern
    longest: int


def pair_key(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """One number for each pair of pieces, spread over all 64 bits; the odd factor keeps different pairs apart."""
    return (left * size + right).astype(np.uint64) * BASE


def text_hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(BASE) + ord(c)) % 2**64
    return value


def read_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece BPE model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    texts = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    words = {texts[i]: i for i in plain if not (len(texts[i]) > 1 and set(texts[i]) == {SPACE})}
    rank = np.full(size, NEVER, dtype=np.int64)
    rank[sorted(words.values(), key=lambda i: -model.get_score(i))] = np.arange(len(words))
    pairs = {}
    for text, i in words.items():
        for at in range(1, len(text)):
            if text[:at] in words and text[at:] in words:
                pairs[words[text[:at]], words[text[at:]]] = i
    parts = np.stack([np.arange(size)] * 2, axis=1)
    for text, i in words.items():
        if len(text) > 1 and len(last := _last_merge(text, words, rank)) == 2:
            parts[i] = last
    hashes = np.array([text_hash(t) for t in words], dtype=np.uint64)
    order = np.argsort(hashes)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    spelled = [t.replace(SPACE, " ").encode() for t in texts]
    for byte, i in enumerate(byte_ids):
        spelled[i] = bytes([byte])
    keys = pair_key(*np.array(list(pairs), dtype=np.int64).T, size)
    by_key = np.argsort(keys)
    joining = "".join(sorted({c for t in words if len(t) > 1 for c in t}))
    return Pieces(
        texts, Places.of(hashes[order]), np.array(list(words.values()))[order], rank, (parts[:, 1].copy(), parts[:, 0].copy()), Places.of(keys[by_key]),
        rank[np.array(list(pairs.values()))][by_key], byte_ids, spelled,
        frozenset(len(texts[i]) for i in plain if set(texts[i]) == {SPACE}),
        re.compile(f"[{re.escape(joining)}]+|[^{re.escape(joining)}]"), max(map(len, words)),
    )


def _last_merge(text: str, words: dict[str, int], rank: np.ndarray) -> list[int]:
    """The last two pieces left when a piece's own text is merged from its characters."""
    parts = list(text)
    while len(parts) > 2:
        made = [(rank[words[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in words]
        if not made:
            return []
        at = min(made)[1]
        parts[at : at + 2] = ["".join(parts[at : at + 2])]
    return [words[p] for p in parts if p in words]


def stays_apart(model: Pieces, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether merging would leave each two neighbouring pieces as they are.

    Both are taken apart step by step, the later merge first.  If at any step the
    pieces at the border make a piece that ranks before the merge which follows,
    that piece would have come first, and the border would be gone.
    """
    apart = np.ones(len(left), dtype=bool)
    todo = np.flatnonzero(left >= 0)
    a, b = left[todo], right[todo]
    limit = np.full(len(todo), NEVER)
    while len(todo):
        at = model.pairs.find(pair_key(a, b, len(model.rank)))
        joined = at >= 0
        joined[joined] = model.pair_ranks[at[joined]] < limit[joined]
        apart[todo[joined]] = False
        inner_a, inner_b = model.parts[0][a], model.parts[1][b]
        rank_a, rank_b = model.rank[a], model.rank[b]
        whole_a, whole_b = inner_a == a, inner_b == b
        undo_a = ~whole_a & (whole_b | (rank_a > rank_b))
        # Of two equal merges the left one comes first.
        limit = np.where(undo_a, rank_a, rank_b + 1)
        go = np.flatnonzero(~(joined | (whole_a & whole_b)))
        a, b = np.where(undo_a, inner_a, a)[go], np.where(undo_a, b, inner_b)[go]
        todo, limit = todo[go], limit[go]
    return apart


def encode_sorted(model: Pieces, words: list[str]) -> list[bytes]:
    """The pieces of sorted words, found from left to right in all words at once.

    For every end, each piece that ends there is a candidate, the longest first,
    if it stays apart from the last piece before it.  Merging has one result, so
    the first that does is the only one, and it is stored as the way back.  What is found
    for a beginning holds for all words that begin so; these are neighbours.
    """
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    longest = int(sizes.max())
    codes = np.zeros((longest, len(words)), dtype=np.uint32)
    inside = np.arange(longest) < sizes[:, None]
    codes.T[inside] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    prefix = np.zeros((longest + 1, len(words)), dtype=np.uint64)
    last = np.full((longest + 1, len(words)), -1, dtype=np.int64)
    back = np.ones((longest + 1, len(words)), dtype=np.int64)
    power = np.array([pow(int(BASE), k, 2**64) for k in range(model.longest + 1)], dtype=np.uint64)
    differs = np.arange(len(words)) == 0
    for end in range(1, longest + 1):
        prefix[end] = prefix[end - 1] * BASE + codes[end - 1]
        differs[1:] |= (codes[end - 1, 1:] != codes[end - 1, :-1]) | (sizes[:-1] < end)
        own = np.flatnonzero(differs & (sizes >= end))
        lengths = np.arange(min(end, model.longest), 0, -1)
        place = model.hashes.find(prefix[end, own, None] - prefix[end - lengths][:, own].T * power[lengths])
        row, k = np.nonzero(place >= 0)
        found, length = model.ids[place[row, k]], lengths[k]
        before = last[end - length, own[row]]
        # A character without a piece is kept as a negative number.
        last[end, own] = -1 - codes[end - 1, own].astype(np.int64)
        at = np.flatnonzero(np.diff(row, prepend=-1))
        while len(at):
            fits = (length[at] == end) | stays_apart(model, before[at], found[at])
            done, at = at[fits], at[~fits] + 1
            last[end, own[row[done]]], back[end, own[row[done]]] = found[done], length[done]
            at = at[at < len(row)]
            at = at[row[at] == row[at - 1]]
        same = own[np.maximum(np.cumsum(differs & (sizes >= end)) - 1, 0)]
        last[end], back[end] = last[end, same], back[end, same]
    return spelled_out(model, last, back, sizes)


def spelled_out(model: Pieces, last: np.ndarray, back: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Follow every word's way back from its end; its ids are packed as 32-bit numbers."""
    ids = np.zeros((len(sizes), len(last) - 1), dtype=np.int32)
    count, end, todo = np.zeros(len(sizes), dtype=np.int64), sizes.copy(), np.arange(len(sizes))
    while len(todo):
        count[todo] += 1
        ids[todo, -count[todo]] = last[end[todo], todo]
        end[todo] -= back[end[todo], todo]
        todo = todo[end[todo] > 0]
    used = np.arange(ids.shape[1]) >= ids.shape[1] - count[:, None]
    packed, stops = ids[used].tobytes(), (4 * np.cumsum(count)).tolist()
    out = [packed[start:stop] for start, stop in zip([0, *stops], stops)]
    for i in np.flatnonzero((ids < 0).any(axis=1)).tolist():
        parts = [[x] if x >= 0 else [model.byte_ids[b] for b in chr(-1 - x).encode("utf-8", "replace")] for x in ids[i, used[i]].tolist()]
        out[i] = np.array([x for part in parts for x in part], dtype=np.int32).tobytes()
    return out


def encode_words(model: Pieces, words: Iterable[str]) -> dict[str, bytes]:
    """The packed pieces of distinct words, each with a leading space sign."""
    cuts = {w: model.cut.findall(w) for w in words if len(w) > LONG_WORD or "\n" in w}
    by_size: dict[int, list[str]] = {}
    for part in sorted({w for w in words if w not in cuts}.union(*cuts.values())):
        by_size.setdefault(max(len(part) - 1, LONG_WORD - 1).bit_length(), []).append(part)
    known = {}
    for bits, parts in by_size.items():
        step = max(GROUP >> bits, 1)
        for at in range(0, len(parts), step):
            group = parts[at : at + step]
            known.update(zip(group, encode_sorted(model, group)))
    known.update({w: b"".join([known[p] for p in parts]) for w, parts in cuts.items()})
    return known


def space_run(model: Pieces, length: int) -> bytes:
    """The packed pieces of several spaces in a row, the longest from the left."""
    sizes = []
    while length:
        size = max(r for r in model.runs if r <= length)
        sizes.append(size)
        length -= size
    return np.array([model.texts.index(SPACE * s) for s in sizes], dtype=np.int32).tobytes()


def encode(model: Pieces, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
    """The ids of whole texts; ``known`` keeps words for the next call; once it fills up, only those that several texts have."""
    split = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
    seen: set[str] = set()
    shared: set[str] = set()
    for words in split:
        shared.update(seen.intersection(words))
        seen.update(words)
    new = list(seen.difference(known))
    signed = [SPACE + w for w in new]
    known.update(zip(new, map(encode_words(model, signed).__getitem__, signed)))
    one_space = encode_words(model, [SPACE])[SPACE]
    out = []
    for words in split:
        if "" not in words:
            ids = b"".join(map(known.__getitem__, words))
        else:
            parts, spaces = [], 0
            for i, word in enumerate(words):
                free = known[word].startswith(one_space)
                spaces += free
                if word or i == len(words) - 1:
                    parts += space_run(model, spaces), known[word][free * len(one_space) :]
                    spaces = 0
            ids = b"".join(parts)
        out.append(np.frombuffer(ids, dtype=np.int32))
    if len(known) > MOST_WORDS // 2:
        full = len(known) > MOST_WORDS
        for word in new:
            if full or word not in shared:
                del known[word]
    return out


def decode(model: Pieces, ids: np.ndarray) -> str:
    """The text of ids; bytes that are no valid UTF-8 become U+FFFD."""
    return b"".join(map(model.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def piece_blocks(model: Pieces, texts: pd.Series, known: dict[str, bytes]) -> Iterator[pd.DataFrame]:
    """``ids`` and ``restored`` of texts, block by block, so a process never holds those of a whole batch."""
    for at in range(0, len(texts), BLOCK):
        block = texts.iloc[at : at + BLOCK]
        ids = encode(model, block.fillna("").tolist(), known)
        out = [(None, None) if missing else (i, decode(model, i)) for i, missing in zip(ids, block.isna())]
        yield pd.DataFrame(out, columns=["ids", "restored"])


def piece_ids(documents: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the SentencePiece ids of every text, and ``restored``, the text that they spell.

    The columns replace others of these names.  A null text has null in both,
    an empty one no ids.  The space sign U+2581 in a text comes back as a space.
    """
    memory = documents.sparkSession.sparkContext.broadcast({})

    @F.pandas_udf("ids array<int>, restored string")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept: dict[str, Any] = memory.value
        if not kept:
            kept.update(model=read_pieces(model_file), words={})
        for batch in batches:
            yield from piece_blocks(kept["model"], batch, kept["words"])

    return documents.withColumn("ids", convert(F.col(text))).withColumns(
        {"restored": F.col("ids.restored"), "ids": F.col("ids.ids")}
    )

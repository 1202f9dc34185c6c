"""Grouping words that are spelled almost alike.

A word's one-letter edits are written out and looked up in Bloom filters of the
vocabulary, one for each word length, which every executor holds.  Only edits
that the filters can't rule out are joined with the vocabulary itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatebook.llm.tables import settled

#: The factor of the hashes, which wrap around at 64 bits.
BASE = 0x9E3779B97F4A7C15
#: A filter's memory for one word; a filter consists of blocks of 64 bits.
BITS_PER_WORD = 32
#: All filters together have at most about so many blocks.  A larger vocabulary gets
#: denser filters, which let more edits through to the join and change no result.
MOST_BLOCKS = 1 << 23
#: Words of at least this length share one filter.
LONG = 64
#: Edits that are looked up at a time, and words in one task.
EDITS_AT_ONCE = 1 << 21
WORDS_PER_TASK = 20_000


def vocabulary(words: DataFrame, min_length: int = 6, min_count: int = 5, word: str = "word") -> DataFrame:
    """``word`` and ``n`` of all words that are long and frequent enough.

    ``words`` has one row per occurrence; a null is no word.
    """
    chosen = words.select(F.col(word).alias("word")).where(F.length("word") >= min_length)
    return chosen.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_codes(words: list[str]) -> np.ndarray:
    """The code points of words of one length, one word to a row."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(words), -1)


def powers(size: int) -> np.ndarray:
    """``BASE`` to the power of 0 to ``size`` - 1."""
    return np.concatenate([np.ones(1, np.uint64), np.full(size - 1, BASE, np.uint64)]).cumprod(dtype=np.uint64)


def hashes(codes: np.ndarray) -> np.ndarray:
    """A polynomial hash of every row, so that an edit's hash follows from its word's."""
    return (codes.astype(np.uint64) * powers(codes.shape[1])).sum(axis=1, dtype=np.uint64)


def places(values: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in a filter of ``blocks`` (a power of two), and its four bits there."""
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    bits = np.zeros(len(mixed), dtype=np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return (mixed >> np.uint64(24)) & np.uint64(blocks - 1), bits


def shard_sizes(counts: dict[int, int]) -> dict[int, int]:
    """The number of blocks in the filter of each word length, a power of two."""
    wanted = {k: n * BITS_PER_WORD // 64 for k, n in counts.items()}
    room = min(1.0, MOST_BLOCKS / 2 / max(1, sum(wanted.values())))
    return {k: 1 << max(16 if k == LONG else 10, int(n * room).bit_length()) for k, n in wanted.items()}


def word_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """The Bloom filters of a vocabulary by word length.

    Tasks combine the bits of each block; only the blocks come to the driver,
    and their number is bounded by ``MOST_BLOCKS``.
    """
    shard = F.least(F.length("word"), F.lit(LONG))
    counts = {r.shard: r.n for r in words.groupBy(shard.alias("shard")).agg(F.count("*").alias("n")).collect()}
    sizes = shard_sizes(counts)

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["word"].str.len()):
                shard = min(length, LONG)
                block, mask = places(hashes(letter_codes(part["word"].tolist())), sizes[shard])
                yield pd.DataFrame({"shard": shard, "block": block.astype(np.int64), "bits": mask.view(np.int64)})

    blocks = words.select("word").mapInPandas(bits, "shard int, block long, bits long").groupBy("shard", "block").agg(F.bit_or("bits").alias("bits"))
    filters = {k: np.zeros(n, dtype=np.uint64) for k, n in sizes.items()}
    for shard, part in blocks.toPandas().groupby("shard"):
        filters[shard][part["block"].to_numpy()] = part["bits"].to_numpy().view(np.uint64)
    return filters


def possible_edits(words: list[str], letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Edits of words of one length that the filters don't rule out: the words' positions and the edits.

    An edit drops a letter or puts a later one of ``letters`` in its place.  The
    other direction of each difference is found from the other word.
    """
    length = len(words[0])
    power = powers(length)

    def known(values: np.ndarray, size: int) -> np.ndarray:
        bits = filters.get(min(size, LONG))
        if bits is None:
            return np.zeros(len(values), dtype=bool)
        block, mask = places(values, len(bits))
        return bits[block] & mask == mask

    def spelled(codes: np.ndarray) -> list[str]:
        size, text = codes.shape[1], codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        return [text[i : i + size] for i in range(0, len(text), size)]

    step = max(1, EDITS_AT_ONCE // (length * len(letters)))
    for first in range(0, len(words), step):
        codes = letter_codes(words[first : first + step])
        terms = codes.astype(np.uint64) * power
        whole = terms.sum(axis=1, dtype=np.uint64)
        if length > 1:
            before = terms.cumsum(axis=1, dtype=np.uint64)
            after = np.zeros_like(terms)
            after[:, :-1] = (codes[:, :0:-1].astype(np.uint64) * power[length - 2 :: -1]).cumsum(axis=1, dtype=np.uint64)[:, ::-1]
            new = np.ones(codes.shape, dtype=bool)
            new[:, 1:] = codes[:, 1:] != codes[:, :-1]
            row, at = np.nonzero(new)
            hit = known((before - terms + after)[row, at], length - 1)
            row, at = row[hit], at[hit]
            if len(row):
                rest = np.arange(length - 1) + (np.arange(length - 1) >= at[:, None])
                yield first + row, spelled(codes[row[:, None], rest])
        row, at, k = np.nonzero(letters > codes[:, :, None])
        hit = known(whole[row] + (letters[k] - codes[row, at]).astype(np.uint64) * power[at], length)
        row, at, k = row[hit], at[hit], k[hit]
        if len(row):
            edits = codes[row]
            edits[np.arange(len(row)), at] = letters[k]
            yield first + row, spelled(edits)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of a vocabulary's words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct ``word`` and their counts ``n``.  Returns ``word``,
    ``n``, ``near`` and ``near_n``, each pair in both directions.  The work grows
    with the number of different letters; a letter is any code point.
    """
    letters = np.array(sorted(ord(r.letter) for r in words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().collect()), dtype=np.uint32)
    spark = words.sparkSession
    filters = spark.sparkContext.broadcast(word_filters(words))

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["word"].str.len()):
                for at, found in possible_edits(part["word"].tolist(), letters, filters.value):
                    yield part.iloc[at].assign(near=found)

    tasks = words.count() // WORDS_PER_TASK + 1
    found = words.select("word", "n").repartition(tasks, "word").mapInPandas(edits, "word string, n long, near string")
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    pair = lambda *names: F.struct(*(F.col(c).alias(k) for c, k in zip(names, ("word", "n", "near", "near_n"))))
    return pairs.select(F.inline(F.array(pair("word", "n", "near", "near_n"), pair("near", "near_n", "word", "n"))))


def followed(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one, as ``root``.

    Every round doubles the steps that a row has gone.  Forms must lead to ever more
    frequent words, so there is an end.
    """
    roots = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        gone = settled(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = gone.drop("moved")
        if gone.where("moved").isEmpty():
            return roots


def spelling_groups(words: DataFrame, dominance: int = 5) -> DataFrame:
    """The usual spelling of every word.

    ``words`` has distinct ``word`` and their counts ``n``, as ``vocabulary``
    returns them; other columns are not used.  A word's ``form`` is its most
    frequent near word (of several the first in code-point order), if that is at
    least ``dominance`` times as frequent as the word itself.  ``root`` is where
    forms lead in the end; a word without a form is its own root.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (how many near words
    it has) and ``form_n``, the form's count.  An empty vocabulary gives no rows.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more, so that forms lead to more frequent words")
    words = settled(words.select("word", "n"))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    usual = -F.col("first.less") >= dominance * F.col("n")
    found = settled(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("first.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("first.less")).alias("form_n"),
    ))
    roots = followed(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""The probability of texts under a language model of subword pieces.

A word can be put together from a vocabulary's pieces in many ways.  The model
adds up the probabilities of all of them, so a word is as likely as its whole
lattice of segmentations, not just as its best one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.llm.tables import few_rows_at_a_time, stored
from estatebook.llm.words import lower_ascii, spaced_words

SPACE = "▁"
#: The factor of the substring hashes, which wrap around at 64 bits.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: A vocabulary's pieces are found by the upper 20 bits of their mixed hashes.
SLOT_BITS = 20
#: Characters that are scored at a time, and words in one task.
CHARACTERS_AT_ONCE = 1 << 15
WORDS_PER_TASK = 50_000
#: Words that make up at least one in so many of all words are scored without a join.
#: There can't be more than this number of them.
FREQUENT = 100_000
#: Longer words are never sent to all executors.
LONGEST_SENT = 100
#: What the pieces' order in the vocabulary counts, in words of training text.
PRIOR_WORDS = 10_000


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary's pieces by their ``hashes``, and the natural logarithms of their probabilities.

    ``slots`` has the place of a piece with each slot, and ``following`` the place of
    the next piece with the same one; -1 is none.  ``bytes`` holds the pieces that
    spell a character without a piece of its own.
    """

    hashes: np.ndarray
    ids: np.ndarray
    slots: np.ndarray
    following: np.ndarray
    bytes: np.ndarray
    longest: int
    prior: np.ndarray
    log_p: np.ndarray
    log_end: float


def text_hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(BASE) + ord(c)) % 2**64
    return value


def slots_of(hashes: np.ndarray) -> np.ndarray:
    """The slots of hashes.  Those of short pieces are small numbers, so all are mixed first."""
    return hashes * BASE >> np.uint64(64 - SLOT_BITS)


def read_model(model_file: str) -> PieceModel:
    """The pieces of a SentencePiece file, as likely as their scores say.

    A file with merge ranks for scores has no probabilities; there a piece is as
    likely as one over its rank, and training texts tell the rest.
    """
    file = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = file.vocab_size()
    texts = {i: file.id_to_piece(i) for i in range(size) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i))}
    scores = np.array([file.get_score(i) for i in texts])
    ranked = (scores == np.round(scores)).all()
    prior = np.zeros(size)
    prior[list(texts)] = 1 / (10 + scores.max() - scores) if ranked else np.exp(scores)
    byte_ids = np.array([file.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    prior[byte_ids] = prior[list(texts)].min()
    prior /= prior.sum()
    hashes = np.array([text_hash(t) for t in texts.values()], dtype=np.uint64)
    slots, following = np.full(1 << SLOT_BITS, -1, dtype=np.int32), np.full(len(hashes), -1, dtype=np.int32)
    for i, slot in enumerate(slots_of(hashes).tolist()):
        following[i], slots[slot] = slots[slot], i
    model = PieceModel(hashes, np.array(list(texts)), slots, following, byte_ids, max(map(len, texts.values())), prior, prior, 0.0)
    return with_counts(model, np.zeros(size), 0)


def with_counts(model: PieceModel, counts: np.ndarray, texts: int) -> PieceModel:
    """The model after ``texts`` training texts, in which each piece is expected ``counts`` times.

    The prior keeps pieces possible that the texts don't use.  Every text has one end.
    """
    total = counts.sum() + PRIOR_WORDS + texts + 1
    with np.errstate(divide="ignore"):
        log_p = np.log((counts + PRIOR_WORDS * model.prior) / total)
    return replace(model, log_p=log_p, log_end=math.log((texts + 1) / total))


@dataclass(frozen=True)
class Lattices:
    """All ways to put some words together from pieces.

    Each row of ``edges`` is a piece in a word: its word, its first character, its
    length and its id.  ``scores[k - 1, w, i]`` is the logarithm of the probability of the k
    characters from character i of word w on as one piece.  ``spelled`` names the
    characters that are written as bytes, and ``forward[w, i]`` is the logarithm of the
    probability of the first i characters in all ways together.
    """

    lengths: np.ndarray
    edges: np.ndarray
    scores: np.ndarray
    spelled: dict[int, tuple[np.ndarray, np.ndarray]]
    forward: np.ndarray

    @property
    def total(self) -> np.ndarray:
        return self.forward[np.arange(len(self.lengths)), self.lengths]


def log_sum(values: np.ndarray) -> np.ndarray:
    """The logarithm of the sum over the first axis of numbers given by their logarithms."""
    most = values.max(axis=0)
    most[most == -np.inf] = 0
    with np.errstate(divide="ignore"):
        return most + np.log(np.exp(values - most).sum(axis=0))


def lattices(model: PieceModel, words: list[str]) -> Lattices:
    """The lattices of words of similar length, each with a space before it."""
    lengths = np.array([len(w) + 1 for w in words])
    size = lengths.max()
    text = "".join((SPACE + w).ljust(size, "\0") for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(-1, size).astype(np.uint64)
    prefix = np.zeros((len(words), size + 1), dtype=np.uint64)
    for i in range(size):
        prefix[:, i + 1] = prefix[:, i] * BASE + codes[:, i]
    longest = min(model.longest, size)
    scores = np.full((longest, len(words), size), -np.inf)
    edges = []
    for k in range(1, longest + 1):
        sought = prefix[:, k:] - prefix[:, : size - k + 1] * np.uint64(pow(int(BASE), k, 2**64))
        at = model.slots[slots_of(sought)]
        word, start = np.nonzero(at >= 0)
        sought, at = sought[word, start], at[word, start]
        while (other := (at >= 0) & (model.hashes[at] != sought)).any():
            at[other] = model.following[at[other]]
        hit = at >= 0
        word, start, piece = word[hit], start[hit], model.ids[at[hit]]
        scores[k - 1, word, start] = model.log_p[piece]
        edges.append(np.stack([word, start, np.full(len(word), k), piece]))
    spelled = {}
    word, start = np.nonzero(scores[0] == -np.inf)
    for code in np.unique(codes[word, start]).tolist():
        chosen = codes[word, start] == code
        ids = model.bytes[list(chr(code).encode("utf-8", "surrogatepass"))]
        spelled[code] = word[chosen], start[chosen]
        scores[0, word[chosen], start[chosen]] = model.log_p[ids].sum()
    forward = np.zeros((len(words), size + 1))
    for end in range(1, size + 1):
        k = np.arange(1, min(longest, end) + 1)
        forward[:, end] = log_sum(forward[:, end - k].T + scores[k - 1, :, end - k])
    return Lattices(lengths, np.concatenate(edges, axis=1), scores, spelled, forward)


def expected_counts(model: PieceModel, found: Lattices, times: np.ndarray) -> np.ndarray:
    """How often each piece is used in all the words, each of which occurs ``times``.

    Every segmentation counts by its share of the word's probability.
    """
    longest, n, size = found.scores.shape
    backward = np.full((n, size + 1), -np.inf)
    backward[np.arange(n), found.lengths] = 0
    for start in range(size - 1, -1, -1):
        k = np.arange(1, min(longest, size - start) + 1)
        inside = start < found.lengths
        backward[inside, start] = log_sum(found.scores[k - 1, :, start] + backward[:, start + k].T)[inside]

    def used(word: np.ndarray, start: np.ndarray, k: np.ndarray | int) -> np.ndarray:
        share = found.forward[word, start] + found.scores[k - 1, word, start] + backward[word, start + k]
        return np.exp(share - found.total[word]) * times[word]

    word, start, k, piece = found.edges
    counts = np.bincount(piece, used(word, start, k), len(model.prior))
    for code, (word, start) in found.spelled.items():
        np.add.at(counts, model.bytes[list(chr(code).encode("utf-8", "surrogatepass"))], used(word, start, 1).sum())
    return counts


def in_blocks(words: pd.Series) -> Iterator[np.ndarray]:
    """The positions of words in blocks of similar length and bounded size."""
    lengths = words.str.len().to_numpy()
    order = np.argsort(lengths, kind="stable")[::-1]
    while len(order):
        block = order[: max(1, CHARACTERS_AT_ONCE // (int(lengths[order[0]]) + 1))]
        order = order[len(block) :]
        yield block


def word_counts(documents: DataFrame, learned: Column, text: str = "text") -> DataFrame:
    """``word``, ``n`` and ``n_learned`` of all words: how often texts have them, and those to learn from."""
    words = documents.select(learned.alias("learned"), F.explode(spaced_words(F.col(text))).alias("word"))
    return words.groupBy(lower_ascii(F.col("word")).alias("word")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("learned"), True)).alias("n_learned")
    )


def fit(model: PieceModel, words: DataFrame, texts: int, rounds: int = 3) -> PieceModel:
    """Learn how likely each piece is, by expectation maximisation over the distinct words.

    ``words`` has ``word`` and ``n_learned``.  Each round counts the pieces of all
    segmentations, weighted by what the round before it learned.
    """
    spark = words.sparkSession
    learned = words.where("n_learned > 0").select("word", "n_learned")
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(model)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros(len(sent.value.prior))
            for batch in batches:
                for block in in_blocks(batch["word"]):
                    found = lattices(sent.value, batch["word"].iloc[block].tolist())
                    counts += expected_counts(sent.value, found, batch["n_learned"].to_numpy()[block])
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"piece": used, "n": counts[used]})

        counts = np.zeros(len(model.prior))
        for row in learned.mapInPandas(count, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            counts[row.piece] = row.n
        model = with_counts(model, counts, texts)
    return model


def word_scores(model: PieceModel, words: DataFrame) -> DataFrame:
    """Add ``score``, the log10 probability of each ``word``."""
    sent = words.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = np.zeros(len(batch))
            for block in in_blocks(batch):
                out[block] = lattices(sent.value, batch.iloc[block].tolist()).total / math.log(10)
            yield pd.Series(out)

    return words.withColumn("score", score("word"))


def scored(documents: DataFrame, learned: Column, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model that learns from the documents for which ``learned`` is true.

    A text is its words between white space, A-Z in lower case, and one end.
    Null and blank texts have only the end.  Without training texts the
    vocabulary's own order of pieces decides.

    Returns for every input row ``doc_id``, ``learned``, ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``train_tokens`` (all tokens learned from),
    ``base_score`` (log10 probability with whole words, each counted half a time more) and ``score``
    (log10 probability over all segmentations into the file's pieces).

    Frequent words are scored where the texts are.  Only rare ones are joined with the
    table of words, so no word's rows crowd one task.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    texts = rows.where("learned").count()
    counts = stored(word_counts(rows, F.col("learned")))
    size = counts.agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.sum("n_learned").alias("n_learned"),
                      F.count(F.when(F.col("n_learned") > 0, True)).alias("known")).first()
    counts = counts.repartition(size.words // WORDS_PER_TASK + 1, "word")
    train_tokens, distinct = (size.n_learned or 0) + texts, size.known + (texts > 0)
    model = fit(read_model(model_file), counts, texts)
    base = lambda n: F.log10((n + 0.5) / (train_tokens + 0.5 * (distinct + 1)))
    words = stored(word_scores(model, counts).select("word", "n", (F.col("n_learned") > 0).alias("known"), base(F.col("n_learned")).alias("base"), "score"))
    frequent = words.where((F.col("n") * FREQUENT >= F.lit(size.n or 0)) & (F.length("word") <= LONGEST_SENT)).toPandas()
    table = spark.sparkContext.broadcast((
        {w.encode("utf-8", "surrogatepass"): i for i, w in enumerate(frequent["word"])},
        frequent[["known", "base", "score"]].to_numpy(dtype=np.float64),
    ))

    @F.pandas_udf("n_words long, n_known long, base double, score double, rare string, times array<int>")
    def sums(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places, values = table.value
        for batch in batches:
            out = []
            for content in batch:
                found = Counter((content or "").encode("utf-8", "surrogatepass").lower().split())
                at = np.fromiter(map(places.get, found, [-1] * len(found)), np.int64, len(found))
                times = np.fromiter(found.values(), np.int64, len(found))
                known, base, score = times[at >= 0] @ values[at[at >= 0]]
                rare = b" ".join([w for w, i in zip(found, at.tolist()) if i < 0]).decode("utf-8", "surrogatepass")
                out.append((int(times.sum()), int(known), base, score, rare, times[at < 0]))
            yield pd.DataFrame(out, columns=["n_words", "n_known", "base", "score", "rare", "times"])

    with few_rows_at_a_time(spark):
        parts = stored(
            rows.select("doc_id", "learned", F.monotonically_increasing_id().alias("row"), sums("text").alias("sums"))
            .select("doc_id", "learned", "row", "sums.*")
        )
    listed = F.arrays_zip(F.split("rare", " ").alias("word"), F.col("times").alias("times"))
    rare = parts.where("rare != ''").select("row", F.inline(listed).alias("word", "times")).join(words.drop("n"), "word").groupBy("row").agg(
        F.sum(F.col("known").cast("long") * F.col("times")).alias("n_known"),
        F.sum(F.col("base") * F.col("times")).alias("base"), F.sum(F.col("score") * F.col("times")).alias("score"),
    )
    added = lambda name: parts[name] + F.coalesce(rare[name], F.lit(0))
    return parts.join(rare, "row", "left").select(
        "doc_id", "learned", (F.col("n_words") + 1).alias("n_tokens"), (added("n_known") + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), (added("base") + base(F.lit(texts))).alias("base_score"),
        (added("score") + model.log_end / math.log(10)).alias("score"),
    )

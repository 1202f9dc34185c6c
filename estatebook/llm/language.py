"""Language identification by cross-parsing: the language whose text explains a document in the fewest phrases."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"

#: Symbols of a suffix automaton: padding, a break between words, any other letter, then the frequent letters.
PAD, BREAK, OTHER = 0, 1, 2
#: Characters of a text that are parsed side by side; a phrase ends where a piece does.
PIECE = 256
#: Characters of the texts that are parsed at a time.
BLOCK = 250_000
#: Characters that are learned from in each language.
SAMPLE = 20_000


@dataclass(frozen=True)
class Parser:
    """One automaton per language, joined into one table of steps.

    ``steps[state * width + symbol]`` is twice the next state's row, plus one
    where a phrase ends before the symbol.  ``costs`` is what a phrase of each
    language costs, against one from a sample of full length.
    """

    languages: list[str]
    symbols: np.ndarray
    width: int
    roots: np.ndarray
    steps: np.ndarray
    costs: np.ndarray


def training_texts(documents: DataFrame, usable: Column, sample_size: int = 64, lang: str = "lang", text: str = "text",
                   doc_id: str = "doc_id", chars_per_language: int = SAMPLE) -> dict[str, str]:
    """The openings of ``sample_size`` labelled texts of each language, picked by a hash of their ids.

    All are cut to the length at which they have ``chars_per_language``
    characters together, so that each text counts and no long one fills the
    sample.  What stands between words is one space and counts as one character.
    """
    labelled = documents.where(usable & F.col(lang).isNotNull() & F.col(text).isNotNull())
    first = Window.partitionBy("label").orderBy("h", "id")
    picked = (
        labelled.select(F.col(lang).alias("label"), F.col(doc_id).alias("id"), F.xxhash64(doc_id).alias("h"))
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_size).select("label", "id")
    )
    words = F.substring(F.regexp_replace("words", r"[^\p{L}]+", " "), 1, chars_per_language)
    openings = labelled.select(F.col(lang).alias("label"), F.col(doc_id).alias("id"), F.col(text).alias("words")).join(
        F.broadcast(picked), ["label", "id"], "left_semi"
    ).groupBy("label", "id").agg(F.min(words).alias("words"))
    # From the shortest on, each text leaves an equal share of the rest to all that follow; the largest share fits.
    by_length = Window.partitionBy("label").orderBy("length", "id")
    before = F.coalesce(F.sum("length").over(by_length.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    following = F.count("*").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    share = F.ceil((chars_per_language - before) / following)
    rows = (
        openings.withColumn("length", F.length("words")).withColumn("share", share)
        .withColumn("share", F.max("share").over(Window.partitionBy("label")).cast("int"))
        .select("label", "id", F.expr("substring(words, 1, share)").alias("words")).orderBy("label", "id").collect()
    )
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row.label, []).append(row.words)
    return {label: "\n".join(parts) for label, parts in texts.items()}


def suffix_automaton(sequence: list[int], width: int) -> np.ndarray:
    """The transitions of the smallest automaton that spells every substring; -1: none."""
    limit = 2 * len(sequence) + 2
    go = np.full((limit, width), -1, dtype=np.int32)
    link, length = [-1] * limit, [0] * limit
    last, size = 0, 1
    for symbol in sequence:
        new, size = size, size + 1
        length[new] = length[last] + 1
        state = last
        while state >= 0 and go[state, symbol] < 0:
            go[state, symbol] = new
            state = link[state]
        if state < 0:
            link[new] = 0
        else:
            target = int(go[state, symbol])
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy, size = size, size + 1
                go[copy] = go[target]
                length[copy], link[copy] = length[state] + 1, link[target]
                link[target] = link[new] = copy
                while state >= 0 and go[state, symbol] == target:
                    go[state, symbol] = copy
                    state = link[state]
        last = new
    return go[:size]


def fit(texts: dict[str, str], chars_per_language: int = SAMPLE, letters: int = 61) -> Parser:
    """Build an automaton from the first ``chars_per_language`` symbols of each language's sample.

    A longer sample explains any text in fewer phrases.  So that no language
    wins by having more text, a phrase costs the bits that name its place in
    the sample and its length: fewer where the sample is shorter.  A sample
    without a letter teaches nothing and is left out.
    """
    texts = {label: t for label, t in texts.items() if any(map(str.isalpha, t))}
    frequent = [c for c, _ in Counter(c for t in texts.values() for c in t.lower() if c.isalpha()).most_common(letters)]
    symbols = np.full(0x110000, BREAK, dtype=np.uint8)
    symbols[[i for i in range(0x110000) if chr(i).isalpha()]] = OTHER
    symbols[[ord(c) for c in frequent]] = np.arange(3, 3 + len(frequent))
    width, languages = 3 + len(frequent), sorted(texts)
    samples = [_symbols([texts[k]], symbols)[0][:chars_per_language] for k in languages]
    bits = np.log2([chars_per_language, *map(len, samples)]) + np.log2(PIECE)
    steps, roots, offset = [], [], 0
    for sample in samples:
        go = suffix_automaton(sample.tolist(), width)
        rows = np.arange(len(go), dtype=np.int64)[:, None]
        restart = np.where(go[0] < 0, 0, go[0])
        ends = go < 0
        following = np.where(ends, restart[None, :], go) + offset
        following[:, PAD], ends[:, PAD] = rows[:, 0] + offset, False
        steps.append((following * width * 2 + ends).astype(np.int32).ravel())
        roots.append(offset * width)
        offset += len(go)
    return Parser(languages, symbols, width, np.array(roots, dtype=np.int32),
                  np.concatenate(steps) if steps else np.zeros(0, np.int32), bits[1:] / bits[0])


def _symbols(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' symbols in one row, with one break between words, and each text's length."""
    joined = "\x00".join(t.lower() for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    out = table[codes]
    doc = np.cumsum(codes == 0) if "\x00" in joined else np.zeros(len(codes), dtype=np.int64)
    keep = np.ones(len(out), dtype=bool)
    keep[1:] = (out[1:] != BREAK) | (out[:-1] != BREAK)
    keep &= codes != 0
    return out[keep], np.bincount(doc[keep], minlength=len(texts))


def phrases(parser: Parser, texts: list[str]) -> np.ndarray:
    """Phrases of every text in every language, for about as many characters as a processor's cache holds."""
    return _parsed(parser, texts)[0]


def _parsed(parser: Parser, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of every text in every language, those with each piece in its best language, and each text's symbols."""
    texts = [t.replace("\x00", " ") for t in texts]
    row, lengths = _symbols(texts, parser.symbols)
    pieces = -(-lengths // PIECE)
    first = np.cumsum(pieces) - pieces
    board = np.zeros((int(pieces.sum()), PIECE), dtype=np.uint8)
    at = np.arange(len(row)) + np.repeat(first * PIECE - (np.cumsum(lengths) - lengths), lengths)
    board.ravel()[at] = row
    state = np.repeat(parser.roots[:, None], len(board), axis=1)
    ended, step, ends = np.ones_like(state), np.empty_like(state), np.empty_like(state)
    for column in board.T.astype(np.int32):
        np.add(state, column, out=state)
        np.take(parser.steps, state, out=step, mode="clip")
        np.bitwise_and(step, 1, out=ends)
        np.add(ended, ends, out=ended)
        np.right_shift(step, 1, out=state)
    owner = np.repeat(np.arange(len(texts)), pieces)
    *counts, least = (np.bincount(owner, weights=row, minlength=len(texts)) for row in (*ended, ended.min(axis=0)))
    return np.array(counts), least, lengths


def identify(documents: DataFrame, parser: Parser, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, ``n_symbols`` and ``phrase_length`` to every document; they replace columns of these names.

    A text is parsed from left to right into the longest phrases that a
    language's sample contains; the language whose phrases cost the least wins,
    ties go to the first by name.  With samples of one length that is the one
    with the fewest phrases.  ``score`` is the share of the cost that the winner
    saves against the runner-up (0: a tie; 1: there is only one language).  A null text, one without a letter, and any text when
    there is no labelled language get ``und`` and the score 0.

    ``n_symbols`` counts letters and the breaks between words, and
    ``phrase_length`` is how many of them a phrase has on average, with each
    stretch of the text in the language that explains it best (null for
    ``und``).  Text in a language that was never learned has short phrases; text that mixes learned ones has not.
    """
    @F.pandas_udf("lang_pred string, score double, n_symbols long, phrase_length double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*parser.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.fillna("").tolist()
            best, score = np.full(len(texts), len(parser.languages)), np.zeros(len(texts))
            symbols, length = np.zeros(len(texts), dtype=np.int64), np.full(len(texts), None, dtype=object)
            spoken = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
            if parser.languages and spoken.any():
                chosen = [t for t, s in zip(texts, spoken) if s]
                group = np.cumsum([len(t) for t in chosen]) // BLOCK
                cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(chosen)]
                parsed = [_parsed(parser, chosen[a:b]) for a, b in zip(cuts, cuts[1:])]
                least, symbols[spoken] = (np.concatenate([p[i] for p in parsed]) for i in (1, 2))
                counts = np.hstack([p[0] for p in parsed]) * parser.costs[:, None]
                best[spoken] = counts.argmin(axis=0)
                ranked = np.sort(counts, axis=0)
                score[spoken] = 1 - ranked[0] / ranked[1] if len(ranked) > 1 else 1.0
                length[spoken] = symbols[spoken] / least
            yield pd.DataFrame({"lang_pred": names[best], "score": score, "n_symbols": symbols, "phrase_length": length.astype(float)})

    # Spark runs a deterministic function once more for every filter on its result.
    found = predict.asNondeterministic()(F.col(text))
    return documents.withColumn("lang_pred", found).withColumns(
        {c: F.col(f"lang_pred.{c}") for c in ("score", "n_symbols", "phrase_length", "lang_pred")}
    )

"""Token counts of documents that stay right under edits without counting whole documents again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatebook.llm.tokens import SPLIT, read_encoding

#: Words that a process remembers at most; it counts all others each time.
MOST_WORDS = 80_000
#: Pre-tokens that a leaf starts with.
LEAF = 64
#: A pre-token's border depends on at most so many characters after it.
CONTEXT = 2
PRE_TOKENS = regex.compile(SPLIT)

Counter = Callable[[str], int]


def counter(context: SparkContext, tokenizer_file: str) -> Counter:
    """A function for executors: the tokens of one pre-token.  Each process remembers its words."""
    memory = context.broadcast({})

    def count(word: str) -> int:
        kept = memory.value
        if not kept:
            kept.update(encoding=read_encoding(tokenizer_file), words={})
        known = kept["words"].get(word)
        if known is None:
            known = len(kept["encoding"].encode_ordinary(word))
            if len(kept["words"]) < MOST_WORDS:
                kept["words"][word] = known
        return known

    return count


def build(text: str, count: Counter) -> np.ndarray:
    """The segment tree of a text: one row of characters and tokens per node.

    Row 1 is the root, rows 2i and 2i + 1 lie below row i, and the second half
    of the rows are the leaves, each with the next pre-tokens of the text.
    """
    words = PRE_TOKENS.findall(text)
    sums = np.array([(len(w), count(w)) for w in words], dtype=np.int64).reshape(-1, 2)
    leaves = np.add.reduceat(sums, np.arange(0, len(sums), LEAF)) if len(sums) else sums
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros((2 * width, 2), dtype=np.int64)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        width //= 2
        tree[width : 2 * width] = tree[2 * width : 4 * width].reshape(width, 2, 2).sum(axis=1)
    return tree


def leaf_at(tree: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf that holds a character, and where it begins; the last leaf holds the text's end."""
    node, start = 1, 0
    while 2 * node < len(tree):
        node *= 2
        if position >= start + tree[node, 0]:
            start += int(tree[node, 0])
            node += 1
    return node, start


def edit(tree: np.ndarray, text: str, start: int, end: int, new: str, count: Counter) -> tuple[str, int]:
    """Replace ``text[start:end]`` and update the tree in place; returns the text and the characters counted anew.

    Counting begins at the leaf that holds the context before the edit.  It ends
    where a pre-token begins at the old beginning of a leaf behind the edit: all
    pre-tokens from there on depend only on text that has not changed.
    """
    start, end = max(0, min(start, len(text))), max(0, min(end, len(text)))
    end = max(start, end)
    edited = text[:start] + new + text[end:]
    shift = len(edited) - len(text)
    leaf, begin = leaf_at(tree, max(0, start - CONTEXT))
    after, border = leaf, begin + int(tree[leaf, 0])
    chars = tokens = 0
    for word in PRE_TOKENS.finditer(edited, begin):
        while after + 1 < len(tree) and (border < end or border + shift < word.start()):
            after += 1
            border += int(tree[after, 0])
        if border >= end and word.start() == border + shift and word.start() > begin:
            break
        chars += word.end() - word.start()
        tokens += count(word[0])
    else:
        after = len(tree) - 1
    tree[leaf : after + 1] = 0
    tree[leaf] = chars, tokens
    low, high = leaf, after
    while low > 1:
        low, high = low // 2, high // 2
        tree[low : high + 1] = tree[2 * low : 2 * high + 2].reshape(-1, 2, 2).sum(axis=1)
    return edited, chars


def with_trees(documents: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_tree`` to every document: the flat segment tree of its token counts.  A null text counts as empty."""
    count = counter(documents.sparkSession.sparkContext, tokenizer_file)

    @F.pandas_udf("array<long>")
    def grow(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([build(t or "", count).ravel() for t in batch], dtype=object)

    return documents.withColumn("token_tree", grow(F.col(text)))


def edited(documents: DataFrame, edits: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply edits to documents and to their trees.

    ``documents`` holds ``doc_id``, ``text`` and ``token_tree``.  ``edits`` holds
    ``doc_id``, ``step``, ``start``, ``end`` and ``replacement``: the characters
    from ``start`` to before ``end`` are replaced.  A document's edits are done
    by ``step``, each on the result of the one before; places outside the text
    mean its end, and a null replacement is empty.  Edits without a document or
    with a null place have no effect.

    Returns one row per document: ``doc_id``, ``text``, ``token_tree``,
    ``tokens_before``, ``n_tokens`` and ``counted_chars``, the characters that
    had to be counted anew.
    """
    count = counter(documents.sparkSession.sparkContext, tokenizer_file)

    @F.pandas_udf("text string, token_tree array<long>, tokens_before long, n_tokens long, counted_chars long")
    def change(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, trees, steps in batches:
            out = []
            for text, flat, todo in zip(texts, trees, steps):
                tree, text, counted = np.array(flat).reshape(-1, 2), text or "", 0
                before = int(tree[1, 1])
                for step in () if todo is None else todo:
                    text, chars = edit(tree, text, step["start"], step["end"], step["replacement"] or "", count)
                    counted += chars
                out.append((text, tree.ravel(), before, int(tree[1, 1]), counted))
            yield pd.DataFrame(out, columns=["text", "token_tree", "tokens_before", "n_tokens", "counted_chars"])

    listed = edits.where("start IS NOT NULL AND end IS NOT NULL").groupBy(F.col("doc_id").alias("edited_id")).agg(
        F.sort_array(F.collect_list(F.struct("step", "start", "end", "replacement"))).alias("todo")
    )
    return documents.select("doc_id", "text", "token_tree").join(
        listed, F.col("doc_id") == F.col("edited_id"), "left"
    ).select("doc_id", change("text", "token_tree", "todo").alias("out")).select("doc_id", "out.*")

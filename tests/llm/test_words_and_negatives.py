"""Spelling groups, text likelihoods and hard negatives against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatebook.llm import hard_negatives, likelihood, spelling
from estatebook.llm.queries import tokenizer_file
from estatebook.llm.words import letter_runs, lower_ascii

PIECES = "piece_bpe_32k.model"


def near(a, b):
    """Whether one inserted, deleted or replaced character makes one word the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups(counts, dominance=5):
    forms, out = {}, {}
    for w, n in counts.items():
        around = sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v))
        forms[w] = around[0] if around and counts[around[0]] >= dominance * n else None
        out[w] = [w, forms[w], w, n, len(around), counts[forms[w]] if forms[w] else None]
    for row in out.values():
        while forms[row[2]]:
            row[2] = forms[row[2]]
    return {w: tuple(row) for w, row in out.items()}


def test_spelling_groups_equal_all_comparisons(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé漢🙂", k=rng.choice([1, 2, 3, 5]))): rng.choice([5, 5, 30, 200, 4000]) for _ in range(250)}
    counts |= {"aaaa": 30, "aaa": 5, "x" * 70: 9, "x" * 69: 50, "x" * 71: 9, "y" * 64: 5, "y" * 63 + "a": 25, "b" * 5000: 5, "b" * 4999 + "a": 30}
    words = spark.createDataFrame([(w, n, "mine") for w, n in counts.items()], "word string, n long, near string")
    assert {r.word: tuple(r) for r in spelling.spelling_groups(words).collect()} == groups(counts)
    assert spelling.spelling_groups(words.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        spelling.spelling_groups(words, dominance=1)


def test_words_are_runs_of_letters_in_lower_case(spark):
    texts = spark.createDataFrame([("Ab3c-ÉCLAIR Ωmega\n", 1), (None, 2), ("", 3), ("Ab Ab", 4)], "text string, word int")
    words = texts.select(F.explode(letter_runs(F.col("text"))).alias("w")).select(lower_ascii(F.col("w")).alias("word"), F.lit(1).alias("n"))
    assert {tuple(r) for r in spelling.vocabulary(words, 2, 1).collect()} == {("ab", 3), ("ÉclaIr".replace("I", "i"), 1), ("mega", 1)}


def all_ways(model, pieces, word):
    """The probability of a word, added up over its segmentations one character after the other."""
    text, sums = "▁" + word, [1.0]
    for end in range(1, len(text) + 1):
        total = sum(sums[at] * math.exp(model.log_p[pieces[text[at:end]]]) for at in range(end) if text[at:end] in pieces)
        if text[end - 1] not in pieces:
            total += sums[end - 1] * math.exp(sum(model.log_p[model.bytes[b]] for b in text[end - 1].encode()))
        sums.append(total)
    return math.log(sums[-1])


def test_words_add_up_over_all_segmentations():
    import sentencepiece

    file = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    pieces = {file.id_to_piece(i): i for i in range(file.vocab_size()) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i))}
    model = likelihood.read_model(tokenizer_file(PIECES))
    words = ["a", "the", "international", "unbelievable", "é漢🙂x", "𓀀𓀀", "aaaaaaaaaaaaaaaaaaaaaaaaa", "1,234.50"]
    found = likelihood.lattices(model, words)
    assert np.allclose(found.total, [all_ways(model, pieces, w) for w in words])
    counts = likelihood.expected_counts(model, found, np.ones(len(words)))
    spelled = {i: file.id_to_piece(i) for i in np.flatnonzero(counts)}
    length = sum(counts[i] * (len(t) if i not in set(model.bytes) else 0) for i, t in spelled.items())
    unknown = sum(c not in pieces for w in words for c in w)
    assert math.isclose(length, sum(len(w) + 1 for w in words) - unknown)


def test_scores_of_texts(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT", 12)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "cat", "THE", "sat", "mat", f"rare{i}"], k=30)) for i in range(60)]
    texts += [None, "", " \n", "É the\tdog", "x" * 3000, "x" * 3000, "the " * 5000]
    rows = [(i, t, i % 3 != 1) for i, t in enumerate(texts)] + [(None, "the cat", None), (0, texts[0], True)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score boolean")
    found = likelihood.scored(documents, F.col("score"), tokenizer_file(PIECES)).collect()
    assert len(found) == len(rows)
    tokens = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + [None]
    counts = Counter(w for _, t, learned in rows if learned for w in tokens(t))
    total, distinct = counts.total(), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens(t))
    wanted = sorted((i or -1, len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(base(t), 6)) for i, t, _ in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == wanted
    score = {r.doc_id: r.score for r in found}
    assert score[60] == score[61] == score[62] < 0 and all(s < 0 for s in score.values())
    assert likelihood.scored(documents.limit(0), F.col("score"), tokenizer_file(PIECES)).isEmpty()


def test_learning_makes_new_texts_more_likely(spark):
    rng = random.Random(6)
    text = lambda: " ".join(rng.choices(["wonderful", "tenant", "balance", "overdue", "invoice"], k=20))
    documents = spark.createDataFrame([(i, text()) for i in range(200)], "doc_id long, text string")
    mean = lambda learned: likelihood.scored(documents, learned, tokenizer_file(PIECES)).where("doc_id >= 150").agg(F.avg("score")).first()[0]
    assert mean(F.col("doc_id") < 150) > mean(F.lit(False)) + 5


def best_pairs(rows, scale=256):
    usable = {}
    for i, v, label in sorted(rows, key=lambda r: (r[0] or 0, r[2] or 0)):
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable.setdefault(i, (label, [math.floor(scale * x) for x in v]))
    out = []
    for a, (label, v) in usable.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in usable.items() if i != a and len(w) == len(v))
        for positive in [s for s in scores if s[2]][:5]:
            inside = [s for s in scores if not s[2] and 30 * -positive[0] <= 100 * -s[0] <= 90 * -positive[0]][:10]
            out += [(a, positive[1], rank, s[1], -positive[0], -s[0]) for rank, s in enumerate(inside, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 6))
    rows = [(i, (centres[i % 12] + 0.3 * rng.standard_normal(6)).tolist(), i % 4) for i in range(500)]
    rows += [(500 + i, rows[3][1], 3 + i % 2) for i in range(60)]
    rows += [(600, None, 1), (610, [float("nan")] * 6, 1), (620, [None] * 6, 1), (630, [0.0] * 6, 1), (640, [1.0, 2.0], 1), (641, [1.0, 3.0], 1),
             (642, [1.0, 1.0], 2), (650, rows[0][1], None), (None, rows[0][1], 1), rows[10], rows[10], (20, rows[0][1], 3), (660, [], 1), (661, [], 2), (662, [], 1)]
    vectors = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, embedding array<double>, label int, rank string")
    found = sorted(tuple(r) for r in hard_negatives.hard_negatives(vectors, "vec_id % 10 = 0").collect())
    assert found == best_pairs(rows) and len(found) > 500
    assert hard_negatives.hard_negatives(vectors.limit(0), "vec_id % 10 = 0").isEmpty()

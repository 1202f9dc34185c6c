"""Language, quality, near-copies, packing and token counts against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatebook.llm import fingerprints, language, licenses, packing, pieces, quality_rules, token_trees, tokens
from estatebook.llm.queries import tokenizer_file
from estatebook.llm.tables import connected_components, sent_if_small

SCHEMA = "doc_id long, text string, lang string, source string, measures string"
ODD = [None, "", " ", "\n\n", "x", "a b", "a b c a b c", "a\tb\r\nc", "é ü  漢字 🙂", "### | <a> & $5", "  spaced   out  \n x",
       "same line\nsame line\nsame line", "word " * 30_000]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, blanks, repeats and a very long text, with a column whose name the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", "mine") for i, t in enumerate([*ODD, "x"])]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    covered = {at + k for at, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_plain_ones(spark, odd_documents):
    rows = quality_rules.judged(odd_documents).select("text", "measures.*", "base_failed", "kept").collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text), (r.text or "")[:40]
    assert quality_rules.judged(odd_documents.limit(0)).count() == 0


def test_bad_hosts_lose_their_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "short" if i < 95 else good, None, "bad", "") for i in range(100)]
    rows += [(100 + i, good, None, f"good{i % 5}", "") for i in range(400)] + [(999, good, None, None, "")]
    kept = quality_rules.judged(spark.createDataFrame(rows, SCHEMA)).where("kept").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in kept} == {**{f"good{i}": 80 for i in range(5)}, None: 1}


def test_language_needs_fewest_phrases(spark, odd_documents):
    texts = {"aa": "the cat and the dog saw the bird in the tree " * 30, "bb": "der hund und die katze sahen den vogel im baum " * 30}
    parser = language.fit(texts)
    rows = spark.createDataFrame([(1, "the bird saw the cat"), (2, "die katze und der vogel"), (3, "123 !"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(rows, parser).collect()}
    assert [found[i][0] for i in range(1, 5)] == ["aa", "bb", "und", "und"] and all(0 <= s <= 1 for _, s in found.values())
    assert language.identify(odd_documents, language.fit({})).where("lang_pred != 'und'").count() == 0


@pytest.mark.parametrize("short", ["th", "e", "42", "das"])
def test_a_short_sample_leaves_other_languages_alone(spark, short):
    texts = {"aa": "the cat and the dog saw the bird in the tree " * 30, "bb": "der hund und die katze sahen den vogel im baum " * 30}
    rows = [(text, lang) for lang, t in texts.items() for text in (t[9:90], t[:12], t[20:60])]
    found = language.identify(spark.createDataFrame(rows, "text string, lang string"), language.fit({**texts, "a": short}))
    assert [r.lang_pred for r in found.collect()] == [lang for _, lang in rows]


def test_a_language_with_little_text_is_found(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) > 200")
    texts = language.training_texts(documents.where("doc_id % 2 = 0"), F.lit(True))
    held = documents.where("doc_id % 2 = 1 AND lang IS NOT NULL")
    for label in texts:
        found = language.identify(held, language.fit({**texts, label: texts[label][:1000]}))
        assert found.where("lang = lang_pred").count() > 0.97 * held.count(), label


def test_every_picked_text_is_learned_from(spark):
    sizes = [50_000, 10, 300, 9_000, 400, 12_000]
    rows = [(i, chr(97 + i) * n, "en") for i, n in enumerate(sizes)] + [(9, "short,  text", "fr"), (9, "short,  text", "fr")]
    found = language.training_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True), chars_per_language=3000)
    assert [len(part) for part in found["en"].split("\n")] == [764, 10, 300, 764, 400, 764]
    assert found["fr"] == "short text"


def test_phrases_equal_a_plain_parse():
    sample, text = "abracadabra alakazam", "zam abra kadabra"
    count, rest = 0, text
    while rest:
        size = max([k for k in range(1, len(rest) + 1) if rest[:k] in sample] or [1])
        count, rest = count + 1, rest[size:]
    assert language.phrases(language.fit({"x": sample}), [text])[0, 0] == count


def test_held_out_language_accuracy(spark, sf001):
    from estatebook.llm.queries import document_languages

    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert held.where("lang = lang_pred").count() > 0.97 * held.count()


@pytest.mark.parametrize("max_bits", [2, 3])
@pytest.mark.parametrize("crowd", [200, 3])
def test_near_pairs_join_all_close_fingerprints(spark, monkeypatch, max_bits, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    rng = random.Random(max_bits)
    values = {0, -1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(5):
            values.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(rng.choice([1, 2, 3, 4])):
                value ^= 1 << rng.randrange(64)
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits
    group = {v: v for v in values}
    for _ in values:
        group = {v: min(group[w] for w in values if close(v, w)) for v in values}
    links = fingerprints.near_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits)
    pairs = links.collect()
    assert all(close(p.a, p.b) for p in pairs)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == group


def test_near_copies_of_odd_documents(spark, odd_documents):
    rows = fingerprints.near_copies(odd_documents, 3, 2).collect()
    assert len(rows) == odd_documents.count()
    by_id = {r.doc_id: r for r in rows}
    assert {by_id[i].component_id for i in (0, 1, 2, 3)} == {0} and by_id[0].fingerprint == 0
    assert by_id[13].component_id == by_id[4].component_id == 4
    assert fingerprints.near_copies(odd_documents.limit(0)).count() == 0


def test_components_of_paths_stars_and_repeats(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*path, *star, (5, 5), (2, 1), (300, 300)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_packing_keeps_every_token_once(spark, odd_documents):
    cut = packing.token_pieces(odd_documents, tokenizer_file(), capacity=64)
    rows = packing.packed(cut, 64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [r.text for r in odd_documents.collect()]
    assert sum(r.length for r in rows) == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    ids = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == 8), key=lambda r: r.start))
    assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == [*tokenizer.encode(ODD[8], add_special_tokens=False).ids, 0]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and sorted(ends) == list(range(len(ends)))


def test_packing_patterns_cover_every_length():
    rng = random.Random(3)
    for _ in range(30):
        counts = {rng.randint(1, 100): rng.randint(1, 10_000) for _ in range(rng.randint(1, 60))}
        slots = packing.pack_histogram(counts, 100)
        for length, n in counts.items():
            own = sorted((s.first_rank, s.end_rank) for s in slots if s.length == length)
            assert own[0][0] == 0 and own[-1][1] == n and all(a[1] == b[0] for a, b in zip(own, own[1:]))
        assert max(s.offset + s.copies * s.length for s in slots) <= 100


def test_sentencepiece_ids_equal_the_library(spark, odd_documents):
    file = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    for r in pieces.piece_ids(odd_documents, file).collect():
        assert r.ids == (None if r.text is None else model.encode(r.text)) and r.restored == r.text


def test_words_that_begin_alike_share_their_steps(monkeypatch):
    file, checked, check = tokenizer_file("piece_bpe_32k.model"), [], pieces.stays_apart
    monkeypatch.setattr(pieces, "stays_apart", lambda model, left, right: checked.append(len(left)) or check(model, left, right))
    words = [f"international{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrstuvwxyz"]
    found = pieces.encode(pieces.read_pieces(file), [" ".join(words)], {})
    assert found[0].tolist() == sentencepiece.SentencePieceProcessor(model_file=file).encode(" ".join(words))
    assert sum(checked) < 5 * len(words)


def test_pieces_of_mixed_scripts_equal_the_library():
    """The texts are random characters made up for the test, many without any space."""
    file, rng = tokenizer_file("piece_bpe_32k.model"), random.Random(9)
    parts = ["a", "th", "er", "ing", "é", "漢", "字", "の", "ไ", "ท", "🙂", "\n", "  ", " ", ".", "12", "\u00a0", "ж", "ение"]
    texts = ["".join(rng.choices(parts if i % 2 else [p for p in parts if not p.isspace()], k=rng.choice([1, 3, 30, 31, 32, 33, 400]))) for i in range(400)]
    model, library = pieces.read_pieces(file), sentencepiece.SentencePieceProcessor(model_file=file)
    assert [i.tolist() for i in pieces.encode(model, texts, {})] == library.encode(texts)


def test_pieces_of_a_long_batch_come_in_blocks():
    model = pieces.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    texts = pd.Series([None if i % 7 == 0 else f"text number {i}" for i in range(2 * pieces.BLOCK + 3)])
    blocks = list(pieces.piece_blocks(model, texts, {}))
    assert [len(b) for b in blocks] == [pieces.BLOCK, pieces.BLOCK, 3]
    assert [t for b in blocks for t in b["restored"]] == texts.tolist()


def test_trees_stay_right_under_edits(spark):
    encoding = tokens.read_encoding(tokenizer_file())
    count = lambda w: len(encoding.encode_ordinary(w))
    rng, parts = random.Random(5), ["a", " the", " ", "\n", "'re", "12", "é", "!!", "  \n x"]
    for size in [0, 1, 5, 60, 800] * 8:
        text = "".join(rng.choices(parts, k=size))
        tree = token_trees.build(text, count)
        for _ in range(5):
            start = rng.randint(0, len(text))
            text, _ = token_trees.edit(tree, text, start, start + rng.choice([0, 1, 50]), "".join(rng.choices(parts, k=rng.choice([0, 3, 90]))), count)
            assert tree[1].tolist() == [len(text), len(encoding.encode_ordinary(text))]


def test_edits_of_odd_documents(spark, odd_documents):
    grown = token_trees.with_trees(odd_documents, tokenizer_file())
    edits = spark.createDataFrame([(0, 1, 5, 9, "new"), (4, 1, 0, 1, None), (77, 1, 0, 1, "lost"), (5, 1, None, 1, "x"), (5, 2, 0, None, "x")], "doc_id long, step int, start int, end int, replacement string")
    rows = {r.doc_id: r for r in token_trees.edited(grown, edits, tokenizer_file()).collect()}
    assert rows[0].text == "new" and rows[4].text == "" and rows[4].n_tokens == 0 and len(rows) == len(ODD) + 1


def test_licences_are_stated_or_inherited(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    rows = [("a/LICENSE", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"), ("a/b/c/x.py", "import os"),
            ("a/b/LICENSE.txt", f"{notice}\n(the Software), to deal in the Software without restriction"), ("a/y.py", ""), ("z.py", None),
            ("q/own.py", "# Licensed under CC BY-NC 4.0.\ncode"), (None, "text"), ("q/other.py", "the terms of a license are not stated here")]
    found = {r.path: (r.license, r.license_from) for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/b/c/x.py"] == ("MIT", "a/b") and found["a/y.py"] == ("Apache-2.0", "a")
    assert found["q/own.py"] == ("CC-BY-NC-4.0", None) and found["z.py"] == found[None] == found["q/other.py"] == (None, None)


def test_each_licence_has_its_own_name(spark):
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    endorse = "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products"
    header = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
              "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.")
    notices = {
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0", "Licensed under CC0 1.0.": "CC0-1.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "   GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991": "GPL-2.0", "   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "GPL-3.0",
        header: "LGPL-2.1", opening: "BSD-2-Clause", f"{opening}\n\n{endorse}": "BSD-3-Clause", "BSD 2-Clause License": "BSD-2-Clause",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": None,
    }
    # Filler, so that words of licences are as rare as among other files.
    rows = [(t,) for t in notices] + [(f"plain text {i}",) for i in range(2000)]
    found = {r.text: r.own_license for r in licenses.stated_license(spark.createDataFrame(rows, "text string")).where("text NOT LIKE 'plain%'").collect()}
    assert found == notices


@pytest.mark.parametrize("names", [[], ["a", "b"]])
def test_only_short_lists_are_sent_to_all(spark, names):
    listed = spark.createDataFrame([(n,) for n in names], "name string")
    planned = lambda df: df._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" in planned(sent_if_small(listed))
    long = sent_if_small(listed, most_bytes=-1)
    assert "ResolvedHint" not in planned(long) and sorted(r.name for r in long.collect()) == names

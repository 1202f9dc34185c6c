"""URL verdicts, embedding groups, chat text and the corpus pipeline on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from estatebook.llm import chat, embeddings, url_reputation
from estatebook.llm.queries import ALLOWED_URLS, BLOCKED_URLS, tokenizer_file

TEXT = "<p>" + " ".join(f"word{i}" for i in range(60)) + "</p>"


def test_longest_rule_wins_and_hosts_have_a_reputation(spark):
    urls = ["https://WWW.Example.com/en/1?x#y", "http://m.example.com/en/", "http://a.com/", "http://a.com", "x", None,
            "http://notexample.com/en/", "ftp://b.net/fr/a", "http://b.net?/fr/", "http://mexample.co.uk/a"]
    rows = [(i, u, TEXT, "mine") for i, u in enumerate(urls)]
    rows += [(100 + i, "http://poor.org/a", "<p>few</p>", "mine") for i in range(60)] + [(200 + i, f"http://fine{i % 9}.org/", TEXT, "") for i in range(300)]
    found = {r.page_id: r for r in url_reputation.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string, host string"), ALLOWED_URLS, BLOCKED_URLS).collect()}
    assert len(found) == len(rows)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(10)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("m.example.com", "/en/", "example.com/en/", "block"),
        ("a.com", "/", "com/", "allow"), ("a.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow"), ("b.net", "/fr/a", "net/fr/", "block"), ("b.net", "", None, "allow"),
        ("mexample.co.uk", "/a", None, "allow")]
    assert found[100].verdict == "block" and found[200].verdict == "allow"


def test_hosts_of_long_junk_are_blocked(spark):
    words = [f"word{i}" for i in range(90)]
    pages = {"repeats.org": "buy it now " * 40, "symbols.org": " $ ".join(words), "links.org": f"<a href='/x'>{' '.join(words)}</a> more",
             "fine.org": " ".join(words) + " <a href='/y'>more</a>"}
    rows = [(i, f"http://{host}/{i}", f"<p>{text}</p>") for host, text in pages.items() for i in range(60)]
    rows += [(i, f"http://good{i % 9}.net/", TEXT) for i in range(600)]
    found = url_reputation.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).where("verdict = 'block'")
    assert {r.host for r in found.select("host").distinct().collect()} == {"repeats.org", "symbols.org", "links.org"}


def test_vector_links_equal_all_comparisons(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    vectors = [(centres[i % 30] + 0.05 * rng.standard_normal(16)).tolist() for i in range(300)]
    vectors += [vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i <= 300 and label is not None}
    links = {i: [j for j in usable if j != i and rows[i][2] == rows[j][2] and usable[i] @ usable[j] >= 0.98] for i in usable}
    group = {i: i for i in range(len(rows))}
    for _ in range(20):
        group = {i: min([group[i], *(group[j] for j in links.get(i, ()))]) for i in group}
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (len(links.get(i, ())), group[i]) for i in group}


def test_close_pairs_are_found_among_vectors_of_one_direction(spark):
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = unit(np.eye(64)[0] * 1.5 + unit(rng.standard_normal((3000, 64))))
    vectors[1::10] = unit(vectors[::10] + 0.19 * unit(rng.standard_normal((300, 64))))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embeddings.near_vectors(rows, window=2).collect()}
    assert found == dict(enumerate(((vectors @ vectors.T >= 0.98).sum(axis=1) - 1).tolist()))


@pytest.mark.parametrize("text", ["</turn>", "<\\turn>", "<\\\\says>x", "</", "<", "a<turn><says>x</turn>\\", "", "<|endoftext|>"])
def test_texts_can_not_end_a_turn(text):
    turns = [("user", text), (text, "hello"), ("assistant", text)]
    assert chat.parse(chat.render(turns)) == turns


def test_masks_cover_what_the_assistant_says(spark):
    rows = [(1, 1, "assistant", " hi\n\n"), (1, 0, "user", None), (1, 2, "assistant", "漢字🙂 </turn>"), (2, None, None, "x"), (3, 0, "assistant", "")]
    out = {r.conv_id: r for r in chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer_file()).collect()}
    said = {i: [chat.unescape(r.formatted[a:b]) for a, b in r.loss_spans] for i, r in out.items()}
    assert said == {1: [" hi\n\n", "漢字🙂 </turn>"], 2: [], 3: [""]}
    tokenizer = chat.chat_tokenizer(tokenizer_file())
    first, end = out[1].loss_tokens[0]
    assert tokenizer.decode(out[1].token_ids[first:end]) == " hi\n\n"


def test_texts_that_share_an_id_are_told_apart(spark):
    words = lambda seed: " ".join(f"w{seed}x{i}" for i in range(80))
    rows = [(1, words(1)), (2, words(2)), (2, words(1)), (3, words(3)), (3, words(4)), (3, words(4)), (4, words(4)), (None, words(1))]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, words(1)), (1, words(1)), (2, words(2)), (3, words(3)), (3, words(4))]


def test_stages_keep_columns_that_they_name_themselves(spark):
    text = " ".join(f"le chat{i} dort" for i in range(60))
    columns = ["doc_id", "text", "lang", "source", "score", "lang_pred", "measures", "kept", "base_failed", "document"]
    docs = spark.createDataFrame([(1, text, "fr", "a", *"abcdef"), (2, text + " x", None, "a", *"abcdef")], " string, ".join(columns).replace("doc_id string", "doc_id long") + " string")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.good_quality):
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id, r.text, r.lang, *tuple(r)[4:]) for r in docs.collect()) == [(1, text, "fr", *"abcdef"), (2, text + " x", "fr", *"abcdef")]


def test_languages_without_labels_are_rejected(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND length(text) > 400")
    # The German texts lose their labels and are in no learned language then.
    rows = documents.selectExpr("doc_id", "text", "nullif(lang, 'de') AS lang", "source", "lang AS truth")
    kept = {r.truth: r["count"] for r in corpus_pipeline.known_language(spark, rows, "").groupBy("truth").count().collect()}
    given = {r.truth: r["count"] for r in rows.groupBy("truth").count().collect()}
    assert kept.pop("de", 0) <= 0.02 * given.pop("de") and kept == given
    # A text in two languages stays if both are learned.
    halves = [documents.where(f"lang = '{lang}'").orderBy("doc_id").first().text[:400] for lang in ("en", "fr")]
    mixed = spark.createDataFrame([(-1, "\n".join(halves), None, "a", "mixed")], rows.schema)
    assert corpus_pipeline.known_language(spark, rows.union(mixed), "").where("doc_id = -1").count() == 1


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    words = lambda seed, n=80: " ".join(f"w{chr(97 + (seed * 7 + i * i) % 26)}{chr(97 + (seed + i) % 26)}{i % 9}" for i in range(n))
    rows = [(i, words(i), "en", "a", 1) for i in range(20)] + [(50, words(3), "en", "b", 1), (51, "short", "en", "a", 1), (52, None, None, None, None), (53, "123 " * 99, None, "a", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in out.select("doc_id").distinct().collect()} == set(range(20))

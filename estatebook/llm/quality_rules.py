"""Word, line and symbol rules for documents, and a verdict on the hosts they come from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.llm.rates import lower_bound, prior_strength
from estatebook.llm.tables import sent_if_small, stored

#: What parts words, as a pattern.
SPACES = r"[ \t-\r]+"
#: Characters that are rare in prose and common in markup, tables and noise.
SYMBOLS = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space, tab and line breaks."""
    return F.array_remove(F.split(text, SPACES), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has at least twice.

    Windows are compared by a 64-bit hash.  Most texts have no repeated window,
    which one pass over the hashes shows.  For the others, half of each hash is
    sorted together with its position, as one number.  Windows that share that
    half with a neighbour are then compared by their whole hashes.
    """
    def suspects(hashes: Column) -> Column:
        packed = F.sort_array(F.transform(hashes, lambda h, at: F.shiftleft(h, 32) + at))
        same = lambda x, y: F.coalesce(F.shiftright(x, 32) == F.shiftright(y, 32), F.lit(False))
        return bound(packed, lambda p: F.transform(
            F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1))),
            lambda x: x.bitwiseAND(0xFFFFFFFF).cast("int"),
        ))

    def at_repeats(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(suspects(hashes), lambda at: F.struct(F.get(hashes, at).alias("h"), at.alias("at"))))
        return F.flatten(bound(windows, lambda w: F.transform(
            F.filter(F.arrays_zip(w.alias("x"), F.slice(w, 2, F.size(w)).alias("y")), lambda p: p["x"]["h"] == p["y"]["h"]),
            lambda p: F.array(p["x"]["at"], p["y"]["at"]),
        )))

    def covered(hashes: Column) -> Column:
        words_at = F.flatten(F.transform(at_repeats(hashes), lambda at: F.array(at, at + 1, at + 2)))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, F.size(F.array_distinct(words_at))).otherwise(0)

    def hashes(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))
        return F.transform(starts, lambda x, at: F.xxhash64(x, F.get(w, at + 1), F.get(w, at + 2)))

    return bound(bound(words, hashes), covered)


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use.  A null text has none of anything."""
    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(content, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
        )

    content = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(content, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    return bound(words_of(content), counts)


def fails(counts: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Whether a text is too short, or repeats itself in too many of its words."""
    words = counts["n_words"]
    return (words < min_words) | (100 * counts["n_repeat_words"] > max_repeat_percent * words)


def judged(documents: DataFrame, host: str = "source", text: str = "text", max_fail_rate: float = 0.5,
           z: float = 1.645) -> DataFrame:
    """Judge every document by its own text and by the failures of its host.

    A host is rejected when its rate of failing documents, shrunk toward the
    rate of all documents by a fitted beta prior, is above ``max_fail_rate``
    even ``z`` posterior deviations below its mean.  All of its documents go
    then; otherwise only those that fail themselves go.

    Returns all columns of ``documents`` with ``measures``, ``base_failed`` and
    ``kept``, which replace columns of these names.  Documents with a null host
    are judged by their own text alone.  Every input row gives one output row.
    """
    measured = stored(
        documents.withColumn("measures", measures(F.col(text)))
        .withColumn("base_failed", fails(F.col("measures")))
    )
    hosts = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("rejected_host")).agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("bad")
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    hosts = hosts.withColumn("mean", F.lit(total.bad / total.n if total.n else 0.0))
    least = lower_bound(F.col("bad"), F.col("n"), F.col("mean"), prior_strength(hosts, "bad", "n", "mean"), z)
    rejected = sent_if_small(hosts.where(least > max_fail_rate).select("rejected_host"))
    return measured.join(rejected, measured[host] == rejected["rejected_host"], "left").withColumn(
        "kept", ~F.col("base_failed") & rejected["rejected_host"].isNull()
    ).drop(rejected["rejected_host"])

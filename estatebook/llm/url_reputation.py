"""Allow or block pages by URL rules and by the reputation of their hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatebook.llm.quality_rules import bound, fails, measures
from estatebook.llm.rates import lower_bound, prior_strength, shrunk
from estatebook.llm.tables import settled

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Public suffixes of two labels under which names are registered; all others count as one label.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
    "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "ne.jp", "or.jp", "org.au", "org.uk",
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.split(_after_scheme(url), "[/?#]", 2)[0], UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    rest = _after_scheme(url)
    start = F.length(F.split(rest, "[/?#]", 2)[0]) + 1
    return F.split(F.substring(rest, start, F.length(rest)), "[?#]", 2)[0]


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_of(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def main_html(html: Column) -> Column:
    """A page's paragraphs with their tags, without scripts, styles, navigation and comments."""
    body = F.regexp_replace(html, r"(?is)<(script|style|nav|header|footer)\b.*?</\1>|<!--.*?-->", " ")
    return F.regexp_replace(body, r"(?is)(\A|</p>).*?(?=<p\b|\z)", " ")


def bad_page(html: Column, min_words: int = 50, max_symbol_percent: int = 10, max_link_percent: int = 50) -> Column:
    """Whether a page's paragraphs are short, repeat themselves, or are mostly symbols or links.

    Symbols are counted against words, and links by the characters of their text.
    """
    plain = lambda part: F.regexp_replace(part, r"<[^>]*>|&\w+;|\s+", " ")
    letters = lambda part: F.length(F.regexp_replace(plain(part), " ", ""))

    def judged(main: Column) -> Column:
        unlinked = F.regexp_replace(main, r"(?is)<a\b.*?</a>", " ")
        linked = 100 * (letters(main) - letters(unlinked)) > max_link_percent * letters(main)
        return bound(measures(plain(main)), lambda m: fails(m, min_words) | (100 * m["n_symbols"] > max_symbol_percent * m["n_words"]) | linked)

    return bound(main_html(html), judged)


def host_reputation(outcomes: DataFrame, two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
                    z: float = 1.645) -> DataFrame:
    """Lower bound of each host's rate of bad pages.

    ``outcomes`` holds ``host`` (not null) and ``bad`` (0 or 1; null: the page
    has no label).  Rates are shrunk level by level: a suffix toward all pages,
    a registered domain toward its suffix, a host toward its domain, each with
    a beta prior whose strength is fitted to that level.  Returns ``host``,
    ``n``, ``bad``, ``bad_rate`` and ``bad_rate_bound``, the latter ``z``
    posterior deviations below the mean.  Hosts without a label are judged by
    their domain alone.  A table without labels gives every host the rate 0.
    """
    labels = F.split("host", r"\.")
    last_two = F.array_join(F.slice(labels, -2, 2), ".")
    suffix = F.when(last_two.isin(*two_label_suffixes), last_two).otherwise(F.element_at(labels, -1))
    length = F.size(F.split("suffix", r"\.")) + 1
    domain = F.when(F.size(labels) < length, F.col("host")).otherwise(F.array_join(F.slice(labels, -length, length), "."))
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    hosts = settled(
        outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("suffix", suffix).withColumn("domain", domain)
    )
    total = hosts.agg(*sums).first()
    level = None
    for keys in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        groups = hosts.groupBy(*keys).agg(*sums)
        if level is None:
            groups = groups.withColumn("mean", F.lit(total.bad / total.n if total.n else 0.0))
        else:
            groups = groups.join(level.select(*keys[:-1], F.col("bad_rate").alias("mean")), keys[:-1])
        args = (F.col("bad"), F.col("n"), F.col("mean"), prior_strength(groups, "bad", "n", "mean"))
        level = groups.withColumns({"bad_rate": shrunk(*args), "bad_rate_bound": lower_bound(*args, z)})
    return level.select("host", "n", "bad", "bad_rate", "bad_rate_bound")


def judge_urls(pages: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = (),
               max_bad_rate: float = 0.5, min_words: int = 50) -> DataFrame:
    """A verdict on every page's URL.

    ``pages`` holds ``page_id``, ``url`` and ``html``; other columns are not
    used.  A page counts as bad when its paragraphs have under ``min_words``
    words, repeat themselves, or are mostly symbols or links; pages without HTML have no such label.  The longest rule of ``allow``
    and ``block`` that fits decides.  Where none fits, a page is blocked when
    its host's rate of bad pages is above ``max_bad_rate`` with high
    probability (see ``host_reputation``).

    Returns one row per page: ``page_id``, ``host``, ``path``, ``rule`` (null:
    none fits), ``verdict`` (allow or block) and ``bad_rate_bound``.  A null URL
    or one without ``://`` has an empty host and path and is judged with all
    others of that kind.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = url_host(url), url_path(url)
    bad = F.when(F.col("html").isNotNull(), bad_page(F.col("html"), min_words).cast("int"))
    bounds = host_reputation(pages.select(host.alias("host"), bad.alias("bad"))).select("host", "bad_rate_bound")
    own = F.when(F.col("bad_rate_bound") > max_bad_rate, "block").otherwise("allow")
    by_rule = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
    return (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("rule", rule_of(F.col("host"), F.col("path"), [*allow, *block]))
        .join(bounds, "host", "left")
        .select("page_id", "host", "path", "rule", F.coalesce(by_rule, own).alias("verdict"), "bad_rate_bound")
    )

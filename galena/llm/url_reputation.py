"""URL filtering by editorial rules and host reputation.

Rules decide the pages they fit. Every other page is judged by its host:
the share of bad outcomes among the host's labelled pages, shrunk towards the
share of its registered domain, which is shrunk towards that of its suffix and
that towards all pages. How strongly each level pulls is estimated from how
much the shares differ at that level, so a host with few labelled pages
follows its domain and one with many speaks for itself. A host is blocked when
even the lower bound of its bad share is too high.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galena.operators.sizing import materialize

# (verdict, rule): the rule's host, then the start of the path.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

# Terms that label a page as gambling or drug spam when its address or markup has them.
SPAM_TERMS = ["casino", "casinos", "poker", "jackpot", "bets", "betting", "viagra", "cialis", "payday"]

# Public suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.nz", "co.jp", "com.br", "co.in", "co.za"]

MAX_BAD_SHARE = 0.3
DEVIATIONS = 1.0  # posterior standard deviations between mean and bound


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[tuple[str, str]], value: int) -> Column:
    """Item ``value`` of the longest rule that fits ``host`` and ``path``."""
    fits = []
    for rule in sorted(rules, key=lambda r: len(r[1]), reverse=True):
        host, slash, path = rule[1].partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(on_host & F.col("path").startswith(slash + path), F.lit(rule[value])))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def spam_outcome(pages: DataFrame) -> Column:
    """1 for pages whose URL or markup has a spam term, else 0."""
    found = [F.lower(F.coalesce(pages[c], F.lit(""))).rlike(rf"\b({'|'.join(SPAM_TERMS)})\b")
             for c in ("url", "html")]
    return (found[0] | found[1]).cast("int")


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior bad share of every host with a page in ``outcomes``.

    ``outcomes`` has ``host`` and ``bad`` (1, 0, or NULL for pages without a
    label). Returns ``host``, ``bad_share`` and its lower ``bound``. Pages are
    counted per host before anything else, so a hot host is one row.
    """
    labels = F.split(F.regexp_replace("host", r":\d*$", ""), r"\.")
    last_two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".")
    two = last_two.isin(TWO_LABEL_SUFFIXES)
    depth = F.when(two, 3).otherwise(2)
    counts = (materialize(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k")))
              .withColumn("suffix", F.when(two, last_two).otherwise(F.element_at(labels, -1)))
              .withColumn("domain", F.array_join(
                  F.slice(labels, F.greatest(F.size(labels) - depth + 1, F.lit(1)), depth), ".")))
    domains = counts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    overall = suffixes.agg(F.coalesce(F.sum("k") / F.nullif(F.sum("n"), F.lit(0)), F.lit(0.0)).alias("p")).first().p
    suffixes = _shrunk(suffixes.withColumn("prior", F.lit(float(overall)))).select("suffix", F.col("share").alias("prior"))
    domains = _shrunk(domains.join(suffixes, "suffix")).select("domain", F.col("share").alias("prior"))
    hosts = _shrunk(counts.join(domains, "domain"))
    spread = F.sqrt(F.expr("share * (1 - share) / (n + strength + 1)"))
    return hosts.select("host", F.col("share").alias("bad_share"), (F.col("share") - DEVIATIONS * spread).alias("bound"))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Adds ``strength`` and ``share``: the beta-binomial posterior of groups
    with ``k`` of ``n`` bad pages and a ``prior`` mean. The prior's strength
    is the one whose expected spread of shares equals the observed spread."""
    squares = groups.where("n > 0").agg(
        F.sum(F.expr("n * pow(k / n - prior, 2)")).alias("spread"),
        F.sum(F.expr("prior * (1 - prior)")).alias("within"),
        F.sum(F.expr("(n - 1) * prior * (1 - prior)")).alias("between")).first()
    # E[spread] = within + between * rho with rho = 1 / (strength + 1)
    between = squares.between or 0.0
    rho = (squares.spread - squares.within) / between if between > 0 else 0.01
    strength = 1 / min(max(rho, 0.001), 0.9) - 1
    return groups.withColumn("strength", F.lit(strength)).withColumn(
        "share", F.expr("(k + strength * prior) / (n + strength)"))


def judge(pages: DataFrame, bad: Column | None = None, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    ``bad`` labels pages with 1 or 0, NULL where unknown; by default spam
    terms do. One row per input row. Pages without a usable URL have an empty
    host, which is judged like any other host.
    """
    host, path = address(pages["url"])
    addressed = pages.select("page_id", host.alias("host"), path.alias("path"),
                             (spam_outcome(pages) if bad is None else bad).alias("bad"))
    hosts = host_reputation(addressed)
    judged = addressed.select("page_id", "host", "path").join(hosts, "host", "left")
    by_host = F.when(F.col("bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", matching_rule(rules, 1).alias("rule"),
                         F.coalesce(matching_rule(rules, 0), by_host).alias("verdict"), "bad_share")

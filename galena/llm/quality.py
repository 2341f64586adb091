"""A ledger of text-quality rules.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule; policies are named, versioned sets of rules and
only mask those bits, so a new policy or an ablation never reads the texts
again. Everything runs as built-in expressions over single rows: no shuffle,
and no Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5  # words in a window that counts as repeated

# Rule name -> condition under which a document fails it. A rule's bit is its
# position here, so new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "exclamations": "5 * n_exclamations > n_words",
    "stutter": "10 * n_stutters > 3 * n_words",
    "repeated_lines": "n_lines >= 5 and 2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
}
BASE = ("few_words", "repeated_windows")
POLICIES = {
    "base-1": BASE,
    "standard-1": (*BASE, "symbols", "capitals", "exclamations", "stutter", "repeated_lines",
                   "long_words"),
}
CURRENT_POLICY = "standard-1"


def mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match a character class."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))).cast("long")


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs at least twice. Hashes are
    sorted with their positions, so equal ones are neighbours."""
    def repeated(ordered: Column) -> Column:
        same = lambda x, i, step: F.coalesce(F.get(ordered, i + F.lit(step))["h"] == x["h"], F.lit(False))
        found = F.filter(ordered, lambda x, i: same(x, i, -1) | same(x, i, 1))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def extend(total: Column, start: Column) -> Column:
        fresh = F.least(start - total["last"], F.lit(WINDOW))
        return F.struct((total["n"] + fresh).alias("n"), start.alias("last"))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    nothing = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(_bound(ordered, repeated), nothing, extend, lambda total: total["n"])


def _computed(rows: DataFrame, kept: list[str], **columns: Column) -> DataFrame:
    """``kept`` and new columns, computed once per row: as the items of a
    one-row list they are values, where the optimizer would copy plain
    expressions into every later filter and lambda that mentions them."""
    return rows.select(*kept, F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def _measured(texts: DataFrame, carried: str) -> DataFrame:
    """The ledger of ``texts.text``, beside the column named ``carried``."""
    text, words, lines, windows = map(F.col, ("text", "words", "lines", "windows"))
    split = _computed(
        texts, [carried, "text"],
        words=F.array_remove(F.split(text, r"[ \t-\r]+"), ""),
        lines=F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))
    windowed = _computed(
        split, [carried, "text", "words", "lines"],
        windows=F.when(F.size(words) > WINDOW, hashes).otherwise(F.array().cast("array<bigint>")))
    measured = _computed(
        windowed, [carried],
        n_words=F.size(words).cast("long"),
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_symbols=_count(text, "[#*$%&|<>]"),
        n_dup_lines=(F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        n_repeat_words=F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered_words(windows))
        .otherwise(0).cast("long"),
        n_lines=F.size(lines).cast("long"),
        n_capitals=_count(text, r"\p{Lu}"),
        n_exclamations=_count(text, "[!]"),
        n_stutters=F.size(F.filter(words, lambda w, i: F.coalesce(F.get(words, i - 1) == w, F.lit(False))))
        .cast("long"))
    failures = F.lit(0)
    for bit, fails in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(fails), 1 << bit).otherwise(0))
    return measured.withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, measurements and ``failures``, the
    bits of the rules it fails.

    Words are runs of characters other than blanks, tabs and line breaks. A
    NULL text measures like an empty one, which has too few words. Repeated
    rows are measured apart; other columns of the input are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _measured(texts, "doc_id")


def keep_passing(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents, with all their columns, that pass a policy."""
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"),
                         F.coalesce("text", F.lit("")).alias("text"))
    return _measured(packed, "document").where(passes(policy)).select("document.*")


def ablation(measured: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy does to a ledger: documents that fail it,
    and documents that only this rule rejects, so would return without it."""
    failed = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    patterns = measured.groupBy(failed.alias("failed")).agg(F.count("*").alias("documents"))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, rule in enumerate(RULES) if rule in POLICIES[policy]))
    return (patterns.select("failed", "documents", F.inline(rules))
            .groupBy("rule")
            .agg(F.coalesce(F.sum(F.when(F.expr("failed & bit != 0"), F.col("documents"))), F.lit(0)).alias("failing"),
                 F.coalesce(F.sum(F.when(F.expr("failed = bit"), F.col("documents"))), F.lit(0)).alias("only_this")))

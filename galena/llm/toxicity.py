"""Toxicity scores from weak supervision.

Terms (words and starts of words) that mark toxic texts are found in a bounded
sample of labelled documents. They are dealt to voters; two more voters look for patterns: several different terms,
and many for the length. A generative model reads how the voters agree over the
whole corpus: expectation maximization estimates how often each one fires on
toxic and on clean texts, and voters that fire together beyond that count for
less. Its posteriors, not the labels, train a linear classifier over the terms,
which scores every text.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galena.operators.sizing import materialize

LABELLED_ROWS = 20_000  # labelled documents that terms are learned from, at most
MIN_TOXIC = 5  # toxic documents that a term must occur in
MIN_EVIDENCE = 25.0  # log-likelihood ratio between a term and the label
CANDIDATES = 400
TERMS = 96
LEXICON_VOTERS = 10
DENSE_WORDS = 60  # fewer words than this for each term found is dense
THRESHOLD = 0.3
PREFIXES = (3, 4, 5, 6, 7, 8)
WORDS = re.compile(r"[^\W_]+")


class TermsOf(dict):
    """The numbers of the terms in a run of characters between blanks."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.numbers = {term: i for i, term in enumerate(terms)}

    def __missing__(self, run: str) -> tuple[int, ...]:
        if len(self) >= 500_000:
            self.clear()
        found = {self.numbers.get(t) for word in WORDS.findall(run)
                 for t in (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n))}
        value = self[run] = tuple(found - {None})
        return value

    def find(self, text: str | None) -> tuple[list[int], int]:
        """The terms of a text, in order, and the patterns they make as bits:
        several different words have terms, and many for the length."""
        words = (text or "").lower().split()
        found = [terms for terms in map(self.__getitem__, set(words)) if terms]
        return (sorted({n for terms in found for n in terms}),
                (len(found) > 1) | (len(found) * DENSE_WORDS > len(words)) << 1)


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of at most LABELLED_ROWS different texts."""
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(known), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))


def _candidates(labelled: DataFrame) -> dict[str, int]:
    """Terms that occur in toxic texts far more often than in clean ones, and
    the number of clean texts that have them."""
    totals = labelled.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("all")).first()
    if not totals.toxic or totals.toxic == totals.all:
        return {}
    word = F.col("word")
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    forms = F.array(word, *(F.when(F.length(word) > n, F.concat(F.left(word, F.lit(n)), F.lit("*"))) for n in PREFIXES))
    counted = (words.where("word != ''").select("toxic", F.explode(forms).alias("term")).where("term is not null")
               .groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") != 1).alias("c")))
    rate = totals.toxic / totals.all
    evidence = 2 * (F.col("t") * F.log(F.col("t") / (F.col("t") + F.col("c")) / rate)
                    + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (F.col("t") + F.col("c")) / (1 - rate))).otherwise(0))
    strong = counted.where(f"t >= {MIN_TOXIC} and t > c").withColumn("evidence", evidence)
    return {r.term: r.c for r in strong.where(F.col("evidence") >= MIN_EVIDENCE)
            .orderBy(F.desc("evidence"), F.desc(F.length("term")), "term").limit(CANDIDATES).collect()}


def _cover(found: np.ndarray, terms: list[str], clean: np.ndarray) -> list[str]:
    """Terms that cover the rows again and again while sparing clean texts.
    A row counts half after every time it is covered, so terms that only copies
    of one text share soon gain nothing. Of stems that start alike one is
    picked."""
    weight, picked, free = np.ones(len(found)), [], np.ones(len(terms), bool)
    while len(picked) < TERMS and free.any():
        gain = np.where(free, weight @ found - clean, -np.inf)
        best = int(gain.argmax())
        if gain[best] < MIN_TOXIC / 2:
            break
        picked.append(terms[best])
        weight[found[:, best]] /= 2
        stem = terms[best].rstrip("*")
        free &= [not (t.startswith(stem) or stem.startswith(t.rstrip("*"))) for t in terms]
    return picked


def choose_terms(labelled: DataFrame) -> list[str]:
    """The terms of the voters, learned from the labels."""
    candidates = _candidates(labelled)
    if not candidates:
        return []

    def find(batches):
        terms = TermsOf(list(candidates))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([terms.find(t)[0] for t in batch.column(0).to_pylist()],
                                                       pa.list_(pa.int32()))], ["found"])

    rows = labelled.where("toxic = 1").select("text").mapInArrow(find, "found array<int>").collect()
    matrix = np.zeros((len(rows), len(candidates)), bool)
    for i, row in enumerate(rows):
        matrix[i, row.found] = True
    return _cover(matrix, list(candidates), np.array(list(candidates.values())))


def votes(found: list[int], patterns: int) -> int:
    """The voters that call a text toxic, as bits."""
    mask = patterns << LEXICON_VOTERS
    for term in found:
        mask |= 1 << term % LEXICON_VOTERS
    return mask


def features(found: list[int], patterns: int, terms: int) -> list[int]:
    """The terms of a text and, numbered after all terms, its patterns."""
    return found + [terms + bit for bit in range(2) if patterns >> bit & 1]


def label_model(masks: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that texts with each vote mask are toxic.

    Two classes generate the votes. Starting from the guess that any vote
    means toxic, expectation maximization fits the share of toxic texts and how
    often each voter fires in either class. The evidence of a voter is then
    divided by one plus its correlations with the others inside the classes.
    """
    fired = (masks[:, None] >> np.arange(LEXICON_VOTERS + 2) & 1).astype(float)
    toxic = np.where(masks > 0, 0.9, 0.01)

    def rates(weight: np.ndarray, often: float) -> np.ndarray:
        return (weight @ fired + 2 * often) / (weight.sum() + 2)

    damping = np.ones(fired.shape[1])
    for step in range(rounds):
        a, b = counts * toxic, counts * (1 - toxic)
        on, off = rates(a, 0.3), np.minimum(rates(b, 0.001), 0.05)
        share = (a.sum() + 1) / (counts.sum() + 10)
        if step == rounds // 2:
            spread = fired - toxic[:, None] * on - (1 - toxic[:, None]) * off
            together = (spread * counts[:, None]).T @ spread
            scale = np.sqrt(np.diag(together)) + 1e-9
            related = np.clip(together / scale[:, None] / scale, 0, 1)
            damping = 1 / (1 + (related.sum(axis=1) - np.diag(related)))
        evidence = fired * np.log(on / off) + (1 - fired) * np.log((1 - on) / (1 - off))
        toxic = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence @ damping, -30, 30)))
    return toxic


def fit_linear(rows: list[list[int]], counts: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Weights of ``size`` features and, last, the intercept of a ridge-penalized
    logistic regression on the posteriors, by Newton's method."""
    x = np.zeros((len(rows), size + 1))
    for i, found in enumerate(rows):
        x[i, found] = 1
    x[:, -1] = 1
    weights, penalty = np.zeros(size + 1), np.append(np.full(size, 0.05), 1e-3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (toxic - p)) - penalty * weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-6)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 4 / np.abs(step).max()) if np.abs(step).max() > 0 else 0
    return weights


def scorer(docs: DataFrame, labels: DataFrame):
    """A column function from texts to toxicity scores between 0 and 1.

    ``labels(doc_id, toxic)`` are the ones to learn from; without any toxic
    ones the common insults alone vote. Votes are counted over all of
    ``docs``. NULL and empty texts get the score of a text without terms.
    """
    labelled = materialize(_labelled(docs, labels))
    terms = choose_terms(labelled)

    def vote(batches):
        finder = TermsOf(terms)
        for batch in batches:
            masks = pd.Series([votes(*finder.find(t)) for t in batch.column(0).to_pylist()], dtype="int64")
            counted = masks.value_counts()
            yield pa.RecordBatch.from_arrays([pa.array(counted.index.to_numpy()), pa.array(counted.to_numpy())],
                                             ["mask", "n"])

    counted = docs.select("text").mapInArrow(vote, "mask long, n long").groupBy("mask").agg(F.sum("n").alias("n")) \
        .orderBy("mask").collect() or [(0, 1)]
    masks, counts = (np.array(column, np.int64) for column in zip(*counted))
    posterior = dict(zip(masks.tolist(), label_model(masks, counts.astype(float)).tolist()))
    weights = _train(labelled, terms, posterior)

    def score(texts: pd.Series) -> pd.Series:
        finder = TermsOf(terms)
        sums = np.array([weights[features(*finder.find(t), len(terms))].sum() for t in texts]) + weights[-1]
        return pd.Series(1 / (1 + np.exp(-sums)))

    return F.pandas_udf(score, "double")


def _train(labelled: DataFrame, terms: list[str], posterior: dict[int, float]) -> np.ndarray:
    """The linear classifier, from the texts of the labelled sample and their
    posteriors; equal sets of terms are counted before they are collected."""
    def describe(batches):
        finder = TermsOf(terms)
        for batch in batches:
            found = [finder.find(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([features(*f, len(terms)) for f in found], pa.list_(pa.int32())),
                pa.array([posterior.get(votes(*f), 0.5) for f in found], pa.float64())], ["found", "toxic"])

    rows = (labelled.select("text").mapInArrow(describe, "found array<int>, toxic double")
            .groupBy("found").agg(F.count("*").alias("n"), F.avg("toxic").alias("toxic")).orderBy("found").collect())
    counts, toxic = [r.n for r in rows] + [20], [r.toxic for r in rows] + [0.0]  # a few texts without terms
    return fit_linear([r.found for r in rows] + [[]], np.array(counts, float), np.array(toxic), len(terms) + 2)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: one in four ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def keep_clean(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, that score below a threshold."""
    return docs.where(scorer(docs, labels)(docs["text"]) < threshold)

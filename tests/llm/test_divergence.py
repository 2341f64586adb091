"""Vocabulary differences between sources against a plain re-computation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from galena.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def gap(p, q):
    return (p - q) ** 2 // (p + q)


def plain(rows, least, top):
    seen, holding = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        seen[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    found = set()
    for lang in holding:
        kept = [t for t, n in holding[lang].items() if n >= least]
        counts = {s: [seen[lang, s][t] for t in kept] for x, s in seen if x == lang}
        share = lambda c: [1 + 10**9 * (n + 2) // (sum(c) + 2 * len(kept)) for n in c]
        p, q = {s: share(c) for s, c in counts.items()}, share([sum(c) for c in zip(*counts.values())])
        for s in counts:
            pairs = [(-sum(map(gap, p[s], p[o])), o.encode()) for o in counts if o != s]
            terms = [(-gap(a, b), t.encode()) for t, n, a, b in zip(kept, counts[s], p[s], q) if n and a > b]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("block, held", [(1 << 25, 1 << 20), (300, 3)])
def test_gaps_and_terms_equal_the_plain_sums(spark, monkeypatch, block, held):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", block)
    monkeypatch.setattr(divergence, "HELD_PAIRS", held)
    draw = random.Random(11)
    words = ["The", "THE", "straße", "ÉCOLE", "école", "it's", "中文", "a-b_c", "x1y2", *(chr(97 + i) * 2 for i in range(20))]
    rows = [(draw.choice(["en", "en", "fr", None]), draw.choice(["a", "b", "B", "ü", None, ""]),
             " ".join(draw.choices(words, k=draw.randint(0, 25)))) for _ in range(250)]
    rows += [("en", "silent", None), ("en", "silent", "12 .."), ("de", "alone", "eins zwei"), ("it", "x", ""), ("it", "y", None)]
    table = spark.createDataFrame([(i, *r, "t", 1) for i, r in enumerate(rows)],
                                  "doc_id long, lang string, source string, text string, term string, value long")
    got = [tuple(r) for r in divergence.audit(table.repartition(4), least_documents=10, top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10, 4)
    assert divergence.audit(table.limit(0)).count() == 0


def test_shares_are_exact_for_counts_beyond_ten_billion():
    for count, total in ((0, 7), (5, 7), (12_345_678_901, 9_876_543_210_123), (8 * 10**15, 8 * 10**15 + 2)):
        assert divergence.share(count, total) == 1 + 10**9 * (count + 2) // total

"""How much the sources of a corpus differ in their vocabulary.

Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased.
Within a language, each source gives every term a smoothed share of its words,
in billionths. Two sources are compared by the sum over all terms of
(p - q)^2 / (p + q), and a source's own terms are those it uses more often than
its language does.

Terms are counted in one pass over the texts. A task indexes a block of texts in
memory as posting lists, a term with its count in each source, and spills it as a
run sorted by term. The runs are hashed over shards by term, where Spark's sort
merges them, and a reader joins neighbouring lists of the same term. Sources are then compared without visiting terms that neither has: the
sum is first taken as if all counts were zero, and posting lists stream by to
correct it. All arithmetic is in integers.

The result has a row for each pair of sources in a language, so tasks and driver
may hold one number for each source.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galena.operators.sizing import materialize

BLOCK_BYTES = 1 << 24     # text that a task indexes in memory before it spills a run
HELD_PAIRS = 1 << 20      # corrections that a task holds before it passes them on
EVERY_SOURCE = ""         # listed under this term, as terms are never empty

INDEX_COLUMNS = {"lang": "string", "term": "string", "documents": "long", "sources": "array<string>", "counts": "array<long>"}
INDEX = ", ".join(map(" ".join, INDEX_COLUMNS.items()))

# Lower-cases A-Z; other bytes below 0x80 that aren't letters become blanks.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in order, and the sum of each of ``values`` over them."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[starts], *(np.add.reduceat(v[order], starts) for v in values)


def posting_rows(lang, term, documents: np.ndarray, row: np.ndarray, sources, counts: np.ndarray) -> pa.RecordBatch:
    """Rows of the index; ``row`` says where each source and its count belongs."""
    ends = pa.array(np.searchsorted(row, np.arange(len(documents) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [lang, term, pa.array(documents, pa.int64()), pa.ListArray.from_arrays(ends, sources),
         pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], list(INDEX_COLUMNS))


def sorted_run(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The posting lists of a block of texts, sorted by language and term."""
    texts = pa.Table.from_batches(block).combine_chunks()
    (lang, langs), (source, sources) = (
        (c.indices.to_numpy().astype(np.int64), c.dictionary) for c in (
            texts[name].chunk(0).dictionary_encode() for name in ("lang", "source")))
    text = texts["text"].chunk(0)
    _, offsets, data = text.buffers()
    folded = pa.StringArray.from_buffers(len(text), offsets, pa.py_buffer((data or pa.py_buffer(b"")).to_pybytes().translate(FOLDED)),
                                         offset=text.offset)
    words = pc.ascii_split_whitespace(folded)
    every = pa.array([EVERY_SOURCE] * len(text), pa.string())
    term = pa.concat_arrays([words.flatten(), every]).dictionary_encode()
    by_text = pc.sort_indices(term.dictionary).to_numpy()
    place, terms = np.empty(len(by_text), np.int64), len(by_text)
    place[by_text] = np.arange(terms)
    holder = np.concatenate([np.repeat(np.arange(len(text)), pc.list_value_length(words).to_numpy()), np.arange(len(text))])
    pairs, seen = summed(holder * terms + place[term.indices.to_numpy()], np.ones(len(holder), np.int64))
    holder, at = np.divmod(pairs, terms)
    entry, seen, documents = summed((lang[holder] * terms + at) * len(sources) + source[holder], seen, np.ones(len(at), np.int64))
    listed, source = np.divmod(entry, len(sources))
    keys, documents = summed(listed, documents)
    return posting_rows(langs.take(pa.array(keys // terms)), term.dictionary.take(pa.array(by_text[keys % terms])), documents,
                        np.searchsorted(keys, listed), sources.take(pa.array(source)), seen)


def merged(run: pa.RecordBatch) -> pa.RecordBatch:
    """Neighbouring rows of one language and term as one row."""
    rest, before = run.slice(1), run.slice(0, run.num_rows - 1)
    new = pc.or_(pc.not_equal(rest["lang"], before["lang"]), pc.not_equal(rest["term"], before["term"]))
    first = np.concatenate([[True], new.to_numpy(zero_copy_only=False)])
    row, source = np.cumsum(first) - 1, run["sources"].flatten().dictionary_encode()
    listed = np.repeat(row, pc.list_value_length(run["sources"]).to_numpy())
    entry, counts = summed(listed * len(source.dictionary) + source.indices.to_numpy(), run["counts"].flatten().to_numpy())
    starts = np.flatnonzero(first)
    listed, number = np.divmod(entry, len(source.dictionary))
    return posting_rows(run["lang"].take(pa.array(starts)), run["term"].take(pa.array(starts)),
                        np.add.reduceat(run["documents"].to_numpy(), starts), listed, source.dictionary.take(pa.array(number)), counts)


def sorted_runs(docs: DataFrame) -> DataFrame:
    """Posting lists of blocks of texts, each a run sorted by language and term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                block.append(batch.slice(start, 500))
                held += block[-1].nbytes
                if held >= BLOCK_BYTES:
                    yield sorted_run(block)
                    block, held = [], 0
        if block:
            yield sorted_run(block)

    texts = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(count, INDEX)


def posting_lists(docs: DataFrame, least_documents: int) -> DataFrame:
    """One row per language and term that ``least_documents`` of its documents
    hold, with the term's occurrences by source; and one per language without a
    term, listing all its sources."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None      # the term that may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                rows = merged(batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0])
                last = rows.slice(rows.num_rows - 1)
                yield often(rows.slice(0, rows.num_rows - 1))
        if last is not None:
            yield often(last)

    def often(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pc.or_(pc.greater_equal(rows["documents"], least_documents), pc.equal(rows["term"], EVERY_SOURCE)))

    shards = sorted_runs(docs).repartition("lang", "term").sortWithinPartitions("lang", "term")
    return materialize(shards.mapInArrow(merge, INDEX))


def share(count, total):
    """1 + floor(10^9 * (count + 2) / total), three digits at a time so that
    64 bits suffice for totals up to 9 * 10^15."""
    digits, rest = 0, count + 2
    for _ in range(3):
        rest = rest * 1000
        digits, rest = digits * 1000 + rest // total, rest % total
    return digits + 1


def gap(p, q):
    return (p - q) ** 2 // (p + q)


class Language(NamedTuple):
    """Sources of a language in order, with the smoothed total of each and of
    all, and the share of a term that a source lacks."""

    terms: int
    number: dict[str, int]
    totals: np.ndarray
    total: int
    absent: np.ndarray


def languages(index: DataFrame) -> dict[str, Language]:
    each = index.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("x")) \
        .withColumn("n", F.when(F.col("term") != EVERY_SOURCE, F.col("x.counts")).otherwise(0))
    words = each.groupBy("lang", "x.sources").agg(F.sum("n").alias("n")).orderBy("lang", "sources").collect()
    terms = {r.lang: r.terms for r in index.groupBy("lang").agg(F.count_if(F.col("term") != EVERY_SOURCE).alias("terms")).collect()}
    found = {}
    for lang, rows in groupby(words, itemgetter("lang")):
        rows, smoothing = list(rows), 2 * terms[lang]
        totals = np.array([r.n + smoothing for r in rows], np.int64)
        found[lang] = Language(terms[lang], {r.sources: i for i, r in enumerate(rows)}, totals,
                               sum(r.n for r in rows) + smoothing, share(0, np.maximum(totals, 1)))
    return found


def _pair_rows(lang: str, sources: int, codes: list, values: list) -> pa.RecordBatch:
    """Sums of the values with equal codes, a code being two source numbers."""
    codes, sums = summed(np.concatenate(codes), np.concatenate(values))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes // sources, pa.int32()),
                                       pa.array(codes % sources, pa.int32()), pa.array(sums)], ["lang", "a", "b", "value"])


def pair_corrections(index: DataFrame, sizes) -> DataFrame:
    """What terms add to the sum of each pair of sources ``a`` < ``b`` beyond the
    value of terms that both lack."""
    schema = "lang string, a int, b int, value long"

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For terms of both sources: their gap, less what ``lone`` adds."""
        for batch in batches:
            found, held = defaultdict(lambda: ([], [])), 0
            for lang, sources, counts in zip(*(batch[c].to_pylist() for c in ("lang", "sources", "counts"))):
                known = sizes.value[lang]
                at = np.array([known.number[s] for s in sources])
                order = np.argsort(at)
                at, n = at[order], len(known.totals)
                p, q = share(np.array(counts)[order], known.totals[at]), known.absent[at]
                for rows in np.array_split(np.arange(len(at)), len(at) ** 2 // HELD_PAIRS + 1):
                    i, j = np.nonzero(rows[:, None] < np.arange(len(at)))
                    i = rows[i]
                    codes, values = found[lang]
                    codes.append(at[i] * n + at[j])
                    values.append(gap(p[i], p[j]) - gap(p[i], q[j]) - gap(q[i], p[j]) + gap(q[i], q[j]))
                    held += len(i)
                    if held >= HELD_PAIRS:
                        yield from (_pair_rows(k, len(sizes.value[k].totals), *v) for k, v in found.items())
                        found.clear()
                        held = 0
            yield from (_pair_rows(k, len(sizes.value[k].totals), *v) for k, v in found.items())

    def lone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each source's terms: their gap to all sources as if those lacked them."""
        for batch in batches:
            sums = {}
            for lang, source, count, terms in zip(*(c.to_pylist() for c in batch.columns)):
                known = sizes.value[lang]
                a = known.number[source]
                added = gap(share(count, int(known.totals[a])), known.absent) - gap(known.absent[a], known.absent)
                sums[lang, a] = sums.get((lang, a), 0) + terms * added
            for (lang, a), values in sums.items():
                n = len(values)
                others = np.delete(np.arange(n), a)
                yield _pair_rows(lang, n, [np.minimum(a, others) * n + np.maximum(a, others)], [values[others]])

    terms = index.where(F.col("term") != EVERY_SOURCE)
    alike = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x")) \
        .groupBy("lang", "x.sources", "x.counts").agg(F.count("*").alias("terms"))
    both = terms.mapInArrow(shared, schema).unionByName(alike.mapInArrow(lone, schema))
    return both.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_gaps(index: DataFrame, found: dict[str, Language], sizes) -> DataFrame:
    """Each source with each other source of its language and their distance."""
    rows = [(lang, source, i, int(known.absent[i]), known.terms)
            for lang, known in found.items() for source, i in known.number.items()]
    one = index.sparkSession.createDataFrame(rows, "lang string, source string, a int, p long, terms long")
    other = one.select("lang", F.col("source").alias("item"), F.col("a").alias("b"), F.col("p").alias("q"))
    pairs = one.join(other, "lang").where("a < b").join(pair_corrections(index, sizes), ["lang", "a", "b"], "left")
    value = F.expr("if(terms = 0, 0, terms * ((p - q) * (p - q) div (p + q)) + coalesce(value, 0))")
    both_ways = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return pairs.select("lang", both_ways.alias("x"), value.alias("value")).select("lang", "x.source", "x.item", "value")


def own_terms(index: DataFrame, sizes) -> DataFrame:
    """The terms that a source uses more often than its language does."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, term, sources, counts in zip(*(batch[c].to_pylist() for c in ("lang", "term", "sources", "counts"))):
                known = sizes.value[lang]
                q = share(sum(counts), known.total)
                for source, count in zip(sources, counts):
                    p = share(count, int(known.totals[known.number[source]]))
                    if p > q:
                        rows.append((lang, source, term, gap(p, q)))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (*[pa.string()] * 3, pa.int64()))],
                                             ["lang", "source", "item", "value"])

    return index.where(F.col("term") != EVERY_SOURCE).mapInArrow(compare, "lang string, source string, item string, value long")


def audit(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: for each
    source its distance to every other source of the language (part ``pair``) and
    the ``top_terms`` terms that set it apart (part ``term``), largest first, ties
    by the item's bytes.

    Missing languages, sources and texts count as empty strings. Documents given
    twice count twice. A source without terms is compared like any other. An empty
    table, or a language with one source, has no pairs. Only these three columns
    are read."""
    index = posting_lists(docs, least_documents)
    found = languages(index)
    sizes = docs.sparkSession.sparkContext.broadcast(found)
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = source_gaps(index, found, sizes).withColumn("rank", ranks)
    terms = own_terms(index, sizes).withColumn("rank", ranks).where(F.col("rank") <= top_terms)
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))) \
        .select("lang", "source", "part", "item", "value", "rank")

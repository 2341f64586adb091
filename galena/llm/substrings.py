"""Removal of passages that occur earlier in the corpus.

A window of ``MIN_WORDS`` consecutive words is a repeat when its words also
start earlier: in a document with a smaller id, or before it in the same one.
Every word inside a repeat is removed.

The corpus is factored against itself as in relative Lempel-Ziv parsing. Each
window belongs to an anchor, the run of ``ANCHOR_WORDS`` words in it with the
smallest hash, which equal windows share. Anchors deal the corpus into
reference blocks; each block holds its phrases, runs of neighbouring windows,
in document order, and parses every phrase greedily against the text indexed
before it: a match is followed as far as the reference agrees, and at a factor's
end the next window is looked up anew, so no repeat across a boundary is
missed.

Equal windows that one task reads together are settled there, so the inside of a
passage found everywhere reaches its block only once per task. Windows that
straddle its edge, or hold a shorter run that many documents share, differ in
every document and still have an anchor in common. Windows are therefore counted
by anchor first, and a frequent anchor is split by further bits of the window's
hash: equal windows still meet, and no block grows with the number of documents.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galena.llm.rows import packed, same_document, text_hash

MIN_WORDS = 20
ANCHOR_WORDS = 6
BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
PRINT_BYTES = 6  # of a window's hash, told apart only within an anchor
CHUNK_WORDS = 1 << 20  # words that a task hashes together
CACHED_WORDS = 500_000
BLOCK_WINDOWS = 1 << 16  # of one anchor, about; more are split into several blocks
BUCKETS = 1 << 16  # that anchors are counted in
WORD = re.compile(r"[^ \t-\r]+")


class WordHashes(dict):
    """64-bit hashes of words, remembered for frequent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, from hashes of its halves."""
    known = {1: words}

    def of(n: int) -> np.ndarray:
        if n not in known:
            left, right = of(n - n // 2), of(n // 2)
            shift = np.uint64(pow(int(BASE), n // 2, 1 << 64))
            size = len(words) - n + 1
            known[n] = left[:size] * shift + right[n - n // 2:][:size]
        return known[n]

    mixed = of(length)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def _bucket(anchors: np.ndarray) -> np.ndarray:
    return (anchors & np.uint64(BUCKETS - 1)).astype(np.int64)


def phrases(words: np.ndarray, ends: np.ndarray, split_bits: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of several documents, given the hashes of all their words in
    document order, where each document ends, and for each bucket of anchors by
    how many bits of the window's hash they are split.

    Returns the position of each phrase's first window, its number of windows,
    its anchor, whether its windows repeat earlier ones of these documents,
    and the hashes of all windows by position.
    """
    windows = run_hashes(words, MIN_WORDS)
    anchors = sliding_minimum(run_hashes(words, ANCHOR_WORDS), MIN_WORDS - ANCHOR_WORDS + 1)
    parts = windows >> np.uint64(8 * PRINT_BYTES) & ((np.uint64(1) << split_bits[_bucket(anchors)]) - np.uint64(1))
    anchors = anchors + parts * BASE
    inside = np.ones(len(windows) + MIN_WORDS, bool)
    for back in range(1, MIN_WORDS):  # windows that would reach into the next document
        inside[np.maximum(ends - back, 0)] = False
    inside = inside[:len(windows)]
    order = np.argsort(windows, kind="stable")
    order = order[inside[order]]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][windows[order[1:]] == windows[order[:-1]]]] = True
    starts = np.ones(len(windows), bool)
    starts[1:] = ((anchors[1:] != anchors[:-1]) | (repeated[1:] != repeated[:-1]) | ~inside[:-1])
    starts &= inside
    first = np.flatnonzero(starts)
    number = np.cumsum(starts)[inside]
    count = np.bincount(number, minlength=len(first) + 1)[1:]
    return first, count, anchors[first], repeated[first], windows


def _chunks(batches):
    """Documents to be hashed together, from batches of ``doc_id, text_hash,
    text``: their batch, the hashes of their words, their rows and ends."""
    hashes = WordHashes()
    for batch in batches:
        ids, marks = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] if ids[i] is not None else 0, marks[i]))
        order = [i for at, i in enumerate(order)
                 if not at or (ids[i], marks[i]) != (ids[order[at - 1]], marks[order[at - 1]])]
        words, rows, ends = array("Q"), [], []
        for at, i in enumerate(order):
            words.extend(map(hashes.__getitem__, (batch.column(2)[i].as_py() or "").encode("utf-8", "replace").split()))
            rows.append(i)
            ends.append(len(words))
            if len(words) >= CHUNK_WORDS or at == len(order) - 1:
                if len(words) >= MIN_WORDS:
                    yield batch, np.frombuffer(words, np.uint64), np.array(rows), np.array(ends)
                words, rows, ends = array("Q"), [], []


def _count(batches):
    """How many windows each bucket of anchors gets, without settled ones."""
    totals, whole = np.zeros(BUCKETS), np.zeros(BUCKETS, np.uint64)
    for _, words, _, ends in _chunks(batches):
        _, count, anchor, repeated, _ = phrases(words, ends, whole)
        totals += np.bincount(_bucket(anchor[~repeated]), count[~repeated], BUCKETS)
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(totals[used].astype(np.int64))],
                                     ["bucket", "windows"])


def _split_bits(rows: DataFrame) -> np.ndarray:
    """By how many bits the anchors of each bucket are split. What a bucket
    holds beyond the usual is taken for one anchor's."""
    totals = np.zeros(BUCKETS)
    for bucket, windows in rows.mapInArrow(_count, "bucket int, windows long").groupBy("bucket").agg(F.sum("windows")).collect():
        totals[bucket] = windows
    blocks = np.maximum((totals - np.median(totals)) / BLOCK_WINDOWS, 1)
    return np.minimum(np.ceil(np.log2(blocks)), 64 - 8 * PRINT_BYTES).astype(np.uint64)


def _phrase_rows(batch: pa.RecordBatch, words: np.ndarray, rows: np.ndarray, ends: np.ndarray,
                 split_bits: np.ndarray) -> pa.RecordBatch:
    first, count, anchor, repeated, windows = phrases(words, ends, split_bits)
    document = np.searchsorted(ends, first, side="right")
    start = first - np.append(0, ends)[document]
    kept = np.where(repeated, 0, count)
    offsets = np.append(0, np.cumsum(kept))
    at = np.repeat(first - offsets[:-1], kept) + np.arange(offsets[-1])
    prints = np.ascontiguousarray(windows[at].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES])
    binary = pa.Array.from_buffers(pa.binary(), len(first), [
        None, pa.py_buffer((offsets * PRINT_BYTES).astype(np.int32)), pa.py_buffer(prints)])
    source = pa.array(rows[document])
    return pa.RecordBatch.from_arrays([
        pa.array(np.where(repeated, windows[first], anchor).view(np.int64)), pc.take(batch.column(0), source),
        pc.take(batch.column(1), source), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), binary],
        ["anchor", "doc_id", "text_hash", "start", "windows", "prints"])


class Reference:
    """The text of one reference block around one anchor."""

    def __init__(self) -> None:
        self.text: list = []
        self.index: dict[int, int] = {}

    def factor(self, phrase: list[int]) -> list[tuple[int, int]]:
        """Greedy factors of a phrase in the text so far, as ranges of the
        phrase's windows. The phrase is then added to the text."""
        found, at, text = [], 0, self.text
        while at < len(phrase):
            source = self.index.get(phrase[at])
            if source is None:
                at += 1
                continue
            end = at
            while end < len(phrase) and text[source] == phrase[end]:
                end, source = end + 1, source + 1
            found.append((at, end))
            at = end
        for window in phrase:
            self.index.setdefault(window, len(text))
            text.append(window)
        text.append(None)  # no factor runs on into the next phrase
        return found


def _parse(batches):
    """Repeats, as ranges of words, from phrases sorted by anchor and place."""
    reference, current, last, parsed = Reference(), None, None, 0
    for batch in batches:
        if not len(batch):
            continue
        anchors = batch.column(0).to_numpy()
        begins = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] - 1))
        size = np.diff(np.append(begins, len(anchors)))
        counts, starts = batch.column(4).to_numpy(), batch.column(3).to_numpy()
        offsets = np.frombuffer(batch.column(5).buffers()[1], np.int32)[batch.column(5).offset:][:len(anchors) + 1]
        data = np.frombuffer(batch.column(5).buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        wide = np.zeros((len(data) // PRINT_BYTES, 8), np.uint8)
        wide[:, :PRINT_BYTES] = data.reshape(-1, PRINT_BYTES)
        prints, offsets = wide.view("<u8").ravel(), (offsets - offsets[0]) // PRINT_BYTES
        settled = np.flatnonzero(np.diff(offsets) == 0)
        rows, spans = [settled], [starts[settled].astype(np.int64) << 32 | (starts + counts)[settled] + MIN_WORDS - 1]
        alone = size == 1  # a single phrase is only text for the next batch, or nothing
        alone[[0, -1]] = False
        found_rows, found_spans = [], []
        for begin, length in zip(begins[~alone].tolist(), size[~alone].tolist()):
            if anchors[begin] != current:
                reference, current, last = Reference(), anchors[begin], None
            for row in range(begin, begin + length):
                phrase, start = prints[offsets[row]:offsets[row + 1]].tolist(), int(starts[row])
                document = batch.column(1)[row].as_py(), batch.column(2)[row].as_py()
                if document == last and start < parsed:  # the same row given again
                    phrase, start = phrase[parsed - start:], parsed
                if phrase:
                    last, parsed = document, start + len(phrase)
                    for a, b in reference.factor(phrase):
                        found_rows.append(row)
                        found_spans.append(start + a << 32 | start + b + MIN_WORDS - 1)
        rows.append(np.array(found_rows, np.int64))
        spans.append(np.array(found_spans, np.int64))
        source = pa.array(np.concatenate(rows))
        yield pa.RecordBatch.from_arrays([pc.take(batch.column(1), source), pc.take(batch.column(2), source),
                                          pa.array(np.concatenate(spans))], ["doc_id", "text_hash", "span"])


def anchored_phrases(docs: DataFrame) -> DataFrame:
    """The phrases of all documents by ``anchor``. Those settled in their task
    come without prints. Reads the documents once to count windows by anchor."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    split_bits = _split_bits(rows)

    def cut(batches):
        for chunk in _chunks(batches):
            yield _phrase_rows(*chunk, split_bits)

    return rows.mapInArrow(cut, f"anchor long, doc_id {kind}, text_hash long, start int, windows int, prints binary")


def repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` of documents with repeats: the
    ranges of repeated words, each a long of start << 32 | end."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Settled phrases need no others, and a passage found everywhere has many.
    block = F.when(F.length("prints") > 0, F.col("anchor")).otherwise(F.xxhash64("doc_id", "text_hash", "start"))
    blocks = anchored_phrases(docs).repartition(block).sortWithinPartitions("anchor", F.asc_nulls_last("doc_id"), "text_hash", "start")
    found = blocks.mapInArrow(_parse, f"doc_id {kind}, text_hash long, span long")
    return found.groupBy("doc_id", "text_hash").agg(F.collect_list("span").alias("spans"))


def without(text: str, spans: list[int]) -> tuple[str, int, int]:
    """The text without the words in ``spans``, its words, and those removed.
    What stays keeps its blanks and line breaks."""
    if not len(spans):
        return text, len(text.encode("utf-8", "replace").split()), 0
    places = [m.start() for m in WORD.finditer(text)]
    places.append(len(text))
    kept, at, removed = [], 0, 0
    for start, end in sorted((s >> 32, s & 0xFFFFFFFF) for s in map(int, spans)):
        start = max(start, at)
        if end > start:
            kept.append(text[places[at] if at else 0:places[start]])
            removed, at = removed + end - start, end
    kept.append(text[places[at]:])
    return "".join(kept), len(places) - 1, removed


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([without(t, s if s is not None else ()) for t, s in zip(texts, spans)],
                        columns=["text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``document``, the whole input row, and ``cleaned``: its text without
    repeats, its number of words, and how many of them were removed.

    One row per input row. NULL texts have no words. Documents with the same
    id are ordered by a hash of their text, those without an id come last, and
    a row given several times counts as one document.
    """
    rows, found = packed(docs).drop("text"), repeats(docs)
    joined = rows.join(found, same_document(rows, found), "left")
    clean = F.pandas_udf(_without, "text string, n_words long, n_removed long")
    return joined.select("document", clean(F.coalesce("document.text", F.lit("")), "spans").alias("cleaned"))


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without repeats in their text;
    ``n_chars``, where it exists, is brought up to date."""
    changed = {"text": F.col("cleaned.text"), "n_chars": F.length("cleaned.text").cast("long")}
    return remove_repeats(docs).select(*(
        changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))

"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit set where more than half of the hashes of the text's
shingles have it set. Fingerprints within a few bits of each other are linked,
and linked documents form a group.

To find the links, the 64 bits are cut into blocks. Two fingerprints that
differ in at most r bits agree in all blocks but r, so each fingerprint is sent
to one shard for every choice of the other blocks. All fingerprints of a shard
agree in 48 of 64 bits; that bounds a shard to 65,536 different ones however
many documents there are. In a shard they form a BK-tree, whose edges are
keyed by the distance to the parent, and a search follows only edges within the
radius.
"""

from __future__ import annotations

from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galena.llm.components import connected_components
from galena.llm.rows import packed, same_document, text_hash
from galena.operators.sizing import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BITS = 64
SHARED_BLOCKS = 6


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: A-Z lower-cased, words split at blanks,
    tabs and line breaks. Without words it is 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(len(w) + 1 for w in words))
    hashes = np.array([hashed(joined[a:b - 1], SEED)
                       for a, b in zip([0, *ends], ends[shingle - 1:] or ends[-1:])], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(bits), 255):  # sums of 255 bits fit into a byte, which adds fastest
        ones += bits[at:at + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(bits), bitorder="little").view("<u8")[0])


class BKTree:
    """Integers in a tree whose edges are keyed by Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while node != new:
            node = self.children[node].setdefault((value ^ self.values[node]).bit_count(), new)

    def within(self, value: int, radius: int) -> list[int]:
        """Positions, in order of insertion, of the values within a radius."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                found.append(node)
            children = self.children[node]
            for key in range(distance - radius, distance + radius + 1):
                if key in children:
                    open_nodes.append(children[key])
        return found


def linked(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all values within a radius of each other, directly
    or through others: each value but one of a connected set has one link."""
    tree, above = BKTree(), list(range(len(values)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for i, value in enumerate(values):
        for other in tree.within(value, radius):
            a, b = top(i), top(other)
            above[max(a, b)] = min(a, b)
        tree.add(value)
    return [(values[i], values[top(i)]) for i in range(len(values)) if top(i) != i]


def shards(value: Column, radius: int) -> Column:
    """The shards of a fingerprint: one key for every choice of blocks that
    two fingerprints within the radius may agree in."""
    count = SHARED_BLOCKS + radius
    bounds = [BITS * i // count for i in range(count + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, SHARED_BLOCKS)):
        mask = sum(chosen)
        mask -= (mask >> 63) << 64  # as a signed long
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(mask).cast("long"))))
    return F.array(*keys)


def _links(radius: int):
    """Links inside shards, from batches sorted by shard. The last shard of a
    batch may go on in the next one, so it is held back until it is complete."""
    def find(batches):
        shard, value = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                shard = np.concatenate([shard, batch.column(0).to_numpy()])
                value = np.concatenate([value, batch.column(1).to_numpy()])
            starts = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1))
            ends = np.append(starts[1:], len(shard))
            if batch is not None and len(starts):
                starts, ends = starts[:-1], ends[:-1]
            several = np.flatnonzero(ends - starts > 1)
            found = [link for i in several
                     for link in linked([v % 2**BITS for v in value[starts[i]:ends[i]].tolist()], radius)]
            if found:
                pairs = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            done = int(ends[-1]) if len(ends) else 0
            shard, value = shard[done:], value[done:]
    return find


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (a long) of every row."""
    def compute(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_hash().alias("text_hash"), "text").mapInArrow(
        compute, f"doc_id {kind}, text_hash long, fingerprint long")


def group(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` (a long) of every row, and
    ``first``: id and text hash of the first document of its group, the one
    with the smallest id. Missing ids come last; NULL texts count as empty
    ones, and all texts without words share the fingerprint 0."""
    prints = materialize(fingerprints(docs, shingle))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    sharded = (distinct.select(F.explode(shards(F.col("fingerprint"), radius)).alias("shard"), "fingerprint")
               .repartition("shard").sortWithinPartitions("shard"))
    components = connected_components(sharded.mapInArrow(_links(radius), "a long, b long"))
    placed = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
    named = placed.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "first")


def keep_first(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents, with all their columns, that come first in their group;
    of a row given several times, one stays."""
    groups = group(docs, shingle, radius)
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                          & (F.col("text_hash") == F.col("first.text_hash"))).select("doc_id", "text_hash").distinct()
    rows = packed(docs).drop("text")
    kept = rows.join(firsts, same_document(rows, firsts), "left_semi")
    copy = F.expr("row_number() over (partition by doc_id, text_hash order by doc_id)")
    return kept.withColumn("copy", copy).where("copy = 1").select("document.*")

"""The corpus operators against plain re-computations on small rows."""

import os
import random
import re
import zlib
from itertools import combinations

import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from galena.llm import (chunks, packing, quality, sharding, simhash, substrings, tokens, toxicity,
                        url_reputation)
from galena.llm.bpe import Vocabulary
from galena.llm.components import connected_components
from tests.llm.conftest import ROWS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up fragments that are hard to split: contractions, blanks, marks, specials.
FRAGMENTS = ["a", "The", "'s", "'LL", " ", "  ", "\n", "\t", "é", "Σ", "ς", "İ", "中", "1", "½", "👍🏽", "!!", "_",
             "<|endoftext|>", "<|", "aaaa", "ing", "\x00", " "]


@pytest.mark.parametrize("name", [tokens.BYTE_LEVEL_FILE, tokens.WORD_FILE])
def test_ids_equal_the_reference_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        own = Vocabulary(file.read())
    other, draw = tokenizers.Tokenizer.from_file(path), random.Random(7)
    for text in ["", *("".join(draw.choices(FRAGMENTS, k=draw.randint(1, 12))) for _ in range(3000)), "ab" * 20_000]:
        ids = other.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text
        pieces, counts = own.running_counts(text)
        assert (counts[-1] if counts else 0) == len(ids)


@pytest.mark.parametrize("name, gap", [(tokens.BYTE_LEVEL_FILE, ""), (tokens.WORD_FILE, " ")])
def test_stored_counts_answer_any_budget(spark, name, gap):
    path = tokens.vocabulary_path(name)
    own = Vocabulary(tokens.read_vocabulary(path))
    text = "Unbelievably antidisestablishmentarian words, naïvely  counted."
    stored = tokens.prefix_counts(spark.createDataFrame([(1, text)], "doc_id long, text string"), path)
    pieces, counts = own.running_counts(text)
    for limit in range(counts[-1] + 2):
        fitting = [p for p, n in zip(pieces, counts) if n <= limit]
        row = stored.select(tokens.tokens_in().alias("all"), tokens.bytes_within(limit).alias("bytes")).first()
        assert (row["all"], row["bytes"]) == (counts[-1], len("".join(fitting).encode()))
        assert len(own.encode(gap.join(fitting))) // 4 == max([n for n in counts if n <= limit], default=0)


def test_round_trip_and_counts_of_odd_rows(odd, empty):
    path = tokens.vocabulary_path(tokens.BYTE_LEVEL_FILE)
    decoded = tokens.decode_documents(tokens.encode_documents(odd, path), path)
    assert sorted((r.doc_id or 0, r.text) for r in decoded.collect()) == sorted((i or 0, t or "") for i, t in ROWS)
    assert tokens.count_documents(odd, path).where("over_limit").count() == 2
    assert tokens.count_documents(empty, path).count() == tokens.encode_documents(empty, path, True).count() == 0


def test_packing_keeps_every_token_within_the_budget(odd, empty):
    packed = packing.pack(odd, window=1000, budget=4000, buckets=4, group_rows=50)
    batches = packed.groupBy("batch").agg((F.max("bucket") * F.count("*")).alias("padded"),
                                          F.count_distinct("slot").alias("slots"), F.count("*").alias("n"))
    assert batches.where("padded > 4000 or slots != n").count() == 0
    assert packed.agg(F.sum("length")).first()[0] == sum(len((t or "").encode()) for _, t in ROWS)
    assert packing.pack(empty).count() == 0


def test_bucket_bounds_equal_the_best_of_all_choices():
    draw = random.Random(8)
    for _ in range(60):
        lengths = sorted(draw.sample(range(1, 50), draw.randint(1, 8)))
        counts, buckets = [draw.randint(1, 9) for _ in lengths], draw.randint(1, 4)

        def padded(bounds):
            return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))

        choices = (c for k in range(min(buckets, len(lengths))) for c in combinations(lengths[:-1], k))
        assert padded(packing.bucket_bounds(lengths, counts, buckets)) == min(padded([*c, lengths[-1]]) for c in choices)


def test_bucket_bounds_waste_least():
    assert packing.bucket_bounds([1, 2, 9, 10], [5, 5, 5, 5], 2) == [2, 10]
    assert packing.bucket_bounds([3], [1], 4) == [3]


def test_url_rules_and_reputation(spark):
    urls = [("http://A.Example.NET/en/1?x", "allow", "example.net/en/"), ("http://example.net/de/", "block", "net/"),
            ("https://m.example.com/de/2#t", "block", "example.com/de/"), ("http://notexample.com/de/", "allow", None),
            ("no address", "allow", None), (None, "allow", None), ("http://x.casino-a.com/", "block", None)]
    pages = spark.createDataFrame([(i, u[0], "poker" if u[0] and "casino" in u[0] else None, "h")
                                   for i, u in enumerate(urls * 20)], "page_id long, url string, html string, host string")
    judged = {r.page_id: (r.verdict, r.rule) for r in url_reputation.judge(pages).collect()}
    assert judged == {i: (u[1], u[2]) for i, u in enumerate(urls * 20)}
    assert url_reputation.judge(pages.limit(0)).count() == 0


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def test_simhash_groups_of_odd_rows(odd, empty):
    groups = simhash.group(odd).collect()
    assert len(groups) == len(ROWS)
    found = {(r.doc_id, r.fingerprint % 2**64): r["first"].doc_id for r in groups}
    for doc_id, text in ROWS:
        near = [i for i, t in ROWS if i is not None and (_fingerprint(t) ^ _fingerprint(text)).bit_count() <= 2]
        assert found[doc_id, _fingerprint(text)] == min(near, default=None)
    kept = simhash.keep_first(odd)
    assert kept.columns == odd.columns
    assert kept.count() == len({(r["first"].doc_id, r["first"].text_hash) for r in groups})
    assert simhash.keep_first(empty).count() == 0


def test_tree_search_and_chained_links(spark):
    draw = random.Random(3)
    values = [draw.getrandbits(10) for _ in range(200)]
    tree = simhash.BKTree()
    for value in values:
        tree.add(value)
    for value in values[:40]:
        assert sorted(tree.within(value, 2)) == [i for i, v in enumerate(values) if (v ^ value).bit_count() <= 2]
    chain = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    components = {r.node: r.component for r in connected_components(chain).collect()}
    assert components == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_shards_are_even_and_slots_have_no_gaps(spark, odd, empty):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'copy of one text', repeat('ab', id % 97)) as text")
    for frame, rows in ((docs, 3000), (odd, len(ROWS))):
        shards = sharding.shard(frame, 4).groupBy("shard").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("n"), F.count_distinct("slot").alias("slots"),
            F.max("slot").alias("last")).collect()
        assert sum(s.n for s in shards) == rows and all(s.n == s.slots == s["last"] + 1 for s in shards)
        if frame is docs:
            assert max(s.bytes for s in shards) < 1.02 * min(s.bytes for s in shards)
    assert sharding.shard(empty).count() == 0


def test_copies_stay_together_where_a_shard_has_room(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "case when id % 10 = 0 then 'copy of one text' "
                                        "when id % 10 < 7 then 'too many copies' else concat('text ', id) end as text")
    rows = sharding.shard(docs, 4)
    spread = {r.text_crc32: r.n for r in rows.groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).collect()}
    assert spread[zlib.crc32(b"copy of one text")] == 1 < spread[zlib.crc32(b"too many copies")]
    sizes = [r.n for r in rows.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 4 and max(sizes) < 1.02 * min(sizes)
    dealt = sharding._deal([20] * 20, [i // 4 for i in range(20)], 4)  # five groups, of which four stay whole
    assert sorted(len(set(dealt[i:i + 4])) for i in range(0, 20, 4)) == [1, 1, 1, 1, 4]


def _without_repeats(rows, size):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            gone.update(range(i, i + size) if window in seen else ())
            seen.add(window)
        kept[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return kept


def test_repeated_passages_are_cut_exactly(spark, odd, empty):
    draw = random.Random(11)
    blocks = [[f"b{i}w{j % 9}" for j in range(draw.randint(5, 60))] for i in range(12)]
    rows = [(i, " ".join(w for _ in range(draw.randint(0, 6)) for w in draw.choice(blocks))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    cleaned = {r.doc_id: WORD.findall(r.text) for r in substrings.cleaned_documents(docs).collect()}
    assert cleaned == _without_repeats(rows, substrings.MIN_WORDS)
    result = substrings.cleaned_documents(odd)
    assert result.columns == odd.columns and result.count() == len(ROWS)
    texts = {r.doc_id: r.text for r in result.where("doc_id in (3, 8, 10)").collect()}
    assert texts[3] == "Another start\nanother end" and len(WORD.findall(texts[8])) == 1
    assert texts[10] == "given twice word word"
    assert substrings.cleaned_documents(empty).count() == 0


def test_a_run_shared_by_all_documents_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_WINDOWS", 100)
    draw = random.Random(13)
    run = " ".join(f"shared{i}" for i in range(18))
    rows = [(i, " ".join([*(f"{draw.getrandbits(40):x}" for _ in range(20)), run,
                          *(f"{draw.getrandbits(40):x}" for _ in range(20))])) for i in range(600)]
    rows += [(600 + i, f"{i} {text} {i}") for i, text in rows[::7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    blocks = substrings.anchored_phrases(docs).where("length(prints) > 0").groupBy("anchor").agg(F.sum("windows").alias("n"))
    assert blocks.agg(F.max("n")).first()[0] < 200
    cleaned = {r.doc_id: WORD.findall(r.text) for r in substrings.cleaned_documents(docs).collect()}
    assert cleaned == _without_repeats(rows, substrings.MIN_WORDS)


def test_chunks_survive_edits(odd):
    draw = random.Random(5)
    text = " ".join(f"{draw.getrandbits(24):x}" for _ in range(800))
    own = chunks.fingerprint(text)
    assert chunks.containment(own, chunks.fingerprint(text)) == 1
    assert chunks.containment(own, chunks.fingerprint("inserted " + text[:2000] + "edit" + text[2000:])) > 0.9
    assert 0.45 < chunks.containment(own, chunks.fingerprint(text[:len(text) // 2])) < 0.55
    assert chunks.containment(own, "") == chunks.containment("", own) == 0 and chunks.containment("", "") == 1
    for data in (text.encode(), b"a" * 1000, b"b"):
        ends = chunks.boundaries(data)
        assert ends[-1] == len(data) and max(b - a for a, b in zip([0, *ends], ends)) <= chunks.LARGEST
    prints = chunks.fingerprint_texts(odd.select("doc_id", "text"), {"print": "text"})
    assert prints.columns == ["doc_id", "print"] and prints.count() == len(ROWS)
    replaced = chunks.fingerprint_texts(odd, {"fingerprint": "text"})
    assert sorted(replaced.columns) == sorted(set(odd.columns) - {"text"})
    assert {r.fingerprint for r in replaced.where("doc_id = 5").collect()} == {""}


def _measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_quality_ledger_and_policies(spark, odd, empty):
    rows = [(i, t) for i, t in ROWS if len(t or "") < 1000] + [
        (20, "a b c d e f a b c d e g " * 3), (21, "x\nx\n\nx\ny"), (22, "a a a a a a a"), (23, "$$ ## a <b>")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = quality.ledger(docs)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(tuple(r) for r in ledger.select(columns).collect()) == sorted(_measures(t) for _, t in rows)
    kept = quality.keep_passing(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 7, 8}
    effects = {r.rule: r for r in quality.ablation(ledger).collect()}
    assert effects["few_words"].failing >= effects["few_words"].only_this > 0
    assert quality.keep_passing(empty).count() == 0


def test_toxicity_learns_stems_from_labels(spark, odd, empty):
    # Made-up texts; toxic ones hold two words that start with an invented stem.
    draw = random.Random(2)
    plain = ["".join(draw.choices("abcdefghi", k=6)) for _ in range(300)]
    rows = []
    for i in range(800):
        words, toxic = draw.choices(plain, k=30), int(i % 8 == 0)
        if toxic:
            words[3], words[9] = (f"zorgu{draw.choice(plain)[:3]}" for _ in range(2))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    score = toxicity.scorer(docs, labels.where(~toxicity.is_held_out()))
    wrong = table.where(toxicity.is_held_out()).withColumn("score", score("text")).where(
        f"(score >= {toxicity.THRESHOLD}) != (toxic = 1)")
    assert wrong.count() == 0
    assert toxicity.keep_clean(odd, labels.limit(0)).count() == len(ROWS)
    assert toxicity.keep_clean(empty, labels.limit(0)).count() == 0

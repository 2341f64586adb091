"""The stages that prepare documents for training."""

import corpus_pipeline
from galena.llm import packing, tokens
from galena.llm.bpe import Vocabulary


def test_documents_that_fit_the_window_stay_whole(spark):
    own = Vocabulary(tokens.read_vocabulary(tokens.vocabulary_path(tokens.BYTE_LEVEL_FILE)))
    rows = [(1, "some plain words " * 900), (2, "more " * 9000), (3, ""), (4, None)]
    count = {i: len(own.encode(text or "")) // 4 for i, text in rows}
    assert len(rows[0][1]) > packing.WINDOW > count[1] and count[2] > packing.WINDOW
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = corpus_pipeline.pack_batches(spark, docs, "").collect()
    assert [r.length for r in packed if r.doc_id == 1] == [count[1]]
    assert {i: sum(r.length for r in packed if r.doc_id == i) for i in count} == count
    ids = {i: b"".join(bytes(r.token_ids) for r in sorted(packed, key=lambda r: r.start) if r.doc_id == i) for i in count}
    assert {i: own.decode(data) for i, data in ids.items()} == {i: text or "" for i, text in rows}

"""Web archives: exact round trips, records for repeated payloads, damage."""

import base64
import glob
import gzip
import hashlib
import io
import random

import pytest

from galena.llm import warc

LONG = "".join(random.Random(3).choices("abc <>é\r\n", k=700_000))
PAGES = [(1, "http://a/ b\r\nX: y", "same"), (2, "http://b/", "same"), (3, "http://c/", LONG), (4, None, None), (5, "u", ""),
         (6, "u", "WARC/1.1\r\n\r\n\r\n\r\n"), (7, "u", "same"), (7, "v", "same"), (None, "w", "same"), (None, "w", "lone")]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*p, "x", "y", "z") for p in PAGES],
                                 "page_id long, url string, html string, payload string, digest string, original string")


def test_pages_survive_the_round_trip(pages, scratch_dir):
    written = warc.write(pages.repartition(3), f"file://{scratch_dir}/new")
    assert sum(r.records for r in written.collect()) == len(PAGES)
    got = warc.read(written).collect()
    top = {"same": 7, "": 5}
    want = []
    for page, _, text in PAGES:
        data = (text or "").encode()
        original = top.get(text or "", page)
        want.append((f"urn:page:{'' if page is None else page}", len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     None if page == original else f"urn:page:{original}", data if page == original else None))
    key = lambda r: tuple((x is None, x or "") for x in map(str, r))
    assert sorted(((r.record_id, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload) or (b"" if r.payload is not None else None))
                   for r in got), key=key) == sorted(want, key=key)
    assert all(r.intact and (r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    assert {r.target_uri for r in got if r.record_id == "urn:page:1"} == {"http://a/%20b%0D%0AX:%20y"}


def test_short_payloads_are_stored_each_time(pages, scratch_dir):
    read = warc.read(warc.write(pages, scratch_dir, least_bytes=5))
    assert read.where("record_type = 'revisit'").count() == 0
    assert warc.write(pages.limit(0), scratch_dir).count() == 0


def test_archives_are_split_and_hold_one_member_per_record(pages, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1000)
    written = warc.write(pages.coalesce(1), scratch_dir)
    assert written.count() > 1 and warc.read(written).count() == len(PAGES)
    members = sum(open(f, "rb").read().count(b"\x1f\x8b\x08\x00\x00\x00\x00\x00") for f in glob.glob(f"{scratch_dir}/*.warc.gz"))
    assert members == len(PAGES)


@pytest.mark.parametrize("size", [1, 7, 1 << 18])
def test_streams_read_in_small_pieces(monkeypatch, size):
    monkeypatch.setattr(warc, "READ_BYTES", size)
    data = warc.record("1", "u", b"one", None, "now") + warc.record("2", None, b"", None, "now") + warc.record("3", "u", b"one", "1", "now")
    rows = list(warc.read_stream(io.BytesIO(data), True))
    assert [(r["payload"], r["payload_bytes"], r["refers_to"]) for r in rows] == [(b"one", 3, None), (b"", 0, None), (None, 3, "urn:page:1")]


def test_damage_is_found():
    data = warc.record("1", "u", b"some payload", None, "now")
    with pytest.raises(EOFError):
        list(warc.read_stream(io.BytesIO(data[:-20]), False))
    changed = gzip.compress(gzip.decompress(data).replace(b"some payload", b"some paylord"))
    assert [r["intact"] for r in warc.read_stream(io.BytesIO(changed), False)] == [False]
    longer = gzip.compress(gzip.decompress(data).replace(b"some payload", b"some payload!"))
    with pytest.raises(ValueError, match="Content-Length"):
        list(warc.read_stream(io.BytesIO(longer), False))

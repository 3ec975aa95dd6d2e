"""WARC archives: round trip, revisits, and what is left of damaged archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest

from assayer.llm import warc

DATE = "2025-01-01T00:00:00Z"


def record(i, payload, refers_to=None):
    return warc.build_record(f"urn:page:{i}", f"http://a.example/{i}\r\nx", payload, refers_to, DATE)


def test_pages_round_trip(spark, tmp_path):
    html = ["<p>é</p>", None, "", "same", "same", "WARC/1.1\r\n\r\nin a page", "x" * 300_000, "same"]
    rows = [(10 - i, None if i == 3 else f"http://x/{i}", t, "extra") for i, t in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.write_archives(warc.plan_revisits(pages), str(tmp_path / "a"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(rows) and all(r.problem is None for r in found.values())
    first = {}
    for i, _, text, _ in sorted(rows):
        data = (text or "").encode()
        r = found[f"urn:page:{i}"]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.refers_to == first.get(data) and r.record_type == ("revisit" if data in first else "response")
        assert r.payload == (b"" if data in first else data)
        first.setdefault(data, f"urn:page:{i}")


def test_one_missing_id_leaves_the_others(spark, tmp_path):
    large = (1 << 60) + 1
    rows = [(large, "", "a"), (None, "", "b"), (None, "", "c"), (large + 1, "", "a"), (3, "", "d")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(warc.plan_revisits(pages).coalesce(1), str(tmp_path / "a"))
    found = warc.read_archives(spark, str(tmp_path / "a"))
    ids = found.select(warc.page_number("record_id"), warc.page_number("refers_to"), "record_id").collect()
    assert {r[:2] for r in ids} == {(large, None), (None, None), (large + 1, large), (3, None)}
    assert len({r.record_id for r in ids}) == len(rows)


def test_small_payloads_are_stored_each_time(spark):
    pages = spark.createDataFrame([(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")], "page_id long, url string, html string")
    assert sorted((r.id, r.refers_to) for r in warc.plan_revisits(pages, least_bytes=3).collect()) == [(1, None), (2, None), (3, None), (4, 3)]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.plan_revisits(pages), str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).count() == 0


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_records_after_damage_are_recovered(pack):
    # The damage is made up for the test.
    parts = [pack(record(i, f"payload {i} ".encode() * 50)) for i in range(6)]
    starts = [sum(map(len, parts[:i])) for i in range(7)]
    data = bytearray(b"".join(parts))
    data[starts[1] + len(parts[1]) // 2] ^= 0xFF
    data[starts[3] : starts[3] + 4] = b"\0\0\0\0"
    data = bytes(data[: starts[5] + len(parts[5]) - 30])
    found = list(warc.salvage(data))
    kept = [f.headers["warc-record-id"] for _, _, f in found if not isinstance(f, str)]
    gaps = [(a, b) for a, b, f in found if isinstance(f, str)]
    assert kept == [f"<urn:page:{i}>" for i in (0, 2, 4)]
    assert gaps == [(starts[1], starts[2]), (starts[3], starts[4]), (starts[5], len(data))]
    # Nothing is lost from view: records and gaps cover the archive.
    assert [a for a, _, _ in found][1:] == [b for _, b, _ in found][:-1]


def kept(data):
    return [f.headers["warc-record-id"][10:-1] for _, _, f in warc.salvage(data) if not isinstance(f, str)]


def test_one_member_of_many_records_is_salvaged():
    # The damage is made up for the test.
    parts = [record(i, random.Random(i).randbytes(30_000), "urn:page:0" if i == 2 else None) for i in range(9)]
    bad = parts[4][:-100] + b"?" + parts[4][-99:]
    data = gzip.compress(b"".join([*parts[:4], bad, *parts[5:]]))
    assert kept(data) == list("01235678")
    assert [f for _, _, f in warc.salvage(data) if isinstance(f, str)] == ["wrong payload digest"]
    whole, after = gzip.compress(b"".join(parts)), gzip.compress(record(9, b"next"))
    assert kept(whole[:-40_000]) == list("0123456")
    for place in (-3, -6):  # length and checksum
        broken = bytearray(whole)
        broken[place] ^= 0xFF
        found = list(warc.salvage(bytes(broken) + after))
        assert kept(bytes(broken) + after) == list("0123456789")
        assert [x for x in found if isinstance(x[2], str)] == [(0, len(whole), "damaged member")]


@pytest.mark.parametrize("name", ["sha1", "sha256", "SHA-256", "md5", "unknown"])
def test_digests_are_checked_by_their_algorithm(name):
    payload = b"payload"
    own = hashlib.new({"SHA-256": "sha256", "unknown": "sha1"}.get(name, name), payload).digest()
    for value in (own.hex(), base64.b32encode(own).decode()):
        data = record(1, payload).replace(f"sha1:{warc.digest(payload)}".encode(), f"{name}:{value}".encode())
        assert kept(data) == ["1"]
        assert kept(data.replace(b"\r\n\r\npayload", b"\r\n\r\nPayload")) == ["1"] * (name == "unknown")


def test_large_member_ends_with_a_zero_byte(spark, tmp_path):
    pages = spark.createDataFrame([(1, "", "0123456789abcdef" * (1 << 20)), (2, "", "b")], "page_id long, url string, html string")
    warc.write_archives(warc.plan_revisits(pages), str(tmp_path / "a"))
    found = warc.read_archives(spark, str(tmp_path / "a"), payloads=False).collect()
    assert sorted((r.record_id, r.payload_bytes, r.problem) for r in found) == [("urn:page:1", 1 << 24, None), ("urn:page:2", 1, None)]

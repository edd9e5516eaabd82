"""Archives give back every page, and damaged ones all records outside the damage."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from pitchlake.llm import warc

PAGES = "page_id long, url string, html string, payload string"
LONG = "<p>é</p>" * 40
# Made-up pages: copies, short copies, nulls, a repeated row, an address with a line break, a record within a page.
ODD = [
    (5, "http://a.test/5", LONG, "x"), (3, "http://a.test/3", LONG, None), (9, None, LONG, "x"), (9, None, LONG, "x"),
    (4, "http://a.test/4", "short", "x"), (6, "http://a.test/6", "short", "x"), (7, "http://a.test/\r\nWARC-Type: x", None, "x"),
    (8, "", "", "x"), (None, "http://a.test/", LONG, "x"), (10, "http://a.test/10", "WARC/1.1\r\nContent-Length: 0\r\n\r\n" * 9, "x"),
    (11, "http://a.test/11", "\0" * 200, "x")]


def described(pages):
    """What the archives should hold, page by page."""
    first = {}
    for page_id, _, html, _ in pages:
        if page_id is not None and len((html or "").encode()) >= warc.LEAST_SHARED:
            first[html] = min(page_id, first.get(html, page_id))
    out = Counter()
    for page_id, _, html, _ in pages:
        body = (html or "").encode()
        shared = first.get(html) if page_id is not None and first.get(html, page_id) < page_id else None
        out[page_id, len(body), hashlib.sha256(body).hexdigest(), "response" if shared is None else "revisit", shared] += 1
    return out


@pytest.mark.parametrize("pages", [ODD, [], ODD * 3])
def test_round_trip(spark, scratch_dir, pages):
    spark.createDataFrame(pages, PAGES).write.parquet(f"{scratch_dir}/pages.parquet")
    assert Counter(map(tuple, warc.corpus_archives(spark, scratch_dir).collect())) == described(pages)


def test_payloads_and_very_long_page(spark, scratch_dir):
    """A payload of over 16 MB takes several members."""
    texts = {1: "0123456789abcdef" * 1_100_000, 2: "<p>é</p>", 3: ""}
    warc.write_archives(spark.createDataFrame([(i, "http://a.test/", t, None) for i, t in texts.items()], PAGES), f"{scratch_dir}/w")
    rows = warc.read_archives(spark, f"{scratch_dir}/w").collect()
    assert {r.record_id: r.payload.decode() for r in rows} == {f"urn:page:{i}": t for i, t in texts.items()}
    for archive in Path(scratch_dir, "w").glob("part-*"):
        assert gzip.decompress(archive.read_bytes())[:10] in (b"WARC/1.1\r\n", b"")


def record(number: int) -> bytes:
    return warc._record({"page_id": number, "url": "http://a.test/", "html": f"page {number} " * 50, "refers_to": None,
                         "payload_digest": "0"}, "2025-01-01T00:00:00Z")


def recovered(data: bytes) -> tuple[list[str], list[tuple]]:
    spans = list(warc.salvage(data))
    return ([s["record_id"][len(warc.ID):] for s in spans if "problem" not in s],
            [(s["start"], s["length"], s["problem"]) for s in spans if "problem" in s])


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_every_damaged_byte_costs_one_record(pack):
    """Deliberately damaged archives: one changed byte loses at most the record that it lies in.

    Plain records have no checksum over their headers, so a changed address or id goes unnoticed there.
    """
    parts = [pack(record(i)) for i in range(3)]
    whole, first, second = b"".join(parts), len(parts[0]), len(parts[1])
    assert recovered(whole) == (["0", "1", "2"], [])
    for place in range(first, first + second, 7):
        damaged = bytearray(whole)
        damaged[place] ^= 0x55
        found, gaps = recovered(bytes(damaged))
        assert (found[0], found[-1]) == ("0", "2")
        assert [(s, n) for s, n, _ in gaps] == ([(first, second)] if len(found) == 2 else [])
        assert pack is bytes or found in (["0", "2"], ["0", "1", "2"])


def test_gaps_cover_what_is_lost():
    """Deliberately damaged archives: bytes cut out, junk between records, an archive cut short."""
    a, b, c = (gzip.compress(record(i)) for i in range(3))
    assert recovered(a + b[:40] + c) == (["0", "2"], [(len(a), 40, "damaged member")])
    assert recovered(b"junk" + a + b"\x1f\x8b\x08" + b) == (["0", "1"], [(0, 4, "no version line"), (4 + len(a), 3, "member cut short")])
    assert recovered(a + b[:-9]) == (["0"], [(len(a), len(b) - 9, "member cut short")])
    assert recovered(record(0)[:-3]) == ([], [(0, len(record(0)) - 3, "wrong length")])
    assert recovered(b"") == ([], [])


def test_member_of_several_records():
    """A deliberately damaged record inside a member does not cost the member's other records."""
    middle = record(1).replace(b"page 1 page", b"page X page", 1)
    found, gaps = recovered(gzip.compress(record(0) + middle + record(2)) + record(3))
    assert found == ["0", "2", "3"]
    assert [p for *_, p in gaps] == ["wrong digest"]

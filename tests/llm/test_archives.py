"""WARC archives: round trip, revisits and salvage of damaged files."""

import gzip
import hashlib
from base64 import b32encode

from gpsflow.llm import warc

DATE = "2026-01-01T00:00:00Z"


def test_round_trip_with_revisits(spark, tmp_path):
    # made-up pages: equal payloads, NULLs, a payload that looks like a record, an address with a line break
    pages = [(3, "http://a/", "same"), (1, "http://b/", "same"), (2, None, None), (4, "http://c/\r\nX: y", "WARC/1.1\r\n\r\n\r\n\r\n"), (5, "http://d/", "")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == 5 and not any(r.problem for r in got.values())
    for page, _, html in pages:
        r, payload = got[f"urn:page:{page}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        first = {3: 1, 5: 2}.get(page)
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{first}") if first else ("response", None))
        assert first or bytes(r.payload) == payload


def test_files_are_cut_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCKS_A_FILE", 2)
    pages = spark.range(60).selectExpr("id AS page_id", "'http://a/' AS url", "concat(id, repeat('x', CAST(id * 100 AS int))) AS html")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"), block_bytes=20_000)
    sizes = [f.stat().st_size for f in (tmp_path / "w").glob("part-*")]
    assert len(sizes) > 3 and max(sizes) < 2 * (20_000 + 7_000)
    got = warc.read_archives(spark, str(tmp_path / "w")).where("problem IS NULL").collect()
    assert {r.record_id: len(r.payload) for r in got} == {f"urn:page:{k}": len(str(k)) + 100 * k for k in range(60)} and len(got) == 60


def test_no_pages_give_no_records(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0


def records(pack):
    return [pack(warc.warc_record(f"urn:page:{k}", "http://x/", DATE, b"payload %d" % k * 20) + warc.END) for k in range(5)]


def salvaged(data):
    return [(r["offset"], r["length"], r.get("record_id"), bool(r.get("problem"))) for r in warc.salvage(data)]


def test_later_records_survive_damage():
    for pack in (bytes, gzip.compress):
        parts = records(pack)
        broken = bytearray(b"".join(parts))
        broken[len(parts[0]) + len(parts[1]) - 12] ^= 0xFF  # deliberately corrupted
        sizes = [len(p) for p in parts]
        want = [(sum(sizes[:k]), sizes[k], None if k == 1 else f"urn:page:{k}", k == 1) for k in range(5)]
        assert salvaged(bytes(broken)) == want
        cut = b"junk" + b"".join(parts)[:-7]
        assert [r[2] for r in salvaged(cut)] == [None, "urn:page:0", "urn:page:1", "urn:page:2", "urn:page:3", None]
        assert sum(r[1] for r in salvaged(cut)) == len(cut)

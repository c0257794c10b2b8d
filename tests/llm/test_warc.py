"""Archives: exact round trips, and salvage of archives damaged on purpose by the tests."""

import gzip
import os

import pytest

from clickstream.llm import warc


def records(n=6):
    return [(warc.record_text(i, f"http://a/{i}", f"<p>{i}</p>\r\n\r\nWARC/1.1\r\n" * (i + 1), None) + warc.RECORD_END).encode()
            for i in range(n)]


def found(data):
    return [header["warc-record-id"][10:-1] if header else (offset, length) for offset, length, header, _ in warc.salvage(data)]


def test_salvage_recovers_all_records_around_damage():
    parts = records()
    whole = b"".join(parts)
    assert found(whole) == list("012345")
    starts = [sum(map(len, parts[:i])) for i in range(7)]
    damaged = bytearray(whole)
    damaged[starts[2] + len(parts[2]) - 20] ^= 1  # made-up damage in a payload
    assert found(bytes(damaged)) == ["0", "1", (starts[2], len(parts[2])), "3", "4", "5"]
    assert found(whole[:starts[3]] + b"noise" + whole[starts[3]:]) == ["0", "1", "2", (starts[3], 5), "3", "4", "5"]
    assert found(whole[:-30]) == list("01234") + [(starts[5], len(parts[5]) - 30)]
    assert found(b"") == [] and found(b"no archive") == [(0, 10)]


def test_salvage_of_gzip_members():
    members = [gzip.compress(part) for part in records()]
    assert found(b"".join(members)) == list("012345")
    broken = bytearray(members[3])
    broken[len(broken) // 2] ^= 255  # made-up damage in a member
    data = b"".join(members[:3]) + bytes(broken) + b"".join(members[4:])
    assert found(data) == ["0", "1", "2", (sum(map(len, members[:3])), len(broken)), "4", "5"]


@pytest.mark.parametrize("large_group", [2, 10_000])
def test_round_trip_with_revisits(spark, tmp_path, monkeypatch, large_group):
    monkeypatch.setattr(warc, "LARGE_GROUP", large_group)
    pages = [(1, "http://a/ b\n", "same"), (2, None, "same"), (3, "http://c", None), (4, "x", ""), (5, "x", "Ünï\r\n\r\n 漢🎉" * 9000),
             (6, "x", "WARC/1.1\r\nContent-Length: 1\r\n\r\n"), (7, "x", "same")]
    table = spark.createDataFrame([(*p, "d") for p in pages], "page_id long, url string, html string, digest string")
    for name, smallest, revisits in (("none", 0, {1: 7, 2: 7, 3: 4}), ("gzip", 1, {1: 7, 2: 7})):
        warc.write_archives(table, str(tmp_path / name), smallest, name)
        rows = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, str(tmp_path / name)).collect()}
        assert {i: int(r.refers_to[10:-1]) for i, r in rows.items() if r.record_type == "revisit"} == revisits
        for page_id, _, html in pages:
            payload = (html or "").encode()
            assert rows[page_id].payload_bytes == len(payload)
            assert rows[page_id].payload_digest == "sha1:" + warc.sha1_base32(payload)
            assert bytes(rows[page_id].payload) == (b"" if page_id in revisits else payload)


def test_damage_to_a_gzipped_archive_costs_one_record(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a", f"page {i} " * 50) for i in range(40)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "whole"), compression="gzip")
    (tmp_path / "damaged").mkdir()
    lost = 0
    for i, archive in enumerate(sorted((tmp_path / "whole").glob("part-*"))):
        data = bytearray(archive.read_bytes())
        record = [r for r in warc.salvage(bytes(data)) if r[2]][0]
        data[record[0] + record[1] // 2] ^= 255  # made-up damage in the middle of a record
        (tmp_path / "damaged" / f"part-{i}").write_bytes(data)
        lost += 1
    rows = warc.read_archives(spark, str(tmp_path / "damaged")).collect()
    assert lost and sum(r.damaged for r in rows) == lost and sum(not r.damaged for r in rows) == 40 - lost


def test_all_pages_come_back(spark, root):
    pages = spark.read.parquet(os.path.join(root, "odd", "pages.parquet")).collect()
    latest = {}
    for p in pages:
        latest[p.html or ""] = max(p.page_id, latest.get(p.html or "", p.page_id))
    want = {(p.page_id, len((p.html or "").encode()), warc.sha1_base32((p.html or "").encode()),
             *(("response", None) if latest[p.html or ""] == p.page_id else ("revisit", latest[p.html or ""]))) for p in pages}
    assert {tuple(r) for r in warc.archived_pages(spark, f"{root}/odd").collect()} == want


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0

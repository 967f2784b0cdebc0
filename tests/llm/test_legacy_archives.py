"""Conversion of ARC archives, all made up here, and reading the WARC files back."""

import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from strata.llm import legacy_archives as archives
from strata.llm.legacy_archives import arc_records, captures, mark_revisits, read_arc, read_warc, warc_records, write_warc

LONG = b"<html>" + b"text \xff\x00" * 300
SHORT = b"tiny"
# (url, date, block)
CAPTURES = [
    (b"http://a.example/one two", b"20010203040506", b"HTTP/1.0 200 OK\r\nX-N: 1\r\n\r\n" + LONG),
    (b"http://b.example/", b"200102030405", b"HTTP/1.0 200 OK\nX-N: 2\n\n" + SHORT),
    (b"http://c.example/\xc3\xa9", b"20030203040506", b"HTTP/1.1 200 OK\r\nX-N: 3\r\n\r\n" + LONG),
    (b"dns:a.example", b"20030203040506", b"192.0.2.1\nhttp://not.a/record 1 2 3 4\n"),
    (b"http://d.example/", b"20020203040506", b"HTTP/1.1 204 No Content\r\nX-N: 4\r\n\r\n"),
    (b"http://e.example/", b"20020203040506", b"HTTP/1.1 200 OK\r\nX-N: 5\r\n\r\n" + SHORT),
]


def _arc(version, captures):
    extra = {1: b"", 2: b"200 - - 0 x.arc "}[version]
    block = b"%d 0 example\nfield names\n\n" % version
    out = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain %s%d\n%s" % (extra, len(block), block)
    for url, date, content in captures:
        out += b"\n%s 192.0.2.7 %s text/html %s%d\n%s" % (url, date, extra, len(content), content)
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_fields_of_records(version):
    found = list(arc_records(_arc(version, CAPTURES), "x.arc"))
    assert [r["warc_type"] for r in found] == ["warcinfo", "response", "response", "response", "resource", "response", "response"]
    assert [r["target_uri"] for r in found[:4]] == [None, "http://a.example/one%20two", "http://b.example/", "http://c.example/%C3%A9"]
    assert [r["warc_date"] for r in found[1:3]] == ["2001-02-03T04:05:06Z", "2001-02-03T04:05:00Z"]
    assert [r["payload"] for r in found[1:]] == [LONG, SHORT, LONG, CAPTURES[3][2], b"", SHORT]
    assert found[1]["payload_sha1"] == hashlib.sha1(LONG).hexdigest()
    assert len({r["record_id"] for r in found}) == len(found)
    assert found == list(arc_records(gzip.compress(_arc(version, CAPTURES)), "x.arc"))


@pytest.mark.parametrize("damage", [lambda d: d[:-3], lambda d: d + b"\nno header\n", lambda d: d.replace(b"1 0 example", b"7 0 example")])
def test_faulty_archives_are_named(damage):
    with pytest.raises(ValueError, match="x.arc"):
        list(arc_records(damage(_arc(1, CAPTURES)), "x.arc"))


def _written(spark, folder):
    (folder / "arc").mkdir()
    (folder / "arc" / "one.arc").write_bytes(_arc(1, CAPTURES[:2]))
    (folder / "arc" / "two.arc.gz").write_bytes(gzip.compress(_arc(2, CAPTURES[2:])))
    records = mark_revisits(read_arc(spark, f"{folder}/arc"), newest=F.col("warc_date"))
    write_warc(records, f"{folder}/warc")
    return records, read_warc(spark, f"{folder}/warc")


def test_archives_come_back_whole(spark, tmp_path):
    records, found = _written(spark, tmp_path)
    back = {r.record_id: r.asDict() for r in found.collect()}
    for r in records.collect():
        want = r.asDict() | ({"payload": None} if r.warc_type == "revisit" else {})
        if r.warc_type == "response" or r.warc_type == "revisit":
            want["content_type"] = "application/http; msgtype=response"
        assert back.pop(r.record_id) == want
    assert not back


def test_repeats_refer_to_the_newest_response(spark, tmp_path):
    _, found = _written(spark, tmp_path)
    rows = {r.target_uri: r for r in captures(found).collect()}
    assert len(rows) == 5
    old, new = rows["http://a.example/one%20two"], rows["http://c.example/%C3%A9"]
    assert (old.warc_type, new.warc_type) == ("revisit", "response")
    assert old.referred_head == new.head and old.payload_bytes == new.payload_bytes == len(LONG)
    assert rows["http://b.example/"].warc_type == rows["http://e.example/"].warc_type == "response"  # too short


def test_each_record_is_a_gzip_member_of_its_own(spark, tmp_path):
    _written(spark, tmp_path)
    found = 0
    for part in (tmp_path / "warc").glob("part-*"):
        data = part.read_bytes()
        while data:
            member = zlib.decompressobj(31)
            assert len(list(warc_records(member.decompress(data), part.name))) == 1
            data = member.unused_data
            found += 1
    assert found == 8


def test_very_long_records_end_on_zero_too():
    for size in (10, (1 << 24) + 5):
        assert gzip.decompress(archives._packed(b"x" * size) + b"\0") == b"x" * size


def test_no_records(spark, tmp_path):
    empty = spark.createDataFrame([], archives.RECORD_SCHEMA)
    write_warc(mark_revisits(empty, F.col("warc_date")), f"{tmp_path}/warc")
    assert read_warc(spark, f"{tmp_path}/warc").collect() == []

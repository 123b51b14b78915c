import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tripmart.llm import web_archives as wa

V1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, records):
    """A made-up ARC file; each record is (url, block)."""
    parts = [b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(version), version)]
    middle = b"" if version is V1 else b"200 - - 0 x.arc "
    for url, block in records:
        parts.append(b"%s 192.0.2.7 20010203040506 text/html %s%d\n%s\n" % (url, middle, len(block), block))
    return b"".join(parts)


def http(body, name=b"x"):
    return b"HTTP/1.0 200 OK\r\nName: " + name + b"\r\n\r\n" + body


@pytest.mark.parametrize("version", [V1, V2])
def test_declared_lengths_rule(version, monkeypatch):
    tricky = b"a\n\nhttp://x 192.0.2.7 20010203040506 text/html 3\nabc\r\n\r\nWARC/1.0\r\n"
    records = [(b"http://a/", http(tricky)), (b"http://a b/", b""), (b"dns:a", b"x" * 9_000_000)]
    data = arc(version, records)
    members = gzip.compress(data[:100]) + gzip.compress(data[100:])
    for packed in (data, members):
        assert [(r["url"].encode(), r["block"]) for r in wa.read_arc(packed)] == records


@pytest.mark.parametrize(
    "data", [arc(V1.replace(b"1", b"7", 1), []), arc(V1, [(b"u", b"abc")])[:-3], b"http://a 1.1.1.1 2001 text/html 0\n"]
)
def test_damaged_files_are_refused(data):
    with pytest.raises(ValueError):
        list(wa.read_arc(data))


def test_conversion_round_trip(spark, scratch):
    body = "Größe\r\n\r\n".encode() * 200
    files = {
        "a.arc.gz": gzip.compress(arc(V1, [(b"http://a/1", http(body, b"1\xe9")), (b"http://a/2", http(b"small", b"2")), (b"dns:a", b"\xff\xfe\x00")])),
        "b.arc": arc(V2, [(b"http://b/3", http(body, b"3")), (b"http://b/4", http(b"small", b"4")), (b"http://b/5", http(body, b"5"))]),
        "empty.arc": arc(V2, []),
    }
    os.mkdir(f"{scratch}/arc")
    for name, data in files.items():
        with open(f"{scratch}/arc/{name}", "wb") as f:
            f.write(data)
    wa.convert_arc_files(spark, f"{scratch}/arc", f"{scratch}/warc", F.regexp_extract("http_head", r"Name: (\d)", 1))
    got = {r.url: r for r in wa.read_warc_files(spark, f"{scratch}/warc").collect()}
    assert {u: r.type for u, r in got.items()} == {
        "http://a/1": "revisit", "http://a/2": "response", "dns:a": "resource",
        "http://b/3": "revisit", "http://b/4": "response", "http://b/5": "response",
    }
    assert got["dns:a"].payload == b"\xff\xfe\x00" and got["http://b/5"].payload == body
    assert got["http://a/1"].http_head.endswith("Name: 1é\r\n\r\n")
    for url in ("http://a/1", "http://b/3"):
        assert got[url].refers_to == got["http://b/5"].record_id and got[url].payload is None
        assert got[url].payload_sha1 == hashlib.sha1(body).hexdigest()
    assert all(r.date == "2001-02-03T04:05:06Z" for r in got.values())
    assert len({r.record_id for r in got.values()}) == 6


def test_equal_records_and_bare_line_feeds(spark, scratch):
    """Equal records get ids of their own, so one keeps the payload and the others refer to it."""
    body = b"old page\r\n\r\n\n\n" * 200
    record = (b"http://a/", b"HTTP/1.0 200 OK\nName: x\n\n" + body)
    os.mkdir(f"{scratch}/arc")
    for name in ("a.arc", "b.arc"):
        with open(f"{scratch}/arc/{name}", "wb") as f:
            f.write(arc(V1, [record, record, (b"http://b/", b"HTTP/0.9 no end of headers")]))
    wa.convert_arc_files(spark, f"{scratch}/arc", f"{scratch}/warc", F.col("url"))
    got = wa.read_warc_files(spark, f"{scratch}/warc").collect()
    assert len(got) == 6 == len({r.record_id for r in got})
    [kept] = [r for r in got if r.url == "http://a/" and r.type == "response"]
    assert kept.payload == body and kept.http_head == "HTTP/1.0 200 OK\nName: x\n\n"
    assert [r.refers_to for r in got if r.type == "revisit"] == [kept.record_id] * 3
    assert [r.payload for r in got if r.url == "http://b/"] == [b"", b""]


def test_no_archives(spark, scratch):
    os.mkdir(f"{scratch}/arc")
    wa.convert_arc_files(spark, f"{scratch}/arc", f"{scratch}/warc", F.col("url"))
    assert wa.read_warc_files(spark, f"{scratch}/warc").collect() == []


def test_base_32_digests():
    assert wa._sha1_hex("sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ") == hashlib.sha1(b"").hexdigest()
